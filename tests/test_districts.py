"""Test how often features are shuffled during the neighbour search over all works."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from talekin.operators import districts
from talekin.operators.districts import Routed, listed_stops
from talekin.operators.recommendations import as_seeds
from tests.building import collect_sorted_rows

RANKING_COLUMNS = "seed_id", "rank", "work_id"


def test_seed_is_routed_to_one_task_regardless_of_partitions_probed(spark):
    def count_pairs(seeds, member_batches):
        member_cells = np.concatenate(
            [listed_stops(batch)[1] for batch in member_batches]
        )
        seed_indices, probed_cells = listed_stops(seeds)
        pair_counts = np.bincount(
            seed_indices, (probed_cells[:, None] == member_cells).sum(axis=1)
        )
        task_ids, rows_read = (
            np.full(len(pair_counts), value)
            for value in (TaskContext.get().taskAttemptId(), len(member_cells))
        )
        return pa.table(
            {
                "seed_id": seeds["seed_id"],
                "met": pair_counts,
                "task": task_ids,
                "read": rows_read,
            }
        )

    num_works, num_cells, num_probes = 60, 12, 6
    members = Routed.by_column(
        spark.range(num_works).selectExpr("id AS work_id", f"id % {num_cells} AS cell")
    )
    seeds_df = spark.range(num_works).toDF("seed_id")
    probes_df = seeds_df.selectExpr(
        "seed_id", f"explode(sequence(1, {num_probes})) AS rank"
    )
    routed_seeds = Routed.by_join(
        seeds_df,
        probes_df.selectExpr(
            "seed_id", f"(seed_id + rank) % {num_cells} AS cell", "rank"
        ),
    )
    schema = "seed_id bigint, met double, task bigint, read bigint"
    rows = collect_sorted_rows(
        districts.compare_by_partition(
            [routed_seeds], members, "work_id", 5, count_pairs, schema
        )
    )
    assert [(seed_id, pair_count) for seed_id, pair_count, _, _ in rows] == [
        (seed_id, 5 * num_probes) for seed_id in range(num_works)
    ]
    assert len({task_id for _, _, task_id, _ in rows}) >= num_cells
    assert {rows_read for *_, rows_read in rows} == {5 * num_probes}
