"""Pairwise comparison of points within hash buckets, with bounded task sizes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import Arrays, group_sorted_batches, to_arrays
from talekin.operators.tiles import JoinSide, apply_to_tiles
from talekin.runtime import materialize

# A bucket with more points than this is oversized and is split into parts of about this size.
PART_ROWS = 2_048

# Compares two sets of members from the same bucket and returns the results as column arrays.
CompareFn = Callable[[Arrays, Arrays], Arrays]


class Buckets:
    """Hash bucket memberships, with one row per `work_id` and bucket. `cell` is the bucket key."""

    def __init__(self, members: DataFrame):
        part_counts = members.groupBy("cell").agg(
            F.ceil(F.count("*") / PART_ROWS).alias("parts")
        )
        oversized_buckets = materialize(part_counts.where("parts > 1"))
        self._members = members.join(oversized_buckets, "cell", "left")
        self.crowded = self._members.where("parts IS NOT NULL").drop("parts")
        self.any_crowded = not oversized_buckets.isEmpty()

    def within_parts(
        self, compare: CompareFn, schema: str, crowded_too: bool = True
    ) -> DataFrame:
        """Compare members within each bucket, or each part of an oversized one. Cost is linear in the member count."""

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for parts in group_sorted_batches(batches, "part"):
                if results := [
                    compare(part, part) for part in parts if len(part["work_id"]) > 1
                ]:
                    yield pa.record_batch(
                        {
                            name: np.concatenate([result[name] for result in results])
                            for name in results[0]
                        }
                    )

        members = self._members if crowded_too else self._members.where("parts IS NULL")
        salted_key = F.xxhash64("cell", F.pmod(F.xxhash64("cell", "work_id"), "parts"))
        # Most buckets are tiny, so process them as one sorted stream to avoid a Python UDF call per bucket.
        partitioned = (
            members.withColumn("part", salted_key)
            .drop("parts")
            .repartition("part")
            .sortWithinPartitions("part")
        )
        return partitioned.mapInArrow(compare_partition, schema)


def compare_large_buckets(
    queries: DataFrame, candidates: DataFrame, compare: CompareFn, schema: str
) -> DataFrame:
    """Compare `queries` from oversized buckets with all `candidates` in the same bucket."""

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(compare(to_arrays(left), to_arrays(right)))

    return apply_to_tiles(
        JoinSide(queries, "work_id", PART_ROWS),
        JoinSide(candidates, "work_id", PART_ROWS),
        compare_tile,
        schema,
    )
