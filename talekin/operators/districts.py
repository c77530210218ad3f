"""Co-locate seeds with the index cells they probe while minimising shuffled feature data.

Consecutive cells form a logical partition (`district`). A task keeps a partition's members in memory and streams
the seeds that probe it. Rows are assigned to cells map-side and shuffled once, as compressed Arrow batches.

The larger the index, the more partitions a seed probes. When seed replication would be too high, the sides are
swapped: each seed is shuffled once, into a block of seeds from one partition, whose task reads the cells they probe.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from talekin.functions.arrays import batches_to_tables
from talekin.runtime import materialize

# Maps a batch to parallel arrays of row indices and cells, one entry per probe, with each row's nearest cell first.
LocateFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
# Compares seeds against chunks of candidate members and returns the results for the selected pairs.
CompareFn = Callable[[pa.Table, Iterable[pa.Table]], pa.Table]

# A hot partition gets an extra task for roughly this many seeds per member, which bounds its replication cost.
SEEDS_PER_MEMBER = 3
SEED_BATCH_SIZE = 8_192
# Above this replication factor, shuffling and materializing both sides once moves fewer bytes.
MAX_REPLICATION_FACTOR = 3
SEEDS_PER_BLOCK = 32_768
VISITS_PER_BLOCK = 1 << 21
# Limits the blocks per job, since each block adds a scan to the query plan.
BLOCKS_PER_CORE = 8

_SHUFFLE_SCHEMA = pa.schema(
    {"task": pa.int32(), "is_seed": pa.bool_(), "rows": pa.binary()}
)
_STORAGE_SCHEMA = pa.schema(
    {
        "is_seed": pa.bool_(),
        "rows": pa.binary(),
        "cells": pa.list_(pa.int64()),
        "folder": pa.int64(),
    }
)


class Routed(NamedTuple):
    """Rows and a function assigning them to cells. `visits` holds the assignments as narrow rows, for task sizing."""

    rows: DataFrame
    visits: DataFrame
    locate: LocateFn

    @classmethod
    def by_column(cls, df: DataFrame) -> "Routed":
        """Route each row to the single cell in its `cell` column."""
        return cls(
            df,
            df.select("cell"),
            lambda batch: (np.arange(batch.num_rows), batch["cell"].to_numpy()),
        )

    @classmethod
    def by_join(cls, seeds: DataFrame, routes: DataFrame) -> "Routed":
        """Route each seed to every `cell` listed for its `seed_id` in `routes`, ordered by `rank`."""
        nearest_first = F.array_distinct(
            F.sort_array(F.collect_set(F.struct("rank", "cell")))["cell"]
        )
        cell_lists = routes.groupBy("seed_id").agg(nearest_first.alias("stops"))
        return cls(seeds.join(cell_lists, "seed_id"), routes, listed_stops)


def listed_stops(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the `stops` column into parallel arrays of row indices and cells."""
    cell_lists = batch["stops"].combine_chunks()
    return cell_lists.value_parent_indices().to_numpy(), cell_lists.flatten().to_numpy()


class _PartitionLayout(NamedTuple):
    """The partition (`district`) of each of the non-empty `cells`, and the task grid of each partition."""

    cells: np.ndarray
    district: np.ndarray
    grids: dict[int, np.ndarray]


class _PartitionStats(NamedTuple):
    """The partition (`district`) of each of the non-empty `cells`, and the target partition `size`.

    `members` and `visitors` are the member count and approximate seed count of each probed partition. `natives`
    counts seeds by the partition of their nearest cell, or -1 if that cell is empty. `visits` is the total probe count.
    """

    cells: np.ndarray
    district: np.ndarray
    size: int
    members: dict[int, float]
    visitors: dict[int, int]
    natives: dict[int, int]
    visits: int


def compare_by_partition(
    seeds: Sequence[Routed],
    members: Routed,
    key: str,
    members_per_task: int,
    compare: CompareFn,
    schema: str,
) -> DataFrame:
    """Run `compare` so that each seed is paired exactly once with every member of the cells it probes.

    Members are identified by `key`. Both sides are passed to `compare` with their cells in `stops`.
    The seeds' `visits` must have `seed_id`, `cell` and `rank` columns.
    """
    traffic = _compute_partition_stats(
        reduce(DataFrame.union, (group.visits for group in seeds)),
        members.visits,
        members_per_task,
    )
    num_rows = max(sum(traffic.natives.values()), sum(traffic.members.values()))
    exceeds_replication_limit = sum(traffic.visitors.values()) > max(
        MAX_REPLICATION_FACTOR * num_rows, members_per_task
    )
    strategy = (
        _compare_by_fetching_cells
        if exceeds_replication_limit
        else _compare_by_replicating_seeds
    )
    return strategy(seeds, members, key, traffic, members_per_task, compare, schema)


def _compare_by_replicating_seeds(
    seeds: Sequence[Routed],
    members: Routed,
    key: str,
    traffic: _PartitionStats,
    per_task: int,
    compare: CompareFn,
    schema: str,
) -> DataFrame:
    """Replicate each seed to the partitions it probes, whose tasks keep the members in memory."""
    replica_counts = {
        partition_id: round(count / traffic.size / SEEDS_PER_MEMBER)
        for partition_id, count in traffic.visitors.items()
    }
    layout = _plan_task_grids(traffic, per_task, replica_counts)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_task = buffered_members = None
        for (task, is_seed), packed_rows in groupby(
            _iter_packed_rows(batches), itemgetter(0, 1)
        ):
            tables = (_deserialize_table(payload) for _, _, payload in packed_rows)
            if not is_seed:
                buffered_task = task
                buffered_members = pa.concat_tables(tables).combine_chunks()
            elif task == buffered_task:
                for seed_batch in _coalesce_tables(tables, SEED_BATCH_SIZE):
                    yield from compare(seed_batch, [buffered_members]).to_batches()

    sides = [
        _pack_by_task(members, key, layout, False),
        *(_pack_by_task(group, "seed_id", layout, True) for group in seeds),
    ]
    num_tasks = max(1, sum(grid.size for grid in layout.grids.values()))
    shuffled = reduce(DataFrame.union, sides).repartitionById(num_tasks, "task")
    return shuffled.sortWithinPartitions("task", "is_seed").mapInArrow(
        compare_batches, schema
    )


def _compare_by_fetching_cells(
    seeds: Sequence[Routed],
    members: Routed,
    key: str,
    traffic: _PartitionStats,
    per_task: int,
    compare: CompareFn,
    schema: str,
) -> DataFrame:
    """Keep one block of seeds in memory per task and stream the cells they probe."""
    locators = [group.locate for group in seeds]
    stored = _store(seeds, members, key, traffic, per_task)

    def read_folders(folders: Iterable[int]) -> DataFrame:
        return (
            stored.where(f"folder IN ({', '.join(map(str, folders))})")
            .select("is_seed", "rows")
            .coalesce(1)
        )

    def read_block_and_cells(folder: int, cells: list[int]) -> DataFrame:
        combined = read_folders([folder]).union(read_folders(cells)).coalesce(1)
        # Use coalesce(2) because a union of DataFrames known to have one partition each would run as a single task.
        return combined.withColumn("task", F.lit(folder)).coalesce(2)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_task = buffered_seeds = None
        for (task, is_seed), packed_rows in groupby(
            _iter_packed_rows(batches), itemgetter(0, 1)
        ):
            tables = (_deserialize_table(payload) for _, _, payload in packed_rows)
            if is_seed:
                buffered_task = task
                buffered_seeds = pa.concat_tables(
                    _assign_probe_cells(table, locators) for table in tables
                ).combine_chunks()
            elif task == buffered_task:
                yield from compare(buffered_seeds, tables).to_batches()
            else:
                raise RuntimeError("cells were read ahead of the seeds that visit them")

    def compare_blocks(folders: list[int]) -> DataFrame:
        probed_cells = blocks.where(F.col("folder").isin(folders)).select(
            "folder", F.explode("cells").alias("cell")
        )
        scans = (
            read_block_and_cells(*block)
            for block in probed_cells.groupBy("folder")
            .agg(F.collect_set("cell"))
            .collect()
        )
        return reduce(DataFrame.union, scans).mapInArrow(compare_batches, schema)

    blocks = stored.where("folder < 0")
    blocks_per_job = (
        BLOCKS_PER_CORE * stored.sparkSession.sparkContext.defaultParallelism
    )
    folders = sorted(
        folder for (folder,) in blocks.select("folder").distinct().collect()
    )
    if len(folders) <= blocks_per_job:
        return compare_blocks(folders)
    results = [
        materialize(compare_blocks(folders[start : start + blocks_per_job]))
        for start in range(0, len(folders), blocks_per_job)
    ]
    return reduce(DataFrame.union, results)


def _store(
    seeds: Sequence[Routed],
    members: Routed,
    key: str,
    traffic: _PartitionStats,
    per_task: int,
) -> DataFrame:
    """Materialize each row once, partitioned by `folder`: the cell for members, a negative block id for seeds.

    Each serialized seed batch lists the `cells` it probes.
    """
    layout = _plan_task_grids(traffic, per_task, {})
    locators = [group.locate for group in seeds]
    block_size = min(
        traffic.size,
        SEEDS_PER_BLOCK,
        VISITS_PER_BLOCK * sum(traffic.natives.values()) / traffic.visits,
    )
    blocks = {}
    num_tasks = sum(grid.size for grid in layout.grids.values())
    for partition_id in (-1, *layout.grids):
        blocks[partition_id] = num_tasks + np.arange(
            max(1, round(traffic.natives.get(partition_id, 0) / block_size))
        )
        num_tasks += len(blocks[partition_id])

    def assign_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (task, is_seed), packed_rows in groupby(
            _iter_packed_rows(batches), itemgetter(0, 1)
        ):
            tables = (_deserialize_table(payload) for _, _, payload in packed_rows)
            if is_seed:
                for seed_batch in _coalesce_tables(tables, SEED_BATCH_SIZE):
                    cells = np.unique(
                        listed_stops(_assign_probe_cells(seed_batch, locators))[1]
                    )
                    yield pa.record_batch(
                        [[True], [_serialize_table(seed_batch)], [cells], [-1 - task]],
                        _STORAGE_SCHEMA,
                    )
            else:
                task_members = pa.concat_tables(tables).combine_chunks()
                row_indices, member_cells = listed_stops(task_members)
                for cell in np.unique(member_cells):
                    serialized = _serialize_table(
                        task_members.take(row_indices[member_cells == cell])
                    )
                    yield pa.record_batch(
                        [[False], [serialized], [[]], [cell]], _STORAGE_SCHEMA
                    )

    packed_seeds = (
        _pack_seeds_by_block(group, group_id, layout, blocks)
        for group_id, group in enumerate(seeds)
    )
    shuffled = reduce(
        DataFrame.union, packed_seeds, _pack_by_task(members, key, layout, False)
    ).repartitionById(num_tasks, "task")
    return materialize(
        shuffled.mapInArrow(assign_folders, from_arrow_schema(_STORAGE_SCHEMA)),
        "folder",
    )


def _compute_partition_stats(
    routes: DataFrame, member_cells: DataFrame, members_per_task: int
) -> _PartitionStats:
    """Group cells into partitions and count their members and seeds.

    Partitions are sized to fill a task, unless that would leave cores idle. Only counts are collected to the driver.
    """
    spark = member_cells.sparkSession
    cell_counts = member_cells.groupBy("cell").count().toArrow().sort_by("cell")
    cells = cell_counts["cell"].to_numpy()
    cell_sizes = cell_counts["count"].to_numpy()
    target_size = max(
        1,
        min(
            members_per_task,
            math.ceil(cell_sizes.sum() / spark.sparkContext.defaultParallelism),
        ),
    )
    partition_ids = (np.cumsum(cell_sizes) - cell_sizes) // target_size
    partition_lookup = spark.createDataFrame(
        pa.table({"cell": cells, "district": partition_ids})
    )
    by_partition = (
        routes.join(F.broadcast(partition_lookup), "cell", "left")
        .fillna({"district": -1})
        .groupBy("district")
    )
    stats = by_partition.agg(
        F.approx_count_distinct("seed_id"), F.expr("count_if(rank = 1)"), F.count("*")
    ).collect()
    seed_counts = {
        partition_id: count
        for partition_id, count, _, _ in sorted(stats)
        if partition_id >= 0
    }
    member_counts = dict(
        zip(seed_counts, np.bincount(partition_ids, cell_sizes)[list(seed_counts)])
    )
    nearest_seed_counts = {partition_id: count for partition_id, _, count, _ in stats}
    return _PartitionStats(
        cells,
        partition_ids,
        target_size,
        member_counts,
        seed_counts,
        nearest_seed_counts,
        sum(probes for *_, probes in stats),
    )


def _plan_task_grids(
    traffic: _PartitionStats, members_per_task: int, replica_counts: dict[int, int]
) -> _PartitionLayout:
    """Build a task grid for each probed partition: a row per replica (at least one) and a column per member shard."""
    grids, num_tasks = {}, 0
    for partition_id, num_members in traffic.members.items():
        shape = max(1, replica_counts.get(partition_id, 1)), max(
            1, round(num_members / members_per_task)
        )
        grids[partition_id] = num_tasks + np.arange(math.prod(shape)).reshape(shape)
        num_tasks += math.prod(shape)
    is_probed = np.isin(traffic.district, list(grids))
    return _PartitionLayout(
        traffic.cells[is_probed], traffic.district[is_probed], grids
    )


def _pack_by_task(
    side: Routed, key: str, layout: _PartitionLayout, is_seed: bool
) -> DataFrame:
    """Serialize each batch's `rows` by `task`, replicating seeds across one grid row and members across one column."""
    locate = side.locate

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_to_tables(batches):
            row_indices, cells = locate(batch)
            in_layout = np.isin(cells, layout.cells)
            row_indices = row_indices[in_layout]
            cells = cells[in_layout]
            partition_ids = layout.district[np.searchsorted(layout.cells, cells)]
            hashes = batch["_draw"].to_numpy()[row_indices]
            features = batch.drop_columns(["_draw"])
            for partition_id in np.unique(partition_ids):
                grid = layout.grids[partition_id]
                probes = np.flatnonzero(partition_ids == partition_id)
                tasks_by_bucket = grid if is_seed else grid.T
                buckets = hashes[probes] % len(tasks_by_bucket)
                for bucket in np.unique(buckets):
                    bucket_probes = probes[buckets == bucket]
                    serialized = _serialize_table(
                        _with_cell_lists(
                            features, row_indices[bucket_probes], cells[bucket_probes]
                        )
                    )
                    yield from (
                        pa.record_batch(
                            [[task], [is_seed], [serialized]], _SHUFFLE_SCHEMA
                        )
                        for task in tasks_by_bucket[bucket]
                    )

    return side.rows.withColumn("_draw", F.xxhash64(key)).mapInArrow(
        pack_batches, from_arrow_schema(_SHUFFLE_SCHEMA)
    )


def _pack_seeds_by_block(
    seeds: Routed,
    group_id: int,
    layout: _PartitionLayout,
    blocks: dict[int, np.ndarray],
) -> DataFrame:
    """Serialize each seed into one of the `blocks` of its nearest cell's partition. `group_id` selects its locator."""
    locate = seeds.locate

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_to_tables(batches):
            row_indices, cells = locate(batch)
            seed_indices, nearest = np.unique(row_indices, return_index=True)
            partition_ids = np.full(len(seed_indices), -1)
            in_layout = np.isin(cells[nearest], layout.cells)
            partition_ids[in_layout] = layout.district[
                np.searchsorted(layout.cells, cells[nearest][in_layout])
            ]
            hashes = batch["_draw"].to_numpy()[seed_indices]
            features = batch.drop_columns(["_draw"])
            for part_id in np.unique(partition_ids):
                part_indices = seed_indices[partition_ids == part_id]
                tasks = blocks[part_id][
                    hashes[partition_ids == part_id] % len(blocks[part_id])
                ]
                for task in np.unique(tasks):
                    serialized = _serialize_table(
                        features.take(part_indices[tasks == task])
                    )
                    yield pa.record_batch(
                        [[task], [True], [serialized]], _SHUFFLE_SCHEMA
                    )

    hashed_seeds = seeds.rows.withColumns(
        {"_draw": F.xxhash64("seed_id"), "_group": F.lit(group_id)}
    )
    return hashed_seeds.mapInArrow(pack_batches, from_arrow_schema(_SHUFFLE_SCHEMA))


def _assign_probe_cells(seeds: pa.Table, locators: Sequence[LocateFn]) -> pa.Table:
    """Return a block's seeds with all the cells they probe in `stops`."""
    group_ids = seeds["_group"].to_numpy()
    features = seeds.drop_columns(["_group"])
    groups = (
        (features.filter(group_ids == group_id), locators[group_id])
        for group_id in np.unique(group_ids)
    )
    return pa.concat_tables(
        _with_cell_lists(table, *locate(table)) for table, locate in groups
    )


def _iter_packed_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.BinaryScalar]]:
    for batch in batches:
        yield from zip(
            batch["task"].to_pylist(), batch["is_seed"].to_pylist(), batch["rows"]
        )


def _with_cell_lists(
    batch: pa.Table, row_indices: np.ndarray, cells: np.ndarray
) -> pa.Table:
    """Return each referenced row once, with its cells collected into `stops`. `row_indices` must be sorted."""
    unique_indices, offsets = np.unique(row_indices, return_index=True)
    cell_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(row_indices)).astype(np.int32), cells
    )
    columns = [name for name in batch.column_names if name not in ("cell", "stops")]
    return batch.select(columns).take(unique_indices).append_column("stops", cell_lists)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _coalesce_tables(
    tables: Iterable[pa.Table], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate small tables into tables of roughly `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += table.num_rows
        if buffered_rows >= target_rows:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_rows = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()
