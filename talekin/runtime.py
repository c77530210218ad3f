"""Spark session setup, scratch storage and execution helpers shared by all jobs."""

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talekin.sources.files import TemporaryFolder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text rows are small but expensive to process, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streams have no watermark, so their state is unbounded and may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_INPUT_BYTES_PER_CORE = 32 << 20

# Folders holding the current job's intermediate tables.
_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("steps")


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Their results do not depend on this tuning."""
    builder = SparkSession.builder.appName("talekin").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talekin-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), label).path


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in this context.

    Intended for jobs that publish everything they return.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for temp_folder in temp_folders:
            temp_folder.remove()


@contextmanager
def keeping_steps() -> Iterator[None]:
    """Exclude tables written in this context from cleanup by an enclosing `releasing_steps`."""
    token = _temp_folders.set([])
    try:
        yield
    finally:
        _temp_folders.reset(token)


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute a frame once, into a table under `spark.checkpoint.dir` that survives the loss of executors.

    Later steps read only the columns they need from it, and Spark knows its true size when it
    decides whether a join may broadcast it. A filter on the columns `folders_by` skips whole folders.
    """
    spark = df.sparkSession
    temp_folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), "step")
    _temp_folders.get([]).append(temp_folder)
    path = f"{temp_folder.path}/rows"
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and count the rows matching each condition during the write, with no extra job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return materialized_df, observation.get


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain file scan, it covers only the columns read."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input or streaming micro-batch across all cores before expensive per-row work.

    A large input already has enough splits and is returned unchanged to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.isStreaming
        or estimate_size_bytes(df) < num_cores * SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(num_cores, *partition_cols) if is_small else df


def repartition_for_reuse(df: DataFrame) -> DataFrame:
    """Repartition and materialize an input for repeated scans if its partitioning would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df
        if 2 * num_nonempty_partitions >= num_cores
        else materialize(df.repartition(num_cores))
    )


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, *partition_cols: str, count: int | None = None
) -> DataFrame:
    """Repartition by key, targeting `rows_per_task` rows per partition. Pass a known row `count` to save a scan.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to group their rows.
    """
    count = df.count() if count is None else count
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, math.ceil(count / rows_per_task)), *partition_cols
    )


def collect_if_small(
    df: DataFrame, max_rows: int, max_bytes: int = 64 << 20
) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds either limit.

    The limits are checked on an executor before any rows reach the driver.
    """

    def enforce_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffered.append(batch)
            num_rows = num_rows + batch.num_rows
            num_bytes = num_bytes + batch.nbytes
            if num_rows > max_rows or num_bytes > max_bytes:
                buffered = [
                    pa.record_batch([pa.nulls(1, batch.schema[0].type)], ["row"])
                ]
                break
        yield from buffered

    # The limit yields a single partition unless the optimizer removes it as redundant, so coalesce as well.
    struct_df = df.limit(max_rows + 1).coalesce(1).select(F.struct("*").alias("row"))
    rows = struct_df.mapInArrow(
        enforce_limits, struct_df.schema.toNullable()
    ).toArrow()["row"]
    return (
        None if rows.null_count else pa.Table.from_struct_array(rows.combine_chunks())
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
