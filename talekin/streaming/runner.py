"""Run streaming queries that write to a versioned store."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from talekin.runtime import releasing_steps
from talekin.sources.store import VersionedStore, Version


def process_available_batches(
    stream: DataFrame,
    store: VersionedStore,
    job_name: str,
    handler: Callable[[DataFrame], object],
    mode: str = "append",
) -> Version:
    """Process all available micro-batches, then return the store's latest version.

    The job's checkpoint is kept inside the store, so the two can only be moved or dropped together.
    """

    @releasing_steps()
    def process_batch(batch: DataFrame, _: int) -> None:
        handler(batch)

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", (store.root / "checkpoints" / job_name).path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.latest()


def upsert_stream(
    changed_rows: DataFrame, store: VersionedStore, table: str
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table and return that table."""

    def upsert_batch(batch: DataFrame) -> None:
        draft = store.latest().edit()
        draft.upsert(table, batch)
        draft.publish()

    store.create()
    return process_available_batches(
        changed_rows, store, table, upsert_batch, mode="update"
    ).read(table)
