"""Streaming aggregations over the raw zone, backed by Spark's state store."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import batches_to_tables
from talekin.functions.records import write_id
from talekin.functions.times import days_between, to_utc_date
from talekin.operators import raw
from talekin.sources.store import VersionedStore, TableSpec
from talekin.streaming.runner import upsert_stream

DAILY_COUNTS = TableSpec(
    {
        "write_date": "date",
        "writes": "bigint",
        "rejected": "bigint",
        "work_count": "bigint",
    },
    key=("write_date",),
)
KUDOS_GAINS = TableSpec(
    {
        "work_id": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "first_kudos": "int",
        "last_kudos": "int",
        "gain_per_day": "double",
    },
    key=("work_id",),
)


def count_landings(objects: DataFrame, root: str) -> DataFrame:
    """Maintain exact counts of writes, rejected writes and distinct works per UTC day.

    Each write emits one event keyed by write ID and, if valid, another keyed by work ID, so a single
    deduplication supports both distinct counts.
    """
    writes_df = raw.parse_writes(objects).withColumns(
        {"write_date": to_utc_date("last_modified"), "write_id": write_id()}
    )
    events_df = writes_df.selectExpr(
        "write_date",
        """stack(2,
            IF(reason IS NULL, 'valid', 'rejected'), write_id,
            'work', IF(reason IS NULL, CAST(string(work_id) AS binary), NULL)
        ) AS (kind, subject)""",
    ).where("subject IS NOT NULL")
    daily_counts_df = (
        events_df.mapInArrow(_deduplicate_per_batch, events_df.schema)
        .dropDuplicates()
        .groupBy("write_date")
        .agg(
            F.expr("count_if(kind != 'work') AS writes"),
            F.expr("count_if(kind = 'rejected') AS rejected"),
            F.expr("count_if(kind = 'work') AS work_count"),
        )
    )
    return upsert_stream(
        daily_counts_df,
        VersionedStore(objects.sparkSession, root, {"daily_counts": DAILY_COUNTS}),
        "daily_counts",
    )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows locally before the shuffle.

    Streaming deduplication has no map-side step, so a hot `work_id` would otherwise overload one task.
    """
    for table in batches_to_tables(batches):
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def track_kudos(objects: DataFrame, root: str) -> DataFrame:
    """Track each work's kudos gained per day between its first and last observations.

    Only works observed at two or more distinct timestamps are included.
    """
    first_last_df = (
        raw.valid(raw.parse_writes(objects))
        .where("kudos IS NOT NULL")
        .groupBy("work_id")
        .agg(
            F.expr(
                "min(struct(last_modified, -CAST(kudos AS bigint), kudos)) AS earliest"
            ),
            F.expr("max(struct(last_modified, kudos)) AS latest"),
        )
    )
    intervals_df = first_last_df.selectExpr(
        "work_id",
        "earliest.last_modified AS first_at",
        "latest.last_modified AS last_at",
        "earliest.kudos AS first_kudos",
        "latest.kudos AS last_kudos",
    ).where("first_at < last_at")
    kudos_gain = F.col("last_kudos").cast("bigint") - F.col("first_kudos")
    gains_df = intervals_df.withColumn(
        "gain_per_day", kudos_gain / days_between("first_at", "last_at")
    )
    return upsert_stream(
        gains_df,
        VersionedStore(objects.sparkSession, root, {"kudos_gains": KUDOS_GAINS}),
        "kudos_gains",
    )
