"""Queries for listing, parsing, deduplicating and compacting the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from talekin.operators import audits, history, raw
from talekin.plans import landing
from talekin.queries.common import WEEKLY_RUN, create_scratch_workspace
from talekin.runtime import create_scratch_folder
from talekin.schemas import RECORD_SCHEMA
from talekin.sources.export import ExportReader
from talekin.sources.raw_zone import RawZone


def _read_raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    return ExportReader(spark, folder).read("raw_objects")


def raw_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each object key under the works prefix with its work ID, last modified time and freshness flag."""
    return raw.build_manifest(_read_raw_objects(spark, folder), WEEKLY_RUN.fresh_after)


def raw_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct valid writes, parsed into typed columns."""
    return raw.valid(
        raw.parse_writes(_read_raw_objects(spark, folder).distinct())
    ).drop("body")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid writes and return them with their rejection reasons.

    The reason is the first of 'bad_key', 'bad_json', 'no_work_id' and 'bad_value' that applies.
    """
    store = create_scratch_workspace(ExportReader(spark, folder)).quarantine
    rejected_df, _, counts = landing.materialize_parsed(
        raw.rejected(raw.parse_writes(_read_raw_objects(spark, folder)))
    )
    landing.quarantine(rejected_df, counts, store)
    return store.latest().read("rejected_writes").drop("write_id")


def latest_per_work(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record from each work's latest valid write."""
    return raw.get_current_records(_read_raw_objects(spark, folder)).selectExpr(
        *RECORD_SCHEMA, "last_modified"
    )


def raw_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the current record, if any, for each requested work."""
    return raw.fetch_records(
        ExportReader(spark, folder).read("work_requests"),
        _read_raw_objects(spark, folder),
    )


def unloaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that aged out of the weekly load window without being loaded into the works table.

    Skipped or failed runs cause these gaps. A rebuild or the streaming refresh backfills them.
    """
    works_df = ExportReader(spark, folder).read("works")
    return audits.find_missed_records(
        works_df,
        raw.get_current_records(_read_raw_objects(spark, folder)),
        WEEKLY_RUN.fresh_after,
    )


def work_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's content versions with their validity intervals (SCD Type 2).

    The tables store only the latest values, but the raw zone retains every write.
    """
    return history.build_version_history(
        raw.valid(raw.parse_writes(_read_raw_objects(spark, folder)))
    )


def compact_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw zone into a new zone with one write per work and return its contents.

    Superseded writes accumulate in the append-only zone. Compaction yields the same current records with less to scan.
    """
    workspace = create_scratch_workspace(ExportReader(spark, folder), "raw_objects")
    target_zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    landing.compact(workspace.raw_zone, target_zone, workspace.quarantine)
    return target_zone.lines().select(
        "work_id", "object_key", "last_modified", "write_date", "body", "superseded"
    )
