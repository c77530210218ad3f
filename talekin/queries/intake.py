"""Queries for searching the catalog, selecting the weekly intake and landing it in the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from talekin.operators import catalog, raw
from talekin.plans import landing, weekly
from talekin.queries.common import WEEKLY_RUN, create_scratch_workspace
from talekin.sources.export import ExportReader


def _read_current_works(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.current_works(ExportReader(spark, folder).read("source_works"))


def shape_record(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the latest snapshot of each English work into a raw record."""
    return catalog.shape_records(
        catalog.in_language(_read_current_works(spark, folder), WEEKLY_RUN.language)
    )


def search_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of works for the configured pairing, most popular first, with the total match count."""
    page_df = catalog.search_page(
        _read_current_works(spark, folder), WEEKLY_RUN.pairing, page=2
    )
    return page_df.select(
        "rank", "work_id", "title", "language", "kudos", "total_results"
    )


def preview_works(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of the English works among the top 20 search results.

    This previews an intake without writing to the raw zone.
    """
    return catalog.preview(
        ExportReader(spark, folder).read("source_works"),
        WEEKLY_RUN.pairing,
        WEEKLY_RUN.language,
    )


def refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairing's works that are new or have not been landed in the last seven days.

    Counters such as kudos go stale, so a work is refetched once its latest write is a week old.
    """
    writes_df = ExportReader(spark, folder).read("raw_objects")
    candidates_df = catalog.refresh_candidates(
        _read_current_works(spark, folder),
        writes_df,
        WEEKLY_RUN.pairing,
        WEEKLY_RUN.fresh_after,
    )
    return candidates_df.select(
        "work_id", "language", "kudos", "state", "last_modified"
    )


def capped_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 5,000 most popular English candidates as the weekly intake.

    The cap limits a run's load on the source site. It is applied after all filters, so excluded works do not count.
    """
    intake_df = catalog.choose_intake(
        _read_current_works(spark, folder),
        ExportReader(spark, folder).read("raw_objects"),
        WEEKLY_RUN,
    )
    return intake_df.select("rank", "work_id", "kudos", "state")


def land_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly intake to the raw zone as JSON, then read it back as parsed records."""
    export = ExportReader(spark, folder)
    raw_zone = create_scratch_workspace(export, "raw_objects").raw_zone
    landing.land(export.read("source_works"), raw_zone, WEEKLY_RUN)
    return raw.valid(raw.parse_writes(raw_zone.lines())).drop("body")


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that the weekly run would match, land, reject, load and embed.

    This is a dry run: nothing is written.
    """
    export = ExportReader(spark, folder)
    return weekly.dry_run(
        export.read("source_works"),
        export.read("raw_objects"),
        export.read("works"),
        WEEKLY_RUN,
    )
