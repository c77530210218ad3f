"""Reconstruct the content history of works (SCD Type 2) from the writes that upserts overwrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talekin.operators.ordering import first_per_group, range_partition_rows

# A change in any of these columns starts a new version; changes in counters such as kudos do not.
CONTENT_COLUMNS = (
    "title",
    "summary",
    "tags",
    "rating",
    "words",
    "num_chapters",
    "complete",
)


def build_version_history(writes: DataFrame) -> DataFrame:
    """Return one row per work and `version`, with its content and validity interval.

    Writes can be heavily skewed towards one work, so no window spans all of a work's writes. Versions are
    detected within range partitions (slices), then merged using one summary row per work and slice.
    """
    deduplicated = first_per_group(
        writes, ["work_id", "last_modified"], [F.desc("body")]
    )
    content = F.struct(*CONTENT_COLUMNS).alias("content")
    timeline = deduplicated.select(
        "work_id", F.col("last_modified").alias("valid_from"), content
    )
    runs = _find_run_starts(range_partition_rows(timeline, ["work_id", "valid_from"]))
    return (
        runs.join(_resolve_slice_boundaries(runs), ["work_id", "slice"])
        .where("run > carried_over")
        .selectExpr(
            "work_id",
            "CAST(earlier_versions + run - carried_over AS int) AS version",
            "valid_from",
            "coalesce(next_run_from, next_slice_from) AS valid_to",
            "content.*",
        )
    )


def _find_run_starts(timeline: DataFrame) -> DataFrame:
    """Return the first write of each run of identical content, numbered within its work and slice."""
    slice_window = Window.partitionBy("work_id", "slice").orderBy("valid_from")
    flagged = timeline.withColumn(
        "repeats", F.lag("content").over(slice_window).eqNullSafe(F.col("content"))
    )
    return flagged.where("NOT repeats").withColumns(
        {
            "run": F.row_number().over(slice_window),
            "next_run_from": F.lead("valid_from").over(slice_window),
        }
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return the values needed to merge runs across slice boundaries, per work and slice.

    `carried_over` is 1 if the first run continues from the previous slice, `earlier_versions` counts the versions
    in preceding slices, and `next_slice_from` is the start time of the first new version in any later slice.
    """
    slices = runs.groupBy("work_id", "slice").agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct("content", "valid_from", "next_run_from"), "run").alias(
            "opening"
        ),
        F.max_by("content", "run").alias("closing"),
    )
    work_window = Window.partitionBy("work_id").orderBy("slice")
    later_slices_window = (
        Window.partitionBy("work_id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_over = (
        F.lag("closing")
        .over(work_window)
        .eqNullSafe(F.col("opening.content"))
        .cast("int")
    )
    num_versions = F.expr("runs - carried_over")
    first_version_from = F.expr(
        "IF(carried_over = 1, opening.next_run_from, opening.valid_from)"
    )
    return slices.withColumn("carried_over", carried_over).select(
        "work_id",
        "slice",
        "carried_over",
        (F.sum(num_versions).over(work_window) - num_versions).alias(
            "earlier_versions"
        ),
        F.min(first_version_from).over(later_slices_window).alias("next_slice_from"),
    )
