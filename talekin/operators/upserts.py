"""Build the rows to upsert into `works`, `tag_names` and `work_tags` from a batch of records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talekin.functions.tags import split_names
from talekin.functions.times import to_utc_timestamp_ntz
from talekin.operators.lookups import lookup_join
from talekin.schemas import WORK_VALUE_COLUMNS, WORKS_SCHEMA
from talekin.sources.tables import Tables

# New ids are allocated from interleaved sequences, enough of them to balance the load across shuffle partitions.
ID_SEQUENCES_PER_PARTITION = 8


def _generate_id(
    table: DataFrame, high_water_mark: int, key: str, is_new: Column
) -> Column:
    """Generate unique ids above the table's maximum and `high_water_mark`, deterministically by key for safe retries."""
    num_sequences = ID_SEQUENCES_PER_PARTITION * int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sequence = F.pmod(F.xxhash64(key), F.lit(num_sequences))
    offset = (
        F.row_number()
        .over(Window.partitionBy(sequence, is_new).orderBy(key))
        .cast("bigint")
        - 1
    )
    return (
        get_max_id(table, high_water_mark).scalar()
        + 1
        + sequence
        + offset * num_sequences
    )


def get_max_id(table: DataFrame, high_water_mark: int = 0) -> DataFrame:
    """Return one row with the greater of the table's maximum id and `high_water_mark`, which covers deleted ids."""
    return table.select(
        F.greatest(F.max("id"), F.lit(high_water_mark)).alias("highest")
    )


def parse_tag_names(records: DataFrame) -> Column:
    """Parse `tags` into an array, keeping duplicates: split a comma-separated string, or drop an array's nulls."""
    return (
        split_names("tags")
        if dict(records.dtypes)["tags"] == "string"
        else F.array_compact("tags")
    )


def has_tags(records: DataFrame) -> Column:
    return F.coalesce(F.array_size(parse_tag_names(records)) > 0, F.lit(False))


def explode_tag_names(records: DataFrame) -> DataFrame:
    """Return one row of `work_id` and `name` for each distinct tag of each record."""
    return records.select(
        "work_id", F.explode(F.array_distinct(parse_tag_names(records))).alias("name")
    )


def assign_work_ids(
    works: DataFrame, records: DataFrame, run_time: datetime, high_water_mark: int = 0
) -> DataFrame:
    """Assign each record an `id`, `insert_at` and `change`; existing works keep the first two. Only keys are read."""
    joined = lookup_join(
        records.select("work_id"), works.select("work_id", "id", "insert_at"), "work_id"
    )
    is_new = F.col("id").isNull()
    return joined.select(
        "work_id",
        F.coalesce("id", _generate_id(works, high_water_mark, "work_id", is_new)).alias(
            "id"
        ),
        F.when(is_new, to_utc_timestamp_ntz(run_time))
        .otherwise(F.col("insert_at"))
        .alias("insert_at"),
        F.when(is_new, "inserted").otherwise("updated").alias("change"),
    )


def build_work_rows(assigned_ids: DataFrame, records: DataFrame) -> DataFrame:
    """Build the `works` row for each record. All value columns come from the record, including nulls."""
    return (
        records.selectExpr("work_id", *WORK_VALUE_COLUMNS)
        .join(assigned_ids, "work_id")
        .selectExpr(*WORKS_SCHEMA)
    )


def classify_work_changes(works: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each record's `change` to `works` as 'inserted' or 'updated'."""
    joined = lookup_join(
        records.select("work_id"), works.select("work_id", "id"), "work_id"
    )
    return joined.selectExpr(
        "work_id", "IF(id IS NULL, 'inserted', 'updated') AS change"
    )


def with_change_type(works: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each work's `change`, defaulting to 'kept' for unchanged works."""
    joined = works.join(changes.select("work_id", "change"), "work_id", "left")
    return joined.withColumn("change", F.expr("coalesce(change, 'kept')"))


def tag_ids(
    tag_names: DataFrame, incoming_tags: DataFrame, high_water_mark: int = 0
) -> DataFrame:
    """Resolve each distinct `name` to its existing `tag_id`, or generate one and flag it `is_new`."""
    names = incoming_tags.select("name").distinct()
    name_ids = (
        lookup_join(names, tag_names, "name")
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )
    is_new = F.col("id").isNull()
    tag_id = F.coalesce("id", _generate_id(tag_names, high_water_mark, "name", is_new))
    return name_ids.select("name", tag_id.alias("tag_id"), is_new.alias("is_new"))


def drop_orphan_links(work_tags: DataFrame, tag_names: DataFrame) -> DataFrame:
    return work_tags.join(tag_names.selectExpr("id AS tag_id"), "tag_id", "left_semi")


def get_valid_links(work_tags: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Return the links whose tag exists, deduplicated by work and tag name, keeping the lowest tag id."""
    named_links = work_tags.join(tag_names.withColumnRenamed("id", "tag_id"), "tag_id")
    return (
        named_links.groupBy("work_id", "name")
        .agg(F.min("tag_id").alias("tag_id"))
        .drop("name")
    )


def get_used_tags(tables: Tables) -> DataFrame:
    return tables.tag_names.join(
        tables.work_tags.selectExpr("tag_id AS id").distinct(), "id", "left_semi"
    )


def apply_takedowns(tables: Tables, takedowns: DataFrame) -> Tables:
    """Remove the works and tags listed in `takedowns`, and any link whose work or tag is missing."""
    works = tables.works.join(
        takedowns.select("work_id").distinct(), "work_id", "left_anti"
    )
    tag_names = tables.tag_names.join(
        takedowns.selectExpr("tag_id AS id").distinct(), "id", "left_anti"
    )
    return Tables(
        works,
        tag_names,
        drop_orphan_links(tables.work_tags, tag_names).join(
            works, "work_id", "left_semi"
        ),
    )
