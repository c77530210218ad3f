"""Data quality and reconciliation reports for the tables, the raw zone and the vectors."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from talekin.functions.tags import join_tag_names
from talekin.functions.vectors import is_zero, payload
from talekin.operators.corpus import join_links_to_tags, filter_by_work_ids
from talekin.operators.lookups import lookup_join
from talekin.operators.raw import is_fresh
from talekin.operators.upserts import parse_tag_names
from talekin.runtime import repartition_by_row_count, materialize
from talekin.schemas import DISPLAY_COLUMNS, WORK_VALUE_COLUMNS
from talekin.sources.tables import Tables

KEYS_PER_TASK = 250_000


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    field_exprs = ", ".join(
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in fields
    )
    return F.expr(f"concat_ws(',', {field_exprs})")


def _work_values_sql(alias: str) -> str:
    return f"struct({', '.join(WORK_VALUE_COLUMNS)}) AS {alias}"


def find_integrity_violations(tables: Tables, incoming: DataFrame) -> DataFrame:
    """Report each value that violates a not-null, unique or foreign key constraint, with its `occurrences`.

    The target 'incoming' reports duplicate tags within a record that is about to be loaded.
    """
    incoming_tags = materialize(
        incoming.select("work_id", F.explode(parse_tag_names(incoming)))
    )
    row_counts = {
        name: df.count()
        for name, df in (tables._asdict() | {"incoming": incoming_tags}).items()
    }

    def group_by_keys(df: DataFrame, table: str, *keys: str) -> GroupedData:
        return repartition_by_row_count(
            df, KEYS_PER_TASK, *keys, count=row_counts[table]
        ).groupBy(*keys)

    def select_values(target: str) -> tuple[DataFrame, str]:
        table, column = target.split(".")
        return getattr(tables, table).select(F.col(column).alias("value")), table

    def build_report(violations: DataFrame, rule: str, target: str) -> DataFrame:
        return violations.selectExpr(
            f"IF(value IS NULL, 'not_null', '{rule}') AS rule",
            f"'{target}' AS target",
            "coalesce(CAST(value AS string), '') AS offender",
            "count AS occurrences",
        )

    def check_unique(target: str) -> DataFrame:
        return build_report(
            group_by_keys(*select_values(target), "value")
            .count()
            .where("value IS NULL OR count > 1"),
            "unique",
            target,
        )

    def check_foreign_key(target: str, parent: str) -> DataFrame:
        (foreign_keys, table), (parent_keys, _) = select_values(target), select_values(
            parent
        )
        # Foreign keys repeat, so pre-aggregate by input partition to keep a hot key from overloading one task.
        partial_counts = group_by_keys(
            foreign_keys.withColumn("split", F.spark_partition_id()),
            table,
            "value",
            "split",
        ).count()
        combined = partial_counts.selectExpr(
            "value", "count", "false AS is_known"
        ).union(parent_keys.selectExpr("value", "0", "true"))
        totals = group_by_keys(combined, table, "value").agg(
            F.sum("count").alias("count"), F.max("is_known").alias("is_known")
        )
        return build_report(
            totals.where("count > 0 AND (value IS NULL OR NOT is_known)"),
            "foreign_key",
            target,
        )

    def check_unique_pairs(pairs: DataFrame, target: str) -> DataFrame:
        duplicates = (
            group_by_keys(pairs.dropna(), target, *pairs.columns)
            .count()
            .where("count > 1")
        )
        return build_report(
            duplicates.withColumn("value", F.concat_ws(":", *pairs.columns)),
            "unique",
            target,
        )

    reports = [
        *map(
            check_unique,
            ("works.id", "works.work_id", "tag_names.id", "tag_names.name"),
        ),
        check_foreign_key("work_tags.work_id", "works.work_id"),
        check_foreign_key("work_tags.tag_id", "tag_names.id"),
        check_unique_pairs(tables.work_tags.select("work_id", "tag_id"), "work_tags"),
        check_unique_pairs(incoming_tags, "incoming"),
    ]
    return reduce(DataFrame.unionByName, reports)


def count_rows_and_nulls(tables: Tables) -> DataFrame:
    """Count rows and nulls for every column of the three tables, scanning each table once."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = ", ".join(
            f"struct('{name}' AS column_name, {position} AS position, "
            f"count(*) AS row_count, count_if(`{name}` IS NULL) AS null_count)"
            for position, name in enumerate(df.columns, 1)
        )
        return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
            f"'{table}' AS table_name", "inline(columns)"
        )

    return reduce(
        DataFrame.unionByName,
        (profile_table(table, df) for table, df in tables._asdict().items()),
    )


def preview_load_changes(tables: Tables, records: DataFrame) -> DataFrame:
    """Report the work columns that loading each record would change, and the tags it would add and remove."""
    stored_tags = (
        join_links_to_tags(filter_by_work_ids(tables, records))
        .groupBy("work_id")
        .agg(F.collect_set("name").alias("before"))
    )
    incoming = records.select(
        "work_id",
        F.expr(_work_values_sql("arriving")),
        parse_tag_names(records).alias("listed"),
    )
    joined = (
        lookup_join(
            incoming,
            tables.works.selectExpr("work_id", _work_values_sql("stored")),
            "work_id",
        )
        .join(stored_tags, "work_id", "left")
        .withColumn("before", F.expr("coalesce(before, array())"))
        .withColumn("after", F.expr("IF(array_size(listed) > 0, listed, before)"))
    )
    is_new = F.col("stored").isNull()
    differences = {
        "changed_columns": F.when(is_new, "").otherwise(
            differing_fields("arriving", "stored", WORK_VALUE_COLUMNS)
        ),
        "tags_added": join_tag_names(F.array_except("after", "before")),
        "tags_removed": join_tag_names(F.array_except("before", "after")),
    }
    change_type = (
        F.when(is_new, "inserted")
        .when(F.concat(*differences) == "", "unchanged")
        .otherwise("changed")
    )
    return joined.withColumns(differences).select(
        "work_id", change_type.alias("change"), *differences
    )


def find_missed_records(
    works: DataFrame, records: DataFrame, fresh_after: datetime
) -> DataFrame:
    """Find current records that are too old for the next load but whose stored work is 'missing' or 'differs'."""
    old_records = records.where(~is_fresh(fresh_after)).selectExpr(
        "work_id", "last_modified", _work_values_sql("landed")
    )
    joined = old_records.join(
        works.selectExpr("work_id", _work_values_sql("stored")), "work_id", "left"
    )
    return joined.where("NOT (landed <=> stored)").selectExpr(
        "work_id",
        "last_modified",
        "IF(stored IS NULL, 'missing', 'differs') AS problem",
    )


def find_vector_sync_issues(works: DataFrame, points: DataFrame) -> DataFrame:
    """Find works without a point, orphaned points, zero vectors and stale payloads."""
    expected = works.withColumns(payload()).select(
        "work_id", F.struct(*DISPLAY_COLUMNS).alias("expected")
    )
    stored = points.select(
        "work_id",
        F.struct(*DISPLAY_COLUMNS).alias("stored"),
        is_zero("vector").alias("is_zero"),
    )
    problems_sql = """
        explode(array_compact(array(
            IF(stored IS NULL, 'no_point', NULL),
            IF(expected IS NULL, 'no_work', NULL),
            IF(is_zero, 'zero_vector', NULL),
            IF(expected != stored, 'stale_payload', NULL)
        ))) AS problem"""
    stale_fields = F.when(
        F.col("problem") == "stale_payload",
        differing_fields("expected", "stored", DISPLAY_COLUMNS),
    )
    issues = expected.join(stored, "work_id", "full").selectExpr("*", problems_sql)
    return issues.select(
        "work_id", "problem", stale_fields.otherwise("").alias("stale_fields")
    )


def profile_corpus(works: DataFrame, work_tags: DataFrame) -> DataFrame:
    """Count works per rating, and estimate distinct tags and word-count quantiles with fixed-size sketches."""
    rated_works = works.selectExpr("work_id", "coalesce(rating, '') AS rating", "words")
    work_stats = rated_works.groupBy("rating").agg(
        F.count("*").alias("work_count"),
        F.percentile_approx("words", [0.5, 0.9, 0.99], 2_000).alias("words"),
    )
    tag_stats = (
        work_tags.join(rated_works, "work_id")
        .groupBy("rating")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("tag_id", 14)).alias("distinct_tags")
        )
    )
    return work_stats.join(tag_stats, "rating", "left").selectExpr(
        "rating",
        "work_count",
        "coalesce(distinct_tags, 0) AS distinct_tags",
        "words[0] AS words_p50",
        "words[1] AS words_p90",
        "words[2] AS words_p99",
    )


def audit_id_changes(before: Tables, after: Tables) -> DataFrame:
    """Report each work and tag in `after` as an `entry` with its `id`, `old_id`, `links` count and `state`.

    The state is 'kept' if the entry retains a previous id, 'returned' if it was reinserted with a new id, and
    'new' otherwise. An entry with several ids is reported with the lowest.
    """

    def select_entries(tables: Tables) -> DataFrame:
        works = tables.works.selectExpr(
            "'works' AS table_name", "string(work_id) AS entry", "id", "work_id AS key"
        )
        return works.union(
            tables.tag_names.selectExpr("'tag_names'", "name", "id", "id")
        )

    link_keys = after.work_tags.selectExpr(
        "stack(2, 'works', work_id, 'tag_names', tag_id) AS (table_name, key)"
    )
    with_link_counts = select_entries(after).join(
        link_keys.groupBy(link_keys.columns).count(), link_keys.columns, "left"
    )
    current = with_link_counts.groupBy("table_name", "entry").agg(
        F.min("id").alias("id"), F.sum("count").alias("links")
    )
    previous = (
        select_entries(before)
        .groupBy("table_name", "entry")
        .agg(F.min("id").alias("old_id"), F.max("id").alias("last"))
    )
    state_sql = "CASE WHEN old_id IS NULL THEN 'new' WHEN id <= last THEN 'kept' ELSE 'returned' END AS state"
    joined = current.join(previous, ["table_name", "entry"], "left")
    return joined.selectExpr(
        "table_name", "entry", "id", "old_id", state_sql, "zeroifnull(links) AS links"
    )
