"""Ranking and row numbering that avoid sending a whole table or skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talekin.runtime import materialize

SortOrder = Sequence[Column | str]

# Largest top-N result that is ranked in a single task.
MAX_ROWS_IN_ONE_TASK = 100_000

# Config key for the largest per-group limit that Spark applies before the shuffle.
_GROUP_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    count: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1.

    Spark applies a constant row number limit both before and after the shuffle, so even a skewed group
    shuffles only `count` rows per input partition. This only applies to small limits; larger ones
    use range partitioning instead, which splits a large group across partitions.
    """
    if count > int(rows.sparkSession.conf.get(_GROUP_LIMIT)):
        numbered = add_global_row_number(rows, [*group, *order], name).withColumn(
            "_group", F.struct(*group)
        )
        group_starts = materialize(
            numbered.groupBy("_group").agg(F.min(name).alias("_first"))
        )
        rank = F.col(name) - F.col("_first") + 1
        top_rows = numbered.join(group_starts, "_group").where(rank <= count)
        return top_rows.withColumn(name, rank.cast("int")).drop("_group", "_first")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, rank).where(f"`{name}` <= {count}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    return top_per_group(rows, group, order, 1, "_position").drop("_position")


def range_partition_rows(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows into sorted partitions of roughly equal size.

    Adds `slice`, the partition ID, which follows the sort order, and `place`, a row ID that is consecutive
    within a partition. The result is materialised so that all consumers see the same partition boundaries.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def add_global_row_number(
    rows: DataFrame, order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Number all rows from 1. `order` must have no ties. The global window processes only one row per partition."""
    partitioned = range_partition_rows(rows, order)
    partition_stats = partitioned.groupBy("slice").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    offsets = partition_stats.selectExpr(
        "slice", "sum(size) OVER (ORDER BY slice) - last_place AS shift"
    )
    numbered = partitioned.join(F.broadcast(offsets), "slice").withColumn(
        name, F.expr("place + shift")
    )
    return numbered.drop("slice", "place", "shift")


def get_top_n_rows(
    rows: DataFrame, order: SortOrder, count: int, name: str = "rank"
) -> DataFrame:
    """Return the first `count` rows, numbered from 1. `order` must have no ties."""
    if count > MAX_ROWS_IN_ONE_TASK:
        return (
            add_global_row_number(rows, order, name)
            .where(F.col(name) <= count)
            .withColumn(name, F.col(name).cast("int"))
        )
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def with_next_row(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add the following row in sort order as the struct `next`. The last row is dropped."""
    numbered = add_global_row_number(rows, order, "_position")
    next_rows = numbered.select(
        (F.col("_position") - 1).alias("_position"),
        F.struct(*rows.columns).alias("next"),
    )
    return numbered.join(next_rows, "_position").drop("_position")
