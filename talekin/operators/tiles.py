"""Cogroup two DataFrames by cell, in tiles of bounded size."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.runtime import materialize

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]

_TILE_KEYS = ("cell", "left_part", "right_part")


class JoinSide(NamedTuple):
    """Rows with a `cell` column, the key hashed to split an oversized cell, and the target row count per tile."""

    rows: DataFrame
    key: str
    tile_rows: int


def apply_to_tiles(
    left: JoinSide, right: JoinSide, compare: CompareFn, schema: str
) -> DataFrame:
    """Apply `compare` so that every left row is compared with every right row in its cell exactly once.

    An oversized cell is split into a grid of tiles, with about `tile_rows` rows per side, that run as separate
    tasks. The cross product is never materialized as rows: only the output of `compare` is emitted.
    """
    cell_rows = left.rows.selectExpr("cell", "true AS is_left").union(
        right.rows.selectExpr("cell", "false")
    )
    grid = materialize(
        cell_rows.groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(is_left) / {left.tile_rows}) AS left_parts"),
            F.expr(f"ceil(count_if(NOT is_left) / {right.tile_rows}) AS right_parts"),
        )
        .where("left_parts > 0 AND right_parts > 0")
    )

    def assign_tiles(side: JoinSide, prefix: str, other_prefix: str) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return side.rows.join(grid, "cell").selectExpr(
            *(f"`{name}` AS `{name}`" for name in side.rows.columns),
            f"pmod(xxhash64(cell, `{side.key}`), {prefix}_parts) AS {prefix}_part",
            f"explode(sequence(0L, {other_prefix}_parts - 1)) AS {other_prefix}_part",
        )

    def compare_unless_empty(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            compare(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else pa.table({})
        )

    cogrouped = (
        assign_tiles(left, "left", "right")
        .groupBy(*_TILE_KEYS)
        .cogroup(assign_tiles(right, "right", "left").groupBy(*_TILE_KEYS))
    )
    return cogrouped.applyInArrow(compare_unless_empty, schema)
