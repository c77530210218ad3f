"""Helpers for comparing Spark query results with DuckDB reference SQL."""

import importlib
import inspect
import math
from collections.abc import Callable
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talekin.sources.export import EXPORTED_TABLES

MODULES_WITH_SQL = "intake raw_zone loads texts model recommending embedding streams stages upkeep".split()

# Columns omitted by a SQL statement, keyed by the suffix of its name.
IGNORED_COLUMNS_BY_SUFFIX = {
    "": (),
    "_WITHOUT_IDS": ("id", "tag_id"),
    "_WITHOUT_VECTORS": ("vector",),
}


class Stated(NamedTuple):
    query: Callable[[SparkSession, str], DataFrame]
    statement: str
    open_columns: tuple[str, ...]

    def check(self, spark: SparkSession, folder: str) -> None:
        assert_same_rows(
            self.query(spark, folder).drop(*self.open_columns).toArrow(),
            run_sql(self.statement, folder),
        )


def discover_sql_parity_cases() -> dict[str, Stated]:
    cases = {}
    for module in MODULES_WITH_SQL:
        queries = importlib.import_module(f"talekin.queries.{module}")
        statements = importlib.import_module(f"talekin.queries.{module}_sql")
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            for suffix, ignored_columns in IGNORED_COLUMNS_BY_SUFFIX.items():
                if query.__module__ == queries.__name__ and hasattr(
                    statements, name.upper() + suffix
                ):
                    cases[name] = Stated(
                        query,
                        getattr(statements, name.upper() + suffix),
                        ignored_columns,
                    )
    return cases


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for one, other in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same, one, other)), f"{one} differs from {other}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row if not isinstance(value, float | list)
        ],
    )


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
