"""Read the archive's three relational tables from a store, a folder or an external database."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from talekin.schemas import Columns
from talekin.sources.store import Version
from talekin.sources.stores import ARCHIVE_TABLES


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


class Tables(NamedTuple):
    """Works, tag names, and the links between them."""

    works: DataFrame
    tag_names: DataFrame
    work_tags: DataFrame

    @classmethod
    def of(cls, version: Version) -> "Tables":
        return cls(*(version.read(name) for name in cls._fields))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Read each table from `<folder>/<table>.parquet` and validate it against its declared schema."""
        return cls._checked(
            {
                name: spark.read.parquet(f"{folder}/{name}.parquet")
                for name in cls._fields
            }
        )

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> "Tables":
        """Read each table over JDBC, split into `connections` range partitions on its first column.

        `options` are Spark's JDBC options, such as `url` and `user`. `table_names` maps a table to its name
        in the database where the two differ.
        """
        db_tables = {name: name for name in cls._fields} | dict(table_names or {})
        return cls._checked(
            {
                name: _read_jdbc_partitioned(
                    spark,
                    options,
                    db_tables[name],
                    next(iter(spec.columns)),
                    connections,
                )
                for name, spec in ARCHIVE_TABLES.items()
            }
        )

    @classmethod
    def _checked(cls, dfs: Mapping[str, DataFrame]) -> "Tables":
        return cls(
            **{
                name: _enforce_schema(name, dfs[name], spec.columns)
                for name, spec in ARCHIVE_TABLES.items()
            }
        )


def _read_jdbc_partitioned(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    partition_col: str,
    connections: int,
) -> DataFrame:
    def read_jdbc(**extra_options: str | int) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"preferTimestampNTZ": "true", **options, **extra_options})
            .load()
        )

    min_id, max_id = read_jdbc(
        query=f"SELECT MIN({partition_col}) AS low_id, MAX({partition_col}) AS high_id FROM {table}"
    ).first()
    if min_id is None:
        return read_jdbc(dbtable=table)
    return read_jdbc(
        dbtable=table,
        partitionColumn=partition_col,
        lowerBound=min_id,
        upperBound=max_id,
        numPartitions=connections,
        fetchsize=10_000,
    )


def _enforce_schema(table_name: str, df: DataFrame, schema: Columns) -> DataFrame:
    """Validate and select a table's declared columns. The only cast allowed is widening int IDs to bigint."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    for column, dtype in schema.items():
        if column not in actual_types:
            raise SchemaMismatchError(f"{table_name} has no column {column}")
        if actual_types[column] != dtype and (actual_types[column], dtype) != (
            "int",
            "bigint",
        ):
            raise SchemaMismatchError(
                f"{table_name}.{column} is {actual_types[column]}, not {dtype}"
            )
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in schema.items()
        )
    )
