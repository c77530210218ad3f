"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É é\u00a0é 😀 \x00 中文",
    "\n\nword\n\n",
    "A" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or plain texts, which use their row index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {"doc_id": pa.array([pair[0] for pair in pairs], pa.int64())}
    return spark.createDataFrame(
        pa.table(
            {**columns, "text": pa.array([pair[1] for pair in pairs], pa.string())}
        )
    )


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("clash") for name in column_names.split()})


def generate_words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_sql(statement: str, folder: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(connection.sql(statement))
