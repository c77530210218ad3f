"""Builders for small test datasets. All works, tags and people are fictional."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talekin import schemas
from talekin.settings import CastMember, TagRules
from talekin.sources.tables import Tables

NOW = datetime(2026, 3, 1, tzinfo=UTC)
WEEK_AGO = NOW - timedelta(days=7)
PAIRING = "Ann Reed/Bo Cooper"
RULES = TagRules(
    (
        CastMember("Ann", "Reed", True),
        CastMember("Bo", "Cooper", True),
        CastMember("Cy", "Marsh", False),
    )
)


def table(schema: schemas.Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: schemas.Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schemas.to_ddl(schema))


def save(path: Path, schema: schemas.Columns, rows: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = (tuple(row.values()) for row in selected_df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write(work_id: int, days_ago: float = 1, **fields: object) -> dict:
    """Build a raw zone write record for a work."""
    body = json.dumps({"work_id": work_id, **fields})
    return {
        "object_key": f"works/{work_id}.json",
        "last_modified": NOW - timedelta(days=days_ago),
        "body": body,
    }


def make_catalog_row(work_id: int, **fields: object) -> dict:
    return {
        "id": work_id,
        "language": "English",
        "relationships": [PAIRING],
        "seen_at": NOW,
        **fields,
    }


def make_tables(spark: SparkSession, works: list[dict]) -> Tables:
    """Build the works, tag names and work tags tables from works with inline `tags`."""
    links = [(work["work_id"], name) for work in works for name in work.get("tags", [])]
    tag_ids = {
        name: tag_id for tag_id, name in enumerate(sorted({name for _, name in links}))
    }
    return Tables(
        make_df(
            spark,
            schemas.WORKS_SCHEMA,
            [{"id": work["work_id"], **work} for work in works],
        ),
        make_df(
            spark,
            schemas.TAG_NAMES_SCHEMA,
            [(tag_id, name) for name, tag_id in tag_ids.items()],
        ),
        make_df(
            spark,
            schemas.WORK_TAGS_SCHEMA,
            [(work_id, tag_ids[name]) for work_id, name in links],
        ),
    )


def make_points_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Build one point per vector, with the row index as its id. Kudos cycle every 7 points and authors every 3."""
    payload = {"title": "", "words": 0, "complete": False, "rating": ""}
    rows = [
        {
            "work_id": index,
            "vector": vector,
            "kudos": index % 7,
            "authors": ("", "ann", "bo")[index % 3],
            **payload,
        }
        for index, vector in enumerate(np.float32(vectors).tolist())
    ]
    return make_df(spark, schemas.POINT_SCHEMA, rows)
