"""Explicit schema definitions. The library never infers a schema from data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def to_ddl(schema: Columns) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_column_types(df: DataFrame, column_names: Iterable[str]) -> dict[str, str]:
    dtypes = dict(df.dtypes)
    return {name: dtypes[name] for name in column_names}


def empty_frame(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


# One snapshot of a work as seen on the archive's site.
CATALOG_SCHEMA = {
    "id": "bigint",
    "title": "string",
    "language": "string",
    "rating": "string",
    "summary": "string",
    "date_published": "timestamp_ntz",
    "date_updated": "timestamp_ntz",
    "bookmarks": "int",
    "words": "int",
    "nchapters": "int",
    "comments": "int",
    "hits": "int",
    "kudos": "int",
    "complete": "boolean",
    "restricted": "boolean",
    "characters": "array<string>",
    "tags": "array<string>",
    "collections": "array<string>",
    "relationships": "array<string>",
    "series": "array<struct<name:string>>",
    "authors": "array<struct<username:string>>",
    "seen_at": "timestamp",
}

# A flattened work record, as written to the raw zone.
RECORD_SCHEMA = {
    "work_id": "bigint",
    "title": "string",
    "publish_date": "date",
    "update_date": "date",
    "bookmarks": "int",
    "words": "int",
    "num_chapters": "int",
    "complete": "boolean",
    "characters": "string",
    "comments": "int",
    "hits": "int",
    "kudos": "int",
    "rating": "string",
    "restricted": "boolean",
    "summary": "string",
    "collections": "int",
    "tags": "string",
    "series": "string",
    "authors": "string",
}

RAW_WRITE_SCHEMA = {
    "object_key": "string",
    "last_modified": "timestamp",
    "body": "string",
}

# The columns of a stored work that a newer record overwrites.
WORK_VALUE_COLUMNS = {
    name: dtype
    for name, dtype in RECORD_SCHEMA.items()
    if name not in ("work_id", "tags")
}
WORKS_SCHEMA = {
    "id": "bigint",
    "work_id": "bigint",
    **WORK_VALUE_COLUMNS,
    "insert_at": "timestamp_ntz",
}
TAG_NAMES_SCHEMA = {"id": "bigint", "name": "string"}
WORK_TAGS_SCHEMA = {"work_id": "bigint", "tag_id": "bigint"}

# The columns displayed for a recommended work, also stored as the vector payload.
DISPLAY_COLUMNS = {
    name: RECORD_SCHEMA[name]
    for name in ("title", "kudos", "words", "complete", "rating", "authors")
}

# A match is a scored pair. A recommendation adds the display columns, with the title before the score.
MATCH_SCHEMA = {
    "seed_id": "bigint",
    "rank": "int",
    "work_id": "bigint",
    "similarity": "double",
}
RECOMMENDATION_SCHEMA = (
    {"seed_id": "bigint", "rank": "int", "work_id": "bigint", "title": "string"}
    | MATCH_SCHEMA
    | DISPLAY_COLUMNS
)

POINT_SCHEMA = {"work_id": "bigint", "vector": "array<float>", **DISPLAY_COLUMNS}
VECTOR_UPDATE_SCHEMA = {
    "update_id": "bigint",
    **POINT_SCHEMA,
    "written_at": "timestamp",
}

REQUEST_SCHEMA = {
    "request_id": "bigint",
    "work_id": "bigint",
    "recommender": "string",
    "top_n": "int",
    "requested_at": "timestamp",
}
TAKEDOWN_SCHEMA = {
    "takedown_id": "bigint",
    "work_id": "bigint",
    "tag_id": "bigint",
    "requested_at": "timestamp",
}
SHELF_WORK_SCHEMA = {"shelf": "string", "work_id": "bigint"}
CAST_NAME_SCHEMA = {
    "first_name": "string",
    "surname": "string",
    "drop_alone": "boolean",
}
