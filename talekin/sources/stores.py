"""Store definitions for the archive: works and their tags, vectors, and quarantined input."""

from pyspark.sql import SparkSession

from talekin import schemas
from talekin.sources.store import VersionedStore, TableSpec

ARCHIVE_TABLES = {
    "works": TableSpec(schemas.WORKS_SCHEMA, key=("work_id",), clustered=True),
    "tag_names": TableSpec(schemas.TAG_NAMES_SCHEMA, key=("id",)),
    # Keyed by `work_id` only, because a load replaces all of a work's tag links at once.
    "work_tags": TableSpec(schemas.WORK_TAGS_SCHEMA, key=("work_id",), clustered=True),
}

LOAD_TABLES = {
    # The works that the latest load inserted or updated.
    "last_load": TableSpec(
        {
            "work_id": "bigint",
            "id": "bigint",
            "insert_at": "timestamp_ntz",
            "change": "string",
        }
    ),
    # The raw write that supplied each streamed work's values and, if different, the one that supplied its tag links.
    # Used to distinguish stale, late-arriving writes from new ones.
    "applied_writes": TableSpec(
        {
            "work_id": "bigint",
            "last_modified": "timestamp",
            "body": "string",
            "has_tags": "boolean",
        },
        key=("work_id",),
    ),
}

# Lineage of a point: the text it encodes, or the vector update it came from.
POINT_LINEAGE_COLUMNS = {
    "text": "string",
    "update_id": "bigint",
    "written_at": "timestamp",
}

VECTOR_TABLES = {
    "points": TableSpec(schemas.POINT_SCHEMA | POINT_LINEAGE_COLUMNS, key=("work_id",)),
    "rejected_updates": TableSpec(
        schemas.VECTOR_UPDATE_SCHEMA | {"reason": "string"}, key=("update_id",)
    ),
}

QUARANTINE_TABLES = {
    "rejected_writes": TableSpec(
        {"write_id": "binary", **schemas.RAW_WRITE_SCHEMA, "reason": "string"},
        key=("write_id",),
    ),
}


def open_work_store(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, ARCHIVE_TABLES | LOAD_TABLES)


def open_vector_store(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, VECTOR_TABLES)


def open_quarantine_store(spark: SparkSession, root: str) -> VersionedStore:
    return VersionedStore(spark, root, QUARANTINE_TABLES)
