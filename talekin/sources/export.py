"""Readers for an archive export: a folder containing one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from talekin import schemas
from talekin.settings import CastMember, TagRules
from talekin.sources.tables import Tables

EXPORTED_TABLES = {
    "source_works": schemas.CATALOG_SCHEMA,
    "raw_objects": schemas.RAW_WRITE_SCHEMA,
    "works": schemas.WORKS_SCHEMA,
    "tag_names": schemas.TAG_NAMES_SCHEMA,
    "work_tags": schemas.WORK_TAGS_SCHEMA,
    "work_vectors": schemas.POINT_SCHEMA,
    "vector_updates": schemas.VECTOR_UPDATE_SCHEMA,
    "work_requests": schemas.REQUEST_SCHEMA,
    "takedowns": schemas.TAKEDOWN_SCHEMA,
    "shelf_works": schemas.SHELF_WORK_SCHEMA,
    "cast_names": schemas.CAST_NAME_SCHEMA,
}

# The cast is a manually maintained list of names that is embedded in two regular expressions.
MAX_CAST_MEMBERS = 10_000


def read_parquet(spark: SparkSession, path: str, schema: schemas.Columns) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_tag_rules(spark: SparkSession, path: str) -> TagRules:
    """Return the default tag cleaning rules with the cast list loaded from a Parquet table."""
    cast_rows = read_parquet(spark, path, schemas.CAST_NAME_SCHEMA).take(
        MAX_CAST_MEMBERS + 1
    )
    if len(cast_rows) > MAX_CAST_MEMBERS:
        raise ValueError(f"a cast list holds at most {MAX_CAST_MEMBERS} names")
    return TagRules(cast=tuple(sorted(CastMember(*row) for row in cast_rows)))


def create_file_stream_reader(
    spark: SparkSession, schema: schemas.Columns, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file regardless of its age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: schemas.Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream."""
    # A file stream treats a plain path as a folder, whereas a glob pattern can also match a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(
        f"{parent}{separator}{{{name}}}"
    )


class ExportReader:
    """Reads the tables of an export with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark, self.path(table_name), EXPORTED_TABLES[table_name]
        )

    def stream(self, table_name: str) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(table_name), EXPORTED_TABLES[table_name]
        )

    def tables(self) -> Tables:
        return Tables(*(self.read(table_name) for table_name in Tables._fields))

    def tag_rules(self) -> TagRules:
        return read_tag_rules(self.spark, self.path("cast_names"))
