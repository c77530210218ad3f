"""The raw zone, which stores every write of a work's JSON record unmodified.

Writes are stored as JSON Lines (key, timestamp and body) under `write_date=<day>/batch=<name>/`. The zone
is append-only because file streams do not detect overwritten files, and because one file per work would
make listing the zone more expensive than reading it. To remove writes, the zone is rewritten as a new
generation that supersedes all earlier ones.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talekin.functions.times import to_utc_date
from talekin.schemas import RAW_WRITE_SCHEMA, to_ddl, empty_frame
from talekin.sources.export import (
    create_file_stream_reader,
    read_parquet,
    stream_parquet,
)
from talekin.sources.files import Folder

# Only compaction sets `work_id` (the work a row belongs to) and `superseded` (how many other writes it replaces).
STORED_WRITE_SCHEMA = RAW_WRITE_SCHEMA | {
    "work_id": "bigint",
    "superseded": "bigint",
    "write_date": "date",
    "batch": "string",
}
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def read_object_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a bucket or folder with one file per record as raw writes, keyed by path relative to `root`.

    Files are opened only if `body` is used, so a listing reads only their metadata.
    """
    folder = Folder(spark, root)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder.path)
    )
    return files_df.selectExpr(
        f"substring(path, {len(folder.path.rstrip('/')) + 2}) AS object_key",
        "modificationTime AS last_modified",
        "make_valid_utf8(CAST(content AS string)) AS body",
    )


class RawZone:
    """A raw zone under `root`. `history` is the optional path of a Parquet table of earlier writes to include."""

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self._history = history
        self._generations = self.root / "generations"

    @property
    def generation(self) -> int:
        """The number of times the zone has been rewritten."""
        return max(map(int, self._generations.names()), default=0)

    @property
    def history(self) -> str | None:
        return None if self.generation else self._history

    @property
    def _writes(self) -> Folder:
        return self._folder_of(self.generation)

    def create(self) -> None:
        self._writes.make()

    def lines(self) -> DataFrame:
        """Read the zone's JSON files with their partition columns, excluding the history table."""
        if not self._writes.exists():
            return empty_frame(self.spark, STORED_WRITE_SCHEMA)
        return (
            self.spark.read.schema(to_ddl(STORED_WRITE_SCHEMA))
            .options(**JSON_OPTIONS)
            .json(self._writes.path)
        )

    def read(self, after: datetime | None = None) -> DataFrame:
        """Read all writes, or only those strictly later than `after`, pruning earlier date partitions."""
        stored_df = self.lines()
        if after:
            stored_df = stored_df.where(
                F.col("write_date")
                >= F.lit(after.astimezone(UTC).date().isoformat()).cast("date")
            )
        writes_df = stored_df.select(*RAW_WRITE_SCHEMA)
        if self.history:
            writes_df = writes_df.unionByName(
                read_parquet(self.spark, self.history, RAW_WRITE_SCHEMA)
            )
        return writes_df.where(F.col("last_modified") > after) if after else writes_df

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing writes, followed by new batches as they are appended."""
        self.create()
        reader = create_file_stream_reader(
            self.spark, STORED_WRITE_SCHEMA, files_per_batch
        ).options(**JSON_OPTIONS)
        writes_df = reader.json(self._writes.path).select(*RAW_WRITE_SCHEMA)
        if self.history:
            writes_df = writes_df.unionByName(
                stream_parquet(
                    self.spark, self.history, RAW_WRITE_SCHEMA, files_per_batch
                )
            )
        return writes_df

    def has_batch(self, written_at: datetime) -> bool:
        return self._batch(written_at).exists()

    def add_batch(self, objects_df: DataFrame, written_at: datetime) -> int:
        """Append rows of `object_key` and `body`, if any, as the only batch for `written_at`. Return the row count."""
        staging_folder = self._pending()
        observation = Observation()
        writes_df = objects_df.withColumn("last_modified", F.lit(written_at)).select(
            *RAW_WRITE_SCHEMA
        )
        writes_df.observe(observation, F.count("*").alias("rows")).write.options(
            **JSON_OPTIONS
        ).json(staging_folder.path)
        if row_count := observation.get["rows"]:
            staging_folder.move_to(self._batch(written_at))
        return row_count

    def read_batch(self, written_at: datetime) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(RAW_WRITE_SCHEMA))
            .options(**JSON_OPTIONS)
            .json(self._batch(written_at).path)
        )

    def fill(self, writes_df: DataFrame) -> None:
        """Atomically initialize a new zone from writes that may span multiple dates."""
        if self._writes.exists():
            raise FileExistsError(f"{self.root.path} already holds a raw zone")
        self._write_whole(writes_df, self._writes)

    def rewrite(self, writes_df: DataFrame) -> None:
        """Atomically replace the zone's contents. Batches must not be appended while this runs."""
        self._write_whole(writes_df, self._folder_of(self.generation + 1))

    def unused_folders(self) -> list[str]:
        """List the folders of earlier generations. The library never deletes them itself."""
        return [
            folder.path
            for folder in map(self._folder_of, range(self.generation))
            if folder.exists()
        ]

    def _folder_of(self, generation: int) -> Folder:
        return (
            self._generations / str(generation) if generation else self.root / "writes"
        )

    def _write_whole(self, writes_df: DataFrame, target: Folder) -> None:
        staging_folder = self._pending()
        dated_df = writes_df.withColumns(
            {"write_date": to_utc_date("last_modified"), "batch": F.lit("initial")}
        )
        # Rebalancing writes one file per small date partition and splits large ones across tasks.
        rebalanced_df = dated_df.hint("rebalance", "write_date")
        rebalanced_df.write.partitionBy("write_date", "batch").options(
            **JSON_OPTIONS
        ).json(staging_folder.path)
        staging_folder.move_to(target)

    def _pending(self) -> Folder:
        return self.root / "pending" / uuid.uuid4().hex

    def _batch(self, written_at: datetime) -> Folder:
        return self._writes / written_at.astimezone(UTC).strftime(
            "write_date=%Y-%m-%d/batch=T%H%M%S.%f"
        )
