"""Versioned groups of Parquet tables that are published atomically.

Data folders are immutable. A version is a small JSON manifest listing each table's folders.
Writing the manifest commits the version, so a job that fails partway through leaves the
previous version current.

Upserts are merge-on-read: each writes only its own rows to a delta folder, which overrides matching
keys in earlier folders. The cost of a load therefore scales with the changes, not the table size.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from talekin.runtime import run_concurrently
from talekin.schemas import Columns, to_ddl, empty_frame
from talekin.sources.files import Folder

# Each delta folder adds an anti join to every read, so folders are compacted above this limit.
MAX_FOLDERS = 5


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, upsert key and partition columns.

    The files of a `clustered` table are sorted by key, so a scan for a few keys can skip most of them.
    """

    columns: Columns
    key: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    clustered: bool = False

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for evenly sized output files. Clustered tables are range-partitioned by key."""
        return (
            rows.repartitionByRange(*self.key)
            if self.clustered
            else rows.hint("rebalance")
        )


class VersionedStore:
    """A versioned group of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]):
        self.spark = spark
        self.root = Folder(spark, root)
        self.tables = tables
        self._versions = self.root / "versions"

    def create(
        self, existing: Mapping[str, str] | None = None, **notes: Any
    ) -> "Version":
        """Create the store if it does not exist and return its latest version. An existing store is unchanged.

        Tables start empty unless `existing` maps their name to a Parquet path, which is read in place.
        """
        if self.exists():
            return self.latest()
        folders = {
            name: [Folder(self.spark, path).path]
            for name, path in (existing or {}).items()
        }
        return self._add(Version(self, 0, folders, notes))

    def exists(self) -> bool:
        return bool(self._versions.names())

    def latest(self) -> "Version":
        manifest_names = self._versions.names()
        if not manifest_names:
            raise FileNotFoundError(f"nothing has been published at {self.root.path}")
        return Version(self, **json.loads(self._versions.read_text(manifest_names[-1])))

    def replace(self, **tables: DataFrame) -> "Version":
        """Overwrite the given tables and publish a new version, creating the store if needed."""
        return self.create().edit().replace_all(tables).publish()

    def compact(self) -> None:
        """Compact each table that has deltas into one folder and publish. Do nothing if the store does not exist."""
        if not self.exists():
            return
        latest = self.latest()
        if tables_to_compact := [
            name for name, folders in latest.folders.items() if len(folders) > 1
        ]:
            compacted_dfs = {
                name: self.tables[name].laid_out(latest.read(name))
                for name in tables_to_compact
            }
            latest.edit().replace_all(compacted_dfs).publish()

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version. The library never deletes them itself."""
        referenced = (
            {folder for folders in self.latest().folders.values() for folder in folders}
            if self.exists()
            else ()
        )
        all_folders = (
            f"{name}/{folder}"
            for name in self.tables
            for folder in (self.root / name).names()
        )
        return [
            (self.root / folder).path
            for folder in all_folders
            if folder not in referenced
        ]

    def _add(self, version: "Version") -> "Version":
        manifest = {
            "number": version.number,
            "folders": version.folders,
            "notes": version.notes,
        }
        self._versions.add_text(
            f"{version.number:010d}.json", json.dumps(manifest, indent=1)
        )
        return version

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        spec = self.tables[name]
        cast_exprs = [
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in spec.columns.items()
        ]
        typed_df = rows.selectExpr(*cast_exprs)
        output_df = (
            typed_df.sortWithinPartitions(*spec.key) if spec.clustered else typed_df
        )
        output_df.write.partitionBy(*spec.partitions).parquet((self.root / folder).path)
        return folder

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        spec = self.tables[name]
        if not folders:
            return empty_frame(self.spark, spec.columns)
        reader = self.spark.read.schema(to_ddl(spec.columns))
        merged_df, *delta_dfs = [
            reader.parquet(self._locate(folder).path) for folder in folders
        ]
        for delta_df in delta_dfs:
            merged_df = delta_df.unionByName(
                merged_df.join(delta_df, list(spec.key), "left_anti")
            )
        return merged_df

    def _merge_newest(self, name: str, folders: Sequence[str]) -> list[str]:
        """Compact the last two folders, extending back to any folder no larger than all newer ones combined."""
        sizes = [self._locate(folder).size() for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return [
            *folders[:start],
            self._write(
                name, self.tables[name].laid_out(self._read(name, folders[start:]))
            ),
        ]

    def _locate(self, folder: str) -> Folder:
        """Resolve a manifest entry. Managed folders are relative to the root; external tables use a full URI."""
        return Folder(self.spark, folder) if ":" in folder else self.root / folder


@dataclass(frozen=True)
class Version:
    """A published snapshot of a store. It stays readable after newer versions are published."""

    store: VersionedStore
    number: int
    folders: Mapping[str, Sequence[str]]
    notes: Mapping[str, Any]

    def read(self, name: str) -> DataFrame:
        return self.store._read(name, self.folders.get(name, []))

    def edit(self) -> "Draft":
        return Draft(self)


class Draft:
    """Changes staged on a base version, invisible to readers until `publish` commits them along with `notes`."""

    def __init__(self, base: Version):
        self.base = base
        self.notes = dict(base.notes)
        self._store = base.store
        self._folders = dict(base.folders)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        self._folders[name] = [self._store._write(name, rows)]
        return self._store._read(name, self._folders[name])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> "Draft":
        run_concurrently(
            self._store.spark,
            *(partial(self.replace, name, rows) for name, rows in tables.items()),
        )
        return self

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with the same keys, and return them as read back from storage."""
        if not self._store.tables[name].key:
            raise ValueError(f"table {name} has no key to upsert by")
        delta_folder = self._store._write(name, rows)
        folders = [*self._folders.get(name, []), delta_folder]
        self._folders[name] = (
            folders
            if len(folders) <= MAX_FOLDERS
            else self._store._merge_newest(name, folders)
        )
        return self._store._read(name, [delta_folder])

    def publish(self, **notes: Any) -> Version:
        """Commit all staged writes atomically. Raises FileExistsError if another job published first."""
        return self._store._add(
            Version(
                self._store,
                self.base.number + 1,
                dict(self._folders),
                self.notes | notes,
            )
        )
