"""Folder operations on any Hadoop-compatible file system."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._system.exists(self._new_path(self.path))

    def make(self) -> None:
        self._system.mkdirs(self._new_path(self.path))

    def size(self) -> int:
        return self._system.getContentSummary(self._new_path(self.path)).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._new_path(self.path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        destination = self._new_path(target.path)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination):
            raise FileExistsError(target.path)
        if not self._system.rename(self._new_path(self.path), destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. An existing file is never overwritten."""
        staging_file = self / f"_pending-{uuid.uuid4().hex}"
        stream = self._system.create(self._new_path(staging_file.path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder under `parent`. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/talekin-{label}-{uuid.uuid4().hex}")
        self._own = self._new_path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)
