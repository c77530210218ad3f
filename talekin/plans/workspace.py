"""Storage locations that the jobs read and write."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from talekin.sources.raw_zone import RawZone
from talekin.sources.store import VersionedStore
from talekin.sources.stores import (
    open_quarantine_store,
    open_vector_store,
    open_work_store,
)


@dataclass(frozen=True)
class Workspace:
    """An archive's raw zone, relational tables, vector table and quarantine. Jobs create missing stores on demand."""

    raw_zone: RawZone
    tables: VersionedStore
    vectors: VersionedStore
    quarantine: VersionedStore

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, raw_history: str | None = None
    ) -> "Workspace":
        """Return a workspace with the default layout: one subdirectory of `root` per store."""
        return cls(
            RawZone(spark, f"{root}/raw", raw_history),
            open_work_store(spark, f"{root}/tables"),
            open_vector_store(spark, f"{root}/vectors"),
            open_quarantine_store(spark, f"{root}/quarantine"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark
