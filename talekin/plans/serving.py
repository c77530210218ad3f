"""A denormalized serving table for looking up works by id without a full scan."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.tags import join_tag_names
from talekin.operators import corpus, raw
from talekin.operators.lookups import semi_join_keys
from talekin.runtime import run_concurrently, materialize, releasing_steps
from talekin.sources.store import VersionedStore, TableSpec, Version
from talekin.sources.tables import Tables

ENTRY_SCHEMA = {
    "work_id": "bigint",
    "stage": "string",
    "last_modified": "timestamp",
    "body": "string",
    "title": "string",
    "tags": "string",
    "vector": "array<float>",
}
ENTRY_TABLES = {
    "entries": TableSpec(ENTRY_SCHEMA | {"shard": "int"}, partitions=("shard",))
}

ENTRIES_PER_SHARD = 200_000


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("work_id"), F.lit(num_shards)).cast("int")


@dataclass(frozen=True)
class Entries:
    """One entry per work, hash-partitioned by `work_id` and sorted by it within each partition."""

    version: Version

    @classmethod
    @releasing_steps()
    def publish(
        cls,
        objects: DataFrame,
        tables: Tables,
        points: DataFrame,
        root: str,
        per_shard: int = ENTRIES_PER_SHARD,
    ) -> "Entries":
        """Publish an entry for every landed, loaded or embedded work under `root`, replacing all existing entries."""
        spark = objects.sparkSession
        landed = materialize(
            raw.get_current_records(objects).select("work_id", *raw.WRITE_ORDER)
        )
        works_with_tags = corpus.with_tag_names(tables).withColumn(
            "names", F.array_distinct("names")
        )
        loaded = works_with_tags.select(
            "work_id", "title", join_tag_names("names").alias("tags")
        )
        all_works = landed.join(loaded, "work_id", "full").join(
            points.select("work_id", "vector"), "work_id", "full"
        )
        stage = (
            F.when(F.isnotnull("vector"), "embedded")
            .when(F.isnotnull("tags"), "loaded")
            .otherwise("landed")
        )

        num_shards = max(
            1,
            math.ceil(
                max(
                    run_concurrently(
                        spark, landed.count, tables.works.count, points.count
                    )
                )
                / per_shard
            ),
        )
        entries = all_works.withColumns(
            {"stage": stage, "shard": _shard_id(num_shards)}
        )
        draft = (
            VersionedStore(spark, root, ENTRY_TABLES).create(shards=num_shards).edit()
        )
        draft.replace(
            "entries",
            entries.hint("rebalance", "shard").sortWithinPartitions("shard", "work_id"),
        )
        return cls(draft.publish(shards=num_shards))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Entries":
        return cls(VersionedStore(spark, root, ENTRY_TABLES).latest())

    def fetch(self, work_ids: int | DataFrame) -> DataFrame:
        """Return the entry for one id or each distinct `work_id` in a DataFrame. Missing works get stage 'unknown'."""
        if isinstance(work_ids, int):
            work_ids = self.version.store.spark.sql(
                "SELECT :id AS work_id", {"id": work_ids}
            )
        requested_ids = (
            work_ids.selectExpr("bigint(work_id) AS work_id").dropna().distinct()
        )
        lookup_keys = requested_ids.withColumn(
            "shard", _shard_id(self.version.notes["shards"])
        )
        matched_entries = semi_join_keys(self.version.read("entries"), lookup_keys)
        return (
            requested_ids.join(matched_entries, "work_id", "left")
            .fillna({"stage": "unknown"})
            .select(*ENTRY_SCHEMA)
        )
