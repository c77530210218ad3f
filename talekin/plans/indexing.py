"""A persisted approximate nearest-neighbour index that supports updates and deletes without a rebuild."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.measures import IndexableMeasure, Semantic
from talekin.operators.cell_index import CENTRES, CellIndex, CellTree, build_index
from talekin.operators.features import MATRIX
from talekin.operators.lookups import semi_join_keys
from talekin.operators.points import (
    UPDATE_ORDER,
    validate_updates,
    get_latest_valid_updates,
)
from talekin.operators.recommendations import as_seeds
from talekin.runtime import materialize, releasing_steps, repartition_for_reuse
from talekin.schemas import MATCH_SCHEMA, VECTOR_UPDATE_SCHEMA
from talekin.settings import TOP_N, VECTOR_DIMENSIONS, IndexSettings
from talekin.sources.store import VersionedStore, TableSpec, Version


def _store(spark: SparkSession, root: str, measure: IndexableMeasure) -> VersionedStore:
    """Open the index store: `members` is clustered by cell for search, and the narrow `homes` by id for seed lookups."""
    member_columns = {
        name: (MATRIX | VECTOR_UPDATE_SCHEMA)[name]
        for name in (*measure.columns, *UPDATE_ORDER)
    }
    lookup_columns = {"work_id": "bigint", "cell": "bigint"}
    members_spec = TableSpec(lookup_columns | member_columns, key=("work_id",))
    lookup_spec = TableSpec(lookup_columns, key=("work_id",))
    return VersionedStore(
        spark,
        root,
        {"centres": TableSpec(CENTRES), "members": members_spec, "homes": lookup_spec},
    )


@dataclass(frozen=True)
class SavedIndex:
    """A cell index persisted with its centroids, members and calibrated probe count."""

    version: Version
    measure: IndexableMeasure

    @classmethod
    @releasing_steps()
    def build(
        cls,
        points: DataFrame,
        root: str,
        settings: IndexSettings = IndexSettings(),
        measure: IndexableMeasure = Semantic(),
        top_n: int = TOP_N,
        dimensions: int = VECTOR_DIMENSIONS,
    ) -> "SavedIndex":
        """Build an index calibrated for `top_n` results and publish it under `root`, replacing any existing index."""
        points = repartition_for_reuse(points.select("work_id", *measure.columns))
        index = build_index(points, measure, top_n, settings, updatable=True)
        members = index.members.withColumns(dict.fromkeys(UPDATE_ORDER, F.lit(None)))
        draft = _store(points.sparkSession, root, measure).create().edit()
        draft.replace_all(
            {
                "centres": index.tree.centres(),
                "members": _partition_by_cell(members),
                "homes": _sort_by_id(members),
            }
        )
        metadata = {
            "levels": len(index.tree.levels),
            "probes": index.probes,
            "top_n": top_n,
            "dimensions": dimensions,
        }
        return cls(draft.publish(**metadata), measure)

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, measure: IndexableMeasure = Semantic()
    ) -> "SavedIndex":
        return cls(_store(spark, root, measure).latest(), measure)

    @property
    def ids(self) -> DataFrame:
        return self.version.read("homes").select("work_id")

    @releasing_steps()
    def update(self, updates: DataFrame) -> "SavedIndex":
        """Upsert each work's latest valid vector into its nearest cell, without rewriting centroids or other members."""
        validated_updates = validate_updates(updates, self.version.notes["dimensions"])
        latest_updates = materialize(
            get_latest_valid_updates(validated_updates, self.version.read("members"))
        )
        assigned_updates = self._cells.place(latest_updates).join(
            latest_updates.select("work_id", *UPDATE_ORDER), "work_id"
        )
        draft = self.version.edit()
        draft.upsert(
            "homes",
            _sort_by_id(draft.upsert("members", _partition_by_cell(assigned_updates))),
        )
        return SavedIndex(draft.publish(), self.measure)

    def without(self, works: DataFrame) -> "SavedIndex":
        """Publish a new version without the given works. Nothing is written if none of them are indexed."""
        if self.ids.join(works, "work_id", "left_semi").isEmpty():
            return self
        remaining = {
            name: self.version.read(name).join(works, "work_id", "left_anti")
            for name in ("members", "homes")
        }
        return SavedIndex(
            self.version.edit().replace_all(remaining).publish(), self.measure
        )

    def seeds(self, requested_ids: DataFrame) -> DataFrame:
        """Return seed rows for the requested works in the index. Small requests read only the cells containing them."""
        seed_cells = semi_join_keys(
            self.version.read("homes"), requested_ids.select("work_id")
        )
        return as_seeds(
            semi_join_keys(self.version.read("members"), seed_cells), self.measure
        )

    def nearest(self, seeds: DataFrame, top_n: int = TOP_N) -> DataFrame:
        """Return approximate matches, probing proportionally more cells if `top_n` exceeds the calibrated value."""
        probe_factor = math.ceil(top_n / self.version.notes["top_n"])
        return replace(self._cells, probes=self._cells.probes * probe_factor).search(
            seeds, top_n, skip_unvisited=True
        )

    def search(self, requested_ids: DataFrame, top_n: int = TOP_N) -> DataFrame:
        """Return approximate matches for each requested work in the index."""
        return self.nearest(materialize(self.seeds(requested_ids)), top_n).select(
            *MATCH_SCHEMA
        )

    @cached_property
    def _cells(self) -> CellIndex:
        tree = CellTree.from_centres(
            self.measure, self.version.read("centres"), self.version.notes["levels"]
        )
        return CellIndex(
            tree, self.version.read("members"), self.version.notes["probes"]
        )


def _partition_by_cell(members: DataFrame) -> DataFrame:
    return members.hint("rebalance", "cell").sortWithinPartitions("cell", "work_id")


def _sort_by_id(members: DataFrame) -> DataFrame:
    return members.select("work_id", "cell").orderBy("work_id")
