"""Erase taken-down works from every store so they cannot be reloaded or recommended."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from talekin.operators import raw
from talekin.plans import loading, vectors
from talekin.plans.indexing import SavedIndex
from talekin.plans.training import train
from talekin.plans.workspace import Workspace
from talekin.runtime import run_concurrently, materialize, releasing_steps, spread
from talekin.schemas import RAW_WRITE_SCHEMA
from talekin.settings import ModelSettings
from talekin.sources.raw_zone import RawZone
from talekin.sources.store import VersionedStore
from talekin.sources.tables import Tables

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Counts of the rows deleted by an erasure run."""

    raw_rows: int
    works: int
    tags: int
    links: int
    points: int


@releasing_steps()
def erase(
    takedowns: DataFrame,
    workspace: Workspace,
    model_root: str,
    settings: ModelSettings = ModelSettings(),
    index: SavedIndex | None = None,
) -> ErasureResult:
    """Delete taken-down works from the raw zone, quarantine, tables and vectors, and retrain the model.

    The raw zone is purged first so that works deleted from the tables cannot be reloaded. Each store is
    published atomically and each step is idempotent, so an interrupted run can be completed by rerunning it.
    """
    takedown_ids = materialize(takedowns.select("work_id").dropna().distinct())
    raw_row_count = _erase_raw_rows(takedown_ids, workspace.raw_zone)

    def erase_rows_and_retrain() -> list[int]:
        before = Tables.of(workspace.tables.create())
        after = Tables.of(loading.take_down(takedowns, workspace.tables, forget=True))
        return run_concurrently(
            workspace.spark,
            lambda: [old.count() - new.count() for old, new in zip(before, after)],
            lambda: train(after, model_root, settings),
        )[0]

    table_row_counts, point_count, _ = run_concurrently(
        workspace.spark,
        erase_rows_and_retrain,
        lambda: (
            vectors.prune(takedown_ids, workspace.vectors, index)
            if workspace.vectors.exists()
            else 0
        ),
        lambda: _erase_quarantined(takedown_ids, workspace.quarantine),
    )
    result = ErasureResult(raw_row_count, *table_row_counts, point_count)
    log.info("%s", result)
    return result


def _erase_raw_rows(takedown_ids: DataFrame, zone: RawZone) -> int:
    keyed_writes = spread(zone.read()).withColumn("work_id", raw.resolve_work_id())
    count = keyed_writes.join(takedown_ids, "work_id", "left_semi").count()
    if count:
        zone.rewrite(
            keyed_writes.join(takedown_ids, "work_id", "left_anti").select(
                *RAW_WRITE_SCHEMA
            )
        )
    return count


def _erase_quarantined(takedown_ids: DataFrame, store: VersionedStore) -> None:
    keyed_writes = (
        store.create()
        .read("rejected_writes")
        .withColumn("work_id", raw.resolve_work_id())
    )
    if not keyed_writes.join(takedown_ids, "work_id", "left_semi").isEmpty():
        store.replace(
            rejected_writes=keyed_writes.join(takedown_ids, "work_id", "left_anti")
        )
