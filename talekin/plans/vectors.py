"""Jobs that maintain the vector table. The table records its encoder and rejects vectors from other encoders."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from talekin.functions.encoders import Encoder
from talekin.operators import points
from talekin.operators.corpus import (
    find_duplicate_links,
    build_embedding_texts,
    embedding_texts_from_corpus,
    filter_by_work_ids,
)
from talekin.plans.indexing import SavedIndex
from talekin.plans.loading import LoadResult
from talekin.runtime import run_concurrently, materialize, releasing_steps
from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import VECTOR_DIMENSIONS, TagRules
from talekin.sources.store import VersionedStore, Version
from talekin.sources.tables import Tables

log = logging.getLogger(__name__)

# Default encoder name for precomputed vectors.
EXTERNAL_ENCODER = "outside"


class EncoderMismatchError(ValueError):
    """Raised when a write's encoder or dimensions are incompatible with the vector table."""


@dataclass(frozen=True)
class UpsertResult:
    """The vector table version after a job and the number of points upserted."""

    version: Version
    upserted: int

    @property
    def points(self) -> DataFrame:
        return self.version.read("points")


def open_vectors(
    store: VersionedStore,
    encoder: str = EXTERNAL_ENCODER,
    dimensions: int = VECTOR_DIMENSIONS,
    existing: str | None = None,
    stand_ins: Sequence[str] = (),
) -> Version:
    """Open the vector table for writing. Raises EncoderMismatchError if the encoder or dimensions do not match.

    A missing table is created for this encoder, either empty or from an `existing` Parquet table. At creation,
    `stand_ins` lists fallback encoders that may also write to it, although their vectors will not be comparable.
    """
    notes = {"encoder": encoder, "dimensions": dimensions, "stand_ins": list(stand_ins)}
    version = store.create({"points": existing} if existing else None, **notes)
    table_encoder = version.notes.get("encoder", EXTERNAL_ENCODER)
    if version.notes["dimensions"] != dimensions:
        raise EncoderMismatchError(
            f"the vector table has {version.notes['dimensions']} dimensions, not {dimensions}"
        )
    if encoder not in (table_encoder, *version.notes.get("stand_ins", ())):
        raise EncoderMismatchError(
            f"the vector table holds vectors of '{table_encoder}', not '{encoder}'; switch its encoder first"
        )
    return version


@releasing_steps()
def embed_corpus(
    tables: Tables,
    rules: TagRules,
    encoder: Encoder,
    store: VersionedStore,
    **notes: Any,
) -> UpsertResult:
    """Encode every stored work and upsert its point.

    Nearly every row is replaced, so the table is fully rewritten and later reads need not filter out
    superseded rows. The few orphaned points with no matching work are preserved.
    """
    draft = open_vectors(store, encoder.name, encoder.dimensions).edit()
    stored_points = draft.base.read("points")
    orphan_ids, upserted_count = run_concurrently(
        store.spark,
        lambda: materialize(
            stored_points.select("work_id").join(tables.works, "work_id", "left_anti")
        ),
        tables.works.count,
    )
    encoded_points = points.encode_points(
        build_embedding_texts(tables, rules), encoder, upserted_count
    )
    draft.replace(
        "points",
        stored_points.join(orphan_ids, "work_id", "left_semi").unionByName(
            encoded_points
        ),
    )
    log.info("%d works embedded with %s", upserted_count, encoder.name)
    return UpsertResult(draft.publish(upserted=upserted_count, **notes), upserted_count)


def embed_works(
    works: Tables | DataFrame,
    rules: TagRules,
    encoder: Encoder,
    store: VersionedStore,
    count: int | None = None,
) -> UpsertResult:
    """Encode the given works, passed as tables or a corpus DataFrame, and upsert only their points.

    Pass `count`, if known, to avoid an extra scan.
    """
    draft = open_vectors(store, encoder.name, encoder.dimensions).edit()
    texts = (
        build_embedding_texts(works, rules)
        if isinstance(works, Tables)
        else embedding_texts_from_corpus(works, rules)
    )
    upserted_count = texts.count() if count is None else count
    draft.upsert("points", points.encode_points(texts, encoder, upserted_count))
    log.info("%d works embedded with %s", upserted_count, encoder.name)
    return UpsertResult(draft.publish(), upserted_count)


def embed_changed(
    previous_tables: Tables,
    load: LoadResult,
    rules: TagRules,
    encoder: Encoder,
    store: VersionedStore,
) -> DataFrame:
    """Incrementally update vectors and payloads after a load, encoding only where needed. Return each work's `action`."""
    draft = open_vectors(store, encoder.name, encoder.dimensions).edit()
    stored_points, affected_ids = draft.base.read("points"), load.changes.select(
        "work_id"
    )
    if load.mended_links:
        affected_ids = materialize(
            affected_ids.union(find_duplicate_links(previous_tables)).distinct()
        )
    texts, previous_texts = (
        build_embedding_texts(tables, rules)
        for tables in (load.tables, filter_by_work_ids(previous_tables, affected_ids))
    )
    actions = materialize(
        points.add_embedding_actions(texts, previous_texts, affected_ids, stored_points)
    )
    encoded_points = points.encode_points(
        actions.where("action IN ('add', 'encode')"), encoder
    )
    new_payloads = materialize(
        actions.where("action = 'payload'").select("work_id", *DISPLAY_COLUMNS)
    )
    payload_updates = stored_points.drop(*DISPLAY_COLUMNS).join(new_payloads, "work_id")
    draft.upsert("points", encoded_points.unionByName(payload_updates))
    draft.publish()
    return actions.select("work_id", "action", "text")


def apply_updates(
    updates: DataFrame,
    store: VersionedStore,
    dimensions: int = VECTOR_DIMENSIONS,
    encoder: str = EXTERNAL_ENCODER,
) -> UpsertResult:
    """Upsert each work's latest valid update from the given encoder, and quarantine invalid updates.

    Each point tracks its last applied update, so duplicate and stale updates are ignored.
    """
    draft = open_vectors(store, encoder, dimensions).edit()
    validated_updates = points.validate_updates(updates, dimensions)
    latest_updates = points.get_latest_valid_updates(
        validated_updates, draft.base.read("points")
    )
    invalid_updates = validated_updates.where("reason IS NOT NULL").dropDuplicates(
        ["update_id"]
    )
    upserted_count, rejected_count = run_concurrently(
        store.spark,
        lambda: draft.upsert("points", latest_updates).count(),
        lambda: draft.upsert("rejected_updates", invalid_updates).count(),
    )
    log.info("%d points upserted, %d updates rejected", upserted_count, rejected_count)
    return UpsertResult(
        draft.publish() if upserted_count or rejected_count else draft.base,
        upserted_count,
    )


def switch_encoder(
    tables: Tables, rules: TagRules, encoder: Encoder, store: VersionedStore
) -> UpsertResult:
    """Replace all points by re-encoding the stored works with `encoder`, which becomes the only allowed encoder.

    Readers see the old points until the new points and encoder are published atomically.
    """
    notes = {"encoder": encoder.name, "dimensions": encoder.dimensions, "stand_ins": []}
    draft = store.create(**notes).edit()
    count = tables.works.count()
    draft.replace(
        "points",
        points.encode_points(build_embedding_texts(tables, rules), encoder, count),
    )
    log.info(
        "%d works embedded with %s in place of %s",
        count,
        encoder.name,
        draft.notes.get("encoder"),
    )
    return UpsertResult(draft.publish(upserted=count, **notes), count)


@releasing_steps()
def prune(
    takedowns: DataFrame, store: VersionedStore, index: SavedIndex | None = None
) -> int:
    """Delete taken-down works from the vector table and the optional index. Return the number of points deleted."""
    takedown_ids = materialize(takedowns.select("work_id").dropna().distinct())
    if index:
        index.without(takedown_ids)
    base = store.latest()
    deleted_count = (
        base.read("points").join(takedown_ids, "work_id", "left_semi").count()
    )
    if deleted_count:
        base.edit().replace_all(
            {"points": base.read("points").join(takedown_ids, "work_id", "left_anti")}
        ).publish()
    log.info("%d points deleted", deleted_count)
    return deleted_count
