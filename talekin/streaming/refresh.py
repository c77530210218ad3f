"""Incrementally update the tables and vectors from streams of raw records and encoded points."""

from datetime import datetime

from pyspark.sql import DataFrame

from talekin.functions.encoders import Encoder
from talekin.operators import raw, upserts
from talekin.operators.corpus import filter_by_work_ids
from talekin.plans.loading import process_valid_writes, write_records
from talekin.plans.vectors import (
    EXTERNAL_ENCODER,
    apply_updates,
    embed_works,
    open_vectors,
)
from talekin.plans.workspace import Workspace
from talekin.runtime import run_concurrently, materialize, materialize_with_counts
from talekin.settings import VECTOR_DIMENSIONS, TagRules
from talekin.sources.store import VersionedStore, Version
from talekin.sources.tables import Tables
from talekin.streaming.runner import process_available_batches


def ingest_raw_writes(
    raw_stream: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    rules: TagRules,
    encoder: Encoder,
) -> Version:
    """Load and embed all available raw writes, regardless of age, and return the resulting tables.

    Unlike the weekly load, this cannot miss records that stay unprocessed for over a week. Each batch's
    works are embedded from the current tables even if the batch did not change them, so a retry
    recovers from a failure between loading and embedding.
    """

    def load_and_embed(writes: DataFrame) -> None:
        draft = workspace.tables.latest().edit()
        effective_writes = raw.get_effective_writes(
            writes, draft.base.read("applied_writes")
        )
        effective_writes, counts = materialize_with_counts(
            effective_writes, works=effective_writes["sets_values"]
        )
        records = effective_writes.where("is_new AND sets_values")
        tagged = effective_writes.where("is_new AND sets_links")
        run_concurrently(
            workspace.spark,
            lambda: write_records(
                draft,
                records,
                run_time,
                upserts.explode_tag_names(tagged),
                upserts.explode_tag_names(writes),
            ),
            lambda: draft.upsert("applied_writes", effective_writes),
        )
        batch_tables = filter_by_work_ids(
            Tables.of(draft.publish()),
            effective_writes.where("sets_values"),
            counts["works"],
        )
        embed_works(batch_tables, rules, encoder, workspace.vectors, counts["works"])

    def process_batch(batch: DataFrame) -> None:
        process_valid_writes(batch, workspace.quarantine, load_and_embed)

    workspace.tables.create()
    open_vectors(workspace.vectors, encoder.name, encoder.dimensions)
    # A rewritten raw zone has different files, so each generation gets its own checkpoint and is read from the start.
    return process_available_batches(
        raw_stream,
        workspace.tables,
        f"refresh-{workspace.raw_zone.generation}",
        process_batch,
    )


def ingest_vector_updates(
    updates: DataFrame,
    store: VersionedStore,
    dimensions: int = VECTOR_DIMENSIONS,
    encoder_name: str = EXTERNAL_ENCODER,
) -> DataFrame:
    """Apply all available vector updates from the named encoder and return the `points` table."""

    def process_batch(batch: DataFrame) -> None:
        apply_updates(materialize(batch), store, dimensions, encoder_name)

    open_vectors(store, encoder_name, dimensions)
    return process_available_batches(updates, store, "updates", process_batch).read(
        "points"
    )
