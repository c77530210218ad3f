"""Queries for embedding works and maintaining the vector table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.encoders import HashingEncoder
from talekin.operators import audits, corpus, points
from talekin.plans import vectors
from talekin.queries.common import (
    SENTENCE_MODEL_SETTING,
    run_weekly_load,
    get_session_encoder,
    create_scratch_workspace,
)
from talekin.schemas import DISPLAY_COLUMNS, POINT_SCHEMA
from talekin.sources.export import ExportReader

log = logging.getLogger(__name__)


def embed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Embed all stored works into the vector table and return all points, with the input text of newly encoded ones."""
    export = ExportReader(spark, folder)
    encoder = get_session_encoder(spark)
    store = create_scratch_workspace(export, "work_vectors", stand_in=encoder).vectors
    result = vectors.embed_corpus(export.tables(), export.tag_rules(), encoder, store)
    return result.points.select("work_id", "text", "vector", *DISPLAY_COLUMNS)


def embed_sentence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every work with the session's configured sentence model, in batches of 64.

    The library does not ship model weights, so this falls back to feature hashing if no model is
    configured. The `encoder` column records which encoder was used.
    """
    export = ExportReader(spark, folder)
    encoder = get_session_encoder(spark)
    if isinstance(encoder, HashingEncoder):
        log.warning(
            "%s is not set, so these vectors come from %s",
            SENTENCE_MODEL_SETTING,
            encoder.name,
        )
    texts_df = corpus.build_embedding_texts(export.tables(), export.tag_rules()).select(
        "work_id", "text"
    )
    return points.encode(texts_df, encoder).select(
        "work_id", F.lit(encoder.name).alias("encoder"), "vector"
    )


def embed_changed_works(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly load, update embeddings incrementally and return the action taken for each work.

    Encoding is the expensive step and most loads only change counters, so works are encoded only when needed.
    """
    export = ExportReader(spark, folder)
    encoder = get_session_encoder(spark)
    store = create_scratch_workspace(export, "work_vectors", stand_in=encoder).vectors
    return vectors.embed_changed(
        export.tables(), run_weekly_load(export), export.tag_rules(), encoder, store
    )


def upsert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending updates into the vector table and return the merged table.

    The latest valid update for each work is applied. Invalid updates are quarantined, and no points are deleted.
    """
    export = ExportReader(spark, folder)
    result = vectors.apply_updates(
        export.read("vector_updates"),
        create_scratch_workspace(export, "work_vectors").vectors,
    )
    return result.points.select(*POINT_SCHEMA, "update_id")


def vector_sync_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return inconsistencies between the vector table and the works table.

    The tables are published separately, so a point can be missing, orphaned, all zeros or stale.
    """
    export = ExportReader(spark, folder)
    return audits.find_vector_sync_issues(
        export.read("works"), export.read("work_vectors")
    )
