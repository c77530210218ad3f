"""Queries that run each streaming job until it has processed all available data in the export."""

from pyspark.sql import DataFrame, SparkSession

from talekin.operators import corpus, upserts
from talekin.plans.indexing import SavedIndex
from talekin.plans.recommenders import Recommender, semantic_recommender
from talekin.queries.common import (
    WEEKLY_RUN,
    STORED_TABLES,
    get_session_encoder,
    train_scratch_model,
    create_scratch_workspace,
)
from talekin.runtime import run_concurrently, create_scratch_folder
from talekin.schemas import POINT_SCHEMA, WORKS_SCHEMA
from talekin.sources.export import ExportReader
from talekin.sources.tables import Tables
from talekin.streaming import matches, monitors, refresh, requests


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw zone into the tables and vector store, and return all works with any newly embedded text.

    Unlike the weekly load, the stream has no lookback window, so older writes are loaded too.
    """
    export = ExportReader(spark, folder)
    encoder = get_session_encoder(spark)
    workspace = create_scratch_workspace(
        export, "raw_objects", "work_vectors", *STORED_TABLES, stand_in=encoder
    )
    raw_stream = workspace.raw_zone.stream()
    snapshot = refresh.ingest_raw_writes(
        raw_stream, workspace, WEEKLY_RUN.run_time, export.tag_rules(), encoder
    )
    changes_df = upserts.classify_work_changes(
        export.read("works"),
        snapshot.read("applied_writes").select("work_id").distinct(),
    )
    texts_df = (
        workspace.vectors.latest()
        .read("points")
        .selectExpr("work_id", "text AS embedded_text")
    )
    works_df = upserts.with_change_type(
        corpus.with_tags(Tables.of(snapshot)), changes_df
    ).join(texts_df, "work_id", "left")
    return works_df.selectExpr(*WORKS_SCHEMA, "tags", "change", "embedded_text")


def stream_vector_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of pending vector updates and return the resulting vector table."""
    export = ExportReader(spark, folder)
    vector_store = create_scratch_workspace(export, "work_vectors").vectors
    return refresh.ingest_vector_updates(
        export.stream("vector_updates"), vector_store
    ).select(*POINT_SCHEMA, "update_id")


def stream_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of writes, rejected writes and distinct works in the raw zone."""
    return monitors.count_landings(
        ExportReader(spark, folder).stream("raw_objects"),
        create_scratch_folder(spark, "landings"),
    )


def stream_kudos_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's average daily kudos gain between its first and latest raw records.

    Use this to identify trending works.
    """
    return monitors.track_kudos(
        ExportReader(spark, folder).stream("raw_objects"),
        create_scratch_folder(spark, "gains"),
    )


def stream_new_work_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shelved work's top ten matches among works that are in the raw zone but not yet loaded."""
    export = ExportReader(spark, folder)
    root = create_scratch_folder(spark, "matches")
    raw_stream = export.stream("raw_objects")
    seeds_df = export.read("shelf_works")
    return matches.match_new_works(
        raw_stream, train_scratch_model(export), seeds_df, root
    )


def stream_answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return recommendations for each request, using the recommender and result count it specifies.

    Each recommender serves from a saved index. Rejected requests are stored separately with a rejection reason.
    """

    def build_index(recommender: Recommender) -> SavedIndex:
        root = create_scratch_folder(spark, "index")
        top_n = requests.TOP_N_BUCKETS[0]
        return SavedIndex.build(
            recommender.rows, root, measure=recommender.measure, top_n=top_n
        )

    export = ExportReader(spark, folder)
    lexical, semantic = run_concurrently(
        spark,
        lambda: build_index(train_scratch_model(export).recommender),
        lambda: build_index(semantic_recommender(export.read("work_vectors"))),
    )
    indexes = {"lexical": lexical, "semantic": semantic}
    snapshot = requests.process_requests(
        export.stream("work_requests"), indexes, create_scratch_folder(spark, "answers")
    )
    return snapshot.read("answers")
