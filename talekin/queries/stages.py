"""Queries that run individual pipeline stages in isolation to expose their intermediate output."""

from pyspark.sql import DataFrame, SparkSession

from talekin.functions.vectors import payload
from talekin.operators import catalog, corpus, features, points, raw, upserts
from talekin.plans import landing
from talekin.queries.common import (
    WEEKLY_RUN,
    get_session_encoder,
    train_scratch_model,
    create_scratch_workspace,
)
from talekin.runtime import materialize
from talekin.schemas import DISPLAY_COLUMNS, POINT_SCHEMA
from talekin.sources.export import ExportReader


def raw_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the record of every catalog work, in any language, to an empty raw zone and parse it back."""
    export = ExportReader(spark, folder)
    raw_zone = create_scratch_workspace(export).raw_zone
    records_df = catalog.shape_records(
        catalog.current_works(export.read("source_works"))
    )
    raw_zone.add_batch(landing.to_raw_objects(records_df), WEEKLY_RUN.run_time)
    return raw.valid(raw.parse_writes(raw_zone.read())).drop("body", "last_modified")


def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog works whose language is exactly 'English' in their latest record."""
    works_df = catalog.current_works(ExportReader(spark, folder).read("source_works"))
    return catalog.in_language(works_df, WEEKLY_RUN.language).select(
        "work_id", "title", "kudos"
    )


def filter_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog works whose latest record has the configured pairing."""
    works_df = catalog.current_works(ExportReader(spark, folder).read("source_works"))
    return catalog.with_pairing(works_df, WEEKLY_RUN.pairing).select(
        "work_id", "title", "language", "kudos"
    )


def filter_fresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw writes in the weekly load's lookback window, including invalid ones."""
    raw_zone = create_scratch_workspace(
        ExportReader(spark, folder), "raw_objects"
    ).raw_zone
    return raw.filter_works_prefix(
        raw_zone.read(after=WEEKLY_RUN.fresh_after)
    ).distinct()


def parse_tag_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct tag names in each work's current raw record."""
    return upserts.explode_tag_names(
        raw.get_current_records(ExportReader(spark, folder).read("raw_objects"))
    )


def resolve_tag_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ids of the parsed tag names, dropping names that are not yet stored."""
    work_tags_df = materialize(parse_tag_list(spark, folder))
    tag_ids_df = materialize(
        upserts.tag_ids(ExportReader(spark, folder).read("tag_names"), work_tags_df)
    )
    return work_tags_df.join(tag_ids_df.where("NOT is_new"), "name").select(
        "work_id", "name", "tag_id"
    )


def join_work_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Left join stored works to their tags, giving one row per tag, or one row with nulls for an untagged work."""
    tables = ExportReader(spark, folder).tables()
    return tables.works.join(
        corpus.join_links_to_tags(tables), "work_id", "left"
    ).select("work_id", "title", "tag_id", "name")


def tag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per term occurrence in each work's cleaned tags, before vocabulary filtering."""
    export = ExportReader(spark, folder)
    return corpus.documents(export.tables(), export.tag_rules()).selectExpr(
        "work_id", "explode(tag_terms) AS term"
    )


def summary_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per unigram or bigram occurrence in each work's cleaned summary, before vocabulary filtering."""
    tokenized_df = features.tokenize_summaries(
        ExportReader(spark, folder).read("works")
    )
    return tokenized_df.selectExpr("work_id", "explode_outer(terms) AS term").dropna()


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the model, then return its display index with each work's feature count."""
    model = train_scratch_model(ExportReader(spark, folder))
    return model.display.join(model.matrix, "work_id").selectExpr(
        "work_id",
        *DISPLAY_COLUMNS,
        "size(tags) + size(summary) + size(meta) AS features"
    )


def vector_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored work's vector with a payload rebuilt from its current metadata."""
    export = ExportReader(spark, folder)
    vectors_df = export.read("work_vectors").select("work_id", "vector")
    return vectors_df.join(
        export.read("works").withColumns(payload()), "work_id"
    ).select(*POINT_SCHEMA)


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each stored work's text as a unit vector using feature hashing, which needs no model weights."""
    export = ExportReader(spark, folder)
    texts_df = corpus.build_embedding_texts(export.tables(), export.tag_rules())
    return points.encode(texts_df.select("work_id", "text"), get_session_encoder(spark))
