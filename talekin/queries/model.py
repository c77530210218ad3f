"""Queries for the lexical model and its feature engineering steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions import metadata
from talekin.operators import corpus, features, raw, tag_reports
from talekin.operators.related_terms import find_related_terms
from talekin.queries.common import (
    run_weekly_load,
    get_model_settings,
    train_scratch_model,
)
from talekin.runtime import run_concurrently, materialize
from talekin.settings import ModelSettings
from talekin.sources.export import ExportReader
from talekin.sources.tables import Tables


def _documents_and_tag_vocabulary(export: ExportReader) -> tuple[DataFrame, DataFrame]:
    settings = get_model_settings(export)
    documents_df = materialize(
        corpus.documents(export.tables(), settings.tag_rules).select(
            "work_id", "tag_terms"
        )
    )
    return documents_df, features.fit_tag_vocabulary(documents_df, settings)


def _joint_vocabulary(
    tables: Tables, settings: ModelSettings, documents_df: DataFrame | None = None
) -> DataFrame:
    documents_df = (
        corpus.documents(tables, settings.tag_rules)
        if documents_df is None
        else documents_df
    )
    tag_vocabulary_df = features.fit_tag_vocabulary(documents_df, settings)
    return features.union_vocabularies(
        tag_vocabulary_df, features.fit_summary_vocabulary(tables.works, settings)
    )


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then return all non-zero feature weights from the saved model.

    Each work's tag, summary and metadata blocks are scaled to L2 norms of 3, 1 and 2, respectively.
    """
    return train_scratch_model(ExportReader(spark, folder)).features()


def tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10,000 most frequent tag terms that occur in at least two works."""
    _, vocabulary_df = _documents_and_tag_vocabulary(ExportReader(spark, folder))
    return vocabulary_df


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's term frequencies over the tag vocabulary."""
    documents_df, vocabulary_df = _documents_and_tag_vocabulary(
        ExportReader(spark, folder)
    )
    return features.compute_term_frequencies(
        documents_df, F.col("tag_terms"), vocabulary_df.select("term")
    )


def summary_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15,000 most frequent unigrams and bigrams that occur in at least two summaries, with their IDF."""
    return features.fit_summary_vocabulary(
        ExportReader(spark, folder).read("works"), ModelSettings()
    )


def summary_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's L2-normalized TF-IDF weights over the summary vocabulary."""
    vocabulary_df = summary_vocabulary(spark, folder).select("term", "idf")
    return features.compute_summary_tfidf(
        ExportReader(spark, folder).read("works"), vocabulary_df
    )


def metadata_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's word count bucket, completion flag and one-hot encoded rating."""
    works_df = ExportReader(spark, folder).read("works")
    return works_df.withColumns(metadata.metadata_features()).select(
        "work_id", *metadata.METADATA_TERMS
    )


def top_tag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 tag terms with the highest total weight in the saved model."""
    model = train_scratch_model(ExportReader(spark, folder))
    return tag_reports.top_tag_features(model.matrix, model.tag_vocabulary)


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 related terms for each tag term, ranked by co-occurrence similarity."""
    documents_df, vocabulary_df = _documents_and_tag_vocabulary(
        ExportReader(spark, folder)
    )
    return find_related_terms(documents_df, materialize(vocabulary_df))


def transform_new_works(spark: SparkSession, folder: str) -> DataFrame:
    """Use the saved model to compute features for works that have landed but are not loaded yet.

    This allows new works to be scored immediately, without waiting for the next training run.
    """
    export = ExportReader(spark, folder)
    records_df = raw.get_current_records(export.read("raw_objects")).selectExpr(
        "work_id", "tags", *corpus.MODEL_INPUTS
    )
    model, landed_df = run_concurrently(
        spark, lambda: train_scratch_model(export), lambda: materialize(records_df)
    )
    new_works_df = landed_df.join(model.display, "work_id", "left_anti")
    return features.to_named_features(model.transform(new_works_df), model.vocabulary)


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary terms that retraining after this week's load would add, drop or keep.

    A large number of added or dropped terms indicates that the saved model needs retraining.
    """
    export = ExportReader(spark, folder)
    settings = get_model_settings(export)
    baseline_df, load_result = run_concurrently(
        spark,
        lambda: materialize(_joint_vocabulary(export.tables(), settings)),
        lambda: run_weekly_load(export),
    )
    return features.compute_vocabulary_drift(
        baseline_df, _joint_vocabulary(load_result.tables, settings)
    )


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many of each work's tag and summary terms are covered by the capped vocabularies.

    This identifies poorly represented works. A work with a squared norm of 0 has zero similarity to every work.
    """
    export = ExportReader(spark, folder)
    tables = export.tables()
    settings = get_model_settings(export)
    documents_df = materialize(corpus.documents(tables, settings.tag_rules))
    coverage_df = features.compute_feature_coverage(
        documents_df,
        _joint_vocabulary(tables, settings, documents_df),
        settings.weights,
    )
    return coverage_df.withColumn("squared_length", F.col("squared_length").cast("int"))
