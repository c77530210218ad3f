"""Queries that generate, explain and evaluate exact recommendations."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.functions.metadata import RATINGS
from talekin.functions.vectors import round_for_display
from talekin.operators import evaluation, recommendations, requests, tag_walk
from talekin.plans.recommenders import Recommender, semantic_recommender
from talekin.plans.training import train
from talekin.queries.common import (
    run_weekly_load,
    get_model_settings,
    get_most_liked_id,
    train_scratch_model,
)
from talekin.runtime import run_concurrently, materialize, create_scratch_folder
from talekin.schemas import RECOMMENDATION_SCHEMA, empty_frame
from talekin.settings import BlockWeights
from talekin.sources.export import ExportReader

# In order: default weights, equal weights, no metadata, tags only and summary only.
TRIAL_WEIGHTS = tuple(
    BlockWeights(*trial)
    for trial in ((3, 1, 2), (1, 1, 1), (3, 1, 0), (1, 0, 0), (0, 1, 0))
)


def _build_semantic_recommender(export: ExportReader) -> Recommender:
    return semantic_recommender(export.read("work_vectors"))


def _build_lexical_recommender(export: ExportReader) -> Recommender:
    return train_scratch_model(export).recommender


def _recommend_for_most_liked(recommender: Recommender) -> DataFrame:
    seed_id = get_most_liked_id(recommender.display)
    if seed_id is None:
        return empty_frame(recommender.rows.sparkSession, RECOMMENDATION_SCHEMA)
    return recommender.recommend(seed_id)


def _get_shelf_matches_by_recommender(export: ExportReader) -> dict[str, DataFrame]:
    def compute_matches(
        build_recommender: Callable[[ExportReader], Recommender],
    ) -> DataFrame:
        return materialize(
            build_recommender(export).matches(export.read("shelf_works"))
        )

    lexical, semantic = run_concurrently(
        export.spark,
        partial(compute_matches, _build_lexical_recommender),
        partial(compute_matches, _build_semantic_recommender),
    )
    return {"lexical": lexical, "semantic": semantic}


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten works most similar to the most liked work by tags, summary and metadata.

    Trains and saves the model, then queries the saved model. Kudos selects the seed but never affects a score.
    """
    return _recommend_for_most_liked(
        _build_lexical_recommender(ExportReader(spark, folder))
    )


def recommend_semantic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of the most liked work by embedding similarity."""
    return _recommend_for_most_liked(
        _build_semantic_recommender(ExportReader(spark, folder))
    )


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every work's lexical similarity to the most liked work."""
    model = train_scratch_model(ExportReader(spark, folder))
    seed_id = get_most_liked_id(model.display)
    if seed_id is None:
        return empty_frame(
            spark, {"seed_id": "bigint", "work_id": "bigint", "similarity": "double"}
        )
    return model.scores(seed_id)


def recommend_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten lexical recommendations for each shelved work."""
    export = ExportReader(spark, folder)
    return (
        _build_lexical_recommender(export)
        .recommend_many(export.read("shelf_works"))
        .recommendations
    )


def recommend_semantic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten semantic recommendations for each shelved work."""
    export = ExportReader(spark, folder)
    return (
        _build_semantic_recommender(export)
        .recommend_many(export.read("shelf_works"))
        .recommendations
    )


def recommend_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shelved work's semantic top ten among complete works rated general or teen.

    Candidates are filtered before ranking, so excluded works do not use up top-ten slots.
    """
    export = ExportReader(spark, folder)
    is_eligible = F.col("complete") & F.col("rating").isin(
        RATINGS["rating_gen"], RATINGS["rating_teen"]
    )
    return (
        _build_semantic_recommender(export)
        .recommend_many(export.read("shelf_works"), only=is_eligible)
        .recommendations
    )


def recommend_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shelved work's top ten recommendations, ranked by the mean of the lexical and semantic scores."""
    export = ExportReader(spark, folder)
    matrix = train_scratch_model(export).matrix
    vectors_df = export.read("work_vectors")
    hybrid_df = recommendations.hybrid(export.read("shelf_works"), matrix, vectors_df)
    return hybrid_df.select(
        "seed_id", "rank", "work_id", "similarity", "lexical", "semantic"
    )


def recommend_for_shelf(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten works for each shelf, excluding works already on it.

    A candidate's score is its mean lexical similarity to the works on the shelf.
    """
    export = ExportReader(spark, folder)
    model = train_scratch_model(export)
    matches_df = materialize(
        recommendations.recommend_for_shelves(export.read("shelf_works"), model.matrix)
    )
    return matches_df.join(model.display, "work_id").select(
        "shelf", "rank", "work_id", "title", "similarity"
    )


def recommend_diverse(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten semantic neighbours for each shelved work, balancing similarity with diversity.

    This prevents reposts and works from a single series from dominating the results.
    """
    export = ExportReader(spark, folder)
    return recommendations.diverse(
        export.read("shelf_works"), export.read("work_vectors")
    )


def recommend_tag_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten works for each shelf using personalized PageRank on the work-tag graph.

    Unlike cosine similarity, the random walk also reaches works that share no tag with the shelf.
    """
    export = ExportReader(spark, folder)
    return tag_walk.run_personalized_pagerank(
        export.tables(), export.read("shelf_works")
    )


def similar_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar authors for each author of a shelved work, by aggregated work embeddings."""
    export = ExportReader(spark, folder)
    return recommendations.find_similar_authors(
        export.read("shelf_works"), export.read("work_vectors")
    )


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each shelved work's lexical recommendation scores into tag, summary and metadata contributions."""
    export = ExportReader(spark, folder)
    model = train_scratch_model(export)
    matches_df = model.recommender.matches(export.read("shelf_works"))
    return recommendations.explain(matches_df, model.matrix, model.tag_vocabulary)


def weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shelved work's lexical top ten under five block weight configurations.

    Shows how sensitive the rankings are to the weights without retraining for each configuration.
    """
    export = ExportReader(spark, folder)
    matches_df = recommendations.sweep_block_weights(
        export.read("shelf_works"), train_scratch_model(export).matrix, TRIAL_WEIGHTS
    )
    return matches_df.select(
        "w_tags", "w_summary", "w_meta", "seed_id", "rank", "work_id", "similarity"
    )


def retrain_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly load, retrain, and return each shelved work's new top ten with their previous ranks."""
    export = ExportReader(spark, folder)
    model_root = create_scratch_folder(spark, "model")
    settings = get_model_settings(export)
    seeds_df = export.read("shelf_works")
    before_df, load_result = run_concurrently(
        spark,
        lambda: materialize(
            train(export.tables(), model_root, settings).recommender.matches(seeds_df)
        ),
        lambda: run_weekly_load(export),
    )
    after_df = train(load_result.tables, model_root, settings).recommender.matches(
        seeds_df
    )
    comparison_df = after_df.join(
        before_df.selectExpr("seed_id", "work_id", "rank AS previous_rank"),
        ["seed_id", "work_id"],
        "left",
    )
    return comparison_df.select(
        "seed_id",
        "rank",
        "work_id",
        round_for_display("similarity").alias("similarity"),
        "previous_rank",
    )


def missing_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested works that are missing from the recommender named in the request.

    These are the works to load, train on or embed next.
    """
    export = ExportReader(spark, folder)
    works_by_recommender = {
        "lexical": export.read("works"),
        "semantic": export.read("work_vectors"),
    }
    return requests.find_missing_seeds(
        export.read("work_requests"), works_by_recommender
    )


def recommender_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap of the lexical and semantic top ten for each shelved work present in both recommenders."""
    export = ExportReader(spark, folder)
    seeds_df = recommendations.get_seed_ids(export.read("shelf_works"))
    for table in ("works", "work_vectors"):
        seeds_df = (
            export.read(table).join(seeds_df, "work_id", "left_semi").select("work_id")
        )
    return evaluation.agreement(
        seeds_df.toDF("seed_id"), *_get_shelf_matches_by_recommender(export).values()
    )


def evaluate_recommenders(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well each recommender retrieves the other works in a shelved work's series.

    Series membership is a proxy for relevance labels, which the archive does not have.
    """
    export = ExportReader(spark, folder)
    metric_dfs = (
        evaluation.series_recall(
            export.read("shelf_works"), export.read("works"), matches_df
        ).select(F.lit(name).alias("recommender"), "*")
        for name, matches_df in _get_shelf_matches_by_recommender(export).items()
    )
    return reduce(DataFrame.union, metric_dfs)
