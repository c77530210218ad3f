"""Models trained on the lexical features: tag suggestion, rating prediction and block weights."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import slice_by_cost
from talekin.functions.measures import LinearModelMeasure
from talekin.functions.metadata import RATINGS
from talekin.functions.vectors import safe_divide, sparse_dot
from talekin.operators.evaluation import SERIES_KEY
from talekin.operators.features import explode_feature_blocks
from talekin.operators.ordering import with_next_row
from talekin.operators.recommendations import with_features
from talekin.operators.search import TopNSearch
from talekin.runtime import collect_if_small, run_concurrently, materialize
from talekin.schemas import empty_frame
from talekin.settings import (
    FEATURE_BLOCKS,
    MAX_VOCABULARY,
    RANKING_DECIMALS,
    BlockWeights,
)

TAG_PROFILES = {"term": "string", "intercept": "double", "summary": "map<int,double>"}
RATING_EVIDENCE = {"block": "string", "idx": "int", "evidence": "array<double>"}
RATING_PRIORS = {"rating": "string", "works": "bigint"}
BLOCK_COEFFICIENTS = {"block": "string", "coefficient": "double", "weight": "double"}

# Hold out one in every N labelled works as a test set for measuring model accuracy.
HELD_OUT_ONE_IN = 5
# Profiles per task when the model is not broadcast. Capped because a profile can span the whole summary vocabulary.
PROFILES_PER_TILE = 512
# Number of model weights per broadcast, at 12 bytes each.
WEIGHTS_PER_SLICE = 3_000_000
# Additive smoothing for feature totals, so that a rare feature seen in only a few works cannot dominate.
SMOOTHING = 3.0


def _assign_split(is_labelled: Column) -> Column:
    is_held_out = F.col("work_id") % HELD_OUT_ONE_IN == 0
    return (
        F.when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def select_target_terms(
    tag_vocabulary: DataFrame, work_count: int, max_percent: int = 5
) -> DataFrame:
    """Return the tag terms eligible for suggestion: those on at most `max_percent` percent of works."""
    return tag_vocabulary.where(F.col("df") * 100 <= work_count * max_percent).select(
        "idx", "term"
    )


def build_tag_examples(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """Return works that have summary features, with their target term indices as `labels` and their `split`."""
    with_summary = matrix.where("size(summary) > 0")
    work_targets = with_summary.selectExpr(
        "work_id", "explode(map_keys(tags)) AS idx"
    ).join(F.broadcast(targets), "idx")
    examples = with_summary.join(
        work_targets.groupBy("work_id").agg(F.collect_list("idx").alias("labels")),
        "work_id",
        "left",
    )
    return examples.select(
        "work_id",
        "summary",
        "labels",
        _assign_split(F.col("labels").isNotNull()).alias("split"),
    )


def fit_tag_profiles(examples: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit a linear profile per target: its prior as `intercept`, plus weights for positively associated terms."""
    training = examples.where("split = 'train'")
    terms = training.selectExpr("labels", "explode(summary) AS (feature, weight)")
    feature_totals = terms.groupBy("feature").agg(F.sum("weight").alias("overall"))
    label_priors = (
        training.selectExpr("explode(labels) AS idx")
        .groupBy("idx")
        .count()
        .select(
            "idx",
            (F.col("count") / training.select(F.count("*")).scalar()).alias("share"),
        )
    )
    excess = (
        terms.selectExpr("feature", "weight", "explode(labels) AS idx")
        .groupBy("idx", "feature")
        .agg(F.sum("weight").alias("together"))
        .join(F.broadcast(feature_totals), "feature")
        .join(F.broadcast(label_priors), "idx")
        .selectExpr("idx", "feature", "overall", "together - share * overall AS excess")
    )
    predictive_features = excess.where("excess > 1e-9")
    weights_sql = f"map_from_entries(sort_array(collect_list(struct(feature, excess / (overall + {SMOOTHING})))))"
    profiles = targets.join(
        predictive_features.groupBy("idx").agg(F.expr(weights_sql).alias("summary")),
        "idx",
        "left",
    )
    return profiles.join(label_priors, "idx", "left").selectExpr(
        "term",
        "coalesce(share, 0d) AS intercept",
        "coalesce(summary, map()) AS summary",
    )


def suggest_tags(examples: DataFrame, profiles: DataFrame, count: int = 5) -> DataFrame:
    """Return the target terms whose profiles score highest against each work's summary.

    Model size is bounded by the vocabularies but the number of works is not, so profiles are broadcast in slices
    to avoid shuffling summaries. Above `MAX_VOCABULARY` profiles, a tiled search produces the same result.
    """
    search = TopNSearch(
        LinearModelMeasure("summary"), count, match="term", skip_self=False
    )
    seeds = examples.selectExpr("work_id AS seed_id", "split", "summary")
    profile_sizes = collect_if_small(
        profiles.selectExpr("term", "size(summary) AS weights"), MAX_VOCABULARY
    )
    if profile_sizes is None:
        single_cell_inputs = (
            df.withColumn("cell", F.lit(0)) for df in (seeds, profiles)
        )
        matches = search.within_cells(*single_cell_inputs, per_tile=PROFILES_PER_TILE)
    elif profile_sizes["weights"].to_numpy().sum() <= WEIGHTS_PER_SLICE:
        matches = search.among_few(seeds, profiles.toArrow())
    else:
        terms, weight_counts = (
            column.to_numpy() for column in profile_sizes.sort_by("term").columns
        )
        term_chunks = (
            terms[span] for span in slice_by_cost(weight_counts, WEIGHTS_PER_SLICE)
        )
        slices = (
            profiles.where(F.col("term").between(chunk[0], chunk[-1])).toArrow()
            for chunk in term_chunks
        )
        matches = search.among_slices(seeds, slices)
    return matches.selectExpr("seed_id AS work_id", "split", "rank", "term")


def build_rating_labels(works: DataFrame) -> DataFrame:
    """Return each work's `rating` and `split`."""
    return works.select(
        "work_id",
        _assign_split(F.col("rating").isin(*RATINGS.values())).alias("split"),
        "rating",
    )


def fit_rating_priors(labels: DataFrame) -> DataFrame:
    return (
        labels.where("split = 'train'")
        .groupBy("rating")
        .agg(F.count("*").alias("works"))
    )


def fit_rating_weights(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit complement naive Bayes (Rennie et al., 2003): features rare under other ratings get higher weights."""
    training = matrix.join(labels.where("split = 'train'"), "work_id")
    features = explode_feature_blocks(training, "tags", "summary", keep=("rating",))
    complement_aggs = (
        F.expr(f"sum(IF(rating = '{rating}', 0d, weight)) + {SMOOTHING} AS {flag}")
        for flag, rating in RATINGS.items()
    )
    complement_sums = materialize(
        features.groupBy("block", "idx").agg(*complement_aggs)
    )
    totals = complement_sums.select(
        F.struct(*(F.sum(flag).alias(flag) for flag in RATINGS))
    ).scalar()
    evidence_sql = ", ".join(f"-ln({flag} / totals.{flag})" for flag in RATINGS)
    return complement_sums.withColumn("totals", totals).selectExpr(
        "block", "idx", f"array({evidence_sql}) AS evidence"
    )


def predict_ratings(
    matrix: DataFrame, labels: DataFrame, evidence: DataFrame, priors: DataFrame
) -> DataFrame:
    """Add `predicted`: the highest-scoring rating seen in training, with ties going to the most frequent."""
    rating_counts = {row.rating: row.works for row in priors.take(len(RATINGS))}
    scores = (
        explode_feature_blocks(matrix, "tags", "summary")
        .join(F.broadcast(evidence), ["block", "idx"])
        .groupBy("work_id")
        .agg(
            *(
                F.expr(f"sum(weight * evidence[{i}]) AS {flag}")
                for i, flag in enumerate(RATINGS)
            )
        )
    )
    candidates_sql = ", ".join(
        f"struct(round(coalesce({flag}, 0d), {RANKING_DECIMALS}) AS total, {rating_counts[rating]}L AS works, '{rating}' AS rating)"
        for flag, rating in RATINGS.items()
        if rating in rating_counts
    )
    prediction_sql = (
        f"array_max(array({candidates_sql})).rating"
        if rating_counts
        else "CAST(NULL AS string)"
    )
    scored = labels.join(scores, "work_id", "left")
    return scored.selectExpr(
        "work_id", "split", "rating", f"{prediction_sql} AS predicted"
    )


def build_series_pairs(works: DataFrame) -> DataFrame:
    """Pair each work with the next in its series (`label` 1), and the next overall if not in that series (0)."""
    keyed = works.selectExpr("work_id", SERIES_KEY)
    next_by_series, next_by_id = run_concurrently(
        works.sparkSession,
        lambda: with_next_row(keyed.dropna(), ["series_key", "work_id"]),
        lambda: with_next_row(keyed, ["work_id"]),
    )
    positive_pairs = next_by_series.where("series_key = next.series_key").withColumn(
        "label", F.lit(1.0)
    )
    negative_pairs = next_by_id.where(
        "(series_key = next.series_key) IS NOT TRUE"
    ).withColumn("label", F.lit(0.0))
    return positive_pairs.unionByName(negative_pairs).selectExpr(
        "work_id", "next.work_id AS other_id", "label"
    )


def fit_block_weights(
    pairs: DataFrame,
    matrix: DataFrame,
    weights: BlockWeights,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Learn block weights by logistic regression of the pair labels on per-block cosine similarity.

    `weights` are the block weights already applied to the matrix. Weights are squared in the score, so the learned
    weights are the square roots of the coefficients, scaled so that the maximum weight is unchanged.
    """
    spark = pairs.sparkSession
    cosines = [
        safe_divide(
            sparse_dot(F.col(f"one.{block}"), F.col(f"other.{block}")), F.lit(weight**2)
        )
        for block, weight in zip(FEATURE_BLOCKS, weights)
    ]
    pair_features = with_features(pairs, matrix, one="work_id", other="other_id")
    examples = materialize(
        pair_features.select("label", F.array(*cosines).alias("cosines")).hint(
            "rebalance"
        )
    )
    if examples.select("label").distinct().count() < 2:
        return empty_frame(spark, BLOCK_COEFFICIENTS)
    # Spark's L2 term is half of regParam times the squared coefficients.
    regression = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-8
    )
    coefficients = regression.fit(
        examples.withColumn("features", array_to_vector("cosines"))
    ).coefficients.toArray()
    rows = [
        F.struct(
            F.lit(block).alias("block"),
            F.lit(value).alias("coefficient"),
            F.lit(
                max(weights) * (value / coefficients.max()) ** 0.5 if value > 0 else 0.0
            ).alias("weight"),
        )
        for block, value in zip(FEATURE_BLOCKS, coefficients.tolist())
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
