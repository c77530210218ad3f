"""Validate recommendation requests against the works available to each recommender."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.operators.lookups import find_unmatched_rows, join_on_skewed_key
from talekin.settings import TOP_N


def find_missing_seeds(
    requests: DataFrame, known_works: Mapping[str, DataFrame]
) -> DataFrame:
    """Return requested works missing from a recommender's `known_works`, with request count and last request time."""
    request_stats = (
        requests.select("request_id", "recommender", "work_id", "requested_at")
        .dropna(subset="work_id")
        .distinct()
        .groupBy("recommender", "work_id")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    missing = (
        find_unmatched_rows(
            request_stats.where(F.col("recommender") == name), works, "work_id"
        )
        for name, works in known_works.items()
    )
    return reduce(DataFrame.unionByName, missing).select(*request_stats.columns)


def validate_requests(
    requests: DataFrame, known_works: Mapping[str, DataFrame]
) -> DataFrame:
    """Fill in the default `top_n` and add a rejection `reason`, which is null for valid requests."""
    missing_seeds = find_missing_seeds(requests, known_works).selectExpr(
        "recommender", "work_id", "true AS is_unknown"
    )
    reason = (
        F.when(
            F.col("recommender").isNull() | ~F.col("recommender").isin(*known_works),
            "unknown_recommender",
        )
        .when(F.col("top_n") < 1, "bad_top_n")
        .when(F.col("work_id").isNull(), "no_work_id")
        .when(F.col("is_unknown"), "unknown_work")
    )
    flagged = join_on_skewed_key(
        requests, missing_seeds, ["recommender", "work_id"], "left"
    )
    return flagged.fillna({"top_n": TOP_N}).select(
        *requests.columns, reason.alias("reason")
    )
