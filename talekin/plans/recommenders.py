"""Recommend similar works from a saved model or a vector table."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.functions.measures import IndexableMeasure, Semantic
from talekin.operators import recommendations
from talekin.operators.lookups import find_unmatched_rows
from talekin.operators.search import TopNSearch
from talekin.runtime import run_concurrently
from talekin.settings import TOP_N

log = logging.getLogger(__name__)


class UnknownWorkError(ValueError):
    """Raised when a requested work is not in the recommender's data."""


class BatchRecommendations(NamedTuple):
    """Recommendations for a batch's known seeds, and the ids of its unknown seeds."""

    recommendations: DataFrame
    unknown_seeds: DataFrame


@dataclass(frozen=True)
class Recommender:
    """Ranks `rows` by `measure` and adds `display` columns. `remedy` is the hint reported for unknown works."""

    measure: IndexableMeasure
    rows: DataFrame
    display: DataFrame
    remedy: str

    def recommend(self, work_id: int, top_n: int = TOP_N) -> DataFrame:
        """Return the `top_n` most similar other works in rank order. Raises UnknownWorkError for an unknown id."""
        matches = TopNSearch(self.measure, top_n).for_few(self.seed(work_id), self.rows)
        return (
            recommendations.with_display_columns(matches, self.display)
            .orderBy("rank")
            .limit(top_n)
        )

    def recommend_many(
        self, requested_ids: DataFrame, top_n: int = TOP_N, only: Column | None = None
    ) -> BatchRecommendations:
        """Return recommendations for each requested `work_id`. `only` filters the candidates before ranking."""
        unknown_seeds = find_unmatched_rows(
            recommendations.get_seed_ids(requested_ids), self.rows, "work_id"
        )
        matches, unknown_count = run_concurrently(
            requested_ids.sparkSession,
            lambda: recommendations.with_display_columns(
                self.matches(requested_ids, top_n, only), self.display
            ),
            unknown_seeds.count,
        )
        if unknown_count:
            log.warning(
                "%d requested works are unknown; %s", unknown_count, self.remedy
            )
        return BatchRecommendations(matches, unknown_seeds)

    def matches(
        self, requested_ids: DataFrame, top_n: int = TOP_N, only: Column | None = None
    ) -> DataFrame:
        """Return ranked ids and unrounded scores, without display columns, for each known requested work."""
        return recommendations.neighbours(
            requested_ids, self.rows, self.measure, top_n, only
        )

    @property
    def ids(self) -> DataFrame:
        return self.rows.select("work_id")

    def seeds(self, requested_ids: DataFrame) -> DataFrame:
        """Return seed rows for the requested works, skipping unknown ids."""
        return recommendations.get_known_seeds(requested_ids, self.rows, self.measure)

    def nearest(self, seeds: DataFrame, top_n: int = TOP_N) -> DataFrame:
        return TopNSearch(self.measure, top_n).exact(seeds, self.rows)

    def seed(self, work_id: int) -> pa.Table:
        """Return the seed row for one work. Raises UnknownWorkError for an unknown id."""
        row = recommendations.as_seeds(
            self.rows.where(F.col("work_id") == work_id), self.measure
        ).toArrow()
        if not row.num_rows:
            raise UnknownWorkError(f"work {work_id} is unknown; {self.remedy}")
        return row


def semantic_recommender(points: DataFrame) -> Recommender:
    return Recommender(
        Semantic(), points, points, "a work gets its point when it is embedded"
    )
