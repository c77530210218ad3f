"""Exact recommenders over the feature matrix and the vector table."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import to_matrix, unit_rows
from talekin.functions.measures import (
    HybridSimilarity,
    LexicalSimilarity,
    SimilarityMeasure,
    ReweightedLexicalSimilarity,
    Semantic,
    MeanLexicalSimilarity,
)
from talekin.functions.vectors import (
    safe_divide,
    round_for_display,
    sparse_dot,
    squared_length,
)
from talekin.operators.features import explode_feature_blocks
from talekin.operators.lookups import semi_join_keys
from talekin.operators.search import TopNSearch
from talekin.operators.vector_sums import sum_unit_vectors
from talekin.runtime import run_concurrently, materialize
from talekin.schemas import DISPLAY_COLUMNS, RECOMMENDATION_SCHEMA
from talekin.settings import FEATURE_BLOCKS, RANKING_DECIMALS, TOP_N, BlockWeights


def get_seed_ids(requested: DataFrame) -> DataFrame:
    """Return the distinct, non-null `work_id` values."""
    return requested.select("work_id").dropna().distinct()


def as_seeds(df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    return df.selectExpr("work_id AS seed_id", *measure.columns)


def get_known_seeds(
    requested: DataFrame, df: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    return as_seeds(semi_join_keys(df, requested.select("work_id")), measure)


def neighbours(
    requested: DataFrame,
    df: DataFrame,
    measure: SimilarityMeasure,
    top_n: int = TOP_N,
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Return the nearest neighbours of each requested work found in `df`, limited by `candidate_filter` if set."""
    candidates = df if candidate_filter is None else df.where(candidate_filter)
    return TopNSearch(measure, top_n).exact(
        get_known_seeds(requested, df, measure), candidates
    )


def with_display_columns(matches: DataFrame, work_details: DataFrame) -> DataFrame:
    """Add each recommended work's display columns and round the similarity for display."""
    joined = materialize(matches).join(
        work_details.select("work_id", *DISPLAY_COLUMNS), "work_id"
    )
    return joined.withColumn("similarity", round_for_display("similarity")).select(
        *RECOMMENDATION_SCHEMA
    )


def _block_contributions(seed_column: str, work_column: str) -> dict[str, Column]:
    """Return each block's contribution to the lexical similarity of two feature structs."""

    def squared_norm(column: str) -> Column:
        return sum(
            squared_length(F.col(f"{column}.{block}")) for block in FEATURE_BLOCKS
        )

    norm_product = F.sqrt(squared_norm(seed_column) * squared_norm(work_column))
    return {
        block: safe_divide(
            sparse_dot(
                F.col(f"{seed_column}.{block}"), F.col(f"{work_column}.{block}")
            ),
            norm_product,
        )
        for block in FEATURE_BLOCKS
    }


def with_features(pairs: DataFrame, matrix: DataFrame, **id_columns: str) -> DataFrame:
    """For each `name=id_column`, add that work's feature blocks as the struct `name`."""
    for name, id_column in id_columns.items():
        pairs = pairs.join(
            matrix.select(
                F.col("work_id").alias(id_column), F.struct(*FEATURE_BLOCKS).alias(name)
            ),
            id_column,
        )
    return pairs


def explain(
    matches: DataFrame, matrix: DataFrame, tag_vocabulary: DataFrame
) -> DataFrame:
    """Break down each lexical match's score by block, and list the tag terms the two works share."""
    contributions = {
        f"from_{block}": score
        for block, score in _block_contributions("seed", "work").items()
    }
    matches = materialize(matches)
    work_ids = matches.selectExpr("explode(array(seed_id, work_id)) AS work_id")
    work_features = materialize(matrix.join(work_ids, "work_id", "left_semi"))
    pairs = with_features(
        matches, work_features, seed="seed_id", work="work_id"
    ).withColumns(contributions)
    shared_tags = pairs.withColumn(
        "idx",
        F.expr(
            "explode_outer(array_intersect(map_keys(seed.tags), map_keys(work.tags)))"
        ),
    )
    return (
        shared_tags.join(F.broadcast(tag_vocabulary), "idx", "left")
        .groupBy("seed_id", "rank", "work_id", *contributions)
        .agg(F.expr("concat_ws(' ', sort_array(collect_list(term))) AS shared_tags"))
    )


def hybrid(
    requested: DataFrame, matrix: DataFrame, points: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Rank all works by the mean of lexical and semantic similarity, so a runner-up on both can rank first."""
    # Force a sort-merge join: Spark estimates an array at a few bytes and would broadcast far too many vectors.
    vectors = points.select("work_id", "vector").hint("merge")
    seed_vectors = get_known_seeds(requested, points, Semantic())
    seeds = get_known_seeds(requested, matrix, LexicalSimilarity()).join(
        seed_vectors, "seed_id", "left"
    )
    return TopNSearch(HybridSimilarity(), top_n).exact(
        seeds, matrix.join(vectors, "work_id", "left")
    )


def sweep_block_weights(
    requested: DataFrame,
    matrix: DataFrame,
    trials: Sequence[BlockWeights],
    top_n: int = TOP_N,
) -> DataFrame:
    """Return each seed's lexical matches under each trial's block weights, using a single scan of the matrix."""
    weight_structs = [
        F.struct(
            *(
                F.lit(weight).alias(f"w_{block}")
                for block, weight in zip(FEATURE_BLOCKS, trial)
            )
        )
        for trial in trials
    ]
    seeds = get_known_seeds(requested, matrix, ReweightedLexicalSimilarity()).select(
        F.inline(F.array(*weight_structs)), "*"
    )
    return TopNSearch(ReweightedLexicalSimilarity(), top_n).exact(seeds, matrix)


def recommend_for_shelves(
    shelf_works: DataFrame, matrix: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Recommend the works with the highest mean lexical similarity to each shelf, excluding its members.

    That mean equals one dot product with the centroid of the members' unit feature vectors, so each shelf
    is scored as a single seed, bounded by the vocabulary size regardless of how many works it holds.
    """
    members = materialize(
        shelf_works.select("shelf", "work_id").distinct().join(matrix, "work_id")
    )
    shelf_sizes = members.groupBy("shelf").agg(F.count("*").alias("members"))
    norm = F.sqrt(sum(squared_length(F.col(block)) for block in FEATURE_BLOCKS))
    feature_sums = (
        explode_feature_blocks(
            members.withColumn("length", norm),
            *FEATURE_BLOCKS,
            keep=("shelf", "length"),
        )
        .groupBy("shelf", "block", "idx")
        .agg(F.expr("sum(weight / length) AS total"))
    )
    entries_sql = "sort_array(collect_list(struct(idx, total / members)) FILTER (WHERE block = '{}'))"
    block_aggs = (
        F.map_from_entries(F.expr(entries_sql.format(block))).alias(block)
        for block in FEATURE_BLOCKS
    )
    centroids = (
        feature_sums.join(shelf_sizes, "shelf").groupBy("shelf").agg(*block_aggs)
    )
    seeds = shelf_sizes.join(centroids, "shelf", "left").selectExpr(
        "shelf AS seed_id", "members AS spare", *FEATURE_BLOCKS
    )
    search = TopNSearch(
        MeanLexicalSimilarity(),
        top_n,
        skip_self=False,
        barred=members.selectExpr("shelf AS seed_id", "work_id"),
    )
    return search.exact(seeds, matrix).selectExpr(
        "seed_id AS shelf", "rank", "work_id", "similarity"
    )


def find_similar_authors(
    requested: DataFrame, points: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """For each author of a requested work, return the authors with the most similar aggregate embeddings."""
    authors = F.array_distinct(F.array_remove(F.split("authors", ","), ""))
    author_works = points.select(
        "work_id", "vector", F.explode(authors).alias("author")
    )
    profiles, seed_authors = run_concurrently(
        points.sparkSession,
        lambda: materialize(sum_unit_vectors(author_works, "author")),
        lambda: materialize(
            author_works.join(get_seed_ids(requested), "work_id", "left_semi").select(
                "author"
            )
        ),
    )
    seeds = profiles.join(seed_authors, "author", "left_semi").selectExpr(
        "author AS seed_id", "vector"
    )
    matches = materialize(
        TopNSearch(Semantic(), top_n, match="author").exact(seeds, profiles)
    )
    return matches.join(profiles, "author").selectExpr(
        "seed_id AS seed_author", "rank", "author", "similarity", "points"
    )


def diverse(
    requested: DataFrame,
    points: DataFrame,
    top_n: int = TOP_N,
    pool_size: int = 50,
    relevance_weight: float = 0.7,
) -> DataFrame:
    """Rerank each seed's `pool_size` nearest points by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

    def rerank_by_mmr(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("work_id")
        unit_vectors = unit_rows(to_matrix(candidates["vector"]))
        relevance = relevance_weight * candidates["similarity"].to_numpy()
        redundancy = (1 - relevance_weight) * (unit_vectors @ unit_vectors.T)
        selected_indices, gains = [], []
        for _ in range(min(top_n, candidates.num_rows)):
            mmr_scores = relevance - (
                redundancy[selected_indices].max(axis=0) if selected_indices else 0
            )
            mmr_scores[selected_indices] = -np.inf
            selected_indices.append(int(mmr_scores.round(RANKING_DECIMALS).argmax()))
            gains.append(mmr_scores[selected_indices[-1]])
        selected = candidates.select(["seed_id", "work_id", "similarity"]).take(
            selected_indices
        )
        ranks = pa.array(range(1, len(selected_indices) + 1), pa.int32())
        return selected.add_column(1, "rank", ranks).append_column("gain", [gains])

    nearest = materialize(neighbours(requested, points, Semantic(), pool_size))
    candidate_pools = nearest.join(points.select("work_id", "vector"), "work_id")
    schema = "seed_id bigint, rank int, work_id bigint, similarity double, gain double"
    return candidate_pools.groupBy("seed_id").applyInArrow(rerank_by_mmr, schema)


def lexical_scores(seed: pa.Table, matrix: DataFrame) -> DataFrame:
    """Compute the lexical similarity of every work to a single row of the feature matrix."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (scores,) = LexicalSimilarity().against(seed)(
                pa.Table.from_batches([batch])
            )
            yield pa.record_batch(
                {"work_id": batch["work_id"], "similarity": scores[:, 0].clip(max=1.0)}
            )

    return matrix.mapInArrow(score_partition, "work_id bigint, similarity double")
