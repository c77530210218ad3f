"""Tests that compare exact top-N search with brute-force score matrices."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talekin.functions.arrays import Sparse, slice_by_cost
from talekin.functions.measures import Semantic, make_sparse_product
from talekin.operators import ordering, recommendations, search, tag_walk
from talekin.operators.search import TopNSearch
from talekin.operators.vector_sums import sum_unit_vectors
from talekin.plans.recommenders import UnknownWorkError, semantic_recommender
from talekin.queries import recommending
from talekin.schemas import SHELF_WORK_SCHEMA
from tests import brute_force
from tests.building import make_df, make_points_df, collect_sorted_rows, make_tables

# A small value range produces many ties, duplicates, opposite vectors and zero vectors.
VECTORS = np.random.default_rng(3).integers(-1, 2, (120, 3))


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 9), st.integers(1, 70))
def test_sparse_product_matches_dense_product(seed, left_rows, right_rows):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.normal(size=(num_rows, 30))
        * (rng.random((num_rows, 30)) < rng.random(30) ** 6 * rng.integers(2))
        for num_rows in (left_rows, right_rows)
    )
    multiply = make_sparse_product(Sparse.from_dense(right))
    np.testing.assert_allclose(
        multiply(Sparse.from_dense(left)), left @ right.T, atol=1e-12
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)))
def test_slice_by_cost_covers_each_item_once(costs):
    assert [
        cost for span in slice_by_cost(np.array(costs), 20) for cost in costs[span]
    ] == costs


@pytest.mark.parametrize(
    "strategy", ["seeds broadcast", "candidates broadcast", "tiles"]
)
def test_search_strategy_matches_brute_force(spark, configure, monkeypatch, strategy):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    if strategy == "tiles":
        monkeypatch.setattr(search, "MAX_BROADCAST_SEEDS", 5)
        monkeypatch.setattr(search, "TILE_ROWS", 25)
    points_df = make_points_df(spark, VECTORS)
    searcher = TopNSearch(Semantic(), 150)
    seeds_df = points_df.selectExpr(
        "work_id AS seed_id",
        "vector",
        "IF(work_id = 0, 150, 1 + work_id % 12) AS top_n",
    )
    if strategy == "candidates broadcast":
        matches_df = searcher.among_few(seeds_df, points_df.toArrow())
    else:
        matches_df = searcher.exact(seeds_df, points_df)
    scores = brute_force.cosines(VECTORS)
    assert collect_sorted_rows(matches_df, "seed_id", "rank", "work_id") == [
        (seed_id, rank, work_id)
        for seed_id in scores.index
        for rank, work_id in enumerate(
            brute_force.best(
                scores, seed_id, 1 + seed_id % 12 if seed_id else 150
            ).index,
            1,
        )
    ]


def test_recommend_raises_for_work_without_embedding(spark):
    with pytest.raises(UnknownWorkError, match="embedded"):
        semantic_recommender(make_points_df(spark, VECTORS)).recommend(-1)


def select_diverse_matches(scores, seed_id: int) -> list[tuple]:
    candidates = sorted(brute_force.best(scores, seed_id, 50).index)
    selected = []
    while candidates and len(selected) < 10:
        redundancy = (
            scores.loc[candidates, [row[2] for row in selected]].max(axis=1)
            if selected
            else 0
        )
        mmr_scores = 0.7 * scores.loc[seed_id, candidates] - 0.3 * redundancy
        best_id = mmr_scores.round(9).idxmax()
        selected.append(
            (
                seed_id,
                len(selected) + 1,
                best_id,
                scores.loc[seed_id, best_id],
                mmr_scores[best_id],
            )
        )
        candidates.remove(best_id)
    return selected


def test_mmr_for_shelf_works_matches_brute_force(spark, export_folder):
    scores = brute_force.cosines(brute_force.vectors(export_folder))
    seed_ids = brute_force.vectors(
        export_folder, "FROM work_vectors SEMI JOIN shelf_works USING (work_id)"
    ).index
    expected = [
        row for seed_id in seed_ids for row in select_diverse_matches(scores, seed_id)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(recommending.recommend_diverse(spark, export_folder)),
        expected,
        0,
        1e-9,
    )


def test_mmr_handles_exhausted_candidate_pool(spark):
    vectors = np.array([[1, 0], [1, 0], [0, 0], [-1, 0], [1, 1], [-1, -2]])
    points_df = make_points_df(spark, vectors)
    scores = brute_force.cosines(vectors)
    expected = [
        row
        for seed_id in scores.index
        for row in select_diverse_matches(scores, seed_id)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(recommendations.diverse(points_df, points_df)),
        expected,
        0,
        1e-9,
    )


def test_sum_unit_vectors_aggregates_keys_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    keyed_df = make_points_df(spark, VECTORS).withColumn(
        "key", F.expr("IF(work_id % 2 = 0, 0, work_id % 9)")
    )
    keys = np.array([0 if idx % 2 == 0 else idx % 9 for idx in range(len(VECTORS))])
    unit_vectors = VECTORS / np.maximum(
        np.linalg.norm(VECTORS, axis=1, keepdims=True), 1
    )
    sums = collect_sorted_rows(sum_unit_vectors(keyed_df, "key"))
    assert [(key, count) for key, _, count in sums] == list(
        enumerate(np.bincount(keys))
    )
    for key, vector_sum, _ in sums:
        np.testing.assert_allclose(
            vector_sum, unit_vectors[keys == key].sum(axis=0), atol=1e-12
        )


def test_top_n_ranks_rows_across_partitions(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 10)
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, 0, id % 11) AS value")
    expected = sorted(range(500), key=lambda idx: (-(idx % 11 if idx % 3 else 0), idx))[
        :450
    ]
    assert collect_sorted_rows(
        ordering.get_top_n_rows(df, [F.desc("value"), "id"], 450), "rank", "id"
    ) == list(enumerate(expected, 1))


def test_pagerank_handles_split_tags_and_multiple_shelf_batches(spark, monkeypatch):
    monkeypatch.setattr(tag_walk, "WORKS_PER_PART", 3)
    adjacency = np.random.default_rng(4).random((20, 6)) < [
        0.9,
        0.3,
        0.2,
        0.2,
        0.1,
        0.1,
    ]
    adjacency[0] = False
    tag_lists = [
        [f"tag {tag}" for tag in np.flatnonzero(tag_mask)] for tag_mask in adjacency
    ]
    tables = make_tables(
        spark,
        [{"work_id": work_id, "tags": tags} for work_id, tags in enumerate(tag_lists)],
    )
    shelves = {f"shelf {idx:02}": [idx, 2 * idx] for idx in range(1, 10)}
    shelf_rows = [
        (name, work_id)
        for name, work_ids in shelves.items()
        for work_id in [*work_ids, *work_ids, 0, None]
    ] + [("empty", 0)]

    transition_matrix = (adjacency / np.maximum(adjacency.sum(1, keepdims=True), 1)) @ (
        adjacency / np.maximum(adjacency.sum(0), 1)
    ).T
    expected = []
    for name, work_ids in shelves.items():
        scores = restart_probs = (
            np.isin(np.arange(20), work_ids)
            * adjacency.any(1)
            / adjacency[work_ids].any(1).sum()
        )
        for _ in range(4):
            scores = 0.85 * scores @ transition_matrix + 0.15 * restart_probs
        ranked_ids = sorted(
            set(np.flatnonzero(scores)) - set(work_ids),
            key=lambda work_id: (-scores[work_id].round(12), work_id),
        )
        expected += [
            (name, rank, work_id, pytest.approx(scores[work_id]))
            for rank, work_id in enumerate(ranked_ids[:10], 1)
        ]
    assert (
        collect_sorted_rows(
            tag_walk.run_personalized_pagerank(
                tables, make_df(spark, SHELF_WORK_SCHEMA, shelf_rows), steps=4
            )
        )
        == expected
    )
