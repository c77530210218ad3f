"""Test the cell index and near-duplicate detection against brute-force results."""

from collections import Counter

import numpy as np
import pytest
from talekin.functions.signatures import CosineLSH
from talekin.operators import buckets, components, reposts
from talekin.operators.recommendations import as_seeds
from talekin.plans.indexing import SavedIndex
from talekin.schemas import VECTOR_UPDATE_SCHEMA
from talekin.settings import IndexSettings
from tests import brute_force
from tests.building import NOW, make_df, make_points_df, collect_sorted_rows

SHELF_FILTER_SQL = "FROM ({}) SEMI JOIN shelf_works USING (work_id)"


@pytest.fixture(scope="module")
def semantic_scores(export_folder):
    return brute_force.cosines(brute_force.vectors(export_folder))


def test_update_reassigns_points_to_cells_without_refitting_centroids(spark, tmp_path):
    vectors = np.repeat(np.eye(3), 30, axis=0) + np.random.default_rng(11).normal(
        0, 0.05, (90, 3)
    )
    initial_index = SavedIndex.build(
        make_points_df(spark, vectors),
        str(tmp_path),
        IndexSettings(1.0, cell_size=10),
        dimensions=3,
    )
    updates = [
        (1, 0, [1, 1, 1]),
        (2, 0, vectors[89]),
        (3, 1, [0, 1]),
        (4, 90, vectors[40]),
        (5, 91, [0, 0, 0]),
    ]
    rows = [
        {
            "update_id": update_id,
            "work_id": work_id,
            "vector": vector,
            "written_at": NOW,
        }
        for update_id, work_id, vector in updates
    ]
    initial_index.update(make_df(spark, VECTOR_UPDATE_SCHEMA, rows))

    index = SavedIndex.load(spark, str(tmp_path))
    assert index.version.folders["centres"] == initial_index.version.folders["centres"]
    neighbours_df = index.search(
        make_df(
            spark, {"work_id": "bigint"}, [(0,), (1,), (90,), (91,), (92,), (None,)]
        ),
        top_n=1,
    )
    scores = brute_force.cosines(
        np.vstack([vectors[89], vectors[1:], vectors[40], np.zeros(3)])
    )
    assert (
        brute_force.validate_and_compute_recall(
            neighbours_df.toPandas(), scores, dict.fromkeys([0, 1, 90, 91], 1)
        )
        == 1
    )


def get_ground_truth_pairs(scores) -> list[tuple]:
    left, right = np.nonzero(np.triu(scores.round(9).to_numpy() >= 0.95, 1))
    return list(zip(scores.index[left], scores.index[right]))


@pytest.fixture
def crowded_vectors(monkeypatch) -> np.ndarray:
    """Return duplicates, near-duplicates, a long similarity chain and zero vectors; lower limits to force bucket splits."""
    monkeypatch.setattr(buckets, "PART_ROWS", 16)
    monkeypatch.setattr(reposts, "COPIES_PER_LIST", 7)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(200, 24))
    vectors[:30], vectors[30:80] = vectors[0], vectors[0] + rng.normal(0, 0.2, (50, 24))
    angles = np.arange(15)[:, None] * 0.25
    vectors[80:95], vectors[95:98] = (
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        0,
    )
    return rng.permutation(vectors)


def test_finds_near_duplicate_pairs_in_skewed_buckets(spark, crowded_vectors):
    scores = brute_force.cosines(crowded_vectors)
    expected = [
        (a, b, pytest.approx(scores.loc[a, b]), a % 3 == b % 3 != 0)
        for a, b in get_ground_truth_pairs(scores)
    ]
    assert (
        collect_sorted_rows(
            reposts.find_near_duplicate_pairs(make_points_df(spark, crowded_vectors))
        )
        == expected
    )


def test_finds_near_duplicate_groups_in_skewed_buckets(spark, crowded_vectors):
    component_ids = brute_force.find_connected_components(
        200, get_ground_truth_pairs(brute_force.cosines(crowded_vectors))
    )
    sizes = Counter(component_ids)
    canonical_ids = {
        component_ids[i]: i for i in sorted(range(200), key=lambda i: (i % 7, -i))
    }
    expected = [
        (i, group, sizes[group], canonical_ids[group] == i)
        for i, group in enumerate(component_ids)
    ]
    assert (
        collect_sorted_rows(
            reposts.find_near_duplicate_groups(make_points_df(spark, crowded_vectors))
        )
        == expected
    )


@pytest.mark.parametrize("points", [1_000, 10**6, 10**9])
def test_lsh_finds_pairs_at_threshold_for_any_dataset_size(points):
    lsh = CosineLSH(0.95, points)
    rng = np.random.default_rng(7)
    vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(1_000, 384, 2))
    ).Q.transpose(2, 0, 1)
    signatures, cells = lsh.apply(vectors)
    other_signatures, other_cells = lsh.apply(
        0.95 * vectors + np.sqrt(1 - 0.95**2) * orthogonal_vectors
    )
    assert (cells == other_cells).any(axis=1).mean() >= 0.99
    assert (lsh.count_plausible(signatures, other_signatures) == 1).all()
    duplicate_signatures = np.repeat(other_signatures[:1], 300, axis=0)
    assert list(lsh.count_plausible(signatures[:2], duplicate_signatures)) == [300, 0]


def test_connected_components_on_graph_exceeding_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_IN_ONE_TASK", 40)
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(150, i) for i in range(70, 130)]
        + [(140, 141), (141, 140)]
    )
    rows = collect_sorted_rows(
        components.connected_components(
            make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    )
    expected_components = brute_force.find_connected_components(151, edges)
    assert [node for node, _ in rows] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(
        expected_components[node] == expected_components[component]
        for node, component in rows
    )
    assert len({component for _, component in rows}) == 3
