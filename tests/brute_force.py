"""Brute-force reference implementations for inputs whose full score matrices fit in memory."""

import numpy as np
import pandas as pd

from talekin.queries import model_sql
from tests.comparing import run_sql


def normalize_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.div(np.linalg.norm(rows, axis=1), axis=0).fillna(0)


def cosines(rows: pd.DataFrame | np.ndarray) -> pd.DataFrame:
    """Return the pairwise cosine similarity matrix, with the row labels on both axes."""
    normalized = normalize_rows(
        rows
        if isinstance(rows, pd.DataFrame)
        else pd.DataFrame(np.float32(rows), dtype=float)
    )
    return normalized @ normalized.T


def vectors(folder: str, statement: str = "FROM work_vectors") -> pd.DataFrame:
    points = run_sql(statement, folder)
    return pd.DataFrame(
        points["vector"].to_pylist(), points["work_id"].to_pylist()
    ).sort_index()


def features(folder: str) -> pd.DataFrame:
    """Return the dense feature matrix, with one column per (block, term) pair."""
    entries = run_sql(model_sql.TRAIN_MODEL, folder).to_pandas()
    work_ids = sorted(run_sql("FROM works", folder)["work_id"].to_pylist())
    return (
        entries.pivot(index="work_id", columns=["block", "term"], values="weight")
        .reindex(work_ids)
        .fillna(0)
    )


def best(scores: pd.DataFrame, seed_id: int, top_n: int = 10) -> pd.Series:
    """Return a seed's top N scores, excluding the seed itself and breaking ties by lowest label."""
    candidates = scores.loc[seed_id].drop(seed_id)
    return candidates.iloc[np.lexsort((candidates.index, -candidates.round(9)))[:top_n]]


def validate_and_compute_recall(
    matches: pd.DataFrame, scores: pd.DataFrame, top_n_by_seed: dict[int, int]
) -> float:
    """Assert that approximate matches are well formed and correctly scored, and return their recall.

    `top_n_by_seed` maps each seed to the number of matches requested.
    """
    assert set(matches.seed_id) <= set(top_n_by_seed)
    hits = 0
    for seed_id, group in matches.sort_values("rank").groupby("seed_id"):
        assert (
            list(group["rank"]) == list(range(1, len(group) + 1))
            and len(group) <= top_n_by_seed[seed_id]
        )
        assert group.work_id.is_unique and seed_id not in set(group.work_id)
        np.testing.assert_allclose(
            group.similarity, scores.loc[seed_id, group.work_id], atol=1e-12
        )
        assert list(np.lexsort((group.work_id, -group.similarity.round(9)))) == list(
            range(len(group))
        )
        hits += (
            group.similarity
            >= best(scores, seed_id, top_n_by_seed[seed_id]).min() - 1e-6
        ).sum()
    return hits / sum(min(top_n, len(scores) - 1) for top_n in top_n_by_seed.values())


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Label nodes 0 to `num_nodes - 1` with the lowest node id in their connected component."""
    component_ids = list(range(num_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
