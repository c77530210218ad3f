"""Tests for theme clustering, latent vectors, sketches and trained models, using exact or held-out metrics."""

import numpy as np
import pandas as pd
import pytest

from talekin.operators import audits, latent, learning, themes
from talekin.operators.features import MATRIX
from talekin.plans import enrichment
from talekin.plans.training import train
from talekin.runtime import materialize
from talekin.schemas import WORKS_SCHEMA
from talekin.sources.store import VersionedStore
from tests import brute_force
from tests.building import make_df, make_points_df, collect_sorted_rows, make_tables
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def features(export_folder) -> pd.DataFrame:
    return brute_force.features(export_folder)


@pytest.fixture(scope="module")
def works(export_folder) -> pd.DataFrame:
    return (
        run_sql("FROM works ORDER BY work_id", export_folder)
        .to_pandas()
        .set_index("work_id")
    )


def test_rare_vectors_missing_from_sample_get_own_clusters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(themes, "SAMPLE_PER_THEME", 1)
    vectors = np.vstack(
        [np.eye(4), np.zeros((1, 4)), np.arange(1, 200)[:, None] * np.eye(4)[0]]
    )
    assignments_df = enrichment.assign_themes(
        make_points_df(spark, vectors), str(tmp_path), count=6
    )
    assert collect_sorted_rows(assignments_df.groupBy("cluster_id").count()) == [
        (0, 200),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    centroids_df = (
        VersionedStore(spark, str(tmp_path), enrichment.THEME_TABLES)
        .latest()
        .read("centres")
    )
    assert collect_sorted_rows(centroids_df, "cluster_id", "centre") == list(
        enumerate(np.eye(4).tolist())
    )


def test_svd_converges_on_flat_spectrum_or_raises(spark):
    dense = brute_force.normalize_rows(
        pd.DataFrame(np.random.default_rng(2).normal(size=(600, 150)))
    ).to_numpy()
    matrix_df = make_df(
        spark,
        MATRIX,
        [(work_id, dict(enumerate(row)), {}, {}) for work_id, row in enumerate(dense)],
    ).coalesce(2)
    components = latent.fit_svd_components(matrix_df, (150, 0, 0))
    assert ((dense @ components) ** 2).sum() >= 0.99 * np.linalg.eigvalsh(
        dense.T @ dense
    )[-32:].sum()
    with pytest.raises(ArithmeticError, match="not settled"):
        latent.fit_svd_components(matrix_df, (150, 0, 0), max_passes=2)


def test_tag_profiles_keep_informative_terms_and_tiled_scores_match_broadcast(
    spark, monkeypatch
):
    rows = [
        (
            work_id,
            {work_id % 3: 3.0},
            {300 * (work_id % 3) + idx: 0.1 for idx in range(300)},
            {},
        )
        for work_id in range(1, 10)
    ]
    targets_df = make_df(spark, {"idx": "int", "term": "string"}, enumerate("abc"))
    examples_df = learning.build_tag_examples(make_df(spark, MATRIX, rows), targets_df)
    profiles_df = learning.fit_tag_profiles(examples_df, targets_df)
    assert collect_sorted_rows(profiles_df.selectExpr("size(summary)")) == [(300,)] * 3
    broadcast_rows = collect_sorted_rows(
        learning.suggest_tags(examples_df, profiles_df)
    )
    monkeypatch.setattr(learning, "MAX_VOCABULARY", 1)
    monkeypatch.setattr(learning, "PROFILES_PER_TILE", 1)
    assert (
        collect_sorted_rows(learning.suggest_tags(examples_df, profiles_df))
        == broadcast_rows
    )


def test_uninformative_summary_ranks_tags_by_frequency(spark):
    labels = {1: [2], 2: [2, 1], 3: [2], 5: [0], 10: [0], 7: None}
    rows = [
        (work_id, dict.fromkeys(tag_indices or [], 3.0), {0: 1.0}, {})
        for work_id, tag_indices in labels.items()
    ]
    targets_df = make_df(
        spark,
        {"idx": "int", "term": "string"},
        enumerate(["held_out_only", "rare", "usual"]),
    )
    examples_df = learning.build_tag_examples(make_df(spark, MATRIX, rows), targets_df)
    suggestions_df = learning.suggest_tags(
        examples_df, learning.fit_tag_profiles(examples_df, targets_df)
    ).where("work_id = 7")
    assert collect_sorted_rows(suggestions_df, "rank", "term") == [
        (1, "usual"),
        (2, "rare"),
        (3, "held_out_only"),
    ]


def test_profile_corpus_handles_unrated_and_untagged_works(spark):
    unrated_works = [
        {"work_id": 1, "words": -5, "tags": ["a", "b"]},
        {"work_id": 2, "rating": "", "tags": ["a"]},
    ]
    tables = make_tables(spark, [*unrated_works, {"work_id": 3, "rating": "mature "}])
    profile_df = audits.profile_corpus(tables.works, tables.work_tags)
    assert collect_sorted_rows(profile_df) == [
        ("", 2, 2, -5, -5, -5),
        ("mature ", 1, 0, None, None, None),
    ]


def test_rating_model_fits_on_training_split_only(spark):
    rating_and_tag_by_work = {
        1: ("Mature", 0),
        2: ("Mature", 0),
        3: ("Explicit", 1),
        5: ("General Audiences", 1),
        6: ("mature", None),
    }
    rows = [
        (work_id, {} if tag is None else {tag: 3.0}, {}, {})
        for work_id, (_, tag) in rating_and_tag_by_work.items()
    ]
    matrix_df = make_df(spark, MATRIX, rows)
    ratings_df = make_df(
        spark,
        WORKS_SCHEMA,
        [
            {"work_id": work_id, "rating": rating}
            for work_id, (rating, _) in rating_and_tag_by_work.items()
        ],
    )
    labels_df = learning.build_rating_labels(ratings_df)
    weights = learning.fit_rating_weights(matrix_df, labels_df)
    priors = learning.fit_rating_priors(labels_df)
    predictions_df = learning.predict_ratings(
        matrix_df, labels_df, weights, priors
    ).where("split != 'train'")
    assert collect_sorted_rows(predictions_df, "work_id", "predicted") == [
        (5, "Explicit"),
        (6, "Mature"),
    ]


def test_training_handles_minimal_corpus(spark, tmp_path):
    held_out = {"rating": "Mature", "summary": "the same long summary, word for word"}
    tables = make_tables(
        spark, [{"work_id": 1}, {"work_id": 5, **held_out}, {"work_id": 10, **held_out}]
    )
    model = train(tables, str(tmp_path / "model"))
    vectors = [
        vector
        for _, vector in collect_sorted_rows(
            enrichment.learn_latent_vectors(model, str(tmp_path / "latent"))
        )
    ]
    np.testing.assert_allclose(
        vectors, [np.zeros(32), np.eye(32)[0], np.eye(32)[0]], atol=1e-6
    )
    predictions_df = enrichment.predict_ratings(model, str(tmp_path / "ratings"))
    assert collect_sorted_rows(predictions_df, "split", "predicted") == [
        ("test", None),
        ("test", None),
        ("unlabelled", None),
    ]
    assert (
        collect_sorted_rows(enrichment.suggest_tags(model, str(tmp_path / "tags")))
        == []
    )
    pairs_df = learning.build_series_pairs(tables.works)
    assert (
        collect_sorted_rows(
            learning.fit_block_weights(pairs_df, model.matrix, model.settings.weights)
        )
        == []
    )


def test_model_exceeding_broadcast_limit_does_not_shuffle_summaries(
    spark, monkeypatch, shuffles
):
    rows = [
        (work_id, {work_id % 7: 3.0}, {work_id % 7: 0.8, 7 + work_id % 4: 0.6}, {})
        for work_id in range(1, 60)
    ]
    targets_df = make_df(spark, {"idx": "int", "term": "string"}, enumerate("aBcé漢_1"))
    examples_df = materialize(
        learning.build_tag_examples(make_df(spark, MATRIX, rows), targets_df)
    )
    profiles_df = materialize(learning.fit_tag_profiles(examples_df, targets_df))
    single_broadcast_rows = collect_sorted_rows(
        learning.suggest_tags(examples_df, profiles_df)
    )
    monkeypatch.setattr(learning, "WEIGHTS_PER_SLICE", 10)
    shuffles.clear()
    assert (
        collect_sorted_rows(
            materialize(learning.suggest_tags(examples_df, profiles_df))
        )
        == single_broadcast_rows
    )
    assert shuffles and not any("summary" in columns for columns in shuffles)
