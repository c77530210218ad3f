"""Tests for the lexical model, using a corpus small enough to verify by hand."""

import pytest

from talekin.operators.features import compute_summary_tfidf
from talekin.operators.recommendations import recommend_for_shelves
from talekin.plans.recommenders import UnknownWorkError
from talekin.plans.training import LexicalModel, train
from talekin.schemas import RECORD_SCHEMA, SHELF_WORK_SCHEMA
from talekin.settings import BlockWeights, ModelSettings
from tests.building import RULES, make_df, collect_sorted_rows, make_tables

FIELDS = "work_id", "tags", "summary", "words", "complete", "rating"
WORKS = [
    dict(zip(FIELDS, work))
    for work in [
        (
            1,
            ["Slow Burn", "Angst"],
            "dragons guard mountain treasure tonight",
            5_000,
            True,
            "General Audiences",
        ),
        (
            2,
            ["Slow Burn", "Fluff"],
            "dragons guard castles while dragons sleep",
            30_001,
            True,
            "Mature",
        ),
        (
            3,
            ["Angst", "Fluff", "Rare Tag"],
            "pirates bury treasure beneath dragons",
            100_001,
            False,
            "Explicit",
        ),
        (4, [], "see inside", 5_001, True, "Not Rated"),
        (5, [], None, None, None, None),
    ]
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> LexicalModel:
    return train(
        make_tables(spark, WORKS),
        str(tmp_path_factory.mktemp("model")),
        ModelSettings(RULES),
    )


def test_vocabularies_and_weights(model):
    assert model.shape == (5, 3 + 4 + 6)
    assert collect_sorted_rows(model.tag_vocabulary, "idx", "term") == [
        (0, "angst"),
        (1, "fluff"),
        (2, "slow_burn"),
    ]
    summary_weights = dict(
        collect_sorted_rows(
            model.features().where("work_id = 2 AND block = 'summary'"),
            "term",
            "weight",
        )
    )
    assert summary_weights == pytest.approx(
        {"dragons": 0.704909, "dragons guard": 0.501549, "guard": 0.501549}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("seed", "expected"),
    [
        (1, [(1, 2, 0.5097), (2, 3, 0.3698), (3, 4, 0.3586), (4, 5, 0)]),
        (4, [(1, 2, 0.3964), (2, 1, 0.3586), (3, 3, 0.1195), (4, 5, 0)]),
        (5, [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0)]),
    ],
)
def test_recommendations(model, seed, expected):
    assert (
        collect_sorted_rows(
            model.recommender.recommend(seed), "rank", "work_id", "similarity"
        )
        == expected
    )


def test_unknown_seed_raises_for_single_request_and_is_reported_in_batch(spark, model):
    with pytest.raises(UnknownWorkError, match="work 6 is unknown"):
        model.recommender.recommend(6)
    seeds_df = make_df(spark, {"work_id": "bigint"}, [(1,), (1,), (6,), (None,)])
    result = model.recommender.recommend_many(seeds_df, top_n=1)
    assert collect_sorted_rows(result.recommendations, "seed_id", "work_id") == [(1, 2)]
    assert collect_sorted_rows(result.unknown_seeds) == [(6,)]


def test_shelf_recommendations_average_member_scores_and_exclude_members(spark, model):
    shelf_rows = [
        ("big", 1),
        ("big", 1),
        ("big", 2),
        ("big", 5),
        ("Big", 5),
        ("unknown", 6),
        ("unknown", None),
    ]
    recommendations_df = recommend_for_shelves(
        make_df(spark, SHELF_WORK_SCHEMA, shelf_rows), model.matrix, top_n=1
    )
    assert collect_sorted_rows(recommendations_df) == [
        ("Big", 1, 1, 0),
        ("big", 1, 3, pytest.approx((0.3698 + 0.4397 + 0) / 3, abs=1e-4)),
    ]


@pytest.mark.parametrize(
    "setting", [{"max_summary_terms": 10**9}, {"weights": BlockWeights(tags=-1)}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        ModelSettings(**setting)


def test_transform_matches_features_of_equivalent_stored_works(spark, model):
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [work | {"tags": ", ".join([*work["tags"] * 2, "Unseen"])} for work in WORKS],
    )
    assert collect_sorted_rows(model.transform(records_df)) == collect_sorted_rows(
        model.matrix
    )


def test_retraining_replaces_entire_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LexicalModel.load(spark, str(tmp_path))
    capped_settings = ModelSettings(
        RULES, max_tag_terms=2, max_summary_terms=2, weights=BlockWeights(1, 5, 0)
    )
    old_model = train(make_tables(spark, WORKS), str(tmp_path), capped_settings)
    train(make_tables(spark, WORKS[:1]), str(tmp_path))

    assert old_model.settings == capped_settings
    assert collect_sorted_rows(old_model.vocabulary, "term") == [
        ("angst",),
        ("dragons",),
        ("dragons guard",),
        ("fluff",),
    ]
    assert collect_sorted_rows(
        old_model.features().where("work_id = 3 AND block != 'tags'")
    ) == [(3, "summary", "dragons", 5.0)]
    new_model = LexicalModel.load(spark, str(tmp_path))
    assert new_model.shape == (1, 6) and collect_sorted_rows(
        new_model.features(), "term"
    ) == [("is_complete",), ("rating_gen",)]
    assert collect_sorted_rows(new_model.recommender.recommend(1)) == []


def test_summary_tfidf_limits_works_per_partition(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    works_df = spark.range(num_tasks * 10_000).selectExpr(
        "id AS work_id", "'dragons guard mountain treasure' AS summary"
    )
    weights_df = compute_summary_tfidf(
        works_df,
        make_df(spark, {"term": "string", "idf": "double"}, [("dragons", 2.0)]),
    )
    partition_sizes = collect_sorted_rows(
        weights_df.selectExpr("spark_partition_id() AS task", "weight")
        .groupBy("task")
        .sum("weight")
    )
    assert sum(num_works for _, num_works in partition_sizes) == num_tasks * 10_000
    assert (
        len(partition_sizes) == num_tasks
        and max(num_works for _, num_works in partition_sizes) < 10_500
    )
