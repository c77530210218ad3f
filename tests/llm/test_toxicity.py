import math
import random
from collections import Counter

import numpy as np
import pytest

from talekin.llm import queries
from talekin.llm.block_max import BlockMaxIndex
from talekin.llm.toxicity import (
    ToxicitySettings,
    fit_platt,
    fit_toxicity,
    sample_labelled_examples,
)
from talekin.llm.words import Lists, sizes_to_bounds
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults.
INSULTS = ["grobble", "snarf", "twerble", "blargh"]


def make_corpus(num_docs):
    """Return synthetic texts and their labels, with every fifth text toxic."""
    insults_per_doc = [
        random.Random(seed).choices(INSULTS, k=3 * (seed % 5 == 0))
        for seed in range(num_docs)
    ]
    texts = [
        " ".join(generate_words(seed, 30, vocabulary=400) + insults)
        for seed, insults in enumerate(insults_per_doc)
    ]
    return texts, [
        (seed, int(bool(insults))) for seed, insults in enumerate(insults_per_doc)
    ]


def extract_terms(text):
    return text.split() + [f"{word[:5]}-" for word in text.split() if len(word) >= 5]


def test_index_returns_exact_top_k_and_breaks_ties_by_id():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (2000, 30)) * (rng.random((2000, 30)) < 0.03) / 4
    ids = rng.permutation(2000)
    terms = Lists(
        np.nonzero(matrix)[1], sizes_to_bounds(np.count_nonzero(matrix, axis=1))
    )
    index = BlockMaxIndex.build(ids, terms, matrix[matrix > 0], 31)
    for size in [*range(1, 9)] * 10:
        query = rng.choice(30, size, replace=False)
        weights = rng.integers(1, 4, size) / 4
        scores = matrix[:, query] @ weights
        for k in (1, 10, 3000):
            expected = [
                row for row in np.lexsort((ids, -scores))[:k] if scores[row] > 0
            ]
            rows, actual_scores = index.nearest(query, weights, k)
            assert (
                rows.tolist() == expected
                and actual_scores.tolist() == scores[expected].tolist()
            )
    assert not len(index.nearest(np.array([30]), np.array([1.0]), 5)[0])


def test_evidence_matches_brute_force_tf_idf_cosine_neighbours(spark):
    texts, labels = make_corpus(260)
    doc_freqs = Counter(term for text in texts for term in set(extract_terms(text)))

    def compute_tf_idf(text):
        counts = Counter(extract_terms(text))
        weights = {
            term: (1 + math.log(n)) * (math.log(261 / (1 + doc_freqs[term])) + 1)
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    docs = documents(spark, texts)
    vectors = list(map(compute_tf_idf, texts))
    unfiltered_settings = ToxicitySettings(
        neighbours=5, min_evidence=0, min_lift=0, min_stem_lift=0
    )
    model = fit_toxicity(
        docs, spark.createDataFrame(labels[:200], LABELS_SCHEMA), unfiltered_settings
    )
    for doc_id, row in collect_by_doc_id(model.score(docs)).items():
        query_weights = vectors[doc_id].items()
        cosines = [
            sum(weight * vector.get(term, 0) for term, weight in query_weights)
            for vector in vectors[:200]
        ]
        nearest_ids = sorted(range(200), key=lambda i: -round(cosines[i], 9))[:5]
        assert [
            (neighbour["doc_id"], neighbour["toxic"]) for neighbour in row["evidence"]
        ] == [labels[i] for i in nearest_ids]
        assert [neighbour["cosine"] for neighbour in row["evidence"]] == pytest.approx(
            [cosines[i] for i in nearest_ids]
        )


def test_detects_unseen_inflections_and_scores_multiple_insults_higher(spark):
    texts, labels = make_corpus(300)
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    query_texts = [
        "w1 grobbling twerbled snarfs",
        "w1 groan twelve snare",
        "w1 snarf",
        "w1 snarf blargh grobble",
    ]
    inflected, benign, single_insult, multiple_insults = (
        model.score(documents(spark, query_texts)).orderBy("doc_id").collect()
    )
    assert (inflected.predicted, benign.predicted, benign.evidence) == (1, 0, [])
    assert benign.score < single_insult.score < multiple_insults.score


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * votes))).astype(int)
    assert fit_platt(votes, labels) == pytest.approx((3, -1), abs=0.15)


def test_sampling_caps_examples_and_removes_near_duplicates(spark):
    texts, labels = make_corpus(300)
    near_duplicates = [
        (1000 + i, " ".join([*generate_words(777, 200), f"copy{i}"]))
        for i in range(200)
    ]
    docs = documents(spark, texts + near_duplicates)
    labels_df = spark.createDataFrame(
        labels + [(doc_id, 1) for doc_id, _ in near_duplicates], LABELS_SCHEMA
    )
    assert sorted(
        collect_by_doc_id(sample_labelled_examples(docs, labels_df, 1000))
    ) == [*range(300), 1000]
    assert (
        sample_labelled_examples(docs, labels_df.where("doc_id < 1000"), 40).count()
        == 40
    )


def test_handles_edge_case_rows(spark):
    texts, labels = make_corpus(300)
    text_with_toxic_suffix = (
        " ".join(generate_words(1, 500_000, vocabulary=400)) + " GROBBLE!! “Snarf”"
    )
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, text_with_toxic_suffix),
        (None, "blargh, twerble"),
        (0, texts[0]),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + edge_case_rows),
        "toxic score predicted evidence row all",
    )
    edge_case_labels = [
        (None, 1),
        (500, 0),
        (501, 0),
        (502, None),
        (503, 7),
        (0, 0),
        (0, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        docs,
        with_conflicting_columns(
            spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )
    scored = collect_by_doc_id(model.score(docs))
    assert all(
        scored[doc_id]["predicted"] == toxic
        for doc_id, toxic in [*labels, (600, 1), (None, 1)]
    )
    assert all(
        0 < scored[doc_id]["score"] < 0.1 and not scored[doc_id]["evidence"]
        for doc_id in range(500, 507)
    )
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.where(
        "score = 'clash'"
    ).count() == 240 + len(EDGE_CASE_TEXTS)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_insufficient_labels_produce_constant_score(spark, labels, expected):
    docs = documents(spark, ["one text", "another", None])
    scored_df = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(
        docs
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [expected] * 3, abs=1e-4
    )


def test_query_is_accurate_on_held_out_labels(spark, export_folder):
    held_out_df = queries.toxicity_scores(spark, export_folder).where("held_out")
    predictions_df = held_out_df.join(
        queries.read_table(spark, export_folder, "labels"), "doc_id"
    ).select("toxic", "predicted")
    confusion = Counter(map(tuple, predictions_df.collect()))
    assert (
        confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
