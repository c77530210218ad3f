import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from talekin.llm import queries, word_graph
from talekin.llm.class_model import END, RARE, ClassModelSettings, fit_class_model
from talekin.llm.exchange import (
    NeighbourCounts,
    class_pairs,
    run_exchange_clustering,
    compute_log_likelihood,
    compute_move_gains,
)
from talekin.llm.words import pad_with_spaces, hash_words
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    words_of,
)


def get_word_classes(model, words):
    class_by_hash = {row["word"]: row["class"] for row in model.word_counts.collect()}
    hashes = hash_words(pad_with_spaces(pa.array(words, pa.string()))).values.view(
        np.int64
    )
    return {
        word: class_by_hash.get(word_hash, RARE)
        for word, word_hash in zip(words, hashes.tolist())
    }


def generate_sentence(rng):
    return f"article{rng.randrange(3)} noun{int(rng.paretovariate(0.7))} verb{rng.randrange(12)}"


@pytest.fixture(scope="module")
def training():
    rng = random.Random(3)
    return [" ".join(generate_sentence(rng) for _ in range(6)) for _ in range(300)] + [
        None,
        "ha ha ha ha ha ha",
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(
        documents(spark, training),
        ClassModelSettings(classes=3, core_words=14, lexicon_words=30),
    )


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(1).zipf(1.3, 3000) % 14
    word_bigrams = (
        np.bincount(np.roll(tokens, 1) * 14 + tokens, minlength=196)
        .reshape(14, 14)
        .astype(float)
    )
    initial = np.array([0, *(1 + np.arange(13) % 3)])
    classes = run_exchange_clustering(word_bigrams, initial, 4, fixed=1)
    optimum = compute_log_likelihood(class_pairs(word_bigrams, classes, 4))
    assert optimum > compute_log_likelihood(
        class_pairs(word_bigrams, initial, 4)
    ) and list(classes == 0) == list(initial == 0)
    for word in range(1, 14):
        for target in range(1, 4):
            new_classes = np.where(np.arange(14) == word, target, classes)
            assert (
                compute_log_likelihood(class_pairs(word_bigrams, new_classes, 4))
                <= optimum + 1e-6
            )


def test_vectorized_move_gains_match_log_likelihood_deltas():
    tokens = np.random.default_rng(2).zipf(1.3, 500) % 14
    word_bigrams = (
        np.bincount(np.roll(tokens, 1) * 14 + tokens, minlength=196)
        .reshape(14, 14)
        .astype(float)
    )
    classes = np.arange(14) % 4
    off_diag = word_bigrams - np.diag(np.diag(word_bigrams))
    class_bigrams = class_pairs(word_bigrams, classes, 5)
    one_hot = np.eye(5)[classes]
    gains = compute_move_gains(
        class_bigrams,
        NeighbourCounts(
            off_diag.T @ one_hot, off_diag @ one_hot, np.diag(word_bigrams)
        ),
        classes,
    )
    for (word, target), gain in np.ndenumerate(gains):
        new_bigrams = class_pairs(
            word_bigrams, np.where(np.arange(14) == word, target, classes), 5
        )
        assert gain == pytest.approx(
            compute_log_likelihood(new_bigrams) - compute_log_likelihood(class_bigrams),
            abs=1e-8,
        )


def test_clusters_core_and_non_core_words_by_part_of_speech(model):
    parts_of_speech = {"article": range(3), "noun": range(1, 9), "verb": range(12)}
    word_groups = [
        [f"{part}{number}" for number in numbers]
        for part, numbers in parts_of_speech.items()
    ]
    classes = [set(get_word_classes(model, words).values()) for words in word_groups]
    assert sorted(map(sorted, classes)) == [[2], [3], [4]]


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_model_is_independent_of_lexicon_and_block_size(
    spark, model, training, monkeypatch, lexicon_words
):
    monkeypatch.setattr(word_graph, "TOKENS_PER_BLOCK", 300)
    refitted = fit_class_model(
        documents(spark, training), replace(model.settings, lexicon_words=lexicon_words)
    )
    docs = documents(
        spark, [*training, *EDGE_CASE_TEXTS, "unseen verb1 verb2 noun9 unseen noun8"]
    )
    expected = collect_by_doc_id(model.score(docs))
    assert collect_by_doc_id(refitted.score(docs)) == {
        doc_id: pytest.approx(row, rel=1e-11) for doc_id, row in expected.items()
    }
    assert sorted(refitted.word_counts.collect()) == sorted(model.word_counts.collect())


def test_core_and_non_core_word_classes_are_locally_optimal(spark, training):
    model = fit_class_model(
        documents(spark, training),
        ClassModelSettings(classes=3, core_words=2, min_gain=0),
    )
    tokens = [token for text in training for token in [*words_of(text), None]]
    classes = {None: END, **get_word_classes(model, list(set(tokens) - {None}))}

    def log_likelihood_after(moves):
        new_classes = classes | moves
        class_ids = np.array([new_classes[token] for token in tokens])
        return compute_log_likelihood(
            np.bincount(np.roll(class_ids, 1) * 5 + class_ids, minlength=25).reshape(
                5, 5
            )
        )

    frequent_words = [
        word
        for word, count in Counter(tokens).items()
        if word and count >= model.settings.min_count
    ]
    max_log_likelihood = max(
        log_likelihood_after({word: target})
        for word in frequent_words
        for target in range(2, 5)
    )
    assert max_log_likelihood <= log_likelihood_after({}) + 1e-6


def test_scores_match_smoothed_class_bigram_probabilities(spark, model, training):
    counts = Counter(token for text in training for token in [*words_of(text), None])
    classes = {
        None: END,
        **get_word_classes(model, [token for token in counts if token]),
    }
    class_totals = Counter({RARE: 0.1})
    class_bigrams = np.zeros((5, 5))
    for token, count in counts.items():
        class_totals[classes[token]] += count + 0.1
    for words in map(words_of, training):
        for previous, token in zip([None, *words], [*words, None]):
            class_bigrams[classes[previous], classes[token]] += 1
    transitions = model.transitions()
    assert np.array_equal(model.pairs, class_bigrams) and transitions.sum(
        axis=1
    ) == pytest.approx(1)

    texts = [*training[:20], *EDGE_CASE_TEXTS, "ARTICLE1 unseen verb2 " * 200_000]
    rows = [*enumerate(texts), (None, "noun1"), (0, training[0])]
    result = model.score(
        with_conflicting_columns(documents(spark, rows), "score word count row rare")
    )
    scored = collect_by_doc_id(result)
    assert result.count() == len(rows)
    for doc_id, text in rows:
        tokens = [*words_of(text), None]
        class_ids = [END, *(classes.get(token, RARE) for token in tokens)]
        probs = [
            transitions[a, b] * (counts[token] + 0.1) / class_totals[b]
            for token, a, b in zip(tokens, class_ids, class_ids[1:])
        ]
        assert scored[doc_id]["score"] == pytest.approx(np.log10(probs).sum())
        assert scored[doc_id]["perplexity"] == pytest.approx(
            10 ** -np.log10(probs).mean()
        )


def test_empty_training_set_yields_uniform_model(spark):
    empty_model = fit_class_model(documents(spark, []))
    [row] = empty_model.score(documents(spark, ["a b"])).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 3 * math.log10(0.5), 2))
    assert empty_model.score(documents(spark, [])).isEmpty()


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, export_folder
):
    docs = pq.read_table(f"{export_folder}/documents.parquet").to_pylist()
    tokens = {row["doc_id"]: [*words_of(row["text"]), None] for row in docs}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    result = collect_by_doc_id(queries.class_model_scores(spark, export_folder))
    assert result.keys() == tokens.keys()
    for doc_id, row in result.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out_ids, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-11)
    assert (
        np.mean(
            [
                result[doc_id]["score"] > result[doc_id]["base_score"]
                for doc_id in held_out_ids
            ]
        )
        > 0.9
    )
