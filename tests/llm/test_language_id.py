import random

import numpy as np
import pytest

from talekin.llm import queries
from talekin.llm.language_id import LanguageSettings, fit_languages
from talekin.llm.svm import OneVsOneClassifier, fit_svm
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

# Synthetic languages: those in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk en og ør",
    "no": "sk en og øy",
    "sv": "sk en og är",
    "es": "la do que ón",
    "pt": "la do que ão",
    "unlisted": "ξε κα λο μι",
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(150)
    ]
    rows += [("da", generate_text("da", 0))] * 500 + [
        (None, "unlabelled"),
        ("none", None),
        ("digits", "123"),
    ]
    labelled = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "rank part sign machine"
    )
    return fit_languages(labelled, LanguageSettings(max_examples=30))


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 6)) / 3
    labels = np.where(features[:, 0] + rng.normal(size=80) / 5 > 0, 1, -1)
    weights = fit_svm(features, labels, cost=2.0, tolerance=1e-8)
    slack = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * 2.0 * (slack * labels) @ features, abs=1e-5)


def test_one_vs_one_breaks_ties_by_smallest_losing_margin_then_class_order():
    classifier = OneVsOneClassifier(("a", "b", "c"), np.array([[1.0], [-3.0], [2.0]]))
    assert classifier.decide(np.array([[1.0], [0.0]]))[0].tolist() == [1, 0]


def test_classifies_by_family_then_language(spark, model):
    assert model.families.entrants == ("Germanic", "Romance", "unlisted")
    assert [
        len(classifier.machines) for classifier in (model.families, *model.languages)
    ] == [3, 3, 1, 0]
    test_rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(500, 530)
    ]
    assert (
        model.predict(spark.createDataFrame(test_rows, LABELLED_SCHEMA))
        .where("lang != lang_pred OR score < 0.5")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{generate_text('es', 1, 5_000)} {generate_text('sv', 1, 500_000)}"
    rows = [
        *EDGE_CASE_TEXTS,
        "12 + 3 😀",
        mixed_text,
        (None, generate_text("pt", 7)),
        *[(20, generate_text("pt", 7))] * 2,
    ]
    predicted = collect_by_doc_id(
        model.predict(
            with_conflicting_columns(documents(spark, rows), "lang_pred score lang")
        )
    )
    assert {
        (predicted[doc_id]["lang_pred"], predicted[doc_id]["score"])
        for doc_id in (0, 1, 2, 7)
    } == {("und", 0)}
    assert all(predicted[doc_id]["lang_pred"] in SYLLABLES for doc_id in (3, 4, 5, 6))
    assert (
        predicted[8]["lang_pred"] == "sv"
        and predicted[None]["score"] == predicted[20]["score"]
    )
    assert model.predict(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("en", "only one")], ("en", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    predicted = fit_languages(spark.createDataFrame(rows, LABELLED_SCHEMA)).predict(
        documents(spark, ["text"])
    )
    assert tuple(predicted.select("lang_pred", "score").first()) == expected


def test_query_is_accurate_on_held_out_documents(spark, export_folder):
    ground_truth = queries.read_table(spark, export_folder, "documents")
    held_out = (
        queries.language_predictions(spark, export_folder)
        .where("held_out")
        .join(ground_truth, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
