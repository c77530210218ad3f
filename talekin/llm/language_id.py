"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM for two related
languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import from_matrix, to_matrix
from talekin.llm.frames import Fields, sample_per_group, with_text_fields
from talekin.llm.svm import OneVsOneClassifier, fit_svm
from talekin.llm.words import Lists, normalize_texts
from talekin.runtime import materialize, releasing_steps

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

NGRAM_BYTES = (2, 3, 4)

# Limit the model size, since the model is serialised with every task.
MAX_WEIGHTS = 1 << 24


@dataclass(frozen=True)
class LanguageSettings:
    """Model settings. `max_examples` caps the training texts per language and per family, using hash-based sampling.

    Each text is augmented with an excerpt of `excerpt_length` characters, which helps to classify short texts.
    """

    families: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: FAMILIES)
    max_examples: int = 1000
    excerpt_length: int = 24
    feature_bits: int = 12
    cost: float = 1.0

    def family_of(self, language: str) -> str:
        return next(
            (
                family
                for family, members in self.families.items()
                if language in members
            ),
            language,
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-norm feature vector per text: the square roots of its relative n-gram frequencies."""
        normalized = normalize_texts(texts)
        n_features = 1 << self.feature_bits
        four_grams = np.ndarray(
            len(normalized.values),
            "<u4",
            np.pad(normalized.values, (0, 4)),
            strides=(1,),
        ).copy()
        row_offsets = normalized.owners * n_features
        counts = np.zeros(len(texts) * n_features + 1)
        for length in NGRAM_BYTES:
            bins = row_offsets + (
                (four_grams & (1 << 8 * length) - 1) * np.uint32(0x9E3779B1)
                >> 32 - self.feature_bits
            )
            # N-grams that cross a text boundary go to an extra bin, which is discarded.
            for offset in range(1, length):
                bins[
                    np.maximum(normalized.bounds[1:] - offset, normalized.bounds[:-1])
                ] = (len(counts) - 1)
            counts += np.bincount(bins, minlength=len(counts))
        counts = counts[:-1].reshape(-1, n_features)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageIdModel:
    """A family classifier and one language classifier per family, in the family classifier's class order."""

    settings: LanguageSettings
    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` for each row's full `text`, and a `score` from 0 to 1 that grows with both stages' margins.

        Null texts, texts without letters, and all texts if there was no training data, get `und` with a score of 0.
        Ties are broken alphabetically. Only the text is read, so duplicate rows get the same result. Existing
        columns with these two names are overwritten, and empty input gives empty output.
        """
        cost_per_text = (1 << self.settings.feature_bits) // 2
        predictions = with_text_fields(
            docs, "lang_pred string, score double", self._predict, cost_per_text
        )
        language = F.when(_has_letter(), F.col("lang_pred")).otherwise(UNDETERMINED)
        return predictions.withColumns(
            {
                "lang_pred": language,
                "score": F.when(_has_letter(), F.col("score")).otherwise(0),
            }
        )

    def _predict(self, texts: pa.Array) -> Fields:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = self.settings.features(texts)
            family_ids, family_margins = self.families.decide(features)
            for family_id, classifier in enumerate(self.languages):
                in_family = family_ids == family_id
                language_ids, margins = classifier.decide(features[in_family])
                labels[in_family] = np.array(classifier.entrants, object)[language_ids]
                scores[in_family] = _margins_to_confidence(
                    family_margins[in_family]
                ) * _margins_to_confidence(margins)
        return {"lang_pred": labels, "score": scores.round(9)}


@releasing_steps()
def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdModel:
    """Fit a model on the rows with a non-null `lang` and a `text` containing a letter. Duplicate texts count once.

    Each binary SVM is trained in its own task, on at most `max_examples` texts per class.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").where(
        "lang IS NOT NULL"
    )
    sample = materialize(
        sample_per_group(
            labelled.where(_has_letter()), "lang", "text", settings.max_examples
        )
    )
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(
        row.lang for row in sample.select("lang").distinct().collect()
    ):
        languages_by_family.setdefault(settings.family_of(language), []).append(
            language
        )
    families = dict(sorted(languages_by_family.items()))

    # One mapping per classifier, from each class label to the languages it covers.
    class_maps = [
        families,
        *(
            {language: [language] for language in family}
            for family in families.values()
        ),
    ]
    class_pairs = [
        (index, *pair)
        for index, class_map in enumerate(class_maps)
        for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) << settings.feature_bits > MAX_WEIGHTS:
        raise ValueError("too many machines; group more of the languages into families")
    assignments = [
        (svm_id, language, sign, max(settings.max_examples // len(class_languages), 1))
        for svm_id, (_, positive, negative) in enumerate(class_pairs)
        for sign, class_languages in ((1, positive), (-1, negative))
        for language in class_languages
    ]
    weights = _train_classifiers(sample, assignments, settings).reshape(
        len(class_pairs), 1 << settings.feature_bits
    )
    classifier_ids = np.array([index for index, _, _ in class_pairs], int)
    classifiers = [
        OneVsOneClassifier(tuple(class_map), weights[classifier_ids == index])
        for index, class_map in enumerate(class_maps)
    ]
    return LanguageIdModel(settings, classifiers[0], tuple(classifiers[1:]))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map SVM margins to confidence scores: 0.5 on the decision boundary and 0.98 at a margin of 1."""
    return (1 + np.tanh(2 * margins)) / 2


def _train_classifiers(
    sample: DataFrame, assignments: list[tuple], settings: LanguageSettings
) -> np.ndarray:
    def extract_sparse_features(texts: pa.Array) -> Fields:
        features = settings.features(texts).astype(np.float32)
        nonzero = Lists(
            np.arange(features.size), np.arange(len(features) + 1) * features.shape[1]
        ).where(features.ravel() > 0)
        columns = nonzero.values % features.shape[1]
        values = features.ravel()[nonzero.values]
        return {
            "columns": Lists(columns, nonzero.bounds).to_arrow(),
            "values": Lists(values, nonzero.bounds).to_arrow(),
        }

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("lang", "rank", "part")]
        )
        columns, values = (
            examples[name].combine_chunks() for name in ("columns", "values")
        )
        features = np.zeros((examples.num_rows, 1 << settings.feature_bits), np.float32)
        features[
            columns.value_parent_indices().to_numpy(), columns.flatten().to_numpy()
        ] = values.flatten().to_numpy()
        weights = fit_svm(features, examples["sign"].to_numpy(), settings.cost)
        return pa.table(
            {"machine": examples["machine"][:1], "weights": from_matrix(weights[None])}
        )

    excerpt_start = (
        F.greatest(F.length("text") - settings.excerpt_length, F.lit(0)) / 2
    ).cast("int") + 1
    parts = F.posexplode(
        F.array("text", F.substr("text", excerpt_start, F.lit(settings.excerpt_length)))
    )
    examples = sample.select("lang", "rank", parts.alias("part", "text"))
    cost_per_text = (1 << settings.feature_bits) // 2
    examples = with_text_fields(
        examples,
        "columns array<int>, values array<float>",
        extract_sparse_features,
        cost_per_text,
    ).drop("text")
    assignments_df = sample.sparkSession.createDataFrame(
        assignments, "machine int, lang string, sign int, quota int"
    )
    training_data = examples.join(F.broadcast(assignments_df), "lang").where(
        "rank <= quota"
    )
    svm_weights = training_data.groupBy("machine").applyInArrow(
        train, "machine int, weights array<float>"
    )
    return to_matrix(svm_weights.toArrow().sort_by("machine")["weights"])
