"""k-nearest-neighbour toxicity scoring by exact TF-IDF cosine similarity, with the neighbours returned as evidence.

With the full vocabulary, nearest neighbours match a text's language and topic rather than its few toxic words, so
the labels are used to select only discriminative terms (Yang and Pedersen, 1997). Terms are words and their stems;
stems also match word forms unseen in training. The labelled examples are stored in a block-max index that each task
queries for its own documents, so the corpus is never shuffled.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.llm.block_max import BlockMaxIndex
from talekin.llm.frames import Fields, map_texts, sample_per_group, with_text_fields
from talekin.llm.words import (
    Lists,
    sizes_to_bounds,
    distinct_per_list,
    normalize_texts,
    hash_words,
    hash_words_and_stems,
    build_shingle_sets,
)
from talekin.runtime import collect_if_small, materialize, releasing_steps

# An example is a near-duplicate if at least two shingle hashes in its bottom-k sketch appear in earlier sketches.
SKETCH_SIZE = 8
SKETCH_WIDTH = 5

# Words are stemmed by truncating to this many characters, which is language-agnostic.
STEM_LENGTH = 5

_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model settings. Training sets larger than `max_examples` are downsampled by ID hash.

    A word is selected if its rate in toxic examples is at least `min_lift` times its rate in clean ones and its G
    statistic is at least `min_evidence` (15.14 corresponds to p = 0.0001). Stems can also match harmless words, so
    they must meet `min_stem_lift`. Setting all three to 0 selects every term. An index larger than `max_index_bytes`
    raises an error instead of being truncated.
    """

    neighbours: int = 25
    threshold: float = 0.7
    max_examples: int = 50_000
    min_evidence: float = 15.14
    min_lift: float = 3.0
    min_stem_lift: float = 30.0
    max_index_bytes: int = 128 << 20


@dataclass(frozen=True)
class TfidfVocabulary:
    """Hashes of the selected terms and their inverse document frequencies."""

    terms: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return each text's term IDs and their L2-normalized sublinear TF-IDF weights."""
        terms, counts = _count_terms(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[terms.values]
        return (
            terms,
            weights / np.sqrt(Lists(weights**2, terms.bounds).sums())[terms.owners],
        )


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    space: TfidfVocabulary
    index: BlockMaxIndex
    toxic: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full `text` of each row, adding `score`, `predicted` (1 if score >= threshold) and `evidence`.

        `evidence` lists the nearest examples, with ties broken by lowest ID. Text that is null, empty or has no
        vocabulary terms gets no evidence and the score of a tied vote. Only `text` is read, so duplicate rows get
        identical results. Existing columns with these three names are replaced. Empty input gives empty output.
        """
        scored_df = with_text_fields(docs, _SCORES_SCHEMA, self._score)
        return scored_df.withColumn(
            "predicted", (F.col("score") >= self.settings.threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving all columns unchanged."""
        return (
            self.score(docs.select("text", F.struct("*").alias("row")))
            .where("predicted = 0")
            .select("row.*")
        )

    def _search(
        self, terms: Lists, weights: np.ndarray, k: int
    ) -> tuple[Lists, np.ndarray]:
        sizes = np.zeros_like(terms.sizes)
        neighbours = [np.zeros(0, np.int64)]
        cosines = [np.zeros(0)]
        for doc_idx in np.flatnonzero(terms.sizes):
            doc_slice = slice(terms.bounds[doc_idx], terms.bounds[doc_idx + 1])
            hits, scores = self.index.nearest(
                terms.values[doc_slice], weights[doc_slice], k
            )
            sizes[doc_idx] = len(hits)
            neighbours.append(hits)
            cosines.append(scores)
        return Lists(
            np.concatenate(neighbours), sizes_to_bounds(sizes)
        ), np.concatenate(cosines)

    def _votes(
        self, terms: Lists, neighbours: Lists, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the arcsinh-scaled margin of toxic over clean votes, weighting each vote by cosine similarity.

        Cosine similarity cannot distinguish one incidental term from many, so the margin is multiplied by the
        text's term count.
        """
        return np.arcsinh(
            terms.sizes
            * Lists(
                (2 * self.toxic[neighbours.values] - 1) * cosines, neighbours.bounds
            ).sums()
        )

    def _score(self, texts: pa.Array) -> Fields:
        terms, weights = self.space.vectors(texts)
        neighbours, cosines = self._search(terms, weights, self.settings.neighbours)
        columns = [
            self.index.ids[neighbours.values],
            self.toxic[neighbours.values],
            cosines,
        ]
        evidence = pa.StructArray.from_arrays(columns, ["doc_id", "toxic", "cosine"])
        score = _sigmoid(
            self.slope * self._votes(terms, neighbours, cosines) + self.intercept
        )
        return {
            "score": score,
            "evidence": Lists(evidence, neighbours.bounds).to_arrow(),
        }

    def _votes_of_others(self, examples: pa.RecordBatch) -> Fields:
        """Compute the leave-one-out vote for each example."""
        terms, weights = self.space.vectors(examples["text"])
        candidates, cosines = self._search(terms, weights, self.settings.neighbours + 1)
        is_not_self = (
            self.index.ids[candidates.values]
            != examples["doc_id"].to_numpy()[candidates.owners]
        )
        neighbours = candidates.where(is_not_self)
        in_top_k = (
            np.arange(len(neighbours.values)) - neighbours.bounds[neighbours.owners]
            < self.settings.neighbours
        )
        return {
            "toxic": examples["toxic"],
            "vote": self._votes(terms, neighbours, cosines[is_not_self] * in_top_k),
        }


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` documents as `doc_id`, `text` and `toxic`, removing near-duplicates within each label.

    A label is valid if its ID is non-null and `toxic` is 0 or 1; conflicting labels resolve to 1. Near-duplicates
    are removed because a large cluster of them would make all of its words appear discriminative.
    """
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    )
    valid_labels_df = (
        valid_labels_df.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df = sample_per_group(
        valid_labels_df.withColumn("all", F.lit(0)), "all", "doc_id", limit
    ).select("doc_id", "toxic")
    texts_df = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").join(
            F.broadcast(sample_df), "doc_id"
        )
    )

    sketches_df = materialize(
        map_texts(
            texts_df, "doc_id bigint, toxic int, mark bigint", _compute_sketches
        ).distinct()
    )
    min_ids_df = sketches_df.groupBy("toxic", "mark").agg(
        F.min("doc_id").alias("first")
    )
    overlaps_df = (
        sketches_df.join(min_ids_df, ["toxic", "mark"])
        .where("doc_id > first")
        .groupBy("doc_id")
        .count()
    )
    deduped_df = texts_df.join(
        F.broadcast(materialize(overlaps_df.where("count > 1"))), "doc_id", "left_anti"
    )
    return materialize(
        deduped_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


@releasing_steps()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic`), computing IDF over all documents.

    Votes are calibrated to probabilities by Platt scaling on leave-one-out votes. With no examples, every score
    is 0.5. With examples of only one class, every score is the smoothed class prior.
    """
    examples = sample_labelled_examples(docs, labels, settings.max_examples)
    vocabulary = _fit_idf(docs, _select_discriminative_terms(examples, settings))

    def vectorize(batch: pa.RecordBatch) -> Fields:
        terms, weights = vocabulary.vectors(batch["text"])
        vector_fields = {
            "terms": terms.to_arrow(),
            "weights": Lists(weights, terms.bounds).to_arrow(),
        }
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **vector_fields}

    vectors_df = map_texts(
        examples,
        "doc_id bigint, toxic int, terms array<bigint>, weights array<double>",
        vectorize,
    )
    vectors_df = vectors_df.where("size(terms) > 0").withColumn(
        "lead", F.expr("array_max(arrays_zip(weights, terms)).terms")
    )
    table = _collect_to_arrow(materialize(vectors_df), settings).sort_by(
        [("lead", "ascending"), ("doc_id", "ascending")]
    )
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    term_lists = Lists(
        terms.flatten().to_numpy(), sizes_to_bounds(terms.value_lengths().to_numpy())
    )
    index = BlockMaxIndex.build(
        table["doc_id"].to_numpy(),
        term_lists,
        weights.flatten().to_numpy(),
        len(vocabulary.terms),
    )
    model = ToxicityModel(settings, vocabulary, index, table["toxic"].to_numpy())

    votes = map_texts(
        examples, "toxic int, vote double", model._votes_of_others
    ).toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    slope, intercept = fit_platt(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    return replace(model, slope=slope, intercept=intercept)


def fit_platt(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels (Platt, 1999) with damped Newton steps and return its slope and intercept."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    while True:
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets) + 1e-6 * coefs)
        # Damping the step this way guarantees that the logistic loss decreases.
        max_logit_delta = np.abs(features @ step).max(initial=0)
        if max_logit_delta < 1e-7:
            return float(coefs[0]), float(coefs[1])
        coefs -= step * np.log1p(max_logit_delta) / max_logit_delta


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_sketches(examples: pa.RecordBatch) -> Fields:
    shingles = build_shingle_sets(
        hash_words(normalize_texts(examples["text"])), SKETCH_WIDTH
    )
    sketches = shingles.where(
        np.arange(len(shingles.values)) - shingles.bounds[shingles.owners] < SKETCH_SIZE
    )
    source_rows = examples.select(["doc_id", "toxic"]).take(sketches.owners)
    return {
        "doc_id": source_rows["doc_id"],
        "toxic": source_rows["toxic"],
        "mark": sketches.values.view(np.int64),
    }


def _hash_terms(texts: pa.Array) -> Lists:
    hashes, bounds = hash_words_and_stems(normalize_texts(texts), STEM_LENGTH)
    return Lists(hashes.view(np.int64), bounds)


def _count_terms(texts: pa.Array, terms: pd.Index) -> tuple[Lists, np.ndarray]:
    hashes, bounds = _hash_terms(texts)
    term_ids = terms.get_indexer(hashes)
    return distinct_per_list(Lists(term_ids, bounds).where(term_ids >= 0))


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> pd.Index:
    def count_docs_by_label(batch: pa.RecordBatch) -> Fields:
        term_sets, _ = distinct_per_list(_hash_terms(batch["text"]))
        term_ids, terms = pd.factorize(term_sets.values)
        counts = np.bincount(
            2 * term_ids + batch["toxic"].to_numpy()[term_sets.owners],
            minlength=2 * len(terms),
        )
        return {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}

    term_counts = map_texts(
        examples, "term bigint, clean int, toxic int", count_docs_by_label
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total_clean, total_toxic = map(
        F.lit, examples.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    clean, toxic = F.col("clean"), F.col("toxic")

    def log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
        x_log_x = [
            count * F.log(F.greatest(count, F.lit(1)))
            for count in (n_toxic, n_clean, n_toxic + n_clean)
        ]
        return x_log_x[0] + x_log_x[1] - x_log_x[2]

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = F.round(
        2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)), 6
    )
    min_lift = F.when(F.col("term") % 2 == 0, settings.min_lift).otherwise(
        settings.min_stem_lift
    )
    meets_min_lift = toxic * total_clean >= min_lift * clean * total_toxic
    selected_df = term_counts.where(
        (g_statistic >= settings.min_evidence) & meets_min_lift
    ).select("term")
    return pd.Index(
        np.sort(
            _collect_to_arrow(materialize(selected_df), settings)["term"].to_numpy()
        )
    )


def _fit_idf(docs: DataFrame, terms: pd.Index) -> TfidfVocabulary:
    def compute_doc_freqs(batch: pa.RecordBatch) -> Fields:
        doc_terms, _ = _count_terms(batch["text"], terms)
        # Append a sentinel term, present in every document, to carry the total document count.
        counts = np.append(
            np.bincount(doc_terms.values, minlength=len(terms)), batch.num_rows
        )
        return {"term": np.flatnonzero(counts), "docs": counts[counts > 0]}

    doc_freqs = (
        map_texts(docs.select("text"), "term int, docs bigint", compute_doc_freqs)
        .groupBy("term")
        .sum("docs")
        .toArrow()
    )
    counts = np.bincount(
        doc_freqs[0].to_numpy(), doc_freqs[1].to_numpy(), len(terms) + 1
    )
    return TfidfVocabulary(terms, np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1)


def _collect_to_arrow(df: DataFrame, settings: ToxicitySettings) -> pa.Table:
    table = collect_if_small(
        df, settings.max_index_bytes // 8, settings.max_index_bytes
    )
    if table is None:
        raise ValueError(
            "the index would exceed max_index_bytes; raise it, or lower max_examples"
        )
    return table
