"""Text scoring with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Every training word is counted and has its
own emission probability. Classes are learned by exchange clustering: a core vocabulary of the most frequent words
initialises them, then distributed passes reassign all non-rare words until the likelihood converges. Frequent words
form a size-limited lexicon that is shipped in the task closure; all others get their counts and classes from a join.
"""

import itertools
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.llm.exchange import (
    class_pairs,
    run_exchange_clustering,
    compute_log_likelihood,
    compute_move_gains,
    compute_gain_tolerance,
)
from talekin.llm.frames import Fields, map_texts
from talekin.llm.word_graph import (
    AdjacencyBlock,
    ClassMoves,
    WordGraph,
    pack_classes,
    aggregate_count_matrix,
    unpack_classes,
    word_graph,
)
from talekin.llm.words import Lists, pad_with_spaces, hash_words, mix64
from talekin.runtime import keeping_steps, materialize, releasing_steps

# Reserved lexicon indices, also used as class ids: the end-of-text token, and any out-of-lexicon word.
END, RARE = 0, 1
NUM_RESERVED_ENTRIES = 2

# Sentinel word hash for the end-of-text token.
END_TOKEN_HASH = 0

WORD_BATCH_SIZE = 2048

_DOC_STATS_SCHEMA = "doc_id bigint, n_tokens bigint, known bigint, log_counts double, path binary, outside array<bigint>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters for the class-based bigram model.

    Words seen at least `min_count` times are clustered; the `core_words` most frequent form the core vocabulary.
    The lexicon holds up to `lexicon_words` clustered words and always includes the core. Its size affects the
    execution plan, not the model. Clustering stops once the best moves of all words gain a total of at most
    `min_gain` nats per token; at 0, it stops when no move improves the likelihood.
    `added_count` is the additive smoothing constant for emissions. Transitions are smoothed with a class unigram
    prior equivalent to `prior_weight` bigrams.
    """

    classes: int = 32
    core_words: int = 1024
    lexicon_words: int = 1 << 18
    min_count: int = 5
    added_count: float = 0.1
    prior_weight: float = 50.0
    min_gain: float = 1e-3

    @property
    def all_classes(self) -> int:
        return NUM_RESERVED_ENTRIES + self.classes


@dataclass(frozen=True)
class Lexicon:
    """Word hashes, most frequent first. `counts` and `classes` begin with the two reserved entries."""

    words: pd.Index
    counts: np.ndarray
    classes: np.ndarray

    def tokens(self, words: Lists) -> Lists:
        """Encode each text as lexicon indices followed by `END`.

        Rolling the values by one position gives each token's predecessor, which is `END` at the start of a text.
        """
        token_ids = self.words.get_indexer(words.values) + NUM_RESERVED_ENTRIES
        return Lists(
            np.insert(token_ids, words.bounds[1:], END),
            words.bounds + np.arange(len(words.bounds)),
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `word_counts` holds every training `word` with its `count` and `class`. `n_tokens` and `n_types` include the
    end-of-text token. `class_types` holds the number of distinct words per class; the rare class has one extra
    that represents all unseen words.
    """

    settings: ClassModelSettings
    word_counts: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    pairs: np.ndarray
    class_types: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), with one row per previous class. Empty classes get zero probability."""
        prior_counts = self.pairs.sum(axis=0) + (self.class_types > 0)
        smoothed = (
            self.pairs + self.settings.prior_weight * prior_counts / prior_counts.sum()
        )
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def class_masses(self) -> np.ndarray:
        """Return the total smoothed word count per class. The rare class has an extra pseudocount for unseen words."""
        return self.pairs.sum(axis=0) + self.settings.added_count * self.class_types

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

        Tokens are the ASCII-lowercased words of the whole text plus one end-of-text token; a null or blank text has
        only that token. Known tokens are those seen in training. `score` is the text's log10 probability, and
        `base_score` is its log10 probability under a unigram model with the same smoothing. Rows are scored
        independently, even with null or duplicate ids. Other columns are not read, and empty input gives empty output.
        """
        lexicon = self.lexicon
        pseudocount = self.settings.added_count
        n_classes = self.settings.all_classes
        masses = self.class_masses()
        log_weights = np.log10(
            np.divide(
                self.transitions(),
                masses,
                out=np.ones_like(self.pairs),
                where=masses > 0,
            )
        )
        log_counts = np.log10(lexicon.counts + pseudocount)

        def compute_doc_stats(batch: pa.RecordBatch) -> Fields:
            words = _hash_batch_words(batch)
            tokens, bounds = lexicon.tokens(words)
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "known": Lists(lexicon.counts[tokens] > 0, bounds).sums(np.int64),
                "log_counts": Lists(log_counts[tokens], bounds).sums(),
                "path": pack_classes(
                    Lists(
                        np.where(tokens == RARE, n_classes, lexicon.classes[tokens]),
                        bounds,
                    ),
                    n_classes,
                ),
                "outside": words.where(tokens[tokens != END] == RARE).to_arrow(),
            }

        @F.arrow_udf("double")
        def score_transitions(paths: pa.Array, joined_classes: pa.Array) -> pa.Array:
            """Sum the log transition weights along each class sequence.

            In `paths`, the sentinel `n_classes` marks a gap for each out-of-lexicon word. `joined_classes` supplies
            the missing classes, encoded as `gap index * n_classes + class`. Unfilled gaps default to `RARE`.
            """
            classes, bounds = unpack_classes(paths, n_classes)
            gaps = np.flatnonzero(classes == n_classes)
            classes = np.where(classes == n_classes, RARE, classes)
            gap_indices, gap_classes = np.divmod(
                joined_classes.flatten().to_numpy(), n_classes
            )
            offsets = np.repeat(
                np.searchsorted(gaps, bounds[:-1]),
                joined_classes.value_lengths().fill_null(0).to_numpy(),
            )
            classes[gaps[offsets + gap_indices]] = gap_classes
            return pa.array(
                Lists(log_weights[np.roll(classes, 1), classes], bounds).sums()
            )

        doc_stats = map_texts(
            docs.select("doc_id", "text"), _DOC_STATS_SCHEMA, compute_doc_stats
        )
        doc_stats = materialize(
            doc_stats.withColumn("row", F.monotonically_increasing_id())
        )

        # Out-of-lexicon words have been treated as unseen so far, so correct for those seen in training.
        # Summing as decimals keeps the result independent of row order.
        matched = doc_stats.select(
            "row", F.posexplode("outside").alias("gap", "word")
        ).join(self.word_counts, "word")
        correction = F.sum(
            F.log10(1 + F.col("count") / pseudocount).cast("decimal(18, 13)")
        ).cast("double")
        joined_classes = F.collect_list(
            F.when(
                F.col("class") != RARE,
                F.col("gap").cast("bigint") * n_classes + F.col("class"),
            )
        )
        match_stats = matched.repartition("row").groupBy("row")
        match_stats = match_stats.agg(
            F.count("*").alias("found"),
            correction.alias("raised"),
            joined_classes.alias("fetched"),
        )
        log_count_sum = F.col("log_counts") + F.zeroifnull("raised")
        unigram_mass = self.n_tokens + pseudocount * (self.n_types + 1)
        scored = (
            doc_stats.drop("outside")
            .join(match_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.zeroifnull("found")).alias("n_known"),
                (
                    log_count_sum - F.col("n_tokens") * float(np.log10(unigram_mass))
                ).alias("base_score"),
                (log_count_sum + score_transitions("path", "fetched")).alias("score"),
            )
        )
        return scored.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit the model on the `text` of every row, including duplicates. Null texts are treated as empty.

    Words are identified by 64-bit hashes. With empty input, all tokens are unknown and equally likely.
    """
    texts = docs.select("text")
    word_counts = map_texts(texts, "word bigint, count bigint", _count_words).groupBy(
        "word"
    )
    word_counts = materialize(word_counts.agg(F.sum("count").alias("count")))
    n_words, n_types = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_texts = texts.count()

    lexicon = _build_lexicon(word_counts, n_texts, settings)
    n_core = min(len(lexicon.counts), NUM_RESERVED_ENTRIES + settings.core_words)
    token_ids = np.arange(len(lexicon.counts))
    word_bigrams = _count_class_bigrams(
        texts,
        replace(lexicon, classes=np.where(token_ids < n_core, token_ids, RARE)),
        n_core,
    )
    round_robin_classes = np.concatenate(
        [
            [END, RARE],
            NUM_RESERVED_ENTRIES
            + np.arange(n_core - NUM_RESERVED_ENTRIES) % settings.classes,
        ]
    )
    core_classes = run_exchange_clustering(
        word_bigrams, round_robin_classes, settings.all_classes, NUM_RESERVED_ENTRIES
    )

    frequent_words = lexicon.words.insert(0, END_TOKEN_HASH)
    core_index = frequent_words[: n_core - 1]
    initial_classes = np.append(np.delete(core_classes, RARE), RARE)
    n_tokens = n_words + n_texts
    n_classes = settings.all_classes
    with word_graph(
        texts, _tokenize, n_tokens, frequent_words, n_classes
    ) as graph, releasing_steps():
        classes = materialize(
            graph.assign(lambda words: initial_classes[core_index.get_indexer(words)])
        )
        classes, bigrams = _run_distributed_exchange(
            graph, classes, class_pairs(word_bigrams, core_classes, n_classes), settings
        )
        with keeping_steps():
            word_counts = materialize(
                graph.words(classes).where(F.col("word") != END_TOKEN_HASH)
            )

    class_ids, type_counts = word_counts.groupBy("class").count().toArrow().columns
    class_types = np.bincount(
        class_ids.to_numpy(), type_counts.to_numpy(), n_classes
    ) + (np.arange(n_classes) < NUM_RESERVED_ENTRIES)
    lexicon = _update_lexicon_classes(lexicon, word_counts)
    return ClassModel(
        settings,
        word_counts,
        n_tokens,
        n_types + (n_texts > 0),
        lexicon,
        bigrams,
        class_types,
    )


def _hash_batch_words(batch: pa.RecordBatch) -> Lists:
    hashes, bounds = hash_words(pad_with_spaces(pc.ascii_lower(batch["text"])))
    return Lists(hashes.view(np.int64), bounds)


def _tokenize(batch: pa.RecordBatch) -> np.ndarray:
    words = _hash_batch_words(batch)
    return np.insert(words.values, words.bounds[1:], END_TOKEN_HASH)


def _count_words(batch: pa.RecordBatch) -> Fields:
    words, counts = np.unique(_hash_batch_words(batch).values, return_counts=True)
    return {"word": words, "count": counts}


def _build_lexicon(
    word_counts: DataFrame, n_texts: int, settings: ClassModelSettings
) -> Lexicon:
    """Build the lexicon using the lowest count threshold that keeps it within its size limit.

    The threshold comes from a histogram of counts, which avoids sorting the vocabulary.
    """
    frequent = word_counts.where(F.col("count") >= settings.min_count)
    histogram = frequent.groupBy("count").agg(F.count("*").alias("words"))
    histogram = (
        histogram.orderBy(F.desc("count")).limit(settings.lexicon_words).toArrow()
    )
    thresholds = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() <= settings.lexicon_words
    ]
    selected = frequent.where(
        F.col("count") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    ).toArrow()
    if len(selected) < settings.core_words:
        selected = (
            frequent.orderBy(F.desc("count"), "word")
            .limit(settings.core_words)
            .toArrow()
        )
    selected = selected.sort_by([("count", "descending"), ("word", "ascending")])
    counts = np.concatenate([[n_texts, 0], selected["count"].to_numpy()])
    return Lexicon(
        pd.Index(selected["word"].to_numpy()),
        counts,
        np.minimum(np.arange(len(counts)), RARE),
    )


def _update_lexicon_classes(lexicon: Lexicon, word_counts: DataFrame) -> Lexicon:
    """Return the lexicon with the class assignments from `word_counts`.

    Relies on the lexicon being a prefix of `word_counts` when ordered by descending count, then by word.
    """
    if lexicon.words.empty:
        return lexicon
    last_count = int(lexicon.counts[-1])
    last_word = int(lexicon.words[-1])
    top_words = word_counts.where(
        (F.col("count") > last_count)
        | (F.col("count") == last_count) & (F.col("word") <= last_word)
    ).toArrow()
    classes = top_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "class"
    ].to_numpy()
    return replace(lexicon, classes=np.concatenate([[END, RARE], classes]))


def _count_class_bigrams(
    texts: DataFrame, lexicon: Lexicon, n_classes: int
) -> np.ndarray:
    """Return the bigram count matrix for the lexicon's `n_classes` classes."""

    def count_bigrams(batch: pa.RecordBatch) -> Fields:
        classes = lexicon.classes[lexicon.tokens(_hash_batch_words(batch)).values]
        counts = np.bincount(np.roll(classes, 1) * n_classes + classes)
        return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    return aggregate_count_matrix(
        map_texts(texts, "cell int, count bigint", count_bigrams), n_classes
    )


def _run_distributed_exchange(
    graph: WordGraph,
    classes: DataFrame,
    bigrams: np.ndarray,
    settings: ClassModelSettings,
) -> tuple[DataFrame, np.ndarray]:
    """Reassign words and recount until the likelihood converges. Return the classes and their bigram counts.

    Words move in parallel and can cancel each other's gains, so a pass is accepted only if the likelihood improves.
    The fraction of words allowed to move halves after a pass that achieves less than half of its expected gain,
    and doubles after one that achieves at least 90%.
    """
    move_fraction = 1.0
    for iteration in itertools.count() if bigrams.any() else ():
        new_classes, potential_gain, expected_gain = graph.move(
            classes,
            partial(
                _choose_moves, bigrams, settings.min_count, move_fraction, iteration
            ),
        )
        new_bigrams = graph.class_pairs(new_classes) if expected_gain else bigrams
        actual_gain = compute_log_likelihood(new_bigrams) - compute_log_likelihood(
            bigrams
        )
        if actual_gain > 0:
            classes, bigrams = new_classes, new_bigrams
        if potential_gain <= settings.min_gain * bigrams.sum():
            break
        if actual_gain < 0.5 * expected_gain:
            move_fraction /= 2
        elif actual_gain >= 0.9 * expected_gain:
            move_fraction = min(2 * move_fraction, 1.0)
    return classes, bigrams


def _choose_moves(
    pairs: np.ndarray,
    min_count: int,
    share: float,
    turn: int,
    block: AdjacencyBlock,
    own: np.ndarray,
    around: np.ndarray,
) -> ClassMoves:
    """Find the best class for each word seen at least `min_count` times.

    Only a fraction `share` of the words may move, resampled on each iteration with `turn` as the seed.
    """
    classes = own.copy()
    potential_gain = 0.0
    expected_gain = 0.0
    is_sampled = (
        mix64(mix64(block.words.view(np.uint64)) + np.uint64(turn)) / 2.0**64 <= share
    )
    candidates = np.flatnonzero((block.counts >= min_count) & (own != END))
    for start in range(0, len(candidates), WORD_BATCH_SIZE):
        words = candidates[start : start + WORD_BATCH_SIZE]
        gains = compute_move_gains(
            pairs, block.contexts(words, around, len(pairs)), own[words]
        )[:, NUM_RESERVED_ENTRIES:]
        best_gains = gains.max(axis=1)
        has_gain = best_gains > compute_gain_tolerance(pairs)
        should_move = has_gain & is_sampled[words]
        potential_gain = potential_gain + best_gains[has_gain].sum()
        expected_gain = expected_gain + best_gains[should_move].sum()
        classes[words[should_move]] = NUM_RESERVED_ENTRIES + gains[should_move].argmax(
            axis=1
        )
    return ClassMoves(classes, potential_gain, expected_gain)
