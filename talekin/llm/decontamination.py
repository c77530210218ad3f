"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002), using built-in Spark functions.

A seed is a hash of the words at a mask's 1 positions, so words at its 0 positions may differ. Document seeds are
joined with benchmark seeds, and the words around each hit are then compared. The masks are validated as lossless:
wherever the allowed substitutions fall in a window, at least one mask placement avoids them all.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.llm.frames import with_running_total, anti_join_ids
from talekin.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap where `window` aligned words differ in at most `substitutions` positions.

    A benchmark item too short for that must match in full, and items with fewer than `min_words` words are ignored.
    The benchmark is broadcast in blocks of `block_words` words, plus at most one item. Each block requires one scan
    of the documents; the block size does not affect the result.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    block_words: int = 1_000_000

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask fits a window with substitutions at {mismatches}"
                )
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError("no mask fits into an item of min_words words")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per `doc_id`, benchmark `item_id` and alignment at which the two texts overlap.

    Words are lowercased runs of letters and digits. `first_word` and `last_word` are the 0-based positions of the
    first and last matching words in the document, `item_word` is the position of the first match in the item, and
    `n_equal` is the number of matching words. Null and empty texts never match, duplicate rows count once, and
    null ids are treated like any other id.
    """
    items = benchmark.select("item_id", _hash_words("text").alias("item_words"))
    items = items.where(F.size("item_words") >= rule.min_words).withColumn(
        "item", F.xxhash64("item_words")
    )
    passages = items.select("item", "item_words").distinct()
    passages = with_running_total(
        passages, ["item"], F.size("item_words"), "words_before"
    )
    passages = materialize(
        passages.selectExpr(
            "item", "item_words", f"words_before div {rule.block_words} AS block"
        )
    )
    blocks = [row.block for row in passages.select("block").distinct().collect()] or [0]
    hits = (
        materialize(
            _find_seed_hits(docs, passages.where(F.col("block") == block), rule)
        )
        for block in blocks
    )

    matches = _find_matching_positions(reduce(DataFrame.union, hits), rule).distinct()
    overlaps = matches.groupBy("doc_id", "item", "shift").agg(
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
        F.count("*").alias("n_equal"),
    )
    overlaps_with_ids = overlaps.join(
        items.select("item", "item_id").distinct(), "item"
    )
    item_word = (F.col("first_word") - F.col("shift")).alias("item_word")
    return overlaps_with_ids.select(
        "doc_id", "item_id", "first_word", "last_word", item_word, "n_equal"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the sorted `item_ids` and the `longest_overlap` in words for each row.

    Clean documents have no items and an overlap of 0; with an empty benchmark, all documents are clean. Rows with
    the same id, including null, get the same result. Other columns are not read, and empty input gives empty output.
    """
    overlaps = find_overlaps(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("found_id")
    )
    overlaps = overlaps.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("n_equal").alias("longest"),
    )
    flagged = docs.select("doc_id").join(
        overlaps, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    return flagged.select(
        "doc_id",
        F.col("longest").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return anti_join_ids(
        docs, find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )


def _hash_words(text_col: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.col(text_col).cast("string")), F.lit(WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_seeds(
    texts: DataFrame, words_col: str, pos_col: str, rule: OverlapRule
) -> DataFrame:
    """Return one seed row per word position and mask.

    The outer explode prevents Spark from recomputing the words for an inferred filter.
    """
    seeds = [
        F.xxhash64(
            F.lit(mask_id),
            *(
                F.get(words_col, F.col(pos_col) + offset)
                for offset in _get_mask_offsets(mask)
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    ]
    valid_seeds = [
        F.when(F.col(pos_col) + len(mask) <= F.size(words_col), seed)
        for mask, seed in zip(rule.masks, seeds)
    ]
    exploded = texts.select("*", F.posexplode_outer(words_col).alias(pos_col, "word"))
    return exploded.select(
        *texts.columns, pos_col, F.explode(F.array(*valid_seeds)).alias("seed")
    )


def _find_seed_hits(
    docs: DataFrame, passages: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each seed hit with word slices of both texts, from `start`, that cover every window around the seed.

    This runs as a single whole-stage codegen stage, so document seeds are never materialised or shuffled.
    """
    passages = passages.select("item", "item_words")
    item_seeds = _explode_seeds(passages, "item_words", "item_place", rule).drop(
        "item_words"
    )
    doc_seeds = _explode_seeds(
        docs.select("doc_id", _hash_words("text").alias("words")),
        "words",
        "place",
        rule,
    )
    hits = doc_seeds.join(F.broadcast(item_seeds), "seed").join(
        F.broadcast(passages), "item"
    )
    lookback = F.least(
        "place", "item_place", F.lit(rule.window - min(map(len, rule.masks)))
    )
    return hits.select(
        "doc_id",
        "item",
        (F.col("place") - F.col("item_place")).alias("shift"),
        (F.col("place") - lookback).alias("start"),
        F.least(F.size("item_words"), F.lit(rule.window - rule.substitutions)).alias(
            "needed"
        ),
        F.slice("words", F.col("place") - lookback + 1, lookback + rule.window).alias(
            "in_doc"
        ),
        F.slice(
            "item_words", F.col("item_place") - lookback + 1, lookback + rule.window
        ).alias("in_item"),
    )


def _find_matching_positions(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the position (`place`) of each matching word around a hit that lies in a window with enough matches."""
    match_flags = F.zip_with(
        "in_doc", "in_item", lambda doc_word, item_word: doc_word == item_word
    )
    positions = F.array_compact(
        F.transform(
            match_flags, lambda is_match, i: F.when(is_match, F.col("start") + i)
        )
    )

    def get_window_matches(position: Column, i: Column) -> Column:
        within_window = (
            F.get("places", i + F.col("needed") - 1) - position < rule.window
        )
        return F.when(
            within_window, F.slice("places", i + 1, F.col("needed"))
        ).otherwise(F.array())

    verified = F.array_distinct(F.flatten(F.transform("places", get_window_matches)))
    return hits.withColumn("places", positions).select(
        "doc_id", "item", "shift", F.explode(verified).alias("place")
    )
