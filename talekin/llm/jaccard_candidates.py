"""Candidate generation for the Jaccard join, using PartEnum signatures without enumerating pairs.

1. Group documents with identical shingle sets into equivalence classes, each represented by its minimum id.
2. Shuffle the signatures in packed blocks to find the shared ones and their frequencies.
3. Apply prefix filtering: keep only sets with enough shared signatures to have a match, and only their rarest
   signatures, one of which any match must share. This prunes most documents and their common passages.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talekin.llm.frames import Fields, map_texts
from talekin.llm.part_enum import MIN_SIMILARITY_PERCENT, sign
from talekin.llm.words import (
    Lists,
    pad_with_spaces,
    hash_words,
    mix64,
    find_run_bounds,
    build_shingle_sets,
)
from talekin.operators.lookups import join_on_skewed_key
from talekin.runtime import materialize

SIGNATURES_PER_BUCKET = 1 << 20

# A signature is encoded as its bucket id, this many more hash bits, its band parity and the `_HOT_MARKER` flag.
# A hash collision only costs an extra comparison.
SIGNATURE_BITS = 38
_HOT_MARKER = 1

# A signature in at least this many distinct sets of a batch is hot: known to be shared, and salted across buckets.
HOT_SIGNATURE_THRESHOLD = 8
_HOT_LOG_FREQUENCY = 64


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Sets of `width`-word shingles match if their Jaccard similarity is at least `percent` percent.

    A chunk is limited to `chunk_sets` sets and to `chunk_shingles` shingles plus one set. Neither affects the result.
    """

    width: int = 5
    percent: int = 75
    chunk_sets: int = 1024
    chunk_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not MIN_SIMILARITY_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"shingles need a word, and the similarity must be from {MIN_SIMILARITY_PERCENT} to 100 percent"
            )

    def sets(self, texts: pa.Array) -> Lists:
        return build_shingle_sets(
            hash_words(pad_with_spaces(pc.ascii_lower(texts))), self.width
        )


class Candidates(NamedTuple):
    """The result of candidate generation for a corpus.

    - `sizes`: each row's `doc_id` and `n_shingles`.
    - `copies`: each `doc_id` in a class with duplicates, with the class's `lowest` id and its number of `copies`.
    - `classes`: each class's minimum `doc_id`, its `n_shingles` and its number of `copies`.
    - `keys`: a class's `doc_id` and a blocking `key`, the id of a neighbouring class. Matching classes share a key.
    """

    sizes: DataFrame
    copies: DataFrame
    classes: DataFrame
    keys: DataFrame


def find_candidates(texts: DataFrame, settings: JoinSettings) -> Candidates:
    stats_schema = "doc_id bigint, n_shingles bigint, high bigint, low bigint, signatures bigint, even bigint, odd bigint"
    set_stats = materialize(
        map_texts(texts, stats_schema, partial(_compute_set_stats, settings))
    )
    valid_sets = set_stats.where("doc_id IS NOT NULL AND n_shingles > 0").distinct()
    classes = valid_sets.groupBy(set_stats.columns[1:]).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    classes = materialize(classes)
    duplicate_classes = classes.where("copies > 1").selectExpr(
        "high", "low", "doc_id AS lowest", "copies"
    )
    duplicates = materialize(
        valid_sets.join(duplicate_classes, ["high", "low"]).select(
            "doc_id", "lowest", "copies"
        )
    )
    shared_counts = _count_shared_signatures(
        texts, set_stats.agg(F.sum("signatures")).first()[0] or 1, settings
    )
    keys = _build_candidate_keys(shared_counts, classes)
    sizes = set_stats.select("doc_id", "n_shingles")
    return Candidates(
        sizes, duplicates, classes.select("doc_id", "n_shingles", "copies"), keys
    )


def _compute_fingerprints(sets: Lists) -> np.ndarray:
    return np.column_stack(
        [sets.sums(), Lists(mix64(sets.values), sets.bounds).sums()]
    ).view(np.int64)


def _compute_set_stats(settings: JoinSettings, batch: pa.RecordBatch) -> Fields:
    """Compute each set's size, fingerprint, signature count and required signature overlap per band parity."""
    sets = settings.sets(batch["text"])
    high, low = _compute_fingerprints(sets).T
    n_signatures = np.zeros(batch.num_rows, np.int64)
    min_overlap = np.zeros((2, batch.num_rows), np.int64)
    for parity, band in enumerate(sign(sets, settings.percent)):
        n_signatures[band.sets] += band.signatures.sizes
        min_overlap[parity, band.sets] = band.needed
    counts = {
        "n_shingles": sets.sizes,
        "signatures": n_signatures,
        "even": min_overlap[0],
        "odd": min_overlap[1],
    }
    return {"doc_id": batch["doc_id"], "high": high, "low": low, **counts}


def _count_shared_signatures(
    texts: DataFrame, n_signatures: int, settings: JoinSettings
) -> DataFrame:
    """Count each document's shared signatures by band `parity`, `crowd` and `anchor`.

    `crowd` is the log of a signature's document frequency and `anchor` is the minimum id that has it, so signatures
    shared by two near duplicates aggregate to one row per document. A hot signature is its own anchor.
    """
    bucket_bits = min(
        max(6, math.ceil(math.log2(n_signatures / SIGNATURES_PER_BUCKET))),
        61 - SIGNATURE_BITS,
    )
    # Sort to make batching deterministic, so a retried task emits the same blocks.
    sorted_texts = texts.where("doc_id IS NOT NULL").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = map_texts(
        sorted_texts,
        "bucket int, entries binary",
        partial(_pack_blocks, settings, bucket_bits),
    )
    shared = blocks.groupBy("bucket").applyInArrow(
        _find_shared_signatures, "doc_id bigint, parity int, crowd int, anchor bigint"
    )
    return shared.groupBy(shared.columns).count()


def _pack_blocks(
    settings: JoinSettings, bucket_bits: int, batch: pa.RecordBatch
) -> Fields:
    sets = settings.sets(batch["text"])
    _, unique_indices = np.unique(
        _compute_fingerprints(sets), axis=0, return_index=True
    )
    doc_ids = batch["doc_id"].to_numpy()[unique_indices]
    codes = []
    entry_doc_ids = []
    for parity, band in enumerate(sign(sets.take(unique_indices), settings.percent)):
        codes.append(
            (band.signatures.values >> 64 - bucket_bits - SIGNATURE_BITS << 1 | parity)
            << 1
        )
        entry_doc_ids.append(
            np.repeat(doc_ids[band.sets], band.signatures.sizes).view(np.uint64)
        )
    order = np.argsort(np.concatenate(codes))
    codes = np.concatenate(codes)[order]
    entry_doc_ids = np.concatenate(entry_doc_ids)[order]

    # Leave one entry of each hot signature unsalted, so entries from other batches in its bucket are marked hot too.
    run_bounds = find_run_bounds(codes)
    salt_mask = np.repeat(
        np.diff(run_bounds) >= HOT_SIGNATURE_THRESHOLD, np.diff(run_bounds)
    )
    codes[salt_mask] |= _HOT_MARKER
    salt_mask[run_bounds[:-1]] = False
    buckets = codes >> SIGNATURE_BITS + 2
    buckets[salt_mask] = mix64(entry_doc_ids[salt_mask]) >> 64 - bucket_bits

    order = np.argsort(buckets, kind="stable")
    run_bounds = find_run_bounds(buckets[order])
    # Store entries as byte planes so that the nearly constant high bytes compress well.
    byte_planes = np.column_stack([codes[order], entry_doc_ids[order]]).view(np.uint8).T
    entries = pa.array(
        [byte_planes[:, start:stop].tobytes() for start, stop in pairwise(run_bounds)],
        pa.binary(),
    )
    return {"bucket": buckets[order[run_bounds[:-1]]], "entries": entries}


def _find_shared_signatures(blocks: pa.Table) -> pa.Table:
    byte_planes = np.hstack(
        [
            np.frombuffer(block.as_buffer(), np.uint8).reshape(16, -1)
            for block in blocks["entries"]
        ]
    )
    codes, doc_ids = np.ascontiguousarray(byte_planes.T).view(np.int64).T
    order = np.argsort(codes)
    codes = codes[order]
    equals_next = np.diff(codes >> 1) == 0
    is_shared = (
        (codes & _HOT_MARKER > 0)
        | np.append(equals_next, False)
        | np.append(False, equals_next)
    )
    codes = codes[is_shared]
    doc_ids = doc_ids[order[is_shared]]

    run_bounds = find_run_bounds(codes >> 1)
    run_lengths = np.diff(run_bounds)
    last_codes = codes[run_bounds[1:] - 1]
    log_freqs = np.where(
        last_codes & _HOT_MARKER,
        _HOT_LOG_FREQUENCY,
        np.log2(run_lengths).astype(np.int32),
    )
    anchors = np.where(
        last_codes & _HOT_MARKER,
        last_codes,
        np.minimum.reduceat(doc_ids, run_bounds[:-1]),
    )
    columns = [
        doc_ids,
        (codes >> 1 & 1).astype(np.int32),
        np.repeat(log_freqs, run_lengths),
        np.repeat(anchors, run_lengths),
    ]
    return pa.table(columns, ["doc_id", "parity", "crowd", "anchor"])


def _build_candidate_keys(shared_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign classes that share a prefix signature the minimum of their ids as a blocking `key`.

    With signatures ordered from rare to common, the first one that two matching sets share is followed in both
    by the rest of their required overlap. A set's prefix is thus the signatures with at least that many remaining.
    The many signatures of a near-duplicate cluster have few distinct minimum ids, so its members get few keys.
    """
    suffix_window = Window.partitionBy("doc_id", "parity").orderBy(
        F.desc("crowd"), F.desc("anchor")
    )
    class_counts = shared_counts.join(classes.select("doc_id", "even", "odd"), "doc_id")
    prefixes = class_counts.withColumn(
        "rest", F.sum("count").over(suffix_window)
    ).where("rest >= if(parity = 0, even, odd)")
    signatures = materialize(
        prefixes.select(
            "doc_id", F.xxhash64("parity", "crowd", "anchor").alias("signature")
        )
    )
    id_ranges = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("key"), F.max("doc_id").alias("last")
    )
    keyed = join_on_skewed_key(
        signatures, id_ranges.where("key < last").drop("last"), "signature"
    )
    return materialize(keyed.select("doc_id", "key").distinct())
