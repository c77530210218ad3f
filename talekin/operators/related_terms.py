"""Find tag terms that frequently co-occur on the same works.

The co-occurrence matrix is built in stripes of rows (Lin and Dyer, 2010). Each task accumulates whole term
lists into one stripe's fixed-size count array, so term pairs are never exploded into rows, and a work with
thousands of tags is distributed across all stripes. Each stripe is also salted across several
tasks to handle skew, because one term may appear on nearly every work.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import top_k_dense, slice_by_cost, concat_ranges
from talekin.operators.features import collect_vocabulary, compute_term_frequencies
from talekin.settings import TOP_N

# Approximate number of matrix cells per stripe, which bounds task memory.
STRIPE_CELLS = 1 << 20
WORKS_PER_PART = 100_000
MAX_PARTS = 4_096


def find_related_terms(
    documents: DataFrame, tag_vocabulary: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top related terms for each tag term, ranked by cosine similarity between their sets of works."""
    doc_freqs = (
        collect_vocabulary(tag_vocabulary.select("idx", "df"))["df"]
        .to_numpy()
        .astype(np.float64)
    )
    vocab_size = len(doc_freqs)
    num_stripes = max(1, math.ceil(len(doc_freqs) ** 2 / STRIPE_CELLS))
    num_salts = min(MAX_PARTS, math.ceil(doc_freqs.max(initial=1) / WORKS_PER_PART))

    def get_stripe_terms(key: tuple[pa.Scalar, ...]) -> np.ndarray:
        return np.arange(key[0].as_py(), vocab_size, num_stripes)

    def count_cooccurrences(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = key[0].as_py()
        counts = np.zeros(len(get_stripe_terms(key)) * vocab_size, np.int64)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy()
            sizes = batch["terms"].value_lengths().to_numpy()
            in_stripe = terms % num_stripes == stripe
            rows = terms[in_stripe] // num_stripes
            work_indices = pc.list_parent_indices(batch["terms"]).to_numpy()[in_stripe]
            ends = np.cumsum(sizes)[work_indices]
            lengths = sizes[work_indices]
            for span in slice_by_cost(lengths):
                other_terms = terms[concat_ranges(ends[span], lengths[span])]
                np.add.at(
                    counts,
                    np.repeat(rows[span] * vocab_size, lengths[span]) + other_terms,
                    1,
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "stripe": [stripe],
                "cells": [nonzero_cells],
                "counts": [counts[nonzero_cells]],
            }
        )

    def select_top_terms(
        key: tuple[pa.Scalar, ...], partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe_terms = get_stripe_terms(key)
        counts = np.zeros((len(stripe_terms), vocab_size), np.int64)
        for batch in partial_counts:
            np.add.at(
                counts.ravel(),
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        counts[np.arange(len(stripe_terms)), stripe_terms] = 0
        similarity = np.where(
            counts > 0,
            counts / np.sqrt(np.outer(doc_freqs[stripe_terms], doc_freqs)),
            -np.inf,
        )
        rows, other_terms, ranks = top_k_dense(
            similarity, np.arange(vocab_size), np.full(len(stripe_terms), top_n)
        )
        result_columns = (
            stripe_terms[rows],
            ranks,
            other_terms,
            counts[rows, other_terms],
            similarity[rows, other_terms],
        )
        yield pa.record_batch(
            list(result_columns), ["idx", "rank", "other", "shared", "similarity"]
        )

    terms_by_work = compute_term_frequencies(
        documents, F.col("tag_terms"), tag_vocabulary.select("term", "idx")
    ).groupBy("work_id")
    top_matches = (
        terms_by_work.agg(F.collect_list("idx").alias("terms"))
        .selectExpr(
            f"explode(array_distinct(transform(terms, idx -> idx % {num_stripes}))) AS stripe",
            f"pmod(xxhash64(work_id), {num_salts}) AS part",
            "terms",
        )
        .groupBy("stripe", "part")
        .applyInArrow(
            count_cooccurrences,
            "stripe bigint, cells array<bigint>, counts array<bigint>",
        )
        .groupBy("stripe")
        .applyInArrow(
            select_top_terms,
            "idx bigint, rank int, other bigint, shared bigint, similarity double",
        )
    )
    term_lookup = F.broadcast(tag_vocabulary.select("idx", "term"))
    related_terms = top_matches.join(term_lookup, "idx").join(
        term_lookup.toDF("other", "related_term"), "other"
    )
    return related_terms.select("term", "rank", "related_term", "shared", "similarity")
