"""Near-duplicate detection for works, such as reposts, as pairs and as groups.

Identical vectors are deduplicated first. The rest are hashed into LSH buckets, where short signatures
filter them down to a few candidates; only those are shuffled with their vectors for an exact
comparison. An oversized bucket is split, never truncated.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import (
    Arrays,
    slice_by_cost,
    from_matrix,
    split_batches,
    to_matrix,
    unit_rows,
)
from talekin.functions.signatures import PAIR_BATCH_SIZE, CosineLSH
from talekin.functions.vectors import is_zero
from talekin.operators.buckets import Buckets, compare_large_buckets
from talekin.operators.components import connected_components, find_component_roots
from talekin.operators.lookups import join_on_skewed_key
from talekin.operators.ordering import first_per_group
from talekin.runtime import run_concurrently, materialize, spread
from talekin.settings import RANKING_DECIMALS

CLOSE = 0.95
# Exact duplicates of a vector are chunked into lists of about this length before being expanded into pairs.
COPIES_PER_LIST = 256
# Hash in small batches: each vector is projected onto a thousand or more hyperplanes, growing with the table.
HASHED_AT_A_TIME = 512


class _HashedPoints(NamedTuple):
    """One hashed representative per distinct non-zero vector, and each point's representative (`original`)."""

    hashing: CosineLSH
    originals: DataFrame
    copies: DataFrame


def find_near_duplicate_pairs(points: DataFrame, threshold: float = CLOSE) -> DataFrame:
    """Return pairs of points, with `work_a` < `work_b`, whose exact cosine similarity meets the threshold.

    The output is quadratic in the size of a duplicate group. For very large groups, use `find_near_duplicate_groups`.
    """
    hashed = _hash_points(points, threshold)
    pairs, duplicate_lists = run_concurrently(
        points.sparkSession,
        lambda: _find_representative_pairs(points, hashed),
        lambda: _group_exact_duplicates(points, hashed.copies),
    )
    self_pairs = (
        duplicate_lists.where("copies > 1")
        .selectExpr("original AS a", "original AS b", "1d AS similarity")
        .distinct()
    )
    return (
        pairs.union(self_pairs)
        .join(duplicate_lists.selectExpr("original AS a", "works AS ones"), "a")
        .hint("rebalance")
        .join(duplicate_lists.selectExpr("original AS b", "works AS others"), "b")
        .hint("rebalance")
        .selectExpr(
            "a = b AS among_copies", "similarity", "others", "explode(ones) AS one"
        )
        .selectExpr("*", "explode(others) AS other")
        .where("NOT among_copies OR one.work_id < other.work_id")
        .selectExpr(
            "least(one.work_id, other.work_id) AS work_a",
            "greatest(one.work_id, other.work_id) AS work_b",
            "similarity",
            "one.authors = other.authors AND one.authors != '' AS same_authors",
        )
    )


def find_near_duplicate_groups(
    points: DataFrame, threshold: float = CLOSE
) -> DataFrame:
    """Group points into connected components of near duplicates, marking the one with most kudos `is_main`."""
    hashed = _hash_points(points, threshold)
    components = _find_representative_components(points, hashed).toDF(
        "original", "component"
    )
    assignments = materialize(
        points.select("work_id", "kudos")
        .join(hashed.copies.join(components, "original", "left"), "work_id", "left")
        .selectExpr(
            "work_id", "kudos", "coalesce(component, original, work_id) AS component"
        )
    )
    groups = assignments.groupBy("component").agg(
        F.min("work_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.expr("min(struct(-CAST(kudos AS bigint), work_id)).work_id AS main_id"),
    )
    return join_on_skewed_key(
        assignments, groups.where("group_size > 1"), "component", "left"
    ).selectExpr(
        "work_id",
        "coalesce(group_id, work_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(main_id, work_id) = work_id AS is_main",
    )


def _hash_points(points: DataFrame, threshold: float) -> _HashedPoints:
    hashing = CosineLSH(threshold, points.count())
    vectors = spread(points.select("work_id", "vector").where(~is_zero("vector")))
    schema = (
        "work_id bigint, digest binary, signature array<bigint>, cells array<bigint>"
    )
    hashed = materialize(vectors.mapInArrow(partial(_hash_batches, hashing), schema))
    representatives = materialize(first_per_group(hashed, ["digest"], ["work_id"]))
    assignments = hashed.join(
        representatives.selectExpr("digest", "work_id AS original"), "digest"
    ).select("work_id", "original")
    return _HashedPoints(hashing, representatives, assignments)


def _find_lsh_candidates(points: DataFrame, hashed: _HashedPoints) -> DataFrame:
    """Return representatives that share a bucket with a similar signature, one row per bucket, with their vectors."""
    prefilter = partial(_filter_by_signature, hashed.hashing)
    schema = "work_id bigint"
    buckets = Buckets(
        hashed.originals.selectExpr("work_id", "signature", "explode(cells) AS cell")
    )
    candidate_ids = materialize(buckets.within_parts(prefilter, schema).distinct())
    if buckets.any_crowded:
        unmatched = buckets.crowded.join(candidate_ids, "work_id", "left_anti")
        candidate_ids = materialize(
            compare_large_buckets(unmatched, buckets.crowded, prefilter, schema)
            .distinct()
            .union(candidate_ids)
        )
    vectors, cells = (
        df.join(candidate_ids, "work_id", "left_semi")
        for df in (points, hashed.originals)
    )
    candidates = cells.join(vectors.hint("merge"), "work_id")
    return candidates.selectExpr("work_id", "vector", "cells", "explode(cells) AS cell")


def _find_representative_pairs(points: DataFrame, hashed: _HashedPoints) -> DataFrame:
    compare = partial(_find_first_band_pairs, hashed.hashing)
    schema = "a bigint, b bigint, similarity double"
    buckets = Buckets(_find_lsh_candidates(points, hashed))
    pairs = buckets.within_parts(compare, schema, crowded_too=False)
    if buckets.any_crowded:
        pairs = pairs.union(
            compare_large_buckets(buckets.crowded, buckets.crowded, compare, schema)
        )
    return materialize(pairs)


def _find_representative_components(
    points: DataFrame, hashed: _HashedPoints
) -> DataFrame:
    """Find the connected components of the near-duplicate graph without materializing every pair.

    Each task emits only enough edges to connect its points, so a very large group of near duplicates costs
    about as much per point as a small one.
    """
    find_edges = partial(_find_spanning_edges, hashed.hashing)
    schema = "a bigint, b bigint"
    buckets = Buckets(
        _find_lsh_candidates(points, hashed)
        .drop("cells")
        .withColumn("component", F.col("work_id"))
    )
    components = connected_components(buckets.within_parts(find_edges, schema))
    if not buckets.any_crowded:
        return components
    members = buckets.crowded.join(
        components.toDF("work_id", "joined"), "work_id", "left"
    ).selectExpr(
        "work_id", "vector", "cell", "coalesce(joined, component) AS component"
    )
    # Points in a bucket's largest component are already connected, so skip comparisons between them.
    largest = first_per_group(
        members.groupBy("cell", "component").count(),
        ["cell"],
        [F.desc("count"), "component"],
    )
    remaining = join_on_skewed_key(members, largest, ["cell", "component"], "left_anti")
    return connected_components(
        compare_large_buckets(remaining, members, find_edges, schema).union(components)
    )


def _group_exact_duplicates(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect each representative's `works` into lists of bounded length, with their total count as `copies`."""
    with_counts = join_on_skewed_key(
        assignments,
        assignments.groupBy("original").agg(F.count("*").alias("copies")),
        "original",
    )
    salt = F.pmod(
        F.xxhash64("work_id"), F.ceil(F.col("copies") / COPIES_PER_LIST)
    ).alias("share")
    salted_groups = with_counts.join(
        points.select("work_id", "authors"), "work_id"
    ).groupBy("original", "copies", salt)
    return materialize(
        salted_groups.agg(F.collect_list(F.struct("work_id", "authors")).alias("works"))
    )


def _hash_batches(
    hashing: CosineLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, HASHED_AT_A_TIME):
        # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
        vectors = to_matrix(batch["vector"]) + 0.0
        signatures, cells = hashing.apply(vectors)
        digests = [
            hashlib.blake2b(vector, digest_size=16).digest() for vector in vectors
        ]
        columns = {
            "digest": digests,
            "signature": from_matrix(signatures),
            "cells": from_matrix(cells),
        }
        yield from pa.table({"work_id": batch["work_id"]} | columns).to_batches()


def _filter_by_signature(hashing: CosineLSH, left: Arrays, right: Arrays) -> Arrays:
    ids = left["work_id"]
    has_self_match = left is right or np.isin(ids, right["work_id"])
    return {
        "work_id": ids[
            hashing.count_plausible(left["signature"], right["signature"])
            > has_self_match
        ]
    }


def _iter_similar_pairs(
    hashing: CosineLSH, left: Arrays, right: Arrays
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left indices, right indices, cosines) for pairs whose rounded cosine meets the threshold."""
    left_vectors, right_vectors = (
        unit_rows(side["vector"].astype(np.float64)) for side in (left, right)
    )
    for span in slice_by_cost(
        np.full(len(left_vectors), len(right_vectors)), PAIR_BATCH_SIZE
    ):
        cosines = left_vectors[span] @ right_vectors.T
        left_idx, right_idx = np.nonzero(
            cosines >= hashing.threshold - 0.5 * 10.0**-RANKING_DECIMALS
        )
        yield left_idx + span.start, right_idx, cosines[left_idx, right_idx]


def _find_first_band_pairs(hashing: CosineLSH, left: Arrays, right: Arrays) -> Arrays:
    """Return similar pairs that share no bucket in an earlier band, so that each is emitted exactly once."""
    pairs = []
    for left_idx, right_idx, cosines in _iter_similar_pairs(hashing, left, right):
        selected = np.flatnonzero(
            left["work_id"][left_idx] < right["work_id"][right_idx]
        )
        for band in range(hashing.band_of(left["cell"][0])):
            selected = selected[
                left["cells"][left_idx[selected], band]
                != right["cells"][right_idx[selected], band]
            ]
        pairs.append(
            (
                left["work_id"][left_idx[selected]],
                right["work_id"][right_idx[selected]],
                cosines[selected],
            )
        )
    return dict(zip(("a", "b", "similarity"), map(np.concatenate, zip(*pairs))))


def _find_spanning_edges(hashing: CosineLSH, left: Arrays, right: Arrays) -> Arrays:
    """Return at most one edge per `component`, with the same connectivity as the full set of similar pairs."""
    component_ids, component_idx = np.unique(
        np.concatenate([left["component"], right["component"]]), return_inverse=True
    )
    root_idx = np.arange(len(component_ids))
    for left_idx, right_idx, _ in _iter_similar_pairs(hashing, left, right):
        endpoints = (
            root_idx[component_idx[left_idx]],
            root_idx[component_idx[len(left["component"]) + right_idx]],
        )
        root_idx = find_component_roots(len(component_ids), *endpoints)[root_idx]
    roots = component_ids[root_idx]
    return {
        "a": roots[roots != component_ids],
        "b": component_ids[roots != component_ids],
    }
