"""Exact pairwise intersection sizes between two bounded collections of sets."""

import numpy as np

from talekin.functions.arrays import slice_by_cost
from talekin.llm.words import Lists, find_run_bounds

# Approximate cost of counting one pair of sets that share an element, in matrix multiply-add operations.
PAIR_COST = 500


def intersection_sizes(left: Lists, right: Lists) -> np.ndarray:
    """Return a matrix of intersection sizes, with one row per set in `left` and one column per set in `right`.

    Rare elements are counted by enumerating pairs of sets. Frequent elements, such as those shared by a cluster
    of near-duplicates, are counted in bulk by matrix multiplication.
    """
    n_rows, n_cols = len(left.sizes), len(right.sizes)
    left_elements, left_postings = _build_inverted_index(left)
    right_elements, right_postings = (
        (left_elements, left_postings)
        if right is left
        else _build_inverted_index(right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_elements, right_elements, assume_unique=True, return_indices=True
    )
    pair_counts = left_postings.sizes[left_idx] * right_postings.sizes[right_idx]
    is_frequent = pair_counts * PAIR_COST > n_rows * n_cols
    sizes = np.zeros((n_rows, n_cols), np.int64)

    rare = np.flatnonzero(~is_frequent)
    for batch in slice_by_cost(pair_counts[rare]):
        left_batch = left_postings.take(left_idx[rare[batch]])
        right_batch = right_postings.take(right_idx[rare[batch]][left_batch.owners])
        flat_indices = (
            left_batch.values[right_batch.owners] * n_cols + right_batch.values
        )
        sizes += np.bincount(flat_indices, minlength=sizes.size).reshape(sizes.shape)

    frequent = np.flatnonzero(is_frequent)
    for batch in slice_by_cost(np.full(len(frequent), n_rows + n_cols)):
        left_batch = left_postings.take(left_idx[frequent[batch]])
        right_batch = right_postings.take(right_idx[frequent[batch]])
        sizes += (
            _build_indicator_matrix(left_batch, n_rows).T
            @ _build_indicator_matrix(right_batch, n_cols)
        ).astype(np.int64)
    return sizes


def _build_inverted_index(sets: Lists) -> tuple[np.ndarray, Lists]:
    """Return the distinct elements in ascending order and, for each, a posting list of the sets that contain it."""
    order = np.argsort(sets.values)
    elements = sets.values[order]
    run_bounds = find_run_bounds(elements)
    return elements[run_bounds[:-1]], Lists(sets.owners[order], run_bounds)


def _build_indicator_matrix(postings: Lists, n_sets: int) -> np.ndarray:
    matrix = np.zeros((len(postings.sizes), n_sets), np.float32)
    matrix[postings.owners, postings.values] = 1
    return matrix
