"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets differ in few elements. The domain is partitioned into groups of three parts, and each pair of parts in
a group gives a signature: a hash of the set's elements in them. One differing element changes only the two
signatures that cover its part, so a set with over twice as many signatures as allowed differences shares one with
every matching set. The number of groups depends on the size band; a pair is matched in the band of its larger set.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from talekin.llm.words import HASH_MULTIPLIER, Lists, sizes_to_bounds, mix64

PARTS_PER_GROUP = 3
PARTS_PER_SIGNATURE = 2
MISMATCHES_PER_DIFFERENCE = comb(PARTS_PER_GROUP - 1, PARTS_PER_SIGNATURE - 1)

# Below this similarity, too many of the required parts are empty for signatures to be selective.
MIN_SIMILARITY_PERCENT = 70

_SUBSETS = list(combinations(range(PARTS_PER_GROUP), PARTS_PER_SIGNATURE))


class BandSignatures(NamedTuple):
    """The set indices for one band parity, their signatures, and how many of these a matching set must share."""

    sets: np.ndarray
    signatures: Lists
    needed: np.ndarray


def sign(sets: Lists, percent: int) -> Iterator[BandSignatures]:
    """Yield signatures for sets of 64-bit hashes, first for the even size bands and then for the odd ones.

    Band b covers sizes in (2**(b - 1), 2**b]. A set gets signatures in its own band, and in the next if a
    matching set could fall there. Empty sets get no signatures.
    """
    sizes = sets.sizes
    max_match_sizes = 100 * sizes // percent
    min_bands = _get_size_band(sizes)
    max_bands = _get_size_band(max_match_sizes)
    for parity in (0, 1):
        bands = min_bands + (min_bands + parity) % 2
        set_indices = np.flatnonzero((bands <= max_bands) & (sizes > 0))
        match_sizes = np.minimum(max_match_sizes[set_indices], 1 << bands[set_indices])
        max_mismatches = MISMATCHES_PER_DIFFERENCE * _max_hamming_distance(
            sizes[set_indices], match_sizes, percent
        )
        signatures = _compute_signatures(
            sets.take(set_indices), bands[set_indices], max_mismatches, percent
        )
        yield BandSignatures(
            set_indices, signatures, np.maximum(signatures.sizes - max_mismatches, 1)
        )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)


def _max_hamming_distance(
    left_sizes: np.ndarray, right_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the maximum Hamming distance between matching sets of the given sizes."""
    return (left_sizes + right_sizes) * (100 - percent) // (100 + percent)


def _compute_signatures(
    sets: Lists, bands: np.ndarray, max_mismatches: np.ndarray, percent: int
) -> Lists:
    """Compute each set's signatures, omitting those of empty parts because most sets in a band would share them.

    A set left with at most `max_mismatches` signatures gets one sentinel signature for all its empty parts.
    If two matching sets share no other signature, both have the sentinel.
    """
    n_groups = 7 * _max_hamming_distance(1 << bands, 1 << bands, percent) // 8 + 8
    # Allocate one extra, always empty group per set for the sentinel.
    group_bounds = sizes_to_bounds(n_groups + 1)
    set_indices = sets.owners
    part_indices = (sets.values >> 32) * (PARTS_PER_GROUP * n_groups).view(np.uint64)[
        set_indices
    ] >> 32
    part_sums = np.zeros(PARTS_PER_GROUP * group_bounds[-1], np.uint64)
    np.add.at(
        part_sums,
        PARTS_PER_GROUP * group_bounds[set_indices] + part_indices.view(np.int64),
        sets.values,
    )

    parts = part_sums.reshape(-1, PARTS_PER_GROUP).T
    subset_sums = np.column_stack(
        [sum(parts[part] for part in subset) for subset in _SUBSETS]
    ).ravel()
    keep_mask = Lists(subset_sums != 0, len(_SUBSETS) * group_bounds)
    keep_mask.values[keep_mask.bounds[1:] - 1] = (
        keep_mask.sums(np.int64) <= max_mismatches
    )
    slots = Lists(np.arange(len(subset_sums)), keep_mask.bounds).where(keep_mask.values)
    salts = len(_SUBSETS) * np.repeat(bands, slots.sizes) + slots.values % len(_SUBSETS)
    return Lists(
        mix64(subset_sums[slots.values] + salts.view(np.uint64) * HASH_MULTIPLIER),
        slots.bounds,
    )
