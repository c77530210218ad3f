"""Suffix and longest-common-prefix arrays by prefix doubling (Manber and Myers, 1993; Larsson and Sadakane, 2007)."""

import numpy as np

from talekin.llm.words import Lists, find_run_bounds


def build_suffix_arrays(sequences: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated suffix arrays and the LCP array for sequences of small non-negative integers.

    Each LCP entry is the length of the longest common prefix of a suffix and its predecessor in the suffix array.
    Suffixes stop at sequence boundaries, and suffixes from different sequences have an LCP of 0.
    """
    size = len(sequences.values)
    seq_indices = sequences.owners
    seq_ends = sequences.bounds[1:][seq_indices]
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    level_ranks = []

    # At level k, two suffixes have the same rank if their first 2**k symbols match. Only ties are re-sorted.
    tied = np.arange(size)
    keys = seq_indices * (int(sequences.values.max(initial=0)) + 1) + sequences.values
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        run_bounds = find_run_bounds(keys[sort_order])
        ranks[suffixes] = np.repeat(tied[run_bounds[:-1]] + 1, np.diff(run_bounds))
        tied = tied[np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))]
        suffixes = suffix_array[tied]
        shifted = suffixes + (1 << len(level_ranks))
        keys = (
            ranks[suffixes] * np.int64(size + 1)
            + ranks[np.where(shifted < seq_ends[suffixes], shifted, size)]
        )
        level_ranks.append(ranks.copy())

    lcp = np.zeros(size, np.int64)
    if size:
        positions = np.flatnonzero(np.diff(level_ranks[0][suffix_array]) == 0) + 1
        left = suffix_array[positions - 1]
        right = suffix_array[positions]
        max_len = seq_ends[left] - np.maximum(left, right)
        prefix_len = np.zeros(len(positions), np.int64)
        for level in reversed(range(len(level_ranks) - 1)):
            is_match = (prefix_len < max_len) & (
                level_ranks[level][left + prefix_len]
                == level_ranks[level][right + prefix_len]
            )
            prefix_len += is_match * (1 << level)
        lcp[positions] = prefix_len
    return suffix_array, lcp


def repeat_lengths(sequences: Lists) -> np.ndarray:
    """Return the length of the longest substring starting at each position that also occurs elsewhere in its sequence.

    This is the depth of the innermost LCP interval containing the suffix: the larger of its two adjacent LCP values.
    """
    suffix_array, lcp = build_suffix_arrays(sequences)
    lengths = np.zeros(len(suffix_array), np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
