"""Vectorized tokenization and hashing of text batches, using flat arrays to avoid per-word Python loops."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talekin.functions.arrays import slice_by_cost, concat_ranges

# Bytes of text that a task processes at a time. A longer text is not split.
WORKING_SET_BYTES = 2 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_TERM_BYTE_MAP = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.array(
    [1 + (code >= 0xC0) + (code >= 0xE0) + (code >= 0xF0) for code in range(256)],
    np.uint8,
)


class Lists(NamedTuple):
    """A ragged array stored as flat values and offsets: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def take(self, indices: np.ndarray) -> "Lists":
        sizes = self.sizes[indices]
        return Lists(
            self.values[concat_ranges(self.bounds[1:][indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


class WordSpans(NamedTuple):
    """Byte offsets of the words in `data`. Text `i` contains the words at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def slice_by_bytes(texts: pa.Array, bytes_per_text: int = 16) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, of about `WORKING_SET_BYTES` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_cost(sizes + bytes_per_text, WORKING_SET_BYTES)


def to_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def from_bytes(strings: Lists) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(strings.bounds), pa.py_buffer(strings.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(strings.bounds) - 1, buffers)


def pad_with_spaces(texts: pa.Array) -> Lists:
    """Return each text's bytes with a leading and a trailing space, so that no word crosses a text boundary."""
    return to_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), "", " ")
    )


def normalize_texts(texts: pa.Array) -> Lists:
    """Lowercase the texts, replace all but letters, marks and digits with spaces, and apply `pad_with_spaces`."""
    padded = pad_with_spaces(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " ")
    )
    return Lists(_TERM_BYTE_MAP.take(padded.values), padded.bounds)


def find_words(padded: Lists) -> WordSpans:
    """Find the word spans delimited by ASCII whitespace. Each text must begin and end with a space."""
    is_whitespace = (padded.values == 32) | (padded.values - 9 < 5)
    transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = transitions.reshape(-1, 2).T.copy()
    return WordSpans(
        padded.values, starts, ends, np.searchsorted(starts, padded.bounds)
    )


def hash_words(padded: Lists) -> Lists:
    """Compute a 64-bit hash of every word over all its bytes, eight at a time."""
    return _hash_word_spans(find_words(padded))


def hash_words_and_stems(padded: Lists, stem_length: int) -> Lists:
    """Return an even hash of each word, then an odd hash of its first `stem_length` characters if it has that many."""
    words = find_words(padded)
    stem_ends = words.starts.copy()
    for _ in range(stem_length):
        stem_ends += _UTF8_CHAR_LENGTHS[words.data.take(stem_ends, mode="clip")]
    stems = _hash_word_spans(words._replace(ends=np.minimum(stem_ends, words.ends)))
    hash_pairs = np.column_stack(
        [_hash_word_spans(words).values << 1, stems.values | 1]
    )
    is_valid = np.column_stack(
        [np.ones(len(hash_pairs), bool), stem_ends <= words.ends]
    )
    return Lists(hash_pairs.ravel(), 2 * words.bounds).where(is_valid.ravel())


def _hash_word_spans(words: WordSpans) -> Lists:
    data, starts, ends, bounds = words
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )

    long_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(n_extra_blocks + 1, n_extra_blocks)
    remaining_bytes = np.repeat(lengths[long_indices], n_extra_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(starts[long_indices], n_extra_blocks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_indices] = mix64(
        hashes[long_indices]
        + Lists(
            mix64(blocks - offsets.view(np.uint64) * HASH_MULTIPLIER),
            sizes_to_bounds(n_extra_blocks),
        ).sums()
    )
    return Lists(hashes, bounds)


def distinct_per_list(lists: Lists) -> tuple[Lists, np.ndarray]:
    """Return each list's distinct values in ascending order, and their counts within that list."""
    values = lists.values.copy()
    for start, stop in pairwise(lists.bounds.tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[lists.bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    return Lists(
        values[run_bounds[:-1]], np.searchsorted(run_bounds, lists.bounds)
    ), np.diff(run_bounds)


def build_shingle_sets(words: Lists, width: int) -> Lists:
    """Hash each text's distinct shingles of `width` words. A shorter text has one shingle, or none if it has no words."""
    padded = np.zeros(len(words.values) + width * len(words.bounds), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners] = words.values
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * HASH_MULTIPLIER
            + padded[offset : offset + len(window_hashes)]
        )
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    return distinct_per_list(
        Lists(
            mix64(window_hashes[concat_ranges(starts + sizes, sizes)]),
            sizes_to_bounds(sizes),
        )
    )[0]
