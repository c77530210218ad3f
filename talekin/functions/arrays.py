"""Array helpers for per-task batches: Arrow/NumPy conversion, aggregation and top-k selection."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talekin.settings import RANKING_DECIMALS

Arrays = dict[str, np.ndarray]

# Limit on the intermediate values held in memory during a sparse matrix product.
WORKING_SET_SIZE = 1 << 21


def to_matrix(vectors: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix, one row per vector. Null vectors become zero rows."""
    list_array = vectors.combine_chunks()
    non_null_count = len(list_array) - list_array.null_count
    values = (
        list_array.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    )
    values = values.reshape(non_null_count, len(values) // max(non_null_count, 1))
    if not list_array.null_count:
        return values
    matrix = np.zeros((len(list_array), values.shape[1]), dtype)
    matrix[list_array.is_valid().to_numpy(zero_copy_only=False)] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum rows by label, for labels 0 to `num_labels - 1`."""
    width = matrix.shape[1]
    flat_indices = (labels.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, matrix.ravel(), num_labels * width).reshape(
        num_labels, width
    )


def batches_to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (pa.Table.from_batches([batch]) for batch in batches if batch.num_rows)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Split batches into tables of at most `max_rows` rows, for steps whose working set is far larger than their input."""
    return (
        table.slice(start, max_rows)
        for table in batches_to_tables(batches)
        for start in range(0, table.num_rows, max_rows)
    )


def to_arrays(table: pa.Table) -> Arrays:
    """Convert numeric columns to NumPy arrays and columns of equal-length lists to matrices."""

    def convert(column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_list(column.type):
            return to_matrix(column, column.type.value_type.to_pandas_dtype())
        return column.to_numpy()

    return {name: convert(table[name]) for name in table.column_names}


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[list[Arrays]]:
    """Group rows by a pre-sorted integer key across batch boundaries, yielding the completed groups after each batch."""
    pending_group = None
    for batch in batches_to_tables(batches):
        table = (
            batch if pending_group is None else pa.concat_tables([pending_group, batch])
        )
        arrays = to_arrays(table)
        starts = [0, *np.flatnonzero(np.diff(arrays[key])) + 1]
        yield [
            {name: values[start:stop] for name, values in arrays.items()}
            for start, stop in pairwise(starts)
        ]
        pending_group = table.slice(starts[-1])
    if pending_group is not None:
        yield [to_arrays(pending_group)]


def slice_by_cost(costs: np.ndarray, budget: int = WORKING_SET_SIZE) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total cost of roughly `budget`."""
    if len(costs) and costs.sum() < budget:
        return iter([slice(0, len(costs))])
    boundaries = np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in zip([0, *boundaries], [*boundaries, len(costs)])
        if stop > start
    )


def concat_ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[end - length, end)` into one array."""
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def top_k_dense(
    scores: np.ndarray, tie_breaker: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column and rank of each row's top-k scores. Scores of -inf are never selected.

    `tie_breaker` gives each column a zero-based priority. Scores that tie after rounding are ordered by it, lowest first.
    """
    height, width = scores.shape
    lower_bounds = (
        _top_k_lower_bounds(scores, int(np.clip(k_per_row.max(), 1, width)))
        - 10.0**-RANKING_DECIMALS
    )
    rows, columns = np.divmod(np.flatnonzero(scores > lower_bounds), width)
    top_indices, ranks = top_k_sparse(
        rows, scores[rows, columns], tie_breaker[columns], k_per_row
    )
    return rows[top_indices], columns[top_indices], ranks


def top_k_sparse(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index and rank of each row's top-k scores, ordered by row. Ties are broken by lowest id."""
    order = np.lexsort((ids, -scores.round(RANKING_DECIMALS), rows))
    rows = rows[order]
    ranks = (
        np.arange(len(rows))
        - np.searchsorted(rows, np.arange(len(k_per_row)))[rows]
        + 1
    ).astype(np.int32)
    in_top_k = ranks <= k_per_row[rows]
    return order[in_top_k], ranks[in_top_k]


def _top_k_lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score, computed from the maxima of column groups."""
    height, width = scores.shape
    num_groups = min(width, max(128, 8 * k))
    maxima = (
        scores[:, : width - width % num_groups]
        .reshape(height, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k, None]


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `height` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_blocks(cls, table: pa.Table, blocks: Sequence[str]) -> "Sparse":
        """Interleave map columns into one matrix: key `k` of block `b` becomes column `k * len(blocks) + b`."""
        parts = []
        for block_index, block in enumerate(blocks):
            maps = table[block].combine_chunks()
            offsets = maps.offsets.to_numpy()
            entries = slice(offsets[0], offsets[-1])
            rows = np.repeat(np.arange(len(maps)), np.diff(offsets))
            parts.append(
                (
                    rows,
                    maps.keys.to_numpy()[entries] * len(blocks) + block_index,
                    maps.items.to_numpy()[entries],
                )
            )
        return cls(*map(np.concatenate, zip(*parts)), table.num_rows)

    @classmethod
    def from_terms(
        cls, term_lists: pa.ChunkedArray, vocabulary: pa.ChunkedArray
    ) -> "Sparse":
        """Build a term-count matrix over `vocabulary`, with entries sorted by row and then by column."""
        list_array = term_lists.combine_chunks()
        width = max(len(vocabulary), 1)
        columns = (
            pc.index_in(list_array.flatten(), vocabulary.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        flat_indices = pc.list_parent_indices(list_array).to_numpy() * width + columns
        flat_indices, counts = np.unique(flat_indices[columns >= 0], return_counts=True)
        return cls(
            *np.divmod(flat_indices, width), counts.astype(np.float64), len(list_array)
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "Sparse":
        return cls(*np.nonzero(matrix), matrix[matrix != 0], len(matrix))

    def to_maps(self, norm: float) -> pa.MapArray:
        """Convert each row to a column-to-value map scaled to the given L2 norm. Entries must be sorted by row."""
        normalized = self.unit_rows().pick(slice(None) if norm else slice(0))
        offsets = np.searchsorted(normalized.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        return pa.MapArray.from_arrays(
            offsets, normalized.columns.astype(np.int32), normalized.values * norm
        )

    def unit_rows(self) -> "Sparse":
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.height))
        return self._replace(
            values=self.values / np.where(norms > 0, norms, 1)[self.rows]
        )

    def pick(self, entries: np.ndarray | slice) -> "Sparse":
        return Sparse(
            self.rows[entries], self.columns[entries], self.values[entries], self.height
        )

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix, summing entries with duplicate coordinates."""
        flat_values = np.bincount(
            self.rows * width + self.columns, self.values, self.height * width
        )
        return flat_values.astype(np.float64, copy=False).reshape(self.height, width)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with a small number of columns."""
        columns = np.ascontiguousarray(matrix.T)
        sums = [
            np.bincount(self.rows, self.values * column.take(self.columns), self.height)
            for column in columns
        ]
        return np.array(sums, np.float64).T

    def transposed(self, width: int) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, width)
