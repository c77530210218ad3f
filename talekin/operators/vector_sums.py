"""Element-wise vector sums by key, for which Spark has no built-in aggregate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talekin.functions.arrays import (
    batches_to_tables,
    from_matrix,
    sum_by_label,
    to_matrix,
    unit_rows,
)
from talekin.schemas import get_column_types, to_ddl

SUM_COLUMNS = {"vector": "array<double>", "points": "bigint"}


def sum_unit_vectors(points: DataFrame, key: str) -> DataFrame:
    """Return the sum of each key's L2-normalized vectors as `vector`, and their count as `points`.

    Each batch is pre-aggregated before the shuffle, so a hot key emits only one row per batch.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_to_tables(batches):
            unit_vectors = unit_rows(to_matrix(batch["vector"]))
            yield from _sum_by_key(
                key, batch[key], unit_vectors, np.ones(batch.num_rows)
            ).to_batches()

    return merge_partial_sums(
        points.select(key, "vector").mapInArrow(
            sum_batches, to_ddl(get_column_types(points, [key]) | SUM_COLUMNS)
        ),
        key,
    )


def merge_partial_sums(partial_sums: DataFrame, key: str) -> DataFrame:
    """Merge partial sums of `vector` and `points` into one row per key, with one batch in memory at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_row = None
        for batch in batches_to_tables(batches):
            if pending_row is not None:
                batch = pa.concat_tables([pending_row.cast(batch.schema), batch])
            sums = _sum_by_key(
                key, batch[key], to_matrix(batch["vector"]), batch["points"].to_numpy()
            )
            yield from sums.slice(0, sums.num_rows - 1).to_batches()
            pending_row = sums.take([sums.num_rows - 1])
        if pending_row is not None:
            yield from pending_row.to_batches()

    sorted_sums = (
        partial_sums.select(key, *SUM_COLUMNS)
        .repartition(key)
        .sortWithinPartitions(key)
    )
    return sorted_sums.mapInArrow(
        merge, to_ddl(get_column_types(partial_sums, [key]) | SUM_COLUMNS)
    )


def _sum_by_key(
    key: str, keys: pa.ChunkedArray, vectors: np.ndarray, point_counts: np.ndarray
) -> pa.Table:
    """Sum vectors and point counts by key, in the order in which the keys first appear."""
    encoded = keys.combine_chunks().dictionary_encode()
    labels = encoded.indices.to_numpy()
    num_keys = len(encoded.dictionary)
    return pa.table(
        {
            key: encoded.dictionary,
            "vector": from_matrix(sum_by_label(vectors, labels, num_keys)),
            "points": np.bincount(labels, point_counts, num_keys).astype(np.int64),
        }
    )
