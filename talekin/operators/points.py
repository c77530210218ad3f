"""Build points for the vector table by encoding texts or from updates with precomputed vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import from_matrix, split_batches, unit_rows
from talekin.functions.encoders import BATCH_SIZE, Encoder
from talekin.functions.vectors import payload, get_vector_error
from talekin.operators.lookups import lookup_join
from talekin.operators.ordering import first_per_group
from talekin.schemas import DISPLAY_COLUMNS, to_ddl

# The latest update to a point wins; timestamp ties go to the highest update ID.
UPDATE_ORDER = ("written_at", "update_id")

MAX_TEXTS_PER_TASK = 50_000
# Rows a task encodes and emits at a time. Limits memory use, as vectors are much larger than their texts.
ENCODE_BATCH_SIZE = 1_024


def encode(
    texts: DataFrame,
    encoder: Encoder,
    batch_size: int | None = None,
    count: int | None = None,
) -> DataFrame:
    """Add a `vector` column with the unit-length embedding of each row's `text`.

    Spark sizes partitions by bytes, a poor proxy for inference cost, so they are sized by row count here.
    Pass `count`, if known, to avoid an extra scan. The encoder receives at most `batch_size` texts per call.
    """
    batch_size = batch_size or getattr(encoder, "batch_size", BATCH_SIZE)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder.load()
        for chunk in split_batches(batches, ENCODE_BATCH_SIZE):
            chunk_texts = chunk["text"].to_pylist()
            # Batch texts of similar length together to minimise padding.
            length_order = np.argsort([len(text) for text in chunk_texts])
            vectors = np.empty((len(chunk_texts), encoder.dimensions))
            for start in range(0, len(chunk_texts), batch_size):
                indices = length_order[start : start + batch_size]
                vectors[indices] = _checked(
                    model([chunk_texts[i] for i in indices]), len(indices), encoder
                )
            yield from chunk.append_column(
                "vector", from_matrix(unit_rows(vectors).astype(np.float32))
            ).to_batches()

    count = texts.count() if count is None else count
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(parallelism, count // BATCH_SIZE), math.ceil(count / MAX_TEXTS_PER_TASK)
    )
    return texts.repartition(num_partitions).mapInArrow(
        encode_partition, to_ddl(dict(texts.dtypes) | {"vector": "array<float>"})
    )


def _checked(vectors: np.ndarray, count: int, encoder: Encoder) -> np.ndarray:
    if np.shape(vectors) != (count, encoder.dimensions):
        raise ValueError(
            f"{encoder.name} returned shape {np.shape(vectors)}, not {(count, encoder.dimensions)}"
        )
    if not (np.isfinite(vectors).all() and np.any(vectors, axis=1).all()):
        raise ValueError(f"{encoder.name} returned a vector that is zero or not finite")
    return vectors


def encode_points(
    texts: DataFrame, encoder: Encoder, count: int | None = None
) -> DataFrame:
    """Build vector table rows from each work's `text` and display columns."""
    null_update_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "written_at": F.lit(None).cast("timestamp"),
    }
    return encode(
        texts.select("work_id", "text", *DISPLAY_COLUMNS), encoder, count=count
    ).withColumns(payload() | null_update_columns)


def add_embedding_actions(
    texts: DataFrame,
    previous_texts: DataFrame,
    affected_works: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Add the `action` that each work's point needs after a load: 'add', 'encode', 'payload' or 'none'.

    Only `affected_works` can have changed text, so `previous_texts` only needs to cover those works.
    """
    previous = affected_works.join(previous_texts, "work_id", "left").selectExpr(
        "work_id", "struct(text) AS before"
    )
    stored = points.select("work_id", F.struct(*DISPLAY_COLUMNS).alias("stored"))
    action = (
        F.when(F.col("stored").isNull(), "add")
        .when(F.expr("before IS NOT NULL AND NOT (before.text <=> text)"), "encode")
        .when(F.struct(*DISPLAY_COLUMNS) != F.col("stored"), "payload")
        .otherwise("none")
    )
    joined = (
        texts.withColumns(payload())
        .join(previous, "work_id", "left")
        .join(stored, "work_id", "left")
    )
    return joined.select("work_id", action.alias("action"), "text", *DISPLAY_COLUMNS)


def validate_updates(updates: DataFrame, dimensions: int) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid updates."""
    vector_error = get_vector_error(F.col("vector"), dimensions)
    return updates.withColumn(
        "reason",
        F.when(F.col("work_id").isNull(), "no_work_id").otherwise(vector_error),
    )


def get_latest_valid_updates(validated: DataFrame, points: DataFrame) -> DataFrame:
    """Return each work's latest valid update as a vector table row, skipping stale or already applied updates."""
    latest = first_per_group(
        validated.where("reason IS NULL"),
        ["work_id"],
        [F.desc(name) for name in UPDATE_ORDER],
    )
    applied = points.where("update_id IS NOT NULL").select(
        "work_id", F.struct(*UPDATE_ORDER).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (F.struct(*UPDATE_ORDER) > F.col("applied"))
    newer_updates = lookup_join(latest, applied, "work_id").where(is_newer)
    return newer_updates.withColumns(
        payload() | {"text": F.lit(None).cast("string")}
    ).drop("applied", "reason")
