"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from talekin.llm.words import slice_by_bytes
from talekin.operators.ordering import range_partition_rows, top_per_group
from talekin.runtime import materialize

Fields = Mapping[str, pa.Array | np.ndarray]

MAX_BROADCAST_IDS = 1_000_000
MAX_SAMPLED_GROUPS = 1_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since document rows are large, unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def with_text_fields(
    docs: DataFrame,
    schema: str,
    func: Callable[[pa.Array], Fields],
    bytes_per_text: int = 16,
) -> DataFrame:
    """Add or replace columns by applying `func` to `text` in batches of a few megabytes.

    Only the text is sent to Python, and there is no shuffle. `bytes_per_text` is the fixed memory overhead
    per row, even for an empty text, expressed in bytes of text.
    """
    limit_arrow_batches(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    names = spark_schema.names
    arrow_type = to_arrow_type(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_fields(texts: pa.Array) -> pa.Array:
        results = (func(texts[span]) for span in slice_by_bytes(texts, bytes_per_text))
        chunks = [
            pa.record_batch(dict(result))
            .select(names)
            .to_struct_array()
            .cast(arrow_type)
            for result in results
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    fields = compute_fields(F.make_valid_utf8(F.col("text").cast("string")))
    return docs.withColumns({name: fields[name] for name in names})


def map_texts(
    docs: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Fields]
) -> DataFrame:
    """Apply `func` to documents in batches of a few megabytes. Each batch may produce any number of rows."""
    limit_arrow_batches(docs.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_bytes(batch["text"]):
                yield pa.record_batch(dict(func(batch[span]))).select(
                    arrow_schema.names
                ).cast(arrow_schema)

    return docs.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    ).mapInArrow(map_batches, schema)


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def sample_per_group(
    df: DataFrame, group_col: str, key_col: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct rows per group by a hash of `key_col`, adding a 1-based `rank`.

    Rows are prefiltered before the shuffle, so even a very large group shuffles only about twice `sample_size` rows.
    """
    groups = df.groupBy(group_col).agg(
        F.approx_count_distinct(key_col).alias("population")
    )
    group_counts = groups.take(MAX_SAMPLED_GROUPS + 1)
    if len(group_counts) > MAX_SAMPLED_GROUPS:
        raise ValueError(f"{group_col} has more than {MAX_SAMPLED_GROUPS} values")
    populations = F.create_map(*(F.lit(value) for row in group_counts for value in row))
    population = (
        F.try_element_at(populations, F.col(group_col)) if group_counts else F.lit(0)
    )
    candidates = df.where(
        hash_to_uniform(key_col) * population <= 2 * sample_size + 50
    ).distinct()
    return top_per_group(
        candidates, [group_col], [hash_to_uniform(key_col), *df.columns], sample_size
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the running total of `weight` over all preceding rows, excluding the current row.

    Only one row per range partition passes through the single-task global window.
    """
    partitioned = range_partition_rows(df.withColumn("weight", weight), order_by)
    partition_totals = partitioned.groupBy("slice").agg(F.sum("weight").alias("total"))
    offsets = partition_totals.selectExpr(
        "slice", "sum(total) OVER (ORDER BY slice) - total AS offset"
    )
    local_sums = partitioned.withColumn(
        output_col, F.sum("weight").over(Window.partitionBy("slice").orderBy("place"))
    )
    global_sums = local_sums.join(F.broadcast(offsets), "slice").withColumn(
        output_col, F.col(output_col) + F.expr("offset - weight")
    )
    return global_sums.drop("slice", "place", "weight", "offset")


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return _filter_by_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter with a null-safe join on `doc_id`. Small id lists are broadcast to avoid shuffling the texts."""
    doc_ids = materialize(ids.select("doc_id"))
    doc_ids = F.broadcast(doc_ids) if doc_ids.count() <= MAX_BROADCAST_IDS else doc_ids
    return docs.alias("docs").join(
        doc_ids.alias("listed"), F.expr("docs.doc_id <=> listed.doc_id"), how
    )
