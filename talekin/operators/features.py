"""Vocabularies and the feature matrix of the lexical model.

The matrix has one row per work and one map from term index to weight per block, so a work can be
scored without a shuffle. Vocabularies are capped by the settings and can always be broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talekin.functions.arrays import Sparse, batches_to_tables, to_matrix
from talekin.functions.metadata import METADATA_TERMS, metadata_features
from talekin.functions.text import summary_terms
from talekin.runtime import repartition_by_row_count, spread
from talekin.schemas import to_ddl
from talekin.settings import FEATURE_BLOCKS, BlockWeights, ModelSettings

VOCABULARY = {"term": "string", "idx": "int", "df": "bigint", "cf": "bigint"}
MATRIX = {"work_id": "bigint", **dict.fromkeys(FEATURE_BLOCKS, "map<int,double>")}

# Each work explodes into roughly 100 terms, which the task keeps in memory during aggregation.
WORKS_PER_TASK = 10_000


class Vocabularies(NamedTuple):
    """Tag and summary vocabularies as Arrow tables sorted by `idx`, ready to broadcast."""

    tags: pa.Table
    summary: pa.Table


def collect_vocabulary(vocabulary: DataFrame) -> pa.Table:
    return vocabulary.toArrow().sort_by("idx")


def _fit_vocabulary(
    term_lists: DataFrame, max_terms: int, min_doc_freq: int
) -> DataFrame:
    """Return the most frequent `terms` with their document frequency (`df`) and collection frequency (`cf`).

    Each work's distinct terms are prepended to its full term list, so one aggregation yields both counts.
    """
    exploded = term_lists.selectExpr(
        "terms", "array_distinct(terms) AS once"
    ).selectExpr(
        "size(once) AS distinct_terms", "posexplode(concat(once, terms)) AS (at, term)"
    )
    counts = exploded.groupBy("term").agg(
        F.expr("count_if(at < distinct_terms) AS df"),
        F.expr("count_if(at >= distinct_terms) AS cf"),
    )
    top_terms = (
        counts.where(f"df >= {min_doc_freq}")
        .orderBy(F.desc("cf"), "term")
        .limit(max_terms)
    )
    return top_terms.selectExpr(
        "term", "row_number() OVER (ORDER BY term) - 1 AS idx", "df", "cf"
    )


def fit_tag_vocabulary(documents: DataFrame, settings: ModelSettings) -> DataFrame:
    return _fit_vocabulary(
        documents.selectExpr("tag_terms AS terms"),
        settings.max_tag_terms,
        settings.min_works,
    )


def fit_summary_vocabulary(works: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fit the summary vocabulary with a smoothed `idf`. The document count includes works with blank summaries."""
    vocabulary = _fit_vocabulary(
        tokenize_summaries(works), settings.max_summary_terms, settings.min_works
    )
    num_works = works.select(F.count("*")).scalar()
    return vocabulary.withColumn("idf", F.log((num_works + 1) / (F.col("df") + 1)) + 1)


def tokenize_summaries(works: DataFrame) -> DataFrame:
    return spread(works.select("work_id", "summary")).select(
        "work_id", summary_terms(F.col("summary")).alias("terms")
    )


def union_vocabularies(
    tag_vocabulary: DataFrame, summary_vocabulary: DataFrame
) -> DataFrame:
    """Union both vocabularies, with `block` identifying the source. `idf` is null for tag terms."""
    tags = tag_vocabulary.selectExpr("'tags' AS block", "*")
    return tags.unionByName(
        summary_vocabulary.selectExpr("'summary' AS block", "*"),
        allowMissingColumns=True,
    )


def compute_term_frequencies(
    documents: DataFrame, terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Return the term frequency (`tf`) per work and vocabulary term, along with the vocabulary columns."""
    by_work = repartition_by_row_count(documents, WORKS_PER_TASK, "work_id")
    occurrences = by_work.select("work_id", F.explode_outer(terms).alias("term"))
    matched_terms = occurrences.join(F.broadcast(vocabulary), "term")
    return matched_terms.groupBy("work_id", *vocabulary.columns).agg(
        F.count("*").alias("tf")
    )


def compute_summary_tfidf(works: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute sublinear TF-IDF weights, L2-normalized per work."""
    counts = compute_term_frequencies(
        works, summary_terms(F.col("summary")), vocabulary
    )
    tf_idf = F.expr("(1 + ln(tf)) * idf")
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("work_id")))
    return counts.select("work_id", "term", "tf", (tf_idf / norm).alias("weight"))


def _explode_terms(documents: DataFrame) -> DataFrame:
    """Return one (`work_id`, `block`, `term`) row per term occurrence.

    Works are repartitioned before the explode, so their text is shuffled once and later
    aggregations by work need no further shuffle.
    """
    terms = F.concat("tag_terms", summary_terms(F.col("summary")))
    exploded = repartition_by_row_count(documents, WORKS_PER_TASK, "work_id").select(
        "work_id",
        F.size("tag_terms").alias("tag_count"),
        F.posexplode(terms).alias("at", "term"),
    )
    return exploded.selectExpr(
        "work_id", "IF(at < tag_count, 'tags', 'summary') AS block", "term"
    )


def vectorize(
    documents: DataFrame, vocabularies: Vocabularies, weights: BlockWeights
) -> DataFrame:
    """Build the feature matrix, scaling each non-empty block of a work so its L2 norm equals the block weight.

    A vocabulary lookup in SQL would require exploding and re-aggregating every work. Running that step on
    Arrow batches avoids the shuffle and is much faster.
    """
    broadcast_vocabularies = documents.sparkSession.sparkContext.broadcast(
        tuple(vocabularies)
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tag_vocabulary, summary_vocabulary = broadcast_vocabularies.value
        for works in batches_to_tables(batches):
            tag_tf = Sparse.from_terms(works["tags"], tag_vocabulary["term"])
            summary_tf = Sparse.from_terms(works["summary"], summary_vocabulary["term"])
            tf_idf = (1 + np.log(summary_tf.values)) * summary_vocabulary[
                "idf"
            ].to_numpy()[summary_tf.columns]
            blocks = (
                tag_tf,
                summary_tf._replace(values=tf_idf),
                Sparse.from_dense(to_matrix(works["meta"])),
            )
            maps = [block.to_maps(weight) for block, weight in zip(blocks, weights)]
            yield from pa.table([works["work_id"], *maps], list(MATRIX)).to_batches()

    inputs = documents.select(
        "work_id",
        F.col("tag_terms").alias("tags"),
        summary_terms(F.col("summary")).alias("summary"),
        F.array(*metadata_features().values()).alias("meta"),
    )
    return inputs.mapInArrow(vectorize_batches, to_ddl(MATRIX))


def explode_feature_blocks(
    matrix: DataFrame, *blocks: str, keep: tuple[str, ...] = ("work_id",)
) -> DataFrame:
    """Return one (`block`, `idx`, `weight`) row per non-zero feature, along with the `keep` columns."""
    stack_args = ", ".join(f"'{block}', {block}" for block in blocks)
    by_block = matrix.selectExpr(
        *keep, f"stack({len(blocks)}, {stack_args}) AS (block, weights)"
    )
    return by_block.selectExpr(*keep, "block", "explode(weights) AS (idx, weight)")


def to_named_features(matrix: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert the matrix to long format: `work_id`, `block`, `term` and `weight`."""
    entries = explode_feature_blocks(matrix, *FEATURE_BLOCKS).join(
        F.broadcast(vocabulary), ["block", "idx"], "left"
    )
    term = F.when(
        F.col("block") == "meta", F.get(F.lit(list(METADATA_TERMS)), "idx")
    ).otherwise(F.col("term"))
    return entries.select("work_id", "block", term.alias("term"), "weight")


def compute_feature_coverage(
    documents: DataFrame, vocabulary: DataFrame, weights: BlockWeights
) -> DataFrame:
    """Return each work's total and in-vocabulary term counts, and the squared L2 norm of its feature vector."""
    count_conditions = {
        "tag_tokens": "block = 'tags'",
        "tag_tokens_kept": "block = 'tags' AND idx IS NOT NULL",
        "summary_terms": "block = 'summary'",
        "summary_terms_kept": "block = 'summary' AND idx IS NOT NULL",
    }
    term_counts = (
        _explode_terms(documents)
        .join(F.broadcast(vocabulary), ["block", "term"], "left")
        .groupBy("work_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    has_metadata = F.greatest(*metadata_features().values()) > 0
    has_block = (
        F.col("tag_tokens_kept") > 0,
        F.col("summary_terms_kept") > 0,
        has_metadata,
    )
    squared_norm = sum(
        F.when(is_present, weight**2).otherwise(0.0)
        for is_present, weight in zip(has_block, weights)
    )
    coverage = documents.join(term_counts, "work_id", "left").fillna(
        0, list(count_conditions)
    )
    return coverage.select(
        "work_id", *count_conditions, squared_norm.alias("squared_length")
    )


def compute_vocabulary_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two combined vocabularies and label each term as 'added', 'dropped' or 'kept'."""
    joined = before.selectExpr("block", "term", "df AS df_before").join(
        after.selectExpr("block", "term", "df AS df_after"), ["block", "term"], "full"
    )
    status = "CASE WHEN df_before IS NULL THEN 'added' WHEN df_after IS NULL THEN 'dropped' ELSE 'kept' END AS status"
    return joined.selectExpr("block", "term", status, "df_before", "df_after")
