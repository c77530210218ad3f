"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.llm import pieces
from talekin.llm.decontamination import drop_contaminated
from talekin.llm.jaccard_join import drop_near_duplicates
from talekin.llm.queries import read_table, train_toxicity_model
from talekin.llm.secret_scan import redact_secrets
from talekin.runtime import keeping_steps, materialize, releasing_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Null and empty texts are scored too."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words or no id are never clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids (null for null text) and a flag for whether they decode back to the text."""
    return pieces.encode(docs, pieces.Vocabulary.load(), verify=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with releasing_steps():
            result = stage(spark, docs, sf_dir)
            with keeping_steps():
                docs = materialize(result)
    return docs
