"""Predefined queries that run the corpus operators on a folder with `documents`, `labels`, `benchmark` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talekin.llm import pieces
from talekin.llm.class_model import fit_class_model
from talekin.llm.decontamination import flag_contaminated
from talekin.llm.jaccard_join import jaccard_join
from talekin.llm.language_id import fit_languages
from talekin.llm.repetition import evaluate_repetition
from talekin.llm.secret_scan import KNOWN_FORMATS, find_secrets
from talekin.llm.sharding import assign_slots, equal_shard_weights, shard_for_key
from talekin.llm.toxicity import ToxicityModel, fit_toxicity
from talekin.llm.url_filter import apply_url_rules

NUM_SHARDS = 8

# Host, path prefix and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# A text fails the base quality filter if it has fewer words, or a higher percentage of words in repeats.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, based on a checksum of their id. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on a folder's documents, using two thirds of their labels."""
    labels = read_table(spark, folder, "labels").where(~held_out(3, 1))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the nearest labelled examples as evidence."""
    scored = train_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return scored.select("doc_id", held_out(3, 1), "score", "predicted", "evidence")


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, its shard after adding one more, and a size and checksum for verification.

    Null texts are treated as empty.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_slots(digests, equal_shard_weights(NUM_SHARDS))
    return assignments.withColumn(
        "grown_shard",
        shard_for_key(F.col("doc_id"), equal_shard_weights(NUM_SHARDS + 1)),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    vocabulary = pieces.Vocabulary.load()
    decoded = pieces.decode(
        pieces.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary
    )
    return decoded.selectExpr(
        "doc_id",
        "token_ids",
        "n_tokens",
        "n_fallback_bytes",
        "decoded <=> text AS round_trip",
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return jaccard_join(read_table(spark, folder, "documents"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the length and repetition filters."""
    metrics = evaluate_repetition(read_table(spark, folder, "documents"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flag_cols = base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias(
        "kept"
    )
    return metrics.select(
        "doc_id",
        *count_cols,
        *flag_cols,
        "covered_fraction",
        "longest_repeat",
        "repeats",
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under class bigram and unigram models trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = fit_class_model(docs.where(~held_out(10, 0)))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    score_cols = "base_score", "score", "perplexity"
    return model.score(docs).select(
        "doc_id", held_out(10, 0), "n_tokens", "n_known", train_tokens, *score_cols
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    predictions = fit_languages(docs.where(~held_out(3, 1))).predict(docs)
    return predictions.select("doc_id", held_out(3, 1), "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark passage, and list the matching items."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per known format, a digest of their locations, and all suspect spans."""
    kinds = [secret_format.kind for secret_format in KNOWN_FORMATS]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*names))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(F.array_distinct(entries), ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
