import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from talekin.llm.pieces import Vocabulary
from tests.llm.making import (
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, make_corpus


def write_tables(spark, folder, rows, labels, benchmark_items):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    with_conflicting_columns(docs, "score component_id secrets").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    texts, labels = make_corpus(200)
    original = " ".join(generate_words(900, 100))
    benchmark_item = " ".join(generate_words(901, 20))
    injected_docs = {
        500: f"{original} snarf grobble",
        501: original,
        502: f"{original} more",
        503: f"quoting {benchmark_item}",
        # This credential is fake.
        504: "my password = madeUp12345 leaked",
        505: None,
        506: "",
        507: " ".join(generate_words(902, 100_000)),
        None: "no id",
    }
    write_tables(
        spark,
        tmp_path,
        [*texts, *injected_docs.items(), (1, texts[1])],
        labels,
        [benchmark_item],
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = collect_by_doc_id(result)
    assert rows.keys() == {doc_id for doc_id, toxic in labels if not toxic} | {
        501,
        504,
        505,
        506,
        507,
        None,
    }
    assert result.count() == len(rows) + 1
    assert (rows[504]["text"], rows[504]["n_chars"], rows[504]["score"]) == (
        "my [SECRET] leaked",
        18,
        "clash",
    )
    decoded = Vocabulary.load().decode(
        pa.array([row["token_ids"] for row in rows.values()])
    )
    assert decoded.to_pylist() == [row["text"] for row in rows.values()]


def test_filter_stages_preserve_schema_on_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filtered_dfs, encoded_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and encoded_df.isEmpty()
    )
