"""Tests for text encoders and the vector table."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from talekin import schemas
from talekin.functions.encoders import HashingEncoder, SentenceModel
from talekin.operators import corpus, points
from talekin.plans import loading, vectors
from talekin.plans.workspace import Workspace
from talekin.queries import embedding, stages, texts_sql
from tests.building import NOW, RULES, make_df, collect_sorted_rows, make_tables
from tests.comparing import run_sql

TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "the", "a", "of", "and"]
TOKEN_VECTORS = (
    np.random.default_rng(8).normal(size=(len(TOKENS), 384)).astype(np.float32)
)


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number * 8) + encode_varint(value)
        return (
            encode_varint(number * 8 + 2)
            + encode_varint(len(value))
            + (value.encode() if isinstance(value, str) else value)
        )

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    """Write a stub ONNX sentence model that looks up token states in a table, and return its folder."""
    folder = tmp_path_factory.mktemp("sentence-model")
    tokenizer = Tokenizer(
        models.WordLevel({token: idx for idx, token in enumerate(TOKENS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.enable_truncation(5)
    tokenizer.save(str(folder / "tokenizer.json"))

    def encode_tensor_info(name: str, element_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, element_type))))))

    float32, int64 = 1, 7
    gather_node = message((1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather"))
    weights = message(
        (1, len(TOKENS)),
        (1, 384),
        (2, float32),
        (8, "table"),
        (9, TOKEN_VECTORS.tobytes()),
    )
    inputs = [
        (11, encode_tensor_info(name, int64))
        for name in ("input_ids", "attention_mask")
    ]
    graph = message(
        (1, gather_node),
        (2, "lookup"),
        (5, weights),
        *inputs,
        (12, encode_tensor_info("states", float32)),
    )
    (folder / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    return str(folder)


def compute_pooled_embedding(text: str, window: int) -> np.ndarray:
    token_ids = [TOKENS.index(word) if word in TOKENS else 1 for word in text.split()]
    num_windows = max(1, -(-len(token_ids) // (window - 2)))
    vector_sum = TOKEN_VECTORS[token_ids + [2, 3] * num_windows].sum(
        axis=0, dtype=float
    )
    return vector_sum / np.linalg.norm(vector_sum)


def collect_embeddings(
    spark, texts: list[str], encoder, batch_size: int = 64
) -> dict[str, np.ndarray]:
    encoded_df = points.encode(
        make_df(spark, {"text": "string"}, [(text,) for text in texts]),
        encoder,
        batch_size,
    )
    return {text: np.array(vector) for text, vector in collect_sorted_rows(encoded_df)}


def test_sentence_model_pools_over_full_text(spark, model_folder):
    texts = ["", "the", "a of and", "the " * 500 + "and and dragon"]
    for text, vector in collect_embeddings(
        spark, texts, SentenceModel(model_folder, window=6)
    ).items():
        np.testing.assert_allclose(vector, compute_pooled_embedding(text, 6), atol=1e-5)


def test_session_config_selects_sentence_model(spark, data_dir, model_folder):
    session = spark.newSession()
    folder = str(data_dir / "sf0.001")
    fallback_df = embedding.embed_sentence_model(session, folder).where(
        "encoder = 'word-hashing'"
    )
    assert collect_sorted_rows(fallback_df, "work_id", "vector") == collect_sorted_rows(
        stages.embed_text(session, folder), "work_id", "vector"
    )
    session.conf.set(embedding.SENTENCE_MODEL_SETTING, model_folder)
    encoded_rows = collect_sorted_rows(embedding.embed_sentence_model(session, folder))
    texts = (
        run_sql(texts_sql.EMBEDDING_TEXT, folder).sort_by("work_id")["text"].to_pylist()
    )
    assert {name for _, name, _ in encoded_rows} == {
        f"sentence-model:{Path(model_folder).name}"
    }
    np.testing.assert_allclose(
        [vector for *_, vector in encoded_rows],
        [compute_pooled_embedding(text, 256) for text in texts],
        atol=1e-4,
    )
    stored_rows = collect_sorted_rows(
        embedding.embed_corpus(session, folder).where("text IS NOT NULL"),
        "work_id",
        "vector",
    )
    np.testing.assert_allclose(
        [vector for _, vector in stored_rows],
        [vector for *_, vector in encoded_rows],
        atol=1e-6,
    )


def test_hashing_encoder_is_independent_of_order_and_batch_size(spark):
    texts = [
        "",
        "?!",
        "dragons guard the old gold",
        "Dragons guard the old castle",
        "pirates bury maps at sea",
    ]
    batched = collect_embeddings(spark, texts, HashingEncoder())
    unbatched = collect_embeddings(spark, texts[::-1], HashingEncoder(), batch_size=1)
    for text in texts:
        assert np.array_equal(batched[text], unbatched[text]) and np.linalg.norm(
            batched[text]
        ) == pytest.approx(1)
    assert (
        batched[texts[2]] @ batched[texts[3]]
        > 0.7
        > 0.3
        > batched[texts[2]] @ batched[texts[4]]
    )


def test_rejects_dimension_mismatch(spark, tmp_path):
    @dataclass
    class WrongShapeEncoder:
        name: str = "misdeclared"
        dimensions: int = 384

        def load(self):
            return lambda texts: np.ones((len(texts), 3))

    store = Workspace.under(spark, str(tmp_path)).vectors
    tables = make_tables(spark, [{"work_id": 1}])
    with pytest.raises(PySparkException, match="returned shape"):
        vectors.embed_corpus(tables, RULES, WrongShapeEncoder(), store)
    with pytest.raises(ValueError, match="384 dimensions, not 8"):
        vectors.embed_corpus(tables, RULES, HashingEncoder(8), store)
    assert store.latest().number == 0


def test_embed_works_matches_embed_corpus(spark, tmp_path):
    store = Workspace.under(spark, str(tmp_path)).vectors
    tables = make_tables(
        spark, [{"work_id": 1, "tags": ["Slow Burn", "POV Ann Reed"]}, {"work_id": 2}]
    )
    corpus_result = vectors.embed_corpus(tables, RULES, HashingEncoder(), store)
    works_result = vectors.embed_works(
        corpus.build_corpus(tables), RULES, HashingEncoder(), store
    )
    assert corpus_result.upserted == works_result.upserted == 2 and collect_sorted_rows(
        corpus_result.points
    ) == collect_sorted_rows(works_result.points)
    assert collect_sorted_rows(works_result.points, "text", "title", "kudos") == [
        ("", "", 0),
        ("POV_Ann Slow_Burn", "", 0),
    ]


def test_reencodes_only_changed_texts(spark, tmp_path):
    workspace = Workspace.under(spark, str(tmp_path))
    initial_tables = make_tables(
        spark, [{"work_id": work_id, "tags": ["Angst"]} for work_id in (1, 2, 3, 4)]
    )
    loading.import_tables(initial_tables, workspace.tables)
    updates = [
        {"update_id": work_id, "work_id": work_id, "vector": [9, 9], "written_at": NOW}
        for work_id in (1, 2, 3, 5, 6)
    ]
    vectors.apply_updates(
        make_df(spark, schemas.VECTOR_UPDATE_SCHEMA, updates),
        workspace.vectors,
        2,
        HashingEncoder.name,
    )
    records = [
        {"work_id": 1, "hits": 5},
        {"work_id": 2, "kudos": 5},
        {"work_id": 3, "tags": "Fluff"},
        {"work_id": 5},
    ]
    load = loading.load_records(
        make_df(spark, schemas.RECORD_SCHEMA, records), workspace.tables, NOW
    )

    actions_df = vectors.embed_changed(
        initial_tables, load, RULES, HashingEncoder(2), workspace.vectors
    )
    assert dict(collect_sorted_rows(actions_df, "work_id", "action")) == {
        1: "none",
        2: "payload",
        3: "encode",
        4: "add",
        5: "encode",
    }
    stored_rows = collect_sorted_rows(
        workspace.vectors.latest().read("points"), "work_id", "kudos", "vector"
    )
    assert len(stored_rows) == 6 and [
        row[:2] for row in stored_rows if row[2] == [9, 9]
    ] == [(1, 0), (2, 5), (6, 0)]


def test_reencodes_work_when_load_deduplicates_its_tag_links(spark, tmp_path):
    workspace = Workspace.under(spark, str(tmp_path))
    initial_tables = make_tables(
        spark,
        [{"work_id": 1, "tags": ["Angst", "Angst"]}, {"work_id": 2, "tags": ["Angst"]}],
    )
    loading.import_tables(initial_tables, workspace.tables)
    vectors.embed_corpus(initial_tables, RULES, HashingEncoder(), workspace.vectors)
    load = loading.load_records(
        make_df(spark, schemas.RECORD_SCHEMA, [{"work_id": 3}]), workspace.tables, NOW
    )
    actions_df = vectors.embed_changed(
        initial_tables, load, RULES, HashingEncoder(), workspace.vectors
    )
    assert collect_sorted_rows(actions_df) == [
        (1, "encode", "Angst"),
        (2, "none", "Angst"),
        (3, "add", ""),
    ]


def test_upsert_skips_invalid_duplicate_and_stale_updates(spark, tmp_path):
    store = Workspace.under(spark, str(tmp_path)).vectors

    def upsert(*updates: tuple) -> vectors.UpsertResult:
        rows = [
            {
                "update_id": update_id,
                "work_id": work_id,
                "vector": vector,
                "written_at": NOW + timedelta(day_offset),
            }
            for update_id, work_id, vector, day_offset in updates
        ]
        return vectors.apply_updates(
            make_df(spark, schemas.VECTOR_UPDATE_SCHEMA, rows * 2), store, 2
        )

    invalid_vectors = [
        None,
        [],
        [1, 2, 3],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, float("inf")],
    ]
    updates = [(1, 1, [1, 1], 0), (2, 1, [0, 0], 0), (3, None, [1, 1], 0)]
    updates += [
        (update_id, 1, vector, 1)
        for update_id, vector in enumerate(invalid_vectors, 10)
    ]
    assert [
        upsert(*updates).upserted,
        upsert(*updates, (99, 1, [5, 5], -1)).upserted,
    ] == [1, 0]
    points_df = store.latest().read("points")
    assert collect_sorted_rows(
        points_df, "work_id", "vector", "update_id", "complete"
    ) == [(1, [0, 0], 2, False)]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            store.latest().read("rejected_updates"), "update_id", "reason"
        )
    ]
    assert reasons == [
        "no_work_id",
        "no_vector",
        *["wrong_dimension"] * 2,
        *["not_finite"] * 4,
    ]


def test_encode_limits_batch_size_within_task(spark):
    class BatchSizeEncoder:
        name, dimensions, batch_size = "counting", 2, HashingEncoder.batch_size

        def load(self):
            return lambda texts: np.array([[len(texts), 1.0]] * len(texts))

    texts_df = spark.range(3_000).selectExpr("id AS work_id", "string(id) AS text")
    batch_sizes_df = points.encode(texts_df, BatchSizeEncoder(), count=1).selectExpr(
        "round(vector[0] / vector[1]) AS together"
    )
    assert collect_sorted_rows(batch_sizes_df.groupBy("together").count()) == [
        (952, 952),
        (1_024, 2_048),
    ]
