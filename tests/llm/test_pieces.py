import functools
import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from talekin.llm import pieces, queries
from talekin.llm.pieces import Vocabulary
from talekin.llm.trie import ABSENT, ROOT, DoubleArrayTrie
from talekin.llm.words import from_bytes
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

BYTES = {byte: byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def encode(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


@given(
    st.sets(st.binary(min_size=1, max_size=4), max_size=40),
    st.lists(st.binary(min_size=1, max_size=4)),
)
@settings(deadline=None, database=None)
def test_trie_finds_only_inserted_keys(keys, probe_keys):
    entries = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie.build(entries)
    for key in [*keys, *probe_keys, *(key[:1] for key in keys)]:
        states = np.array([ROOT])
        for byte in key:
            _, states = trie.step(states, np.full(len(states), byte))
        assert [*trie.value[states], ABSENT][0] == entries.get(key, ABSENT)


@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=4), st.integers(-9, -1), max_size=12
    ),
    st.text("aé z"),
)
@settings(deadline=None, database=None)
def test_encode_finds_highest_scoring_segmentation(scores, text):
    small_vocab = Vocabulary.of(dict(enumerate(scores.items(), 256)), BYTES)
    fallback_score = min(scores.values(), default=0) - pieces.FALLBACK_PENALTY

    @functools.cache
    def best_score(suffix):
        prefixes = [
            (suffix[:1], fallback_score),
            *(entry for entry in scores.items() if suffix.startswith(entry[0])),
        ]
        return (
            max(score + best_score(suffix[len(piece) :]) for piece, score in prefixes)
            if suffix
            else 0
        )

    [ids] = encode(small_vocab, [text])
    assert small_vocab.scores[ids].sum() == best_score(
        f" {text}".replace(" ", "▁") if text else ""
    )
    assert small_vocab.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        text
    ]


def test_segmentation_is_independent_of_step_byte_limit(vocabulary, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 700,
        "$$$ ererer",
        "".join(random.Random(0).choices("acgt", k=3_000)),
    ]
    expected = encode(vocabulary, texts)
    for limit in (0, 10_000):
        monkeypatch.setattr(pieces, "MAX_BYTES_IN_STEP", limit)
        assert encode(vocabulary, texts) == expected


def serialize_unigram_model(vocabulary):
    """Serialize the vocabulary as a SentencePiece unigram model with byte fallback and no normalization."""

    def encode_field(tag, body):
        return bytes([tag, len(body)]) + body

    entries = []
    for number, surface in enumerate(from_bytes(vocabulary.surfaces).to_pylist()):
        if vocabulary.is_byte[number]:
            piece = f"<0x{surface[0]:02X}>"
            score = 0
            piece_type = 6
        elif surface:
            piece = surface.decode().replace(" ", "▁")
            score = vocabulary.scores[number]
            piece_type = 1
        else:
            piece = f"<special{number}>"
            score = 0
            piece_type = 3 if number else 2
        entries.append(
            encode_field(
                0x0A,
                encode_field(0x0A, piece.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
        )
    trainer = encode_field(0x12, b"\x18\x01\x98\x02\x01")
    normalizer = encode_field(0x1A, encode_field(0x0A, b"identity") + b"\x20\x00")
    return b"".join(entries) + trainer + normalizer


def test_token_ids_match_sentencepiece(vocabulary, export_folder, tmp_path):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(vocabulary))
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = pq.read_table(f"{export_folder}/documents.parquet")["text"].to_pylist()[:60]
    lines = [line[:80] for text in texts for line in text.split("\n")] + [
        "  two  spaces\t",
        "𓀀 runs 12 km\n",
    ]
    token_ids = encode(Vocabulary.load(str(tmp_path / "unigram.model")), lines)
    # Ignore token order: permutations such as "$" "$$" and "$$" "$" tie exactly, and SentencePiece's choice depends on rounding.
    assert list(map(sorted, token_ids)) == list(
        map(sorted, reference_tokenizer.encode(lines))
    )
    assert reference_tokenizer.decode(token_ids) == lines


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *EDGE_CASE_TEXTS,
        " a▁b  ",
        "<s><0x41>",
        " ".join(generate_words(1, 400_000)),
        (None, "no id"),
        (3, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids n_tokens decoded row round_trip"
    )
    result = (
        pieces.decode(pieces.encode(docs, vocabulary, verify=True), vocabulary)
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(rows) and all(
        row["round_trip"] and row["decoded"] == row["text"] for row in result
    )
    by_text = {
        row["text"]: (row["token_ids"], row["n_tokens"], row["n_fallback_bytes"])
        for row in result
    }
    assert (
        by_text[None] == (None, 0, 0)
        and by_text[""] == ([], 0, 0)
        and by_text[" a▁b  "][2] == 3
    )
    assert pieces.decode(
        pieces.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_skips_undecodable_ids_and_replaces_invalid_utf8(vocabulary):
    [word_ids] = encode(vocabulary, ["word"])
    invalid_byte_id = from_bytes(vocabulary.surfaces).to_pylist().index(b"\xff")
    ids = pa.array(
        [[1, *word_ids, None, -4, 10**6, invalid_byte_id, 2], [], None],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids).to_pylist() == ["word\ufffd", "", None]


def test_query_round_trips_every_document(spark, export_folder):
    result = queries.piece_encodings(spark, export_folder).toArrow()
    assert (
        result["round_trip"].to_pylist()
        == [True] * pq.read_metadata(f"{export_folder}/documents.parquet").num_rows
    )
