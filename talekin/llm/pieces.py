"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018; Kudo and Richardson, 2018).

A Viterbi search over a double-array trie segments each text into the pieces with the highest total log score.
Out-of-vocabulary characters fall back to their UTF-8 bytes. Texts are not normalised, and a literal space marker
in a text is encoded as bytes rather than treated as a space, so the round trip is lossless.
"""

import os
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from talekin.llm.frames import Fields, limit_arrow_batches, with_text_fields
from talekin.llm.trie import ABSENT, ROOT, DoubleArrayTrie
from talekin.llm.words import Lists, sizes_to_bounds, from_bytes, to_bytes

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Penalty for a byte-fallback character, relative to the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

# Limit the vocabulary size, since the vocabulary is serialised with every task.
MAX_PIECES = 1_000_000

# Longer segments, such as gene sequences, are too rare to benefit from vectorisation and are searched individually.
MAX_BYTES_IN_STEP = 500


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's decoded bytes, log score and byte-fallback flag, indexed by piece id.

    `joined` is a lookup table of the byte pairs that occur adjacently within some piece.
    """

    surfaces: Lists
    scores: np.ndarray
    is_byte: np.ndarray
    trie: DoubleArrayTrie
    joined: np.ndarray

    @classmethod
    def of(
        cls, pieces: Mapping[int, tuple[str, float]], byte_ids: Mapping[int, int]
    ) -> "Vocabulary":
        """Build from `{id: (piece, log score)}` and `{byte: id}`. Other ids, such as control ids, decode to nothing."""
        if sorted(byte_ids) != list(range(256)):
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        vocab_size = max([*pieces, *byte_ids.values()]) + 1
        if vocab_size > MAX_PIECES:
            raise ValueError(f"a vocabulary holds at most {MAX_PIECES} pieces")
        surfaces = [b""] * vocab_size
        scores = np.zeros(vocab_size)
        is_byte = np.zeros(vocab_size, bool)
        fallback_score = (
            min((score for _, score in pieces.values()), default=0.0) - FALLBACK_PENALTY
        )
        for byte, piece_id in byte_ids.items():
            is_continuation_byte = byte & 0xC0 == 0x80
            surfaces[piece_id], is_byte[piece_id] = bytes([byte]), True
            scores[piece_id] = 0.0 if is_continuation_byte else fallback_score
        joined = np.zeros((256, 256), bool)
        for piece_id, (piece, score) in pieces.items():
            surfaces[piece_id], scores[piece_id] = (
                piece.replace(SPACE_MARKER, " ").encode(),
                score,
            )
            for pair in pairwise(surfaces[piece_id]):
                joined[pair] = True
        trie = DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in [*byte_ids.values(), *pieces]}
        )
        # Sums of single-precision scores are exact in double precision, so equal paths tie exactly.
        return cls(
            to_bytes(pa.array(surfaces)),
            scores.astype(np.float32).astype(float),
            is_byte,
            trie,
            joined.ravel(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model with byte fallback, by default `DEFAULT_MODEL` in `TOKENIZER_DIR`.

        Unigram scores are used unchanged. A BPE model stores merge ranks instead, which are converted to log
        probabilities using Zipf's law, so its ids are preserved but its segmentation is not.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR")
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        byte_ids = {
            int(model.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in ids
            if model.is_byte(piece_id)
        }
        return cls.of(
            dict(zip(normal_ids, zip(model.id_to_piece(normal_ids), scores))), byte_ids
        )

    def encode(self, texts: pa.Array) -> Lists:
        """Encode each text as token ids, prepending a space unless the text is empty or null.

        No piece spans a byte pair that is not in `joined`. Texts are split at those boundaries, which does
        not affect the result, and each distinct segment is searched once.
        """
        texts = texts.cast(pa.string())
        data, bounds = to_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = from_bytes(Lists(data, segment_bounds)).dictionary_encode()
        ids = self._best_paths(to_bytes(segments.dictionary)).take(
            segments.indices.to_numpy()
        )
        return Lists(ids.values, ids.bounds[np.searchsorted(segment_bounds, bounds)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        id_lists = Lists(
            ids.flatten().fill_null(-1).to_numpy(),
            sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy()),
        )
        valid_ids = id_lists.where(
            (id_lists.values >= 0) & (id_lists.values < len(self.scores))
        )
        piece_bytes = to_bytes(from_bytes(self.surfaces).take(valid_ids.values))
        text_bytes = from_bytes(
            Lists(piece_bytes.values, piece_bytes.bounds[valid_ids.bounds])
        ).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in text_bytes
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _best_paths(self, segments: Lists) -> Lists:
        """Return the highest-scoring piece sequence for each segment, breaking ties by the longer last piece."""
        data, bounds = segments
        is_short = segments.sizes <= MAX_BYTES_IN_STEP
        piece_lengths = self.surfaces.sizes
        last_piece = np.zeros(len(data), np.int32)
        last_piece[np.repeat(is_short, segments.sizes)] = self._search_in_step(
            segments.take(is_short)
        )
        for start, stop in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
            last_piece[start:stop] = self._search_alone(data[start:stop].tobytes())

        on_path = np.zeros(len(data), bool)
        positions, starts = bounds[1:] - 1, bounds[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - piece_lengths[last_piece[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return Lists(last_piece, bounds).where(on_path)

    def _search_alone(self, segment: bytes) -> array:
        """Run the Viterbi forward pass on one segment, returning the last piece of the best path to each byte."""
        base, check, value, scores = map(memoryview, (*self.trie, self.scores))
        best_scores = array("d", [-np.inf]) * len(segment)
        last_piece = array("i", [0]) * len(segment)
        for start in range(len(segment)):
            state = ROOT
            prefix_score = best_scores[start - 1] if start else 0.0
            for position in range(start, len(segment)):
                next_state = base[state] + segment[position]
                if check[next_state] != state:
                    break
                state, piece_id = next_state, value[next_state]
                if (
                    piece_id != ABSENT
                    and prefix_score + scores[piece_id] > best_scores[position]
                ):
                    best_scores[position], last_piece[position] = (
                        prefix_score + scores[piece_id],
                        piece_id,
                    )
        return last_piece

    def _search_in_step(self, segments: Lists) -> np.ndarray:
        """Run a vectorised Viterbi forward pass over many segments, advancing all of them one byte at a time."""
        data, bounds = segments
        best_scores = np.full(len(data), -np.inf)
        last_piece = np.zeros(len(data), np.int32)
        piece_lengths = self.surfaces.sizes
        best_lengths = np.zeros(len(data), np.int64)
        has_next = np.ones(len(data), bool)
        has_next[bounds[1:] - 1] = False

        # Each cursor tracks a partial match: its next byte position, its trie state and the preceding path's score.
        cursors = np.zeros(0, int)
        states = np.zeros(0, int)
        prefix_scores = np.zeros(0)
        frontier = bounds[:-1]
        frontier_scores = np.zeros(len(bounds) - 1)
        while len(frontier):
            cursors = np.concatenate([cursors, frontier])
            prefix_scores = np.concatenate([prefix_scores, frontier_scores])
            active, states = self.trie.step(
                np.concatenate([states, np.full(len(frontier), ROOT)]), data[cursors]
            )
            cursors = cursors[active]
            prefix_scores = prefix_scores[active]

            matches = np.flatnonzero(self.trie.value[states] != ABSENT)
            positions = cursors[matches]
            piece_ids = self.trie.value[states[matches]]
            path_scores = prefix_scores[matches] + self.scores[piece_ids]
            np.maximum.at(best_scores, positions, path_scores)
            candidate_lengths = piece_lengths[piece_ids] * (
                path_scores == best_scores[positions]
            )
            np.maximum.at(best_lengths, positions, candidate_lengths)
            is_best = candidate_lengths == best_lengths[positions]
            last_piece[positions[is_best]] = piece_ids[is_best]

            can_advance = has_next[cursors]
            frontier = frontier[has_next[frontier]]
            cursors = cursors[can_advance] + 1
            states = states[can_advance]
            prefix_scores = prefix_scores[can_advance]
            frontier_scores = best_scores[frontier]
            frontier = frontier + 1
        return last_piece


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Encode each row's full `text`, adding `token_ids`, `n_tokens` and the byte-fallback count `n_fallback_bytes`.

    With `verify`, the same task also decodes the ids, and `round_trip` indicates whether the result equals the text.
    An empty text has no ids; a null text has null ids and counts of 0. Columns with these names are overwritten.
    Rows are encoded independently, without a shuffle, so duplicate rows agree and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> Fields:
        ids = vocabulary.encode(texts)
        fields = {
            "token_ids": pa.ListArray.from_arrays(
                ids.bounds.astype(np.int32), ids.values, mask=texts.is_null()
            ),
            "n_tokens": ids.sizes,
            "n_fallback_bytes": Lists(vocabulary.is_byte[ids.values], ids.bounds).sums(
                np.int64
            ),
        }
        if verify:
            fields["round_trip"] = pc.equal(
                vocabulary.decode(fields["token_ids"]), texts
            ).fill_null(True)
        return fields

    schema = "token_ids array<int>, n_tokens bigint, n_fallback_bytes bigint"
    return with_text_fields(
        docs, f"{schema}, round_trip boolean" if verify else schema, encode_batch
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, which is null where `token_ids` is null."""
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def to_text(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return docs.withColumn("decoded", to_text("token_ids"))
