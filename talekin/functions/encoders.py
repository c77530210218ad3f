"""Text encoders. Only an encoder's configuration is sent to executors, which load the encoder once per task."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talekin.settings import VECTOR_DIMENSIONS

EncodeFn = Callable[[Sequence[str]], np.ndarray]

BATCH_SIZE = 64


class Encoder(Protocol):
    """Text encoder interface, with an optional `batch_size`. Vectors are comparable only if their encoders share a `name`."""

    name: str
    dimensions: int

    def load(self) -> EncodeFn:
        """Return a function that encodes each text in a batch as a non-zero vector, not necessarily normalized."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009).

    Requires no model weights, so it is the fallback when no sentence model is available. It captures
    word overlap only, not semantic similarity.
    """

    dimensions: int = VECTOR_DIMENSIONS
    name: str = "word-hashing"
    batch_size: int = 4_096

    def load(self) -> EncodeFn:
        return self._encode

    def _encode(self, texts: Sequence[str]) -> np.ndarray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(pa.array(texts, pa.string())), r"[^\pL\pN_ ]+", " "
        )
        word_lists = pc.ascii_split_whitespace(normalized)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, words.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        signs = (1 - 2 * (hashes >> 31)) * (
            pc.binary_length(words.dictionary).to_numpy() > 0
        )
        word_ids = words.indices.to_numpy()
        flat_indices = (
            word_lists.value_parent_indices().to_numpy() * self.dimensions
            + (hashes % self.dimensions)[word_ids]
        )
        counts = np.bincount(
            flat_indices, signs[word_ids], len(texts) * self.dimensions
        ).reshape(len(texts), -1)
        for zero_row in np.flatnonzero(~counts.any(axis=1)):
            counts[zero_row, zlib.crc32(texts[zero_row].encode()) % self.dimensions] = 1
        # Square-root scaling keeps frequent words from dominating the vector of a long text.
        return np.sign(counts) * np.sqrt(np.abs(counts))


@dataclass(frozen=True)
class SentenceModel:
    """A pretrained transformer such as all-MiniLM-L6-v2, exported to ONNX, with mean pooling.

    `folder` contains `model.onnx` and `tokenizer.json` and must be readable on every executor. Texts
    longer than `window` tokens are encoded one window at a time and pooled over all of their tokens.
    """

    folder: str
    dimensions: int = VECTOR_DIMENSIONS
    window: int = 256
    name: str = "sentence-model"

    def load(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(str(Path(self.folder, "tokenizer.json")))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = self.window - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            str(Path(self.folder, "model.onnx")), options
        )
        input_names = [model_input.name for model_input in model.get_inputs()]

        def tokenize_into_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_content_tokens)
            first_window = tokenizer.post_process(tokens)
            return [window.ids for window in (first_window, *first_window.overflowing)]

        def sum_token_embeddings(batch: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in batch])
            mask = (np.arange(lengths.max()) < lengths[:, None]).astype(np.int64)
            input_ids = np.zeros_like(mask)
            input_ids[mask == 1] = np.concatenate(batch)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            hidden_states = model.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return (hidden_states * mask[:, :, None]).sum(axis=1)

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows_per_text = [tokenize_into_windows(text) for text in texts]
            windows = [
                window for text_windows in windows_per_text for window in text_windows
            ]
            sums = np.vstack(
                [
                    sum_token_embeddings(windows[i : i + BATCH_SIZE])
                    for i in range(0, len(windows), BATCH_SIZE)
                ]
            )
            return np.add.reduceat(
                sums, np.cumsum([0, *map(len, windows_per_text[:-1])])
            )

        return encode


def create_encoder(model_folder: str | None) -> Encoder:
    """Create a sentence encoder named after `model_folder`, or a hashing encoder if no folder is given."""
    if not model_folder:
        return HashingEncoder()
    return SentenceModel(
        model_folder, name=f"{SentenceModel.name}:{Path(model_folder).name}"
    )
