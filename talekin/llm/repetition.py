"""Quality filters for within-document repetition, measured with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.llm.frames import Fields, with_text_fields
from talekin.llm.suffix_array import repeat_lengths
from talekin.llm.words import Lists, WordSpans, pad_with_spaces, find_words, from_bytes

SYMBOL_PATTERN = "[#*$%&|<>]"

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint,
    repeats array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition thresholds. A repeat is a recurring sequence of at least `min_repeat` words; overlaps count."""

    min_repeat: int = 8
    max_covered: float = 0.3
    max_repeat: int = 100


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics for the full `text` and a `kept` flag, replacing any columns with the same names.

    - `n_words`, `word_chars`: word and code point counts. Words are split on ASCII whitespace and compared exactly.
    - `n_symbols`, `n_dup_lines`: counts of markup characters and of non-blank lines that duplicate an earlier line.
    - `repeats`: merged spans of all occurrences of maximal repeats, as `start` and exclusive `end` in code points.
    - `n_repeat_words`, `repeat_chars`: the number of words in those spans, and their total length in code points.
    - `covered_fraction`: `repeat_chars` divided by `word_chars`. At most `max_covered` for kept rows.
    - `longest_repeat`: length in words, or 0 if there are no repeats. At most `max_repeat` for kept rows.

    Null or blank text gets all-zero metrics and passes both limits. Rows are evaluated independently, without a
    shuffle, so duplicate rows get identical results and other columns have no effect. Empty input gives empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    coverage = F.coalesce(F.try_divide("repeat_chars", "word_chars"), F.lit(0.0))
    return with_text_fields(
        docs, _METRICS_SCHEMA, partial(_compute_metrics, min_repeat=limits.min_repeat)
    ).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "bigint"
            ),
            "covered_fraction": coverage,
            "kept": (coverage <= limits.max_covered)
            & (F.col("longest_repeat") <= limits.max_repeat),
        }
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Fields:
    padded = pad_with_spaces(texts)
    words = find_words(padded)
    word_ids = Lists(_assign_word_ids(words), words.bounds)
    lengths = repeat_lengths(word_ids)
    doc_indices = word_ids.owners

    # A repeat is not maximal if it is just a suffix of the repeat starting at the previous word.
    repeat_starts = np.flatnonzero(
        (lengths >= min_repeat) & (np.roll(lengths, 1) <= lengths)
    )
    repeat_ends = np.zeros(len(lengths), np.int64)
    repeat_ends[repeat_starts] = repeat_starts + lengths[repeat_starts]
    is_covered = np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[repeat_starts], lengths[repeat_starts])

    char_offsets = np.concatenate(
        [[0], np.cumsum(words.data & 0xC0 != 0x80, dtype=np.int32)], dtype=np.int32
    )
    doc_offsets = char_offsets[padded.bounds[:-1] + 1][doc_indices]
    word_starts = char_offsets[words.starts] - doc_offsets
    word_ends = char_offsets[words.ends] - doc_offsets
    extends_span = np.zeros(len(is_covered) + 1, bool)
    extends_span[1:-1] = is_covered[1:] & is_covered[:-1]
    extends_span[words.bounds] = False
    span_starts = Lists(word_starts, words.bounds).where(
        is_covered & ~extends_span[:-1]
    )
    spans = pa.StructArray.from_arrays(
        [span_starts.values, word_ends[is_covered & ~extends_span[1:]]],
        ["start", "end"],
    )
    return {
        "n_words": word_ids.sizes,
        "word_chars": Lists(word_ends - word_starts, words.bounds).sums(),
        "n_repeat_words": Lists(is_covered, words.bounds).sums(np.int64),
        "repeat_chars": Lists(
            (word_ends - word_starts) * is_covered, words.bounds
        ).sums(),
        "longest_repeat": longest_repeat,
        "repeats": Lists(spans, span_starts.bounds).to_arrow(),
    }


def _assign_word_ids(words: WordSpans) -> np.ndarray:
    """Dictionary-encode the words, giving each distinct word a unique integer ID."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    words_and_gaps = from_bytes(Lists(words.data, offsets))
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )
