"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Known formats are matched by regex. Any other long hex, base64 or single-case alphanumeric string is a candidate.
A candidate is flagged as a secret if it is not on the allow list and the entropy of any sliding window is close to
that of random text over the same alphabet.
"""

import operator
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretFormat(NamedTuple):
    """A known secret format. The full match is reported if capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """A candidate alphabet and its detection threshold, as a fraction of a window's maximum possible entropy."""

    name: str
    alphabet: str
    min_share: float


# Values assigned to credential-like names, cloud access key IDs, and long lowercase hex strings.
KNOWN_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{12,}"),
    SecretFormat("hex", "[0-9a-f]{32,}"),
)

# About 98% of minimum-length random strings meet these thresholds; recall is higher for longer strings.
# The single-case thresholds are calibrated on base32, the lowest-entropy key format within those alphabets.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 0.68),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 0.84),
    CharacterClass("lower", string.ascii_lowercase + string.digits, 0.76),
    CharacterClass("upper", string.ascii_uppercase + string.digits, 0.76),
)

# High-entropy false positives: numbers, words and paths, UUIDs, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++$|^[a-z+/_-]+$|^[A-Z+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)


@dataclass(frozen=True)
class ScanSettings:
    """Secret scanner settings.

    A candidate shorter than `window` is scored as a single window. The `allow_list` regexes never suppress
    known-format matches.
    """

    formats: tuple[SecretFormat, ...] = KNOWN_FORMATS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    min_length: int = 20
    window: int = 32


def find_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Add or replace a `secrets` column containing the spans from `find_secret_spans`.

    Each text is scanned independently and in full, so duplicate rows get identical results and other columns have
    no effect. Null or empty text gets an empty array. Empty input gives empty output.
    """
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), settings))


def redact_secrets(
    docs: DataFrame,
    settings: ScanSettings = ScanSettings(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`. Overlapping secrets are merged, and nulls are preserved."""
    text = F.col("text").cast("string")

    def redact(spans: Column) -> Column:
        def rebuild_text(max_ends: Column) -> Column:
            def redact_segment(span: Column, index: Column) -> Column:
                prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                return F.when(
                    span.start >= prev_end,
                    F.concat(
                        text.substr(prev_end + 1, span.start - prev_end),
                        F.lit(placeholder),
                    ),
                )

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.concat(
                F.array_join(F.transform(spans, redact_segment), ""), suffix
            )

        return F.when(
            F.size(spans) > 0,
            _bind_once(_prefix_scan(spans["end"], F.greatest), rebuild_text),
        ).otherwise(text)

    return docs.withColumn(
        "text", _bind_once(find_secret_spans(text, settings), redact)
    )


def find_secret_spans(text: Column, settings: ScanSettings = ScanSettings()) -> Column:
    """Return secret spans as structs of `kind`, `start` and `end`, sorted by start and then by kind.

    Offsets are zero-based code points, and `end` is exclusive. Known formats sort first, in their configured order,
    followed by `entropy` spans, which also set `character_class`. Spans of different kinds may overlap.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    findings = [
        (fmt.kind, None, _find_format_matches(text, fmt)) for fmt in settings.formats
    ]
    findings += [
        (
            "entropy",
            char_class.name,
            _find_high_entropy_matches(text, char_class, settings),
        )
        for char_class in settings.classes
    ]

    def label_matches(
        priority: int, kind: str, class_name: str | None, matches: Column
    ) -> Column:
        label_cols = F.lit(kind).alias("kind"), F.lit(class_name).cast("string").alias(
            "character_class"
        )

        def to_sortable_span(match: Column) -> Column:
            span = F.struct(
                label_cols[0],
                match.start.alias("start"),
                match.end.alias("end"),
                label_cols[1],
            )
            return F.struct(
                match.start.alias("start"),
                F.lit(priority).alias("order"),
                span.alias("span"),
            )

        return F.transform(matches, to_sortable_span)

    return F.sort_array(
        F.concat(
            *(
                label_matches(priority, *finding)
                for priority, finding in enumerate(findings)
            )
        )
    )["span"]


def max_window_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy (bits per character) of a non-empty string over `alphabet`.

    A window's entropy is log(width) - mass / width, where `mass` is the sum of n log n over its character counts.
    Each step updates only the counts of the entering and leaving characters, and their two terms in that sum.
    """

    def mass_delta(count: Column) -> Column:
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("lowest")
        )

    def compute_max_entropy(codes: Column) -> Column:
        width = F.least(F.size(codes), F.lit(window_size))

        def slide_window(acc: Column, step: Column) -> Column:
            added = mass_delta(F.get(acc.counts, step.entering))
            removed = F.coalesce(
                mass_delta(F.get(acc.counts, step.leaving) - 1), F.lit(0.0)
            )
            counts = F.transform(
                acc.counts,
                lambda n, code: n
                + (code == step.entering).cast("int")
                - (code == step.leaving).cast("int"),
            )
            running_min = F.when(step.leaving >= 0, F.least(acc.lowest, acc.mass))
            next_state = build_state(counts, acc.mass + added - removed, running_min)
            return F.when(step.entering == step.leaving, acc).otherwise(next_state)

        def build_step(code: Column, index: Column) -> Column:
            leaving = F.coalesce(F.get(codes, index - window_size), F.lit(-1))
            return F.struct(code.alias("entering"), leaving.alias("leaving"))

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        min_mass = F.aggregate(
            F.transform(codes, build_step),
            initial_state,
            slide_window,
            lambda acc: F.least(acc.lowest, acc.mass),
        )
        return F.log2(width) - min_mass / width

    return _bind_once(
        F.transform(
            F.split(value, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
        ),
        compute_max_entropy,
    )


def _find_format_matches(text: Column, fmt: SecretFormat) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, fmt.pattern, fmt.group))
            >= fmt.min_length
        )

    return F.filter(_find_regex_matches(text, fmt.pattern), meets_min_length)


def _find_high_entropy_matches(
    text: Column, char_class: CharacterClass, settings: ScanSettings
) -> Column:
    def is_likely_secret(match: Column) -> Column:
        is_allowed = F.lit(False)
        for pattern in settings.allow_list:
            is_allowed |= match.value.rlike(pattern)
        max_possible_entropy = F.log2(
            F.least(
                F.length(match.value),
                F.lit(min(settings.window, len(char_class.alphabet))),
            )
        )
        peak_entropy = max_window_entropy(
            match.value, char_class.alphabet, settings.window
        )
        return ~is_allowed & (
            peak_entropy >= char_class.min_share * max_possible_entropy
        )

    return F.filter(
        _find_regex_matches(
            text, f"[{re.escape(char_class.alphabet)}]{{{settings.min_length},}}"
        ),
        is_likely_secret,
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `value`, `start` and `end`.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and preceding gaps.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )

        def build_match(value: Column, end: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            )

        return F.zip_with(values, ends, build_match)

    return _bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return _bind_once(numbers, scan)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.get(F.transform(F.array(value), func), 0)
