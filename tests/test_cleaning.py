"""Test cleaning and tokenisation of tags and summaries. The edge-case and malformed texts are synthetic."""

import random

import regex
from pyspark.sql import functions as F

from talekin.functions import tags, text
from talekin.functions.metadata import length_class
from talekin.settings import TagRules
from tests.building import RULES, make_df


def evaluate(spark, column_fn, values, dtype="string") -> dict:
    df = make_df(spark, {"value": dtype}, [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def check(spark, column_fn, expected: dict, dtype="string") -> None:
    assert evaluate(spark, column_fn, expected, dtype) == expected


def test_clean_tag_returns_outcome_and_cleaned_value(spark):
    check(
        spark,
        lambda tag: tags.clean_tag(tag, RULES),
        {
            "Slow Burn": ("kept", "Slow_Burn"),
            "POV Bo Cooper": ("kept", "POV_Bo"),
            "bo \t COOPER": ("bare_name", None),
            "Ann": ("bare_name", None),
            "Ann Cooper": ("kept", "Ann"),
            "Ann Reed/Bo Cooper": ("kept", "Ann__Bo"),
            "Cy Marsh": ("too_short", None),
            "Cooperative": ("kept", "Cooperative"),
            "Reed Reed Reed-Marsh Hall": ("kept", "-_Hall"),
            "Reedé _Reed 2Reed 𝐀Reed 🌙Reed": ("kept", "Reedé__Reed_2Reed_𝐀Reed_🌙"),
            "AU": ("too_short", None),
            "🌙🌙": ("too_short", None),
            "a b c d e f": ("kept", "a_b_c_d_e_f"),
            "a b c d e f Marsh": ("too_long", None),
            "\xa0Tea\N{IDEOGRAPHIC SPACE}Time\n": ("kept", "Tea_Time"),
            " \xa0": ("blank", None),
        },
    )


def test_preserves_names_when_cast_is_empty(spark):
    check(
        spark,
        lambda name: tags.cleaned_tags(name, TagRules()),
        {"Ann Reed": ["Ann_Reed"], "": []},
    )


def test_tokenises_tags(spark):
    check(
        spark,
        lambda name: tags.tag_terms(tags.cleaned_tags(name, RULES)),
        {
            "Post-War": ["post", "war"],
            "8th Year": ["th_year"],
            "Café Nights": ["caf", "_nights"],
            "Fog |  | Frost | AU": ["fog", "frost"],
            "灯台の夜": [],
        },
    )


def test_splits_comma_separated_names(spark):
    check(
        spark,
        tags.split_names,
        {
            "A, B,,\xa0A ": ["A", "B", "A"],
            "a  b": ["a  b"],
            " , ,": [],
            "": [],
            None: [],
        },
    )


def test_clean_summary_blanks_short_and_boilerplate_text(spark):
    valid_summaries = [
        "x" * 26,
        "a\nb",
        "I'm bad at summaries but please read on",
        "Well, I suck at summaries, so read on",
    ]
    rejected_summaries = [
        None,
        "x" * 25,
        "x" * 25 + "\n",
        "🌙" * 25,
        "a\rb",
        "I suck at summaries but please read on",
        "\n AM\xa0bad  at SUMMARIZING, but please read on",
        "They oversee notes in the old library",
        "Exactly what\nit says on the tin, and no more",
    ]
    expected = (
        {summary: summary for summary in valid_summaries}
        | dict.fromkeys(rejected_summaries, "")
        | {"x" * 24 + " \xa0": "x" * 24}
    )
    check(spark, text.clean_summary, expected)


def test_white_space_matches_unicode_property():
    all_characters = "".join(map(chr, range(0x110000)))
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", all_characters)
    )


def test_summary_terms_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    parts = ["ab", "ΟΣ", "e\N{COMBINING ACUTE ACCENT}", *"CÉ_7½灯𝐀🌙  \n-'"]
    summaries = {
        "".join(rng.choices(parts, k=length)) for length in [*range(30, 130), 30_000]
    }

    def extract_terms(summary: str) -> list[str]:
        words = regex.findall(r"[\p{L}\p{N}_]{2,}", summary.lower())
        return words + [" ".join(bigram) for bigram in zip(words, words[1:])]

    expected = {summary: extract_terms(summary) for summary in summaries}
    check(spark, text.summary_terms, expected | {None: [], "x" * 30: ["x" * 30]})


def test_length_class_upper_bounds_are_inclusive(spark):
    expected = {
        None: 0,
        -1: 0,
        5_000: 0,
        5_001: 1 / 3,
        30_000: 1 / 3,
        30_001: 2 / 3,
        100_000: 2 / 3,
        100_001: 1,
    }
    check(spark, length_class, expected, "int")
