"""Column expressions for splitting, cleaning and tokenizing tags."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from talekin.functions.text import (
    WORD_CHARACTERS,
    bind_once,
    normalize_whitespace,
    strip,
)
from talekin.settings import TagRules

# Delimits a work's tags in the corpus, so a name containing it is treated as multiple tags.
TAG_SEPARATOR = " | "
# Matches one model term in a cleaned, lowercased tag.
TAG_TERM_PATTERN = "[a-z_][a-z0-9_]+"


def split_names(tags: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-blank names, keeping duplicates."""
    return F.array_remove(
        F.transform(F.split(F.coalesce(tags, F.lit("")), ","), strip), ""
    )


def join_tag_names(names: Column | str) -> Column:
    """Sort names by code point and join them with TAG_SEPARATOR. Return '' if there are none."""
    return F.concat_ws(TAG_SEPARATOR, F.sort_array(names))


def tag_pieces(name: Column | str) -> Column:
    return F.split(name, re.escape(TAG_SEPARATOR))


def _is_bare_name(tag: Column, rules: TagRules) -> Column:
    main_characters = [member for member in rules.cast if member.drop_alone]
    names = [
        name
        for member in main_characters
        for name in (member.first_name, f"{member.first_name} {member.surname}")
    ]
    return (
        tag.rlike(rf"\A(?iu:{'|'.join(map(re.escape, names))})\z")
        if names
        else F.lit(False)
    )


def _remove_surnames(tag: Column, rules: TagRules) -> Column:
    surnames = "|".join(sorted({re.escape(member.surname) for member in rules.cast}))
    if not surnames:
        return tag
    # Capture and restore the preceding character: above U+FFFF, Java's lookbehind sees only half of a surrogate pair.
    surname_pattern = (
        rf"(\A|[^{WORD_CHARACTERS}])(?iu:{surnames})(?![{WORD_CHARACTERS}])"
    )
    return normalize_whitespace(F.regexp_replace(tag, surname_pattern, "$1"))


def clean_tag(raw_tag: Column, rules: TagRules) -> Column:
    """Clean one tag and return a struct of its `outcome` and `cleaned` text (null unless the outcome is 'kept').

    Sentence-length tags and tags that are only a main character's name are dropped. Surnames are removed so
    that 'POV Ann Lee' and 'POV Ann' map to the same feature, and the remaining words are joined with underscores.
    """

    def apply_rules(tag: Column, stripped: Column) -> Column:
        def drop_with_reason(reason: str) -> Column:
            return F.expr(
                f"named_struct('outcome', '{reason}', 'cleaned', CAST(NULL AS string))"
            )

        valid_result = F.struct(
            F.lit("kept").alias("outcome"),
            F.translate(stripped, " /", "__").alias("cleaned"),
        )
        return (
            F.when(tag == "", drop_with_reason("blank"))
            .when(
                F.size(F.split(tag, " ")) > rules.max_words,
                drop_with_reason("too_long"),
            )
            .when(_is_bare_name(tag, rules), drop_with_reason("bare_name"))
            .when(
                F.length(stripped) < rules.min_characters, drop_with_reason("too_short")
            )
            .otherwise(valid_result)
        )

    return bind_once(
        normalize_whitespace(raw_tag),
        lambda tag: bind_once(
            _remove_surnames(tag, rules), lambda stripped: apply_rules(tag, stripped)
        ),
    )


def cleaned_tags(name: Column | str, rules: TagRules) -> Column:
    """Split a name into tags and return the cleaned text of those that pass the rules, preserving order."""
    return F.array_compact(
        F.transform(
            tag_pieces(name), lambda raw_tag: clean_tag(raw_tag, rules)["cleaned"]
        )
    )


def tag_terms(cleaned: Column) -> Column:
    """Tokenize cleaned tags into model terms. Hyphens, apostrophes and accented characters act as delimiters."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", cleaned)), F.lit(TAG_TERM_PATTERN), 0
    )
