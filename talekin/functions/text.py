"""Summary cleaning and tokenisation. Whitespace, letters and lengths follow Unicode definitions throughout."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# A summary is a placeholder if it starts with an apology, contains a redirect phrase, or is a single short line.
APOLOGY_PHRASES = (
    "suck at summar",
    "i suck at summar",
    "am bad at summar",
    "i am bad at summar",
)
REDIRECT_PHRASES = ("see inside", "see tags", "see notes", "what it says")
SHORT_SUMMARY_MAX_LENGTH = 25


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it several times."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the phrases, regardless of case and spacing.

    The lookahead on the first character makes scanning much faster.
    """
    initials = "".join(sorted({phrase[0] for phrase in phrases}))
    alternatives = "|".join(phrases).replace(" ", f"{WHITESPACE_PATTERN}++")
    return f"(?iu:(?=[{initials}])(?:{alternatives}))"


def _is_placeholder(summary: Column) -> Column:
    return (
        summary.isNull()
        | summary.rlike(rf"\A[^\n]{{0,{SHORT_SUMMARY_MAX_LENGTH}}}\n?\z")
        | summary.rlike(
            rf"\A{WHITESPACE_PATTERN}*+{_build_phrase_pattern(APOLOGY_PHRASES)}"
        )
        | summary.rlike(_build_phrase_pattern(REDIRECT_PHRASES))
    )


def clean_summary(summary: Column) -> Column:
    """Return the stripped summary, or '' if it is null or a placeholder."""
    return F.when(_is_placeholder(summary), "").otherwise(strip(summary))


def summary_terms(summary: Column) -> Column:
    """Tokenise the cleaned summary into lowercase unigrams of two or more characters, followed by their bigrams."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(
                next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
            ),
        )

    text = F.when(_is_placeholder(summary), "").otherwise(F.lower(summary))
    return bind_once(
        F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]{{2,}}"), 0),
        append_bigrams,
    )


def embedding_text(cleaned_tags: Column, summary: Column) -> Column:
    """Build the encoder input for a work: its cleaned tags followed by its cleaned summary."""
    return F.trim(F.concat_ws(" ", cleaned_tags, clean_summary(summary)))
