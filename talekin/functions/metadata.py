"""Metadata features derived from a work's word count, completion status and rating."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the word count buckets. The last bucket is unbounded.
WORD_COUNT_BOUNDS = (5_000, 30_000, 100_000)

# Maps each one-hot feature name to the archive's content rating.
RATINGS = {
    "rating_gen": "General Audiences",
    "rating_teen": "Teen And Up Audiences",
    "rating_mature": "Mature",
    "rating_explicit": "Explicit",
}

METADATA_TERMS = ("words_bucket", "is_complete", *RATINGS)


def length_class(words: Column) -> Column:
    """Bucketize a word count and scale the bucket index to [0, 1]. Null counts fall in the first bucket."""
    bucket_index = sum(_to_indicator(words > bound) for bound in WORD_COUNT_BOUNDS)
    return bucket_index / len(WORD_COUNT_BOUNDS)


def metadata_features() -> dict[str, Column]:
    """Return a non-null expression for each metadata feature, derived from the `words`, `complete` and `rating` columns."""
    rating_flags = [
        _to_indicator(F.col("rating") == rating) for rating in RATINGS.values()
    ]
    return dict(
        zip(
            METADATA_TERMS,
            [
                length_class(F.col("words")),
                _to_indicator(F.col("complete")),
                *rating_flags,
            ],
        )
    )


def _to_indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)
