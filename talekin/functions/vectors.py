"""Column expressions for dense vectors, sparse feature blocks and similarity scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import RANKING_DECIMALS, DISPLAY_DECIMALS

_PAYLOAD_DEFAULTS = {"string": "''", "int": "0", "boolean": "false"}


def rounded_score_desc(score_col: str, decimals: int = RANKING_DECIMALS) -> Column:
    return F.expr(f"rint(`{score_col}` * 1e{decimals})").desc()


def round_for_display(score: Column | str) -> Column:
    return F.bround(F.round(score, RANKING_DECIMALS), DISPLAY_DECIMALS)


def payload() -> dict[str, Column]:
    """Return the display columns for a point's payload, replacing nulls with '', 0 or false."""
    return {
        name: F.expr(f"coalesce({name}, {_PAYLOAD_DEFAULTS[dtype]})")
        for name, dtype in DISPLAY_COLUMNS.items()
    }


def is_zero(vector: Column | str) -> Column:
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def get_vector_error(vector: Column, dimensions: int) -> Column:
    """Return an error code if the vector cannot be stored, or null if it is valid."""
    infinity = float("inf")
    # array_contains returns null instead of false when the array has a null element.
    no_nan_or_null = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    is_finite = (
        no_nan_or_null
        & (F.array_max(vector) < infinity)
        & (F.array_min(vector) > -infinity)
    )
    return (
        F.when(vector.isNull(), "no_vector")
        .when(F.size(vector) != dimensions, "wrong_dimension")
        .when(~is_finite, "not_finite")
    )


def sparse_dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two sparse vectors stored as feature-to-weight maps."""
    products = F.map_values(
        F.map_zip_with(left, right, lambda _, a, b: F.coalesce(a * b, F.lit(0.0)))
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def squared_length(weights: Column) -> Column:
    return F.aggregate(
        F.map_values(weights), F.lit(0.0), lambda acc, weight: acc + weight * weight
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
