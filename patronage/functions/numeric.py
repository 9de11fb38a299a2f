"""Numeric column expressions for ratings and vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9
COMPARISON_DECIMALS = 9


def share_to_rating(numerator: Column, denominator: Column) -> Column:
    """Scale `numerator / denominator` to a 0-10 rating, rounded half to even to two decimals.

    Ratios such as 1/16 land exactly on a rounding tie, where a double could round either way, so
    rounding uses integer arithmetic.
    """
    scaled = numerator * 1000
    hundredths = F.call_function("div", scaled, denominator)
    rounds_up = (scaled % denominator) * 2 + hundredths % 2 > denominator
    return (hundredths + rounds_up.cast("int")) / 100


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0.0 to remove floating-point error."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def desc_rounded(score_col: str) -> Column:
    """Sort descending by rounded score, so that floating-point error does not break ties."""
    return F.round(score_col, COMPARISON_DECIMALS).desc()


def array_sum(values: Column) -> Column:
    """Sum an array in element order, so that the result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the double-precision dot product of two arrays, or null if either is null."""
    return array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def year_month(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)
