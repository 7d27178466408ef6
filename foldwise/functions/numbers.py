"""Expressions that validate doubles and make comparisons robust to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

COMPARISON_DECIMALS = 9
FLOAT_TOLERANCE = 10.0**-COMPARISON_DECIMALS


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_valid_duration(duration_col: str) -> Column:
    """Check that a column holds a finite, non-negative duration. Never returns null."""
    return coalesce(is_finite(duration_col) & (col(duration_col) >= 0), lit(False))


def round_for_comparison(value: Column | str) -> Column:
    """Round a mean so that floating-point summation order cannot break a tie."""
    return F.round(value, COMPARISON_DECIMALS)


def zero_if_negligible(value: Column) -> Column:
    """Replace a difference or deviation with zero if it is within floating-point tolerance."""
    return when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(value)
