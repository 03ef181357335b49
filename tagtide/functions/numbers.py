"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances and norms below this tolerance are treated as floating-point noise.
EPSILON = 1e-9


def abs_delta(current_col: str, previous_col: str) -> Column:
    """Return the absolute difference between two columns."""
    return F.abs(F.col(current_col) - F.col(previous_col))


def percent(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as an unrounded percentage of ``total_col``; null if the total is 0."""
    return F.try_divide(F.col(part_col) * 100.0, F.col(total_col))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(dividend_col: str, divisor: int) -> Column:
    """Perform integer division with full 64-bit precision."""
    return F.call_function("div", F.col(dividend_col), F.lit(divisor))


def snap_to_zero(distance: Column) -> Column:
    return F.when(distance < EPSILON, 0.0).otherwise(distance)
