"""Numeric expressions for NaN and null handling, safe division and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column


def null_if_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all other numbers."""
    return F.nanvl(column(value), F.lit(None))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column(value)), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(column(numerator), column(denominator)), F.lit(0.0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without precision loss across the full bigint range."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def round_half_even(value: ColumnOrName, scale: int = 2) -> Column:
    """Round the scaled floating-point value half to even, matching NumPy: 1.015 becomes 1.01.

    Spark's `bround` uses the decimal representation and would return 1.02.
    """
    factor = 10.0**scale
    return F.rint(column(value) * factor) / factor
