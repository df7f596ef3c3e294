"""Column expressions for numeric arithmetic and amount formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_number,
    lit,
    try_divide,
    when,
)


def truncate_or_zero(number: Column) -> Column:
    """Truncate the number toward zero, replacing null with 0."""
    return coalesce(number.cast("bigint"), lit(0))


def format_amount(number: Column) -> Column:
    """Round the number half away from zero and format it with thousands separators."""
    # Round first, because format_number on its own uses half-even rounding.
    return format_number(F.round(number, 0), 0)


def exact(integer_col: Column) -> Column:
    """Cast a 64-bit integer to decimal to avoid overflow or precision loss in sums and products."""
    return integer_col.cast("decimal(19,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def exact_sum(value_col: str, weight_col: str) -> Column:
    """Return the exact sum of an integer column, weighted by the counts in ``weight_col``."""
    return F.sum(exact(col(value_col)) * col(weight_col))


def exact_mean(integer_col: Column) -> Column:
    """Return the mean as a decimal, for untrimmed amounts whose sum exceeds double precision."""
    return try_divide(F.sum(exact(integer_col)), count(integer_col))
