"""Exact arithmetic for money and rates.

Floating-point sums depend on summation order, and therefore on partitioning. These expressions use
decimals and integers instead, round half away from zero, and cast to double only as the last step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    signum,
    when,
)

DECIMAL_TYPE = "decimal(38,2)"
# Ten trillion values below this limit can be summed without overflowing `DECIMAL_TYPE`.
_MAX_ABS_VALUE = 1e23


def to_decimal(value: Column) -> Column:
    """Cast a double to a decimal with scale 2, rounding its string representation: 1.005 becomes 1.01.

    Values that could overflow a sum raise an error regardless of ANSI mode. With ANSI mode off, Spark
    would otherwise turn the value, or the sum, into null.
    """
    overflow_error = raise_error(
        concat(lit("Too large to add up exactly: "), value.cast("string"))
    )
    return when(
        F.abs(value).between(_MAX_ABS_VALUE, float("inf")), overflow_error
    ).otherwise(value.cast(DECIMAL_TYPE))


def exact_sum(value: Column) -> Column:
    """Sum the values after rounding each to two decimal places. Returns 0 if all values are null."""
    return coalesce(F.sum(to_decimal(value)).cast("double"), lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the quotient truncated toward zero, without converting to floating point."""
    return call_function("div", numerator, lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Divide an integer by a positive integer and round to `places` decimal places."""
    scale = 10**places
    scaled_ratio = integer_divide(
        F.abs(numerator).cast("long") * (2 * scale) + denominator, denominator * 2
    )
    return scaled_ratio * signum(numerator).cast("long") / scale


def rate(event_count: Column, total_count: Column) -> Column:
    """Return the ratio of two counts, rounded to the four decimal places used in reports."""
    return rounded_ratio(event_count, total_count, 4)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
