"""Strict parsing and formatting of the string values in feeds and extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, rpad, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Spark's casts also accept padding, partial dates and time zone suffixes; these patterns reject them.
_PATTERNS_BY_TYPE = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    IntegerType(): r"[+-]?\d+",
}


def is_missing(field: StructField) -> Column:
    """Check whether the field is null or NaN. Empty strings don't count as missing."""
    value = col(field.name)
    return (
        value.isNull() | isnan(value)
        if field.dataType == DoubleType()
        else value.isNull()
    )


def is_parseable(field: StructField, target_type: DataType) -> Column:
    """Check whether the field is well-formed and casts to a non-null, finite value of `target_type`."""
    value = col(field.name)
    parsed = value.try_cast(target_type)
    is_valid = (
        F.abs(parsed) < float("inf")
        if target_type == DoubleType()
        else parsed.isNotNull()
    )
    if field.dataType == StringType() and target_type in _PATTERNS_BY_TYPE:
        return value.rlike(rf"\A{_PATTERNS_BY_TYPE[target_type]}\z") & is_valid
    return is_valid


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS, with six fractional digits unless the fraction is zero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)
