"""Calendar and duration expressions for wall-clock timestamps.

Timestamps in the mart have no time zone. `timestamp_diff` and `date_format` would convert them via the
session time zone and shift them around daylight saving transitions, so these helpers avoid both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofyear,
    floor,
    lit,
    make_dt_interval,
    month,
    rint,
    substring,
    trunc,
    weekday,
    year,
)

from caretrail.functions.exact import rounded_ratio

SECONDS_PER_HOUR = 3600


def hours(count: int) -> Column:
    """Return a day-time interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, with microsecond precision."""
    microseconds = rint((end - start).cast("decimal(18,6)").cast("double") * 1e6)
    return microseconds / (SECONDS_PER_HOUR * 1e6)


def rounded_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, rounded to two decimal places.

    0.005 hours is exactly 18 seconds, so dropping fractional seconds never changes the rounded result.
    """
    return rounded_ratio((end - start).cast("long"), SECONDS_PER_HOUR, 2)


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted month."""
    return trunc(truncate_to_day(timestamp), "month")


def format_month(timestamp: Column) -> Column:
    """Format the month as YYYY-MM."""
    return substring(truncate_to_day(timestamp).cast("string"), 1, 7)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def monday_week_number(day: Column) -> Column:
    """Return the week of the year (0 to 53), with week 1 starting on the first Monday. This is not the ISO week."""
    return floor((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")
