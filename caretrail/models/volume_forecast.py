"""Forecast daily encounter volume per service line for staff planning."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_date,
    date_add,
    datediff,
    get,
    lit,
    weekday,
    when,
    zeroifnull,
)

from caretrail.functions.times import truncate_to_day
from caretrail.models.learning import TrainingResult, error_against_baseline
from caretrail.operators.mart import explode_date_range
from caretrail.sources.scratch import materialize

_LEVEL_WINDOW_DAYS = 28
# Use whole weeks so that year-over-year comparisons align on the same weekday.
_YEAR = timedelta(weeks=52)
# Pseudo-count for additive smoothing, which shrinks every factor toward 1.
_PRIOR_ENCOUNTERS = 5


def daily_volumes(encounters: DataFrame) -> DataFrame:
    """Count admissions per service line and day as `actual`. Days without admissions are omitted."""
    day = truncate_to_day(col("admit_datetime")).alias("calendar_date")
    return encounters.groupBy("service_line", day).agg(count("*").alias("actual"))


def _sum_volume_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("actual"))))


def _in_date_window(start: date, days: int) -> Column:
    return datediff("calendar_date", lit(start)).between(0, days - 1)


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_ENCOUNTERS) / (expected + _PRIOR_ENCOUNTERS)


def forecast(
    volumes: DataFrame, history_start: date, start: date, horizon_days: int
) -> DataFrame:
    """Forecast `horizon_days` days from `start`, using the volumes from `history_start` up to `start`.

    The forecast is the product of the service line's trailing four-week level, its day-of-week factor, and
    last year's seasonal factor across all service lines. `baseline` is the service line's daily mean.
    """
    history_days = max((start - history_start).days, 1)
    in_history = col("calendar_date") < start
    baseline = _sum_volume_where(in_history) / history_days
    level_days = min(_LEVEL_WINDOW_DAYS, history_days)
    level = (
        _sum_volume_where(
            in_history & (datediff(lit(start), "calendar_date") <= level_days)
        )
        / level_days
    )

    weekday_counts = Counter(
        (history_start.weekday() + offset) % 7 for offset in range(history_days)
    )
    weekday_volumes = [
        _sum_volume_where(in_history & (weekday("calendar_date") == day))
        for day in range(7)
    ]
    weekday_factors = array(
        *(
            _smoothed_ratio(weekday_volumes[day], baseline * weekday_counts[day])
            for day in range(7)
        )
    )

    seasonal_factor = lit(1.0)
    if history_days >= _YEAR.days + _LEVEL_WINDOW_DAYS and horizon_days <= _YEAR.days:
        prior_year_level = (
            _sum_volume_where(
                _in_date_window(
                    start - _YEAR - timedelta(_LEVEL_WINDOW_DAYS), _LEVEL_WINDOW_DAYS
                )
            )
            / _LEVEL_WINDOW_DAYS
        )
        ratio = _smoothed_ratio(
            _sum_volume_where(_in_date_window(start - _YEAR, horizon_days)),
            prior_year_level * horizon_days,
        )
        # A ratio outside this range indicates a one-off ward opening or closure rather than seasonality.
        seasonal_factor = volumes.agg(
            when(ratio.between(0.5, 2), ratio).otherwise(1.0)
        ).scalar()

    components = volumes.groupBy("service_line").agg(
        level.alias("level"),
        weekday_factors.alias("pattern"),
        baseline.alias("baseline"),
    )
    return components.withColumn(
        "calendar_date",
        explode_date_range(lit(start), date_add(lit(start), horizon_days - 1)),
    ).select(
        "service_line",
        "calendar_date",
        (
            col("level") * get("pattern", weekday("calendar_date")) * seasonal_factor
        ).alias("forecast"),
        "baseline",
    )


def backtest(encounters: DataFrame, horizon_days: int = 28) -> TrainingResult:
    """Hold out the last `horizon_days` days of admissions, forecast them, and compare with the actuals."""
    volumes = materialize(daily_volumes(encounters))
    # Empty input has no service lines to forecast, so the fallback date is arbitrary.
    date_bounds = (
        coalesce(agg_func("calendar_date"), current_date())
        for agg_func in (F.min, F.max)
    )
    first_day, last_day = volumes.agg(*date_bounds).first()
    predictions = (
        forecast(
            volumes, first_day, last_day - timedelta(horizon_days - 1), horizon_days
        )
        .join(volumes, ["service_line", "calendar_date"], "left")
        .select(
            "service_line",
            "calendar_date",
            zeroifnull("actual").alias("actual"),
            "forecast",
            "baseline",
        )
    )
    return TrainingResult(
        predictions,
        partial(
            error_against_baseline,
            actual="actual",
            predicted="forecast",
            baseline="baseline",
        ),
    )
