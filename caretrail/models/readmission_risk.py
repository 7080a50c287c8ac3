"""Predict the probability of readmission after discharge."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.functions.times import hours_between
from caretrail.models.learning import (
    TrainingResult,
    build_age_features,
    classifier_quality,
    log_scale,
    fit_classifier,
    log_bucket,
)
from caretrail.operators.history import (
    SkewAwareWindow,
    count_before,
    min_before,
    previous_non_null,
)
from caretrail.operators.mart import with_dates, with_next_encounter
from caretrail.operators.skew import hint_build_side, skew_aware_join
from caretrail.sources.scratch import materialize

_ID_COLUMNS = ("encounter_id", "patient_id", "discharge_date")


def build_discharge_features(
    encounters: DataFrame,
    patients: DataFrame,
    lab_orders: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build point-in-time features for each encounter, using only data available at discharge."""
    event_time = col("moment")
    is_discharge = col("end_no") == 1
    # Order admissions and discharges as one event sequence so lookbacks from a discharge cannot leak future data.
    events = posexplode(array("admit_datetime", "discharge_datetime")).alias(
        "end_no", "moment"
    )
    history = SkewAwareWindow.of(
        encounters.select("*", events),
        ["patient_id"],
        ["moment", "end_no", "encounter_id"],
    ).annotate(
        admissions=count_before(~is_discharge),
        acute_admissions=count_before(
            ~is_discharge & (col("encounter_type") != "outpatient")
        ),
        first_seen=min_before(event_time),
        last_discharge=previous_non_null(
            when(is_discharge & (col("admit_datetime") <= event_time), event_time)
        ),
    )
    abnormal_lab_counts = (
        skew_aware_join(lab_orders.drop("patient_id"), encounters, "encounter_id")
        .where(col("order_datetime") <= col("discharge_datetime"))
        .groupBy("encounter_id")
        .agg(
            count_if(rules.is_abnormal(col("result_status"))).alias("abnormal_results")
        )
    )
    history_days = greatest(datediff(event_time, "first_seen"), lit(0))
    feature_exprs = {
        **build_age_features(col("discharge_date")),
        "stay": log_scale(hours_between(col("admit_datetime"), event_time)),
        "abnormal_results": log_scale("abnormal_results"),
        "admissions": log_bucket("admissions"),
        "acute_admissions": log_scale("acute_admissions"),
        "yearly_admissions": log_scale(col("admissions") * 365 / (history_days + 180)),
        "days_since_discharge": when(col("last_discharge").isNull(), "never").otherwise(
            log_bucket(datediff("admit_date", "last_discharge"))
        ),
    }
    discharges = with_dates(history.rows.where(is_discharge))
    return (
        skew_aware_join(
            discharges, patients, "patient_id", "left", skewed_like=encounters
        )
        .join(hint_build_side(abnormal_lab_counts), "encounter_id", "left")
        .select(
            *_ID_COLUMNS,
            "encounter_type",
            "service_line",
            "primary_diagnosis_code",
            "discharge_disposition",
            "risk_segment",
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
    )


def train(
    encounters: DataFrame,
    patients: DataFrame,
    lab_orders: DataFrame,
    cutoff_date: date = date(2025, 7, 1),
    rules: BusinessRules = DEFAULT_RULES,
) -> TrainingResult:
    """Train on discharges whose outcome was known before `cutoff_date` and score discharges on or after it."""
    features = build_discharge_features(encounters, patients, lab_orders, rules)
    labels = with_next_encounter(with_dates(encounters), rules).select(
        "encounter_id", "readmitted_30d"
    )
    examples = materialize(features.join(hint_build_side(labels), "encounter_id"))
    training_set = examples.where(
        col("discharge_date") < cutoff_date - timedelta(days=rules.max_gap_days)
    )
    predictor = fit_classifier(
        training_set, "readmitted_30d", features.drop(*_ID_COLUMNS).columns
    )
    scores = predictor.predict(
        examples.where(col("discharge_date") >= cutoff_date), "risk"
    )
    return TrainingResult(
        scores.select("encounter_id", "patient_id", "readmitted_30d", "risk"),
        partial(classifier_quality, label="readmitted_30d"),
        predictor,
    )
