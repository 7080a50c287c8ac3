"""Predict inpatient length of stay at admission for bed planning."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log, percentile_approx

from caretrail.functions.times import hours_between
from caretrail.models.learning import (
    Predictor,
    TrainingResult,
    build_age_features,
    error_against_baseline,
    fit_regressor,
)
from caretrail.operators.mart import with_dates
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.scratch import materialize

FEATURES = (
    "service_line",
    "primary_diagnosis_code",
    "risk_segment",
    "age",
    "age_is_known",
)
_FALLBACK_STAY_HOURS = 72


def build_admission_features(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add model features to each stay, using only data available at admission."""
    return skew_aware_join(stays, patients, "patient_id", "left").withColumns(
        build_age_features(col("admit_datetime"))
    )


def predict_hours(predictor: Predictor, features: DataFrame) -> DataFrame:
    """Add `predicted_hours`. The model is fit on log hours, so this is a geometric rather than an arithmetic mean."""
    return predictor.predict(features, "predicted_hours").withColumn(
        "predicted_hours", exp("predicted_hours")
    )


def train(
    encounters: DataFrame, patients: DataFrame, cutoff_date: date = date(2025, 7, 1)
) -> TrainingResult:
    """Train on stays discharged before `cutoff_date` and score stays admitted on or after it.

    The model is evaluated against `baseline_hours`, the median length of stay in the training set.
    """
    stays = (
        with_dates(encounters)
        .withColumn(
            "actual_hours",
            hours_between(col("admit_datetime"), col("discharge_datetime")),
        )
        .where((col("encounter_type") == "inpatient") & (col("actual_hours") > 0))
    )
    columns = (
        "encounter_id",
        "admit_date",
        "discharge_date",
        "actual_hours",
        *FEATURES,
    )
    examples = materialize(build_admission_features(stays, patients).select(*columns))
    training_set = examples.where(col("discharge_date") < cutoff_date).withColumn(
        "log_hours", log("actual_hours")
    )
    predictor = fit_regressor(
        training_set, "log_hours", FEATURES, fallback=math.log(_FALLBACK_STAY_HOURS)
    )
    scores = predict_hours(
        predictor, examples.where(col("admit_date") >= cutoff_date)
    ).select(
        "encounter_id",
        "actual_hours",
        "predicted_hours",
        training_set.agg(percentile_approx("actual_hours", 0.5))
        .scalar()
        .alias("baseline_hours"),
    )
    evaluate = partial(
        error_against_baseline,
        actual="actual_hours",
        predicted="predicted_hours",
        baseline="baseline_hours",
    )
    return TrainingResult(scores, evaluate, predictor)
