"""Predict claim denial probability so billing staff can prioritize high-risk claims."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from caretrail.functions.exact import flag
from caretrail.models.learning import (
    TrainingResult,
    classifier_quality,
    log_scale,
    fit_classifier,
)
from caretrail.operators.mart import with_dates
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.scratch import materialize

FEATURES = (
    "payer",
    "service_line",
    "encounter_type",
    "payer_and_line",
    "payer_and_type",
    "amount",
    "is_charge",
)


def build_claim_features(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Build the features and `denied` label for each claim with a matching encounter."""
    amount = col("allowed_amount")
    return (
        skew_aware_join(
            claims, with_dates(encounters).drop("patient_id"), "encounter_id"
        )
        .withColumns(
            {
                # Interaction features capture payer-specific policies for each type of care.
                "payer_and_line": concat_ws("|", "payer", "service_line"),
                "payer_and_type": concat_ws("|", "payer", "encounter_type"),
                "amount": when(amount > 0, log_scale(amount) - log_scale(lit(1000))),
                "is_charge": amount > 0,
                "denied": flag(col("denied_flag") == 1),
            }
        )
        .select("claim_id", "admit_date", "denied", *FEATURES)
    )


def train(
    claims: DataFrame, encounters: DataFrame, cutoff_date: date = date(2025, 7, 1)
) -> TrainingResult:
    """Train on claims for admissions before `cutoff_date` and score claims for admissions on or after it."""
    examples = materialize(build_claim_features(claims, encounters))
    is_holdout = col("admit_date") >= cutoff_date
    predictor = fit_classifier(examples.where(~is_holdout), "denied", FEATURES)
    scores = predictor.predict(examples.where(is_holdout), "risk").select(
        "claim_id", "payer", "denied", "risk"
    )
    return TrainingResult(
        scores, partial(classifier_quality, label="denied"), predictor
    )
