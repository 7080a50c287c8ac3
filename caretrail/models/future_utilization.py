"""Predict which patients seen in a given year will be high utilizers the following year."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    pmod,
    quarter,
    when,
    xxhash64,
)

from caretrail.functions.exact import exact_sum, flag
from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.models.learning import (
    TrainingResult,
    build_age_features,
    classifier_quality,
    log_scale,
    fit_classifier,
)
from caretrail.operators.mart import with_lab_totals
from caretrail.operators.skew import union_all
from caretrail.session import map_concurrently
from caretrail.sources.scratch import materialize

_LABEL_COLUMN = "high_next_year"


def build_yearly_examples(
    patients: DataFrame,
    encounter_facts: DataFrame,
    lab_facts: DataFrame,
    year: int,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one row per registered patient seen in `year`, with that year's features and the next year's label."""
    year_end = lit(date(year, 12, 31))
    in_feature_year, in_label_year = (
        F.year("admit_date") == admit_year for admit_year in (year, year + 1)
    )
    encounter_type = col("encounter_type")
    amount = col("allowed_amount")
    utilization_aggs = {
        "encounters": count_if(in_feature_year),
        "late_encounters": count_if(in_feature_year & (quarter("admit_date") == 4)),
        "emergency_visits": count_if(in_feature_year & (encounter_type == "emergency")),
        "inpatient_stays": count_if(in_feature_year & (encounter_type == "inpatient")),
        "cost": exact_sum(when(in_feature_year, amount)),
        "days_unseen": datediff(
            year_end, F.max(when(in_feature_year, col("admit_date")))
        ),
    }
    utilization = (
        encounter_facts.where(in_feature_year | in_label_year)
        .groupBy("patient_id")
        .agg(
            *(log_scale(expr).alias(name) for name, expr in utilization_aggs.items()),
            bool_or(in_feature_year & (col("discharge_disposition") == "death")).alias(
                "died"
            ),
            flag(
                rules.is_high_utilizer(
                    count_if(in_label_year), exact_sum(when(in_label_year, amount))
                )
            ).alias(_LABEL_COLUMN),
        )
        .where(col("encounters") > 0)
    )
    return with_lab_totals(
        utilization.join(patients, "patient_id"),
        lab_facts.where(F.year("order_date") == year),
    ).select(
        *utilization.columns,
        "risk_segment",
        *(expr.alias(name) for name, expr in build_age_features(year_end).items()),
        *(
            log_scale(name).alias(name)
            for name in ("total_lab_orders", "abnormal_lab_orders")
        ),
    )


def train(
    patients: DataFrame,
    encounter_facts: DataFrame,
    lab_facts: DataFrame,
    year: int = 2024,
    folds: int = 3,
    rules: BusinessRules = DEFAULT_RULES,
) -> TrainingResult:
    """Compute out-of-fold predictions for patients seen in `year`, training each fold's model on the other folds."""
    examples = materialize(
        build_yearly_examples(patients, encounter_facts, lab_facts, year, rules)
    )
    feature_cols = examples.drop("patient_id", _LABEL_COLUMN).columns
    fold = pmod(xxhash64("patient_id"), folds)

    def score_fold(fold_id: int) -> DataFrame:
        predictor = fit_classifier(
            examples.where(fold != fold_id), _LABEL_COLUMN, feature_cols
        )
        return predictor.predict(examples.where(fold == fold_id), "risk")

    scores = union_all(
        map_concurrently(examples.sparkSession, score_fold, range(folds)).values()
    )
    return TrainingResult(
        scores.select("patient_id", _LABEL_COLUMN, "risk"),
        partial(classifier_quality, label=_LABEL_COLUMN),
    )
