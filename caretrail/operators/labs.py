"""Per-patient lab analytics: abnormal result rates, result changes and critical result follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, try_divide, when

from caretrail.functions.times import hours_between
from caretrail.operators.history import (
    SkewAwareWindow,
    next_non_null,
    previous_non_null,
)
from caretrail.operators.mart import with_lab_totals

_SERIES_KEY = ("patient_id", "lab_test")


def lab_abnormality_burden(
    patients: DataFrame, encounters: DataFrame, lab_facts: DataFrame
) -> DataFrame:
    """Compute the share of abnormal results for each patient with an encounter; null if they have no lab orders."""
    patients_with_encounters = patients.select("patient_id", "risk_segment").join(
        encounters.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    return with_lab_totals(patients_with_encounters, lab_facts).withColumn(
        "abnormal_share", try_divide("abnormal_lab_orders", "total_lab_orders")
    )


def lab_result_changes(lab_orders: DataFrame) -> DataFrame:
    """Compare each result with the patient's previous result for the same test."""
    window = SkewAwareWindow.of(
        lab_orders, _SERIES_KEY, ["order_datetime", "lab_order_id"]
    ).annotate(
        before=previous_non_null(
            struct("lab_order_id", "result_value", "order_datetime")
        )
    )
    return window.rows.select(
        "lab_order_id",
        *_SERIES_KEY,
        "result_value",
        col("before.lab_order_id").alias("previous_lab_order_id"),
        (col("result_value") - col("before.result_value")).alias("value_change"),
        hours_between(col("before.order_datetime"), col("order_datetime")).alias(
            "hours_since_previous"
        ),
    )


def critical_lab_followup(lab_orders: DataFrame) -> DataFrame:
    """Compute the hours from each critical result to the next repeat of the test and the next normal result.

    Each critical result is duplicated as a probe row (`is_question`) that sorts after all results with
    the same timestamp, so any result following the probe is strictly later.
    """
    status = col("result_status")
    order_time = col("order_datetime")
    is_probe = col("is_question")
    probe_flags = when(status == "critical", lit([False, True])).otherwise(lit([False]))
    exploded_df = lab_orders.withColumn("is_question", explode(probe_flags))
    window = SkewAwareWindow.of(
        exploded_df, _SERIES_KEY, ["order_datetime", "is_question", "lab_order_id"]
    ).annotate(
        repeat_lab_order_id=next_non_null(when(~is_probe, col("lab_order_id"))),
        repeated_at=next_non_null(when(~is_probe, order_time)),
        normal_at=next_non_null(when(status == "normal", order_time)),
    )
    return window.rows.where(is_probe).select(
        "lab_order_id",
        *_SERIES_KEY,
        "repeat_lab_order_id",
        hours_between(order_time, col("repeated_at")).alias("hours_to_repeat"),
        hours_between(order_time, col("normal_at")).alias("hours_to_normal"),
    )
