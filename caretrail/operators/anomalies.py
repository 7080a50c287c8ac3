"""Detect records that pass all key and constraint checks but still distort the mart's metrics."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    translate,
    trim,
    when,
)

from caretrail.functions.times import truncate_to_day
from caretrail.operators.history import (
    SkewAwareWindow,
    count_before,
    max_before,
    min_before,
)
from caretrail.operators.skew import skew_aware_join, union_all
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, LAB_ORDERS, Tables

# Allowed values for each categorical column, by table.
ALLOWED_VALUES = {
    "src_patients": {
        "sex": ("F", "M"),
        "risk_segment": ("low", "moderate", "high", "complex"),
    },
    "src_encounters": {
        "encounter_type": ("outpatient", "emergency", "inpatient"),
        "discharge_disposition": ("home", "home_health", "transfer", "death"),
    },
    "src_lab_orders": {
        "result_status": ("normal", "high", "low", "critical"),
    },
}


def find_patient_mismatches(tables: Tables) -> DataFrame:
    """Return lab orders and claims whose patient id differs from that of their encounter."""
    records = union_all(
        tables[entity.table].select(
            lit(entity.table).alias("table_name"),
            col(entity.key).alias("record_id"),
            "encounter_id",
            col("patient_id").alias("record_patient_id"),
        )
        for entity in (LAB_ORDERS, CLAIMS)
    )
    encounter_patients = tables[ENCOUNTERS.table].select(
        "encounter_id", col("patient_id").alias("encounter_patient_id")
    )
    return (
        skew_aware_join(records, encounter_patients, "encounter_id")
        .where(col("record_patient_id") != col("encounter_patient_id"))
        .select(*records.columns, "encounter_patient_id")
    )


def _collect_issues(encounters: DataFrame, **conditions: Column) -> DataFrame:
    issue_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    issues = encounters.select(
        "encounter_id", "patient_id", explode(issue_names).alias("issue")
    )
    return issues.where(col("issue").isNotNull())


def find_implausible_encounters(
    encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return one row per encounter and detected issue.

    negative_stay: discharge precedes admission.
    overlap: admitted while an earlier encounter for the same patient was still in progress.
    after_death: admitted after an encounter that ended in the patient's death.
    before_birth: admitted before the patient's birth date.
    double_entry: duplicates an encounter with a lower id on all non-key columns.
    """
    admitted_at = col("admit_datetime")
    discharged_at = col("discharge_datetime")
    patient_window = SkewAwareWindow.of(
        encounters, ["patient_id"], ["admit_datetime", "encounter_id"]
    ).annotate(
        occupied_until=max_before(discharged_at),
        fatal_admission=min_before(
            when(col("discharge_disposition") == "death", admitted_at)
        ),
    )
    duplicate_window = SkewAwareWindow.of(
        encounters, ENCOUNTERS.columns[1:], ["encounter_id"]
    ).annotate(earlier_entries=count_before())
    with_birth_date = skew_aware_join(
        encounters, patients.select("patient_id", "birth_date"), "patient_id"
    )
    return union_all(
        [
            _collect_issues(
                patient_window.rows,
                negative_stay=discharged_at < admitted_at,
                overlap=admitted_at < col("occupied_until"),
                after_death=admitted_at > col("fatal_admission"),
            ),
            _collect_issues(
                with_birth_date,
                before_birth=truncate_to_day(admitted_at) < col("birth_date"),
            ),
            _collect_issues(
                duplicate_window.rows, double_entry=col("earlier_entries") > 0
            ),
        ]
    )


def _match_allowed_value(raw_value: Column, allowed_values: tuple[str, ...]) -> Column:
    """Return the matching allowed value, ignoring surrounding spaces and ASCII case, or null if none matches."""
    normalized = translate(
        trim(raw_value), string.ascii_uppercase, string.ascii_lowercase
    )
    return coalesce(
        *(when(normalized == value.lower(), value) for value in allowed_values)
    )


def find_unknown_categories(tables: Tables) -> DataFrame:
    """Return each categorical value not in `ALLOWED_VALUES`, with its row count and a suggested correction."""

    def count_unknown_values(
        table: str, column: str, allowed_values: tuple[str, ...]
    ) -> DataFrame:
        counts = (
            tables[table]
            .where(~col(column).isin(*allowed_values))
            .groupBy(column)
            .count()
        )
        return counts.select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("found_value"),
            col("count").alias("row_count"),
            _match_allowed_value(col(column), allowed_values).alias("suggested_value"),
        )

    return union_all(
        count_unknown_values(table, column, allowed_values)
        for table, columns in ALLOWED_VALUES.items()
        for column, allowed_values in columns.items()
    )


def find_contradictory_lab_statuses(
    lab_orders: DataFrame, lab_ranges: DataFrame
) -> DataFrame:
    """Return lab results whose status contradicts their value and reference range. 'critical' counts as 'high'."""
    value = col("result_value")
    status = col("result_status")
    range_status = when(value < col("normal_low"), "low").when(
        value > col("normal_high"), "high"
    )
    valid_status_orders = lab_orders.where(
        status.isin(*ALLOWED_VALUES["src_lab_orders"]["result_status"])
    )
    return (
        skew_aware_join(valid_status_orders, lab_ranges, "lab_test")
        .withColumn("range_status", range_status.otherwise("normal"))
        .where(
            col("range_status") != when(status == "critical", "high").otherwise(status)
        )
        .select(
            "lab_order_id", "lab_test", "result_value", "result_status", "range_status"
        )
    )
