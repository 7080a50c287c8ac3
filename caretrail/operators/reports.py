"""Standard reports built on the mart. Each sort ends with a unique column, so ordering is deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from caretrail.functions.exact import exact_sum, rate, to_decimal


def high_utilizers(journeys: DataFrame) -> DataFrame:
    """Return the full journey summary of every high utilizer, ordered by total cost descending."""
    return journeys.where(col("high_utilizer_flag") == 1).orderBy(
        desc("total_cost"), desc("total_encounters"), "patient_id"
    )


def top_high_utilizers(journeys: DataFrame, limit: int = 25) -> DataFrame:
    """Return key metrics for the highest-cost high utilizers, for review by care managers."""
    return (
        high_utilizers(journeys)
        .limit(limit)
        .select(
            "patient_id",
            "risk_segment",
            "total_encounters",
            "emergency_visits",
            "inpatient_stays",
            "total_cost",
            "readmitted_30d",
            "high_utilizer_flag",
        )
    )


def top_readmitted_patients(journeys: DataFrame, limit: int = 20) -> DataFrame:
    """Return the full journey summary of the highest-cost patients with at least one readmission."""
    readmitted = journeys.where(col("readmitted_30d") == 1)
    return readmitted.orderBy(desc("total_cost"), "patient_id").limit(limit)


def readmission_counts(readmissions: DataFrame) -> DataFrame:
    """Count encounters and readmissions per service line, attributing each readmission to its index encounter."""
    return readmissions.groupBy("service_line").agg(
        count("*").alias("encounters"), F.sum("readmitted_30d").alias("readmissions")
    )


def readmission_by_service_line(readmissions: DataFrame) -> DataFrame:
    """Compute the readmission rate of each service line, highest first."""
    return (
        readmission_counts(readmissions)
        .select(
            "service_line",
            col("encounters").alias("index_encounters"),
            col("readmissions").alias("readmissions_30d"),
            rate(col("readmissions"), col("encounters")).alias("readmission_rate"),
        )
        .orderBy(desc("readmission_rate"), "service_line")
    )


def monthly_volume_cost(encounter_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate encounters and cost by admit month and service line, for dates present in `calendar`."""
    daily_totals = encounter_facts.groupBy(
        col("admit_date").alias("calendar_date"), "service_line"
    ).agg(
        count("*").alias("encounters"),
        F.sum(to_decimal(col("allowed_amount"))).alias("allowed_amount"),
    )
    return (
        daily_totals.join(calendar, "calendar_date")
        .groupBy("year_month", "service_line")
        .agg(
            F.sum("encounters").alias("encounters"),
            exact_sum(col("allowed_amount")).alias("allowed_amount"),
        )
        .orderBy("year_month", "service_line")
    )
