"""Mart tables and standard reports, derived directly from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import mart, reports
from caretrail.sources.folder import InputFolder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return mart.derive_table(name, InputFolder(spark, data_dir))


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's demographics and age as of the reporting date."""
    return _table(spark, data_dir, "dim_patient")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, from the first admission to the last discharge."""
    return _table(spark, data_dir, "dim_date")


def fact_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with their dates, length of stay and claim."""
    return _table(spark, data_dir, "fact_encounter")


def fact_lab_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab orders with their date and an abnormal result flag."""
    return _table(spark, data_dir, "fact_lab_order")


def mart_readmission_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each encounter to the patient's next one and flag readmissions 1 to 30 days after discharge."""
    return _table(spark, data_dir, "mart_readmission_30d")


def mart_patient_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing their care history."""
    return _table(spark, data_dir, "mart_patient_journey")


def top_high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 high utilizers by cost, for care managers to review."""
    return reports.top_high_utilizers(mart_patient_journey(spark, data_dir))


def high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full summary of every high utilizer, sorted by cost descending."""
    return reports.high_utilizers(mart_patient_journey(spark, data_dir))


def top_readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 readmitted patients by cost."""
    return reports.top_readmitted_patients(mart_patient_journey(spark, data_dir))


def readmission_by_service_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank service lines by readmission rate."""
    return reports.readmission_by_service_line(mart_readmission_30d(spark, data_dir))


def readmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and readmissions per service line."""
    return reports.readmission_counts(mart_readmission_30d(spark, data_dir))


def monthly_volume_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounter volume and cost by admission month and service line."""
    return reports.monthly_volume_cost(
        fact_encounter(spark, data_dir), dim_date(spark, data_dir)
    )
