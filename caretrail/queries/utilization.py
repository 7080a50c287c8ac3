"""Healthcare utilization and cost summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import estimates, utilization
from caretrail.operators.mart import (
    billed_encounters,
    derive_table,
    patient_costs,
    patient_utilization,
    with_readmissions,
)
from caretrail.sources.folder import InputFolder
from caretrail.sources.schemas import Tables


def _load_encounter_aggregates(tables: Tables) -> DataFrame:
    return billed_encounters(tables["src_encounters"], tables["src_claims"])


def service_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, cost, length of stay, mortality, denials and readmissions per service line."""
    return utilization.service_line_outcomes(
        _load_encounter_aggregates(InputFolder(spark, data_dir))
    )


def segment_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of utilization, cost and outcomes by risk segment, sex and age band."""
    tables = InputFolder(spark, data_dir)
    patients_df = patient_utilization(
        derive_table("dim_patient", tables),
        with_readmissions(_load_encounter_aggregates(tables)),
    )
    return utilization.segment_utilization(patients_df)


def payer_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed and denied claims by payer and service line."""
    tables = InputFolder(spark, data_dir)
    return utilization.payer_denials(tables["src_claims"], tables["src_encounters"])


def unbilled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters without a claim and estimate the unbilled cost."""
    tables = InputFolder(spark, data_dir)
    return utilization.unbilled_encounters(
        tables["src_encounters"], tables["src_claims"]
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total cost for each percentile of patients, highest cost first."""
    tables = InputFolder(spark, data_dir)
    return utilization.cost_concentration(
        patient_costs(tables["src_patients"], _load_encounter_aggregates(tables))
    )


def rolling_high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when patients met the high-utilizer thresholds within a rolling 365-day window."""
    return utilization.rolling_high_utilizers(
        derive_table("fact_encounter", InputFolder(spark, data_dir))
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and occupied beds per day and service line."""
    return utilization.daily_census(InputFolder(spark, data_dir)["src_encounters"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in subsequent months for each monthly cohort of new patients."""
    return utilization.cohort_retention(InputFolder(spark, data_dir)["src_encounters"])


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per service line by month, by year and overall."""
    return estimates.estimate_distinct_patients(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def approx_stay_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay and cost percentiles per service line and encounter type."""
    return estimates.stay_cost_percentiles(
        derive_table("fact_encounter", InputFolder(spark, data_dir))
    )


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and central 95% interval of result values per lab test and month."""
    return estimates.lab_percentiles(InputFolder(spark, data_dir)["src_lab_orders"])
