"""Longitudinal analyses of patient encounters and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import comorbidity, journeys, labs, pathways, returns
from caretrail.operators.mart import derive_table
from caretrail.sources.folder import InputFolder


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's encounter and lab events with sequence numbers."""
    tables = InputFolder(spark, data_dir)
    return journeys.patient_timeline(tables["src_encounters"], tables["src_lab_orders"])


def time_to_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from a patient's first outpatient visit to each diagnosis."""
    return journeys.time_to_diagnosis(InputFolder(spark, data_dir)["src_encounters"])


def continuous_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transfers and overlapping encounters into continuous hospital stays."""
    return journeys.merge_continuous_stays(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def care_episodes_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care episodes (an index encounter and all encounters in the next 30 days) with their cost."""
    tables = InputFolder(spark, data_dir)
    return journeys.build_care_episodes(tables["src_encounters"], tables["src_claims"])


def care_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between service lines and the time to the next encounter."""
    return pathways.care_transitions(InputFolder(spark, data_dir)["src_encounters"])


def care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of three service lines across patients."""
    return pathways.care_pathways(InputFolder(spark, data_dir)["src_encounters"])


def diagnosis_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis pairs that co-occur in at least five patients, with their lift."""
    return comorbidity.diagnosis_comorbidity(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def emergency_to_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each emergency visit to the resulting inpatient stay, if any."""
    return returns.emergency_to_inpatient(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def emergency_conversion_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly emergency-to-inpatient conversion rate per risk segment."""
    tables = InputFolder(spark, data_dir)
    return returns.emergency_conversion_monthly(
        tables["src_encounters"], tables["src_patients"]
    )


def emergency_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly 72-hour revisit rate for emergency patients discharged home."""
    return returns.emergency_revisits(InputFolder(spark, data_dir)["src_encounters"])


def post_discharge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day outpatient follow-up rate after inpatient discharge, per service line."""
    return returns.post_discharge_followup(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def inpatient_readmission_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inpatient stay to the next inpatient stay within 30 days, if any."""
    return returns.inpatient_readmissions(
        InputFolder(spark, data_dir)["src_encounters"]
    )


def readmission_by_lab_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by the number of abnormal lab results in the encounter."""
    tables = InputFolder(spark, data_dir)
    return returns.readmission_by_lab_burden(
        tables["src_encounters"], tables["src_lab_orders"]
    )


def readmission_observed_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected readmissions per service line, adjusted for patient and encounter type mix."""
    tables = InputFolder(spark, data_dir)
    return returns.readmission_observed_expected(
        tables["src_encounters"], tables["src_patients"]
    )


def time_to_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve: the share of patients who have not yet returned, by days since discharge."""
    return returns.time_to_return_curve(InputFolder(spark, data_dir)["src_encounters"])


def lab_abnormality_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abnormal lab results per patient."""
    tables = InputFolder(spark, data_dir)
    lab_facts_df = derive_table("fact_lab_order", tables)
    return labs.lab_abnormality_burden(
        tables["src_patients"], tables["src_encounters"], lab_facts_df
    )


def lab_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each lab result from the patient's previous result for the same test."""
    return labs.lab_result_changes(InputFolder(spark, data_dir)["src_lab_orders"])


def critical_lab_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from each critical result to the repeat test and to a normal result."""
    return labs.critical_lab_followup(InputFolder(spark, data_dir)["src_lab_orders"])
