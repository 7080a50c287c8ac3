"""Prediction, forecasting and clustering queries. Evaluation metrics are logged and stored with the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.models import (
    claim_denial,
    future_utilization,
    outlook,
    readmission_risk,
    segments,
    stay_length,
    volume_forecast,
)
from caretrail.operators.mart import DerivedMart, derive_table
from caretrail.plans.train import publish_model
from caretrail.sources.folder import InputFolder
from caretrail.store import Store


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted readmission risk and actual outcome for recent discharges."""
    tables = InputFolder(spark, data_dir)
    training_result = readmission_risk.train(
        tables["src_encounters"], tables["src_patients"], tables["src_lab_orders"]
    )
    return publish_model(Store.temporary(spark), "readmission_risk", training_result)


def high_utilizer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's probability of being a high utilizer in the following year, with the actual outcome."""
    tables = InputFolder(spark, data_dir)
    training_result = future_utilization.train(
        tables["src_patients"],
        derive_table("fact_encounter", tables),
        derive_table("fact_lab_order", tables),
    )
    return publish_model(Store.temporary(spark), "future_utilization", training_result)


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual length of stay, in hours, for recent inpatient stays."""
    tables = InputFolder(spark, data_dir)
    training_result = stay_length.train(
        tables["src_encounters"], tables["src_patients"]
    )
    return publish_model(Store.temporary(spark), "stay_length", training_result).drop(
        "baseline_hours"
    )


def claim_denial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted denial risk and actual outcome for recent claims."""
    tables = InputFolder(spark, data_dir)
    training_result = claim_denial.train(tables["src_claims"], tables["src_encounters"])
    return publish_model(Store.temporary(spark), "claim_denial", training_result)


def encounter_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily encounter counts per service line for the last four weeks."""
    training_result = volume_forecast.backtest(
        InputFolder(spark, data_dir)["src_encounters"]
    )
    return publish_model(
        Store.temporary(spark), "volume_forecast", training_result
    ).drop("baseline")


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six segments by utilization and cost."""
    return segments.patient_segments(
        DerivedMart(InputFolder(spark, data_dir))["mart_patient_journey"]
    )


def care_path_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected future utilization and probability of death for each diagnosis."""
    return outlook.care_path_outlook(InputFolder(spark, data_dir)["src_encounters"])
