"""Synthetic tables that match the size of the source tables or reference their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import synthetic
from caretrail.sources.folder import InputFolder


def synthetic_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic patients as there are source patients."""
    return synthetic.patients(
        spark, InputFolder(spark, data_dir)["src_patients"].count()
    )


def synthetic_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic encounters for each patient based on their risk segment."""
    return synthetic.encounters(InputFolder(spark, data_dir)["src_patients"])


def synthetic_lab_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic lab orders for each encounter based on its type."""
    return synthetic.lab_orders(InputFolder(spark, data_dir)["src_encounters"])


def synthetic_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic claim for each encounter based on its type and length of stay."""
    return synthetic.generate_claims(InputFolder(spark, data_dir)["src_encounters"])
