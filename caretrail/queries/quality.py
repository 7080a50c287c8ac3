"""Data quality checks for the sources, the feeds and the derived mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import anomalies, constraints, estimates, feeds, gate, linkage
from caretrail.operators.mart import DerivedMart
from caretrail.operators.skew import union_all
from caretrail.sources.folder import InputFolder
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, ENTITIES, PATIENTS


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source and mart table for reconciliation."""
    return gate.table_counts(DerivedMart(InputFolder(spark, data_dir)))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and expected values for the six quality gate checks."""
    return gate.quality_checks(DerivedMart(InputFolder(spark, data_dir)))


def source_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each not-null, primary key and foreign key constraint."""
    tables = InputFolder(spark, data_dir)
    return union_all(
        constraints.count_source_violations(tables, entity) for entity in ENTITIES
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate primary keys that would result from appending the raw feeds to the sources."""
    return constraints.primary_key_check(InputFolder(spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per required column of the raw feeds."""
    return constraints.not_null_check(InputFolder(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphan records per foreign key that would result from appending the raw feeds to the sources."""
    return constraints.foreign_key_check(InputFolder(spark, data_dir))


def gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that would fail the quality gate once the feeds are merged."""
    tables = InputFolder(spark, data_dir)
    validated_feeds = feeds.validate_feeds(tables, (PATIENTS, ENCOUNTERS, CLAIMS))
    merged = feeds.upsert_sources(tables, feeds.compute_feed_changes(validated_feeds))
    return gate.find_gate_violations(
        merged["src_patients"], merged["src_encounters"], merged["src_claims"]
    )


def patient_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab orders and claims whose patient ID differs from their encounter's."""
    return anomalies.find_patient_mismatches(InputFolder(spark, data_dir))


def linked_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs connected by patient mismatches, which indicate duplicate or misidentified patients."""
    return linkage.find_linked_patient_groups(InputFolder(spark, data_dir))


def encounter_plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters that have impossible timestamps, overlap or are duplicated."""
    tables = InputFolder(spark, data_dir)
    return anomalies.find_implausible_encounters(
        tables["src_encounters"], tables["src_patients"]
    )


def category_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that don't exactly match any value the mart recognizes."""
    return anomalies.find_unknown_categories(InputFolder(spark, data_dir))


def lab_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab results whose status is inconsistent with their value."""
    tables = InputFolder(spark, data_dir)
    return anomalies.find_contradictory_lab_statuses(
        tables["src_lab_orders"], tables["lab_ranges"]
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter patient IDs whose share of a table is too large to belong to one person."""
    return estimates.find_heavy_hitter_patient_ids(InputFolder(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source string column: blank count, maximum length and approximate distinct count."""
    return estimates.profile_sources(InputFolder(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 claims per payer for manual audit."""
    return estimates.sample_claims_for_audit(InputFolder(spark, data_dir)["src_claims"])
