"""Data quality checks that must pass before a mart is published."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from caretrail.operators.constraints import find_duplicate_keys, count_source_violations
from caretrail.operators.mart import MART_TABLES
from caretrail.operators.skew import hint_build_side, union_all
from caretrail.session import run_concurrently
from caretrail.sources.schemas import ENTITIES, Entity, Tables


@dataclass(frozen=True)
class QualityCheck:
    check_name: str
    observed: int
    expected: int
    passed: bool


class QualityGateError(ValueError):
    """Raised when the mart fails the quality gate. `check` is the first failed check."""

    def __init__(self, check: QualityCheck):
        super().__init__(
            f"check {check.check_name} failed: observed {check.observed}, expected {check.expected}"
        )
        self.check = check


@dataclass(frozen=True)
class QualityGateReport:
    """Row counts for the ten mart tables, and the check results in evaluation order."""

    counts: dict[str, int]
    checks: tuple[QualityCheck, ...]

    @classmethod
    def of(
        cls, metrics: Mapping[str, int], violations: Iterable[tuple[str, int]] = ()
    ) -> QualityGateReport:
        """Build a report by checking source constraint `violations`, then `metrics` (row counts and `bad_flags`)."""
        constraints = (
            QualityCheck(name, count, 0, count == 0) for name, count in violations
        )
        invariants = (
            QualityCheck(name, a, b, compare(a, b))
            for name, a, compare, b in _build_invariants(metrics)
        )
        return cls(
            {name: metrics[name] for name in MART_TABLES}, (*constraints, *invariants)
        )

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks)

    def enforce(self) -> dict[str, int]:
        """Raise `QualityGateError` for the first failed check, or return the row counts if all passed."""
        for check in self.checks:
            if not check.passed:
                raise QualityGateError(check)
        return self.counts


def _count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))


def table_counts(mart: Tables) -> DataFrame:
    """Count the rows in each of the ten mart tables."""
    return union_all(_count_rows(name, mart[name]) for name in MART_TABLES)


def has_invalid_readmission_flag() -> Column:
    """Match flags outside [0, 1], using two range predicates so scans can skip row groups with no invalid flags."""
    return (col("readmitted_30d") < 0) | (col("readmitted_30d") > 1)


def _compute_metrics(mart: Tables) -> DataFrame:
    """Return a single row with one row-count column per table, plus `bad_flags`."""
    invalid_flag_rows = mart["mart_readmission_30d"].where(
        has_invalid_readmission_flag()
    )
    counts = table_counts(mart).unionByName(_count_rows("bad_flags", invalid_flag_rows))
    return counts.agg(
        *(
            F.max(when(col("table_name") == name, col("row_count"))).alias(name)
            for name in (*MART_TABLES, "bad_flags")
        )
    )


def _build_invariants(
    metrics: Mapping[str, int] | DataFrame,
) -> tuple[tuple[str, Any, Callable, Any], ...]:
    """Return the six invariants as (name, observed, comparison, expected), with int or Column values."""
    patient_count = metrics["src_patients"]
    encounter_count = metrics["src_encounters"]
    return (
        ("patients_loaded", patient_count, operator.ge, 1),
        ("encounter_volume", encounter_count, operator.ge, patient_count),
        ("dim_patient_rows", metrics["dim_patient"], operator.eq, patient_count),
        (
            "fact_encounter_rows",
            metrics["fact_encounter"],
            operator.eq,
            encounter_count,
        ),
        ("journey_rows", metrics["mart_patient_journey"], operator.eq, patient_count),
        ("readmission_flags", metrics["bad_flags"], operator.eq, 0),
    )


def quality_checks(mart: Tables) -> DataFrame:
    """Return the six invariants with their observed and expected values, without raising on failure."""
    metrics = _compute_metrics(mart)
    checks = (
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            observed.alias("observed"),
            lit(expected).cast("long").alias("expected"),
            compare(observed, expected).alias("passed"),
        )
        for check_no, (name, observed, compare, expected) in enumerate(
            _build_invariants(metrics), start=1
        )
    )
    return metrics.select(inline(array(*checks)))


def check_invariants(mart: Tables) -> QualityGateReport:
    """Count the rows in the ten mart tables and evaluate the six invariants."""
    return QualityGateReport.of(_compute_metrics(mart).first())


def run_quality_gate(mart: Tables) -> QualityGateReport:
    """Run all checks, reporting the sources' not-null and key constraints first, then the six invariants."""

    def collect_violations(entity: Entity) -> list:
        return count_source_violations(mart, entity).collect()

    metrics, *source_violations = run_concurrently(
        mart["src_patients"].sparkSession,
        _compute_metrics(mart).first,
        *(partial(collect_violations, entity) for entity in ENTITIES),
    )
    return QualityGateReport.of(metrics, chain(*source_violations))


def find_gate_violations(
    patients: DataFrame, encounters: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return records that would fail the gate: encounters with multiple claims and patients with no encounters."""
    multi_claim_encounters = encounters.join(
        hint_build_side(find_duplicate_keys(claims, "encounter_id")), "encounter_id"
    ).select(
        lit("fact_encounter_rows").alias("check_name"),
        col("encounter_id").alias("record_id"),
        col("occurrences").alias("related_rows"),
    )
    patients_without_encounters = patients.join(
        encounters.select("patient_id").distinct(), "patient_id", "left_anti"
    ).select(
        lit("journey_rows").alias("check_name"),
        col("patient_id").alias("record_id"),
        lit(0).cast("long").alias("related_rows"),
    )
    return multi_claim_encounters.unionByName(patients_without_encounters)
