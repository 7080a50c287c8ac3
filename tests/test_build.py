"""Tests for the quality gate, the full build and build restarts."""

import shutil

import pytest
from pyspark.sql.functions import assert_true, col, lit
from caretrail.operators.gate import (
    QualityGateError,
    check_invariants,
    run_quality_gate,
)
from caretrail.operators.mart import MART_TABLES, DerivedMart
from caretrail.store import Store
from tests import datasets
from tests.datasets import make_claim, make_lab_order, make_patient

BOUNDARY_COUNTS = dict(zip(MART_TABLES, (3, 10, 5, 9, 3, 79, 10, 5, 10, 3)))


def boundary_sources_with_row(table_name, row):
    rows_by_table = datasets.make_boundary_dataset()
    rows_by_table[table_name].append(row)
    return rows_by_table


def get_first_failed_check(report):
    with pytest.raises(QualityGateError) as exc_info:
        report.enforce()
    return exc_info.value.check.check_name


BROKEN_SOURCES = {
    "patients_loaded": {},
    "encounter_volume": {"src_patients": [make_patient("P1")]},
    "fact_encounter_rows": boundary_sources_with_row(
        "src_claims", make_claim("C99", "E01", "P1", 1.0)
    ),
    "journey_rows": boundary_sources_with_row("src_patients", make_patient("P4")),
    "primary_key:src_patients.patient_id": boundary_sources_with_row(
        "src_patients", make_patient("P1")
    ),
    "required:src_patients.city": boundary_sources_with_row(
        "src_patients", make_patient("P4", city=None)
    ),
    "foreign_key:src_lab_orders.encounter_id": boundary_sources_with_row(
        "src_lab_orders", make_lab_order("L9", "E99", "P1", "2025-01-01")
    ),
}


@pytest.mark.parametrize("check_name", BROKEN_SOURCES)
def test_invalid_sources_fail_expected_check(tables_of, check_name):
    assert (
        get_first_failed_check(
            run_quality_gate(DerivedMart(tables_of(**BROKEN_SOURCES[check_name])))
        )
        == check_name
    )


def test_quality_gate_validates_built_tables(boundary):
    mart = dict(DerivedMart(boundary))
    missing_patient_mart = {
        **mart,
        "dim_patient": mart["dim_patient"].where("patient_id <> 'P1'"),
    }
    invalid_flags_mart = {
        **mart,
        "mart_readmission_30d": mart["mart_readmission_30d"].withColumn(
            "readmitted_30d", lit(2)
        ),
    }
    assert (
        get_first_failed_check(check_invariants(missing_patient_mart))
        == "dim_patient_rows"
    )
    assert (
        get_first_failed_check(check_invariants(invalid_flags_mart))
        == "readmission_flags"
    )


class FailingStore(Store):
    """A store that simulates a task failure while writing the readmission table."""

    def write(self, name, df):
        if name == "mart_readmission_30d":
            df = df.where(
                assert_true(col("next_encounter_id").isNotNull(), "disk lost").isNull()
            )
        return super().write(name, df)
