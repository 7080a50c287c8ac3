"""Tests for CSV extract ingestion and report export."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from caretrail.operators.gate import QualityGateError
from caretrail.operators.mart import DerivedMart
from caretrail.plans.export import export_reports, write_reports
from caretrail.plans.load import get_extract_path, load_extracts
from caretrail.queries.jobs import report_export
from caretrail.sources.csv_files import write_csv
from caretrail.sources.schemas import ENTITIES
from tests.datasets import (
    EDGE_CASE_STRINGS,
    make_claim,
    make_encounter,
    make_lab_order,
    make_patient,
)
from tests.support import assert_results_equal, collect_rows, settings, write_tables


def read_records_by_file(folder):
    files = sorted(Path(folder).glob("*.csv"))
    return [
        list(csv.reader(file.read_bytes().decode().splitlines(keepends=True)))
        for file in files
    ]


def test_csv_round_trip_preserves_all_values(store, tables_of, tmp_path):
    timestamps = ("2025-03-09 02:30:00", "2025-03-09 02:30:00.500000")
    tables = tables_of(
        src_patients=[
            make_patient(text, "0001-01-01", city=text) for text in EDGE_CASE_STRINGS
        ],
        src_encounters=[
            make_encounter(text, text, *timestamps, code=text, outcome=text)
            for text in EDGE_CASE_STRINGS
        ],
        src_lab_orders=[
            make_lab_order(text, text, text, timestamps[0], text * 2000, value=1e-7)
            for text in EDGE_CASE_STRINGS
        ],
        src_claims=[
            make_claim(text, text, text, 123456789.125, denied=-9)
            for text in EDGE_CASE_STRINGS
        ],
    )
    for entity in ENTITIES:
        write_csv(tables[entity.table], get_extract_path(tmp_path, entity))
    assert (
        tuple(read_records_by_file(tmp_path / "src_encounters.csv")[0][1][4:6])
        == timestamps
    )

    for _ in range(2):
        load_extracts(store, tmp_path)
    for entity in ENTITIES:
        assert_results_equal(store[entity.table], tables[entity.table])


def test_invalid_records_and_their_child_records_are_quarantined(store, tmp_path):
    # Synthetic extracts with intentional data quality errors.
    encounter_fields = (
        "inpatient,surgery,2025-01-01 08:00:00,2025-01-02 08:00:00,I10,home"
    )
    extracts = {
        "src_patients": [
            'P1,1970-01-01,F,"",low,2024-01-01',
            "P2,1970-01-01,F,,low,2024-01-01",
            "P3,1970-02-30,F,Santos,low,2024-01-01",
            "P4,1970-01-01,F,Santos,low,2024-01-01",
            "P4,1971-01-01,M,Osasco,low,2024-01-01",
            "P5,1970-01-01,F,Santos,low,2024-01-01,surplus",
            "P6,1970-01-01",
        ],
        "src_encounters": [f"E1,P1,{encounter_fields}", f"E2,P4,{encounter_fields}"],
        "src_lab_orders": [
            "L1,E1,P1,2025-01-01 08:00:00,crp,1e999,high",
            "L2,E2,P1,2025-01-01 08:00:00,crp,1,low",
        ],
        "src_claims": [
            "C1,E1,P1,medicare,10.5,0",
            "C2,E1,P1,medicare,10d,0",
            "C3,E1,p1,medicare,1,0",
        ],
    }
    for entity in ENTITIES:
        lines = [",".join(entity.columns), *extracts[entity.table]]
        Path(get_extract_path(tmp_path, entity)).write_text("\n".join(lines))

    load_extracts(store, tmp_path)
    assert [collect_rows(store[e.table], e.key) for e in ENTITIES] == [
        [("P1",)],
        [("E1",)],
        [],
        [("C1",)],
    ]
    assert sorted(
        row
        for e in ENTITIES
        for row in collect_rows(store[f"quarantine_{e.table}"], e.key, "reason")
    ) == [
        ("C2", "bad_value"),
        ("C3", "unknown_patient"),
        ("E2", "unknown_patient"),
        ("L1", "bad_value"),
        ("L2", "unknown_encounter"),
        ("P2", "null_value"),
        ("P3", "bad_value"),
        ("P4", "repeated_key"),
        ("P4", "repeated_key"),
        ("P5", "malformed_record"),
        ("P6", "malformed_record"),
    ]


def test_rejects_extract_with_swapped_columns(store, tmp_path):
    (tmp_path / "src_patients.csv").write_text(
        "patient_id,birth_date,city,sex,risk_segment,registered_date\n"
    )
    with pytest.raises(Exception, match="header"):
        load_extracts(store, tmp_path)
    assert not store


def test_export_builds_missing_mart_once(store, boundary, tables_of, tmp_path):
    output_dir = tmp_path / "reports"
    with pytest.raises(QualityGateError):
        export_reports(store, output_dir, tables_of())
    assert not output_dir.exists()

    export_reports(store, output_dir, boundary)
    report_dirs = export_reports(store, output_dir, tables_of())
    assert store.release == 1 and report_dirs == {
        name: f"{output_dir}/{name}.csv" for name in report_dirs
    }
    assert [
        sum(len(file) - 1 for file in read_records_by_file(report_dir))
        for report_dir in report_dirs.values()
    ] == [3, 5, 2]
    assert read_records_by_file(report_dirs["readmission_by_service_line"])[0][:2] == [
        ["service_line", "index_encounters", "readmissions_30d", "readmission_rate"],
        ["primary_care", "2", "1", "0.5"],
    ]


def test_export_is_sorted_and_overwrites_only_on_success(
    spark, messy, boundary, tmp_path
):
    def read_column(name):
        files = read_records_by_file(tmp_path / "high_utilizers.csv")
        return [
            record[header.index(name)]
            for header, *records in files
            for record in records
        ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_reports(spark, DerivedMart(messy), tmp_path)
    costs = list(map(float, read_column("total_cost")))
    assert len(
        read_records_by_file(tmp_path / "high_utilizers.csv")
    ) > 2 and costs == sorted(costs, reverse=True)

    unrelated_files = [
        tmp_path / "budget.csv",
        tmp_path / "high_utilizers.csv" / "notes.txt",
    ]
    for file in unrelated_files:
        file.write_text("keep me")
    write_reports(spark, DerivedMart(boundary), tmp_path)
    assert read_column("patient_id") == ["P2", "P1"] and all(
        file.read_text() == "keep me" for file in unrelated_files
    )

    snapshot = {
        file: file.is_file() and file.read_bytes() for file in tmp_path.rglob("*")
    }
    mart = dict(DerivedMart(messy))
    failing_col = raise_error("disk lost").cast("string")
    mart["mart_readmission_30d"] = mart["mart_readmission_30d"].withColumn(
        "service_line", failing_col
    )
    with pytest.raises(Exception, match="disk lost"):
        write_reports(spark, mart, tmp_path)
    assert {
        file: file.is_file() and file.read_bytes() for file in tmp_path.rglob("*")
    } == snapshot


def test_empty_report_includes_header(spark, tmp_path):
    rows = {
        "src_patients": [make_patient("P1")],
        "src_encounters": [make_encounter("E1", "P1", "2025-01-01")],
    }
    reports = {
        name: rest
        for name, *rest in collect_rows(
            report_export(spark, write_tables(tmp_path, rows))
        )
    }
    header, _ = reports["patient_journey"]
    assert header.startswith("patient_id,age_years,") and header.count(",") == 18
    assert reports["high_utilizers"] == [header, 0]


def test_large_partition_is_split_into_ordered_files(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1), str(tmp_path / "ids"))
    files = read_records_by_file(tmp_path / "ids")
    assert len(files) == 2 and all(file[0] == ["id"] for file in files)
    assert [int(value) for file in files for [value] in file[1:]] == list(
        range(600_000)
    )
