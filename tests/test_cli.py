"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from caretrail.cli import main
from caretrail.plans.load import get_extract_path
from caretrail.sources.csv_files import write_csv
from caretrail.sources.schemas import ENTITIES
from caretrail.store import Store
from tests.datasets import make_encounter, make_message, make_patient
from tests.support import write_table, write_tables


def parse_cli_output(capsys):
    return dict(line.split() for line in capsys.readouterr().out.splitlines())


def test_build_export_and_sql_commands(spark, boundary_dir, tmp_path, capsys):
    mart_dir = str(tmp_path / "mart")
    reports_dir = str(tmp_path / "reports")
    assert main(["build", "--sources", boundary_dir, "--mart", mart_dir]) == 0
    counts = parse_cli_output(capsys)
    assert len(counts) == 10 and counts["dim_date"] == "79"

    assert main(["export", "--mart", mart_dir, "--output", reports_dir]) == 0
    export_dirs = parse_cli_output(capsys)
    assert list(export_dirs) == [
        "patient_journey",
        "readmission_by_service_line",
        "high_utilizers",
    ]
    assert all(
        any(Path(export_dir).glob("*.csv")) for export_dir in export_dirs.values()
    )

    assert (
        main(
            [
                "sql",
                "--mart",
                mart_dir,
                "SELECT max(total_cost) FROM mart_patient_journey",
            ]
        )
        == 0
    )
    assert "45000.0" in capsys.readouterr().out


def test_failed_build_reports_first_failed_check(spark, tmp_path, capsys):
    sources_dir = write_tables(tmp_path, {"src_patients": [make_patient("P1")]})
    mart_dir = str(tmp_path / "mart")
    assert main(["build", "--sources", sources_dir, "--mart", mart_dir]) == 1
    assert (
        "check encounter_volume failed: observed 0, expected 1"
        in capsys.readouterr().err
    )
    assert main(["check", "--mart", mart_dir]) == 1
    assert "nothing has been published" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, boundary_dir, tmp_path):
    output_dir = str(tmp_path / "timeline")
    assert (
        main(
            [
                "query",
                "patient_timeline",
                "--data",
                boundary_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 25


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("build --sources {0}/nowhere --mart {0}/mart", "Path does not exist"),
        (
            "stream readmissions --inbox {0}/inbox --store {0}/store",
            "needs the loaded source tables",
        ),
    ],
)
def test_user_error_is_reported_on_one_line(
    spark, tmp_path, capsys, command, complaint
):
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    [line] = capsys.readouterr().err.splitlines()
    assert complaint in line


@pytest.mark.exhaustive
def test_end_to_end_load_refresh_and_streaming(spark, boundary, tmp_path, capsys):
    def run_cli(command):
        capsys.readouterr()
        assert main([arg.format(tmp_path) for arg in command.split()]) == 0

    for entity in ENTITIES:
        write_csv(boundary[entity.table], get_extract_path(tmp_path, entity))
    encounter_messages = [
        make_message(1, "2026-01-01", make_encounter("E11", "P3", "2025-02-20"))
    ]
    write_tables(tmp_path, {"feed_encounters": encounter_messages})
    (tmp_path / "feed_encounters").mkdir()
    write_table(
        tmp_path / "feed_encounters" / "first.parquet",
        "feed_encounters",
        encounter_messages,
    )

    run_cli("load --extracts {0} --store {0}/sources")
    run_cli("build --sources {0}/sources --mart {0}/mart")
    for command in ("refresh", "rebuild"):
        run_cli(command + " --feeds {0} --mart {0}/mart --audit {0}/audit")
        assert parse_cli_output(capsys)["fact_encounter"] == "11"
    run_cli("check --mart {0}/mart")

    run_cli("stream encounters --inbox {0} --store {0}/live --sources {0}/sources")
    run_cli("merge --feeds {0} --store {0}/sources")
    run_cli("compact --store {0}/sources")
    assert [
        Store(spark, tmp_path / name)["src_encounters"].count()
        for name in ("live", "sources")
    ] == [11, 11]
    run_cli("unused --store {0}/sources")
    assert len(capsys.readouterr().out.splitlines()) == 8
