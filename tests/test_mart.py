"""Tests for mart tables and reports against manually calculated values."""

from datetime import date

import pytest

from caretrail.functions.rules import BusinessRules
from caretrail.operators import reports
from caretrail.operators.mart import DerivedMart
from tests.datasets import make_claim, parse_date, make_encounter, make_patient
from tests.support import collect_rows, settings


def test_encounter_facts(boundary):
    facts_df = DerivedMart(boundary)["fact_encounter"].orderBy("encounter_id")
    assert collect_rows(
        facts_df, "length_of_stay_hours", "allowed_amount", "denied_flag"
    ) == [
        (1.2, 250.5, 0),
        (6.0, 1800.0, 1),
        (1.0, 0.0, 0),
        (4.0, 1500.25, 0),
        (72.0, 15000.0, 0),
        (1.0, 200.0, 0),
        (240.0, 44000.0, 0),
        (1.5, 1000.0, 0),
        (1.0, 44000.0, 0),
        (2.0, 999.99, 0),
    ]


def test_readmission_window_boundaries(boundary):
    readmissions_df = DerivedMart(boundary)["mart_readmission_30d"].orderBy(
        "encounter_id"
    )
    assert collect_rows(
        readmissions_df, "encounter_id", "next_encounter_id", "readmitted_30d"
    ) == [
        ("E01", "E02", 1),  # 1-day gap
        ("E02", "E03", 1),  # 30-day gap
        ("E03", "E04", 0),  # 31-day gap
        (
            "E04",
            "E05",
            0,
        ),  # Same day; only the next encounter is considered, so E06 is ignored
        ("E05", "E06", 1),  # Outpatient encounters count as readmissions
        ("E06", None, 0),
        ("E07", "E08", 0),  # Next encounter starts before discharge
        ("E08", None, 0),
        ("E09", "E10", 0),  # Same-day ties are broken by encounter ID
        ("E10", None, 0),
    ]


def test_patient_journeys(boundary):
    journeys = collect_rows(
        DerivedMart(boundary)["mart_patient_journey"].orderBy("patient_id")
    )
    assert [row[:7] for row in journeys] == [
        (
            "P1",
            56,
            "F",
            "Santos",
            "low",
            parse_date("2025-01-01"),
            parse_date("2025-03-20"),
        ),
        (
            "P2",
            64,
            "M",
            "Osasco",
            "high",
            parse_date("2025-01-10"),
            parse_date("2025-01-20"),
        ),
        (
            "P3",
            0,
            "F",
            "Campinas",
            "moderate",
            parse_date("2025-02-10"),
            parse_date("2025-02-10"),
        ),
    ]
    assert [row[7:] for row in journeys] == [
        (6, 2, 1, 3, 3.55, 18750.75, 3, 2, 1, 3, 0, 1),
        (2, 0, 1, 1, 10.06, 45000.0, 2, 1, 0, 0, 1, 1),
        (2, 1, 0, 1, 0.13, 44999.99, 0, 0, 0, 0, 0, 0),
    ]


def test_reports_are_sorted(boundary):
    mart = DerivedMart(boundary)
    journeys_df = mart["mart_patient_journey"]
    assert collect_rows(
        reports.readmission_by_service_line(mart["mart_readmission_30d"])
    ) == [
        ("primary_care", 2, 1, 0.5),
        ("cardiology", 3, 1, 0.3333),
        ("emergency", 3, 1, 0.3333),
        ("oncology", 1, 0, 0.0),
        ("surgery", 1, 0, 0.0),
    ]
    assert collect_rows(
        reports.monthly_volume_cost(mart["fact_encounter"], mart["dim_date"])
    )[3:8] == [
        ("2025-01", "surgery", 1, 44000.0),
        ("2025-02", "cardiology", 1, 0.0),
        ("2025-02", "emergency", 1, 999.99),
        ("2025-02", "primary_care", 1, 44000.0),
        ("2025-03", "cardiology", 2, 15200.0),
    ]
    assert collect_rows(reports.high_utilizers(journeys_df), "patient_id") == [
        ("P2",),
        ("P1",),
    ]
    assert collect_rows(
        reports.top_high_utilizers(journeys_df, limit=1), "patient_id"
    ) == [("P2",)]
    assert collect_rows(reports.top_readmitted_patients(journeys_df), "patient_id") == [
        ("P1",)
    ]


def test_business_rules_are_configurable(boundary):
    rules = BusinessRules(
        date(2030, 1, 1),
        0,
        31,
        abnormal_statuses=("HIGH",),
        min_encounters=7,
        min_cost=44000,
    )
    journeys_df = DerivedMart(boundary, rules)["mart_patient_journey"].orderBy(
        "patient_id"
    )
    assert collect_rows(
        journeys_df,
        "age_years",
        "readmission_events",
        "abnormal_lab_orders",
        "high_utilizer_flag",
    ) == [
        (60, 5, 0, 0),
        (68, 0, 1, 1),
        (4, 1, 0, 1),
    ]


def test_rounds_half_away_from_zero(tables_of):
    tables = tables_of(
        src_encounters=[
            make_encounter("E1", "P1", "2025-01-01 00:00:00", "2025-01-01 00:00:18"),
            make_encounter("E2", "P1", "2025-01-01 00:00:18", "2025-01-01 00:00:00"),
            make_encounter(
                "E3", "P1", "2025-01-01 00:00:00.000001", "2025-01-01 00:00:18"
            ),
        ],
        src_claims=[
            make_claim("C1", "E1", "P1", 1.005),
            make_claim("C2", "E2", "P1", -2.675),
            make_claim("C3", "E3", "P1", 0.004),
        ],
    )
    facts_df = DerivedMart(tables)["fact_encounter"].orderBy("encounter_id")
    assert collect_rows(facts_df, "length_of_stay_hours", "allowed_amount") == [
        (0.01, 1.01),
        (-0.01, -2.68),
        (0.0, 0.0),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_overflow_raises_regardless_of_ansi_mode(spark, tables_of, ansi):
    tables = tables_of(
        src_patients=[make_patient("P1")],
        src_encounters=[make_encounter("E1", "P1", "2025-01-01")],
        src_claims=[make_claim("C1", "E1", "P1", 1e40)],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="Too large to add up"
    ):
        DerivedMart(tables)["mart_patient_journey"].collect()


def test_encounter_with_many_claims_produces_one_row_per_claim(
    spark, tables_of, as_if_large
):
    encounters = [
        make_encounter("E1", "P1", "2025-01-10", "2025-01-09"),
        make_encounter("E2", "P1", "2025-06-01"),
    ]
    claims_df = spark.range(250_001).selectExpr(
        "'E1' AS encounter_id", "0.01D AS allowed_amount", "0 AS denied_flag"
    )
    mart = DerivedMart(
        {
            **tables_of(src_patients=[make_patient("P1")], src_encounters=encounters),
            "src_claims": claims_df,
        }
    )
    readmission_counts_df = (
        mart["mart_readmission_30d"]
        .groupBy("encounter_id", "next_encounter_id", "readmitted_30d")
        .count()
    )
    assert set(collect_rows(readmission_counts_df)) == {
        ("E1", "E1", 1, 250_000),
        ("E1", "E2", 0, 1),
        ("E2", None, 0, 1),
    }
    totals = collect_rows(
        mart["mart_patient_journey"],
        "total_encounters",
        "total_cost",
        "readmission_events",
    )
    assert totals == [(250_002, 2500.01, 250_000)]


def test_length_of_stay_ignores_daylight_saving_time(tables_of):
    tables = tables_of(
        src_encounters=[
            make_encounter("E1", "P1", "2025-03-09 01:30", "2025-03-09 02:30")
        ]
    )
    assert collect_rows(
        DerivedMart(tables)["fact_encounter"], "length_of_stay_hours"
    ) == [(1.0,)]


def test_future_birth_date_produces_zero_or_negative_age(tables_of):
    tables = tables_of(
        src_patients=[
            make_patient("P1", "2026-12-31"),
            make_patient("P2", "2090-01-02"),
        ]
    )
    assert sorted(collect_rows(DerivedMart(tables)["dim_patient"], "age_years")) == [
        (-64,),
        (0,),
    ]


def test_dim_date_week_one_starts_on_first_monday(tables_of):
    tables = tables_of(
        src_encounters=[make_encounter("E1", "P1", "2000-01-01", "2030-12-31")]
    )
    date_rows = collect_rows(DerivedMart(tables)["dim_date"])
    assert (
        len(date_rows) == (parse_date("2030-12-31") - parse_date("2000-01-01")).days + 1
    )
    assert all(
        date_parts == [d.year, d.month, int(f"{d:%W}"), f"{d:%Y-%m}"]
        for d, *date_parts in date_rows
    )


def test_dim_date_contains_only_start_date_when_range_is_inverted(tables_of):
    encounters = [
        make_encounter("E1", "P1", "2025-05-01", "2025-04-01"),
        make_encounter("E2", "P1", "2025-06-01", "2025-04-02"),
    ]
    mart = DerivedMart(tables_of(src_encounters=encounters))
    assert collect_rows(mart["dim_date"], "calendar_date") == [
        (parse_date("2025-05-01"),)
    ]
    assert collect_rows(
        reports.monthly_volume_cost(mart["fact_encounter"], mart["dim_date"])
    ) == [("2025-05", "surgery", 1, 0.0)]
