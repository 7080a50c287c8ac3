"""Test that synthetic tables have the expected distributions and are independent of partitioning."""

import math

import numpy as np
import pandas as pd
import pytest

from caretrail.operators import synthetic
from caretrail.sources.schemas import ENTITIES
from tests.datasets import EDGE_CASE_STRINGS, make_patient
from tests.support import assert_results_equal, settings

HOUR = pd.Timedelta(hours=1)
ENCOUNTER_TYPES = ("outpatient", "emergency", "inpatient")


@pytest.fixture(scope="module")
def made(spark):
    tables = synthetic.sources(spark, patient_count=30_000, seed=123)
    assert [tables[entity.table].schema.toNullable() for entity in ENTITIES] == [
        e.schema for e in ENTITIES
    ]
    patients, encounters, labs, claims = (
        df.toArrow().to_pandas() for df in tables.values()
    )
    encounters["hours"] = (
        encounters.discharge_datetime - encounters.admit_datetime
    ) / HOUR
    return patients, encounters.merge(patients, validate="many_to_one"), labs, claims


def assert_mean(values, expected):
    assert abs(values.mean() - expected) <= 5 * values.std() / math.sqrt(len(values))


def assert_proportions(values, weights):
    assert set(values) == set(weights)
    for value, weight in weights.items():
        assert_mean(values == value, weight)


def test_patients_match_expected_distributions(made):
    patients = made[0]
    assert sorted(patients.patient_id) == [
        f"PAT-{number:06d}" for number in range(1, 30_001)
    ]
    assert_proportions(patients.sex, {"F": 0.53, "M": 0.47})
    cities = ("Sao Paulo", "Campinas", "Santos", "Sorocaba", "Guarulhos", "Osasco")
    assert_proportions(patients.city, dict.fromkeys(cities, 1 / 6))
    assert_proportions(
        patients.risk_segment,
        {"low": 0.42, "moderate": 0.34, "high": 0.18, "complex": 0.06},
    )
    age_days = (
        pd.Timestamp("2026-01-01") - pd.to_datetime(patients.birth_date)
    ).dt.days
    assert set(age_days) == {int(age * 365.25) for age in range(97)}
    assert_mean(
        age_days / 365.25,
        np.random.default_rng(0).normal(56, 22, 10**6).clip(0, 96).mean(),
    )
    registration_offset_days = (
        pd.to_datetime(patients.registered_date) - pd.Timestamp("2024-01-01")
    ).dt.days
    assert set(registration_offset_days) == set(range(650))


@pytest.mark.parametrize(
    "segment, extra_visits, type_shares, stay_factor",
    [
        ("low", 1.5, (0.76, 0.18, 0.06), 0.85),
        ("moderate", 2.3, (0.62, 0.26, 0.12), 1.0),
        ("high", 3.5, (0.48, 0.32, 0.20), 1.25),
        ("complex", 5.0, (0.34, 0.35, 0.31), 1.55),
    ],
)
def test_utilization_and_length_of_stay_depend_on_risk_segment(
    made, segment, extra_visits, type_shares, stay_factor
):
    rng, sample_size = np.random.default_rng(0), 10**6
    encounters = made[1].query("risk_segment == @segment")
    expected_visits = np.minimum(1 + rng.poisson(extra_visits, sample_size), 10)
    assert_mean(encounters.groupby("patient_id").size(), expected_visits.mean())
    assert_proportions(
        encounters.encounter_type, dict(zip(ENCOUNTER_TYPES, type_shares))
    )
    expected_hours = {
        "outpatient": rng.normal(1.2, 0.4, sample_size).clip(0.3, 6),
        "emergency": (stay_factor * rng.normal(7.5, 3, sample_size)).clip(1, 36),
        "inpatient": (stay_factor * rng.gamma(2.4, 34, sample_size)).clip(12, 720),
    }
    for encounter_type, hours in encounters.groupby("encounter_type").hours:
        assert_mean(hours, expected_hours[encounter_type].mean())
        assert_mean(hours > np.quantile(expected_hours[encounter_type], 0.9), 0.1)


def test_visits_are_scheduled_after_last_live_discharge(made):
    encounters = made[1].sort_values("encounter_id")
    assert (
        encounters.encounter_id.is_unique and encounters.patient_id.nunique() == 30_000
    )
    died = encounters.discharge_disposition == "death"
    assert set(encounters[died].encounter_type) == {"inpatient"}
    assert_mean(
        died[
            (encounters.encounter_type == "inpatient")
            & (encounters.risk_segment == "complex")
        ],
        0.045,
    )
    assert_proportions(
        encounters[~died].discharge_disposition,
        {"home": 0.78, "home_health": 0.14, "transfer": 0.08},
    )
    service_line_weights = dict(
        primary_care=0.30,
        cardiology=0.17,
        oncology=0.08,
        orthopedics=0.12,
        emergency=0.22,
        surgery=0.11,
    )
    assert_proportions(
        encounters.query("encounter_type != 'emergency'").service_line,
        service_line_weights,
    )
    assert set(encounters.query("encounter_type == 'emergency'").service_line) == {
        "emergency"
    }

    patient_ids = encounters.patient_id
    live_discharges = encounters.discharge_datetime.mask(died)
    last_live_discharge = (
        live_discharges.groupby(patient_ids).ffill().groupby(patient_ids).shift()
    )
    gap_hours = (encounters.admit_datetime - last_live_discharge).dropna() / HOUR
    assert set(gap_hours) == {
        24 * days + hours for days in range(7, 95) for hours in range(7, 22)
    }
    start_offset_hours = (
        encounters.admit_datetime[last_live_discharge.isna()]
        - pd.Timestamp("2025-01-01")
    ) / HOUR
    assert set(start_offset_hours) == {
        24 * days + hours for days in range(120) for hours in range(7, 22)
    }


def test_lab_values_match_result_status_ranges(made):
    _, encounters, labs, _ = made
    assert labs.lab_order_id.is_unique and len(labs.merge(encounters)) == len(labs)
    assert_proportions(
        labs.result_status,
        {"normal": 0.73, "high": 0.14, "low": 0.10, "critical": 0.03},
    )
    order_counts = encounters.encounter_id.map(labs.encounter_id.value_counts()).fillna(
        0
    )
    for encounter_type, mean in zip(ENCOUNTER_TYPES, (1.0, 2.2, 4.0)):
        assert_mean(order_counts[encounters.encounter_type == encounter_type], mean)
        assert_mean(
            order_counts[encounters.encounter_type == encounter_type] == 0,
            math.exp(-mean),
        )
    glucose = labs.query("lab_test == 'glucose'").groupby("result_status").result_value
    ranges = {
        "normal": (70, 140),
        "low": (24.5, 59.5),
        "high": (154, 280),
        "critical": (280, 560),
    }
    for status, (low, high) in ranges.items():
        assert glucose.get_group(status).between(low, high).all()
        assert_mean(glucose.get_group(status), (low + high) / 2)


def test_claims_are_priced_by_encounter_type_and_length_of_stay(made):
    claims = made[3].merge(made[1], validate="one_to_one")
    assert claims.claim_id.is_unique and len(claims) == len(made[1]) == len(made[3])
    assert_proportions(
        claims.payer,
        {"commercial": 0.48, "medicare": 0.27, "medicaid": 0.18, "self_pay": 0.07},
    )
    assert_mean(claims.denied_flag, 0.055)
    base_prices = dict(zip(ENCOUNTER_TYPES, (180, 1200, 9500)))
    hourly_rate = (
        claims.allowed_amount - claims.encounter_type.map(base_prices)
    ) / claims.hours
    assert hourly_rate.between(44.98, 190.02).all()
    assert_mean(hourly_rate, 117.5)


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    patients = synthetic.patients(spark, 200)
    encounters = synthetic.encounters(patients).toArrow()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_results_equal(synthetic.encounters(patients.repartition(5)), encounters)
    assert not synthetic.patients(spark, 200, seed=43).exceptAll(patients).isEmpty()


def test_encounter_ids_are_unique_for_arbitrary_patient_ids(tables_of):
    patient_ids = (
        *EDGE_CASE_STRINGS,
        "PAT-1",
        "PAT-01",
        "PAT-10",
        "pat-1",
        "PAT-1\n",
        "PAT-",
        "1",
        "049",
    )
    tables = tables_of(
        src_patients=[
            make_patient(patient_id, risk="unheard of") for patient_id in patient_ids
        ]
    )
    encounters = synthetic.encounters(tables["src_patients"]).toArrow().to_pandas()
    assert set(encounters.patient_id) == set(patient_ids)
    assert (
        encounters.encounter_id.is_unique
        and encounters.encounter_id.str.fullmatch("ENC-[0-9]+").all()
    )
