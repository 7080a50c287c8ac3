"""Tests that compare approximate aggregations and samples with exact results."""

import numpy as np
import pandas as pd
import pytest

from caretrail.operators import estimates
from caretrail.queries import quality, utilization
from caretrail.sources.folder import InputFolder
from tests.support import assert_results_equal, collect_rows, run_reference_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, sample_data, messy_dir, empty_dir):
    return {
        "sample": str(sample_data / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }[request.param]


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_estimate_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_percentiles(approx_percentiles, probabilities, values):
    for estimate, probability in zip(approx_percentiles, probabilities, strict=True):
        assert (values == estimate).any()
        assert (values < estimate).mean() <= probability + 0.002 and (
            values <= estimate
        ).mean() >= probability - 0.002


def test_approx_distinct_patients(spark, data_dir):
    encounters = table(data_dir, "src_encounters")
    months = encounters.admit_datetime.dt.to_period("M").astype(str)
    encounters_by_period = pd.concat(
        encounters.assign(period=period) for period in (months, months.str[:4], "all")
    )
    exact = encounters_by_period.groupby(["period", "service_line"]).patient_id.agg(
        ["size", "nunique"]
    )
    actual = collect_rows(utilization.approx_distinct_patients(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == exact["size"].to_dict()
    for period, service_line, _, patient_count in actual:
        assert patient_count >= 1
        assert_estimate_close(patient_count, exact["nunique"][period, service_line])


def test_approx_stay_cost_percentiles(spark, data_dir):
    groups = (
        run_reference_sql("fact_encounter", data_dir)
        .to_pandas()
        .groupby(["service_line", "encounter_type"])
    )
    actual = collect_rows(utilization.approx_stay_cost_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == groups.size().to_dict()
    for row in actual:
        assert_percentiles(
            row[3:6], (0.5, 0.9, 0.99), groups.get_group(row[:2]).length_of_stay_hours
        )
        assert_percentiles(
            row[6:], (0.5, 0.9, 0.99), groups.get_group(row[:2]).allowed_amount
        )


def test_approx_lab_percentiles(spark, data_dir):
    labs = table(data_dir, "src_lab_orders")
    groups = labs.groupby(
        ["lab_test", labs.order_datetime.dt.to_period("M").astype(str)]
    ).result_value
    actual = collect_rows(utilization.approx_lab_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == groups.size().to_dict()
    for row in actual:
        assert_percentiles(row[3:], (0.025, 0.5, 0.975), groups.get_group(row[:2]))


def test_approx_heavy_keys(spark, data_dir):
    actual = collect_rows(quality.approx_heavy_keys(spark, data_dir))
    for table_name in ("src_encounters", "src_lab_orders", "src_claims"):
        patient_ids = table(data_dir, table_name).patient_id
        frequencies = patient_ids.value_counts(normalize=True)
        heavy_hitters = {row[1]: row[2:] for row in actual if row[0] == table_name}
        assert (
            set(frequencies[frequencies >= 0.01].index)
            <= set(heavy_hitters)
            <= set(frequencies[frequencies >= 0.005].index)
        )
        for patient_id, (row_count, total_rows) in heavy_hitters.items():
            assert (
                total_rows == len(patient_ids)
                and abs(row_count / total_rows - frequencies[patient_id]) <= 0.005
            )


def test_source_profile(spark, data_dir):
    actual = collect_rows(quality.source_profile(spark, data_dir))
    assert len(actual) == 19
    for (
        table_name,
        column,
        row_count,
        blank_count,
        max_length,
        distinct_count,
    ) in actual:
        values = pd.read_parquet(f"{data_dir}/{table_name}.parquet", columns=[column])[
            column
        ].tolist()
        assert (row_count, blank_count) == (
            len(values),
            sum(not value.strip(" ") for value in values),
        )
        assert max_length == max(map(len, values), default=0)
        assert_estimate_close(distinct_count, len(set(values)))


def test_audit_sample(spark, data_dir):
    sample = quality.audit_sample(spark, data_dir).toArrow()
    assert_results_equal(
        estimates.sample_claims_for_audit(
            InputFolder(spark, data_dir)["src_claims"].repartition(5)
        ),
        sample,
    )
    sampled_claims = sample.to_pandas().set_index("claim_id", verify_integrity=True)
    for payer, claims in (
        table(data_dir, "src_claims").sort_values("claim_id").groupby("payer")
    ):
        positions = np.flatnonzero(claims.claim_id.isin(sampled_claims.index))
        assert len(positions) == min(50, len(claims))
        assert sampled_claims[
            sampled_claims.payer == payer
        ].weight.sum() == pytest.approx(len(claims))
        assert len(claims) < 200 or 0.3 < positions.mean() / len(claims) < 0.7
