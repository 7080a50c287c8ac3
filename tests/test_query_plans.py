"""Test physical plan properties that determine query performance on large tables."""

import re
from pathlib import Path

import pytest

from caretrail.operators.mart import billed_encounters, patient_costs
from caretrail.queries import journeys, mart, synthetic, utilization
from caretrail.queries.catalog import QUERIES
from tests.support import get_query_plan

MODULES = {module.__name__ for module in (mart, journeys, utilization, synthetic)}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query.__module__ in MODULES]
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, boundary_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_query_plan(QUERIES[name](spark, boundary_dir)),
    )


def test_readmission_report_prunes_unused_columns(spark, boundary_dir):
    plan = get_query_plan(
        mart.readmission_by_service_line(spark, boundary_dir), "formatted"
    )
    scanned_columns = {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    }
    assert scanned_columns == {
        frozenset(
            {
                "encounter_id",
                "patient_id",
                "service_line",
                "admit_datetime",
                "discharge_datetime",
            }
        ),
        frozenset(
            {"encounter_id", "service_line", "admit_datetime", "discharge_datetime"}
        ),
        frozenset({"encounter_id"}),
    }


def test_patient_journey_shuffles_encounters_claim_totals_and_lab_totals_once_each(
    spark, boundary_dir
):
    assert (
        get_query_plan(mart.mart_patient_journey(spark, boundary_dir)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


@pytest.mark.parametrize(
    "name",
    ["table_counts", "quality_checks", "top_high_utilizers", "service_line_outcomes"],
)
def test_reports_on_large_inputs_prune_columns_without_materializing(
    spark, messy_dir, as_if_large, name
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    plan = get_query_plan(QUERIES[name](spark, messy_dir), "formatted")
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert not re.search(
        "ReadSchema: .*primary_diagnosis_code|Cartesian|NestedLoop", plan
    )


def test_skewed_patient_is_partitioned_by_slice_without_materializing(
    spark, messy_dir, as_if_large
):
    assert re.search(
        r"hashpartitioning\(patient_id#\d+, _slice",
        get_query_plan(mart.top_high_utilizers(spark, messy_dir)),
    )


def test_patient_costs_avoids_window_functions(messy, as_if_large):
    costs = patient_costs(
        messy["src_patients"],
        billed_encounters(messy["src_encounters"], messy["src_claims"]),
    )
    plan = get_query_plan(costs, "formatted")
    assert (
        "Window" not in plan
        and "ReadSchema: struct<encounter_id:string,patient_id:string>" in plan
    )


def test_top_n_query_avoids_global_sort(spark, boundary_dir):
    plan = get_query_plan(mart.top_high_utilizers(spark, boundary_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_encounter_type_filter_is_pushed_down(spark, boundary_dir):
    plan = get_query_plan(
        journeys.emergency_to_inpatient(spark, boundary_dir), "formatted"
    )
    assert "PushedFilters: [In(encounter_type, [emergency,inpatient])]" in plan
