"""Test that models outperform their baselines on held-out data without leaking future data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit

from caretrail.models import (
    claim_denial,
    future_utilization,
    readmission_risk,
    segments,
    stay_length,
    volume_forecast,
)
from caretrail.operators.mart import DerivedMart
from caretrail.plans.train import load_model, publish_model
from caretrail.queries import models
from caretrail.queries.catalog import QUERIES
from caretrail.sources.folder import InputFolder
from tests import datasets
from tests.datasets import make_claim, make_encounter, parse_datetime
from tests.support import assert_results_equal, collect_rows, run_sql, run_reference_sql


@pytest.fixture
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


def compute_roc_auc(labels, risks):
    positives = labels.sum()
    return (risks.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_auc_and_calibration(scores, label, least_area, greatest_bias):
    assert scores.risk.between(0, 1).all()
    assert compute_roc_auc(scores[label], scores.risk) >= least_area
    assert abs(scores.risk.mean() - scores[label].mean()) <= greatest_bias


def test_readmission_model_meets_quality_thresholds_and_round_trips(
    spark, store, sample_dir
):
    tables = [
        InputFolder(spark, sample_dir)[name]
        for name in ("src_encounters", "src_patients", "src_lab_orders")
    ]
    scores = (
        publish_model(store, "risk", readmission_risk.train(*tables))
        .toPandas()
        .set_index("encounter_id")
    )
    assert_auc_and_calibration(
        scores, "readmitted_30d", least_area=0.64, greatest_bias=0.12
    )
    holdout = (
        run_reference_sql("sequenced_encounters", sample_dir)
        .to_pandas()
        .query("discharge_datetime >= '2025-07-01'")
    )
    assert scores.readmitted_30d.to_dict() == dict(
        zip(holdout.encounter_id, holdout.readmitted)
    )
    reported_auc = store["risk_quality"].first().roc_auc
    assert reported_auc == pytest.approx(
        compute_roc_auc(scores.readmitted_30d, scores.risk), abs=1e-3
    )

    rescored_df = load_model(store, "risk").predict(
        readmission_risk.build_discharge_features(*tables), "risk"
    )
    assert (
        rescored_df.toPandas().set_index("encounter_id").risk[scores.index].tolist()
        == scores.risk.tolist()
    )


def test_discharge_features_do_not_leak_post_discharge_data(messy):
    cutoff = expr("TIMESTAMP_NTZ '2025-03-09 02:30:00'")
    encounters, patients, labs = (
        messy[name] for name in ("src_encounters", "src_patients", "src_lab_orders")
    )
    closed_encounters = encounters.where(col("discharge_datetime") <= cutoff)
    open_encounters = encounters.where(
        (col("admit_datetime") <= cutoff) & (col("discharge_datetime") > cutoff)
    )
    encounters_at_cutoff = closed_encounters.unionByName(
        open_encounters.withColumn("discharge_disposition", lit("open"))
    )

    def build_features(*tables):
        return readmission_risk.build_discharge_features(*tables).join(
            closed_encounters, "encounter_id", "left_semi"
        )

    labs_at_cutoff = labs.where(col("order_datetime") <= cutoff)
    assert_results_equal(
        build_features(encounters_at_cutoff, patients, labs_at_cutoff),
        build_features(encounters, patients, labs),
    )


def test_claim_denial_model_trains_in_session_with_observed_metrics(spark, sample_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    scores = models.claim_denial_model(spark, sample_dir).toPandas()
    assert_auc_and_calibration(scores, "denied", least_area=0.68, greatest_bias=0.03)
    holdout_sql = "FROM src_claims JOIN src_encounters USING (encounter_id) WHERE admit_datetime >= '2025-07-01'"
    claims = run_sql(
        f"SELECT claim_id, payer, (denied_flag = 1)::INT {holdout_sql}", sample_dir
    ).to_pandas()
    assert sorted(scores[["claim_id", "payer", "denied"]].values.tolist()) == sorted(
        claims.values.tolist()
    )


def test_single_class_training_data_predicts_constant_risk(tables_of):
    tables = tables_of(
        src_encounters=[
            make_encounter("E1", "P1", "2025-06-30 23:59"),
            make_encounter("E2", "P1", "2025-07-01"),
        ],
        src_claims=[
            make_claim("C1", "E1", "P1", 5.0, 9),
            make_claim("C2", "E2", "P1", 1.0, 1),
            make_claim("C3", "E2", "P1", 9e4),
        ],
    )
    scores = claim_denial.train(tables["src_claims"], tables["src_encounters"]).scores
    assert sorted(collect_rows(scores, "claim_id", "denied", "risk")) == [
        ("C2", 1, 0.0),
        ("C3", 0, 0.0),
    ]


def test_high_utilizer_forecast_quality_and_labels(spark, sample_dir):
    scores = models.high_utilizer_forecast(spark, sample_dir).toPandas()
    assert_auc_and_calibration(
        scores, "high_next_year", least_area=0.78, greatest_bias=0.03
    )
    facts = run_reference_sql("billed_encounters", sample_dir).to_pandas()
    facts_2024, facts_2025 = (
        facts[facts.admit_datetime.dt.year == year] for year in (2024, 2025)
    )
    utilization = facts_2025.groupby("patient_id").amount.agg(["size", "sum"])
    high_utilizer_ids = set(
        utilization[(utilization["size"] >= 6) | (utilization["sum"] >= 45000)].index
    )
    assert dict(zip(scores.patient_id, scores.high_next_year)) == {
        p: int(p in high_utilizer_ids) for p in facts_2024.patient_id
    }


def test_patient_label_does_not_leak_into_own_risk_score(messy):
    mart = DerivedMart(messy)

    def score_patient(facts):
        scores = future_utilization.train(
            messy["src_patients"], facts, mart["fact_lab_order"], folds=2
        ).scores
        return scores.where("patient_id = 'P0'").first()

    high_utilizer = score_patient(mart["fact_encounter"])
    low_utilizer = score_patient(
        mart["fact_encounter"].where("patient_id <> 'P0' OR year(admit_date) < 2025")
    )
    assert (high_utilizer.high_next_year, low_utilizer.high_next_year) == (1, 0)
    assert high_utilizer.risk == pytest.approx(low_utilizer.risk)


def test_stay_length_model_outperforms_median_baseline(spark, sample_dir):
    scores = models.stay_length_model(spark, sample_dir).toPandas()
    stays = run_reference_sql("billed_encounters", sample_dir).to_pandas()
    stays = stays.query("encounter_type == 'inpatient' and stay_micros > 0")
    assert set(scores.encounter_id) == set(
        stays.query("admit_datetime >= '2025-07-01'").encounter_id
    )
    median_hours = (
        stays.query("discharge_datetime < '2025-07-01'").stay_micros.median() / 3600e6
    )
    mae = (scores.predicted_hours - scores.actual_hours).abs().mean()
    assert mae <= 0.93 * (median_hours - scores.actual_hours).abs().mean()


def test_stay_length_model_handles_unseen_categories_and_unknown_patients(tables_of):
    dataset = datasets.make_boundary_dataset()
    dataset["src_encounters"].append(
        make_encounter(
            "E99", "?", "2025-08-01", "2025-08-02", "inpatient", "", code="new"
        )
    )
    tables = tables_of(**dataset)
    [score] = stay_length.train(
        tables["src_encounters"], tables["src_patients"]
    ).scores.collect()
    assert 0 < score.predicted_hours < math.inf


def test_volume_forecast_outperforms_baseline(spark, sample_dir):
    backtest = volume_forecast.backtest(
        InputFolder(spark, sample_dir)["src_encounters"]
    )
    scores = backtest.scores.toPandas()
    assert (
        set(scores.groupby("service_line").size()) == {28}
        and (scores.forecast >= 0).all()
    )
    error_ratio = (scores.forecast - scores.actual).abs().sum() / (
        scores.baseline - scores.actual
    ).abs().sum()
    assert error_ratio <= 0.9
    assert backtest.assess(backtest.scores).first().error_ratio == pytest.approx(
        error_ratio
    )


def test_volume_forecast_excludes_holdout_period_from_training(tables_of):
    days = [
        str(parse_datetime("2024-01-01") + timedelta(offset)) for offset in range(500)
    ]
    steady_rows = [make_encounter(f"E{day}", "P1", day) for day in days]
    surge_rows = [
        make_encounter(f"{line}{day}", "P1", day, line=line)
        for day in days[-28:]
        for line in ("surgery", "new")
    ]
    scores = volume_forecast.backtest(
        tables_of(src_encounters=steady_rows + surge_rows)["src_encounters"]
    ).scores
    expected = [("new", 1, 0)] * 28 + [("surgery", 2, 1)] * 28
    assert (
        sorted(collect_rows(scores, "service_line", "actual", "forecast")) == expected
    )


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    journeys = DerivedMart(InputFolder(spark, sample_dir))["mart_patient_journey"]
    segments_df = segments.patient_segments(journeys)
    assert_results_equal(
        segments.patient_segments(journeys.repartition(5)), segments_df
    )

    assignments = segments_df.join(journeys, "patient_id").toPandas()
    points = np.log1p(assignments[list(segments.MEASURES)].clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert assignments.distance.tolist() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.segment], abs=1e-9
    )
    assert (assignments.distance**2).sum() <= 0.40 * (points.to_numpy() ** 2).sum()
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95


def test_six_distinct_feature_vectors_produce_six_segments(spark):
    cost_expr = "CAST(array(0, 1, 2, 3, 4, 1e9)[id % 6] AS DOUBLE) AS total_cost"
    constant_exprs = (
        f"1 AS {name}" for name in segments.MEASURES if name != "total_cost"
    )
    assignments = segments.patient_segments(
        spark.range(18).selectExpr("id AS patient_id", cost_expr, *constant_exprs)
    ).toPandas()
    assert assignments.groupby("segment").size().to_dict() == dict.fromkeys(range(6), 3)
    assert assignments.distance.max() < 1e-9


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    first_col, *other_cols = segments.MEASURES
    points = spark.range(4).selectExpr(
        f"array(0D, 1D, 10D, 30D)[id] AS {first_col}",
        *(f"0D AS {name}" for name in other_cols),
    )
    centroids = [[value, 0, 0, 0, 0] for value in (0.5, -100, -200)]
    assignments = segments.assign_to_all_centres(points, centroids, 3)
    assert sorted(collect_rows(assignments, first_col, "segment")) == [
        (0, 0),
        (1, 0),
        (10, 2),
        (30, 1),
    ]


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == models.__name__],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
