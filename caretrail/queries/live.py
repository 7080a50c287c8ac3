"""Queries that replay the archived feeds through a streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.folder import InputFolder
from caretrail.sources.scratch import scratch_path
from caretrail.store import Store
from caretrail.streaming.billing import LiveHighUtilizers, LiveMonthlyCost
from caretrail.streaming.encounters import LiveEncounters, LiveReadmissions
from caretrail.streaming.job import LiveJob
from caretrail.streaming.labs import LiveCriticalAlerts, LiveLabWindows
from caretrail.streaming.replay import replay


def _run_replay(
    job_type: type[LiveJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = InputFolder(spark, data_dir)
    job = job_type(Store.temporary(spark), tables)
    replay(job, tables, inbox=scratch_path(spark))
    return job.result()


def stream_encounter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter table after upserting new and corrected encounters from the feed."""
    return _run_replay(LiveEncounters, spark, data_dir)


def stream_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmissions detected from the feed, excluding any that were later retracted."""
    return _run_replay(LiveReadmissions, spark, data_dir)


def stream_monthly_volume_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volume and cost of the encounters and claims in the feeds."""
    return _run_replay(LiveMonthlyCost, spark, data_dir)


def stream_high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients who crossed the high-utilizer thresholds as a result of feed updates."""
    return _run_replay(LiveHighUtilizers, spark, data_dir)


def stream_abnormal_lab_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abnormal and critical results per lab test in 24-hour sliding windows."""
    return _run_replay(LiveLabWindows, spark, data_dir)


def stream_critical_lab_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deduplicated alert per lab order that the feed reported as critical."""
    return _run_replay(LiveCriticalAlerts, spark, data_dir)
