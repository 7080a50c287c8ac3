"""Queries that run the batch jobs in scratch space and return their output."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caretrail.functions.times import truncate_to_day
from caretrail.operators.changes import ChangeSet
from caretrail.operators.gate import QualityGateError, table_counts
from caretrail.operators.mart import MART_TABLES, DerivedMart, derive_table
from caretrail.operators.skew import union_all
from caretrail.plans import build, export, intake, merge, refresh, retention
from caretrail.session import map_concurrently, run_concurrently
from caretrail.sources.csv_files import read_csv, read_header
from caretrail.sources.folder import InputFolder
from caretrail.sources.schemas import (
    CLAIMS,
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    Entity,
    Tables,
)
from caretrail.sources.scratch import scratch_path, scratch_scope
from caretrail.store import Store, TableFiles

READMISSIONS_PER_SERVICE_LINE = """
    SELECT service_line, count(1) AS encounters, count_if(readmitted_30d = 1) AS readmissions
    FROM mart_readmission_30d GROUP BY ALL
"""

LAST_DELIVERY_DAY = date(2026, 7, 28)
RETENTION_CUTOFF = date(2024, 7, 1)

_NON_LAB_ENTITIES = (PATIENTS, ENCOUNTERS, CLAIMS)
_AMOUNT_COLUMNS = {
    "fact_encounter": "allowed_amount",
    "mart_patient_journey": "total_cost",
}


def _build_unvalidated_mart(spark: SparkSession, sources: Tables) -> Store:
    store = Store.temporary(spark)
    build.stage_mart(store, sources).publish()
    return store


def _split_deliveries(tables: Tables) -> list[Tables]:
    """Return three deliveries: the initial feeds, later messages sent before `LAST_DELIVERY_DAY`, and those sent since."""
    is_last = truncate_to_day(col("sent_at")) >= LAST_DELIVERY_DAY
    later_deliveries = (
        {e.feed: tables[e.later_feed].where(predicate) for e in ENTITIES}
        for predicate in (~is_last, is_last)
    )
    return [
        tables,
        *(ChainMap(feed_tables, tables) for feed_tables in later_deliveries),
    ]


def _measure_via_sql_client(
    spark: SparkSession, views_path: str, stage: int
) -> pa.Table:
    """Collect column names, row counts and totals for the ten mart tables, using only SQL in a new session."""
    client = spark.newSession()
    map_concurrently(
        client,
        client.sql,
        (line.value for line in client.read.text(views_path).collect()),
    )

    def collect_stats(name: str) -> pa.Table:
        df = client.sql(f"SELECT * FROM {name}")
        amount_expr = (
            f"coalesce(sum({_AMOUNT_COLUMNS[name]}::decimal(38, 2)), 0)"
            if name in _AMOUNT_COLUMNS
            else "NULL"
        )
        label_exprs = (
            f"{stage} AS stage",
            f"'{name}' AS table_name",
            f"'{','.join(df.columns)}' AS column_names",
        )
        return df.selectExpr(
            *label_exprs,
            "count(*) AS row_count",
            f"double({amount_expr}) AS total_amount",
        ).toArrow()

    return pa.concat_tables(
        map_concurrently(client, collect_stats, MART_TABLES).values(),
        promote_options="default",
    )


def _build_and_refresh_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    patch: Callable[[Store, ChangeSet], dict[str, TableFiles]],
    entities: Collection[Entity],
) -> Store:
    """Build one mart table from the sources, refresh it incrementally from the feeds, and return its store."""
    store = Store.temporary(spark)
    tables = InputFolder(spark, data_dir)
    with scratch_scope(spark):
        initial_files, changes = run_concurrently(
            spark,
            lambda: store.write(name, derive_table(name, tables)),
            lambda: ChangeSet.from_feeds(tables, entities),
        )
        store.publish({name: initial_files})
        store.publish(patch(store, changes))
    return store


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the mart, and return the ten row counts and the publish status."""
    return build.build_mart(
        Store.temporary(spark), InputFolder(spark, data_dir)
    ).summary()


def mart_build_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a synthetic mart with the same number of patients as the source data."""
    patient_count = InputFolder(spark, data_dir)["src_patients"].count()
    return build.build_synthetic_mart(Store.temporary(spark), patient_count).summary()


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = READMISSIONS_PER_SERVICE_LINE
) -> DataFrame:
    """Build the mart, skipping the quality gate, and run a SQL statement against its ten tables."""
    return _build_unvalidated_mart(spark, InputFolder(spark, data_dir)).sql(statement)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard reports and return their headers and row counts, or no rows if the quality gate fails."""
    try:
        folders = export.export_reports(
            Store.temporary(spark), scratch_path(spark), InputFolder(spark, data_dir)
        )
    except QualityGateError:
        return spark.createDataFrame(
            [], "report_name string, header string, row_count bigint"
        )
    headers = {name: read_header(spark, folder) for name, folder in folders.items()}
    return union_all(
        read_csv(
            spark, folders[name], ", ".join(f"{column} string" for column in header)
        ).agg(
            lit(name).alias("report_name"),
            lit(",".join(header)).alias("header"),
            count("*").alias("row_count"),
        )
        for name, header in headers.items()
    )


def journey_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the patient summaries as CSV and read them back as a downstream consumer would."""
    mart = DerivedMart(InputFolder(spark, data_dir))
    folders = export.write_reports(
        spark, mart, scratch_path(spark), ["patient_journey"]
    )
    return read_csv(
        spark, folders["patient_journey"], mart["mart_patient_journey"].schema
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed messages and return each with its rejection reason."""
    store = Store.temporary(spark)
    merge.quarantine_feeds(store, InputFolder(spark, data_dir))
    return union_all(
        store[intake.quarantine_name(entity)].select(
            lit(entity.feed).alias("table_name"),
            "message_id",
            col(entity.key).alias("record_id"),
            "reason",
        )
        for entity in ENTITIES
    )


def source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds into the sources and return a summary of message outcomes."""
    store = Store.temporary(spark)
    merge.merge_feeds(store, InputFolder(spark, data_dir))
    return store[merge.MERGE_ACCOUNT]


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three deliveries in order and return each message's status after its own delivery and after the last."""
    store = Store.temporary(spark)
    for delivery in _split_deliveries(InputFolder(spark, data_dir)):
        merge.merge_feeds(store, delivery)
    return intake.message_ledger(store)


def mart_refresh_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quality-gated rebuild with the feeds and return the checks, publish status and live fact row count."""
    tables = InputFolder(spark, data_dir)
    mart = _build_unvalidated_mart(spark, tables)
    audit = Store.temporary(spark)
    report = merge.rebuild_with_feeds(mart, audit, tables)
    live_fact_rows = Store(spark, mart.root.path)["fact_encounter"].count()
    return audit[merge.REFRESH_CHECKS].withColumns(
        {
            "published": lit(report.passed),
            "live_fact_rows": lit(live_fact_rows).cast("long"),
        }
    )


def mart_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, refresh all ten tables incrementally, and return their row counts. Skips the quality gate."""
    tables = InputFolder(spark, data_dir)
    mart = _build_unvalidated_mart(spark, tables)
    with scratch_scope(spark):
        mart.publish(refresh.patch_mart(mart, ChangeSet.from_feeds(tables)))
    return table_counts(mart)


def mart_client_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table statistics a SQL client sees after the initial build and after each of three deliveries."""
    tables = InputFolder(spark, data_dir)
    mart = _build_unvalidated_mart(spark, tables)
    audit = Store.temporary(spark)
    views_path = mart.views("spark").path
    stage_stats = [_measure_via_sql_client(spark, views_path, 0)]
    for stage, delivery in enumerate(_split_deliveries(tables), start=1):
        refresh.refresh_with_feeds(mart, audit, delivery)
        stage_stats.append(_measure_via_sql_client(spark, views_path, stage))
    return spark.createDataFrame(pa.concat_tables(stage_stats))


def patient_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, purge patients inactive since July 2024, and return a per-table change summary."""
    return retention.purge_expired(
        _build_unvalidated_mart(spark, InputFolder(spark, data_dir)), RETENTION_CUTOFF
    ).account


def fact_encounter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter fact table, refresh it incrementally from the feeds, and return it."""
    store = _build_and_refresh_table(
        spark,
        data_dir,
        "fact_encounter",
        refresh.patch_fact_encounter,
        _NON_LAB_ENTITIES,
    )
    return store["fact_encounter"]


def readmission_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the readmission table, refresh it incrementally from the feeds, and return it."""
    store = _build_and_refresh_table(
        spark,
        data_dir,
        "mart_readmission_30d",
        refresh.patch_readmissions,
        _NON_LAB_ENTITIES,
    )
    return store["mart_readmission_30d"]


def journey_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient summaries, refresh them incrementally from the feeds, and return each with its change type."""
    store = _build_and_refresh_table(
        spark, data_dir, "mart_patient_journey", refresh.patch_journeys, ENTITIES
    )
    changes_df = store[refresh.JOURNEY_CHANGES]
    return (
        store["mart_patient_journey"]
        .join(changes_df, "patient_id", "left")
        .fillna({"change_type": "unchanged"})
    )


def dim_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all versions of each patient's demographics and risk segment."""
    store = Store.temporary(spark)
    merge.record_patient_history(store, InputFolder(spark, data_dir))
    return store[merge.PATIENT_HISTORY]
