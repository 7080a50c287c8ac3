"""Tests that large change sets keep broadcasts bounded and avoid unnecessary shuffles."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from caretrail.operators import constraints, feeds
from caretrail.operators.changes import ChangeSet
from caretrail.operators.keys import KeySet
from caretrail.operators.mart import DerivedMart, derive_table
from caretrail.operators.validation import validate_keys
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, PATIENTS
from caretrail.sources.scratch import materialize
from caretrail.streaming.encounters import LiveReadmissions
from caretrail.streaming.replay import replay
from tests.datasets import make_claim, make_encounter, make_message
from tests.support import (
    assert_results_equal,
    get_query_plan,
    settings,
    run_reference_sql,
    measure_task_bytes,
)


def ids(spark, *bounds):
    return materialize(
        spark.range(*bounds, numPartitions=2).selectExpr("concat('K', id) AS key")
    )


def generate_patient_messages(spark, count):
    """Generate messages for `count` patients with 512-byte hashed city values, plus updates for the first ten."""
    return materialize(
        spark.range(count + 10, numPartitions=2).selectExpr(
            "id AS message_id",
            "TIMESTAMP_NTZ '2026-01-01' AS sent_at",
            f"concat('P', id % {count}) AS patient_id",
            "'1970-01-01' AS birth_date",
            "'F' AS sex",
            "array_join(transform(sequence(1, 4), n -> sha2(concat(n, id), 512)), '') AS city",
            "'low' AS risk_segment",
            "'2024-01-01' AS registered_date",
        )
    )


def force_evaluation(df):
    df.write.format("noop").mode("overwrite").save()


def generate_source_rows(indices, admit_date):
    """Generate one encounter and one claim per index, spread across up to 100 patients."""
    return {
        ENCOUNTERS.table: [
            make_encounter(f"E{n}", f"P{n % 100}", admit_date) for n in indices
        ],
        CLAIMS.table: [
            make_claim(f"C{n}", f"E{n}", f"P{n % 100}", 10.0) for n in indices
        ],
    }


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of each DataFrame passed to `F.broadcast`."""
    row_counts, original_broadcast = [], broadcast

    def record_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return row_counts


@pytest.fixture
def rows_broadcast_by(spark, store, tables_of, as_if_many_keys, broadcast_rows):
    """Return a function that patches a mart table and counts the rows broadcast.

    The patch updates 50 encounters and inserts 100. The result must match a full rebuild.
    """

    def count_broadcast_rows(patch_fn, table_name):
        sources = tables_of(**generate_source_rows(range(100), "2026-01-01"))
        changed_rows = generate_source_rows(range(50, 200), "2026-01-10")
        merged_sources = tables_of(
            **{
                table: rows + changed_rows[table]
                for table, rows in generate_source_rows(range(50), "2026-01-01").items()
            }
        )
        updates = tables_of(**changed_rows)
        store.publish(
            {table_name: store.write(table_name, derive_table(table_name, sources))}
        )
        broadcast_rows.clear()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            updates_by_entity = {
                entity: updates[entity.table] for entity in (ENCOUNTERS, CLAIMS)
            }
            store.publish(
                patch_fn(
                    store, ChangeSet(updates_by_entity, feeds.make_key_lookup(sources))
                )
            )
        total_rows = sum(broadcast_rows)
        assert_results_equal(
            store[table_name], derive_table(table_name, merged_sources)
        )
        return total_rows

    return count_broadcast_rows


def test_reading_large_patch_broadcasts_only_bitmap(spark, store, as_if_large):
    store.publish({"t": store.write("t", ids(spark, -10, 10))})
    store.publish({"t": store.patch("t", "key", ids(spark, 2_000_000))})
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(store["t"])).returned < 6e6
    )
    assert store["t"].count() == 2_000_010


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark):
    keys = KeySet.of("key", ids(spark, 1_000_000))
    df = ids(spark, -10, 10)
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(keys.pick(df))).returned
        < 4e6
    )
    assert keys.pick(df).count() == 10


def test_key_set_filters_match_semi_and_anti_joins(spark, as_if_large, as_if_many_keys):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 90 THEN 'K0' WHEN id > 120 THEN concat('K', id) END key", "id"
    )
    keys = KeySet.of("key", ids(spark, 200))
    assert_results_equal(keys.pick(df), df.join(keys.values, "key", "left_semi"))
    assert_results_equal(keys.omit(df), df.join(keys.values, "key", "left_anti"))


def test_materialized_table_is_not_recomputed(spark, boundary):
    mart = DerivedMart(boundary)
    table_name = "mart_patient_journey"
    mart.keep(table_name)
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(mart[table_name])).shuffled
        == 0
    )
    assert_results_equal(mart[table_name], DerivedMart(boundary)[table_name])


def test_deduplication_does_not_shuffle_messages_with_unique_keys(spark, as_if_large):
    validated_df = generate_patient_messages(spark, 5000).selectExpr(
        "*", "string(NULL) AS reason"
    )
    latest_df = feeds.get_latest_accepted_records(validated_df, PATIENTS)
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(latest_df)).shuffled
        < 5000 * 50
    )
    assert_results_equal(
        latest_df.select("patient_id", "city"),
        validated_df.where("message_id >= 10").select("patient_id", "city"),
    )


def test_upsert_does_not_shuffle_unchanged_rows(spark, as_if_large, as_if_many_keys):
    versions_df = generate_patient_messages(spark, 5000).select(
        "patient_id", "message_id", "city"
    )

    def run_upsert():
        return feeds.upsert(
            versions_df.where("message_id < 4000"),
            versions_df.where("message_id >= 4000"),
            "patient_id",
        )

    assert (
        measure_task_bytes(spark, lambda: force_evaluation(run_upsert())).shuffled
        < 5000 * 50
    )
    assert_results_equal(run_upsert(), versions_df.where("message_id >= 10"))


def test_bloom_filters_are_written_only_for_record_id_columns(spark, store):
    store.publish({"t": store.write("t", generate_patient_messages(spark, 1000))})
    [folder] = store.folders("t")
    bloom_metadata = duckdb.sql(
        f"FROM parquet_metadata('{folder}/*.parquet') WHERE bloom_filter_offset IS NOT NULL"
    )
    assert set(bloom_metadata.select("path_in_schema, compression").fetchall()) == {
        ("patient_id", "ZSTD")
    }


def test_primary_key_check_scales_partitions_with_key_count(
    messy, messy_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(constraints, "_KEYS_PER_TASK", 20, raising=False)
    duplicates_df = constraints.primary_key_check(messy)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(\w+#\d+, (\d+)\)", get_query_plan(duplicates_df)
                ),
            )
        )
        > 8
    )
    assert_results_equal(
        duplicates_df, run_reference_sql("primary_key_check", messy_dir)
    )


def test_large_key_set_reuses_bitmap_across_lookups(spark):
    keys = KeySet.of("key", ids(spark, 200_000))
    df = ids(spark, -10, 200_000)
    assert keys.pick(df).count() == 200_000
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(keys.pick(df))).returned
        < 5e5
    )
    assert (
        measure_task_bytes(spark, lambda: force_evaluation(keys.omit(df))).returned
        < 5e5
    )
    assert_results_equal(keys.omit(df), ids(spark, -10, 0))


def test_patch_with_many_keys_is_not_broadcast_despite_small_file_size(spark, store):
    store.publish({"t": store.write("t", ids(spark, -10, 10))})
    store.publish({"t": store.patch("t", "key", ids(spark, 300_000))})
    keys = KeySet.of("key", ids(spark, -1000, 1000))
    assert (
        measure_task_bytes(
            spark, lambda: force_evaluation(store.find("t", keys))
        ).returned
        < 5e5
    )
    assert_results_equal(store.find("t", keys), ids(spark, -10, 1000))


def test_live_readmissions_do_not_broadcast_large_patient_batch(
    spark, store, tables_of, tmp_path, broadcast_rows
):
    tables = tables_of(
        src_encounters=[
            make_encounter(f"E{n}", f"P{n}", "2026-01-01") for n in range(5000)
        ],
        feed_encounters=[
            make_message(
                n, "2026-01-10", make_encounter(f"R{n}", f"P{n}", "2026-01-10")
            )
            for n in range(5000)
        ],
    )
    job = LiveReadmissions(store, tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        replay(job, tables, str(tmp_path / "inbox"), periods=1)
    assert sum(broadcast_rows) == 0
    assert dict(job.result().groupBy("gap_days").count().collect()) == {9: 5000}


def test_many_missing_parent_keys_are_not_broadcast_despite_small_file_size(
    spark, broadcast_rows
):
    encounters_df = ids(spark, -10, 200_000).selectExpr(
        "key AS encounter_id",
        "nullif(key, 'K0') AS patient_id",
        "if(key = 'K0', 'null_value', NULL) AS reason",
    )
    validated_df = validate_keys(
        encounters_df, ENCOUNTERS, {PATIENTS: ids(spark, -10, 0).toDF("patient_id")}
    )
    assert sum(broadcast_rows) <= 2**16
    assert validated_df.columns == encounters_df.columns
    assert dict(validated_df.groupBy("reason").count().collect()) == {
        None: 10,
        "null_value": 1,
        "unknown_patient": 199_999,
    }


def test_replaced_encounter_lookup_reuses_affected_encounter_bitmap(spark):
    def make_encounter_ids(*bounds):
        return ids(spark, *bounds).toDF("encounter_id")

    claims_df = ids(spark, -5, 0).selectExpr("key AS claim_id", "key AS encounter_id")
    sources = {ENCOUNTERS.table: make_encounter_ids(-10, 10), CLAIMS.table: claims_df}
    changes = ChangeSet(
        {ENCOUNTERS: make_encounter_ids(400_000), CLAIMS: claims_df},
        feeds.make_key_lookup(sources),
    )
    assert_results_equal(
        changes.before(ENCOUNTERS, changes.encounter_ids), make_encounter_ids(-5, 10)
    )
    assert (
        measure_task_bytes(
            spark, lambda: force_evaluation(changes.replaced(ENCOUNTERS))
        ).returned
        < 5e5
    )
    assert_results_equal(changes.replaced(ENCOUNTERS), make_encounter_ids(10))
