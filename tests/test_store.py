"""Test store publishing, table patching and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from caretrail.operators.keys import KeySet
from caretrail.session import run_concurrently
from caretrail.sources.scratch import materialize, scratch_path, scratch_scope
from caretrail.store import Store
from tests.datasets import EDGE_CASE_STRINGS
from tests.support import get_query_plan, collect_rows, settings


def create_df(spark, pairs):
    columns = {
        name: pa.array([pair[i] for pair in pairs], pa.int64())
        for i, name in enumerate(("key", "value"))
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def read_from_external_clients(spark, root, table_name):
    """Read the table's rows from a new Spark session and from DuckDB, using only the store path."""
    client_session = spark.newSession()
    for statement in Path(root, "_views", "spark.sql").read_text().splitlines():
        client_session.sql(statement)
    with duckdb.connect() as connection:
        connection.execute(Path(root, "_views", "duckdb.sql").read_text())
        return [
            sorted(collect_rows(client_session.table(table_name))),
            sorted(connection.sql(f"FROM {table_name}").fetchall()),
        ]


def test_publish_is_atomic_and_readers_keep_their_snapshot(spark, store):
    store.publish(store.write_all({"a": spark.range(1), "b": spark.range(1)}))
    reader = Store(spark, store.root.path)
    staged = store.write_all({"a": spark.range(2), "b": spark.range(2)})
    assert Store(spark, store.root.path)["a"].count() == 1

    store.publish(staged)
    assert [df.count() for df in Store(spark, store.root.path).values()] == [2, 2]
    assert [df.count() for df in reader.values()] == [1, 1]
    assert sorted(store.unused_folders()) == reader.folders("a") + reader.folders("b")


def test_stale_writer_cannot_publish(spark, store):
    stale_writer = Store(spark, store.root.path)
    store.publish({}, writer="first")
    with pytest.raises(FileExistsError):
        stale_writer.publish({}, writer="second")
    assert Store(spark, store.root.path).notes == {"writer": "first"}


def test_patch_compaction_preserves_upserts_and_deletes(spark, store):
    rng = random.Random(1)
    expected = [(key, 0) for key in range(12)]
    store.publish({"t": store.write("t", create_df(spark, expected))})
    for version in range(1, 15):
        keys = rng.sample(range(16), 3)
        if version % 2:
            rows = [(key, version) for key in keys]
            deletes_df = None
        else:
            rows = [(keys[0], version), (keys[0], -version)]
            deletes_df = create_df(spark, [(key, 0) for key in keys])
        store.publish(
            {"t": store.patch("t", "key", create_df(spark, rows), deletes_df)}
        )
        expected = [row for row in expected if row[0] not in keys] + rows

    reopened = Store(spark, store.root.path)
    assert sorted(collect_rows(reopened["t"])) == sorted(expected)
    assert len(reopened.folders("t")) == 5
    unpatched_df = reopened.find("t", KeySet.of("value", spark.range(1).toDF("value")))
    assert sorted(collect_rows(unpatched_df, "key", "value")) == sorted(
        row for row in expected if row[1] == 0
    )
    with pytest.raises(ValueError, match="patched by key"):
        reopened.patch("t", "value", reopened["t"])

    assert (
        read_from_external_clients(spark, store.root.path, "t")
        == [sorted(expected)] * 2
    )
    reopened.compact()
    assert len(reopened.folders("t")) == 1 and sorted(
        collect_rows(reopened["t"])
    ) == sorted(expected)


def test_compaction_preserves_appended_rows(spark, store):
    store.publish({"t": store.write("t", create_df(spark, []))})
    for i in range(8):
        store.publish({"t": store.append("t", create_df(spark, [(0, i)]))})
    assert len(store.folders("t")) == 4 and sorted(collect_rows(store["t"])) == [
        (0, i) for i in range(8)
    ]
    assert (
        read_from_external_clients(spark, store.root.path, "t")
        == [sorted(collect_rows(store["t"]))] * 2
    )


def test_patched_table_read_uses_skew_join_for_hot_key(spark, store, as_if_large):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    store.publish({"t": store.write("t", skewed_df)})
    store.publish({"t": store.patch("t", "key", create_df(spark, [(0, 0)]))})
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{name}": "64k" for name in size_configs}
    ):
        patched_df = store["t"]
        assert len(patched_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(patched_df)


def test_unpatched_rows_are_not_shuffled(spark, store, as_if_large):
    store.publish(
        {
            "t": store.write(
                "t",
                spark.range(50_000, numPartitions=1).selectExpr(
                    "id AS key", "id AS value"
                ),
            )
        }
    )
    store.publish(
        {
            "t": store.patch(
                "t", "key", create_df(spark, [(key, 0) for key in range(100)])
            )
        }
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_partition = [
            count
            for _, count in collect_rows(
                store["t"].groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 50_000 and max(rows_per_partition) > 49_800


def test_key_set_matches_arbitrary_string_keys(spark):
    keys = [*EDGE_CASE_STRINGS, "it's", "${x}", "%"]
    df = spark.createDataFrame(pa.table({"id": [*keys, "other", None]}))
    matched_df = KeySet.of("id", df.where("id IS DISTINCT FROM 'other'")).pick(df)
    assert sorted(collect_rows(matched_df)) == sorted((key,) for key in keys)


def test_sql_leaves_session_temp_views_unchanged(spark, store, tmp_path):
    store.publish(store.write_all({"numbers": spark.range(3), "mine": spark.range(1)}))
    spark.range(7).createOrReplaceTempView("mine")
    assert store.sql("FROM numbers UNION ALL FROM mine").count() == 4
    assert spark.table("mine").count() == 7 and spark.catalog.dropTempView("mine")
    with pytest.raises(AnalysisException, match="numbers"):
        Store(spark, tmp_path / "other").sql("FROM numbers")


def test_sql_cannot_modify_stored_table(spark, store):
    store.publish({"numbers": store.write("numbers", spark.range(3))})
    with pytest.raises(AnalysisException):
        store.sql("INSERT OVERWRITE numbers VALUES (7)")
    assert store["numbers"].count() == 3


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert (
            scoped_df.count() == 5 and str(checkpoint_dir) in scoped_df.inputFiles()[0]
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session)
