"""Tests that skew handling distributes hot-key rows across tasks without changing results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from caretrail.operators.history import (
    SkewAwareWindow,
    count_before,
    next_non_null,
    max_before,
    min_before,
    previous_non_null,
)
from caretrail.operators.skew import hint_build_side, find_hot_keys, skew_aware_join
from tests.support import assert_results_equal, get_query_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df):
    row_counts = [count for _, count in collect_rows(df.groupBy("task").count())]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("share_of_values", [0.03, 1.0])
def test_skew_aware_window_matches_brute_force(spark, share_of_values):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "", "", None, None, "rare"]
    rows = [
        (
            rng.choice([*keys, f"cold{n}"]),
            rng.randrange(5),
            f"id{n}",
            rng.randrange(100),
        )
        for n in range(400)
    ]
    rows = [
        (*row[:3], row[3] if rng.random() < share_of_values else None) for row in rows
    ]
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        rows_by_key[row[0]].append(row)
    expected = set()
    for partition in rows_by_key.values():
        for i, row in enumerate(partition):
            preceding, following = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (partition[:i], partition[i + 1 :])
            )
            nearest_values = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.add(
                (
                    *row,
                    *nearest_values,
                    min(preceding, default=None),
                    max(preceding, default=None),
                    i,
                )
            )

    value_col = col("value")
    df = spark.createDataFrame(rows, "key string, day int, id string, value int")
    window = SkewAwareWindow.of(df, ["key"], ["day", "id"])
    result = window.annotate(
        a=previous_non_null(value_col),
        b=next_non_null(value_col),
        c=min_before(value_col),
    ).annotate(d=max_before(value_col), e=count_before())
    assert "BroadcastHashJoin" in get_query_plan(result.rows)
    assert sorted(collect_rows(result.rows), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "order", ["id", "0"], ids=["distinct rows", "identical copies"]
)
def test_skew_aware_window_distributes_hot_key_across_tasks(spark, order):
    df = spark.range(20_000).selectExpr(
        "if(id < 10000, 0, id) AS key", f"{order} AS position"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        numbered_df = (
            SkewAwareWindow.of(df, ["key"], ["position"])
            .annotate(number=count_before())
            .rows
        )
        numbered_df = numbered_df.withColumn("task", spark_partition_id())
        assert largest_task_share(numbered_df.where("number >= 0")) < 0.1
        assert sorted(collect_rows(numbered_df.where("key = 0"), "number")) == [
            (n,) for n in range(10_000)
        ]


def test_skew_aware_window_without_hot_keys_shuffles_and_sorts_once(spark):
    df = spark.range(20_000).selectExpr("id div 3 AS key", "id")
    window = (
        SkewAwareWindow.of(df, ["key"], ["id"])
        .annotate(a=previous_non_null(col("id")))
        .annotate(b=next_non_null(col("a")))
    )
    plan = get_query_plan(window.rows)
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    key_expr = "CASE WHEN id < 300 THEN 'k1' WHEN id < 500 THEN 'unknown' WHEN id >= 700 THEN concat('k', id) END"
    df = spark.range(900).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(800).selectExpr("concat('k', id) AS key", "-id AS value")
    assert set(find_hot_keys(df, "key")) == {"k1", "unknown", None}
    assert_results_equal(
        skew_aware_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_skew_aware_join_keeps_hot_key_rows_distributed(spark):
    df = spark.range(24_000, numPartitions=8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = skew_aware_join(df, spark.range(24_000).toDF("key"), "key")
        assert (
            largest_task_share(joined_df.withColumn("task", spark_partition_id()))
            < 0.15
        )


@pytest.mark.parametrize(
    "mebibytes, strategy",
    [
        (10, "BroadcastHashJoin"),
        (11, "ShuffledHashJoin"),
        (64, "ShuffledHashJoin"),
        (65, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_build_side_size(spark, mebibytes, strategy):
    build_df = spark.range(mebibytes * 2**20 // 8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert strategy in get_query_plan(
            spark.range(10**12).join(hint_build_side(build_df), "id")
        )
