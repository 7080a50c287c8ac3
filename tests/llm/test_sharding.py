"""Sharding is balanced, matches row-by-row consistent hashing, and moves few rows when a shard is added."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from caretrail.llm import queries
from caretrail.llm.sharding import (
    HashRing,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows
from tests.support import collect_rows


def assert_balanced(sharded_df, num_shards):
    assignments = sorted(collect_rows(sharded_df, "shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


@pytest.mark.parametrize("slack", [0, 0.05])
def test_assigns_rows_to_first_clockwise_shard_with_capacity(spark, slack):
    ring = HashRing(5, 3)
    capacities = compute_shard_capacities(1003, 5, slack)
    loads = [0] * 5
    df = spark.range(1003).select(
        col("id").alias("doc_id"), xxhash64("id").alias("point")
    )
    ring_positions = [
        (bisect_left(ring.points, point) % 15, point, doc_id)
        for doc_id, point in collect_rows(df)
    ]
    expected = []
    for node, _, doc_id in sorted(
        ring_positions, key=lambda position: (ring.turns[position[0]], position[1])
    ):
        shard = next(
            s
            for s in ring.owners[node:] + ring.owners[:node]
            if loads[s] < capacities[s]
        )
        expected.append((doc_id, shard, loads[shard], ring.owners[node]))
        loads[shard] += 1
    sharded_df = assign_shards(df.repartition(7), 5, slack=slack, virtual_nodes=3)
    assert sorted(
        collect_rows(sharded_df, "doc_id", "shard", "slot", "home_shard")
    ) == sorted(expected)
    assert max(loads) <= 1003 / 5 * (1 + slack) + 1 and any(
        row[1] != row[3] for row in expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(30_000).toDF("doc_id")
    before, after = (
        dict(collect_rows(assign_shards(df, num_shards), "doc_id", "shard"))
        for num_shards in (16, 17)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 2 * 30_000 / 17


def test_writes_edge_case_rows_and_skewed_key_without_data_loss(spark, tmp_path):
    rows = make_edge_case_rows() + [(7, "copy")] * 100
    docs = make_documents_df(spark, rows).withColumn("shard", lit("replaced"))
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced(written_df, 4)
    assert sort_rows(collect_rows(written_df, "doc_id", "text", "rank")) == sort_rows(
        (*row, "extra") for row in rows
    )


def test_input_is_evaluated_once_for_stable_ordering(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    df = spark.range(500).select((col("id") % 2).alias("doc_id"), "id")
    sharded_df = assign_shards(df.mapInArrow(count_rows, df.schema), 4)
    assert sorted(collect_rows(sharded_df, "id")) == [
        (row_id,) for row_id in range(500)
    ]
    assert rows_evaluated.value == 500


def test_manifest_matches_sample_corpus(spark, corpus_dir, sample_docs):
    manifest = queries.sharding(spark, corpus_dir)
    contents = (
        (doc_id, text.encode())
        for doc_id, text in collect_rows(sample_docs, "doc_id", "text")
    )
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert sorted(
        collect_rows(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == sorted(expected)
    assert_balanced(manifest, 16)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(
        make_documents_df(spark, make_edge_case_rows()[:count]), 16
    )
    assert sharded_df.count() == count
    assert_balanced(sharded_df, 16)
