"""Partitioned vector search achieves high recall against brute-force search and returns exact scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caretrail.llm import neighbours, queries
from caretrail.llm.neighbours import VectorIndex
from caretrail.llm.router import balanced_partition
from caretrail.llm.tables import create_local_df
from tests.support import collect_rows, count_rows_read


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["partition", "rank", "score", "query_id", "count"], lit("extra"))
    )


def compute_recall(results, rows, every):
    """Return recall@5 against brute-force search, and assert that the scores and ranks are correct."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    norms, hits = np.linalg.norm(vectors, axis=1), []
    for query_idx in np.flatnonzero(ids % every == 0):
        cosines = dict(
            zip(ids, vectors @ vectors[query_idx] / (norms * norms[query_idx]))
        )
        del cosines[ids[query_idx]]
        _, ranks, neighbour_ids, scores = zip(
            *sorted(row for row in results if row[0] == ids[query_idx])
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[neighbour_id] for neighbour_id in neighbour_ids], abs=1e-13
        )
        hits += [
            expected_id in neighbour_ids
            for expected_id in sorted(cosines, key=cosines.get)[-5:]
        ]
    assert len(results) == len(hits)
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    assert (
        compute_recall(
            collect_rows(queries.nearest_neighbours(spark, data_dir)), rows, every=50
        )
        >= 0.9
    )


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.5 * rng.normal(
        size=(4000, 24)
    )
    rows = list(enumerate((vectors * rng.uniform(0.1, 10, (4000, 1))).tolist()))
    df = make_embeddings_df(spark, rows)
    index = VectorIndex.build(df, sample_rows=1500)
    assert index.vectors.count() == 4000 and index.probes <= index.router.partitions / 5
    results = collect_rows(index.search(df.where("vec_id % 20 = 0"), 5))
    assert compute_recall(results, rows, every=20) >= 0.9
    assert sorted(
        collect_rows(index.search(df.where("vec_id % 20 = 0"), 5, block_rows=16))
    ) == sorted(results)


def test_partitions_scale_beyond_one_sample_with_accurate_recall_estimate(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(12_000, 6)).tolist()))
    df = make_embeddings_df(spark, rows)
    index = VectorIndex.build(df, sample_rows=500, partition_rows=100)
    assert index.router.root.partitions <= 15 and index.router.partitions > 100
    assert (
        index.vectors.groupBy("partition").count().agg(F.max("count")).first()[0] < 400
    )
    assert index.recall >= 0.97 and index.probes <= index.router.partitions / 8
    results = collect_rows(index.search(df.where("vec_id % 50 = 0"), 5))
    assert compute_recall(results, rows, every=50) == pytest.approx(
        index.recall, abs=0.03
    )


def test_saved_index_returns_same_results_and_prunes_partitions(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(60_000, 3)).tolist()))
    original = VectorIndex.build(
        make_embeddings_df(spark, rows), sample_rows=500, partition_rows=1000
    )
    original.save(tmp_path / "index")
    loaded = VectorIndex.load(spark, tmp_path / "index")
    query_df = make_embeddings_df(spark, rows[:40])
    assert (loaded.probes, loaded.recall) == (original.probes, original.recall)
    assert sorted(collect_rows(loaded.search(query_df, 5))) == sorted(
        collect_rows(original.search(query_df, 5))
    )
    assert (
        0
        < count_rows_read(
            spark,
            lambda: loaded.search(make_embeddings_df(spark, rows[:1]), 5).collect(),
        )
        < len(rows) / 4
    )


def test_duplicate_rows_are_distributed_across_blocks(spark, monkeypatch):
    original_rerank = neighbours._rerank

    def size_limited_rerank(query_block, candidate_block, *args):
        if max(len(query_block), len(candidate_block)) > 100:
            raise MemoryError("The tile is too large")
        return original_rerank(query_block, candidate_block, *args)

    monkeypatch.setattr(neighbours, "_rerank", size_limited_rerank)
    df = make_embeddings_df(spark, [(7, [1.0, 0.0])] * 400 + [(8, [0.0, 1.0])])
    results = collect_rows(VectorIndex.build(df).search(df, 1, block_rows=50))
    assert sorted(results) == [(7, 1, 8, 0.0)] * 400 + [(8, 1, 7, 0.0)]


def test_partitions_are_balanced_and_preserve_graph_locality():
    ring = (np.arange(600)[:, None] + [-3, -2, -1, 1, 2, 3]) % 600
    labels = balanced_partition(ring, 7, seed=0)
    assert (
        np.ptp(np.bincount(labels)) <= 1
        and (labels[ring] == labels[:, None]).mean() > 0.7
    )


def test_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid, start=10),
        (None, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (4, [3e38, 0.0]),
        (3, [1e-40, 0.0]),
    ]
    df = make_embeddings_df(spark, [*rows, (2, [-1.0, 0.0]), (2, [-1.0, 0.0])])
    result_df = VectorIndex.build(df).search(df.where("vec_id = 1 OR vec_id >= 10"), 5)
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, -1.0),
        (1, 4, 2, -1.0),
    ]


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = VectorIndex.build(df).search(
        df.where("vec_id IN (3, 600)"), 3, block_rows=50
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 6, 9, 0, 3, 6]


def test_empty_index_returns_no_results(spark, tmp_path):
    df = make_embeddings_df(spark, [])
    index = VectorIndex.build(df)
    assert index.search(df, 5).collect() == []
    index.save(tmp_path / "index")
    assert (
        VectorIndex.load(spark, tmp_path / "index")
        .search(make_embeddings_df(spark, [(1, [1.0])]), 5)
        .collect()
        == []
    )


def test_empty_query_set_returns_no_results(spark):
    assert (
        VectorIndex.build(make_embeddings_df(spark, [(1, [1.0])]))
        .search(make_embeddings_df(spark, []), 5)
        .collect()
        == []
    )
