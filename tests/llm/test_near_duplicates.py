"""Test that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from caretrail.llm import queries
from caretrail.llm.near_duplicates import MatchConfig, _verify, near_duplicates
from caretrail.llm.probminhash import Shingles, probability_jaccard, compute_sketches
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows, words
from tests.support import collect_rows


def count_shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def similarity(x, y):
    union = x.keys() | y.keys()
    ratios = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x[j] / a, y[j] / b) for j in union) for (a, b), n in ratios.items()
    )


def brute_force_clusters(rows):
    counts, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    shingle_hashes = [set(map(hash, count)) for count in counts]
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and not shingle_hashes[a].isdisjoint(shingle_hashes[b])
            and similarity(counts[a], counts[b]) > 0.8 - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for label in set(labels):
        ids = sorted(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=lambda n: (n is None, n or 0),
        )
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


def apply_random_edits(original_words, edits, rng):
    edit_positions = set(rng.sample(range(len(original_words)), edits))
    return " ".join(
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original_words)
    )


def assert_clusters_match(result_df, rows):
    expected = sort_rows(brute_force_clusters(rows))
    assert (
        sort_rows(collect_rows(result_df, "doc_id", "class_id", "class_size", "kept"))
        == expected
    )


def test_clusters_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base = words(104, "base")
    story = words(400, "story")
    texts = [
        " ".join(base),
        " ".join(base[:84]),
        " ".join(base[21:]),
        "\n".join(base).replace("k", "K"),
    ]
    texts += [" ".join(story[start : start + 200]) for start in range(0, 200, 15)]
    texts += [
        "spam " * 200 + "one ending",
        "spam " * 90 + "quite another",
        "a b c",
        "a b d",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    result_df = near_duplicates(make_documents_df(spark, rows))
    assert_clusters_match(result_df, rows)
    cluster_ids = dict(collect_rows(result_df, "doc_id", "class_id"))
    assert [cluster_ids[doc_id] for doc_id in (101, 102, 103, 117, 119, 121)] == [
        100,
        102,
        100,
        104,
        118,
        121,
    ]


def test_finds_all_matches_in_buckets_spanning_many_tiles(spark, as_if_large):
    rng = random.Random(0)
    base = words(150, "base")
    passage = words(120, "passage")
    texts = [apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(70)]
    # The documents in each pair match each other, but no other document containing the passage.
    suffixes = [words(rng.randint(20, 50), seed) for seed in range(15)]
    texts += [
        apply_random_edits(passage + suffix, 1, rng)
        for suffix in suffixes
        for _ in range(2)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + [texts[0]] * 50))
    assert_clusters_match(
        near_duplicates(make_documents_df(spark, rows), MatchConfig(tile_bytes=16_000)),
        rows,
    )


@pytest.mark.parametrize("shortest_tail", [10, 16], ids=["some match", "none match"])
def test_templated_pages_avoid_cross_tile_comparisons(
    spark, monkeypatch, shortest_tail
):
    rng = random.Random(1)
    template = " ".join(words(124, "template"))
    suffix_lengths = [29, *(rng.randint(shortest_tail, 29) for _ in range(149))]
    rows = [
        (doc_id, template + "".join(f" own{doc_id}-{i}" for i in range(length)))
        for doc_id, length in enumerate(suffix_lengths)
    ]
    median_assignments_per_node = []

    def verify_spy(assignments_df, *args):
        median_assignments_per_node.extend(
            assignments_df.groupBy("node").count().approxQuantile("count", [0.5], 0)
        )
        return _verify(assignments_df, *args)

    monkeypatch.setattr("caretrail.llm.near_duplicates._verify", verify_spy)
    config = MatchConfig(tile_bytes=8192)
    assert_clusters_match(near_duplicates(make_documents_df(spark, rows), config), rows)
    assert sum(median_assignments_per_node) <= config.bands


def test_sample_corpus_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_clusters_match(queries.near_dedup(spark, data_dir), rows)


short_text_strategy = strategies.lists(strategies.sampled_from("abc"), max_size=25).map(
    " ".join
)


@settings(deadline=None, database=None)
@given(short_text_strategy, short_text_strategy)
def test_similarity_matches_definition_and_respects_upper_bound(first, second):
    shingles = Shingles.of(pa.array([first, second]), 2)
    exact_similarity = probability_jaccard(shingles.text(0), shingles.text(1))
    assert exact_similarity == pytest.approx(
        similarity(count_shingles(first, 2), count_shingles(second, 2))
    )
    assert exact_similarity <= shingles.similarity_bounds(0, np.array([1]))[0] + 1e-12
    assert not exact_similarity or MatchConfig(
        threshold=min(exact_similarity, 1)
    ).is_possible(*shingles.common_shares())


@pytest.mark.parametrize(
    "second", ["a " * 30 + "b c d e", "a b c d e f g h", "a " * 5 + "b " * 40 + "x y"]
)
def test_sketches_estimate_weighted_similarity(second):
    first = "a " * 20 + "b " * 5 + "c d z"
    sketches = compute_sketches(Shingles.of(pa.array([first, second]), 1), 10_000)
    expected = similarity(count_shingles(first, 1), count_shingles(second, 1))
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(expected, abs=0.02)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [" ".join(words(count, count)) for count in (1, 30, 50_000)]
    unbatched_sketches = [
        compute_sketches(Shingles.of(pa.array([text]), 5), 240)[0] for text in texts
    ]
    assert np.array_equal(
        compute_sketches(Shingles.of(pa.array(texts), 5), 240), unbatched_sketches
    )
