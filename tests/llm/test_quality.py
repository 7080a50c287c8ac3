"""Importance resampling retains prose, drops low-quality text, and samples in proportion to weight."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from caretrail.llm import quality, queries
from caretrail.llm.tables import create_local_df, read_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    sort_rows,
)
from tests.support import collect_rows


@pytest.mark.parametrize(
    "max_targets", [80, 1_000_000], ids=["sampled targets", "all targets"]
)
def test_accuracy_on_held_out_labels(spark, corpus_dir, sample_docs, max_targets):
    labels = read_table(spark, corpus_dir, "labels")
    targets = quality.get_good_doc_ids(labels.where("doc_id % 2 = 0"))
    log_ratios = quality.fit_log_ratios(sample_docs, targets, max_targets=max_targets)
    resampled_df = quality.resample(sample_docs, log_ratios).select(
        "doc_id", col("kept").cast("int")
    )
    retention_rates = dict(
        collect_rows(
            resampled_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_query_retains_largest_gumbel_keys(spark, corpus_dir, sample_docs):
    rows = sorted(
        collect_rows(
            queries.quality_resampling(spark, corpus_dir), "gumbel_key", "kept"
        )
    )
    flags = [kept for _, kept in rows]
    assert (
        len(flags) == sample_docs.count()
        and flags == sorted(flags)
        and 0.8 < np.mean(flags) < 0.95
    )


def test_models_count_all_ngrams_of_distinct_texts(spark, odd_docs, as_if_large):
    def count_ngrams(rows):
        hashed_ngrams = quality.hash_ngrams(
            pa.array(list({text or "" for _, text in rows})), 64
        )
        return sum(np.bincount(buckets, minlength=64) for _, buckets in hashed_ngrams)

    raw_counts = count_ngrams(make_edge_case_rows())
    target_counts = count_ngrams(
        [row for row in make_edge_case_rows() if row[0] in (12, 15)]
    )
    targets = create_local_df(
        spark, [(12,), (15,), (15,), (None,), (999,)], "doc_id long"
    )
    expected = np.log(
        (target_counts + 16)
        / (raw_counts / raw_counts.sum() * target_counts.sum() + 16)
    )
    assert quality.fit_log_ratios(odd_docs, targets, 64) == pytest.approx(expected)


def test_sampling_probability_is_proportional_to_weight(spark):
    log_ratios = np.zeros(2**10)
    [bucket] = next(quality.hash_ngrams(pa.array(["heavy"]), len(log_ratios)))[1]
    log_ratios[bucket] = np.log(3) * 18 / 512
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sample = collect_rows(
        quality.resample(docs, log_ratios, k=2000).where("kept"), "doc_id", "log_weight"
    )
    assert len(sample) == 2000 and sorted(
        {log_weight for _, log_weight in sample}
    ) == pytest.approx([0, np.log(3)])
    assert np.mean([log_weight > 0 for _, log_weight in sample]) == pytest.approx(
        0.75, abs=0.03
    )
    repartitioned_sample_df = quality.resample(
        docs.repartition(5), log_ratios, k=2000
    ).where("kept")
    assert sorted(
        collect_rows(repartitioned_sample_df, "doc_id", "log_weight")
    ) == sorted(sample)


def test_drops_only_blank_texts_when_targets_are_empty(odd_docs, no_docs):
    filtered_df = quality.drop_low_quality(odd_docs, no_docs)
    assert filtered_df.columns == odd_docs.columns
    assert sort_rows(collect_rows(filtered_df, "doc_id", "text")) == sort_rows(
        r for r in make_edge_case_rows() if (r[1] or "").strip()
    )


def test_drops_low_quality_text_sharing_an_id_with_clean_text(spark):
    # Synthetic test data with deliberately corrupted text.
    corrupted_rows = [
        (doc_id, generate_prose(300, n).upper().replace(" ", "!! "))
        for n, doc_id in enumerate([None, 30, 50, 51, 51])
    ]
    clean_rows = [
        (doc_id, generate_prose(300, doc_id or "none"))
        for doc_id in [None, *range(1, 40)]
    ]
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, clean_rows + corrupted_rows),
        spark.range(20).toDF("doc_id"),
    )
    assert sort_rows(collect_rows(filtered_df, "doc_id", "text")) == sort_rows(
        clean_rows
    )


def test_filtering_with_few_labels_is_stable_as_raw_counts_grow(
    spark, corpus_dir, sample_docs, monkeypatch
):
    labels = read_table(spark, corpus_dir, "labels")
    sum_counters = quality.sum_counters
    targets = quality.get_good_doc_ids(labels.where("doc_id % 8 = 0"))

    def scale_raw_counts(*args):
        non_target_counts, target_counts = sum_counters(*args).reshape(2, -1)
        return np.append(
            1000 * (non_target_counts + target_counts) - target_counts, target_counts
        )

    retained_ids = set(
        collect_rows(quality.drop_low_quality(sample_docs, targets), "doc_id")
    )
    monkeypatch.setattr(quality, "sum_counters", scale_raw_counts)
    assert (
        set(collect_rows(quality.drop_low_quality(sample_docs, targets), "doc_id"))
        == retained_ids
    )
    assert (
        np.mean(
            [
                row in retained_ids
                for row in collect_rows(quality.get_good_doc_ids(labels))
            ]
        )
        >= 0.99
    )


def test_threshold_lies_between_held_out_targets_and_negative_examples(spark):
    # Synthetic test data with deliberately corrupted text.
    corrupted_row = (9, generate_prose(300, "junk").upper().replace(" ", "!! "))
    docs = make_documents_df(
        spark, [*((n, generate_prose(300, n)) for n in range(9)), corrupted_row]
    )

    def make_ids_df(*doc_ids):
        return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")

    def score_text(text, log_ratios):
        ngrams = np.concatenate(
            [
                buckets
                for _, buckets in quality.hash_ngrams(pa.array([text]), len(log_ratios))
            ]
        )
        return log_ratios[ngrams].sum() / (len(ngrams) + 16)

    model = quality.QualityModel.fit(docs, make_ids_df(0, 1), make_ids_df(9))
    min_target_score = min(
        score_text(
            generate_prose(300, n), quality.fit_log_ratios(docs, make_ids_df(1 - n))
        )
        for n in (0, 1)
    )
    assert model.threshold == pytest.approx(
        (min_target_score + score_text(corrupted_row[1], model.log_ratios)) / 2
    )


def test_retains_heavily_duplicated_clean_unlabelled_text(spark):
    # Synthetic test data with deliberately corrupted text.
    corrupted_rows = [
        (-n, generate_prose(100, -n).upper().replace(" ", "!! ")) for n in range(1, 40)
    ]
    clean_rows = [
        (doc_id, generate_prose(100, min(doc_id, 2000))) for doc_id in range(3020)
    ]
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, clean_rows + corrupted_rows),
        spark.range(600).toDF("doc_id"),
    )
    assert sorted(collect_rows(filtered_df, "doc_id")) == [
        (doc_id,) for doc_id, _ in clean_rows
    ]
