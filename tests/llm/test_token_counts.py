"""Counting and encoding by pre-token matches the reference tokenizers' output for whole texts."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings, strategies

from caretrail.llm import queries
from caretrail.llm.tasks import split_balanced_ranges
from caretrail.llm.token_counts import count_tokens
from caretrail.llm.tokenizer import Tokenizer, get_tokenizer_path
from caretrail.llm.word_table import TOKEN_IDS_TYPE, EncodingCache, WordTable
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    edge_case_text_strategy,
    sort_rows,
)
from tests.support import get_query_plan, collect_rows


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


def reference_token_counts(model_path, rows):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "table_words", [0, 50, 200_000], ids=["cache only", "both tiers", "large table"]
)
def test_edge_case_counts_match_reference_across_cache_tiers(
    odd_docs, model_path, table_words
):
    counts = count_tokens(odd_docs, model_path, table_words)
    assert sort_rows(collect_rows(counts)) == sort_rows(
        reference_token_counts(model_path, make_edge_case_rows())
    )


def test_counts_sample_corpus_without_shuffle(
    spark, corpus_dir, sample_docs, model_path
):
    counts = queries.token_counts(spark, corpus_dir)
    expected = [
        (*row, row[2] > 4096)
        for row in reference_token_counts(
            model_path, collect_rows(sample_docs, "doc_id", "text")
        )
    ]
    assert "Exchange" not in get_query_plan(counts)
    assert sorted(collect_rows(counts)) == sorted(expected) and any(
        row[3] for row in expected
    )


def test_broadcast_word_table_is_built_from_all_documents(
    spark, model_path, monkeypatch
):
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )
    frequent_words = [f" {letter}word" for letter in "abcdefghijkl"]
    texts = ["first" + word * 500 for word in frequent_words]
    count_tokens(
        make_documents_df(spark, list(enumerate(texts + ["filler"] * 40_000))),
        model_path,
    )
    table, _ = broadcast_values[-1]
    assert (table.find(pa.array(frequent_words, pa.large_binary())) >= 0).all()


def test_handles_empty_input(no_docs, model_path):
    assert count_tokens(no_docs, model_path).collect() == []


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_no_token_crosses_a_pre_token_boundary(spark, name):
    tokenizer = Tokenizer.broadcast(spark, get_tokenizer_path(name)).value

    @settings(max_examples=150, deadline=None, database=None)
    @given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=6))
    def assert_encodings_match(texts):
        assert tokenizer.encode(pa.array(texts)) == tokenizer.encode_whole(
            pa.array(texts)
        )

    assert_encodings_match()


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    tokenizer = Tokenizer.broadcast(
        spark, get_tokenizer_path("byte_bpe_50k.json")
    ).value
    # Synthetic test data with deliberately corrupted text.
    invalid = pa.array([b"one tw\xff \xc3 three four"])
    sanitized = pa.array(["one tw\ufffd \ufffd three four"])
    assert tokenizer.encode(invalid) == tokenizer.encode_whole(sanitized)


def test_full_cache_does_not_change_token_ids(spark, model_path, monkeypatch):
    monkeypatch.setattr("caretrail.llm.tokenizer.CACHE_BYTES", 2000)
    tokenizer = Tokenizer.broadcast(spark, model_path).value
    for text in (generate_prose(300, seed) for seed in range(5)):
        assert tokenizer.encode(pa.array([text])) == tokenizer.encode_whole(
            pa.array([text])
        )


def test_rejects_vocabulary_with_cross_word_tokens(spark, tmp_path):
    cross_word_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    )
    cross_word_tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="across words"):
        Tokenizer.broadcast(spark, tmp_path / "spanning.json")


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.binary(max_size=3), unique=True),
    strategies.integers(0, 20),
)
def test_word_table_finds_only_inserted_words(words, num_inserted):
    table = WordTable(pa.array(words[: num_inserted // 2], pa.binary()))
    table.add(pa.array(words[num_inserted // 2 : num_inserted], pa.binary()))
    assert table.find(pa.array(words, pa.binary())).tolist() == [
        n if n < num_inserted else -1 for n in range(len(words))
    ]


def test_cache_encodes_each_word_once():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), TOKEN_IDS_TYPE)

    cache = EncodingCache(encode)
    for words in ([b"a", b"bc"], [b"", b"bc", b"a"]):
        assert cache.ids_of(pa.array(words)).to_pylist() == [
            list(word) for word in words
        ]
    assert cache_misses == [b"a", b"bc", b""]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(0, 300)))
def test_ranges_cover_all_rows_with_bounded_size(sizes):
    ranges = list(split_balanced_ranges(np.array(sizes, int), 100))
    assert [n for start, end in ranges for n in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start:end]) <= 100 + 2 * max(sizes) for start, end in ranges)
