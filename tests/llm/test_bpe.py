"""Test that byte-level BPE matches tiktoken and round-trips the input bytes."""

from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from caretrail.llm import bpe, queries
from caretrail.llm.tables import create_local_df
from caretrail.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows
from tests.support import get_query_plan, collect_rows


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_round_trip(odd_docs, name):
    ranks = bpe.read_ranks(get_tokenizer_path(name))
    encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        collect_rows(bpe.decode(bpe.encode(odd_docs, ranks), ranks))
    ) == sort_rows(expected)


def test_pretokenization_matches_tiktoken_for_all_characters(spark, ranks):
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    # After a letter or number the apostrophe is grouped with the "s"; otherwise, with the preceding character.
    rows = [
        (start, "'s".join(characters[start : start + 500]) + "'s")
        for start in range(0, len(characters), 500)
    ]
    encode = make_reference_encoder(ranks)
    actual = dict(collect_rows(bpe.encode(make_documents_df(spark, rows), ranks)))
    assert [doc_id for doc_id, text in rows if actual[doc_id] != encode(text)] == []


def test_sample_corpus_digests_match_reference(spark, corpus_dir, sample_docs, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in collect_rows(sample_docs, "doc_id", "text"):
        token_ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert (
        get_query_plan(result_df).count("Exchange") == 2
    ), "words and ids are shuffled, but not the positions"
    assert sorted(collect_rows(result_df)) == sorted(expected)


@pytest.mark.parametrize("blocks", [1, 6])
def test_bucket_count_depends_only_on_distinct_words(spark, ranks, monkeypatch, blocks):
    monkeypatch.setattr(bpe, "_WORDS_PER_BUCKET", 250)
    text = " ".join(map(str, range(5000)))
    docs_df = spark.range(blocks, numPartitions=blocks).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    encoded_df = bpe.encode(docs_df, ranks)
    assert (
        16
        <= int(regex.search(r"bucket#\d+\)*, (\d+)\)", get_query_plan(encoded_df))[1])
        <= 24
    )
    assert (
        collect_rows(encoded_df, "ids")
        == [(make_reference_encoder(ranks)(text),)] * blocks
    )


def test_merge_tie_breaking_matches_tiktoken(ranks):
    encode_as_one_word = make_reference_encoder(ranks, r"(?s).+")

    @settings(max_examples=300, deadline=None, database=None)
    @given(strategies.text("aeint .-=0é", min_size=1, max_size=60))
    def assert_matches_reference(word):
        assert bpe.merge_bytes(word.encode(), ranks) == encode_as_one_word(word)

    assert_matches_reference()


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [([64, 65],), (None,), ([],), ([64, 50256],), ([None],), ([-1],), ([66],)]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "ids array<int>").coalesce(1), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        None,
        b"",
        None,
        None,
        None,
        b"c",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no documents", "no words"]
)
def test_handles_empty_input(spark, ranks, rows):
    result_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), ranks), ranks)
    assert sorted(collect_rows(result_df)) == [(doc_id, [], b"") for doc_id, _ in rows]
