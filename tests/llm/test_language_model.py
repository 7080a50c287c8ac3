"""Test that mixer probabilities are normalized and favour in-domain text, and that the unigram baseline is exact."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from caretrail.llm import queries
from caretrail.llm.context_mixing import ContextMixer, ByteNgrams, count_keys
from caretrail.llm.language_model import LanguageModel, TokenStream, score_documents
from caretrail.llm.statements import UNIGRAM_SCORES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_results_equal, collect_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def extract_ngrams(texts):
    return TokenStream.of(pa.array([text or "" for text in texts])).grams()


def train_model(texts):
    ngrams = extract_ngrams(texts)
    return ContextMixer(*count_keys(ngrams.distinct, ngrams.occurrences()))


@pytest.fixture(scope="module")
def mixer():
    return train_model([generate_prose(20_000, "training")])


def test_normalization_joins_tokens_with_single_spaces():
    stream = TokenStream.of(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    normalized_texts = [
        bytes(stream.data[start:end])
        for start, end in zip(stream.offsets, stream.offsets[1:])
    ]
    assert normalized_texts == [b" ".join(tokenize(text)) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("length", [1, 256, 768])
def test_next_byte_probabilities_sum_to_one(mixer, length):
    prefix = generate_prose(400, "unseen").encode()[:length]
    texts = [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    bits = mixer.bits(
        ByteNgrams.of(
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        )
    )
    assert np.sum(2 ** (bits[0] - bits[1:])) == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_to_out_of_domain_text(mixer):
    reversed_text = generate_prose(30, "unseen")[::-1] + " "
    single_bits, repeated_bits = mixer.bits(
        extract_ngrams([reversed_text, reversed_text * 50])
    )
    assert repeated_bits / 50 < 0.9 * single_bits


def test_large_corpus_with_disjoint_alphabet_does_not_affect_score(spark):
    # Synthetic random text with more contexts than the broadcast limit.
    alphabet = np.frombuffer(b"0123456789!#$%&()*+-/:;<=>?@[]^_{|}~", np.uint8)
    noise_rows = [
        (n, "0" + np.random.default_rng(n).choice(alphabet, 60_000).tobytes().decode())
        for n in range(20)
    ]
    training_rows = [(99, generate_prose(2000, "training"))]
    unseen_df = make_documents_df(spark, [(1, generate_prose(300, "unseen"))])
    # The first byte of every text has the same context, so the baseline needs those bytes too.
    first_byte_rows = [(doc_id, text[0]) for doc_id, text in noise_rows]
    baseline_df, noisy_df = (
        LanguageModel.fit(make_documents_df(spark, training_rows + rows)).score(
            unseen_df
        )
        for rows in (first_byte_rows, noise_rows)
    )
    assert noisy_df.first()["score"] == pytest.approx(
        baseline_df.first()["score"], rel=1e-9
    )


@pytest.mark.parametrize(
    "table_keys, table_tokens",
    [(0, 0), (500, 100), (2**20, 100)],
    ids=["all joined", "frequent ones broadcast", "all contexts broadcast"],
)
def test_edge_case_scores_match_single_process_reference(
    odd_docs, as_if_large, table_keys, table_tokens
):
    training_texts = [
        text for doc_id, text in make_edge_case_rows() if doc_id not in (6, 14, 15)
    ]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    mixer = train_model(training_texts)
    expected = []
    for doc_id, text in make_edge_case_rows():
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((n + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for n in frequencies
        )
        [bits], num_bytes = mixer.bits(extract_ngrams([text])), len(
            b" ".join(tokenize(text))
        )
        exact_fields = (
            doc_id,
            doc_id in (6, 14, 15),
            len(frequencies),
            sum(n > 0 for n in frequencies),
            counts.total(),
        )
        expected.append(
            (*exact_fields, base_score, -bits * math.log10(2), bits / num_bytes)
        )
    actual = collect_rows(
        score_documents(
            odd_docs, col("doc_id").isin(6, 14, 15), table_keys, table_tokens
        )
    )
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:5])) for rows in (actual, expected)),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:]
        )


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    scored = queries.language_model_scores(spark, corpus_dir).toArrow()
    ids = scored["doc_id"].to_pylist()
    assert scored["held_out"].to_pylist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids
    ]
    with duckdb.connect() as connection:
        connection.register(
            "held_out", scored.filter(scored["held_out"]).select(["doc_id"])
        )
        connection.register("scored", scored)
        for name in ("documents", "labels"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(UNIGRAM_SCORES_SQL).to_arrow_table()
        bits_per_byte_sql = "FROM scored JOIN labels USING (doc_id) SELECT avg(bits_per_byte) WHERE held_out AND quality = 1"
        assert connection.sql(bits_per_byte_sql).fetchall()[0][0] < 2.6
    assert_results_equal(scored.select(expected.column_names), expected)


def test_incremental_training_of_saved_model_matches_full_fit(spark, tmp_path):
    initial_rows = make_edge_case_rows()[:14]
    new_rows = make_edge_case_rows()[14:]
    LanguageModel.fit(make_documents_df(spark, initial_rows)).save(tmp_path / "model")
    extended_model = LanguageModel.load(spark, tmp_path / "model").extended(
        make_documents_df(spark, new_rows)
    )
    unseen_df = make_documents_df(
        spark,
        [(1, generate_prose(500, "unseen")), (2, None), (None, "unheard-of words")],
    )
    assert_results_equal(
        extended_model.score(unseen_df),
        LanguageModel.fit(make_documents_df(spark, initial_rows + new_rows)).score(
            unseen_df
        ),
    )


def test_load_rejects_incomplete_model(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError, match="no complete model"):
        LanguageModel.load(spark, tmp_path)


def test_handles_empty_training_set(spark, no_docs):
    scored_df = score_documents(make_documents_df(spark, [(1, "two words")]), lit(True))
    assert collect_rows(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "bits_per_byte"
    ) == [(3, 0, 0, pytest.approx(0), 8)]
    assert score_documents(no_docs, lit(False)).collect() == []
