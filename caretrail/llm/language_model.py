"""Score documents with a context-mixing language model of the corpus and a unigram baseline.

Both models tokenize a text into words, with A-Z lowercased, followed by an end token. The mixer operates
on bytes, with a single space after each word and a newline as the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from caretrail.llm.context_mixing import ORDERS, ByteNgrams
from caretrail.llm.contexts import (
    merge_context_counts,
    count_contexts,
    map_with_bit_costs,
)
from caretrail.llm.saved import load_model, save_model
from caretrail.llm.spans import (
    LOWER_CASE,
    WORD_BYTES,
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
)
from caretrail.llm.tables import stored, select_texts
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)
from caretrail.llm.word_table import WordTable
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.files import Location

_SPACE, _END = ord(" "), ord("\n")
_NORMALIZATION_TABLE = (
    np.where(WORD_BYTES, LOWER_CASE, _SPACE).astype(np.uint8).tobytes()
)
_SMOOTHING_COUNT = 0.5
_MAX_BROADCAST_KEYS = 2**20
_MAX_BROADCAST_TOKENS = 500_000
_MAX_BROADCAST_TOKEN_LENGTH = 32
_CONTEXTS_FOLDER = "contexts"
_SCORED_SCHEMA = (
    "n_tokens long, n_bytes long, bits double, log_counts double, rare array<binary>"
)


@dataclass(frozen=True)
class TokenStream:
    """Normalized texts concatenated into one byte buffer, with `offsets` marking their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenStream:
        data, offsets = to_byte_buffer(texts)
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        data = np.insert(
            data, offsets[1:].repeat(2), np.tile([_SPACE, _END], len(texts))
        )
        follows_word = np.append(False, (data[:-1] != _SPACE) & (data[:-1] != _END))
        data = data[follows_word | (data != _SPACE)]
        return cls(data, np.append(0, np.flatnonzero(data == _END) + 1))

    def tokens(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all tokens and each text's offset into them. Words include their trailing space."""
        boundaries = np.append(
            0, np.flatnonzero((self.data == _SPACE) | (self.data == _END)) + 1
        )
        return from_byte_buffer(
            self.data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, self.offsets)

    def grams(self) -> ByteNgrams:
        return ByteNgrams.of(self.data, self.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted to a corpus: token counts in `vocabulary`, and the predictors' counts in `contexts`.

    Both are raw counts, so summing the models of separate corpora gives the model of their union.
    """

    vocabulary: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit a model on every row. A null text contributes only the end token."""
        texts = select_texts(docs).select("text")
        return cls(_build_vocabulary(texts), count_contexts(texts, _extract_ngrams))

    def extended(self, docs: DataFrame) -> LanguageModel:
        """Return a model incrementally updated with `docs`, without rereading the original corpus."""
        delta_model = self.fit(docs)
        vocabulary = _sum_token_counts(
            self.vocabulary.unionByName(delta_model.vocabulary)
        )
        return LanguageModel(
            vocabulary, merge_context_counts(self.contexts, delta_model.contexts)
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.contexts.write.parquet(
            (Location(self.contexts.sparkSession, str(path)) / _CONTEXTS_FOLDER).path
        )
        save_model(path, self.vocabulary, {"orders": ORDERS})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model."""
        vocabulary, arrays = load_model(spark, path)
        if tuple(arrays.get("orders", ())) != ORDERS:
            raise ValueError(
                f"The model at {path} has other predictors and must be fitted again"
            )
        return cls(
            vocabulary,
            spark.read.parquet((Location(spark, str(path)) / _CONTEXTS_FOLDER).path),
        )

    def score(
        self,
        docs: DataFrame,
        *extra_columns: Column,
        table_keys: int = _MAX_BROADCAST_KEYS,
        table_tokens: int = _MAX_BROADCAST_TOKENS,
    ) -> DataFrame:
        """Return each row's `doc_id`, its `extra_columns`, and the scores described in `score_documents`."""
        sc = docs.sparkSession.sparkContext
        vocabulary = self.vocabulary
        train_tokens, vocab_size = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        frequent = _get_frequent_tokens(vocabulary, table_tokens).toArrow()
        # Tokens missing from the lookup table get index -1, which selects the appended zero.
        log_counts = np.append(
            np.log10(frequent["count"].to_numpy() + _SMOOTHING_COUNT), 0.0
        )
        unigrams = sc.broadcast(
            (WordTable(frequent["token"].combine_chunks()), log_counts)
        )

        def score_block(block: pa.RecordBatch, bits: np.ndarray) -> Columns:
            return block["carried"], *_score_block(block["text"], bits, *unigrams.value)

        texts = select_texts(docs, *extra_columns)
        texts = texts.select(
            struct(*texts.drop("text").columns).alias("carried"), "text"
        )
        schema = f"{texts.drop('text').schema.toDDL()}, {_SCORED_SCHEMA}"
        scored = map_with_bit_costs(
            texts, _extract_ngrams, self.contexts, table_keys, score_block, schema
        )
        scored = stored(scored.withColumn("row", monotonically_increasing_id()))
        log_total = float(np.log10(train_tokens + _SMOOTHING_COUNT * (vocab_size + 1)))
        all_log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        return scored.join(
            _aggregate_rare_tokens(scored, vocabulary), "row", "left"
        ).select(
            "carried.*",
            "n_tokens",
            (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (all_log_counts - col("n_tokens") * log_total).alias("base_score"),
            (-col("bits") * log10(lit(2))).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_keys: int = _MAX_BROADCAST_KEYS,
    table_tokens: int = _MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Fit a model on the rows where `held_out` is false or null, then score all rows.

    `score` is the mixer's log10 probability of the text, and `bits_per_byte` is the equivalent cost in bits per
    normalized byte. `base_score` is the unigram log10 probability, with additive smoothing of 0.5 for
    each distinct token and one unknown token. Of the text's `n_tokens`, `n_known` occur among the
    `train_tokens`. Every context is counted separately. At most `table_keys` counts of frequent contexts and
    `table_tokens` frequent tokens are broadcast and the rest are joined; these limits do not affect the results.

    A null or empty text consists of just the end token. Rows with a null or duplicate id are used for training
    and scored like any other. With no training data, every byte costs eight bits and `base_score` is 0.
    Extra columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    model = LanguageModel.fit(texts.where(~col("held_out")))
    return model.score(
        texts, col("held_out"), table_keys=table_keys, table_tokens=table_tokens
    )


def _extract_ngrams(texts: pa.Array) -> ByteNgrams:
    return TokenStream.of(texts).grams()


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct `token` with its `count`."""

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, 8 * BLOCK_BYTES):
            tokens, _ = TokenStream.of(block["text"]).tokens()
            yield tokens.dictionary, np.bincount(tokens.indices)

    return _sum_token_counts(
        map_batches(texts, count_tokens, "token binary, count long")
    )


def _sum_token_counts(counts: DataFrame) -> DataFrame:
    return stored(counts.groupBy("token").agg(F.sum("count").alias("count")))


def _get_frequent_tokens(vocabulary: DataFrame, max_tokens: int) -> DataFrame:
    """Return at most `max_tokens` of the most frequent short tokens, using a power-of-two count threshold."""
    short_tokens = vocabulary.where(length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
    log2_count = floor(log2("count"))
    total_tokens = 0
    for exponent, num_tokens in sorted(
        short_tokens.groupBy(log2_count).count().collect(), reverse=True
    ):
        total_tokens += num_tokens
        if total_tokens > max_tokens:
            return short_tokens.where(log2_count > exponent)
    return short_tokens


def _score_block(
    texts: pa.Array, bits: np.ndarray, word_table: WordTable, log_counts: np.ndarray
) -> Columns:
    """Compute the `_SCORED_SCHEMA` columns. Tokens missing from `word_table` are returned in `rare`."""
    stream = TokenStream.of(texts)
    tokens, offsets = stream.tokens()
    codes = tokens.indices.to_numpy()
    table_indices = word_table.find(tokens.dictionary)[codes]
    rare_positions = np.flatnonzero(table_indices < 0)
    rare_tokens = to_list_array(
        tokens.dictionary.take(codes[rare_positions]),
        np.searchsorted(rare_positions, offsets),
    )
    log_count_sums = np.add.reduceat(log_counts[table_indices], offsets[:-1])
    return np.diff(offsets), np.diff(stream.offsets), bits, log_count_sums, rare_tokens


def _aggregate_rare_tokens(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    rare_counts = skew_aware_join(
        scored.select("row", explode("rare").alias("token")),
        vocabulary,
        "token",
        "left",
    )
    return rare_counts.groupBy("row").agg(
        F.sum(log10(coalesce("count", lit(0)) + _SMOOTHING_COUNT)).alias(
            "rare_log_counts"
        ),
        count_if(col("count").isNull()).alias("n_unknown"),
    )
