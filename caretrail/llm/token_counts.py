"""Count tokens map-side, using a two-tier lookup of each pre-token's token count.

The first tier is a broadcast hash table of frequent pre-tokens. Misses fall back to a per-worker
cache backed by the tokenizer. Lookups never shuffle pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from caretrail.llm.spans import segment_sums
from caretrail.llm.tables import stored, select_texts
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)
from caretrail.llm.tokenizer import PreTokens, Tokenizer
from caretrail.llm.word_table import WordTable

_MAX_BROADCAST_WORD_LENGTH = 32
_BLOCK_BYTES = 4 * BLOCK_BYTES


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_words: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching the tokenizer library's count for the full text.

    The broadcast table holds up to `max_broadcast_words` pre-tokens of at most 32 bytes, selected from all
    documents. This limit only affects which tier serves a lookup, never the resulting counts.

    A null or empty text has zero bytes and zero tokens. Rows with null or duplicate ids are counted like
    any other, extra columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = Tokenizer.broadcast(spark, tokenizer_path)
    frequent_words = _get_frequent_words(
        texts.select("text"), tokenizer, max_broadcast_words
    ).toArrow()
    # A lookup miss returns index -1, which selects the sentinel appended here.
    lengths = np.append(frequent_words["length"].to_numpy(), np.int16(-1))
    broadcast_lookup = spark.sparkContext.broadcast(
        (WordTable(frequent_words["word"].combine_chunks()), lengths)
    )

    def count_document_tokens(batches: Batches) -> Iterator[Columns]:
        table, table_lengths = broadcast_lookup.value
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens = PreTokens.of(block["text"])
            token_counts = table_lengths[table.find(pre_tokens.words)].astype(np.int64)
            misses = np.flatnonzero(token_counts < 0)
            token_counts[misses] = tokenizer.value.encode_words(
                pre_tokens.words.take(misses)
            ).value_lengths()
            token_counts = np.append(
                token_counts,
                tokenizer.value.encode_whole(pre_tokens.openings).value_lengths(),
            )
            yield block["doc_id"], pc.binary_length(block["text"]), segment_sums(
                token_counts[pre_tokens.codes], pre_tokens.offsets
            )

    return map_batches(
        texts, count_document_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _get_frequent_words(
    texts: DataFrame, tokenizer: Broadcast[Tokenizer], limit: int
) -> DataFrame:
    """Return at most `limit` frequent short pre-tokens, as each `word` and its `length` in tokens.

    Each partition tracks its top `limit` pre-tokens. Their counts are summed across partitions, and words
    are selected if their total meets a power-of-two threshold.
    """

    def find_top_words(batches: Batches) -> Iterator[Columns]:
        words = pa.array([], pa.large_binary())
        counts = np.zeros(0)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens = PreTokens.of(block["text"])
            short_indices = np.flatnonzero(
                pc.binary_length(pre_tokens.words).to_numpy()
                <= _MAX_BROADCAST_WORD_LENGTH
            )
            merged = pa.concat_arrays(
                [words, pre_tokens.words.take(short_indices)]
            ).dictionary_encode()
            totals = np.bincount(
                merged.indices,
                np.append(counts, np.bincount(pre_tokens.codes)[short_indices]),
            )
            top_indices = np.argsort(-totals, kind="stable")[:limit]
            words = merged.dictionary.take(top_indices)
            counts = totals[top_indices]
        yield words, counts.astype(np.int64)

    def count_word_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["word"], tokenizer.value.encode_words(
                batch["word"].cast(pa.large_binary())
            ).value_lengths()

    # A word that only occurs at the start of a text is never looked up and has a count of 0.
    partition_counts = map_batches(
        texts, find_top_words, "word binary, count long"
    ).where(col("count") > 0)
    frequent_words = stored(
        partition_counts.groupBy("word").agg(floor(log2(F.sum("count"))).alias("level"))
    )
    total = 0
    for level, num_words in sorted(
        frequent_words.groupBy("level").count().collect(), reverse=True
    ):
        total += num_words
        if total > limit:
            frequent_words = frequent_words.where(col("level") > level)
            break
    return map_batches(frequent_words, count_word_tokens, "word binary, length short")
