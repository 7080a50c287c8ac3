"""Byte-level BPE that encodes every distinct word of the corpus exactly once.

1. Texts are pre-tokenized into words, one block of documents at a time. Each block is dictionary-encoded:
   it stores its distinct words and the dictionary index of the word at each position.
2. The words are hash-partitioned, so all occurrences of a word land in one bucket and are encoded once.
3. The token ids are joined back to their blocks and reordered by position.

A word is shuffled once per block regardless of its frequency, so there are no hot keys. Words and ids with
the same destination are packed into one compressed row, which is much smaller than one row each.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)

from caretrail.llm.spans import (
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    hash_words,
    sizes_to_offsets,
)
from caretrail.llm.tables import materialize_bucketed, select_texts
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    split_balanced_ranges,
    map_batches,
    prepare_workers,
    iter_text_blocks,
)
from caretrail.llm.word_table import TOKEN_IDS_TYPE, EncodingCache
from caretrail.operators.skew import get_shuffle_partitions

# Pre-tokenization regex used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the number of distinct words that an encoding task holds in memory.
_WORDS_PER_BUCKET = 2_000_000
_WORDS_PER_BATCH = 200_000
# Size of the k-minimum-values (KMV) sketch, which estimates the distinct word count to about 6%.
_SKETCH_SIZE = 256
# A Unicode noncharacter, guaranteed to stay unassigned in every version.
_UNASSIGNED = "\uffff"

_BLOCKS_SCHEMA = "doc_ids array<long>, doc_words binary, positions binary, sketch array<double>, word_sizes binary, words binary"
_WORDS_SCHEMA = "block long, bucket int, word_sizes binary, words binary"
_IDS_SCHEMA = "block long, bucket int, id_counts binary, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one Base64-encoded token and its id per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id` and token `ids` per row. Each `pattern` match is encoded separately, with no special tokens.

    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Rows with a null or
    duplicate id are encoded normally, extra columns are ignored, and empty input gives empty output.
    Letters and numbers are classified according to the Unicode version of the tokenizer libraries.
    """
    pretokenized_df = map_batches(
        select_texts(docs_df),
        partial(
            _pretokenize_blocks, pattern=pattern, too_new=_find_unsupported_chars()
        ),
        _BLOCKS_SCHEMA,
    )
    blocks_df = materialize_bucketed(
        pretokenized_df.withColumn("block", monotonically_increasing_id()), "block"
    )
    buckets = max(
        get_shuffle_partitions(docs_df),
        _estimate_distinct_words(blocks_df) // _WORDS_PER_BUCKET,
    )

    words_df = map_batches(
        blocks_df.select("block", "word_sizes", "words"),
        partial(_partition_words, buckets=buckets),
        _WORDS_SCHEMA,
    )
    partitioned_df = words_df.repartitionById(buckets, "bucket").sortWithinPartitions(
        "bucket"
    )
    ids_df = map_batches(
        partitioned_df,
        partial(
            _encode_words, ranks=docs_df.sparkSession.sparkContext.broadcast(ranks)
        ),
        _IDS_SCHEMA,
    )
    block_ids_df = ids_df.groupBy("block").agg(
        collect_list(struct("bucket", "id_counts", "ids")).alias("answers")
    )
    joined_df = blocks_df.join(block_ids_df.hint("merge"), "block", "left")
    return map_batches(
        joined_df,
        partial(_reassemble_documents, buckets=buckets),
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `ids` to bytes, adding or replacing the column `decoded`.

    The id-to-bytes lookup table is no larger than the vocabulary, so it is broadcast and joined map-side,
    which preserves token order. `decoded` is null if `ids` is null or contains an unknown id.
    """
    spark = encoded_df.sparkSession
    prepare_workers(spark)
    vocab_broadcast = spark.sparkContext.broadcast(
        (pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys(), pa.binary()))
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab_ids, vocab_tokens = vocab_broadcast.value
        tokens = vocab_tokens.take(pc.index_in(ids.flatten(), vocab_ids))
        decoded = pc.binary_join(
            to_list_array(
                tokens, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # The part starting at i ends at ends[i], which is set to 0 once it is merged into the previous part.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


@cache
def _find_unsupported_chars() -> str:
    """Return the letters and numbers that `regex` recognizes but the tokenizer libraries' Unicode version lacks."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return tokenizers.normalizers.Replace(
        tokenizers.Regex(alnum_pattern), ""
    ).normalize_str(alnum_chars)


def _pretokenize_blocks(
    batches: Batches, pattern: str, too_new: str
) -> Iterator[Columns]:
    splitter = regex.compile(pattern)
    translation_table = dict.fromkeys(map(ord, too_new), _UNASSIGNED)

    def split_words(text: str, has_unsupported: bool) -> list[str]:
        if has_unsupported:
            return [
                text[slice(*match.span())]
                for match in splitter.finditer(text.translate(translation_table))
            ]
        return splitter.findall(text, concurrent=False)

    for block in iter_text_blocks(batches, 8 * BLOCK_BYTES):
        texts = (
            text.as_py().decode(errors="replace")
            for text in block["text"].cast(pa.large_binary())
        )
        has_unsupported = pc.match_substring_regex(
            block["text"], f"[{_UNASSIGNED}{too_new}]"
        ).to_pylist()
        words_per_doc = [
            pa.array(doc_words, pa.string())
            for doc_words in map(split_words, texts, has_unsupported)
        ]
        dict_encoded = pa.concat_arrays(words_per_doc).dictionary_encode()
        # Sort the dictionary by word frequency so that the positions compress well.
        order = np.argsort(-np.bincount(dict_encoded.indices), kind="stable")
        positions = np.argsort(order)[dict_encoded.indices.to_numpy()]
        word_sizes, words = _compress_words(dict_encoded.dictionary.take(order))
        word_counts = _compress_ints([len(doc_words) for doc_words in words_per_doc])
        sketch = np.sort(hash_words(dict_encoded.dictionary))[:_SKETCH_SIZE] / 2.0**64
        yield [block["doc_id"].to_pylist()], [word_counts], [
            _compress_ints(positions)
        ], [sketch], [word_sizes], [words]


def _estimate_distinct_words(blocks_df: DataFrame) -> int:
    """Estimate the distinct word count from the blocks' KMV sketches. It grows far more slowly than the corpus."""
    sketch_df = (
        blocks_df.select(explode("sketch").alias("hash"))
        .distinct()
        .orderBy("hash")
        .limit(_SKETCH_SIZE)
    )
    count, max_hash = sketch_df.agg(F.count("*"), F.max("hash")).first()
    return count if count < _SKETCH_SIZE else int((count - 1) / max_hash)


def _sort_by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by bucket, and the sorted bucket ids. Token ids come back in this order."""
    bucket_ids = (hash_words(words) >> 32) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _partition_words(batches: Batches, buckets: int) -> Iterator[Columns]:
    for block in _rows(batches):
        words = _decompress_words(block)
        order, bucket_ids = _sort_by_bucket(words, buckets)
        nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
        payloads = [
            _compress_words(words.take(order[start:end]))
            for start, end in pairwise(sizes_to_offsets(counts))
        ]
        if payloads:
            yield [block["block"]] * len(nonempty_buckets), nonempty_buckets, *map(
                list, zip(*payloads)
            )


def _encode_words(
    batches: Batches, ranks: Broadcast[Mapping[bytes, int]]
) -> Iterator[Columns]:
    encode_word = partial(merge_bytes, ranks=ranks.value)
    for bucket, rows in groupby(_rows(batches), itemgetter("bucket")):
        encoding_cache = EncodingCache(
            lambda words: pa.array(map(encode_word, words.to_pylist()), TOKEN_IDS_TYPE)
        )
        for row in rows:
            ids = encoding_cache.ids_of(_decompress_words(row))
            yield [row["block"]], [bucket], [_compress_ints(ids.value_lengths())], [
                _compress_ints(ids.flatten())
            ]


def _reassemble_documents(batches: Batches, buckets: int) -> Iterator[Columns]:
    for block in _rows(batches):
        bucket_results = sorted(block["answers"] or [], key=itemgetter("bucket"))
        counts, ids = (
            _decompress_ints(*(result[field] for result in bucket_results))
            for field in ("id_counts", "ids")
        )
        order, _ = _sort_by_bucket(_decompress_words(block), buckets)
        ids_by_word = to_list_array(ids, sizes_to_offsets(counts)).take(
            np.argsort(order)
        )
        positions = _decompress_ints(block["positions"])
        doc_offsets = sizes_to_offsets(_decompress_ints(block["doc_words"]))
        for start, end in split_balanced_ranges(np.diff(doc_offsets), _WORDS_PER_BATCH):
            offsets = doc_offsets[start : end + 1]
            ordered_ids = ids_by_word.take(positions[offsets[0] : offsets[-1]])
            yield block["doc_ids"][start:end], to_list_array(
                ordered_ids.values, ordered_ids.offsets.to_numpy()[offsets - offsets[0]]
            )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _compress_ints(numbers: np.ndarray | pa.Array | list[int]) -> bytes:
    """Compress 32-bit integers with zstd after splitting them into byte planes (byte stream split)."""
    return zstandard.compress(
        np.asarray(numbers).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(*chunks: bytes) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8).reshape(4, -1)
        for chunk in chunks
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), "<i4")


def _compress_words(words: pa.Array) -> tuple[bytes, bytes]:
    data, offsets = to_byte_buffer(words)
    return _compress_ints(np.diff(offsets)), zstandard.compress(data.tobytes())


def _decompress_words(row: dict) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(row["words"]), np.uint8)
    return from_byte_buffer(data, sizes_to_offsets(_decompress_ints(row["word_sizes"])))
