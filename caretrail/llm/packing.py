"""Pack documents into fixed-length training sequences, splitting only those that are too long.

The whole corpus is one bin packing instance, so no space is wasted at partition boundaries. The driver
plans from the histogram of piece lengths alone; each piece is then joined to its placement by length rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from caretrail.llm.packing_plan import best_fit_decreasing, reduce_instance
from caretrail.llm.spans import to_list_array, sizes_to_offsets
from caretrail.llm.tables import create_local_df, stored, select_texts, with_rank
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)
from caretrail.llm.tokenizer import Tokenizer
from caretrail.operators.skew import hint_build_side

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENTS_SCHEMA = "size long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long, fixed boolean"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize, split and pack the documents, returning one row per piece.

    `end_id` is appended to each document's tokens. Documents longer than `capacity` are split into
    full-length pieces, except that the first may be shorter. The columns are `doc_id`, `piece`, `start`
    (within the document), `length`, `ids_crc32`, those added by `place_pieces`, and `ids` if `with_ids` is true.

    A null or empty text is encoded as just `end_id`. Rows with a null or duplicate id are packed like any
    other, extra columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = Tokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
            encoded = tokenizer.value.encode(block["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<i4", copy=False)
            doc_indices, piece_indices, starts, lengths = _compute_piece_bounds(
                encoded.value_lengths().to_numpy() + 1, capacity
            )
            offsets = sizes_to_offsets(lengths)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            columns = [
                block["doc_id"].take(doc_indices),
                piece_indices,
                starts,
                lengths,
                checksums,
            ]
            yield [*columns, to_list_array(ids, offsets)] if with_ids else columns

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    pieces = stored(
        map_batches(select_texts(docs), tokenize_and_split, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    packed_df = place_pieces(pieces.drop("ids"), capacity)
    if with_ids:
        packed_df = hint_build_side(packed_df).join(pieces.select("row", "ids"), "row")
    return packed_df.drop("row")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's `sequence_id`, its `offset`, and whether the dominance reduction `fixed` that sequence.

    Pieces of equal `length` are assigned in order of `doc_id` and `piece`.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = create_local_df(
        pieces.sparkSession, _plan_placements(histogram, capacity), _PLACEMENTS_SCHEMA
    )
    rank = col("rank")
    relative_rank = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("size"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    return (
        with_rank(pieces, "length", "doc_id", "piece")
        .join(broadcast(placements), join_condition)
        .select(
            *pieces.columns,
            (
                col("first_sequence")
                + call_function("div", relative_rank, col("repeats"))
            ).alias("sequence_id"),
            (
                col("first_offset") + relative_rank % col("repeats") * col("length")
            ).alias("offset"),
            "fixed",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's `ids`, with `offsets` and `doc_ids` for attention masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def _compute_piece_bounds(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, piece index, start and length, given `doc_lengths` in tokens."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, piece_indices, starts, ends - starts


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Assign rank ranges of each length to the planned sequences, yielding rows matching `_PLACEMENTS_SCHEMA`."""
    fixed_patterns, remainder = reduce_instance(histogram, capacity)
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    sequence_id = 0
    for index, pattern in enumerate(
        [*fixed_patterns, *best_fit_decreasing(remainder, capacity)]
    ):
        offset = 0
        for length, repeats in pattern.content:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.bins
            yield length, first_rank, next_rank[
                length
            ], repeats, sequence_id, offset, index < len(fixed_patterns)
            offset += length * repeats
        sequence_id += pattern.bins
