"""Packing preserves every token with little padding, and instance reduction preserves the optimal bin count."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers

from caretrail.llm import queries
from caretrail.llm.packing import pack_documents, assemble_sequences
from caretrail.llm.packing_plan import best_fit_decreasing, reduce_instance
from caretrail.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, sort_rows
from tests.support import collect_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            yield doc_id, piece, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            ), chunk


def validate_and_get_sequence_lengths(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity, and return the token count per sequence."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return lengths


def expand_patterns_to_bins(patterns):
    return [
        [n for n, repeats in p.content for _ in range(repeats)]
        for p in patterns
        for _ in range(p.bins)
    ]


def min_bin_count(items, capacity):
    states = {()}
    for item in items:
        updated = {
            (*bins[:i], bins[i] + item, *bins[i + 1 :])
            for bins in states
            for i in range(len(bins))
        }
        states = {
            tuple(sorted(bins))
            for bins in updated | {(*bins, item) for bins in states}
            if max(bins) <= capacity
        }
    return min(map(len, states))


def generate_random_instances(count, most_items):
    rng = random.Random(0)
    for _ in range(count):
        capacity = rng.randint(1, 30)
        min_length = rng.randint(1, capacity // 3 + 1)
        max_length = rng.randint(min_length, capacity)
        yield [
            rng.randint(min_length, max_length)
            for _ in range(rng.randint(0, most_items))
        ], capacity


def test_reduction_preserves_optimal_bin_count():
    fixed_bin_sizes = set()
    for items, capacity in generate_random_instances(1500, most_items=9):
        fixed_patterns, remainder = reduce_instance(Counter(items), capacity)
        bins, remaining_items = expand_patterns_to_bins(fixed_patterns), list(
            Counter(remainder).elements()
        )
        assert sorted(sum(bins, remaining_items)) == sorted(items) and all(
            sum(content) <= capacity for content in bins
        )
        assert len(bins) + min_bin_count(remaining_items, capacity) == min_bin_count(
            items, capacity
        )
        fixed_bin_sizes |= set(map(len, bins))
    assert fixed_bin_sizes == {1, 2, 3}


def test_best_fit_on_histogram_matches_per_item_best_fit():
    for items, capacity in generate_random_instances(300, most_items=60):
        loads = []
        for item in sorted(items, reverse=True):
            best_load = max(
                (load for load in loads if load + item <= capacity), default=0
            )
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        bins = expand_patterns_to_bins(best_fit_decreasing(Counter(items), capacity))
        assert sorted(map(sum, bins)) == sorted(loads) and sorted(
            sum(bins, [])
        ) == sorted(items)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    fixed_patterns, remainder = reduce_instance(
        {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
    )
    assert len(fixed_patterns) + len(best_fit_decreasing(remainder, 1024)) < 4 * 1024


@pytest.mark.parametrize("capacity", [2, 128])
def test_preserves_all_tokens_in_edge_case_rows(odd_docs, capacity):
    packed_df = pack_documents(
        odd_docs, get_tokenizer_path("byte_bpe_50k.json"), capacity, end_id=2
    )
    assert sort_rows(collect_rows(packed_df, *PIECE_COLUMNS, "ids")) == sort_rows(
        expected_pieces(make_edge_case_rows(), capacity)
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    } == validate_and_get_sequence_lengths(packed_df, capacity)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids


def test_packing_efficiency_on_sample_corpus(spark, corpus_dir, sample_docs):
    packed_df = queries.best_fit_packing(spark, corpus_dir)
    expected = expected_pieces(collect_rows(sample_docs, "doc_id", "text"), 1024)
    assert sorted(collect_rows(packed_df, *PIECE_COLUMNS)) == sorted(
        piece[:-1] for piece in expected
    )
    lengths = validate_and_get_sequence_lengths(packed_df, 1024)
    assert sum(lengths.values()) > 0.99 * 1024 * len(lengths)


@pytest.mark.parametrize("count", [0, 1000])
def test_handles_equal_length_documents_and_empty_input(spark, count):
    docs = make_documents_df(spark, [(doc_id, None) for doc_id in range(count)])
    packed_df = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), 100, end_id=2
    )
    assert list(validate_and_get_sequence_lengths(packed_df, 100).values()) == [100] * (
        count // 100
    )
