"""Vectorized word splitting and hashing for batches of texts, without creating per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15

# Byte classes for `find_runs`: words are delimited by ASCII whitespace.
WORD_BYTES = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash."""
    return first * _HASH_BASE + second


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RangeHasher:
    """A polynomial rolling hash over an array of symbols that hashes any range in constant time."""

    def __init__(self, symbols: np.ndarray):
        num_powers = 2 ** max(len(symbols).bit_length(), 21)
        self._forward = _powers(_HASH_BASE, num_powers)
        self._backward = _powers(pow(_HASH_BASE, -1, 2**64), num_powers)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = np.add(symbols, 1, out=self._sums[1:], dtype=np.uint64)
        terms *= self._forward[: len(symbols)]
        np.cumsum(terms, out=terms)

    def of(
        self, starts: np.ndarray, ends: np.ndarray, target_offsets: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each range's contribution to the hash of a sequence in which it starts at `target_offsets`."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._backward[starts]
            * self._forward[target_offsets]
        )


def hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    return mix64(RangeHasher(data).of(offsets[:-1], offsets[1:]))


@dataclass(frozen=True)
class Spans:
    """Byte ranges within `data`. The spans of text i are at indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return mix64(RangeHasher(self.data).of(self.starts, self.ends))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_runs(texts: pa.Array, class_table: np.ndarray = WORD_BYTES) -> Spans:
    """Find the maximal runs of same-class bytes within each text, excluding class 0."""
    data, offsets = to_byte_buffer(texts)
    byte_classes = class_table.take(data)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[run_indices]
    return Spans(
        data, starts, boundaries[run_indices + 1], np.searchsorted(starts, offsets)
    )
