"""Array-backed hash tables of words that are cheap to broadcast and support vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretrail.llm.spans import hash_words

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_BATCH = 50_000


class WordTable:
    """Maps distinct words to their insertion index, using linear probing and byte comparison to resolve collisions."""

    def __init__(self, words: pa.Array | None = None):
        self._words = pa.array([], pa.large_binary())
        self._slots = np.full(1, -1, np.int32)
        if words is not None:
            self.add(words)

    def __len__(self) -> int:
        return len(self._words)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._slots.nbytes

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word, or -1 if it is not in the table."""
        words = words.cast(pa.large_binary())
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        slots = self._homes(words)
        while len(pending):
            is_occupied = self._slots[slots] >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = self._slots[slots]
            is_match = pc.equal(
                self._words.take(entries), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices

    def add(self, words: pa.Array) -> None:
        """Insert `words`, which must be distinct and not already in the table."""
        start_index = len(self)
        self._words = pa.concat_arrays([self._words, words.cast(pa.large_binary())])
        if 2 * len(self) > len(self._slots):
            start_index, self._slots = 0, np.full(
                2 ** (2 * len(self)).bit_length(), -1, np.int32
            )
        for batch_start in range(start_index, len(self), _WORDS_PER_BATCH):
            self._place(batch_start, self._words.slice(batch_start, _WORDS_PER_BATCH))

    def _homes(self, words: pa.Array) -> np.ndarray:
        return (hash_words(words) % len(self._slots)).astype(np.int64)

    def _place(self, start_index: int, words: pa.Array) -> None:
        pending = start_index + np.arange(len(words))
        slots = self._homes(words)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)


class EncodingCache:
    """Caches token IDs by word so that each word is encoded only once."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._table = WordTable()
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @property
    def nbytes(self) -> int:
        return self._table.nbytes + self._ids.nbytes

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word, encoding any cache misses. `words` must be distinct."""
        entries = self._table.find(words)
        miss_indices = np.flatnonzero(entries < 0)
        if len(miss_indices):
            new_words = words.take(miss_indices)
            entries[miss_indices] = len(self._table) + np.arange(len(new_words))
            batches = (
                new_words.slice(start, _WORDS_PER_BATCH)
                for start in range(0, len(new_words), _WORDS_PER_BATCH)
            )
            self._ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
            self._table.add(new_words)
        return self._ids.take(entries)
