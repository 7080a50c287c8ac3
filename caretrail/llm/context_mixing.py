"""Predict a text bit by bit with logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each predictor uses the last few bytes and the leading bits of the current byte as its context, and looks up
exact training counts of the zeros and ones that followed. A mixer sums the predictors' log odds using a
weight set selected by a gate, and an adaptive probability map (APM) refines the sum. The weights and APM
are reset for each text and updated online, so a score is independent of the other texts being scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from caretrail.llm.spans import sizes_to_offsets

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 4)

_CONTEXT_BITS = 8 * max(ORDERS)
_CELL_BITS, _UNCLAIMED = 18, 2**64 - 1
_PRIOR_COUNT = 0.3
_FREQUENT_CONTEXT_COUNT = 16
# Log odds are quantized to multiples of this unit, so they fit in a byte and can index the APM tables.
_UNIT, _MAX_UNITS = 0.1, 120
# The model is updated after each mini-batch. Batch sizes, in bytes, double from the first value up to the last.
_FIRST_STEP, _LAST_STEP = 256, 2048
_MIXER_RATE, _MAP_RATE, _DAMPING = 1.5, 2.0, 1500

# Inputs are laid out by predictor and then by bit; this matrix sums the inputs for each bit.
_INPUT_TO_BIT = np.tile(np.eye(8, dtype=np.float32), (len(ORDERS), 1))
# The gate is the number of frequent contexts. Initial weights favor the longest of them and the next order up.
_INITIAL_WEIGHTS = np.array(
    [
        [0.90, 0.30, 0.20, 0.20],
        [0.70, 0.40, 0.30, 0.30],
        [0.15, 0.60, 0.40, 0.40],
        [0.05, 0.15, 0.50, 0.50],
        [0.00, 0.05, 0.15, 0.85],
    ],
    np.float32,
).repeat(8, axis=1)
_ONE_HOT = np.eye(len(_INITIAL_WEIGHTS), dtype=np.float32)
_BIT_TO_INPUT = _INPUT_TO_BIT.T.copy()
# All quantized mixer outputs, and their weights for interpolating the APM corrections stored at integer logits.
_LOGIT_LEVELS = np.arange(-_MAX_UNITS, _MAX_UNITS + 1) * _UNIT
_INTERPOLATION_WEIGHTS = np.maximum(
    1 - np.abs(_LOGIT_LEVELS[:, None] - np.unique(np.rint(_LOGIT_LEVELS))), 0
)


@dataclass(frozen=True)
class ByteNgrams:
    """The n-gram ending at each byte of a batch of texts, dictionary-encoded as `codes` that index `distinct`."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> ByteNgrams:
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,)) >> (
            56 - _CONTEXT_BITS
        )
        # Mask out context bytes that belong to the previous text.
        for position in range(max(ORDERS)):
            indices = offsets[:-1][np.diff(offsets) > position] + position
            masked_bits = _CONTEXT_BITS - 8 * position
            ngrams[indices] = ngrams[indices] >> masked_bits << masked_bits
        return cls(*_factorize(ngrams), offsets)

    def occurrences(self) -> np.ndarray:
        return np.bincount(self.codes)


def make_context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram into a lookup key for `order`: the order, the context, and the target byte in the low 8 bits."""
    context = ngrams >> (_CONTEXT_BITS - 8 * order) & (2 ** (8 * order) - 1)
    return ((context | order << _CONTEXT_BITS) << 8 | ngrams >> _CONTEXT_BITS).view(
        np.int64
    )


def count_keys(
    ngrams: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys across all orders and their counts."""
    encoded = [
        pa.array(make_context_keys(ngrams, order)).dictionary_encode()
        for order in ORDERS
    ]
    counts = np.concatenate(
        [np.bincount(keys.indices, occurrences) for keys in encoded]
    )
    return np.concatenate([keys.dictionary for keys in encoded]), counts.astype(
        np.int64
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them.

    A small direct-mapped hash table resolves most values at half the cost of a hash table with
    probing. Only values that collide fall back to Arrow's dictionary encoding.
    """
    slots = values * 0x9E3779B97F4A7C15
    slots = np.right_shift(slots, 64 - _CELL_BITS, out=slots).view(np.int64)
    table = np.full(2**_CELL_BITS, _UNCLAIMED, np.uint64)
    table[slots] = values
    collisions = np.flatnonzero(table.take(slots, mode="wrap") != values)
    is_occupied = table != _UNCLAIMED
    codes = (np.cumsum(is_occupied, dtype=np.int32) - 1).take(slots, mode="wrap")
    overflow = pa.array(values[collisions]).dictionary_encode()
    codes[collisions] = overflow.indices.to_numpy() + np.count_nonzero(is_occupied)
    return np.append(table[is_occupied], overflow.dictionary), codes.astype(np.intp)


@dataclass(frozen=True)
class Predictions:
    """Per-key log odds against each of the 8 target bits (one byte per bit), and whether the context is frequent."""

    keys: np.ndarray
    log_odds: np.ndarray
    is_familiar: np.ndarray

    def fill_in(self, target: Predictions) -> np.ndarray:
        """Copy matching predictions into `target` and return a mask of the keys found. `self.keys` must be sorted."""
        if not len(self.keys):
            return np.zeros(len(target.keys), bool)
        indices = np.searchsorted(self.keys[:-1], target.keys)
        found = self.keys[indices] == target.keys
        target.log_odds[found] = self.log_odds[indices[found]]
        target.is_familiar[found] = self.is_familiar[indices[found]]
        return found


class ContextCounts:
    """Next-byte counts for a set of contexts. Bytes that share a bit prefix form a contiguous range of `keys`."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(keys, kind="stable")
        self.keys = keys[sort_order]
        self._sums = sizes_to_offsets(counts[sort_order])

    def totals(self, keys: np.ndarray, suffix_bits: int = 8) -> np.ndarray:
        """Sum the counts matching each key, ignoring its lowest `suffix_bits`. The default gives the context total."""
        lower_bounds = keys >> suffix_bits << suffix_bits
        start = np.searchsorted(self.keys, lower_bounds)
        end = np.searchsorted(self.keys, lower_bounds + 2**suffix_bits)
        return self._sums[end] - self._sums[start]

    def predict(self, keys: np.ndarray) -> Predictions:
        """Compute per-bit log odds for each key. Unseen contexts get even odds."""
        log_odds = np.empty((len(keys), 8), np.int8)
        prefix_counts = self.totals(keys)
        is_frequent = prefix_counts >= _FREQUENT_CONTEXT_COUNT
        for bit in range(8):
            match_counts = self.totals(keys, 7 - bit)
            scaled_log_odds = (
                np.log(
                    (prefix_counts - match_counts + _PRIOR_COUNT)
                    / (match_counts + _PRIOR_COUNT)
                )
                / _UNIT
            )
            log_odds[:, bit], prefix_counts = (
                np.rint(scaled_log_odds).clip(-_MAX_UNITS, _MAX_UNITS),
                match_counts,
            )
        return Predictions(keys, log_odds.view(np.int64).ravel(), is_frequent)


class ContextMixer:
    """Trained predictors for a set of contexts. Each context must include the counts of all bytes that followed it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._counts = ContextCounts(keys, counts)
        self._seen = self._counts.predict(self._counts.keys)

    def missing(self, ngrams: ByteNgrams) -> np.ndarray:
        """Return the distinct keys in `ngrams` whose context is not in this model."""
        keys = np.concatenate(
            [
                np.unique(
                    make_context_keys(ngrams.distinct, order), return_counts=True
                )[0]
                for order in ORDERS
            ]
        )
        return keys[self._counts.totals(keys) == 0]

    def _predict(
        self, keys: np.ndarray, extra_predictions: Predictions | None
    ) -> Predictions:
        predictions = Predictions(
            keys, np.empty(len(keys), np.int64), np.empty(len(keys), bool)
        )
        found = self._seen.fill_in(predictions)
        if extra_predictions:
            found |= extra_predictions.fill_in(predictions)
        self._counts.predict(keys[~found]).fill_in(predictions)
        return predictions

    def bits(
        self, ngrams: ByteNgrams, extra_predictions: Predictions | None = None
    ) -> np.ndarray:
        """Return the number of bits needed to encode each text, using `extra_predictions` for `missing` keys."""
        inputs = np.empty((len(ngrams.distinct), len(ORDERS)), np.int64)
        gates = np.zeros(len(inputs), np.int8)
        for index, order in enumerate(ORDERS):
            keys, inverse = np.unique(
                make_context_keys(ngrams.distinct, order), return_inverse=True
            )
            predictions = self._predict(keys, extra_predictions)
            inputs[:, index] = predictions.log_odds[inverse]
            gates += predictions.is_familiar[inverse]
        inputs, gates = inputs.view(np.int8), gates.take(ngrams.codes)
        spans = (slice(start, end) for start, end in pairwise(ngrams.offsets.tolist()))
        return np.array(
            [
                _compute_bit_cost(
                    inputs, ngrams.codes[span], gates[span].astype(np.intp)
                )
                for span in spans
            ]
        )


def _compute_bit_cost(
    inputs: np.ndarray, codes: np.ndarray, gates: np.ndarray
) -> float:
    """Return the cost of one text in bits. Each mini-batch is scored before the model is updated on it.

    `inputs` are log odds against the observed bit. The mixer and APM are odd functions, so the
    probabilities of the two bit values sum to exactly 1. This is the hot loop, so buffers are reused.
    """
    weights = _INITIAL_WEIGHTS.copy()
    corrections = np.zeros(_INTERPOLATION_WEIGHTS.shape[1])
    cost, gate_counts, end = 0.0, _DAMPING, 0
    while True:
        start = end
        end = end + min(end + _FIRST_STEP, _LAST_STEP)
        batch_inputs = inputs.take(codes[start:end], axis=0).astype(np.float32)
        batch_gates = gates[start:end]
        weighted_inputs = weights.take(batch_gates, axis=0)
        weighted_inputs *= batch_inputs
        logits = weighted_inputs.dot(_INPUT_TO_BIT)
        np.rint(logits, out=logits)
        logits += _MAX_UNITS
        levels = logits.clip(0, 2 * _MAX_UNITS, out=logits).astype(np.intp)
        level_counts = np.bincount(levels.ravel(), minlength=len(_LOGIT_LEVELS))
        inverse_probs = 1 + np.exp(
            _LOGIT_LEVELS + _INTERPOLATION_WEIGHTS.dot(corrections)
        )
        cost += level_counts.dot(np.log2(inverse_probs))
        if end >= len(codes):
            return cost
        errors = (1 - 1 / inverse_probs).astype(np.float32)
        batch_inputs *= errors.take(levels, mode="wrap").dot(
            _BIT_TO_INPUT, out=weighted_inputs
        )
        gate_counts += np.bincount(batch_gates, minlength=len(weights))
        weights -= (
            _ONE_HOT.take(batch_gates, axis=0).T.dot(batch_inputs)
            * (_MIXER_RATE * _UNIT / gate_counts)[:, None]
        )
        apm_gradient = (level_counts * errors).dot(_INTERPOLATION_WEIGHTS)
        corrections += (apm_gradient[::-1] - apm_gradient) * (
            _MAP_RATE / (end + _DAMPING)
        )
