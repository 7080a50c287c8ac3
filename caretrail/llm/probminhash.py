"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from caretrail.llm.spans import (
    LOWER_CASE,
    RangeHasher,
    combine_hashes,
    sizes_to_offsets,
    find_runs,
    mix64,
)

_ARRIVALS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text, stored as sorted hashes delimited by `offsets` and weighted by frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of `width` words, splitting on whitespace and lowercasing A-Z.

        A text with fewer than `width` words, including an empty one, produces a single shingle.
        """
        words = find_runs(texts)
        hasher = RangeHasher(replace(words, data=LOWER_CASE.take(words.data)).hashes())
        counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
        offsets = sizes_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], counts
        )
        hashes = mix64(
            hasher.of(
                starts, np.minimum(starts + width, np.repeat(words.offsets[1:], counts))
            )
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @cached_property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[span], self.weights[span]

    def common_shares(self) -> np.ndarray:
        """Return the fraction of each text's weight that comes from shingles shared with another text."""
        _, inverse, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        return (
            np.add.reduceat(self.weights * (counts[inverse] > 1), self.offsets[:-1])
            / self.totals
        )

    def similarity_bounds(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return upper bounds on one text's similarity to others, by treating each pair's shared shingles as one."""
        hashes, weights = self.text(index)
        sizes = self.offsets[other_indices + 1] - self.offsets[other_indices]
        offsets = sizes_to_offsets(sizes)
        other_positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[other_indices] - offsets[:-1], sizes
        )
        positions = np.minimum(
            np.searchsorted(hashes, self.hashes[other_positions]), len(hashes) - 1
        )
        is_shared = hashes[positions] == self.hashes[other_positions]
        overlap = (
            np.add.reduceat(weights[positions] * is_shared, offsets[:-1])
            / self.totals[index]
        )
        other_overlap = (
            np.add.reduceat(self.weights[other_positions] * is_shared, offsets[:-1])
            / self.totals[other_indices]
        )
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / other_overlap - 1)


def probability_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two `Shingles.text` results.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). When no shingle
    repeats, it equals the ordinary Jaccard similarity.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = first, second
    positions = np.searchsorted(right_hashes, left_hashes)
    is_shared = right_hashes.take(positions, mode="clip") == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    x_total = int(left_weights.sum())
    y_total = int(right_weights.sum())
    if np.array_equal(x, y):
        return int(x.sum()) / (x_total + y_total - int(x.sum()))
    # When sorted by x / y, the maximum is y_j / y_i up to shingle i and x_j / x_i after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1 / ((x_total - np.cumsum(x)) / x + (y_total - y.sum() + np.cumsum(y)) / y)
        )
    )


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute one sketch per text. Two texts match in a register with probability equal to their similarity.

    Every shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random
    register, which keeps the shingle with the earliest arrival time. A process stops once it passes
    the times in all of its text's registers, so most shingles of a long text generate a single arrival.
    """
    min_times = np.full(len(shingles) * num_registers, np.inf)
    sketches = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = shingles.owners()
    last_arrivals = np.zeros(len(hashes))
    steps_done = 0
    while len(hashes):
        steps = min(max(_ARRIVALS_PER_BATCH // len(hashes), 1), num_registers)
        bits = mix64(
            combine_hashes(
                np.arange(steps_done + 1, steps_done + steps + 1, dtype=np.uint64)[
                    :, None
                ],
                hashes,
            )
        )
        intervals = np.log(((bits >> 24) + 0.5) / 2**40) / -rates
        intervals[0] += last_arrivals
        arrivals = np.cumsum(intervals, axis=0) if steps > 1 else intervals
        register_indices = text_indices * num_registers + (
            (bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, register_indices.ravel(), arrivals.ravel())
        earliest = np.flatnonzero(min_times[register_indices] == arrivals)
        sketches[register_indices.ravel()[earliest]] = hashes.take(
            earliest, mode="wrap"
        )
        active = np.flatnonzero(
            arrivals[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1, active]
        steps_done += steps
    return sketches.reshape(-1, num_registers)
