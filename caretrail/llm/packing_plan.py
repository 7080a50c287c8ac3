"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Items of equal length are interchangeable, so bins are represented as patterns with a count. Time and
memory depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """A group of `bins` identical bins, with `content` as (length, repeats) pairs and remaining capacity `room`."""

    bins: int
    room: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, repeats: int, num_bins: int) -> BinPattern:
        content = (*self.content, (length, repeats)) if repeats else self.content
        return BinPattern(num_bins, self.room - length * repeats, content)


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins guaranteed to appear in some optimal packing, and the histogram of remaining items.

    This is the reduction of Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem" (1990). A dominant set stays dominant when items are removed from the instance,
    so it is fixed as many times as the counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns: list[BinPattern] = []
    converged = False
    while not converged:
        converged = True
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                items := _find_dominant_set(counts, length, capacity)
            ):
                content = Counter(items)
                num_bins = int(
                    min(counts[item] // repeats for item, repeats in content.items())
                )
                np.subtract.at(counts, items, num_bins)
                fixed_patterns.append(
                    BinPattern(num_bins, capacity - sum(items), tuple(content.items()))
                )
                converged = False
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_set(
    counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to three items, starting with `length`, that dominate every other way to fill its bin, or None.

    Set A dominates set B if B's items can be grouped so that each group is no longer than a distinct
    item of A. Swapping them then never makes a packing worse.
    """
    free_space = capacity - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Only a pair of items that both exceed `second` could do better.
    second = int(
        candidates[:-1][candidates[:-1] <= free_space - largest].max(initial=0)
    )
    if _best_pair_sum(candidates[candidates > second], free_space) > largest:
        return None
    return [length, largest, second] if second else [length, largest]


def _best_pair_sum(items: np.ndarray, max_sum: int) -> int:
    """Return the largest sum of two `items` (sorted ascending) that is at most `max_sum`, or 0 if no pair fits."""
    pair_indices = (
        np.minimum(
            np.searchsorted(items, max_sum - items, side="right"), np.arange(len(items))
        )
        - 1
    )
    return int((items + items[pair_indices])[pair_indices >= 0].max(initial=0))


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack each item, longest first, into the fullest bin it fits in, and return the resulting patterns."""
    by_free_space = attrgetter("room")
    patterns: list[BinPattern] = []
    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending:
            index = bisect_left(patterns, length, key=by_free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else BinPattern(num_pending, capacity)
            )
            # A bin that just received an item remains the best fit for the next one, until it is full.
            items_per_bin = best_fit.room // length
            num_placed = min(num_pending, items_per_bin * best_fit.bins)
            full_bins, remainder = divmod(num_placed, items_per_bin)
            partial_bins = int(remainder > 0)
            for repeats, num_bins in (
                (items_per_bin, full_bins),
                (remainder, partial_bins),
                (0, best_fit.bins - full_bins - partial_bins),
            ):
                pattern = best_fit.adding(length, repeats, num_bins)
                if pattern.bins and pattern.content:
                    insort(patterns, pattern, key=by_free_space)
            num_pending -= num_placed
    return patterns
