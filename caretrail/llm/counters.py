"""Count hashed features across a corpus into a single fixed-size array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretrail.llm.spans import to_list_array
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)

_NUM_STRIPES = 1024
_COUNTS_SCHEMA = "stripe int, indices array<int>, counts array<long>"


def sum_counters(
    texts: DataFrame,
    size: int,
    count: Callable[[pa.RecordBatch, np.ndarray], None],
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray:
    """Return `size` counters, accumulated by calling `count(block, counters)` on every block of `texts`.

    Each task computes partial counts, which are then summed in equal-width index ranges (stripes).
    This prevents any feature from becoming a hot key, and only the totals are collected to the driver.
    """
    stripe_width = -(-size // _NUM_STRIPES)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counters = np.zeros(size, np.int64)
        for block in iter_text_blocks(batches, block_bytes):
            count(block, counters)
        nonzero = np.flatnonzero(counters)
        stripes, starts = np.unique(nonzero // stripe_width, return_index=True)
        offsets = np.append(starts, len(nonzero))
        yield stripes, to_list_array(nonzero % stripe_width, offsets), to_list_array(
            counters[nonzero], offsets
        )

    def sum_stripes(batches: Batches) -> Iterator[Columns]:
        for stripe, partials in groupby(_iter_stripes(batches), itemgetter(0)):
            total = np.zeros(stripe_width, np.int64)
            for _, indices, counts in partials:
                total[indices] += counts
            nonzero = np.flatnonzero(total)
            yield [stripe], [nonzero.astype(np.int32)], [total[nonzero]]

    partial_counts = (
        map_batches(texts, count_partition, _COUNTS_SCHEMA)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    totals = np.zeros(size, np.int64)
    for stripe, indices, counts in _iter_stripes(
        map_batches(partial_counts, sum_stripes, _COUNTS_SCHEMA).toArrow().to_batches()
    ):
        totals[stripe * stripe_width + indices] = counts
    return totals


def _iter_stripes(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for stripe, indices, counts in zip(*batch.columns):
            yield stripe.as_py(), indices.values.to_numpy(), counts.values.to_numpy()
