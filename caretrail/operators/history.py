"""Skew-aware window functions over the preceding and following rows of each key.

A standard window sends all rows of a key to one task. `SkewAwareWindow` returns the same results, but
splits each hot key's rows into consecutive slices of similar size. The window is evaluated per slice,
then merged with the other slices' aggregates through a broadcast table with one row per slice.
Without hot keys, the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from caretrail.functions.exact import flag
from caretrail.operators.skew import sample_for_skew
from caretrail.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_COPY = "_copy"
_GROUP_HASH = "_group_hash"
# Slices are hash-partitioned and may share a task, so keep them well below the partition size.
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over preceding or following rows, excluding the current row."""

    value: Column
    # Evaluates the named column over an ordered window of either rows or slice summaries.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a slice to one summary, given the value and the rows' sort position.
    summarize: Callable[[Column, Column], Column]
    # Merges the result from the row's own slice with the result from the other slices.
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        value,
        lambda name, window: last(name, ignorenulls=True).over(_preceding_rows(window)),
        lambda column, position: max_by(column, when(column.isNotNull(), position)),
        coalesce,
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(
        value,
        lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda column, position: min_by(column, when(column.isNotNull(), position)),
        coalesce,
    )


def _running_aggregate(
    value: Column, aggregate: Callable, merge: Callable[[Column, Column], Column]
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda name, window: aggregate(name).over(_preceding_rows(window)),
        lambda column, _: aggregate(column),
        merge,
    )


def max_before(value: Column) -> WindowMeasure:
    return _running_aggregate(value, F.max, greatest)


def min_before(value: Column) -> WindowMeasure:
    return _running_aggregate(value, F.min, least)


def count_before(condition: Column | None = None) -> WindowMeasure:
    """Return a measure that counts preceding rows, optionally only those matching `condition`."""
    return _running_aggregate(
        (lit(True) if condition is None else condition).cast("long"),
        F.sum,
        lambda in_slice, cross_slice: coalesce(in_slice, lit(0))
        + coalesce(cross_slice, lit(0)),
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `key` and sorted by `order`. Chained operations share one shuffle."""

    _rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    _cuts: _SliceBoundaries | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Create a window over `df`, splitting any hot keys into slices.

        Large inputs are sampled here and read again later, so `key` and `order` should be cheap to compute.
        """
        boundaries = _SliceBoundaries.sample(df.select(*key, *order), key)
        if boundaries is None:
            return cls(df, tuple(key), tuple(order))
        if boundaries.has_repeats and _COPY not in order:
            # Duplicates that span whole slices need a unique tiebreaker. Materialize it so it stays
            # stable between reads.
            indexed_df = materialize(
                df.withColumn(_COPY, monotonically_increasing_id())
            )
            return cls.of(indexed_df, key, [*order, _COPY])
        return cls(boundaries.assign(df), tuple(key), tuple(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _COPY, _GROUP_HASH)

    def where(self, condition: Column) -> SkewAwareWindow:
        return replace(self, _rows=self._rows.where(condition))

    def annotate(self, **measures: WindowMeasure) -> SkewAwareWindow:
        """Add one column per measure."""
        df = values_df = self._rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
        partition_cols = [*self.key, _SLICE] if self._cuts else list(self.key)
        if _GROUP_HASH not in values_df.columns:
            # Sort by a hash first: Spark's fast prefix sort uses only the first eight bytes, which ids often share.
            df = df.repartition(*partition_cols).withColumn(
                _GROUP_HASH, xxhash64(*partition_cols)
            )
        window = Window.partitionBy(_GROUP_HASH, *partition_cols).orderBy(*self.order)
        window_cols = {
            name: measure.over(name, window) for name, measure in measures.items()
        }
        if not self._cuts:
            unsliced_cols = {
                name: measure.merge(window_cols[name], lit(None))
                for name, measure in measures.items()
            }
            return replace(self, _rows=df.withColumns(unsliced_cols))
        merged_cols = {
            name: measure.merge(col(name), col("_others")[name])
            for name, measure in measures.items()
        }
        df = df.withColumns(window_cols).join(
            broadcast(self._from_other_slices(values_df, measures)), _SLICE, "left"
        )
        return replace(self, _rows=df.withColumns(merged_cols).drop("_others"))

    def _from_other_slices(
        self, values_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute cross-slice results: one row per hot-key slice, so at most one per boundary."""
        position = struct(*self.order)
        summaries = (
            values_df.where(self._cuts.may_be_hot)
            .groupBy(_SLICE)
            .agg(
                *(
                    measure.summarize(col(name), position).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        slice_window = Window.partitionBy(self._cuts.key_of_slice).orderBy(_SLICE)
        cross_slice = struct(
            *(
                measure.over(name, slice_window).alias(name)
                for name, measure in measures.items()
            )
        )
        return summaries.select(_SLICE, cross_slice.alias("_others"))


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted lower bounds of the slices, each made up of the key columns followed by the order columns."""

    position_type: StructType
    key: Sequence[str]
    key_hashes: list[int]
    texts: list[str]

    @classmethod
    def sample(
        cls, positions: DataFrame, key: Sequence[str]
    ) -> _SliceBoundaries | None:
        """Sample evenly spaced boundaries for each hot key, or return None if there are no hot keys.

        A key's first boundary contains only the key columns, so it sorts before all of that key's rows.
        """
        sample = sample_for_skew(positions)
        if sample is None:
            return None

        def as_json(position: Column) -> Column:
            return to_json(
                position, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
            )

        step = math.ceil(sample.hot_count / _SLICES_PER_PARTITION)
        evenly_spaced = F.filter(
            sort_array("sampled"), lambda _, index: index % step == step - 1
        )
        boundaries = array_prepend(
            transform(evenly_spaced, as_json), as_json(struct(*key))
        )
        hot_keys = (
            sample.rows.groupBy(*key)
            .agg(collect_list(struct(*positions.columns)).alias("sampled"))
            .where(size("sampled") > sample.hot_count)
            .select(*key, boundaries.alias("texts"))
            .repartition(1)
            .sortWithinPartitions(*key)
            .select(xxhash64(*key).alias("key_hash"), "texts")
            .collect()
        )
        if not hot_keys:
            return None
        key_hashes = [row.key_hash for row in hot_keys]
        json_bounds = [text for row in hot_keys for text in row.texts]
        return cls(positions.schema.toNullable(), key, key_hashes, json_bounds)

    @property
    def has_repeats(self) -> bool:
        return len(set(self.texts)) < len(self.texts)

    @property
    def may_be_hot(self) -> Column:
        return xxhash64(*self.key).isin(self.key_hashes)

    @property
    def key_of_slice(self) -> Column:
        return self._literal(self.texts, self.key)[col(_SLICE)]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the last boundary at or before each hot-key row, or null for other rows.

        Uses a binary search that resolves one bit of the index per projection, which keeps it within
        Spark's codegen.
        """
        columns = self.position_type.fieldNames()
        index = col(_SLICE)
        df = df.withColumn(
            _POSITION, when(self.may_be_hot, struct(*columns).cast(self.position_type))
        )
        df = df.withColumn(_SLICE, when(col(_POSITION).isNotNull(), 0))
        for bit in reversed(range((len(self.texts) - 1).bit_length())):
            midpoints = self._literal(self.texts[2**bit :: 2 ** (bit + 1)], columns)
            df = df.withColumn(
                _SLICE, 2 * index + flag(get(midpoints, index) <= col(_POSITION))
            )
        return df.withColumn(
            _SLICE, when(self.key_of_slice == struct(*self.key), index)
        ).drop(_POSITION)

    def _literal(self, json_bounds: list[str], columns: Sequence[str]) -> Column:
        element_type = StructType([self.position_type[name] for name in columns])
        return from_json(lit(f"[{','.join(json_bounds)}]"), ArrayType(element_type))
