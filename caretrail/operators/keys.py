"""Filter a large table by a set of keys, at a cost that scales with the number of keys."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from caretrail.operators.skew import (
    are_keys_broadcastable,
    is_broadcastable,
    skew_aware_join,
    union_all,
)
from caretrail.sources.scratch import materialize

_MOST_LISTED = 1000
# Maximum number of bucket ids that `filter_by_buckets` broadcasts.
_NUM_BUCKETS = 2**22
# Maximum blocks per hash bucket bitmap, and 64-bit words per block: at most 4 MiB for any number of keys.
_BLOCKS, _WORDS = 2**16, 8
# Until a `KeySet` bitmap reaches its maximum size, at most one bit in 32 is set.
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class KeySet:
    """The distinct `values` of one string or integer column, computed once.

    For up to 1,000 keys, `listed` holds an IN predicate. Spark pushes it down to Parquet scans, which skip
    row groups using statistics, dictionaries or Bloom filters. Only small key sets (`few`) are broadcast
    directly; larger ones are prefiltered with a size-bounded bitmap, collected once for all lookups.
    """

    values: DataFrame
    listed: Column | None
    few: bool = True
    _wider: KeySet | None = field(default=None, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, column: str, *tables: DataFrame) -> KeySet:
        """Build a key set from the distinct non-null values of `column` across all tables."""
        keys_df = union_all(df.select(column) for df in tables).dropna().distinct()
        is_small = is_broadcastable(keys_df)
        keys_df = keys_df if is_small else materialize(keys_df)
        collected_keys = keys_df.limit(_MOST_LISTED + 1).toArrow()
        if collected_keys.num_rows > _MOST_LISTED:
            keys_df = materialize(keys_df) if is_small else keys_df
            return cls(keys_df, None, are_keys_broadcastable(keys_df))
        # Parsing one SQL expression is much faster than making a JVM call per value.
        literals = ", ".join(map(_literal, collected_keys[0].to_pylist()))
        in_predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
        return cls(keys_df.sparkSession.createDataFrame(collected_keys), in_predicate)

    @property
    def column(self) -> str:
        return self.values.columns[0]

    def within(self, superset: KeySet) -> KeySet:
        """Return a copy that reuses the bitmap of `superset`, which must contain all of these keys."""
        return replace(self, _wider=superset)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join). Few non-matching rows are shuffled."""
        if self.listed is not None:
            return df.where(self.listed)
        candidate_df = df if self.few else self._split(df)[0]
        return self._join(candidate_df, "left_semi", df)

    def omit(self, df: DataFrame, skewed_like: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is not in the set (anti join). Most of them are not shuffled.

        See `skew_aware_join` for `skewed_like`.
        """
        if self.listed is not None:
            return df.where(~self.listed.eqNullSafe(True))
        skewed_like = df if skewed_like is None else skewed_like
        if self.few:
            return self._join(df, "left_anti", skewed_like)
        candidate_df, unmatched_df = self._split(df)
        return unmatched_df.unionByName(
            self._join(candidate_df, "left_anti", skewed_like)
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split like `split_by_buckets`, but cache the bitmap instead of building and collecting it per query."""
        if self._wider:
            return self._wider._split(df)
        with self._lock:
            in_bitmap = self._shares_a_bucket
        return df.where(in_bitmap), df.where(~in_bitmap)

    @cached_property
    def _shares_a_bucket(self) -> Column:
        num_blocks = min(
            2 ** (self.values.count() // _KEYS_PER_BLOCK).bit_length(), _BLOCKS
        )
        words = np.zeros((num_blocks, _WORDS), np.int64)
        # Use collect(): tasks return rows compressed, but Arrow batches uncompressed.
        for block_index, block_words in _build_bitmap(
            self.values, self.column, num_blocks
        ).collect():
            words[block_index] = block_words
        # A scalar subquery on a local relation needs no Spark job. A literal would bloat every plan string.
        bitmap = self.values.sparkSession.createDataFrame(
            pa.table({"_words": [words.ravel()]})
        ).scalar()
        block, word, bit = _bitmap_position(self.column, num_blocks)
        return get(bitmap, (block * _WORDS + word).cast("int")).bitwiseAND(bit) != 0

    def _join(self, df: DataFrame, how: str, skewed_like: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, self.values, self.column, how, skewed_like, may_broadcast=self.few
        ).select(*df.columns)


def _literal(value: str | int) -> str:
    """Format a value as a SQL literal, hex-encoding strings that might need escaping."""
    if isinstance(value, int):
        return str(value)
    return (
        f"'{value}'"
        if re.fullmatch(r"[A-Za-z0-9 _.-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def _bitmap_position(key: str, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index and bit mask in a bitmap. `num_blocks` must be a power of two."""
    key_hash = xxhash64(key)
    block = shiftright(key_hash, 32).bitwiseAND(num_blocks - 1)
    word = shiftright(key_hash, 6).bitwiseAND(_WORDS - 1).cast("int")
    return (
        block,
        word,
        call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        ),
    )


def _build_bitmap(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a sparse bitmap of the key hashes, with one row of `_words` per non-empty `_block`."""
    block, word, bit = _bitmap_position(key, num_blocks)
    words = array(
        *(
            bit_or(when(col("word") == i, col("bit")).otherwise(0))
            for i in range(_WORDS)
        )
    )
    buckets = df.select(block.alias("_block"), word.alias("word"), bit.alias("bit"))
    return buckets.groupBy("_block").agg(words.alias("_words"))


def split_by_buckets(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key shares a hash bucket with `keys_df` and the rest.

    All rows with the same key, including null, go to the same output: always the first if `keys_df` has that key.
    """
    block, word, bit = _bitmap_position(key, _BLOCKS)
    joined_df = df.join(
        broadcast(_build_bitmap(keys_df, key, _BLOCKS)), block == col("_block"), "left"
    )
    in_bitmap = zeroifnull(get("_words", word)).bitwiseAND(bit) != 0
    return joined_df.where(in_bitmap).drop("_block", "_words"), joined_df.where(
        ~in_bitmap
    ).drop("_block", "_words")


def filter_by_buckets(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Return the rows whose key does (`left_semi`) or doesn't (`left_anti`) share a hash bucket with `keys_df`."""
    bucket = pmod(xxhash64(key), lit(_NUM_BUCKETS))
    return df.join(
        broadcast(keys_df.select(bucket.alias("_bucket")).distinct()),
        bucket == col("_bucket"),
        how,
    )
