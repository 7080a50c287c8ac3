"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Hospital data has such keys: all unidentified patients share one placeholder id. A key is *hot* if
it has more rows than an average shuffle partition. Hot keys are detected from a bounded sample,
which only affects how rows are partitioned and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from caretrail.sources.scratch import materialize

MIN_HOT_ROWS_SETTING = "spark.caretrail.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Limits the sample to 64 rows, and about one hot key, per shuffle partition.
_SAMPLES_PER_PARTITION = 64
# Compressed input size per task; the in-memory hash table can be twenty times larger.
_MAX_HASH_JOIN_BYTES = 8 * 2**20
_HASH_TABLE_BYTES_PER_KEY = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of `df` without triggering a Spark job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return True if the total input size of `df` is within the session's broadcast threshold."""
    return get_input_bytes(df) <= _get_broadcast_threshold(df)


def are_keys_broadcastable(keys_df: DataFrame) -> bool:
    """Return True if a hash table of `keys_df`, which is far larger than its files, fits the broadcast threshold."""
    return is_broadcastable(
        keys_df
    ) and keys_df.count() * _HASH_TABLE_BYTES_PER_KEY <= _get_broadcast_threshold(
        keys_df
    )


def hint_build_side(df: DataFrame, may_broadcast: bool = True) -> DataFrame:
    """Hint that a DataFrame without hot keys should be the build side of a hash join, if it fits in memory.

    Spark's size estimates are far too high after a join or aggregation, so this uses the input size
    instead: a broadcast join if the inputs are small, a shuffle hash join if they are small per
    shuffle partition, and otherwise the default sort-merge join, which can spill.
    """
    input_bytes = get_input_bytes(df)
    if may_broadcast and input_bytes <= _get_broadcast_threshold(df):
        return broadcast(df)
    return (
        df.hint("shuffle_hash")
        if input_bytes <= _MAX_HASH_JOIN_BYTES * get_shuffle_partitions(df)
        else df
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse unless recomputing it is cheaper. Intended for jobs that already write data."""
    return df if is_broadcastable(df) else materialize(df)


@dataclass(frozen=True)
class SkewSample:
    """A uniform sample in which a hot key occurs more than `hot_count` times."""

    rows: DataFrame
    hot_count: float


def sample_for_skew(df: DataFrame) -> SkewSample | None:
    """Sample `df` for skew detection, or return None if it is too small to have hot keys."""
    if is_broadcastable(df):
        return None
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    row_count = df.count()
    hot_threshold = max(row_count / get_shuffle_partitions(df), min_hot_rows)
    if row_count <= hot_threshold:
        return None
    fraction = min(1.0, _SAMPLES_PER_PARTITION / hot_threshold)
    return SkewSample(df.sample(fraction=fraction, seed=0), hot_threshold * fraction)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of the `key` column."""
    sample = sample_for_skew(df.select(key))
    if sample is None:
        return []
    hot_keys_df = (
        sample.rows.groupBy(key).count().where(col("count") > sample.hot_count)
    )
    return [row[key] for row in hot_keys_df.collect()]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    hot: list | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Compute `df.join(lookup_df, join_key, how)`, where `lookup_df` has at most one row per key.

    A small lookup table is broadcast in full if `may_broadcast` is set. Otherwise only its hot-key rows
    are broadcast, so the matching rows of `df` avoid a shuffle, and the remainder is joined as usual.

    `how` is inner, left, right, left_semi or left_anti. If `df` is expensive to compute, pass the
    table it was filtered or enriched from as `skewed_like` to sample that instead. When joining the
    same DataFrame repeatedly, compute its hot keys once and pass them as `hot`.
    """
    is_right_join = how == "right"

    def join_with_hint(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if is_right_join:
            return hint_build_side(left_df, may_broadcast).join(right_df, join_key, how)
        return left_df.join(hint_build_side(right_df, may_broadcast), join_key, how)

    if may_broadcast and is_broadcastable(df if is_right_join else lookup_df):
        return join_with_hint(df, lookup_df)
    if hot is None:
        hot = find_hot_keys(
            df if is_right_join or skewed_like is None else skewed_like, join_key
        )
    if not hot:
        return join_with_hint(df, lookup_df)

    is_hot = col(join_key).isNotNull() & col(join_key).isin(
        [value for value in hot if value is not None]
    )
    # Null keys match nothing, so they can skip the shuffle too.
    skips_shuffle = is_hot | col(join_key).isNull()
    # Every hot key occurs in `df`, so a right join has no unmatched hot key to preserve.
    broadcast_joined_df = df.where(skips_shuffle).join(
        broadcast(lookup_df.where(is_hot)), join_key, "inner" if is_right_join else how
    )
    return join_with_hint(
        df.where(~skips_shuffle), lookup_df.where(~is_hot)
    ).unionByName(broadcast_joined_df)
