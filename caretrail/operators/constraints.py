"""Check primary key, not-null and foreign key constraints with queries, since Parquet enforces none.

All checks pre-aggregate hot keys before any shuffle or join, so duplicate keys add little cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from caretrail.functions.text import is_missing
from caretrail.operators.skew import (
    hint_build_side,
    find_hot_keys,
    is_broadcastable,
    get_shuffle_partitions,
    union_all,
)
from caretrail.sources.schemas import ENTITIES, Entity, Tables

_KEYS_PER_TASK = 500_000


def _count_by_key(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("occurrences"))
    )


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur more than once, with their `occurrences`."""
    return _count_by_key(rows, key).where(col("occurrences") > 1)


def orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` in `children` that have no match in `parents`, with their `occurrences`."""
    parent_keys = parents.select(key, lit(True).alias("known"))
    child_key_counts = hint_build_side(
        _count_by_key(children, key), may_broadcast=False
    )
    return (
        child_key_counts.join(parent_keys, key, "left")
        .where(col("known").isNull())
        .drop("known")
    )


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `total_rows` and `null_rows` for each column in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_missing(rows.schema[name])).alias("null_rows"),
        )
        for name in columns
    )
    return _aggregate_to_rows(rows, column_stats)


def _count_key_references(
    parent: Entity, get_rows: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Count rows per parent key value, with one count column for the parent and one per child table.

    This lets the primary key and all foreign keys that reference it be checked with one shuffle and no joins.
    """
    entities = [parent, *parent.children]
    keys = union_all(
        get_rows(entity).select(parent.key, lit(index).alias("holder"))
        for index, entity in enumerate(entities)
    )
    counts = (
        count_if(col("holder") == index).alias(entity.table)
        for index, entity in enumerate(entities)
    )
    return keys.where(col(parent.key).isNotNull()).groupBy(parent.key).agg(*counts)


def _sum_rows_where(condition: Column, entity: Entity) -> Column:
    return zeroifnull(F.sum(when(condition, col(entity.table))))


def _aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate several structs of aggregates in one pass, and return each as a row."""
    return rows.agg(array(*agg_structs).alias("results")).select(inline("results"))


def build_null_count_exprs(rows: DataFrame, entity: Entity) -> dict[str, Column]:
    """Build a missing-value count expression for each required source column, keyed by check name."""
    return {
        f"required:{entity.table}.{name}": count_if(is_missing(rows.schema[name]))
        for name in entity.columns
    }


def count_key_violations(sources: Tables, entity: Entity) -> DataFrame:
    """Count `violations` of a source's primary key and of the foreign keys that reference it."""
    parent_count = col(entity.table)
    violations = {
        f"primary_key:{entity.table}.{entity.key}": _sum_rows_where(
            parent_count > 1, entity
        )
    }
    for child in entity.children:
        violations[f"foreign_key:{child.table}.{entity.key}"] = _sum_rows_where(
            parent_count == 0, child
        )
    return _aggregate_violations(
        _count_key_references(entity, lambda source: sources[source.table]), violations
    )


def count_source_violations(sources: Tables, entity: Entity) -> DataFrame:
    """Count `violations` of a source's not-null constraints, primary key and referencing foreign keys."""
    rows = sources[entity.table]
    return _aggregate_violations(
        rows, build_null_count_exprs(rows, entity)
    ).unionByName(count_key_violations(sources, entity))


def _aggregate_violations(
    rows: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    checks = (
        struct(lit(name).alias("check_name"), expr.alias("violations"))
        for name, expr in count_exprs.items()
    )
    return _aggregate_to_rows(rows, checks)


def _partition_for_counting(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split rows by a non-null key so that each subset can be aggregated with bounded memory per task.

    Map-side aggregation of nearly unique ids would hold a whole file's ids in memory without reducing the
    shuffle, so they are repartitioned across enough tasks first. Only hot keys are still pre-aggregated.
    """
    if is_broadcastable(rows):
        return [rows]
    is_hot_key = col(key).isin(find_hot_keys(rows, key))
    num_partitions = max(
        get_shuffle_partitions(rows), rows.count() // _KEYS_PER_TASK + 1
    )
    return [
        rows.where(~is_hot_key).repartition(num_partitions, key),
        rows.where(is_hot_key),
    ]


def primary_key_check(tables: Tables) -> DataFrame:
    """Return the primary keys that would be duplicated if each raw feed were appended to its source table."""

    def count_key_occurrences(entity: Entity) -> DataFrame:
        loaded_ids = tables[entity.table].select(
            entity.key, lit(None).alias("message_id")
        )
        ids = (
            tables[entity.feed]
            .select(entity.key, "message_id")
            .unionByName(loaded_ids)
            .dropna(subset=entity.key)
        )
        return union_all(
            id_subset.groupBy(entity.key, "message_id")
            .count()
            .groupBy(col(entity.key).alias("key_value"))
            .agg(
                F.sum("count").alias("occurrences"),
                count("message_id").alias("messages"),
                bool_or(col("message_id").isNull()).alias("already_loaded"),
            )
            .select(lit(entity.table).alias("table_name"), "*")
            for id_subset in _partition_for_counting(ids, entity.key)
        )

    return union_all(map(count_key_occurrences, ENTITIES)).where(col("occurrences") > 1)


def not_null_check(tables: Tables) -> DataFrame:
    """Count the missing values in each required column of the raw feeds."""
    null_counts = (
        count_nulls(tables[entity.feed], entity.columns).select(
            lit(entity.feed).alias("table_name"), "*"
        )
        for entity in ENTITIES
    )
    return union_all(null_counts).withColumn("passed", col("null_rows") == 0)


def foreign_key_check(tables: Tables) -> DataFrame:
    """Count the rows per foreign key that would be orphaned if the raw feeds were appended."""

    def count_orphans(parent: Entity) -> DataFrame:
        def union_source_and_feed(entity: Entity) -> DataFrame:
            return union_all(
                tables[name].select(parent.key) for name in (entity.table, entity.feed)
            )

        is_orphan = col(parent.table) == 0
        orphan_stats = (
            struct(
                lit(child.table).alias("table_name"),
                lit(parent.key).alias("column_name"),
                lit(parent.table).alias("parent_table"),
                zeroifnull(F.sum(child.table)).alias("checked_rows"),
                _sum_rows_where(is_orphan, child).alias("orphan_rows"),
                count_if(is_orphan & (col(child.table) > 0)).alias("orphan_keys"),
            )
            for child in parent.children
        )
        return _aggregate_to_rows(
            _count_key_references(parent, union_source_and_feed), orphan_stats
        )

    parents = (entity for entity in ENTITIES if entity.children)
    return union_all(map(count_orphans, parents)).withColumn(
        "passed", col("orphan_rows") == 0
    )
