"""Validate incoming records, flagging invalid ones instead of failing the job.

A *validated* DataFrame holds the raw records plus a `reason` column: null for a valid record,
otherwise the first failed check. Each check preserves any earlier rejection reason.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from caretrail.functions.text import is_missing, is_parseable
from caretrail.operators.constraints import orphan_keys, find_duplicate_keys
from caretrail.operators.keys import split_by_buckets
from caretrail.operators.skew import (
    are_keys_broadcastable,
    skew_aware_join,
    materialize_if_large,
)
from caretrail.session import map_concurrently
from caretrail.sources.schemas import Entity


def check_values(records: DataFrame, entity: Entity) -> DataFrame:
    """Flag records with a missing value (`null_value`) or an unparseable date, time or number (`bad_value`)."""
    input_schema = records.schema
    any_missing = reduce(
        operator.or_, (is_missing(input_schema[name]) for name in entity.columns)
    )
    all_parseable = reduce(
        operator.and_,
        (is_parseable(input_schema[f.name], f.dataType) for f in entity.schema),
    )
    return records.withColumn(
        "reason", when(any_missing, "null_value").when(~all_parseable, "bad_value")
    )


def validate_keys(
    validated_df: DataFrame,
    entity: Entity,
    parents: Mapping[Entity, DataFrame],
    unique: bool = False,
) -> DataFrame:
    """Flag foreign key violations as `unknown_patient` or `unknown_encounter`.

    If `unique` is set, all records that share a primary key are first flagged as `repeated_key`,
    since there is no way to tell which one is correct.

    Only key columns are shuffled. The invalid keys are normally few enough to broadcast, which avoids
    shuffling the full records. Larger key sets are approximated by a bounded-size bitmap filter, and
    only the records that may match it are shuffled.
    """
    violations = (
        {"repeated_key": find_duplicate_keys(validated_df, entity.key)}
        if unique
        else {}
    )
    for parent in entity.parents:
        violations[f"unknown_{parent.name}"] = orphan_keys(
            validated_df, parents[parent], parent.key
        )
    keys_by_reason = map_concurrently(
        validated_df.sparkSession,
        lambda reason: materialize_if_large(violations[reason].drop("occurrences")),
        violations,
    )

    result = validated_df
    is_small_input = bool(keys_by_reason) and are_keys_broadcastable(validated_df)
    for reason, keys_df in keys_by_reason.items():
        [join_key] = keys_df.columns
        reasons_df = keys_df.withColumn(reason, lit(reason))
        if is_small_input or are_keys_broadcastable(keys_df):
            result = skew_aware_join(
                result, reasons_df, join_key, "left", skewed_like=validated_df
            )
        else:
            candidates_df, unmatched_df = split_by_buckets(result, keys_df, join_key)
            flagged_df = skew_aware_join(
                candidates_df,
                reasons_df,
                join_key,
                "left",
                skewed_like=validated_df,
                may_broadcast=False,
            )
            result = flagged_df.unionByName(unmatched_df, allowMissingColumns=True)
    return result.withColumn("reason", coalesce("reason", *keys_by_reason)).select(
        *validated_df.columns
    )


def get_accepted_records(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the valid records, cast to the entity's schema."""
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in entity.schema
    }
    return (
        validated_df.where(col("reason").isNull())
        .drop("reason")
        .withColumns(typed_columns)
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw values and rejection `reason`."""
    return validated_df.where(col("reason").isNotNull())
