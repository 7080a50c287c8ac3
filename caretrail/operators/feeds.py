"""Validate and deduplicate raw feed messages to get the current version of each record.

Each message contains the full new state of one record. Messages may be redelivered, arrive out of
order, or arrive before the parent record they reference.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from caretrail.operators.history import (
    SkewAwareWindow,
    count_before,
    next_non_null,
    previous_non_null,
)
from caretrail.operators.keys import KeySet, split_by_buckets
from caretrail.operators.skew import (
    hint_build_side,
    is_broadcastable,
    materialize_if_large,
    union_all,
)
from caretrail.operators.validation import (
    get_accepted_records,
    validate_keys,
    check_values,
    get_rejected_records,
)
from caretrail.session import map_concurrently
from caretrail.sources.schemas import (
    ENTITIES,
    DEPENDENCY_LEVELS,
    PATIENTS,
    Entity,
    Tables,
)
from caretrail.sources.scratch import materialize

# Sort columns that order messages from earliest to latest.
MESSAGE_ORDER = ("sent_at", "message_id")

EntityFrames = Mapping[Entity, DataFrame]
# Takes a table name and a key set, and returns the table's matching rows.
KeyLookup = Callable[[str, KeySet], DataFrame]


def make_key_lookup(tables: Tables) -> KeyLookup:
    return lambda name, keys: keys.pick(tables[name])


def narrow_to_existing_keys(lookup: KeyLookup, entity: Entity, keys: KeySet) -> KeySet:
    """Filter a large key set to the keys already in the entity's table, since most changes tend to be inserts."""
    return keys if keys.few else KeySet.of(entity.key, lookup(entity.table, keys))


def validate_messages(
    messages: EntityFrames, *lookups: KeyLookup
) -> dict[Entity, DataFrame]:
    """Validate each entity's messages and add a rejection `reason`, which is null for accepted rows.

    A foreign key is valid if its parent is found by any of the `lookups` or in an accepted message, so
    parents are validated first. Only the parent keys that the messages reference are looked up.
    """
    spark = next(iter(messages.values())).sparkSession
    validated: dict[Entity, DataFrame] = {}

    def find_existing_ids(parent: Entity) -> DataFrame:
        referenced_keys = KeySet.of(
            parent.key,
            *(messages[child] for child in parent.children if child in messages),
        )
        return materialize_if_large(
            union_all(
                lookup(parent.table, referenced_keys).select(parent.key)
                for lookup in lookups
            )
        )

    def get_valid_parent_ids(parent: Entity) -> DataFrame:
        return existing_ids[parent].unionByName(
            get_accepted_records(validated[parent], parent)
            .select(parent.key)
            .distinct()
        )

    def validate_entity(entity: Entity) -> DataFrame:
        parent_ids = {parent: get_valid_parent_ids(parent) for parent in entity.parents}
        return materialize(
            validate_keys(check_values(messages[entity], entity), entity, parent_ids),
            compact=True,
        )

    existing_ids = map_concurrently(
        spark,
        find_existing_ids,
        {parent for entity in messages for parent in entity.parents},
    )
    for level in DEPENDENCY_LEVELS:
        validated |= map_concurrently(
            spark, validate_entity, (entity for entity in level if entity in messages)
        )
    return validated


def validate_feeds(
    tables: Tables, entities: Collection[Entity] = ENTITIES
) -> dict[Entity, DataFrame]:
    """Validate the entities' feeds against the source tables in `tables`."""
    return validate_messages(
        {entity: tables[entity.feed] for entity in entities}, make_key_lookup(tables)
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the distinct rejected messages, with all their columns and the rejection reason."""
    return get_rejected_records(validated).distinct()


def _deduplicate_by_key(
    messages: DataFrame,
    key_columns: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[str],
) -> DataFrame:
    value_columns = [name for name in messages.columns if name not in key_columns]
    # Leading with a hash speeds up the sort-based aggregation when ids share a common prefix.
    deduplicated = messages.groupBy(xxhash64(*key_columns), *key_columns).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        *(
            name if name in key_columns else f"chosen.{name}"
            for name in messages.columns
        )
    )


def get_latest_messages(
    messages: DataFrame, *key_columns: str, order: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest message per key. Older versions and duplicates are reduced before the shuffle."""
    return _deduplicate_by_key(messages, key_columns, max_by, order)


def get_earliest_messages(messages: DataFrame, *key_columns: str) -> DataFrame:
    """Return the earliest message per key."""
    return _deduplicate_by_key(messages, key_columns, min_by, MESSAGE_ORDER)


def find_duplicate_keys(messages: DataFrame, key: str) -> DataFrame | None:
    """Return the duplicated values of `key`, including null, or None if `messages` is small enough to broadcast."""
    return (
        None
        if is_broadcastable(messages)
        else messages.groupBy(key).count().where(col("count") > 1).select(key)
    )


def deduplicate_messages(
    messages: DataFrame,
    key: str,
    duplicate_keys: DataFrame | None,
    order: Sequence[str] = MESSAGE_ORDER,
) -> DataFrame:
    """Like `get_latest_messages`, but nearly all messages whose key isn't in `duplicate_keys` skip the shuffle."""
    if duplicate_keys is None:
        return get_latest_messages(messages, key, order=order)
    possible_duplicates, unique_messages = split_by_buckets(
        messages, duplicate_keys, key
    )
    return get_latest_messages(possible_duplicates, key, order=order).unionByName(
        unique_messages
    )


def get_latest_accepted_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest accepted version of each record, with the schema of the entity's table."""
    messages = get_accepted_records(validated, entity)
    return deduplicate_messages(
        messages, entity.key, find_duplicate_keys(messages, entity.key)
    ).select(*entity.columns)


def compute_feed_changes(validated: EntityFrames) -> dict[Entity, DataFrame]:
    """Materialize the latest accepted records of each validated feed for reuse downstream."""
    spark = next(iter(validated.values())).sparkSession
    return map_concurrently(
        spark,
        lambda entity: materialize(
            get_latest_accepted_records(validated[entity], entity), compact=True
        ),
        validated,
    )


def upsert(
    target: DataFrame, changes: DataFrame, key: str, matched_keys: KeySet | None = None
) -> DataFrame:
    """Upsert `changes` into `target` on the unique `key`.

    For large change sets, `matched_keys` is computed first, unless provided, to avoid shuffling unchanged rows.
    """
    if matched_keys is None:
        if is_broadcastable(changes):
            return target.join(
                hint_build_side(changes.select(key)), key, "left_anti"
            ).unionByName(changes)
        matched_keys = KeySet.of(
            key, KeySet(changes.select(key), None, few=False).pick(target)
        )
    return matched_keys.omit(target).unionByName(changes)


def upsert_sources(sources: Tables, changes: EntityFrames) -> dict[str, DataFrame]:
    """Upsert each entity's changes into its source table and return the results by table name."""
    return {
        entity.table: upsert(sources[entity.table], df, entity.key)
        for entity, df in changes.items()
    }


def build_patient_history(patients: DataFrame, messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with every version of each patient and its validity period.

    The loaded row is the first version and has a null `valid_from`. Among accepted `messages` with the same
    patient and `sent_at`, only the latest is kept. A message that changes no attributes creates no new version.
    """
    attributes = PATIENTS.columns[1:]
    updates = get_latest_messages(messages, "patient_id", "sent_at").select(
        *PATIENTS.columns, col("sent_at").alias("valid_from")
    )
    states = patients.unionByName(
        materialize_if_large(updates), allowMissingColumns=True
    )
    state = struct(*attributes)
    versions = (
        SkewAwareWindow.of(states, ["patient_id"], ["valid_from"])
        .annotate(state_before=previous_non_null(state))
        .where(~state.eqNullSafe(col("state_before")))
        .annotate(
            versions_before=count_before(), valid_to=next_non_null(col("valid_from"))
        )
    )
    return versions.rows.select(
        "patient_id",
        (col("versions_before") + 1).cast("int").alias("version_no"),
        *attributes,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
