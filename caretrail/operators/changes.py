"""Identify the encounters and patients that a set of inserts and updates can affect."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame

from caretrail.operators import feeds
from caretrail.operators.keys import KeySet
from caretrail.session import map_concurrently
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, ENTITIES, Entity, Tables
from caretrail.sources.scratch import materialize


class ChangeSet:
    """Inserted and updated `records` (one per id), their `keys`, and a `lookup` for pre-change source rows."""

    def __init__(
        self,
        records: feeds.EntityFrames,
        lookup: feeds.KeyLookup,
        keys: dict[Entity, KeySet] | None = None,
    ):
        spark = next(iter(records.values())).sparkSession
        self.records = records
        self.keys = keys or map_concurrently(
            spark, lambda entity: KeySet.of(entity.key, records[entity]), records
        )
        self._find = lookup
        self._replaced_keys = cache(self._find_replaced_keys)

    @classmethod
    def from_feeds(
        cls, tables: Tables, entities: Collection[Entity] = ENTITIES
    ) -> ChangeSet:
        """Validate the entities' feeds and take the latest version of each record."""
        return cls(
            feeds.compute_feed_changes(feeds.validate_feeds(tables, entities)),
            feeds.make_key_lookup(tables),
        )

    def replaced(self, entity: Entity) -> DataFrame:
        """Return the existing rows that the changed records overwrite."""
        return self.before(entity, self._replaced_keys(entity))

    def before(self, entity: Entity, keys: KeySet) -> DataFrame:
        """Return the entity's pre-change rows that match `keys`."""
        return self._find(entity.table, keys)

    def after(self, entity: Entity, keys: KeySet) -> DataFrame:
        """Materialize and return the entity's post-change rows that match `keys`."""
        return materialize(
            self.updated(entity, self.before(entity, keys), keys), compact=True
        )

    def updated(
        self, entity: Entity, existing_rows: DataFrame, keys: KeySet
    ) -> DataFrame:
        """Return the same rows as `after`, reusing `existing_rows` already fetched with `before`."""
        unchanged = self._replaced_keys(entity).omit(existing_rows)
        return unchanged.unionByName(keys.pick(self.records[entity]))

    @cached_property
    def encounter_ids(self) -> KeySet:
        """Ids of encounters that changed or are referenced by the old or new version of a changed claim."""
        return KeySet.of(
            "encounter_id",
            self.records[ENCOUNTERS],
            self.records[CLAIMS],
            self.replaced(CLAIMS),
        )

    @cached_property
    def encounter_owners(self) -> KeySet:
        """Ids of patients linked to an affected encounter before or after the change."""
        return KeySet.of(
            "patient_id",
            self.records[ENCOUNTERS],
            self.before(ENCOUNTERS, self.encounter_ids),
        )

    def care_of(self, patient_ids: KeySet) -> tuple[KeySet, DataFrame, DataFrame]:
        """Return the post-change encounter ids, encounters and associated claims for the given patients."""
        encounters = self.after(ENCOUNTERS, patient_ids)
        encounter_ids = KeySet.of("encounter_id", encounters)
        return encounter_ids, encounters, self.after(CLAIMS, encounter_ids)

    def _find_replaced_keys(self, entity: Entity) -> KeySet:
        keys = self.keys[entity]
        if entity == ENCOUNTERS and CLAIMS in self.records and not keys.few:
            keys = keys.within(self.encounter_ids)
        return feeds.narrow_to_existing_keys(self._find, entity, keys)
