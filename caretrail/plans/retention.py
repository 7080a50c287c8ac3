"""Purge patients whose retention period has expired from a stored mart."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, greatest, isnull, lit

from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.operators.keys import KeySet
from caretrail.operators.mart import MART_TABLES, with_dates
from caretrail.operators.skew import hint_build_side
from caretrail.plans.build import require_rules, stage_mart
from caretrail.session import map_concurrently
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, ENTITIES, LAB_ORDERS, Tables
from caretrail.sources.scratch import scratch_scope
from caretrail.store import Store

# In these tables, purging a record with a mismatched patient ID can change a retained patient's rows.
# The other tables only have rows deleted.
_AFFECTED_TABLES = (
    "dim_date",
    "fact_encounter",
    "mart_readmission_30d",
    "mart_patient_journey",
)


@dataclass(frozen=True)
class PurgeResult:
    """Per-table before, after and changed row counts (`account`), and the `stale_folders` left to delete."""

    account: DataFrame
    stale_folders: list[str]


def find_expired_patients(sources: Tables, cutoff: date) -> DataFrame:
    """Return the IDs of patients registered before `cutoff` with no admission or discharge on or after it."""
    recent_df = with_dates(sources["src_encounters"]).where(
        greatest("admit_date", "discharge_date") >= cutoff
    )
    candidates_df = (
        sources["src_patients"]
        .where(col("registered_date") < cutoff)
        .select("patient_id")
    )
    return candidates_df.join(
        hint_build_side(recent_df.select("patient_id").distinct()),
        "patient_id",
        "left_anti",
    )


def purge_expired(
    store: Store, cutoff: date, rules: BusinessRules = DEFAULT_RULES
) -> PurgeResult:
    """Republish the mart without expired patients, their encounters, or any records that reference either.

    Tables are fully rewritten because a patch would leave the rows in the underlying files. The quality
    gate is skipped. Superseded folders written by `store` itself are removed, but the library never
    deletes another run's output, so the caller must delete `stale_folders` to complete the purge.
    An interrupted purge is safe to rerun, and nothing is written if no patients have expired.
    """
    require_rules(store, rules)
    counts_before, counts_changed = {
        name: store.count(name) for name in MART_TABLES
    }, {}
    with scratch_scope(store.spark):
        expired_ids = KeySet.of("patient_id", find_expired_patients(store, cutoff))
        if not expired_ids.values.isEmpty():
            encounter_ids = KeySet.of(
                "encounter_id", store.find(ENCOUNTERS.table, expired_ids)
            )
            staged = stage_mart(
                store,
                _exclude_expired_records(store, expired_ids, encounter_ids),
                rules,
            )
            after = staged.tables
            affected_ids = _find_affected_patients(
                store, after, expired_ids, encounter_ids
            )

            def count_changes(name: str) -> int:
                return _count_changed_rows(
                    *(
                        _filter_by_patients(affected_ids, tables[name])
                        for tables in (store, after)
                    )
                )

            counts_changed = map_concurrently(
                store.spark, count_changes, _AFFECTED_TABLES
            )
            staged.publish()
    summary = [
        {
            "table_name": name,
            "rows_before": count,
            "rows_after": store.count(name),
            "rows_changed": counts_changed.get(name, 0),
        }
        for name, count in counts_before.items()
    ]
    return PurgeResult(
        store.spark.createDataFrame(pa.Table.from_pylist(summary)),
        store.discard_superseded(),
    )


def _exclude_expired_records(
    sources: Tables, patient_ids: KeySet, encounter_ids: KeySet
) -> dict[str, DataFrame]:
    retained_tables = {}
    for entity in ENTITIES:
        df = patient_ids.omit(sources[entity.table])
        if ENCOUNTERS in entity.parents:
            df = encounter_ids.omit(df, skewed_like=sources[entity.table])
        retained_tables[entity.table] = df
    return retained_tables


def _find_affected_patients(
    before: Store, after: Tables, patient_ids: KeySet, encounter_ids: KeySet
) -> KeySet:
    """Return the retained patients with a purged lab order or a purged claim on one of their encounters."""
    affected_encounter_ids = KeySet.of(
        "encounter_id", before.find(CLAIMS.table, patient_ids), encounter_ids.values
    )
    lab_patient_ids = KeySet.of(
        "patient_id", before.find(LAB_ORDERS.table, encounter_ids)
    )
    return KeySet.of(
        "patient_id",
        affected_encounter_ids.pick(after[ENCOUNTERS.table]),
        patient_ids.omit(lab_patient_ids.values),
    )


def _filter_by_patients(patient_ids: KeySet, df: DataFrame) -> DataFrame:
    """Keep rows whose patient ID is in `patient_ids` or is null, or all rows if the column is absent."""
    if patient_ids.column not in df.columns:
        return df
    return patient_ids.pick(df).unionByName(df.where(isnull(patient_ids.column)))


def _count_changed_rows(before_df: DataFrame, after_df: DataFrame) -> int:
    """Count the rows in `after_df` that have no identical row in `before_df`."""
    union_df = before_df.withColumn("_is_new", lit(False)).unionByName(
        after_df.withColumn("_is_new", lit(True))
    )
    grouped_df = union_df.groupBy(*before_df.columns).agg(
        bool_and("_is_new").alias("_is_new"), F.count("*").alias("_rows")
    )
    return grouped_df.where("_is_new").agg(F.sum("_rows")).first()[0] or 0
