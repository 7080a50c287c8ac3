"""Streaming aggregates over the encounter and claim feeds.

Both jobs store the latest version of every encounter and claim, so an early claim is counted once its
encounter arrives. Each micro-batch retracts the affected encounters' previous contributions and adds
their new ones, so monthly and patient totals are never recomputed from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caretrail.functions.exact import DECIMAL_TYPE
from caretrail.functions.times import format_month
from caretrail.operators.changes import ChangeSet
from caretrail.operators.feeds import EntityFrames
from caretrail.operators.keys import KeySet
from caretrail.operators.mart import with_claim_totals
from caretrail.operators.skew import materialize_if_large
from caretrail.session import map_concurrently
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS
from caretrail.sources.scratch import materialize
from caretrail.store import TableFiles
from caretrail.streaming.job import LiveJob


def _compute_contributions(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each encounter's contribution to `encounters`, `billed_encounters` and `cost`."""
    return with_claim_totals(encounters, claims).withColumns(
        {"encounters": lit(1), "billed_encounters": (col("claims") > 0).cast("int")}
    )


def _compute_deltas(changes: ChangeSet) -> DataFrame:
    """Return the union of the affected encounters' new contributions and their negated old ones."""
    affected_ids = changes.encounter_ids
    spark = affected_ids.values.sparkSession
    before = map_concurrently(
        spark,
        lambda entity: materialize_if_large(changes.before(entity, affected_ids)),
        (ENCOUNTERS, CLAIMS),
    )
    old_df = _compute_contributions(*before.values())
    new_df = _compute_contributions(
        *(changes.updated(entity, df, affected_ids) for entity, df in before.items())
    )
    negated_columns = {
        name: -col(name) for name in ("encounters", "billed_encounters", "cost")
    }
    return new_df.unionByName(old_df.withColumns(negated_columns))


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class LiveMonthlyCost(LiveJob):
    """Aggregates encounters, billed encounters and cost by admit month and service line, using only feed data."""

    entities = (ENCOUNTERS, CLAIMS)
    needs_sources = False
    table = "monthly_volume_cost"
    schema = (
        "year_month string, service_line string, encounters bigint, billed_encounters bigint,"
        f" allowed_amount {DECIMAL_TYPE}"
    )

    def initial_tables(self) -> dict[str, DataFrame]:
        state_tables = {
            entity.table: self.versioned(entity, self.empty(entity.schema))
            for entity in self.entities
        }
        return {**state_tables, self.table: self.empty(self.schema)}

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        files, changes = self.upsert(messages)
        deltas = _compute_deltas(changes).select(
            format_month(col("admit_datetime")).alias("year_month"),
            "service_line",
            "encounters",
            "billed_encounters",
            col("cost").alias("allowed_amount"),
        )
        report = _sum_by_keys(
            self.store[self.table].unionByName(deltas), "year_month", "service_line"
        )
        return {
            **files,
            self.table: self.store.write(
                self.table, report.where(col("encounters") > 0)
            ),
        }

    def result(self) -> DataFrame:
        return self.store[self.table].withColumn(
            "allowed_amount", col("allowed_amount").cast("double")
        )


class LiveHighUtilizers(LiveJob):
    """Tracks patients who are high utilizers now but weren't in the initial load."""

    entities = (ENCOUNTERS, CLAIMS)
    totals = "patient_totals"
    table = "new_high_utilizers"

    def initial_tables(self) -> dict[str, DataFrame]:
        baseline_df = _compute_contributions(
            self.sources[ENCOUNTERS.table], self.sources[CLAIMS.table]
        ).select(
            "patient_id",
            *(
                col(name).alias(f"{prefix}_{name}")
                for prefix in ("previous", "total")
                for name in ("encounters", "cost")
            ),
        )
        totals = _sum_by_keys(baseline_df, "patient_id")
        state_tables = {
            entity.table: self.versioned(entity, self.sources[entity.table])
            for entity in self.entities
        }
        return {
            **state_tables,
            self.totals: totals,
            self.table: self.empty(totals.schema),
        }

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        files, changes = self.upsert(messages)
        deltas = _compute_deltas(changes).select(
            "patient_id",
            lit(0).alias("previous_encounters"),
            lit(0).alias("previous_cost"),
            col("encounters").alias("total_encounters"),
            col("cost").alias("total_cost"),
        )
        deltas = materialize(_sum_by_keys(deltas, "patient_id"))
        stored_totals = self.store.find(self.totals, KeySet.of("patient_id", deltas))
        totals_files = self.store.patch(
            self.totals,
            "patient_id",
            _sum_by_keys(stored_totals.unionByName(deltas), "patient_id"),
        )

        updated_df = self.store.read_patch(totals_files)
        was_high = self.rules.is_high_utilizer(
            col("previous_encounters"), col("previous_cost")
        )
        is_high = self.rules.is_high_utilizer(
            col("total_encounters"), col("total_cost")
        )
        utilizer_files = self.store.patch(
            self.table,
            "patient_id",
            updated_df.where(is_high & ~was_high),
            deleting=updated_df,
        )
        return {**files, self.totals: totals_files, self.table: utilizer_files}

    def result(self) -> DataFrame:
        cost_columns = ("previous_cost", "total_cost")
        return self.store[self.table].withColumns(
            {name: col(name).cast("double") for name in cost_columns}
        )
