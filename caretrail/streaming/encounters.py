"""Streaming jobs that consume the encounter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when, xxhash64

from caretrail.operators.feeds import EntityFrames
from caretrail.operators.keys import KeySet
from caretrail.operators.mart import with_dates, with_next_encounter
from caretrail.operators.skew import skew_aware_join, materialize_if_large
from caretrail.sources.schemas import ENCOUNTERS
from caretrail.sources.scratch import materialize
from caretrail.store import TableFiles
from caretrail.streaming.job import LiveJob


class LiveEncounters(LiveJob):
    """Upserts the latest message for each encounter ID into the initially loaded encounters."""

    entities = (ENCOUNTERS,)

    def initial_tables(self) -> dict[str, DataFrame]:
        return {
            ENCOUNTERS.table: self.versioned(ENCOUNTERS, self.sources[ENCOUNTERS.table])
        }

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        files, _ = self.upsert(messages)
        return files

    def result(self) -> DataFrame:
        return self.store[ENCOUNTERS.table].select(*ENCOUNTERS.columns)


class LiveReadmissions(LiveEncounters):
    """Tracks readmissions in which at least one of the two encounters came from the feed.

    A late-arriving or corrected encounter can fall between two others, so readmissions can also be retracted.
    """

    table = "readmissions"
    schema = (
        "encounter_id string, patient_id string, service_line string, discharge_date date,"
        " next_encounter_id string, gap_days int"
    )

    def initial_tables(self) -> dict[str, DataFrame]:
        return {**super().initial_tables(), self.table: self.empty(self.schema)}

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        files, changes = self.upsert(messages)
        versions = with_dates(
            changes.records[ENCOUNTERS].unionByName(changes.replaced(ENCOUNTERS))
        )
        cutoff_dates = materialize(
            versions.groupBy("patient_id").agg(F.min("admit_date").alias("since"))
        )
        patient_ids = KeySet.of("patient_id", cutoff_dates)
        histories = materialize_if_large(
            self.store.read(files[ENCOUNTERS.table], patient_ids).drop(
                "primary_diagnosis_code"
            )
        )
        affected_df = _find_encounters_to_recompute(
            skew_aware_join(
                histories, cutoff_dates, "patient_id", may_broadcast=patient_ids.few
            )
        )
        readmissions = (
            with_next_encounter(affected_df, self.rules, also=["from_feed"])
            .where(
                (col("readmitted_30d") == 1)
                & (col("from_feed") | col("next_from_feed"))
            )
            .withColumn("gap_days", datediff("next_admit_date", "discharge_date"))
        )
        stale_df = self.store.find(self.table, KeySet.of("encounter_id", affected_df))
        return {
            **files,
            self.table: self.store.patch(
                self.table, "encounter_id", readmissions, deleting=stale_df
            ),
        }

    def result(self) -> DataFrame:
        return self.store[self.table]


def _find_encounters_to_recompute(histories: DataFrame) -> DataFrame:
    """Return the encounters whose next encounter may have changed.

    `since` is the earliest admit date on which one of the patient's encounters was added or removed.
    Of the encounters before that date, only the latest can have a different successor.
    """
    encounters = with_dates(histories).withColumn(
        "from_feed", col("message_id").isNotNull()
    )
    detail_columns = (
        "admit_date",
        "encounter_id",
        "service_line",
        "discharge_date",
        "from_feed",
    )
    # A patient's encounters before `since` share a null group key; the rest are grouped by their own ID.
    group_key = when(col("admit_date") >= col("since"), col("encounter_id"))
    latest_df = encounters.groupBy(
        xxhash64("patient_id", group_key), "patient_id", group_key
    ).agg(F.max(struct(*detail_columns)).alias("last"))
    return materialize(latest_df.select("patient_id", "last.*"))
