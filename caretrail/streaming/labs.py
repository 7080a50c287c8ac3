"""Streaming jobs on the lab order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from caretrail.functions.times import truncate_to_day, hours
from caretrail.operators.feeds import EntityFrames, get_earliest_messages
from caretrail.operators.keys import KeySet
from caretrail.operators.skew import (
    hint_build_side,
    skew_aware_join,
    materialize_if_large,
)
from caretrail.operators.validation import get_accepted_records, check_values
from caretrail.sources.schemas import LAB_ORDERS, PATIENTS
from caretrail.sources.scratch import materialize
from caretrail.store import TableFiles
from caretrail.streaming.job import LiveJob


class LiveLabWindows(LiveJob):
    """Count total, abnormal and critical results per test in 24-hour windows sliding every 6 hours.

    A message is late if it was *sent* too long after the order; it is then routed to `late_messages`.
    Processing time is ignored. A watermark would make counts depend on arrival order, so messages
    are instead deduplicated against a persisted ledger of processed message ids.
    """

    entities = (LAB_ORDERS,)
    needs_sources = False
    table = "lab_windows"
    late = "late_messages"
    ledger = "seen_messages"
    length, slide = "24 hours", "6 hours"
    max_delay_hours = 72

    def initial_tables(self) -> dict[str, DataFrame]:
        empty_df = get_accepted_records(
            check_values(self.empty(LAB_ORDERS.feed_schema), LAB_ORDERS), LAB_ORDERS
        )
        return {
            self.table: self._window_counts(empty_df),
            self.late: empty_df,
            self.ledger: self.empty("message_id bigint, sent_on date"),
        }

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        results_df = materialize(self._unseen(messages[LAB_ORDERS]))
        is_late = col("sent_at") > col("order_datetime") + hours(self.max_delay_hours)
        counts_df = (
            self.store[self.table]
            .unionByName(self._window_counts(results_df.where(~is_late)))
            .groupBy("window_start", "lab_test")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("results", "abnormal_results", "critical_results")
                )
            )
        )
        return self.store.gather(
            lambda: {self.table: self.store.write(self.table, counts_df)},
            lambda: {
                self.late: self.store.append(self.late, results_df.where(is_late))
            },
            lambda: {self.ledger: self.store.append(self.ledger, results_df)},
        )

    def result(self) -> DataFrame:
        return self.store[self.table]

    def _unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the distinct messages that are not yet in the ledger.

        Duplicates have the same `sent_at`, so only the batch's date range is read from the ledger.
        """
        dated_df = messages_df.withColumn("sent_on", truncate_to_day(col("sent_at")))
        date_range = dated_df.agg(F.min("sent_on"), F.max("sent_on")).first()
        seen_df = self.store[self.ledger].where(col("sent_on").between(*date_range))
        return dated_df.distinct().join(
            hint_build_side(seen_df), "message_id", "left_anti"
        )

    def _window_counts(self, results_df: DataFrame) -> DataFrame:
        status = col("result_status")
        return (
            results_df.groupBy(
                window("order_datetime", self.length, self.slide), "lab_test"
            )
            .agg(
                count("*").alias("results"),
                count_if(self.rules.is_abnormal(status)).alias("abnormal_results"),
                count_if(status == "critical").alias("critical_results"),
            )
            .withColumn("window", col("window.start"))
            .withColumnRenamed("window", "window_start")
        )


class LiveCriticalAlerts(LiveJob):
    """Maintain one alert per lab order that was ever reported critical, with the patient's risk segment.

    The alert reflects the earliest critical message by `sent_at`. If that message arrives out of
    order, the alert is updated; it is never duplicated or deleted.
    """

    entities = (LAB_ORDERS,)
    table = "critical_alerts"
    schema = (
        "lab_order_id string, patient_id string, risk_segment string, lab_test string, result_value double,"
        " order_datetime timestamp_ntz, sent_at timestamp_ntz, message_id bigint"
    )

    def initial_tables(self) -> dict[str, DataFrame]:
        return {self.table: self.empty(self.schema)}

    def apply(self, messages: EntityFrames) -> dict[str, TableFiles]:
        is_critical = col("result_status") == "critical"
        critical_df = materialize_if_large(
            get_earliest_messages(
                messages[LAB_ORDERS].where(is_critical), "lab_order_id"
            )
        )
        patients_df = self.sources[PATIENTS.table].select("patient_id", "risk_segment")
        matched_patients_df = materialize_if_large(
            KeySet.of("patient_id", critical_df).pick(patients_df)
        )
        existing_alerts_df = self.store.find(
            self.table, KeySet.of("lab_order_id", critical_df)
        )
        candidates_df = existing_alerts_df.unionByName(
            skew_aware_join(
                critical_df, matched_patients_df, "patient_id", "left"
            ).select(*existing_alerts_df.columns)
        )
        return {
            self.table: self.store.patch(
                self.table,
                "lab_order_id",
                get_earliest_messages(candidates_df, "lab_order_id"),
            )
        }

    def result(self) -> DataFrame:
        return self.store[self.table].drop("message_id")
