"""Tests that streaming jobs produce the same tables regardless of message order, batching or failures."""

import random
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from caretrail.sources.folder import InputFolder
from caretrail.store import Store
from caretrail.streaming.billing import LiveHighUtilizers, LiveMonthlyCost
from caretrail.streaming.encounters import LiveEncounters, LiveReadmissions
from caretrail.streaming.labs import LiveCriticalAlerts, LiveLabWindows
from tests import datasets
from tests.datasets import make_claim, make_encounter, make_lab_order, make_message
from tests.support import (
    assert_results_equal,
    collect_rows,
    count_rows_read,
    run_reference_sql,
    write_table,
)

JOBS = {
    "stream_encounter_upsert": LiveEncounters,
    "stream_readmissions": LiveReadmissions,
    "stream_monthly_volume_cost": LiveMonthlyCost,
    "stream_high_utilizers": LiveHighUtilizers,
    "stream_abnormal_lab_windows": LiveLabWindows,
    "stream_critical_lab_alerts": LiveCriticalAlerts,
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_feed_messages(inbox, feed, messages):
    (inbox / feed).mkdir(parents=True, exist_ok=True)
    write_table(inbox / feed / f"{uuid.uuid4()}.parquet", feed, messages)


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_and_duplicate_messages_across_restarts(
    spark, store, messy, messy_dir, inbox, name
):
    rng = random.Random(name)
    dataset = datasets.make_messy_dataset()
    for start in (0, 1):
        job = JOBS[name](Store(spark, store.root.path), messy)
        for entity in job.entities:
            write_feed_messages(
                inbox,
                entity.feed,
                dataset[entity.feed][start::2] + rng.sample(dataset[entity.feed], 20),
            )
        job.start(str(inbox)).awaitTermination()

    assert_results_equal(job.result(), run_reference_sql(name, messy_dir))
    for entity in job.entities:
        expected_reasons = run_reference_sql(
            entity.feed.replace("feed_", "checked_"), messy_dir
        ).select(["message_id", "reason"])
        assert_results_equal(
            job.store[f"quarantine_{entity.feed}"].select("message_id", "reason"),
            expected_reasons.drop_null(),
        )


@pytest.mark.parametrize("job_type", [LiveReadmissions, LiveHighUtilizers])
def test_single_message_scans_under_ten_percent_of_stored_rows(
    spark, store, sample_data, inbox, as_if_large, job_type
):
    job = job_type(store, InputFolder(spark, sample_data / "sf0.1"))
    for entity in job.entities:
        (inbox / entity.feed).mkdir(parents=True)
    job.start(str(inbox)).awaitTermination()
    stored_row_count = sum(store.count(name) for name in store)
    write_feed_messages(
        inbox,
        "feed_encounters",
        [
            make_message(
                1, "2026-01-01", make_encounter("E1", "PAT-001234", "2026-01-01")
            )
        ],
    )
    write_feed_messages(
        inbox,
        "feed_claims",
        [make_message(1, "2026-01-01", make_claim("C1", "E1", "PAT-001234", 50_000.0))],
    )
    assert (
        0
        < count_rows_read(spark, lambda: job.start(str(inbox)).awaitTermination())
        < stored_row_count / 10
    )


def test_late_arriving_encounter_retracts_readmission(store, tables_of, inbox):
    job = LiveReadmissions(
        store, tables_of(src_encounters=[make_encounter("E1", "P1", "2026-01-01")])
    )
    write_feed_messages(
        inbox,
        "feed_encounters",
        [make_message(1, "2026-01-11", make_encounter("E3", "P1", "2026-01-11"))],
    )
    job.start(str(inbox)).awaitTermination()
    assert collect_rows(
        job.result(), "encounter_id", "next_encounter_id", "gap_days"
    ) == [("E1", "E3", 10)]

    write_feed_messages(
        inbox,
        "feed_encounters",
        [
            make_message(
                2, "2026-03-01", make_encounter("E2", "P1", "2026-01-01", "2026-01-11")
            )
        ],
    )
    job.start(str(inbox)).awaitTermination()
    assert job.result().isEmpty()


class CrashingStore(Store):
    """Store that fails after publishing a micro-batch, before Spark commits it to the checkpoint."""

    def publish(self, tables, **notes):
        super().publish(tables, **notes)
        if "batch_id" in notes:
            raise ConnectionError("lost after publishing")


def test_batch_replay_after_crash_is_idempotent(spark, store, inbox):
    on_time_message = make_message(
        1,
        "2026-01-04 00:00",
        make_lab_order("L1", "E1", "P1", "2026-01-01 00:00", "critical"),
    )
    late_message = make_message(
        2, "2026-01-04 00:01", make_lab_order("L2", "E1", "P1", "2026-01-01 00:00")
    )
    write_feed_messages(inbox, "feed_lab_orders", [on_time_message, late_message])
    with pytest.raises(StreamingQueryException, match="lost after publishing"):
        LiveLabWindows(CrashingStore(spark, store.root.path)).start(
            str(inbox)
        ).awaitTermination()

    write_feed_messages(inbox, "feed_lab_orders", [on_time_message, late_message])
    job = LiveLabWindows(Store(spark, store.root.path))
    job.start(str(inbox)).awaitTermination()
    assert collect_rows(job.result(), "results", "critical_results") == [(1, 1)] * 4
    assert collect_rows(job.store[job.late], "lab_order_id") == [("L2",)]


def test_job_rejects_store_it_does_not_own(spark, store, inbox):
    store.publish({"numbers": store.write("numbers", spark.range(1))})
    with pytest.raises(ValueError, match="doesn't belong to LiveLabWindows"):
        LiveLabWindows(store).start(str(inbox))
