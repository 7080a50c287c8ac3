"""Backfill a streaming job from archived feed messages."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from caretrail.operators.skew import union_all
from caretrail.session import map_concurrently
from caretrail.sources.schemas import Entity, Tables
from caretrail.streaming.job import LiveJob


def replay(job: LiveJob, archive: Tables, inbox: str, periods: int = 3) -> None:
    """Replay all archived messages into the job's inbox in equal intervals of `sent_at`.

    The job processes each interval and stops, then resumes from its checkpoint for the next.
    Afterwards it can be started on the same inbox to consume the live feeds.
    """
    sent_at_seconds = (col("sent_at") - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    timestamps_df = union_all(
        archive[entity.feed].select("sent_at") for entity in job.entities
    )
    min_ts, max_ts = timestamps_df.agg(
        zeroifnull(F.min(sent_at_seconds)), zeroifnull(F.max(sent_at_seconds))
    ).first()

    def write_interval(start: int, end: int) -> None:
        def write_feed(entity: Entity) -> None:
            messages_df = archive[entity.feed].where(
                sent_at_seconds.between(start, end - 1)
            )
            messages_df.write.mode("append").parquet(f"{inbox}/{entity.feed}")

        map_concurrently(job.store.spark, write_feed, job.entities)

    for start, end in pairwise(
        min_ts + (max_ts + 1 - min_ts) * i // periods for i in range(periods + 1)
    ):
        write_interval(start, end)
        job.start(inbox).awaitTermination()
