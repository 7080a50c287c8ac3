"""Base class for streaming jobs: feed ingestion, quarantine of invalid messages and exactly-once processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.operators import feeds
from caretrail.operators.changes import ChangeSet
from caretrail.operators.keys import KeySet
from caretrail.operators.skew import union_all
from caretrail.operators.validation import get_accepted_records, check_values
from caretrail.plans.intake import quarantine_name
from caretrail.session import map_concurrently
from caretrail.sources.schemas import Entity, Tables
from caretrail.sources.scratch import scratch_path, scratch_scope
from caretrail.store import Store, TableFiles


class LiveJob(ABC):
    """Incrementally updates the tables in a dedicated store from the feeds of `entities`.

    Each micro-batch's changes are published atomically with its batch ID, so a batch that
    Spark replays after a failure is applied exactly once.

    `sources` holds the source tables used for the initial load or for lookups.
    """

    entities: ClassVar[tuple[Entity, ...]]
    needs_sources: ClassVar[bool] = True

    def __init__(
        self,
        store: Store,
        sources: Tables | None = None,
        rules: BusinessRules = DEFAULT_RULES,
    ):
        if sources is None and self.needs_sources:
            raise ValueError(f"{type(self).__name__} needs the loaded source tables")
        self.store = store
        self.sources = sources
        self.rules = rules

    @abstractmethod
    def initial_tables(self) -> dict[str, DataFrame]:
        """Return the job's initial tables, before any messages are processed."""

    @abstractmethod
    def apply(self, messages: feeds.EntityFrames) -> dict[str, TableFiles]:
        """Stage the changes from one micro-batch of valid, typed messages without publishing them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = 64 * 2**30,
    ) -> StreamingQuery:
        """Stream Parquet files from `<input_dir>/<feed>`, resuming from the last checkpoint.

        The feed directories must exist. With a trigger `interval` such as "1 minute", the job keeps
        running; otherwise it processes all available data and stops.
        """
        spark = self.store.spark
        self._claim_store()

        def read_feed(entity: Entity) -> DataFrame:
            reader = spark.readStream.schema(entity.feed_schema).option(
                "maxBytesPerTrigger", max_batch_bytes
            )
            # One struct column per feed lets feeds with different schemas share a query and its checkpoint.
            columns = (
                (struct("*") if other is entity else lit(None)).alias(other.feed)
                for other in self.entities
            )
            return (
                reader.parquet(f"{input_dir}/{entity.feed}")
                .transform(check_values, entity)
                .select(*columns)
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            union_all(map(read_feed, self.entities))
            .writeStream.foreachBatch(self._process)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=(self.store.root / "_stream").path)

    def empty(self, schema: StructType | str) -> DataFrame:
        return self.store.spark.createDataFrame([], schema).limit(0)

    def versioned(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Add the ordering columns that `upsert` uses, set to null so that any message supersedes these rows."""
        return df.withColumns(
            {
                name: lit(None).cast(entity.feed_schema[name].dataType)
                for name in feeds.MESSAGE_ORDER
            }
        )

    def upsert(
        self, messages: feeds.EntityFrames
    ) -> tuple[dict[str, TableFiles], ChangeSet]:
        """Upsert messages into each entity's `versioned` table, keeping the latest message per primary key."""
        keys = map_concurrently(
            self.store.spark,
            lambda entity: KeySet.of(entity.key, messages[entity]),
            messages,
        )

        def upsert_entity(entity: Entity) -> TableFiles:
            incoming_df = messages[entity]
            stored_df = self.store.find(entity.table, keys[entity])
            # Initial-load rows never supersede a message, and Parquet statistics let this filter skip their files.
            stored_messages = stored_df.where(col("message_id").isNotNull())
            latest_df = feeds.get_latest_messages(
                stored_messages.unionByName(incoming_df), entity.key
            )
            return self.store.patch(entity.table, entity.key, latest_df)

        staged = map_concurrently(self.store.spark, upsert_entity, messages)
        records = {
            entity: self.store.read_patch(files) for entity, files in staged.items()
        }
        return {entity.table: files for entity, files in staged.items()}, ChangeSet(
            records, self.store.find, keys
        )

    def _claim_store(self) -> None:
        """Publish the initial tables if the store is empty; otherwise verify that it belongs to this job."""
        job_name = type(self).__name__
        if not self.store:
            quarantine_tables = {
                quarantine_name(entity): check_values(
                    self.empty(entity.feed_schema), entity
                )
                for entity in self.entities
            }
            self.store.publish(
                self.store.write_all({**self.initial_tables(), **quarantine_tables}),
                job=job_name,
            )
        elif self.store.notes.get("job") != job_name:
            raise ValueError(f"{self.store.root.path} doesn't belong to {job_name}")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        if self.store.notes.get("batch_id") == batch_id:
            return
        with scratch_scope(spark):
            # Several steps read the batch. Materialize it so that validation runs only once and reads use
            # the job's own session, where adaptive query execution applies.
            path = scratch_path(spark)
            batch_df.write.parquet(path)
            materialized_df = spark.read.schema(batch_df.schema).parquet(path)
            validated = {
                entity: materialized_df.where(col(entity.feed).isNotNull()).select(
                    f"{entity.feed}.*"
                )
                for entity in self.entities
            }

            def quarantine_rejected(entity: Entity) -> dict[str, TableFiles]:
                name = quarantine_name(entity)
                return {
                    name: self.store.patch(
                        name,
                        "message_id",
                        feeds.get_rejected_messages(validated[entity]),
                    )
                }

            messages = {
                entity: get_accepted_records(df, entity)
                for entity, df in validated.items()
            }
            steps = (
                partial(self.apply, messages),
                *(partial(quarantine_rejected, entity) for entity in validated),
            )
            self.store.publish(self.store.gather(*steps), batch_id=batch_id)
