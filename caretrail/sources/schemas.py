"""Schemas, primary keys and foreign keys for the source tables and their feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_NUMBER = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type. Every column is required and the first is the primary key.

    Each parent is referenced by a foreign key with the same name as the parent's primary key.
    """

    name: str
    table: str
    feed: str
    schema: StructType
    parents: tuple[Entity, ...] = ()

    @property
    def key(self) -> str:
        return self.schema[0].name

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def later_feed(self) -> str:
        """The name of the table containing messages that arrived after those in `feed`."""
        return self.feed.replace("feed_", "later_")

    @property
    def children(self) -> list[Entity]:
        return [entity for entity in ENTITIES if self in entity.parents]

    @property
    def feed_schema(self) -> StructType:
        """The message schema: `message_id`, `sent_at` and the full record with dates and timestamps as strings."""
        payload_types = {
            f.name: _TEXT if f.dataType in (_DATE, _TIME) else f.dataType
            for f in self.schema
        }
        return _build_schema(message_id=LongType(), sent_at=_TIME, **payload_types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this entity's columns from `df` and cast them to their declared types."""
        return df.select(
            *(df[field.name].cast(field.dataType) for field in self.schema)
        )


PATIENTS = Entity(
    "patient",
    "src_patients",
    "feed_patients",
    _build_schema(
        patient_id=_TEXT,
        birth_date=_DATE,
        sex=_TEXT,
        city=_TEXT,
        risk_segment=_TEXT,
        registered_date=_DATE,
    ),
)
ENCOUNTERS = Entity(
    "encounter",
    "src_encounters",
    "feed_encounters",
    _build_schema(
        encounter_id=_TEXT,
        patient_id=_TEXT,
        encounter_type=_TEXT,
        service_line=_TEXT,
        admit_datetime=_TIME,
        discharge_datetime=_TIME,
        primary_diagnosis_code=_TEXT,
        discharge_disposition=_TEXT,
    ),
    parents=(PATIENTS,),
)
LAB_ORDERS = Entity(
    "lab_order",
    "src_lab_orders",
    "feed_lab_orders",
    _build_schema(
        lab_order_id=_TEXT,
        encounter_id=_TEXT,
        patient_id=_TEXT,
        order_datetime=_TIME,
        lab_test=_TEXT,
        result_value=_NUMBER,
        result_status=_TEXT,
    ),
    parents=(PATIENTS, ENCOUNTERS),
)
CLAIMS = Entity(
    "claim",
    "src_claims",
    "feed_claims",
    _build_schema(
        claim_id=_TEXT,
        encounter_id=_TEXT,
        patient_id=_TEXT,
        payer=_TEXT,
        allowed_amount=_NUMBER,
        denied_flag=IntegerType(),
    ),
    parents=(PATIENTS, ENCOUNTERS),
)

# Parents come before their children; entities at the same level don't depend on each other.
DEPENDENCY_LEVELS = ((PATIENTS,), (ENCOUNTERS,), (LAB_ORDERS, CLAIMS))
ENTITIES = tuple(entity for level in DEPENDENCY_LEVELS for entity in level)
SOURCE_TABLES = tuple(entity.table for entity in ENTITIES)

INPUT_SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **{
        name: entity.feed_schema
        for entity in ENTITIES
        for name in (entity.feed, entity.later_feed)
    },
    "lab_ranges": _build_schema(
        lab_test=_TEXT, normal_low=_NUMBER, normal_high=_NUMBER
    ),
}
