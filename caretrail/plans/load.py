"""Load CSV extracts into new, typed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from caretrail.operators.validation import (
    get_accepted_records,
    validate_keys,
    check_values,
    get_rejected_records,
)
from caretrail.session import map_concurrently
from caretrail.sources.csv_files import MALFORMED_RECORD, read_csv_text
from caretrail.sources.schemas import DEPENDENCY_LEVELS, Entity
from caretrail.sources.scratch import materialize, scratch_scope
from caretrail.store import Store, TableFiles


def get_extract_path(folder: str, entity: Entity) -> str:
    """Return the expected path of an entity's extract: a file or directory named `<table>.csv`."""
    return f"{folder}/{entity.table}.csv"


def load_extracts(store: Store, folder: str) -> None:
    """Replace the store's four source tables with the extracts in `folder`.

    Malformed records and those with missing or unparseable values, duplicate primary keys or foreign
    key violations go to `quarantine_<table>` with a reason. Rejections cascade to child records.
    """
    loaded_tables: dict[Entity, DataFrame] = {}
    table_files: dict[str, TableFiles] = {}

    def load_entity(entity: Entity) -> dict[str, TableFiles]:
        records_df = check_values(
            read_csv_text(
                store.spark, get_extract_path(folder, entity), entity.columns
            ),
            entity,
        )
        malformed_reason = when(col(MALFORMED_RECORD).isNotNull(), MALFORMED_RECORD)
        # Materialize so the CSV is parsed once and key validation reads only the columns it needs.
        parsed_df = materialize(
            records_df.withColumn("reason", coalesce(malformed_reason, "reason"))
        )
        validated_df = validate_keys(parsed_df, entity, loaded_tables, unique=True)
        return store.write_all(
            {
                entity.table: get_accepted_records(validated_df, entity).select(
                    *entity.columns
                ),
                f"quarantine_{entity.table}": get_rejected_records(validated_df),
            }
        )

    with scratch_scope(store.spark):
        for level in DEPENDENCY_LEVELS:
            for entity, written_files in map_concurrently(
                store.spark, load_entity, level
            ).items():
                table_files |= written_files
                loaded_tables[entity] = store.read(written_files[entity.table])
    store.publish(table_files)
