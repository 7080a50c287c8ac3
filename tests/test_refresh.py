"""Test merging change feeds and refreshing a stored mart from them."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from caretrail.operators import feeds
from caretrail.queries.jobs import mart_client_access
from caretrail.queries.statements import statement
from caretrail.sources.schemas import SOURCE_TABLES
from tests import datasets
from tests.datasets import make_claim, make_encounter, make_message, make_patient
from tests.support import collect_rows, run_sql, write_tables


def get_expected_table_after_merge(table, data_dir):
    """Compute the expected mart table by running the reference SQL on the merged sources."""
    merged_names = {name: name.replace("src_", "merged_") for name in SOURCE_TABLES}
    merge_ctes = ", ".join(
        f"{merged_name} AS ({statement(merged_name)})"
        for merged_name in merged_names.values()
    )
    source_ctes = ", ".join(
        f"{name} AS (FROM {merged_name})" for name, merged_name in merged_names.items()
    )
    table_sql = f"FROM {table}" if table in merged_names else statement(table)
    return run_sql(
        f"WITH {merge_ctes} FROM (WITH {source_ctes} FROM ({table_sql}))", data_dir
    )


def test_client_sees_only_successfully_published_refreshes(spark, tmp_path):
    feed_messages = {
        "feed_patients": [make_message(1, "2026-01-02", make_patient("P4"))],
        "later_encounters": [
            make_message(2, "2026-07-01", make_encounter("E11", "P4", "2025-03-21")),
            make_message(3, "2026-07-28", make_encounter("E11", "P4", "2025-03-19")),
        ],
        "later_claims": [
            make_message(4, "2026-07-28", make_claim("C01", "E01", "P1", 0.5))
        ],
    }
    result_df = mart_client_access(
        spark, write_tables(tmp_path, datasets.make_boundary_dataset() | feed_messages)
    ).orderBy("stage")
    assert collect_rows(
        result_df.where("table_name = 'fact_encounter'"), "row_count", "total_amount"
    ) == [
        (10, 108750.74),
        (10, 108750.74),
        (11, 108750.74),
        (11, 108500.74),
    ]
    assert collect_rows(
        result_df.where("table_name = 'dim_date'"),
        "row_count",
        "total_amount",
        "column_names",
    ) == [
        (days, None, "calendar_date,year,month,week_of_year,year_month")
        for days in (79, 79, 80, 79)
    ]
