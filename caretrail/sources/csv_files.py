"""Read and write CSV files so that every value round-trips losslessly.

The dialect is RFC 4180 in UTF-8: fields containing a comma, quote or line break are quoted, and
embedded quotes are doubled. An unquoted empty field is null, while `""` is an empty string.

Quoted line breaks make a file unsplittable, so large tables must be delivered as multiple files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from caretrail.functions.text import format_timestamp

MALFORMED_RECORD = "malformed_record"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files. Reading them in filename order preserves the sort order."""
    timestamp_cols = {
        f.name: format_timestamp(col(f.name))
        for f in df.schema
        if f.dataType == TimestampNTZType()
    }
    writer = df.withColumns(timestamp_cols).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark's default null marker is the empty string, which would turn `""` into null as well.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    return _csv_reader(spark).csv(path).columns


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read trusted CSV files with `schema`, failing on a header mismatch or an unparseable value."""
    return _csv_reader(spark).csv(path, schema=schema, mode="FAILFAST")


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read incoming CSV files as string columns for validation, failing on a header mismatch.

    The extra column `malformed_record` holds any record with too few or too many fields.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, MALFORMED_RECORD))
    return _csv_reader(spark).csv(
        path, schema=schema, columnNameOfCorruptRecord=MALFORMED_RECORD
    )
