"""Test helpers for writing small input datasets, running reference SQL, and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from caretrail.queries.statements import statement
from caretrail.sources.schemas import INPUT_SCHEMAS


def write_table(path, table_name, rows):
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, rows_by_table):
    for table_name in INPUT_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name, data_dir):
    """Run the query's reference SQL in DuckDB and return the result as an Arrow table."""
    return run_sql(statement(query_name), data_dir)


def collect_rows(df, *columns):
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_rows_read(spark, action):
    """Call `action` and return the number of rows its tasks read from files."""

    def get_records_read():
        executor = (
            spark.sparkContext._jsc.sc()
            .env()
            .metricsSystem()
            .getSourcesByName("executor")
            .head()
        )
        return executor.METRIC_INPUT_RECORDS_READ().getCount()

    baseline = get_records_read()
    action()
    return get_records_read() - baseline


def measure_task_bytes(spark, action):
    """Call `action` and return the number of bytes its tasks have `shuffled`, `written` and `returned` as results."""

    def get_byte_metrics():
        executor = (
            spark.sparkContext._jsc.sc()
            .env()
            .metricsSystem()
            .getSourcesByName("executor")
            .head()
        )
        return {
            "shuffled": executor.METRIC_SHUFFLE_BYTES_WRITTEN().getCount(),
            "written": executor.METRIC_OUTPUT_BYTES_WRITTEN().getCount(),
            "returned": executor.METRIC_RESULT_SIZE().getCount(),
        }

    baseline = get_byte_metrics()
    action()
    return SimpleNamespace(
        **{name: total - baseline[name] for name, total in get_byte_metrics().items()}
    )


def _sorted_rows(table):
    """Sort rows by non-float columns first, so floating-point error cannot change the order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_results_equal(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
