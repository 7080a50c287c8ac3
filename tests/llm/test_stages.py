"""A pipeline run skips stages that have already completed for the same inputs."""

import pytest
from pyspark.sql.functions import col, lit

from caretrail.llm.stages import run_stages
from caretrail.store import Store
from tests.support import collect_rows


@pytest.fixture
def add_rows(spark, tmp_path):
    def append_rows(table, start, end):
        df = spark.range(start, end).select(
            col("id").alias("doc_id"), lit("extra").alias("_metadata")
        )
        df.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    append_rows("documents", 0, 12)
    append_rows("labels", 0, 1)
    return append_rows


@pytest.fixture
def run(spark, tmp_path, add_rows):
    """Run one stage per divisor to drop its multiples. Return the executed stages' divisors and the remaining IDs."""

    def run_pipeline(*divisors):
        executed = []

        def make_filter_stage(divisor):
            def stage(_spark, docs, _data_dir):
                executed.append(divisor)
                return docs.where(col("doc_id") % divisor != 0)

            return f"without_{divisor}", stage

        result_df = run_stages(
            Store(spark, tmp_path / "store"),
            list(map(make_filter_stage, divisors)),
            tmp_path,
            ["labels"],
        )
        return executed, sorted(
            doc_id for (doc_id,) in collect_rows(result_df, "doc_id")
        )

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with pytest.raises(Exception, match="BY_ZERO"):
        run(2, 0)
    assert run(2, 3) == ([3], [1, 5, 7, 11])
    assert run(2, 3) == ([], [1, 5, 7, 11])


def test_stage_reruns_when_upstream_stage_changes(run):
    run(2, 3)
    assert run(5, 3) == ([5, 3], [1, 2, 4, 7, 8, 11])


@pytest.mark.parametrize(
    "table, left", [("documents", [1, 5, 7, 11, 13]), ("labels", [1, 5, 7, 11])]
)
def test_all_stages_rerun_when_inputs_change(run, add_rows, table, left):
    run(2, 3)
    add_rows(table, 12, 15)
    assert run(2, 3) == ([2, 3], left)
