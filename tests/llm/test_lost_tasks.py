"""Test that results are unchanged when tasks fail after emitting partial output and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from caretrail.llm import queries
from tests.support import assert_results_equal

QUERIES = (
    queries.token_counts,
    queries.bpe_round_trip,
    queries.nearest_neighbours,
    queries.line_dedup,
    queries.language_model_scores,
    corpus_pipeline.run,
)


def fail_first_attempts(monkeypatch, marker_dir):
    """Fail the first attempt of every `mapInArrow` task after one batch, writing a marker file to `marker_dir`."""
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_with_failure(batches):
            context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if context.attemptNumber() == 0:
                    (marker_dir / str(context.taskAttemptId())).touch()
                    raise RuntimeError("A loss made up for the test")

        return original_map_in_arrow(df, run_with_failure, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_result(
    spark, sample_data, monkeypatch, tmp_path, query
):
    data_dir = str(sample_data / "sf0.001")
    expected = query(spark, data_dir).toArrow()
    fail_first_attempts(monkeypatch, tmp_path)
    assert_results_equal(query(spark, data_dir), expected)
    assert expected.num_rows and any(tmp_path.iterdir())
