"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, truncate lineage, and give downstream steps size
statistics and column pruning. Only directories that this module created in this run are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.files import Location

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _create_temp_dir(spark: SparkSession) -> Location:
    """Create a unique temporary directory that is deleted when the application exits."""
    temp_dir = Location(spark, _get_shared_dir(spark)) / f"caretrail-{uuid.uuid4().hex}"
    file_system, path = temp_dir.resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def app_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return (_create_temp_dir(spark) / uuid.uuid4().hex).path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, cleaned up with the enclosing `scratch_scope` or else at application exit."""
    return ((_current_scope.get() or _create_temp_dir(spark)) / uuid.uuid4().hex).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in long-running jobs."""
    temp_dir = _create_temp_dir(spark)
    token = _current_scope.set(temp_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        temp_dir.remove()
        file_system, path = temp_dir.resolve()
        file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write `rows` to Parquet and read it back. `compact` uses zstd compression, recommended for full records."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path, compression="zstd" if compact else None)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration's state and deletes the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark)
        rows.write.parquet(path)
        if self._latest:
            self._latest.remove()
        self._latest = Location(spark, path)
        return spark.read.schema(rows.schema).parquet(path)
