"""Run this package's NumPy and Arrow code inside Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.sources.files import Location
from caretrail.sources.scratch import app_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

BLOCK_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "caretrail-tasks.zip"


@lru_cache(maxsize=1)
def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(8 * BLOCK_BYTES))
    )
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was shipped with --py-files and is already on the executors.
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    location = Location(spark, app_scratch_path(spark)) / _ARCHIVE_NAME
    location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(location.path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, building record batches from the columns it yields in `schema` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges of roughly equal total size. A range may exceed `limit` by less than one item."""
    if not len(sizes):
        return iter(())
    ends = np.cumsum(sizes + 1, dtype=np.int64)
    num_ranges = -(-(ends[-1] - sizes[-1]) // limit)
    range_ids = (ends - sizes - 1) * num_ranges // ends[-1]
    return pairwise([0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(sizes)])


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `block_bytes`, counting `text` bytes plus `row_bytes` per row. Texts are never split."""
    for batch in batches:
        for start, end in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy() + row_bytes, block_bytes
        ):
            yield batch.slice(start, end - start)
