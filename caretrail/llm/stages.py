"""Run a sequence of corpus stages as a resumable pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from caretrail import __version__
from caretrail.llm.tables import freeing_shuffles, read_table
from caretrail.operators.skew import union_all
from caretrail.sources.scratch import scratch_scope
from caretrail.store import Store

logger = logging.getLogger(__name__)

# A stage takes the Spark session, the previous stage's output, and the directory of input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    store: Store,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the stages on `documents` in `data_dir`, publish each output under its stage name, and return the last.

    A stage already in the store is skipped if its upstream stages and the library version are the same,
    and no file in `documents` or in the `side_tables` that the stages read has changed. Stages are
    identified by name, so changing a stage's configuration requires a new name or a new store.
    """
    spark = store.spark
    docs, *side_dfs = (
        read_table(spark, data_dir, name) for name in ("documents", *side_tables)
    )
    lineage = f"{__version__} {_fingerprint_input_files(docs, *side_dfs)}"
    for name, stage in stages:
        lineage = f"{lineage} > {name}"
        if store.notes.get(name) != lineage:
            with scratch_scope(spark):
                output_df = stage(spark, docs, data_dir)
                with freeing_shuffles(spark):
                    files = store.write(name, output_df)
            store.publish(
                {name: replace(files, rows=store.read(files).count())},
                **{name: lineage},
            )
        docs = store[name]
        logger.info("%s: %d rows", name, store.count(name))
    return docs


def _fingerprint_input_files(*tables: DataFrame) -> int | None:
    """Hash the path, size and modification time of every file that contains rows, without reading data columns."""

    def hash_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            xxhash64(
                metadata.file_path, metadata.file_size, metadata.file_modification_time
            ).alias("file")
        )

    return (
        union_all(map(hash_file_metadata, tables))
        .distinct()
        .agg(bit_xor("file"))
        .first()[0]
    )
