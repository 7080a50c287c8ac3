"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.operators.keys import filter_by_buckets
from caretrail.operators.skew import hint_build_side, get_shuffle_partitions
from caretrail.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols`, to avoid conflicts with other columns."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_or_empty(docs).alias("text"),
        *extra_cols,
    )


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest truncated to 128 bits, for use in equality comparisons."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def long_array(values: Iterable[int]) -> Column:
    """Build an array from a single literal, since `F.lit` would send each element to the JVM separately."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that the JVM can read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in this context as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to scratch storage, clean up the write's shuffle files, and return a scan of the result."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    with freeing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` like `stored`, but bucketed so that a join on `key` doesn't shuffle them."""
    spark = rows.sparkSession
    table_name = f"caretrail_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(rows),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=scratch_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # The scan is already resolved, and dropping an external table doesn't delete its files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this context's `stored` tables on exit. Yields a function to materialize one result that outlives it."""
    materialize_result = partial(stored, path=scratch_path(spark))
    with scratch_scope(spark):
        yield materialize_result


def with_rank(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a consecutive, zero-based `rank` ordered by `sort_cols`. `rows` is read twice, so it should be cheap to scan.

    Range partitions are numbered in parallel and then offset by the row count of the preceding partitions,
    so a skewed leading sort key can spread across multiple tasks.
    """
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = stored(sorted_df.withColumn("rank", monotonically_increasing_id()))
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    return numbered.withColumn(
        "rank", get(long_array(offsets), partition_id) + col("rank") % 2**_ROW_BITS
    )


def join_texts(rows: DataFrame, docs: DataFrame, all_docs: bool = False) -> DataFrame:
    """Join `rows` to document `text` on `doc_id` and `text_hash`. With `all_docs`, include unmatched documents."""
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    if not all_docs:
        texts = filter_by_buckets(texts, rows, "doc_id", "left_semi")
    build_side = _hint_shuffle_hash(rows)
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("text_hash") == col("hash")
    )
    return texts.join(build_side, join_condition, "left" if all_docs else "inner").drop(
        "id", "hash"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` on (`doc_id`, `text_hash`), preserving all columns."""
    return _join_on_document_key(docs, excluded_keys, "left_anti")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags` (`doc_id`, `text_hash`, `kept`), deduplicating rows with the same id and text."""
    flags_by_key = keep_flags.groupBy("doc_id", "text_hash").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    dropped_or_duplicate = stored(
        flags_by_key.where(~col("kept") | (col("copies") > 1))
    )
    unique_docs = exclude_documents(docs, dropped_or_duplicate)
    duplicate_keys = dropped_or_duplicate.where("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _join_on_document_key(docs, duplicate_keys, "left_semi")
    deduplicated = duplicates.groupBy(
        "doc_id", xxhash64(text_or_empty(duplicates))
    ).agg(first(struct("*")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _hint_shuffle_hash(doc_keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. The keys grow with the corpus, so are never broadcast."""
    return hint_build_side(
        doc_keys.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}),
        may_broadcast=False,
    )


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id` and the text hash, which distinguishes rows with duplicate or null ids."""
    build_side = _hint_shuffle_hash(doc_keys.select("doc_id", "text_hash"))
    same_id = docs["doc_id"].cast("long").eqNullSafe(build_side["id"])
    return docs.join(
        build_side, same_id & (xxhash64(text_or_empty(docs)) == build_side["hash"]), how
    )
