"""Find exact duplicate texts by comparing recipes: the ordered ids of their content-defined chunks.

Chunks are deduplicated and their fingerprints are checked for hash collisions, so equal recipes
guarantee equal texts for any hash function. This requires one shuffle of the distinct chunks;
documents are never shuffled. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    decode,
    explode,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from caretrail.llm.tables import filter_kept_documents, stored, select_texts, workspace
from caretrail.operators.skew import hint_build_side, skew_aware_join

# A phrase ends with a full stop or line break, or else after 256 bytes.
_PHRASE_PATTERN = r"(?s)[^.\n]{0,255}."


def find_exact_duplicates(
    docs: DataFrame,
    phrases_per_chunk: int = 32,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Assign each row to a group of byte-identical texts, and mark the row with the largest id as `kept`.

    The output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `text_hash` and `recipe`.
    Neither `phrases_per_chunk` (the mean chunk size) nor the `fingerprint` function affects the groups.

    Null and empty texts are equal. A null id sorts before any other. Rows with the same id and text
    each count towards `group_size`, and at most one is `kept`. Extra columns are ignored, and empty
    input produces empty output.
    """
    chunked = add_content_defined_chunks(select_texts(docs), phrases_per_chunk)
    with workspace(docs.sparkSession) as store_result:
        recipes = store_result(
            _build_recipes(chunked, fingerprint).withColumn(
                "row", monotonically_increasing_id()
            )
        )
    groups = recipes.groupBy("recipe").agg(
        F.max(struct("doc_id", "row")).alias("last"), count("*").alias("size")
    )
    is_singleton = col("size").isNull()
    return skew_aware_join(
        recipes, stored(groups.where(col("size") > 1)), "recipe", "left"
    ).select(
        "doc_id",
        when(is_singleton, col("doc_id"))
        .otherwise(col("last.doc_id"))
        .alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_singleton | (col("row") == col("last.row"))).alias("kept"),
        "text_sha256",
        "text_hash",
        "recipe",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def add_content_defined_chunks(texts: DataFrame, phrases_per_chunk: int) -> DataFrame:
    """Split each `text` into a new `chunks` column, with one character per byte.

    A chunk ends after a phrase whose hash is divisible by `phrases_per_chunk`, so an edit changes only
    the chunks around it. An empty text produces one empty chunk.
    """
    phrases, ends = col("phrases"), col("ends")
    num_phrases = size(phrases)

    def mark_boundary(phrase: Column, index: Column) -> Column:
        return when(
            (xxhash64(phrase) % phrases_per_chunk == 0) & (index + 1 < num_phrases),
            index + 1,
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        return array_join(F.slice(phrases, start + 1, end - start), "")

    # Decode as Latin-1 to preserve every byte, including invalid UTF-8.
    latin1_text = decode(col("text").cast("binary"), "ISO-8859-1")
    return (
        texts.withColumn(
            "phrases", regexp_extract_all(latin1_text, lit(_PHRASE_PATTERN), 0)
        )
        .withColumn(
            "ends",
            array_append(array_compact(transform(phrases, mark_boundary)), num_phrases),
        )
        .select(*texts.columns, transform(ends, build_chunk).alias("chunks"))
    )


def _build_recipes(
    chunked: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Build each document's `recipe`. A chunk's id is its fingerprint, plus a numeric suffix on collision."""
    hashed_docs = chunked.select(
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        xxhash64("text").alias("text_hash"),
        "chunks",
    )
    # Use explode_outer so Spark doesn't chunk every text again just to check for an empty array.
    chunks = chunked.select(explode_outer("chunks").alias("chunk"))
    fingerprint_counts = (
        chunks.distinct()
        .groupBy(fingerprint(col("chunk")).alias("fingerprint"))
        .count()
    )
    collisions = stored(
        fingerprint_counts.where(col("count") > 1).select("fingerprint")
    )
    if collisions.isEmpty():
        chunk_ids = transform("chunks", lambda chunk: F.hex(fingerprint(chunk)))
        return hashed_docs.withColumn("recipe", array_join(chunk_ids, " ")).drop(
            "chunks"
        )

    fingerprinted = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    colliding_chunks = fingerprinted.join(
        hint_build_side(collisions), "fingerprint", "left_semi"
    ).distinct()
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    return _build_recipes_with_collisions(
        hashed_docs,
        stored(colliding_chunks.select("chunk", variant.alias("variant"))),
        fingerprint,
    )


def _build_recipes_with_collisions(
    hashed_docs: DataFrame, variants: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    doc_columns = hashed_docs.drop("chunks").columns
    exploded = hashed_docs.select(
        *doc_columns, posexplode_outer("chunks").alias("position", "chunk")
    )
    chunk_id = concat_ws(".", F.hex(fingerprint(col("chunk"))), "variant").alias(
        "identifier"
    )
    # Grouping collapses duplicate rows, so count their first chunks to restore them afterwards.
    grouped = (
        exploded.join(hint_build_side(variants), "chunk", "left")
        .groupBy(*doc_columns)
        .agg(
            sort_array(collect_set(struct("position", chunk_id))).alias("steps"),
            count_if(col("position") == 0).cast("int").alias("copies"),
        )
    )
    recipe = array_join("steps.identifier", " ")
    return grouped.select(
        *doc_columns, explode(array_repeat(recipe, col("copies"))).alias("recipe")
    )
