"""Store the mixer's counts in a table that scales with the corpus, and look them up when scoring texts.

The table has one row per order and `context`, with its `followers`: each next `byte` and its
`count`. The most frequent contexts are broadcast, and the others are joined once per block of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log2,
    shiftright,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.llm.context_mixing import (
    ContextCounts,
    ContextMixer,
    ByteNgrams,
    Predictions,
    count_keys,
)
from caretrail.llm.spans import to_list_array
from caretrail.llm.tables import stored
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)
from caretrail.operators.skew import hint_build_side

NgramExtractor = Callable[[pa.Array], ByteNgrams]

_BLOCK_BYTES = 3 * BLOCK_BYTES
_NGRAMS_PER_BATCH = 2**20


def count_contexts(texts: DataFrame, extract_ngrams: NgramExtractor) -> DataFrame:
    """Build the count table for every context in the `text` column."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ngrams = extract_ngrams(block["text"])
            pending.append((ngrams.distinct, ngrams.occurrences()))
            if sum(len(distinct) for distinct, _ in pending) >= _NGRAMS_PER_BATCH:
                yield count_keys(*map(np.concatenate, zip(*pending)))
                pending = []
        if pending:
            yield count_keys(*map(np.concatenate, zip(*pending)))

    return _group_by_context(
        map_batches(texts, count_partition, "key long, count long")
    )


def merge_context_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the context tables of two corpora by summing their counts."""
    return _group_by_context(_explode_to_keys(left.unionByName(right)))


def map_with_bit_costs(
    texts: DataFrame,
    extract_ngrams: NgramExtractor,
    contexts: DataFrame,
    table_keys: int,
    map_block: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `map_block(block, bits)` to every block of `texts`, where `bits` is each text's cost under `contexts`.

    `texts` has the columns `carried` and `text`. At most `table_keys` counts are broadcast; this limit
    does not affect the results.
    """
    frequent, rare = _split_by_frequency(contexts, table_keys)
    counts = _explode_to_keys(frequent).toArrow()
    mixer = ContextMixer(counts["key"].to_numpy(), counts["count"].to_numpy())
    broadcast_mixer = texts.sparkSession.sparkContext.broadcast(mixer)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield map_block(
                block, broadcast_mixer.value.bits(extract_ngrams(block["text"]))
            )

    def map_cogroup(rows: pa.Table, joined: pa.Table) -> pa.Table:
        [block] = rows.combine_chunks().to_batches()
        rare_predictions = Predictions(
            *(
                column.to_numpy()
                for column in joined.drop_columns("block").sort_by("key").columns
            )
        )
        return pa.table(
            list(
                map_block(
                    block,
                    broadcast_mixer.value.bits(
                        extract_ngrams(block["text"]), rare_predictions
                    ),
                )
            ),
            schema=arrow_schema,
        )

    if rare is None:
        return map_batches(texts, map_partition, schema)
    blocks = _assign_blocks(texts, extract_ngrams, broadcast_mixer)
    grouped = (
        blocks.drop("missing")
        .groupBy("block")
        .cogroup(_predict_missing_keys(blocks, rare).groupBy("block"))
    )
    return grouped.applyInArrow(map_cogroup, schema)


def _group_by_context(counts: DataFrame) -> DataFrame:
    key_totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
    followers = collect_list(
        struct((col("key") % 256).cast("int").alias("byte"), "count")
    )
    return stored(
        key_totals.groupBy(shiftright("key", 8).alias("context")).agg(
            followers.alias("followers")
        )
    )


def _explode_to_keys(contexts: DataFrame) -> DataFrame:
    followers = contexts.select("context", inline("followers"))
    return followers.select((col("context") * 256 + col("byte")).alias("key"), "count")


def _split_by_frequency(
    contexts: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the contexts into frequent and rare at a power-of-two count threshold.

    The frequent contexts have at most `max_keys` keys in total. The rare side is None if all contexts fit.
    """
    log2_count = floor(
        log2(aggregate("followers.count", lit(0).cast("long"), lambda acc, x: acc + x))
    )
    total_keys = 0
    histogram = contexts.groupBy(log2_count.alias("level")).agg(
        F.sum(size("followers"))
    )
    for exponent, num_keys in sorted(histogram.collect(), reverse=True):
        total_keys += num_keys
        if total_keys > max_keys:
            return contexts.where(log2_count > exponent), contexts.where(
                log2_count <= exponent
            )
    return contexts, None


def _assign_blocks(
    texts: DataFrame, extract_ngrams: NgramExtractor, mixer: Broadcast[ContextMixer]
) -> DataFrame:
    """Add a `block` id to each text. The first row of a block lists the keys that are `missing` from `mixer`."""

    def assign_block_ids(batches: Batches) -> Iterator[Columns]:
        for block_id, block in enumerate(
            iter_text_blocks(batches, _BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            keys = mixer.value.missing(extract_ngrams(block["text"]))
            missing = to_list_array(keys, np.append(0, np.full(len(block), len(keys))))
            yield *block.columns, np.full(len(block), block_id), missing

    return stored(
        map_batches(
            texts,
            assign_block_ids,
            f"{texts.schema.toDDL()}, block long, missing array<long>",
        )
    )


def _predict_missing_keys(blocks: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return predictions for the missing keys of each `block`, omitting keys whose context is not in `contexts`."""

    def predict(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            # Rows may share a context, so use the row index as a surrogate context key.
            key_prefixes, followers = np.arange(len(batch)) << 8, batch["followers"]
            last_bytes, counts = (
                field.to_numpy() for field in followers.flatten().flatten()
            )
            context_counts = ContextCounts(
                key_prefixes.repeat(followers.value_lengths()) | last_bytes, counts
            )
            predictions = context_counts.predict(
                key_prefixes | batch["key"].to_numpy() & 255
            )
            yield batch["block"], batch[
                "key"
            ], predictions.log_odds, predictions.is_familiar

    missing_keys = blocks.select("block", explode("missing").alias("key")).withColumn(
        "context", shiftright("key", 8)
    )
    joined = missing_keys.join(
        hint_build_side(contexts, may_broadcast=False), "context"
    ).drop("context")
    return map_batches(
        joined, predict, "block long, key long, log_odds long, is_familiar boolean"
    )
