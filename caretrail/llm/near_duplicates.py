"""Cluster near-duplicate documents by the similarity of their weighted word shingles.

1. Compute a ProbMinHash sketch of each text. Link exact duplicates and continue with one representative.
2. Put texts whose sketches agree on a whole band in the same LSH bucket. Its smallest node is the pivot.
3. Group candidates by pivot and verify them exactly in bounded-size tiles, each of which includes the pivot.
   This resolves every bucket that fits in one tile, and any number of near duplicates of the pivot.
4. In hot groups, which span several tiles, only texts from different clusters still need comparing. The text
   with the highest cross-cluster overlap is the group's hub. Prune texts whose overlap is too low to match
   even the hub, and repeat step 3 with the hub as pivot. This resolves any number of pages from one template.
5. Compare the remaining candidates for each pair of tiles.

Only edges that merge two clusters are emitted, and no candidate is skipped because its bucket is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from caretrail.llm.probminhash import Shingles, probability_jaccard, compute_sketches
from caretrail.llm.spans import from_byte_buffer
from caretrail.llm.tables import (
    text_digest,
    filter_kept_documents,
    stored,
    select_texts,
    join_texts,
    workspace,
)
from caretrail.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
)
from caretrail.operators.linkage import connected_components
from caretrail.operators.skew import hint_build_side, skew_aware_join

# Each text counts as at least this many bytes, which bounds a tile's row count as well as its size.
_MIN_TEXT_BYTES = 2048
# Skip verification when the estimated similarity is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.5
_SIMILARITY_EPSILON = 1e-12
_WEIGHT_EPSILON = 1e-9

WeightFractions = Column | np.ndarray


@dataclass(frozen=True)
class MatchConfig:
    """Two texts match if the probability Jaccard similarity of their shingles is at least `threshold`.

    With the default bands, the false negative rate is 5 in a million for a pair exactly at the threshold,
    and 6 in a billion at 0.85. `tile_bytes` only bounds the memory used by each comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6
    tile_bytes: int = 4 * BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.band_registers <= 8:
            raise ValueError(
                "The threshold must be in (0, 1], and a band must have 1 to 8 registers"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        return self.threshold - _ESTIMATE_MARGIN * math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )

    def is_possible(
        self, overlap: WeightFractions, other_overlap: WeightFractions
    ) -> WeightFractions:
        """Return whether two texts can match if at most these fractions of their weights are on shared shingles."""
        product = overlap * other_overlap
        return (
            product
            >= self.threshold * (overlap + other_overlap - product) - _WEIGHT_EPSILON
        )


def near_duplicates(docs: DataFrame, config: MatchConfig = MatchConfig()) -> DataFrame:
    """Assign each row to a near-duplicate cluster: a connected component of the match graph.

    The output columns are `doc_id`, `class_id` (the cluster's smallest id), `class_size`, `kept` (true for
    one row per cluster, which has that id) and `text_hash`.

    A text shorter than a shingle matches only texts with the same words, and all null, empty and blank texts
    form one cluster. `class_id` is null only if every id in the cluster is null. Duplicate rows each count
    towards `class_size`. Extra columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as store_result:
        sketches = stored(
            _compute_sketches(docs, config).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        exact_edges = stored(_link_exact_duplicates(sketches))
        deduplicated = sketches.join(
            hint_build_side(exact_edges.select(col("high").alias("node"))),
            "node",
            "left_anti",
        )
        members = stored(_assign_pivots(deduplicated, config))
        candidates = sketches.join(
            hint_build_side(members.select("node").distinct()), "node", "left_semi"
        )
        texts = stored(
            join_texts(stored(candidates), docs)
            .dropDuplicates(["node"])
            .select("node", "sketch", "text")
        )

        hot_pivots = _find_hot_pivots(members, config)
        assignments = _assign_pivot_tiles(
            members.withColumn("component", col("node")), hot_pivots
        )
        clusters = _build_clusters(
            exact_edges.unionByName(_verify(assignments, texts, config))
        )
        if not hot_pivots.isEmpty():
            hot_members = skew_aware_join(
                members, hot_pivots.select("pivot"), "pivot", "left_semi"
            )
            clusters = _resolve_hot_groups(hot_members, clusters, texts, config)
        return store_result(
            _summarize_clusters(
                sketches.select("node", "doc_id", "text_hash"), clusters
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per near-duplicate cluster, with all columns unchanged."""
    return filter_kept_documents(docs, near_duplicates(docs, config))


def _compute_sketches(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each row's `sketch`, with one byte per register."""
    texts = select_texts(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        text_digest("text").alias("digest"),
        greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("bytes"),
        "text",
    )

    def sketch_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, row_bytes=_MIN_TEXT_BYTES):
            registers = compute_sketches(
                Shingles.of(block["text"], config.shingle_words), config.registers
            )
            offsets = np.arange(len(block) + 1) * config.registers
            yield *block.columns[:-1], from_byte_buffer(
                registers.astype(np.uint8).ravel(), offsets
            )

    return map_batches(
        texts,
        sketch_partition,
        "doc_id long, text_hash long, digest binary, bytes int, sketch binary",
    )


def _add_group_min_node(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return the rows with a duplicate `key`, adding each group's smallest `node` as `output_column`."""
    groups = df.groupBy(key).agg(
        F.min("node").alias(output_column), count("*").alias("count")
    )
    return skew_aware_join(
        df, stored(groups.where(col("count") > 1).drop("count")), key
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    duplicates = _add_group_min_node(sketches.select("digest", "node"), "digest", "low")
    return duplicates.where(col("node") != col("low")).select(
        col("node").alias("high"), "low"
    )


def _assign_pivots(sketches: DataFrame, config: MatchConfig) -> DataFrame:
    """Pair each `node` with the `pivot` of every LSH bucket it shares. A pivot is also paired with itself."""
    band_width = config.band_registers
    bucket_keys = (
        xxhash64(lit(band), substring("sketch", band * band_width + 1, band_width))
        for band in range(config.bands)
    )
    banded = stored(
        sketches.select("node", "bytes", array(*bucket_keys).alias("buckets"))
    )
    members = banded.select("node", "bytes", explode("buckets").alias("bucket"))
    return (
        _add_group_min_node(members, "bucket", "pivot")
        .select("pivot", "node", "bytes")
        .distinct()
    )


def _count_tiles(config: MatchConfig, condition: Column | None = None) -> Column:
    """Return the number of tiles needed for a group's rows, optionally filtered by `condition`."""
    row_bytes = (
        col("bytes")
        if condition is None
        else when(condition, col("bytes")).otherwise(0)
    )
    return ceil(F.sum(row_bytes) / config.tile_bytes).cast("int")


def _find_hot_pivots(members: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each `pivot` whose group needs more than one tile, with its number of `tiles`."""
    return stored(
        members.groupBy("pivot")
        .agg(_count_tiles(config).alias("tiles"))
        .where(col("tiles") > 1)
    )


def _hash_to_tile(tile_count_column: str) -> Column:
    return pmod(F.hash("node"), col(tile_count_column))


def _assign_pivot_tiles(members: DataFrame, hot_pivots: DataFrame) -> DataFrame:
    """Hash-partition each pivot's members into tiles, and replicate the pivot to every tile."""
    with_tile_counts = skew_aware_join(members, hot_pivots, "pivot", "left").fillna(
        {"tiles": 1}
    )
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiles = when(col("node") == col("pivot"), all_tiles).otherwise(
        array(_hash_to_tile("tiles"))
    )
    assignments = with_tile_counts.withColumn("tile", explode(tiles))
    return assignments.select(
        xxhash64("pivot", "tile").alias("meeting"), "node", "component"
    )


def _resolve_hot_groups(
    hot_members: DataFrame, clusters: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Merge the clusters connected by matches across different tiles of a hot group."""

    def verify_and_merge(clusters: DataFrame, assignments: DataFrame) -> DataFrame:
        edges = stored(_verify(assignments, texts, config))
        if edges.isEmpty():
            return clusters
        return _build_clusters(
            clusters.toDF("high", "low")
            .where(col("high") != col("low"))
            .unionByName(edges)
        )

    candidates = stored(
        _filter_candidate_members(
            stored(_with_cluster(hot_members, clusters)), texts, config
        )
    )
    if candidates.isEmpty():
        return clusters
    hub_members = stored(
        candidates.select(
            col("hub").alias("pivot"), "node", "bytes", "component"
        ).distinct()
    )
    clusters = verify_and_merge(
        clusters,
        _assign_pivot_tiles(hub_members, _find_hot_pivots(hub_members, config)),
    )
    return verify_and_merge(
        clusters,
        _assign_tile_pairs(
            stored(_with_cluster(candidates.drop("component"), clusters)), config
        ),
    )


def _filter_candidate_members(
    members: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the members that could still match another cluster in their group, each with the group's `hub`.

    This prunes documents that only quote a common passage, or add too much to a common template.
    """
    mixed_pivots = (
        members.groupBy("pivot")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved = skew_aware_join(members, stored(mixed_pivots), "pivot", "left_semi")
    overlaps = _compute_cross_cluster_overlap(
        unresolved.select("node", "component").distinct().join(texts, "node"), config
    )
    candidates = stored(
        unresolved.join(
            overlaps.where(config.is_possible(col("share"), lit(1))), "node"
        )
    )
    hub = max_by("node", struct("share", "node")).alias("hub")
    hubs = stored(
        candidates.groupBy("pivot").agg(hub, F.max("share").alias("hub_share"))
    )
    return skew_aware_join(candidates, hubs, "pivot").where(
        config.is_possible(col("share"), col("hub_share"))
    )


def _assign_tile_pairs(members: DataFrame, config: MatchConfig) -> DataFrame:
    """Assign each hot group's members to tile pairs, skipping pairs within its largest cluster (the `core`)."""
    cluster_bytes = members.groupBy("pivot", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    largest_clusters = cluster_bytes.groupBy("pivot").agg(
        max_by("component", "bytes").alias("core")
    )
    is_core = col("component") == col("core")
    tile_counts = (
        cluster_bytes.join(largest_clusters, "pivot")
        .groupBy("pivot", "core")
        .agg(
            _count_tiles(config, ~is_core).alias("outer_tiles"),
            _count_tiles(config, is_core).alias("core_tiles"),
        )
    )
    with_tile_counts = skew_aware_join(
        members, stored(tile_counts.where(col("outer_tiles") > 0)), "pivot"
    )
    tile = when(is_core, col("outer_tiles") + _hash_to_tile("core_tiles")).otherwise(
        _hash_to_tile("outer_tiles")
    )
    num_paired_tiles = col("outer_tiles") + when(is_core, 0).otherwise(
        col("core_tiles")
    )
    assignments = with_tile_counts.withColumn(
        "partner", explode(sequence(lit(0), num_paired_tiles - 1))
    )
    pair_key = xxhash64("pivot", least(tile, "partner"), greatest(tile, "partner"))
    return assignments.select(pair_key.alias("meeting"), "node", "component")


def _compute_cross_cluster_overlap(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute `share`, the fraction of each node's weight on shingles that also occur in another cluster.

    Nodes with no overlap are omitted.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            shingles = Shingles.of(block["text"], config.shingle_words)
            row_indices = shingles.owners()
            weight_fractions = shingles.weights / shingles.totals[row_indices]
            yield block["node"].take(row_indices), block["component"].take(
                row_indices
            ), shingles.hashes.view(np.int64), weight_fractions

    schema = "node long, component long, shingle long, share double"
    shingles = stored(
        map_batches(texts.select("node", "component", "text"), explode_shingles, schema)
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared_shingles = skew_aware_join(
        shingles, stored(shingle_flags.where("shared")), "shingle", "left_semi"
    )
    return shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))


def _verify(assignments: DataFrame, texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Verify candidates grouped by the `meeting` key, and return edges (`high`, `low`) between matching clusters."""

    def find_edges(group: pa.Table) -> pa.Table:
        old_labels = group["component"].to_numpy()
        sketches = np.frombuffer(
            b"".join(group["sketch"].to_pylist()), np.uint8
        ).reshape(len(old_labels), -1)
        shingles = Shingles.of(group["text"].combine_chunks(), config.shingle_words)
        new_labels = _merge_clusters(old_labels, sketches, shingles, config)
        return pa.table(
            {
                "high": old_labels[old_labels != new_labels],
                "low": new_labels[old_labels != new_labels],
            }
        )

    return (
        assignments.join(texts, "node")
        .groupBy("meeting")
        .applyInArrow(find_edges, "high long, low long")
    )


def _merge_clusters(
    labels: np.ndarray, sketches: np.ndarray, shingles: Shingles, config: MatchConfig
) -> np.ndarray:
    """Compare each text with earlier candidates from other clusters, and return the merged cluster labels."""
    labels = labels.copy()
    threshold = config.threshold - _SIMILARITY_EPSILON
    bands = sketches.reshape(len(labels), config.bands, -1) @ 256 ** np.arange(
        config.band_registers
    )
    overlaps = shingles.common_shares()
    for index in range(1, len(labels)):
        candidates = np.flatnonzero(
            (labels[:index] != labels[index])
            & config.is_possible(overlaps[:index], overlaps[index])
        )
        if not len(candidates):
            continue
        candidates = candidates[(bands[candidates] == bands[index]).any(axis=1)]
        candidates = candidates[
            (sketches[candidates] == sketches[index]).mean(axis=1)
            >= config.least_estimate
        ]
        for candidate in candidates[
            shingles.similarity_bounds(index, candidates) >= threshold
        ]:
            low, high = sorted(labels[[index, candidate]])
            if (
                low != high
                and probability_jaccard(shingles.text(index), shingles.text(candidate))
                >= threshold
            ):
                labels[labels == high] = low
    return labels


def _build_clusters(edges: DataFrame) -> DataFrame:
    return stored(connected_components(stored(edges.distinct())))


def _with_cluster(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    return nodes.join(hint_build_side(clusters), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _summarize_clusters(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "node")).alias(
        "first"
    )
    clustered = nodes.join(hint_build_side(clusters), "node")
    summary = stored(
        clustered.groupBy("component").agg(representative, count("*").alias("size"))
    )
    is_singleton = col("size").isNull()
    return nodes.join(
        skew_aware_join(clusters, summary, "component"), "node", "left"
    ).select(
        "doc_id",
        when(is_singleton, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (is_singleton | (col("node") == col("first.node"))).alias("kept"),
        "text_hash",
    )
