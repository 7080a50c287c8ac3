"""Approximate nearest neighbour search by cosine similarity, over partitions learned from the data.

A two-level router is fitted on bounded samples. It assigns every vector to one partition and routes
each query to several, where candidates are ranked by exact cosine similarity. The probe count is
calibrated by a brute-force search of the whole index for a few held-out vectors. Large partitions
and large query sets are split into blocks, so a task holds a bounded number of vectors regardless
of skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from caretrail.llm.router import Router, RouterTree
from caretrail.llm.saved import load_model, save_model
from caretrail.llm.spans import to_list_array
from caretrail.llm.tables import long_array, stored, workspace
from caretrail.llm.tasks import Batches, Columns, map_batches

# One in this many vectors is held out from training. Up to `_CALIBRATION_QUERIES` of those are used to measure recall.
_HOLDOUT_INTERVAL = 5
_CALIBRATION_QUERIES = 500
_CALIBRATION_NEIGHBOURS = 10
_QUERIES_PER_BATCH = 256
_VECTORS_PER_BATCH = 2048
_ROW_GROUP_ROWS = 1024
_MATCHES_SCHEMA = "query_row long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized `vectors`, each assigned a `partition` by `router`.

    `sizes` is the vector count per partition, and `probes` the number of partitions searched per query.
    `recall` is the recall@10 measured on held-out vectors at that probe count.
    """

    vectors: DataFrame
    router: RouterTree
    sizes: np.ndarray
    probes: int
    recall: float

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        recall: float = 0.97,
        sample_rows: int = 4000,
        partition_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Index every valid `embedding` by `vec_id`, using the smallest probe count that achieves `recall`.

        Each router is fitted on at most `sample_rows` vectors and has at most one partition per 32 of them.
        Root partitions are split into leaf partitions of about `partition_rows` distinct vectors, so by
        default the partition count scales with the table size up to 15,625.

        Rows are dropped if their id is null or their vector is null, empty or zero, or has a null or
        non-finite component. Vectors whose dimension differs from the most common one are also dropped.
        Duplicate rows are separate candidates, and extra columns are ignored.
        """
        if not 0 < recall <= 1 or sample_rows < 1 or partition_rows < 1:
            raise ValueError(
                "recall must be in (0, 1], and sample_rows and partition_rows must be positive"
            )
        valid_df = _filter_valid_vectors(rows)
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            1,
        )
        valid_df = valid_df.where(size("embedding") == dimensions)
        is_held_out = F.hash("embedding", lit(seed)) % _HOLDOUT_INTERVAL == 0

        fraction = sample_rows / count * _HOLDOUT_INTERVAL / (_HOLDOUT_INTERVAL - 1)
        with workspace(rows.sparkSession) as materialize:
            router = _fit_router_tree(
                valid_df.where(~is_held_out),
                dimensions,
                fraction,
                sample_rows,
                partition_rows,
                seed,
            )
            vectors = materialize(
                _with_partition(valid_df, router).withColumn(
                    "row", monotonically_increasing_id()
                )
            )

        sizes = _count_rows_per_partition(vectors, router.partitions)
        calibration_df = _sample_distinct_vectors(
            vectors.where(is_held_out),
            _CALIBRATION_QUERIES * _HOLDOUT_INTERVAL / count,
            seed,
        )
        probe_ranks = _get_neighbour_probe_ranks(
            vectors,
            router,
            _collect_sample(calibration_df, _CALIBRATION_QUERIES, dimensions),
        )
        if not len(probe_ranks):
            return cls(vectors, router, sizes, router.partitions, 1.0)
        probes = int(np.quantile(probe_ranks, recall, method="higher")) + 1
        return cls(vectors, router, sizes, probes, float(np.mean(probe_ranks < probes)))

    def save(self, path: str) -> None:
        """Write the index to a new directory, sorted by partition so that searches read only probed partitions."""
        sorted_df = self.vectors.repartitionByRange(
            "partition", "row"
        ).sortWithinPartitions("partition")
        arrays = {
            "sizes": self.sizes,
            "probes": self.probes,
            "recall": self.recall,
            **self.router.as_arrays(),
        }
        save_model(
            path, sorted_df, arrays, {"parquet.block.row.count.limit": _ROW_GROUP_ROWS}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load a saved index."""
        vectors, arrays = load_model(spark, path)
        router = RouterTree.from_arrays(arrays)
        return cls(
            vectors,
            router,
            arrays["sizes"],
            int(arrays["probes"]),
            float(arrays["recall"]),
        )

    def search(self, queries: DataFrame, k: int, block_rows: int = 8192) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each valid query, excluding vectors with the same id.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision cosine
        similarity. Ties are broken by the smaller id. Every query probes enough partitions to find `k`
        candidates if that many exist, and unprobed partitions are never shuffled. Duplicate queries
        each get their own results. The result is empty if there are no queries or no vectors.
        """
        dimensions = self.router.dimensions
        num_partitions = self.router.partitions
        probes = max(
            self.probes, int(np.searchsorted(np.cumsum(np.sort(self.sizes)), k + 1)) + 1
        )
        valid_df = _filter_valid_vectors(queries).where(size("embedding") == dimensions)
        routed_df = _with_probe_partitions(valid_df, self.router, probes)
        routed_df = stored(
            routed_df.withColumn("query_row", monotonically_increasing_id())
        )
        query_probes = routed_df.select(
            "query_row", "vec_id", "embedding", explode("partitions").alias("partition")
        )

        query_counts = _count_rows_per_partition(query_probes, num_partitions)
        candidates = self.vectors.where(_in_partitions(np.flatnonzero(query_counts)))
        vector_blocks = _count_blocks(self.sizes, block_rows)
        query_blocks = _count_blocks(query_counts, block_rows)
        query_side = _replicate_for_block_join(
            query_probes,
            "query_row",
            "query_block",
            query_blocks,
            "vector_block",
            vector_blocks,
        )
        vector_side = _replicate_for_block_join(
            candidates,
            "row",
            "vector_block",
            vector_blocks,
            "query_block",
            query_blocks,
        )
        tile_keys = ("partition", "vector_block", "query_block")
        tiles = query_side.groupBy(*tile_keys).cogroup(vector_side.groupBy(*tile_keys))
        matches = tiles.applyInArrow(
            lambda left, right: _rerank(left, right, k, dimensions), _MATCHES_SCHEMA
        )

        rank = row_number().over(
            Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _count_rows_per_partition(rows: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    return get(long_array(values), col("partition"))


def _in_partitions(partitions: np.ndarray) -> Column:
    """Build a predicate that is pushed down to Parquet. Parsing one list is much faster than a JVM call per value."""
    return (
        expr(f"`partition` IN ({', '.join(map(str, partitions))})")
        if len(partitions)
        else lit(False)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    vectors = rows.select(col("vec_id").cast("long"), "embedding")
    return vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(embeddings), float).reshape(-1, dimensions)
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_vector_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size slices of each batch, along with their unit vectors."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            block = batch.slice(start, _VECTORS_PER_BATCH)
            yield block, _normalize_vectors(
                block["embedding"], len(block["embedding"][0])
            )


def _sample_distinct_vectors(
    vectors: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Sample a `fraction` of the distinct vectors, with the sampling hash in `draw`.

    Duplicates are removed because they would fill each other's neighbour lists.
    """
    hashed_df = vectors.select(
        xxhash64("embedding", lit(seed)).alias("draw"), "embedding"
    )
    return hashed_df.where(_is_sampled(fraction)).distinct()


def _is_sampled(fraction: float | Column) -> Column:
    return col("draw") / 2.0**64 + 0.5 <= fraction


def _collect_sample(sample_df: DataFrame, limit: int, dimensions: int) -> np.ndarray:
    return _normalize_vectors(
        sample_df.orderBy("draw").limit(limit).toArrow()["embedding"], dimensions
    )


def _fit_router_tree(
    training_df: DataFrame,
    dimensions: int,
    fraction: float,
    sample_rows: int,
    partition_rows: int,
    seed: int,
) -> RouterTree:
    """Fit the root on a `fraction` of the vectors, then all branches in parallel on similarly sized samples."""
    root = Router.learn(
        _collect_sample(
            _sample_distinct_vectors(training_df, fraction, seed),
            sample_rows,
            dimensions,
        ),
        sample_rows,
        seed,
    )
    branch_fraction = min(1.0, fraction * root.partitions)
    sample_df = stored(
        _with_partition(
            _sample_distinct_vectors(training_df, branch_fraction, seed), root
        )
    )
    sizes = _count_rows_per_partition(sample_df, root.partitions)
    leaf_counts = np.ceil(
        sizes / (partition_rows * branch_fraction * (1 - 1 / _HOLDOUT_INTERVAL))
    ).astype(int)

    def fit_branch(sample: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(
            sample.sort_by("draw")["embedding"][:sample_rows], dimensions
        )
        branch = Router.learn(
            vectors, leaf_counts[sample["partition"][0].as_py()], seed
        )
        return pa.table(
            {
                "part": sample["partition"][:1],
                "weights": [branch.weights.ravel()],
                "bias": [branch.bias],
            }
        )

    # Downsample large partitions to about `sample_rows` before the shuffle.
    is_needed = (_lookup_by_partition(leaf_counts) > 1) & _is_sampled(
        branch_fraction * sample_rows / _lookup_by_partition(sizes)
    )
    samples = sample_df.where(is_needed).groupBy("partition")
    branch_params = samples.applyInArrow(
        fit_branch, "part int, weights array<double>, bias array<double>"
    ).toArrow()
    branches = [Router.single(dimensions)] * root.partitions
    for partition, weights, bias in zip(*branch_params.columns):
        branches[partition.as_py()] = Router(
            weights.values.to_numpy().reshape(dimensions, -1), bias.values.to_numpy()
        )
    return RouterTree(root, tuple(branches))


def _with_partition(vectors: DataFrame, router: Router | RouterTree) -> DataFrame:
    """Add a `partition` column with each vector's assigned partition."""

    def assign_partitions(batches: Batches) -> Iterator[Columns]:
        return (
            (*block.columns, router.file(unit_vectors))
            for block, unit_vectors in _iter_vector_blocks(batches)
        )

    return map_batches(
        vectors,
        assign_partitions,
        f"{vectors.schema.toNullable().toDDL()}, partition int",
    )


def _with_probe_partitions(
    queries: DataFrame, router: RouterTree, probes: int
) -> DataFrame:
    """Add a `partitions` column listing the partitions to probe for each query."""

    def route_queries(batches: Batches) -> Iterator[Columns]:
        for block, unit_vectors in _iter_vector_blocks(batches):
            partitions = router.route(unit_vectors, probes)
            yield *block.columns, to_list_array(
                partitions.ravel(), np.arange(len(block) + 1) * partitions.shape[1]
            )

    return map_batches(
        queries,
        route_queries,
        f"{queries.schema.toNullable().toDDL()}, partitions array<int>",
    )


def _get_neighbour_probe_ranks(
    vectors: DataFrame, router: RouterTree, query_vectors: np.ndarray
) -> np.ndarray:
    """Return the 0-based probe rank of each true nearest neighbour of `query_vectors`, which must be in the index."""
    if not len(query_vectors):
        return np.zeros(0, int)
    top_k = _CALIBRATION_NEIGHBOURS + 1

    def find_local_top_k(batches: Batches) -> Iterator[Columns]:
        scores, partitions = np.zeros((len(query_vectors), 0)), np.zeros(
            (len(query_vectors), 0), np.int32
        )
        for block, unit_vectors in _iter_vector_blocks(batches):
            scores = np.hstack([scores, query_vectors @ unit_vectors.T])
            partitions = np.hstack(
                [
                    partitions,
                    np.tile(block["partition"].to_numpy(), (len(query_vectors), 1)),
                ]
            )
            top_indices = np.argpartition(scores, -min(top_k, scores.shape[1]), axis=1)[
                :, -top_k:
            ]
            scores, partitions = (
                np.take_along_axis(values, top_indices, axis=1)
                for values in (scores, partitions)
            )
        yield np.arange(len(query_vectors)).repeat(
            scores.shape[1]
        ), scores.ravel(), partitions.ravel()

    schema = "trial int, score double, partition int"
    matches = map_batches(
        vectors.select("embedding", "partition"), find_local_top_k, schema
    )
    rank = row_number().over(
        Window.partitionBy("trial").orderBy(desc("score"), "partition")
    )
    # Skip rank 1, which is the query vector itself.
    neighbours = (
        matches.withColumn("rank", rank).where(col("rank").between(2, top_k)).toArrow()
    )
    probe_ranks = np.argsort(router.route(query_vectors, router.partitions), axis=1)
    return probe_ranks[
        neighbours["trial"].to_numpy(), neighbours["partition"].to_numpy()
    ]


def _count_blocks(rows_by_partition: np.ndarray, block_rows: int) -> Column:
    return _lookup_by_partition(np.maximum(-(-rows_by_partition // block_rows), 1))


def _replicate_for_block_join(
    rows: DataFrame,
    number: str,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into a block by the row id column `number`, and replicate it for every block of the other side."""
    blocked_df = rows.withColumn(block_col, pmod(xxhash64(number), num_blocks))
    return blocked_df.withColumn(
        other_block_col, explode(sequence(lit(0).cast("long"), num_other_blocks - 1))
    )


def _rerank(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top `k` candidates within one tile, as a table matching `_MATCHES_SCHEMA`."""
    ids = candidates["vec_id"].to_numpy()
    vectors = _normalize_vectors(candidates["embedding"], dimensions)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _normalize_vectors(queries["embedding"], dimensions)
    query_indices, match_ids, scores = [], [], []
    for start in range(0, len(query_vectors) if len(ids) else 0, _QUERIES_PER_BATCH):
        for query_index, cosines in enumerate(
            query_vectors[start : start + _QUERIES_PER_BATCH] @ vectors.T, start
        ):
            shortlist = np.flatnonzero(ids != query_ids[query_index])
            if len(shortlist) > k:
                shortlist = shortlist[
                    cosines[shortlist]
                    >= np.partition(cosines[shortlist], -k)[-k] - 1e-9
                ]
            # A matrix product may round identical vectors differently, so rescore the shortlist row by row.
            exact_scores = (vectors[shortlist] * query_vectors[query_index]).sum(axis=1)
            top_indices = np.lexsort((ids[shortlist], -exact_scores))[:k]
            query_indices += [query_index] * len(top_indices)
            match_ids += ids[shortlist[top_indices]].tolist()
            scores += exact_scores[top_indices].tolist()
    query_keys = queries.select(["query_row", "vec_id"]).take(
        pa.array(query_indices, pa.int64())
    )
    columns = [
        *query_keys.columns,
        pa.array(match_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, names=["query_row", "query_id", "vec_id", "score"])
