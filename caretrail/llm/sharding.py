"""Assign rows to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring. A row goes to the first node clockwise from its key's
hash whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). All rows in an arc probe
the same nodes, so assignments are planned from per-arc row counts and applied to each row by rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from caretrail.llm.tables import create_local_df, long_array, stored, with_rank

_ROUTES_SCHEMA = "route_turn long, first_rank long, end_rank long, shard int, first_slot long, home_shard int"
_OUTPUT_COLUMNS = ("shard", "slot", "home_shard")


class HashRing:
    """Virtual nodes in clockwise order, with their hashes (`points`), shards (`owners`) and priorities (`turns`).

    Arcs are assigned in priority order, replica by replica. Adding shards preserves each node's position
    and relative order, so few rows are reassigned.
    """

    def __init__(self, num_shards: int, virtual_nodes: int):
        nodes = sorted(
            (
                xxhash.xxh64_intdigest(f"{shard}/{replica}".encode()) - 2**63,
                shard,
                replica * num_shards + shard,
            )
            for shard in range(num_shards)
            for replica in range(virtual_nodes)
        )
        self.points, self.owners, self.turns = zip(*nodes)

    def turn_of(self, position: Column) -> Column:
        """Return the priority of the first node at or after `position`, using binary search."""
        points = long_array(self.points)
        steps = long_array(
            2**power for power in reversed(range(len(self.points).bit_length()))
        )

        def advance(index: Column, step: Column) -> Column:
            next_index = (index + step).cast("int")
            return when(get(points, next_index - 1) < position, next_index).otherwise(
                index
            )

        return get(
            long_array(self.turns), aggregate(steps, lit(0), advance) % len(self.points)
        )

    def routes(
        self, counts_by_priority: Mapping[int, int], capacities: Sequence[int]
    ) -> Iterator[tuple]:
        """Yield the shard assignment for each rank range, as tuples matching `_ROUTES_SCHEMA`."""
        node_by_priority = {priority: node for node, priority in enumerate(self.turns)}
        loads, rank = [0] * len(capacities), 0
        for priority, remaining in sorted(counts_by_priority.items()):
            node = node_by_priority[priority]
            home_shard = self.owners[node]
            while remaining:
                shard = self.owners[node]
                if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                    yield priority, rank, rank + num_assigned, shard, loads[
                        shard
                    ], home_shard
                    loads[shard] += num_assigned
                    rank = rank + num_assigned
                    remaining = remaining - num_assigned
                node = (node + 1) % len(self.owners)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of `num_rows * (1 + slack)`, rounded up, as evenly as possible across shards."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (consecutive from 0), and the `home_shard` its key hashes to.

    No shard exceeds the mean size by more than the fraction `slack`, rounded up. With zero slack, shard
    sizes differ by at most one; with positive slack, fewer rows are reassigned when rows or shards are
    added. The result is independent of the input partitioning.

    Only `key` is inspected, so any text passes through unchanged. Null keys are hashed like any other,
    and rows with duplicate keys get distinct slots in arbitrary order. Input columns with the same names
    as the three added columns are replaced, and empty input produces empty output.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = HashRing(shards, virtual_nodes)
    payload = struct(
        *(
            df[index]
            for index, name in enumerate(df.columns)
            if name.lower() not in _OUTPUT_COLUMNS
        )
    )
    position = xxhash64(df[key])
    hashed = df.select(
        payload.alias("row"),
        position.alias("position"),
        ring.turn_of(position).alias("turn"),
    )
    # The tiebreaker spreads a hot key across several tasks. Materialize it first, because a retried task
    # may receive its rows in a different order and would then send them to different range partitions.
    with_tiebreaker = stored(
        hashed.withColumn("arrival", monotonically_increasing_id())
    )
    ranked = with_rank(with_tiebreaker, "turn", "position", "arrival")
    counts_by_priority = dict(ranked.groupBy("turn").count().collect())
    capacities = compute_shard_capacities(
        sum(counts_by_priority.values()), shards, slack
    )
    routes = create_local_df(
        df.sparkSession, ring.routes(counts_by_priority, capacities), _ROUTES_SCHEMA
    )
    rank = col("rank")
    join_condition = (
        (col("turn") == col("route_turn"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    slot = col("first_slot") + rank - col("first_rank")
    return ranked.join(broadcast(routes), join_condition).select(
        "row.*", "shard", slot.alias("slot"), "home_shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
