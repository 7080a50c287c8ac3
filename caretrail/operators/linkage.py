"""Group patient ids linked by shared encounters using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from caretrail.operators.anomalies import find_patient_mismatches
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.schemas import Tables
from caretrail.sources.scratch import IterationCheckpointer, materialize


def find_linked_patient_groups(tables: Tables) -> DataFrame:
    """Return the group, group size and direct link count of each patient id that shares an encounter with another.

    A group contains all transitively linked ids and is identified by its smallest id.
    """
    id_cols = ("record_patient_id", "encounter_patient_id")
    edges = materialize(
        find_patient_mismatches(tables)
        .select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
        .distinct()
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    degrees = (
        _symmetrize_edges(edges).groupBy("node").agg(count("*").alias("direct_links"))
    )
    return (
        skew_aware_join(components, component_sizes, "component")
        .join(degrees, "node")
        .select(
            col("node").alias("patient_id"),
            col("component").alias("group_id"),
            "group_size",
            "direct_links",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given distinct (`high`, `low`) edges.

    Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count, need only each node's smallest neighbour, and
    roughly halve the length of a path in every step.
    """
    checkpoint = IterationCheckpointer()
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.unionByName(leaves.withColumn("node", col("component")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the `smallest` neighbour of each node that has a neighbour smaller than itself."""
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    edges_with_min = skew_aware_join(edges, _min_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_leaf"),
        )
    )
    return nodes.where(col("is_leaf") & (col("degree") > 1)).isEmpty()
