"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.skew import find_hot_keys_from_totals, lookup_join
from tallyforge.workspace import materialize

SMALL_GRAPH_EDGES = 50


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (including itself), ``degree``, and number of smaller neighbours."""
    endpoints = F.array(
        F.struct(F.col("child").alias("node"), F.lit(1).alias("parents")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("parents")),
    )
    by_node = edges.select("parent", F.inline(endpoints)).groupBy("node")
    return by_node.agg(
        F.min("parent").alias("lowest"),
        F.count("*").alias("degree"),
        F.sum("parents").alias("parents"),
    )


def _contract(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Link each child to its parent's minimum neighbour, then link its other parents to its minimum parent."""
    hot_keys = find_hot_keys_from_totals(
        node_stats, ["node"], "degree", SMALL_GRAPH_EDGES
    )
    with_parent_min = lookup_join(
        edges,
        node_stats.select(F.col("node").alias("parent"), "lowest"),
        ["parent"],
        "inner",
        hot_keys,
    )
    large_star_edges = with_parent_min.select("child", F.col("lowest").alias("parent"))
    min_parents = large_star_edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(large_star_edges, min_parents, ["child"], "inner", hot_keys)
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-isolated node, where ``component`` is the smallest reachable node.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicates, self-loops and edges with
    a null endpoint are ignored. The edge count never grows, each iteration is materialized to the shared directory,
    and the edges of high-degree nodes stay distributed across tasks to avoid skew.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("child"),
        F.least(*edges.columns).alias("parent"),
    )
    current_edges = materialize(oriented.filter("child != parent").distinct())
    while True:
        node_stats = materialize(_neighbour_stats(current_edges))
        if node_stats.filter("parents > 0 AND degree > 1").isEmpty():
            return node_stats.select("node", F.col("lowest").alias("component"))
        current_edges = materialize(_contract(current_edges, node_stats))
