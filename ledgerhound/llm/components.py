"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from ledgerhound.operators.joins import salted_join
from ledgerhound.sources.scratch import Materializer


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Label each node with the minimum id in its component, given (``low``, ``high``) edges.

    Returns ``node`` and ``root``; the roots themselves have no row. Iterations alternate between
    connecting each node's larger and smaller neighbours to the minimum id in its neighbourhood,
    until every component is a star. An iteration never increases the edge count, and a chain of n
    nodes converges in about log n iterations. Each one is materialized to avoid recomputation when
    an executor is lost.
    """
    node = col("node")
    neighbour = col("neighbour")
    root = col("root")
    for is_large_star in cycle([True, False]):
        forward_edges = edges.select(
            col("low").alias("node"), col("high").alias("neighbour")
        )
        reverse_edges = edges.select(
            col("high").alias("node"), col("low").alias("neighbour")
        )
        edges_by_node = forward_edges.union(reverse_edges).groupBy("node")
        nodes = materializer(
            edges_by_node.agg(
                least(node, F.min(neighbour)).alias("root"), count("*").alias("count")
            )
        )
        non_roots = nodes.filter(root < node)
        if non_roots.filter("count > 1").isEmpty():
            return non_roots.select("node", "root")

        edges_with_root = salted_join(
            forward_edges if is_large_star else reverse_edges,
            nodes,
            ["node"],
            ["neighbour"],
            sizes=nodes,
        )
        endpoint = when(neighbour == root, node).otherwise(neighbour)
        edges = materializer(
            edges_with_root.select(root.alias("low"), endpoint.alias("high")).distinct()
        )
