"""Triangle counts and local clustering coefficients, ignoring direction, weights and duplicate edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.operators.detours import find_detours
from graphsets.operators.edges import (
    count_neighbours,
    to_undirected,
    join_endpoint_values,
)
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import snapshot


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return exact `(node, neighbours, triangles, clustering)` for every node.

    `clustering` is the fraction of a node's neighbour pairs that are adjacent, or null if it has
    fewer than two neighbours. Each edge is oriented towards its higher-degree endpoint, so each
    triangle is exactly one detour and a hub's neighbour pairs are never enumerated.
    """
    undirected_edges = snapshot(to_undirected(edges))
    degrees = snapshot(count_neighbours(undirected_edges.df))
    oriented_edges = join_endpoint_values(
        undirected_edges.df.where("src < dst"), degrees, "neighbours"
    ).selectExpr(
        "IF(src_neighbours <= dst_neighbours, src, dst) AS src",
        "IF(src_neighbours <= dst_neighbours, dst, src) AS dst",
        "0D AS weight",
    )
    triangle_nodes = find_detours(snapshot(oriented_edges)).selectExpr(
        "explode(array(src, via, dst)) AS node"
    )
    triangle_counts = snapshot(
        triangle_nodes.groupBy("node").agg(expr("count(*) AS corners"))
    )
    return lookup_join(degrees, {"node": triangle_counts}, "left").selectExpr(
        "node",
        "neighbours",
        "nvl(corners, 0) AS triangles",
        "try_divide(nvl(corners, 0), neighbours * (neighbours - 1D) / 2) AS clustering",
    )
