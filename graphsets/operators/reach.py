"""Reachability by breadth-first search. Edge weights are ignored, so invalid weights have no effect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import node_id
from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.operators.distances import distances_to_each
from graphsets.operators.edges import reverse_edges, vertices
from graphsets.plans.network import OWN_LINK, Network, build_min_rule
from graphsets.plans.scratch import run_concurrently

MIN_HOPS_RULE = build_min_rule("hops", step=f"IF({OWN_LINK}, 0, 1)")


def build_forward_network(edges: DataFrame, in_place: bool = False) -> Network:
    """Build a network that propagates values along the edges, from `src` to `dst`."""
    links = edges.where(HAS_ENDPOINTS).selectExpr(
        "bigint(src) AS node", "bigint(dst) AS neighbour"
    )
    return Network(links, in_place=in_place)


def hops_from(edges: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """Return `(node, hops)`: the minimum number of edges from the source to each reachable node.

    The source has 0 hops, even if it is on a cycle. A source with no incident edges produces no rows.
    """
    with build_forward_network(edges, in_place=True) as network:
        initial_state = network.seed("0L AS hops", where=f"node = {node_id(source)}")
        return network.settle(initial_state, MIN_HOPS_RULE, max_hops).df.drop("active")


def reachable_from(edges: DataFrame, source: int) -> DataFrame:
    """Return `(node)` for each node reachable from the source, including the source itself."""
    return hops_from(edges, source).select("node")


def count_reachable(edges: DataFrame, source: int) -> DataFrame:
    """Return one row `(reachable)`: the number of other nodes the source reaches, or 0 if it is not in the graph."""
    return hops_from(edges, source).selectExpr("count_if(hops > 0) AS reachable")


def compute_hop_profile(edges: DataFrame, sources: Iterable[int]) -> DataFrame:
    """Return `(source, hops, node_count, reachable)`.

    `node_count` is the number of nodes first reached at that hop, and `reachable` is its running
    total, excluding the source.
    """
    reversed_unit_edges = edges.selectExpr("dst AS src", "src AS dst", "1D AS weight")
    return (
        distances_to_each(reversed_unit_edges, sources)
        .selectExpr("target AS source", "bigint(distance) AS hops")
        .groupBy("source", "hops")
        .agg(expr("count(*) AS node_count"))
        .selectExpr(
            "*",
            "sum(node_count) OVER (PARTITION BY source ORDER BY hops) - 1 AS reachable",
        )
    )


def reach_classes(edges: DataFrame, base: int) -> DataFrame:
    """Return `(node, reach_class)`: `downstream`, `upstream`, `both` or `neither`, relative to the `base` node."""
    downstream, upstream = run_concurrently(
        edges.sparkSession,
        lambda: hops_from(edges, base).toDF("node", "down"),
        lambda: hops_from(reverse_edges(edges), base).toDF("node", "up"),
    )
    reach_class = """CASE WHEN down IS NULL THEN IF(up IS NULL, 'neither', 'upstream')
                          ELSE IF(up IS NULL, 'downstream', 'both') END"""
    return (
        vertices(edges)
        .join(downstream, "node", "left")
        .join(upstream, "node", "left")
        .selectExpr("node", f"{reach_class} AS reach_class")
    )
