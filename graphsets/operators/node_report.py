"""All per-node graph metrics in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graphsets.functions.literals import node_id
from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.operators.distances import distances_to
from graphsets.operators.edges import node_weight_profile, routable
from graphsets.operators.reach import hops_from
from graphsets.plans.scratch import run_concurrently


def build_node_report(edges: DataFrame, source: int, target: int) -> DataFrame:
    """Return `(node, avg_in_weight, avg_out_weight, distance, hops)` for each node on an edge with both endpoints.

    Each metric uses all the edges it can: averages use every finite weight, the distance to the target
    uses every routable edge, and hops from the source use every edge. Undefined metrics are null.
    """
    valid_edges = edges.where(HAS_ENDPOINTS)
    distances, hops = run_concurrently(
        edges.sparkSession,
        lambda: distances_to(routable(valid_edges), target),
        lambda: hops_from(valid_edges, source),
    )
    return (
        node_weight_profile(valid_edges)
        .join(distances, "node", "left")
        .join(hops, "node", "left")
        .selectExpr(
            "node",
            "avg_in_weight",
            "avg_out_weight",
            f"IF(node = {node_id(target)}, 0D, distance) AS distance",
            "hops",
        )
    )
