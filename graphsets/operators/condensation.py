"""The condensation DAG, formed by contracting each strongly connected component, and its topological layers.

Both functions take `members`, a snapshot of `strong_components`. One giant component often contains most
of the graph; it is always aggregated on the map side, and its links are sharded like any high-degree node's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.operators.edges import join_endpoint_values
from graphsets.operators.reach import build_forward_network
from graphsets.plans.network import OWN_LINK, PropagationRule
from graphsets.plans.scratch import Snapshot

_MAX_LAYER_RULE = PropagationRule(
    offer=f"IF({OWN_LINK}, layer, layer + 1) AS layer, IF({OWN_LINK}, layer, NULL) AS own_layer",
    combine="max(layer) AS layer",
    changed="max(layer) > max(own_layer)",
)


def build_component_links(edges: DataFrame, members: Snapshot) -> DataFrame:
    """Return `(src, dst, edge_count)` for each ordered pair of distinct components connected by an edge."""
    labeled_edges = join_endpoint_values(
        edges.where(HAS_ENDPOINTS).select("src", "dst"), members, "component"
    )
    return (
        labeled_edges.selectExpr("src_component AS src", "dst_component AS dst")
        .where("src <> dst")
        .groupBy("src", "dst")
        .agg(expr("count(*) AS edge_count"))
    )


def assign_component_layers(members: Snapshot, links: DataFrame) -> DataFrame:
    """Return `(component, component_size, in_links, out_links, layer)` given links from `build_component_links`.

    `layer` is the number of links on the longest path ending at the component, so every link
    points to a higher layer. Runs one iteration per layer, with no iteration limit.
    """
    with build_forward_network(links) as network:
        layers = network.settle(network.seed("0L AS layer"), _MAX_LAYER_RULE).df
    metric_cols = ("component_size", "in_links", "out_links", "layer")
    partial_metrics = (
        members.df.where("node = component")
        .selectExpr(
            "component",
            "component_size",
            "0L AS in_links",
            "0L AS out_links",
            "0L AS layer",
        )
        .union(links.selectExpr("stack(2, dst, 0L, 1L, 0L, 0L, src, 0L, 0L, 1L, 0L)"))
        .union(layers.selectExpr("node", "0L", "0L", "0L", "layer"))
    )
    return partial_metrics.groupBy("component").agg(
        *(expr(f"sum({name}) AS {name}") for name in metric_cols)
    )
