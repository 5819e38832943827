"""Minimum spanning forest, using Boruvka's algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.operators.edges import (
    validate_weights,
    reverse_edges,
    join_endpoint_values,
)
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import Snapshot, snapshot

_LINK_STRUCT_SQL = (
    "struct(weight, least(src, dst) AS node_a, greatest(src, dst) AS node_b) AS link"
)


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest as `(node_a, node_b, weight)`, treating edges as undirected.

    Ties in weight are broken by the smaller node ids, so the forest is unique. In each iteration,
    every component selects its minimum-weight outgoing link and is merged along it. That at least
    halves the number of components, and only the minimum-weight link between each pair of them is
    kept for the next iteration.
    """
    component_links = _get_min_links_between_components(
        validate_weights(edges).selectExpr("src", "dst", _LINK_STRUCT_SQL)
    )
    forest_links = component_links.df.select("link").where("false")
    while component_links.rows:
        outgoing_links = component_links.df.unionByName(
            reverse_edges(component_links.df)
        )
        min_links = snapshot(
            outgoing_links.groupBy("src")
            .agg(expr("min(struct(link, dst)) AS best"))
            .select("src", "best.*")
        )
        forest_links = forest_links.union(min_links.df.select("link"))
        components = _merge_components(min_links)
        labeled_links = join_endpoint_values(
            component_links.df, components, "component"
        )
        previous_links = component_links
        component_links = _get_min_links_between_components(
            labeled_links.selectExpr(
                "src_component AS src", "dst_component AS dst", "link"
            )
        )
        previous_links.release()
        components.release()
    return forest_links.select("link.node_a", "link.node_b", "link.weight").distinct()


def _merge_components(pointers: Snapshot) -> Snapshot:
    """Compute `(node, component)` by pointer jumping, given one `(src, dst)` pointer per component.

    Every pointer chain ends in two components that selected the same link; the smaller of their ids
    labels the merged component.
    """
    with_grandparent = lookup_join(
        pointers, {"dst": pointers.select("src AS dst", "dst AS beyond")}
    )
    components = snapshot(
        with_grandparent.selectExpr(
            "src AS node", "IF(beyond = src, least(src, dst), beyond) AS component"
        )
    )
    while components.metrics.get("moved", True):
        with_grandparent = lookup_join(
            components,
            {
                "component": components.select(
                    "node AS component", "component AS beyond"
                )
            },
        )
        relabeled = with_grandparent.selectExpr(
            "node", "beyond <> component AS has_moved", "beyond AS component"
        )
        previous_components = components
        components = snapshot(relabeled, moved="count_if(has_moved)")
        previous_components.release()
    return components


def _get_min_links_between_components(links: DataFrame) -> Snapshot:
    """Return `(src, dst, link)` with the minimum link between each pair of distinct components."""
    pairs = links.where("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "link"
    )
    return snapshot(pairs.groupBy("src", "dst").agg(expr("min(link) AS link")))
