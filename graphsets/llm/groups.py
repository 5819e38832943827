"""Connected components of duplicate-pair graphs, using only built-in Spark functions.

These graphs are mostly stars and cliques, so graph contraction converges in one or two iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import Setting

MAX_SEQUENTIAL_EDGES = Setting("spark.graphsets.lastLinks", 1000)
"""Edge count at or below which contraction stops and a single SQL expression merges the remaining edges."""


def find_connected_components(edges: Snapshot) -> Snapshot:
    """Return `(node, component)` for every endpoint of the undirected edges `(src, dst)`.

    Each component is identified by one of its nodes. In each iteration, every node is relabeled
    with the node that has the smallest hash among itself and its neighbours, and the edges between
    different labels form the contracted graph. Two iterations with the same hash seed collapse any
    star. The seed then changes, so that even a long chain shrinks by a constant factor.
    """
    mappings: list[Snapshot] = []
    while edges.rows > MAX_SEQUENTIAL_EDGES(edges.df.sparkSession):
        candidates = edges.df.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, place)"
        )
        mapping = snapshot(
            candidates.groupBy("node").agg(
                expr(
                    f"min_by(place, xxhash64({len(mappings) // 2}, place)) AS component"
                )
            )
        )
        relabeled = lookup_join(
            edges,
            {
                side: mapping.select(f"node AS {side}", f"component AS new_{side}")
                for side in ("src", "dst")
            },
        )
        cross_edges = relabeled.where("new_src <> new_dst")
        edges = snapshot(
            cross_edges.selectExpr(
                "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
            ).distinct()
        )
        mappings.append(mapping)
    components = (
        snapshot(_merge_edges_sequentially(edges.df))
        if edges.rows or not mappings
        else mappings.pop()
    )
    return (
        _compose_component_mappings(mappings[0].df, *mappings[1:], components)
        if mappings
        else components
    )


def find_bucket_components(
    members: DataFrame,
    match_pairs: Callable[[DataFrame], Snapshot],
    order_by: str = "node",
) -> Snapshot:
    """Return the connected components of matching rows `(bucket, node, ...)` that share a bucket.

    `match_pairs` receives candidate pairs, with the second row's columns prefixed `other_`, and
    returns an edge for each match. Rows are first compared with their bucket's representative, its
    first row by the SQL expression `order_by`, which connects a cluster of near-duplicates in linear
    time. Only pairs with a row outside the bucket's largest component can still change the result,
    and all of those are compared in a tiled join.
    """
    columns = [name for name in members.columns if name != "bucket"]
    first_row_aggs = (
        expr(f"min_by({name}, {order_by}) AS other_{name}") for name in columns
    )
    representatives = snapshot(
        members.groupBy("bucket")
        .agg(*first_row_aggs, expr("count(*) AS crowd"))
        .where("crowd > 1")
    )
    components = find_connected_components(
        match_pairs(
            lookup_join(members, {"bucket": representatives}).where(
                "node <> other_node"
            )
        )
    )

    large_bucket_rows = lookup_join(
        members,
        {"bucket": representatives.where("crowd > 2").select("bucket", "other_node")},
    )
    labeled = lookup_join(
        large_bucket_rows.where("node <> other_node"), {"node": components}, "left"
    )
    labeled = snapshot(
        labeled.selectExpr(*members.columns, "nvl(component, node) AS part")
    )
    largest_components = snapshot(
        labeled.df.groupBy("bucket", "part")
        .count()
        .groupBy("bucket")
        .agg(expr("max_by(part, count) AS largest"), expr("count(*) AS parts"))
        .where("parts > 1")
    )
    if not largest_components.rows:
        return components
    unresolved = snapshot(lookup_join(labeled, {"bucket": largest_components})).df
    other_columns = [f"{name} AS other_{name}" for name in (*columns, "part")]
    pairs = tiled_join(
        unresolved.where("part <> largest").selectExpr("bucket", *other_columns),
        unresolved,
        "bucket",
    )
    new_edges = match_pairs(pairs.where("part = largest OR part < other_part"))
    return (
        add_edges_to_components(components, new_edges) if new_edges.rows else components
    )


def add_edges_to_components(components: Snapshot, edges: Snapshot) -> Snapshot:
    """Incrementally update existing connected components with additional edges."""
    new_nodes = lookup_join(
        edges.df.selectExpr("explode(array(src, dst)) AS node"),
        {"node": components},
        "left_anti",
    )
    relabeled = lookup_join(
        edges,
        {
            side: components.select(f"node AS {side}", f"component AS new_{side}")
            for side in ("src", "dst")
        },
        "left",
    )
    contracted_edges = snapshot(
        relabeled.selectExpr(
            "nvl(new_src, src) AS src", "nvl(new_dst, dst) AS dst"
        ).distinct()
    )
    return _compose_component_mappings(
        components.df.union(new_nodes.distinct().select("node", "node")),
        find_connected_components(contracted_edges),
    )


def _compose_component_mappings(components: DataFrame, *mappings: Snapshot) -> Snapshot:
    """Compose `(node, component)` mappings into one, where each relabels the components of the previous one."""
    for mapping in mappings:
        merged = lookup_join(
            components,
            {"component": mapping.select("node AS component", "component AS merged")},
            "left",
        )
        components = merged.selectExpr("node", "nvl(merged, component) AS component")
    return snapshot(components)


def _merge_edges_sequentially(edges: DataFrame) -> DataFrame:
    """Compute connected components by merging the labels of each edge's endpoints, one edge at a time."""
    edge_indices_sql = "transform(links, link -> transform(link, node -> int(array_position(nodes, node)) - 1))"
    merge_sql = """IF(labels[link[0]] = labels[link[1]], labels,
                  transform(labels, label -> IF(label = labels[link[0]], labels[link[1]], label)))"""
    return (
        edges.agg(expr("collect_list(array(src, dst)) AS links"))
        .selectExpr("links", "array_distinct(flatten(links)) AS nodes")
        .selectExpr(
            f"inline(arrays_zip(nodes, aggregate({edge_indices_sql}, nodes, (labels, link) -> {merge_sql})))"
        )
        .toDF("node", "component")
    )
