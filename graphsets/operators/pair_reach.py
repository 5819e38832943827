"""Exact reachability for any number of arbitrary node pairs, without a transitive closure.

The graph is first condensed into strongly connected components, which resolves every pair within one
component. Each component then gets the minimum labels of its ancestors (`above`) and descendants
(`below`). If `a` reaches `b`, every ancestor of `a` is an ancestor of `b` and every descendant of `b`
is a descendant of `a`, so labels that violate this prove that no path exists. A label that is both
below `a` and above `b` proves that one does. The first label favours high-degree components, which
most paths go through. Only the few undecided pairs are searched, from whichever side has fewer
distinct endpoints, and the same two checks prune each step of that search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.operators.components import reach_labels, scrambled_id, strong_components
from graphsets.operators.edges import (
    compute_degrees,
    reverse_edges,
    join_endpoint_values,
)
from graphsets.operators.requests import distinct_requests
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.numbering import unique_code_sql
from graphsets.plans.scratch import Snapshot, keep_only_result, snapshot

_LABEL_COUNT = 6
_PLACES = range(_LABEL_COUNT)
_PROVEN = " OR ".join(f"src_below[{i}] = dst_above[{i}]" for i in _PLACES)
_POSSIBLE = " AND ".join(
    f"dst_above[{i}] <= src_above[{i}] AND src_below[{i}] <= dst_below[{i}]"
    for i in _PLACES
)
_LOOSEST_GOAL = (
    f"array({', '.join(f'min(dst_above[{i}])' for i in _PLACES)}) AS dst_above",
    f"array({', '.join(f'max(dst_below[{i}])' for i in _PLACES)}) AS dst_below",
)


def request_reachability(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(request_id, reachable)`: null if an endpoint is null, false if one is not in the graph."""
    components = keep_only_result(
        edges.sparkSession, lambda: strong_components(edges).select("node", "component")
    )
    component_cols = "src_component AS src", "dst_component AS dst"
    links = join_endpoint_values(
        edges.select("src", "dst"), components, "component"
    ).selectExpr(*component_cols)
    queries = snapshot(
        join_endpoint_values(
            distinct_requests(requests), components, "component", how="left"
        )
    ).df
    reachable_pairs = _find_reachable_pairs(
        pairs=queries.selectExpr(*component_cols).where("src <> dst").distinct(),
        links=snapshot(links.where("src <> dst").distinct()).df,
    ).select("src AS src_component", "dst AS dst_component", "true AS joined")
    return lookup_join(
        queries, {("src_component", "dst_component"): reachable_pairs}, "left"
    ).selectExpr(
        "request_id",
        f"IF({HAS_ENDPOINTS}, coalesce(joined, src_component = dst_component, false), NULL) AS reachable",
    )


def _find_reachable_pairs(pairs: DataFrame, links: DataFrame) -> Snapshot:
    """Return the `(src, dst)` pairs that are connected by a path in a DAG."""
    degree_rank_sql = unique_code_sql(
        band="-floor(log2(1D + double(in_degree) * out_degree))"
    )
    ranked = snapshot(
        compute_degrees(links).selectExpr("node", f"{degree_rank_sql} AS rank")
    ).df
    labels = reach_labels(
        links, ["rank", *map(scrambled_id, range(1, _LABEL_COUNT))], ranked
    )
    candidates = snapshot(
        join_endpoint_values(pairs, labels, "above", "below")
        .where(_POSSIBLE)
        .selectExpr("*", f"{_PROVEN} AS proven"),
        undecided="count_if(NOT proven)",
        sources="approx_count_distinct(IF(proven, NULL, src))",
        goals="approx_count_distinct(IF(proven, NULL, dst))",
    )
    if not candidates.metrics["undecided"]:
        return candidates
    undecided = candidates.where("NOT proven")
    if candidates.metrics["sources"] <= candidates.metrics["goals"]:
        found = _search(
            undecided.select("src", "dst", "dst_above", "dst_below"), links, labels
        )
    else:
        swapped = undecided.select(
            "dst AS src",
            "src AS dst",
            "src_below AS dst_above",
            "src_above AS dst_below",
        )
        found = _search(
            swapped,
            reverse_edges(links),
            labels.select("node", "below AS above", "above AS below"),
        ).select("dst", "src")
    return snapshot(candidates.df.where("proven").select("src", "dst").union(found))


def _search(pairs: Snapshot, links: DataFrame, labels: Snapshot) -> DataFrame:
    """Return the `(src, dst)` pairs that are connected by a path, using one breadth-first search per source.

    Each search visits a node at most once, prunes nodes whose labels rule out its unresolved targets,
    and stops when all its targets are resolved.
    """
    node_labels = labels.select("node", "above AS src_above", "below AS src_below")
    labelled_links = snapshot(
        lookup_join(links.selectExpr("src AS at", "dst AS node"), {"node": node_labels})
    ).df
    frontier = snapshot(pairs.df.selectExpr("src", "src AS at").distinct())
    visited, proven = [frontier.df], []
    while True:
        active_frontier = snapshot(
            frontier.df.join(
                pairs.df.groupBy("src").agg(*map(expr, _LOOSEST_GOAL)).hint("merge"),
                "src",
            )
        )
        if not active_frontier.rows:
            return reduce(DataFrame.union, proven)
        expanded = fan_out(active_frontier, labelled_links, "at").where(_POSSIBLE)
        reached = snapshot(
            expanded.selectExpr("src", "node AS at", "src_below").distinct()
        )
        seen = lookup_join(
            reduce(DataFrame.union, visited),
            {("src", "at"): reached.select("src", "at")},
            "left_semi",
        )
        frontier = snapshot(
            reached.df.join(seen.hint("merge"), ["src", "at"], "left_anti")
        )
        frontier_labels = frontier.df.selectExpr(
            "src", "posexplode(array_append(src_below, at))"
        ).distinct()
        matches = pairs.df.selectExpr(
            "src", "dst", "posexplode(array_append(dst_above, dst))"
        ).join(frontier_labels, frontier_labels.columns)
        pairs = snapshot(
            pairs.df.join(
                matches.selectExpr("src", "dst", "true AS proven").distinct(),
                ["src", "dst"],
                "left",
            )
        )
        proven.append(pairs.df.where("proven").select("src", "dst"))
        pairs = pairs.where("proven IS NULL").select("* EXCEPT (proven)")
        frontier = frontier.select("src", "at")
        visited.append(frontier.df)
