"""Betweenness centrality, estimated by sampling shortest paths (Riondato and Kornaropoulos, 2016).

Distances are computed to a fixed number of sampled targets. Every node then starts a walk (`trip`)
to one of them along the tight edges, and a node's estimate is based on the fraction of walks that
pass through it. The cost is the number of targets times the size of the graph, independent of the
number of node pairs. In a large graph the targets are processed in batches, so that only one batch's
tight edges are on disk at a time.

When branches of a walk converge on a node, one is kept, chosen in proportion to the number of paths
it represents. Tied paths are therefore sampled uniformly without being enumerated.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double, in_node_ids, node_array_literal
from graphsets.operators.edges import validate_weights, build_simple_graph
from graphsets.operators.routes import tight_edges
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.scratch import (
    Snapshot,
    run_concurrently,
    keep_only_result,
    snapshot,
)
from graphsets.plans.settings import Setting

PLACES_AT_ONCE = Setting("spark.graphsets.placesAtOnce", 32_000_000)
"""Maximum number of (target, node) pairs whose tight edges are stored at once, unless a single search needs more."""

_GOALS_PER_SEARCH = 16
_GOALS_PER_LAYOUT = 64
_LAYOUTS_AT_ONCE = 4


def estimate_betweenness(
    edges: DataFrame, goals: int = 256, min_trips: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return `(node, betweenness)`: the fraction of shortest paths through a node, averaged over all ordered pairs.

    Among shortest paths, only those with the fewest edges count, and their endpoints are excluded.
    Parallel edges add no paths. The estimate is unbiased, and for a true value b, sampling `goals`
    targets gives a standard error of at most `sqrt(b / goals)`. In a graph with fewer than
    `min_trips` nodes, each node starts several walks. A node on no such path scores exactly 0.

    All sampling is based on hashes of the ids and the `seed`, so the result does not depend on row
    order. Edges containing a null are ignored; a negative or non-finite weight raises an error.
    """
    if goals < 1 or min_trips < 1:
        raise ValueError(
            f"goals and min_trips must be positive, not {goals} and {min_trips}"
        )
    nodes = _get_node_roles(validate_weights(edges))
    if not nodes.metrics["senders"]:
        return nodes.df.selectExpr("node", "0D AS betweenness")

    sampled_targets = (
        nodes.df.where("receives")
        .orderBy(expr(f"xxhash64({seed}L, 'goal', node)"), "node")
        .limit(goals)
    )
    targets = [row.node for row in sampled_targets.collect()]
    walks_per_node = math.ceil(min_trips / nodes.metrics["senders"])
    walks = _init_walks(nodes.df.where("sends"), targets, walks_per_node, seed)
    visits = keep_only_result(
        edges.sparkSession,
        lambda: _count_visits_in_batches(edges, walks, targets, nodes.rows, seed),
    )

    scale_factor = nodes.metrics["receivers"] / (
        walks_per_node * nodes.rows * (nodes.rows - 1)
    )
    return lookup_join(nodes, {"node": visits}, "left").selectExpr(
        "node", f"nvl(visits, 0) * {double(scale_factor)} AS betweenness"
    )


def _get_node_roles(edges: DataFrame) -> Snapshot:
    """Return `(node, sends, receives)`, flagging nodes with outgoing and incoming edges other than self-loops.

    A path can only exist from a sender to a receiver.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, src <> dst, false, dst, false, src <> dst) AS (node, sends, receives)"
    )
    roles = endpoints.groupBy("node").agg(
        expr("max(sends) AS sends"), expr("max(receives) AS receives")
    )
    return snapshot(roles, senders="count_if(sends)", receivers="count_if(receives)")


def _init_walks(
    senders: DataFrame, targets: list[int], walks_per_node: int, seed: int
) -> DataFrame:
    """Return the initial `(trip, place, routes, passed)` state, assigning targets round-robin from a random offset per node."""
    target_index_sql = f"int((pmod(xxhash64({seed}L, 'trip', node), {len(targets)}) + turn) % {len(targets)})"
    return senders.selectExpr(
        "node", f"explode(sequence(1, {walks_per_node})) AS turn"
    ).selectExpr(
        "struct(node AS source, turn) AS trip",
        f"struct(get({node_array_literal(targets)}, {target_index_sql}) AS target, node) AS place",
        "1D AS routes",
        "CAST(array() AS ARRAY<BIGINT>) AS passed",
    )


def _count_visits_in_batches(
    edges: DataFrame, walks: DataFrame, targets: list[int], node_count: int, seed: int
) -> DataFrame:
    """Run `_count_visits` for each batch of targets and sum the results, retaining only the counts between batches."""
    spark = edges.sparkSession
    links = snapshot(build_simple_graph(edges)).df

    def count_batch_visits(batch: tuple[int, ...]) -> DataFrame:
        return _count_visits(
            walks.where(in_node_ids("place.target", batch)),
            _steps(links, list(batch)),
            seed,
        )

    searches_per_batch = max(
        1, PLACES_AT_ONCE(spark) // (node_count * _GOALS_PER_SEARCH)
    )
    target_batches = batched(targets, searches_per_batch * _GOALS_PER_SEARCH)
    batch_counts = [
        keep_only_result(spark, partial(count_batch_visits, batch)).df
        for batch in target_batches
    ]
    return (
        reduce(DataFrame.union, batch_counts)
        .groupBy("node")
        .agg(expr("sum(visits) AS visits"))
    )


def _steps(links: DataFrame, targets: list[int]) -> DataFrame:
    """Return `(place, next_hop)` for every tight edge, where `place` is a `(target, node)` struct."""
    spark = links.sparkSession
    searches = (
        partial(keep_only_result, spark, partial(tight_edges, links, batch))
        for batch in batched(targets, _GOALS_PER_LAYOUT)
    )
    tight_edge_dfs = [
        result.df
        for group in batched(searches, _LAYOUTS_AT_ONCE)
        for result in run_concurrently(spark, *group)
    ]
    return reduce(DataFrame.union, tight_edge_dfs).selectExpr(
        "struct(target, node) AS place", "next_hop"
    )


def _count_visits(walks: DataFrame, next_hops: DataFrame, seed: int) -> DataFrame:
    """Return `(node, visits)`, the number of walks that pass through each node.

    A walk terminates when it first reaches its target, which happens on the paths with the fewest
    edges. This also terminates any of its branches that are in zero-weight cycles.
    """
    has_arrived_sql = "place.node = place.target"
    # Weighted sampling: each exponential draw is the minimum with probability proportional to its rate.
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed}L, trip, place, next_hop), 12) + 0.5D) / {2**52}D"
    sampled_path_sql = (
        f"min_by(passed, struct(-ln({uniform_sql}) / routes, place.node)) AS passed"
    )

    frontier = snapshot(
        walks.where(f"NOT {has_arrived_sql}"), arrived=f"count_if({has_arrived_sql})"
    )
    completed_paths = [walks.select("passed").limit(0)]
    while frontier.rows > frontier.metrics["arrived"]:
        expansions = fan_out(frontier, next_hops, "place")
        if frontier.metrics["arrived"]:
            expansions = lookup_join(
                expansions,
                {"trip": frontier.where(has_arrived_sql).select("trip")},
                "left_anti",
            )
        merged = expansions.groupBy(
            "trip", expr("struct(place.target AS target, next_hop AS node) AS reached")
        ).agg(expr("sum(routes) AS routes"), expr(sampled_path_sql))
        next_frontier = merged.selectExpr(
            "trip",
            "reached AS place",
            "routes",
            "passed || array(reached.node) AS passed",
        )
        previous_frontier = frontier
        frontier = snapshot(next_frontier, arrived=f"count_if({has_arrived_sql})")
        if frontier.metrics["arrived"]:
            completed_paths.append(frontier.df.where(has_arrived_sql).select("passed"))
        if not previous_frontier.metrics["arrived"]:
            previous_frontier.release()
    intermediate_nodes = reduce(DataFrame.union, completed_paths).selectExpr(
        "explode(slice(passed, 1, size(passed) - 1)) AS node"
    )
    return intermediate_nodes.groupBy("node").agg(expr("count(*) AS visits"))
