"""Shortest-path distances to targets, computed by Bellman-Ford relaxation over the reversed edges.

Only nodes whose distance just decreased propagate it, and a search runs until convergence. There is
no limit on path weight or length. A target with no incident edges is unreachable, even from
itself. Edges containing a null are ignored; a negative or non-finite weight raises an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched, product

from pyspark.sql import DataFrame

from graphsets.functions.literals import (
    double,
    in_node_ids,
    node_array_literal,
    node_id,
)
from graphsets.operators.edges import validate_weights, reverse_edges
from graphsets.plans.joins import lookup_join
from graphsets.plans.network import (
    OWN_LINK,
    Network,
    PropagationRule,
    build_min_rule,
    build_per_column_min_rule,
)
from graphsets.plans.scratch import Snapshot, run_concurrently, snapshot

Nodes = DataFrame | Iterable[int]
"""Node ids, as an iterable or as a DataFrame of any size with a `node` column."""

MIN_DISTANCE_RULE = build_min_rule("distance", step="weight")

# Targets in a batch are stored as columns of one state row per node, so they share each iteration's join.
_COLUMNS_PER_SEARCH = 16


def build_backward_network(edges: DataFrame, in_place: bool = False) -> Network:
    """Build a network that propagates distances from each edge's destination to its source."""
    return Network(
        validate_weights(edges).selectExpr("dst AS node", "src AS neighbour", "weight"),
        in_place=in_place,
    )


def compute_distance_snapshot(
    edges: DataFrame, target: int, max_hops: int | None = None
) -> Snapshot:
    """Return the result of `distances_to` as a snapshot with size statistics, for joining to large tables."""
    with build_backward_network(edges, in_place=True) as network:
        initial_state = network.seed(
            "0D AS distance", where=f"node = {node_id(target)}"
        )
        return network.settle(initial_state, MIN_DISTANCE_RULE, max_hops).select(
            "node", "distance"
        )


def distances_to(
    edges: DataFrame, target: int, max_hops: int | None = None
) -> DataFrame:
    """Return `(node, distance)` for every node that can reach the target.

    Raises `NotSettledError` if `max_hops` is set and the search has not converged by then.
    """
    return compute_distance_snapshot(edges, target, max_hops).df


def distances_from(
    edges: DataFrame, source: int, max_hops: int | None = None
) -> DataFrame:
    """Return `(node, distance)` for every node reachable from the source."""
    return distances_to(reverse_edges(edges), source, max_hops)


def compute_distance_vectors(
    edges: DataFrame, targets: Sequence[int], **extra_cost_exprs: str
) -> Snapshot:
    """Return `(node, distances)` for nodes that can reach any target, with one distance or null per target.

    Each keyword argument adds another array column, using the given SQL expression as the edge cost.
    """
    cost_exprs = {"distances": "weight", **extra_cost_exprs}
    if not targets:
        return snapshot(
            edges.sparkSession.range(0).selectExpr(
                "id AS node", *(f"array(0D) AS {name}" for name in cost_exprs)
            )
        )
    target_indices = range(len(targets))
    batch_results = []
    with build_backward_network(edges, in_place=True) as network:
        for batch in batched(product(target_indices, cost_exprs), _COLUMNS_PER_SEARCH):
            initial_state = network.seed(
                *(
                    f"IF(node = {node_id(targets[i])}, 0D, NULL) AS {name}{i}"
                    for i, name in batch
                ),
                "-1 AS fallen",
                where=in_node_ids("node", (targets[i] for i, _ in batch)),
            )
            rule = build_per_column_min_rule(
                {f"{name}{i}": cost_exprs[name] for i, name in batch}
            )
            batch_results.append(
                network.settle(initial_state, rule).select("* EXCEPT (fallen, active)")
            )
    combined = reduce(
        lambda left, right: snapshot(left.df.join(right.df, "node", "full")),
        batch_results,
    )
    return combined.select(
        "node",
        *(
            f"array({', '.join(f'{name}{i}' for i in target_indices)}) AS {name}"
            for name in cost_exprs
        ),
    )


def distances_to_each(edges: DataFrame, targets: Iterable[int]) -> DataFrame:
    """Return `(target, node, distance)` for each target and every node that can reach it."""
    targets = sorted(set(targets))
    exploded_df = compute_distance_vectors(edges, targets).df.selectExpr(
        "node", "posexplode(distances) AS (place, distance)"
    )
    return exploded_df.where("distance IS NOT NULL").selectExpr(
        f"get({node_array_literal(targets)}, place) AS target", "node", "distance"
    )


def nearest_target(edges: DataFrame, targets: Nodes) -> DataFrame:
    """Return `(node, target, distance)` with the nearest target for each node.

    Runs a single multi-source search, so the cost is independent of the number of targets. Ties are
    broken by the smallest target id, which makes the result deterministic.
    """
    nearest_rule = PropagationRule(
        offer=f"""struct(best.distance + weight AS distance, best.target AS target) AS best,
                  IF({OWN_LINK}, best, NULL) AS own""",
        combine="min(best) AS best",
        changed="min(best) IS DISTINCT FROM min(own)",
    )
    with build_backward_network(edges) as network:
        all_nodes = network.seed("struct(0D AS distance, node AS target) AS best")
        initial_state = lookup_join(
            all_nodes, {"node": _snapshot_distinct_nodes(edges, targets)}, "left_semi"
        )
        return network.settle(initial_state, nearest_rule).df.select(
            "node", "best.target", "best.distance"
        )


def hop_limited_distances(edges: DataFrame, target: int, max_edges: int) -> DataFrame:
    """Return `(node, max_edges, distance)`: the shortest distance for each hop limit from 1 to `max_edges`."""
    if max_edges < 1:
        raise ValueError(f"max_edges must be positive, not {max_edges}")
    per_limit_dfs = []
    with build_backward_network(edges) as network:
        state = network.seed("0D AS distance", where=f"node = {node_id(target)}")
        for limit in range(1, max_edges + 1):
            state = network.advance(state, MIN_DISTANCE_RULE, hops=1)
            per_limit_dfs.append(
                state.df.selectExpr("node", f"{limit}L AS max_edges", "distance")
            )
    return reduce(DataFrame.union, per_limit_dfs)


def round_trip_distances(edges: DataFrame, base: int) -> DataFrame:
    """Return `(node, outbound, inbound, round_trip)`: distances from and to `base` and their sum; null if no path."""
    outbound, inbound = run_concurrently(
        edges.sparkSession,
        lambda: distances_from(edges, base).toDF("node", "outbound"),
        lambda: distances_to(edges, base).toDF("node", "inbound"),
    )
    return outbound.join(inbound, "node", "full").selectExpr(
        "*", "outbound + inbound AS round_trip"
    )


def closure_impact(
    edges: DataFrame, target: int, closed: Nodes, margin: float = 1e-6
) -> DataFrame:
    """Return `(node, distance_before, distance_after)` for open nodes whose distance grows without `closed`.

    `distance_after` is null if no path remains. Both distances are computed in a single search, in which
    `distance_after` is not propagated to or from closed nodes.
    """
    closed = _snapshot_distinct_nodes(edges, closed)
    closed_flags = {
        endpoint: closed.select(f"node AS {endpoint}", f"true AS {endpoint}_closed")
        for endpoint in ("src", "dst")
    }
    links = lookup_join(validate_weights(edges), closed_flags, "left").selectExpr(
        "dst AS node",
        "src AS neighbour",
        "weight",
        "IF(src_closed OR dst_closed, NULL, weight) AS open_weight",
    )
    rule = build_min_rule("distance_before", step="weight") & build_min_rule(
        "distance_after", step="open_weight"
    )
    with Network(links) as network:
        initial_state = network.seed(
            "0D AS distance_before",
            "0D AS distance_after",
            where=f"node = {node_id(target)}",
        )
        distances = network.settle(initial_state, rule).select("* EXCEPT (active)")
    affected_nodes = distances.where(
        f"distance_after IS NULL OR distance_after - distance_before > {double(margin)}"
    )
    return lookup_join(affected_nodes, {"node": closed}, "left_anti")


def _snapshot_distinct_nodes(edges: DataFrame, nodes: Nodes) -> Snapshot:
    if not isinstance(nodes, DataFrame):
        nodes = edges.sparkSession.sql(
            f"SELECT explode({node_array_literal(nodes)}) AS node"
        )
    return snapshot(nodes.select("node").distinct())
