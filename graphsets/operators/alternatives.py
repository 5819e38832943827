"""The k shortest loopless paths, based on Yen (1971) and Lawler (1972).

When a route is accepted, the remaining routes are partitioned by where they first deviate from it.
Each partition is one spur search: its first `fixed` nodes form the root path and some next hops are
`banned`. The searches for all sources advance together, in one DataFrame with a row per search and
reached node.

Precomputed shortest paths to the target keep these searches small. A row's `distance` is the weight
of its path so far plus the shortest remaining distance, a lower bound for any extension. A row is
`complete` as soon as the shortest remaining path is disjoint from its path so far, and rows that
cannot improve on the complete ones are pruned.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from graphsets.functions.literals import in_node_ids
from graphsets.operators.edges import validate_weights, join_endpoint_values
from graphsets.operators.routes import shortest_paths_to
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.numbering import top_n_per_group
from graphsets.plans.scratch import Snapshot, snapshot

_SEARCH_KEY_COLUMNS = ("source", "parent_no", "fixed", "banned")
_IS_OPEN_SQL = "fresh AND NOT complete"
_SEARCH_METRICS = {
    "open": f"count_if({_IS_OPEN_SQL})",
    "bound_bytes": "nvl(sum(IF(complete, 72 + 8 * size(banned), NULL)), 1)",
}


def alternative_routes(
    edges: DataFrame, sources: Iterable[int], target: int, count: int = 3
) -> DataFrame:
    """Return `(source, route_no, distance, path)` for up to `count` shortest routes from each source."""
    if count < 1:
        raise ValueError(f"count must be positive, not {count}")
    shortest_paths = snapshot(shortest_paths_to(edges, target))
    reduced_cost_edges = snapshot(
        join_endpoint_values(
            validate_weights(edges), shortest_paths, "distance"
        ).selectExpr(
            "src AS node", "dst", "weight + dst_distance - src_distance AS extra"
        )
    ).df
    candidates = shortest_paths.df.where(
        in_node_ids("node", set(sources) - {target})
    ).selectExpr(
        "node AS source",
        "0 AS parent_no",
        "1 AS fixed",
        "CAST(array() AS ARRAY<BIGINT>) AS banned",
        "node",
        "distance",
        "false AS fresh",
        "true AS complete",
        "path",
        "array_repeat(distance, size(path)) AS distances",
    )
    routes = []
    for route_no in range(1, count + 1):
        best_per_search = top_n_per_group(
            candidates, ", ".join(_SEARCH_KEY_COLUMNS), "distance, path", 1
        ).drop("place")
        ranked = snapshot(
            top_n_per_group(
                best_per_search, "source", "distance, path", count - route_no + 1
            )
        ).df
        accepted = ranked.where("place = 1")
        pending = ranked.where("place > 1").drop("place")
        routes.append(
            accepted.selectExpr(
                "source", f"{route_no}L AS route_no", "distance", "path"
            )
        )
        if route_no < count:
            searches = pending.unionByName(_build_spur_searches(accepted, route_no))
            candidates = _run_spur_searches(
                searches, reduced_cost_edges, shortest_paths, needed=count - route_no
            )
    return reduce(DataFrame.union, routes)


def _build_spur_searches(accepted: DataFrame, route_no: int) -> DataFrame:
    """Create one search for each spur node, where a route could deviate from the accepted one."""
    return accepted.selectExpr(
        "*", "explode(sequence(fixed, size(path) - 1)) AS kept"
    ).selectExpr(
        "source",
        f"{route_no} AS parent_no",
        "kept AS fixed",
        "concat(IF(kept = fixed, banned, array()), array(path[kept])) AS banned",
        "path[kept - 1] AS node",
        "distances[kept - 1] AS distance",
        "true AS fresh",
        "false AS complete",
        "slice(path, 1, kept) AS path",
        "slice(distances, 1, kept) AS distances",
    )


def _run_spur_searches(
    searches: DataFrame,
    reduced_cost_edges: DataFrame,
    shortest_paths: Snapshot,
    needed: int,
) -> DataFrame:
    """Expand the searches until each source's `needed` shortest complete routes are final."""
    path_suffixes = shortest_paths.select("node AS dst", "path AS onwards")
    state = snapshot(searches, **_SEARCH_METRICS)
    while state.metrics["open"]:
        expansions = fan_out(
            replace(state, df=_get_open_rows_with_bounds(state, needed)),
            reduced_cost_edges,
            "node",
        ).where(
            """distance + extra < bound AND NOT array_contains(path, dst)
               AND NOT (size(path) = fixed AND array_contains(banned, dst))"""
        )
        extended_paths = (
            lookup_join(expansions, {"dst": path_suffixes})
            .selectExpr(
                *_SEARCH_KEY_COLUMNS,
                "dst",
                "distance + extra AS distance",
                "path",
                "distances",
                "onwards",
            )
            .selectExpr(
                "*",
                "NOT arrays_overlap(path, onwards) AS complete",
                "IF(complete, onwards, array(dst)) AS added",
            )
            .selectExpr(
                *_SEARCH_KEY_COLUMNS,
                "dst AS node",
                "distance",
                "true AS fresh",
                "complete",
                "concat(path, added) AS path",
                "concat(distances, array_repeat(distance, size(added))) AS distances",
            )
        )
        best_per_node = (
            state.df.withColumn("fresh", lit(False))
            .unionByName(extended_paths)
            .groupBy(*_SEARCH_KEY_COLUMNS, "node")
            .agg(
                expr("min(struct(distance, fresh, complete, path, distances)) AS best")
            )
        )
        previous_state = state
        state = snapshot(
            best_per_node.select(*_SEARCH_KEY_COLUMNS, "node", "best.*"),
            **_SEARCH_METRICS,
        )
        previous_state.release()
    return state.df.where("complete")


def _get_open_rows_with_bounds(state: Snapshot, needed: int) -> DataFrame:
    """Return the open rows with the distance `bound` at which their extensions can be pruned.

    There is at most one bound per complete row, so the measured size of those rows determines
    whether the bounds are broadcast.
    """
    search_bounds = (
        state.df.where("complete")
        .groupBy(*_SEARCH_KEY_COLUMNS)
        .agg(expr("min(distance) AS search_best"))
    )
    source_cutoffs = top_n_per_group(
        search_bounds, "source", "search_best", needed
    ).where(f"place = {needed}")
    bounds = {
        _SEARCH_KEY_COLUMNS: search_bounds,
        "source": source_cutoffs.selectExpr("source", "search_best AS source_cutoff"),
    }
    sized_bounds = {
        join_key: replace(state, df=bounds_df, bytes=state.metrics["bound_bytes"])
        for join_key, bounds_df in bounds.items()
    }
    return (
        lookup_join(state.where(_IS_OPEN_SQL), sized_bounds, "left")
        .selectExpr(
            *state.df.columns,
            "least(search_best, source_cutoff, double('inf')) AS bound",
        )
        .where("distance < bound")
    )
