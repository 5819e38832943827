"""Incremental repair of stored distances and hop counts after edge changes.

A stored value is rechecked only if an edge that produced it was removed or starts at an invalidated
node. It remains valid if another edge produces it from a strictly smaller valid value, which a
zero-weight cycle can never do. The search then resumes from the added edges and the edges into
invalidated nodes. Each step fetches only the edges and values of the affected nodes, so the graph is
neither shuffled nor written. Once a step would touch a large fraction of the graph, as a batch that
changes 2% of the edges does from the start, a full recomputation is cheaper and gives the same result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from graphsets.functions.literals import node_id
from graphsets.functions.weights import HAS_ENDPOINTS, ROUTABLE_WEIGHT
from graphsets.operators.changes import TableRevision
from graphsets.operators.distances import MIN_DISTANCE_RULE
from graphsets.plans.joins import Reader, fetch_by_keys, lookup_join
from graphsets.plans.network import Network
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import SPARSE_HOP_RATIO


def find_changed_distances(
    edges: TableRevision, target: int, stored: Snapshot | Reader
) -> DataFrame:
    """Return `(node, distance)` where the shortest distance to the target differs from `stored`; null if unreachable.

    `stored` holds the distances from before the revision, or from after it, in which case nothing changes.
    """
    reader = stored.df.where if isinstance(stored, Snapshot) else stored
    return _find_changed_values(
        _RevisedGraph(edges, ("dst", "src"), "weight", reader), node_id(target)
    )


def find_changed_hops(edges: TableRevision, source: int, stored: Reader) -> DataFrame:
    """Return `(node, hops)` where the minimum hop count from the source differs from `stored`; null if unreachable."""
    graph = _RevisedGraph(
        edges,
        ("src", "dst"),
        "1D",
        lambda where: stored(where).selectExpr("node", "double(hops)"),
    )
    return _find_changed_values(graph, node_id(source)).selectExpr(
        "node", "bigint(distance) AS hops"
    )


class _RepairLimitExceeded(Exception):
    """Raised when an incremental repair affects too much of the graph to be cheaper than a full recomputation."""


class _RevisedGraph:
    """The stored values and the revised edges, as links that propagate a value from `node` to `neighbour`."""

    def __init__(
        self, edges: TableRevision, ends: tuple[str, str], weight: str, stored: Reader
    ):
        self.edges = edges
        self._weight = weight
        self._stored = stored
        self._ends = dict(zip(("node", "neighbour"), ends))
        num_changes, num_rows = edges.sizes()
        self._most_links = (num_rows + num_changes) / SPARSE_HOP_RATIO(
            edges.added.sparkSession
        )
        self.has_few_changes = num_changes <= self._most_links

    def links(self, edges: DataFrame) -> DataFrame:
        valid_edges = edges.withColumn("weight", expr(self._weight)).where(
            f"{HAS_ENDPOINTS} AND {ROUTABLE_WEIGHT}"
        )
        return valid_edges.selectExpr(
            *(f"{column} AS {role}" for role, column in self._ends.items()), "weight"
        )

    def values(self, where: str = "true") -> DataFrame:
        return self._stored(where).toDF("node", "held")

    def valued(self, edges: DataFrame) -> DataFrame:
        """Return the edges as links, with the stored values of the node (`distance`) and the neighbour (`held`)."""
        links = snapshot(self.links(edges))
        if links.rows > self._most_links:
            raise _RepairLimitExceeded
        endpoints = replace(
            links.select("explode(array(node, neighbour)) AS node"), rows=2 * links.rows
        )
        values = snapshot(fetch_by_keys(self.values, "node", endpoints))
        lookups = {
            "node": values.select("node", "held AS distance"),
            "neighbour": values.select("node AS neighbour", "held"),
        }
        return lookup_join(links, lookups, "left")

    def at(self, role: str, nodes: Snapshot) -> DataFrame:
        """Return the `valued` links whose `role` endpoint (`node` or `neighbour`) is in `nodes`."""
        column = self._ends[role]
        return self.valued(
            self.edges.rows_with(column, nodes.select(f"node AS {column}"))
        )


def _find_changed_values(graph: _RevisedGraph, origin: str) -> DataFrame:
    try:
        updated = (
            _repair_incrementally(graph, origin)
            if graph.has_few_changes
            else _recompute_all(graph, origin)
        )
    except _RepairLimitExceeded:
        updated = _recompute_all(graph, origin)
    return updated.where("distance IS DISTINCT FROM held").select("node", "distance")


def _recompute_all(graph: _RevisedGraph, origin: str) -> DataFrame:
    """Return `(node, held, distance)` for all nodes, recomputed from scratch."""
    with Network(graph.links(graph.edges.table), in_place=True) as network:
        distances = network.settle(
            network.seed("0D AS distance", where=f"node = {origin}"), MIN_DISTANCE_RULE
        )
    return distances.df.join(graph.values(), "node", "full")


def _repair_incrementally(graph: _RevisedGraph, origin: str) -> DataFrame:
    """Return `(node, held, distance)` for the nodes affected by the changes."""
    removed = graph.valued(graph.edges.removed)
    added = graph.valued(graph.edges.added)
    # The origin has a value only while it has at least one incident link.
    touches_origin = f"{origin} IN (node, neighbour)"
    if (
        affected_origin := snapshot(
            removed.where(touches_origin).selectExpr(f"{origin} AS node")
        )
    ).rows:
        if all(
            graph.at(role, affected_origin).isEmpty() for role in ("neighbour", "node")
        ):
            raise _RepairLimitExceeded
    invalid = _find_invalidated_nodes(
        graph,
        removed,
        f"distance + weight <= held AND neighbour NOT IN (node, {origin})",
    )

    seed_links = (
        added.unionByName(graph.at("neighbour", invalid)) if invalid.rows else added
    )
    relax_cols = ("neighbour AS node", "held", "distance + weight AS distance")
    candidates = lookup_join(
        seed_links, {"node": invalid.select("node")}, "left_anti"
    ).selectExpr(*relax_cols)
    candidates = candidates.union(
        added.where(touches_origin).selectExpr(
            origin, f"IF(node = {origin}, distance, held)", "0D"
        )
    )
    updated = invalid.df.selectExpr("node", "held", "double(NULL) AS distance")
    while True:
        state = snapshot(
            updated.selectExpr("*", "true AS own")
            .union(candidates.selectExpr("*", "false"))
            .groupBy("node", "held")
            .agg(
                expr("max(own) AS known"),
                expr("min(IF(own, distance, NULL)) AS own"),
                F.min("distance"),
            )
            .toDF("node", "held", "known", "own", "best")
            .selectExpr(
                "*", "nvl(best < IF(known, own, held), best IS NOT NULL) AS active"
            )
            .where("known OR active")
            .selectExpr("node", "held", "best AS distance", "active"),
            active="count_if(active)",
        )
        updated = state.df.drop("active")
        if not state.metrics["active"]:
            return updated
        active = replace(
            state.where("active").select("node", "distance"),
            rows=state.metrics["active"],
        )
        candidates = lookup_join(
            graph.at("node", active).drop("distance"), {"node": active}
        ).selectExpr(*relax_cols)


def _find_invalidated_nodes(
    graph: _RevisedGraph, removed_links: DataFrame, support_predicate: str
) -> Snapshot:
    """Return `(node, held)` for the stored values that the removed links invalidate."""

    def find_dependent_nodes(links: DataFrame) -> Snapshot:
        return snapshot(
            links.where(support_predicate)
            .selectExpr("neighbour AS node", "held")
            .distinct()
        )

    candidates = find_dependent_nodes(removed_links)
    invalid = replace(candidates.where("false"), rows=0)
    while candidates.rows:
        supports = graph.at("neighbour", candidates).where(
            f"{support_predicate} AND distance < held"
        )
        valid = (
            lookup_join(supports, {"node": invalid.select("node")}, "left_anti")
            .select("neighbour")
            .distinct()
        )
        newly_invalid = candidates.df.join(
            invalid.df.select("node").union(valid), "node", "left_anti"
        )
        merged = snapshot(
            newly_invalid.selectExpr("*", "true AS fresh").union(
                invalid.df.selectExpr("*", "false")
            )
        )
        if merged.rows == invalid.rows:
            break
        candidates = find_dependent_nodes(
            graph.at(
                "node", replace(merged.where("fresh"), rows=merged.rows - invalid.rows)
            )
        )
        invalid = merged.select("node", "held")
    return invalid
