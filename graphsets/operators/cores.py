"""K-core decomposition, ignoring edge direction, weights and duplicates.

A node's degree is an upper bound on its core number. So is the h-index of its neighbours' bounds:
the largest h such that h neighbours have a bound of at least h. Iterating this rule to convergence
gives the exact core numbers (Montresor, De Pellegrini and Miorandi, 2013), so all cores are computed
simultaneously.

Each node keeps a histogram (`tally`) of its neighbours' bounds, so only bounds that just decreased are
propagated. The histogram is aggregated on the map side and has one entry per distinct bound, which limits
its size to a small multiple of the square root of the edge count, even for high-degree nodes.

When few bounds decrease in an iteration, only deltas are materialized and the histograms are not
rewritten. Only nodes that receive a delta are recomputed, and the deltas are compacted periodically.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.operators.edges import count_neighbours, to_undirected
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import SPARSE_HOP_RATIO, Setting

SPARSE_ROUND_NODES = Setting("spark.graphsets.sparseRoundNodes", 200_000)
"""Minimum node count at which skipping the histogram rewrite justifies a sparse round's extra Spark jobs."""

_BYTES_PER_BOUND_UPDATE = 40
_MAX_SPARSE_ROUNDS = 12

_H_INDEX_SQL = """aggregate(
    tally,
    struct(0L AS seen, 0L AS best),
    (above, entry) -> struct(above.seen + entry.neighbours AS seen,
                             greatest(above.best, least(entry.level, above.seen + entry.neighbours)) AS best),
    above -> above.best)"""


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return `(node, core_number)`: the largest k such that the node is in a subgraph of minimum degree k.

    The result is exact. Edges with a null endpoint are ignored, and a node with only self-loops gets 0.
    Updates propagate one hop per iteration, so a dangling chain takes as many iterations as it has edges.
    """
    undirected_edges = snapshot(to_undirected(edges))
    degrees = snapshot(count_neighbours(undirected_edges.df))
    links = undirected_edges.df.where("src <> dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    neighbour_bounds = lookup_join(links, {"node": degrees}).selectExpr(
        "neighbour", "neighbours", "1L", "bigint(NULL)"
    )
    own_bounds = degrees.df.selectExpr(
        "node", "neighbours", "0L", "neighbours AS bound"
    )
    state = latest = _snapshot_bounds(
        _tighten_bounds(neighbour_bounds.union(own_bounds))
    )
    delta_log: list[Snapshot] = []
    while latest.metrics["fallen"] or delta_log:
        stale_snapshots = [] if latest is state else [latest]
        if len(delta_log) < _MAX_SPARSE_ROUNDS and _is_sparse(latest, state.rows):
            delta_log.append(snapshot(_build_tally_deltas(latest, links)))
            affected_entries = lookup_join(
                _get_current_tally_entries(state, delta_log),
                {"node": delta_log[-1].select("node")},
                "left_semi",
            )
            latest = _snapshot_bounds(
                _tighten_bounds(affected_entries)
                .where("bound < previous")
                .drop("tally")
            )
        else:
            stale_snapshots += [state, *delta_log]
            state = latest = _snapshot_bounds(
                _tighten_bounds(
                    _get_current_tally_entries(state, delta_log).union(
                        _build_tally_deltas(latest, links)
                    )
                )
            )
            delta_log = []
        for stale in stale_snapshots:
            stale.release()
    undirected_edges.release()
    degrees.release()
    return state.df.selectExpr("node", "bound AS core_number")


def _is_sparse(latest: Snapshot, node_count: int) -> bool:
    spark = latest.df.sparkSession
    return (
        node_count >= SPARSE_ROUND_NODES(spark)
        and 0 < latest.metrics["fallen"] * SPARSE_HOP_RATIO(spark) <= node_count
    )


def _snapshot_bounds(bounds: DataFrame) -> Snapshot:
    return snapshot(bounds, fallen="count_if(bound < previous)")


def _tighten_bounds(entries: DataFrame) -> DataFrame:
    """Compute `(node, tally, previous, bound)` from histogram entries `(node, level, neighbours, bound or null)`."""
    level_counts = (
        entries.toDF("node", "level", "neighbours", "previous")
        .groupBy("node", "level")
        .agg(expr("sum(neighbours) AS neighbours"), expr("min(previous) AS previous"))
        .where("neighbours <> 0 OR level = previous")
    )
    histograms = level_counts.groupBy("node").agg(
        expr("sort_array(collect_list(struct(level, neighbours)), false) AS tally"),
        expr("min(previous) AS previous"),
    )
    return histograms.selectExpr("*", f"{_H_INDEX_SQL} AS bound")


def _get_current_tally_entries(state: Snapshot, delta_log: list[Snapshot]) -> DataFrame:
    """Return the exploded histogram entries unioned with their pending deltas.

    Levels above a node's own bound are equivalent for that node, so they are capped at the bound.
    """
    exploded_df = state.df.selectExpr("node", "bound", "inline(tally)")
    entries = exploded_df.selectExpr(
        "node", "least(level, bound) AS level", "neighbours", "bound"
    )
    return reduce(DataFrame.union, (deltas.df for deltas in delta_log), entries)


def _build_tally_deltas(state: Snapshot, links: DataFrame) -> DataFrame:
    """Build entries that record each decreased bound and move its node to that level in neighbours' histograms."""
    updated_count = state.metrics["fallen"]
    updated_nodes = state.where("bound < previous").select("node", "previous", "bound")
    messages = fan_out(
        replace(
            updated_nodes,
            rows=updated_count,
            bytes=updated_count * _BYTES_PER_BOUND_UPDATE,
        ),
        links,
        "node",
    )
    neighbour_deltas = messages.selectExpr(
        "neighbour", "stack(2, previous, -1L, bound, 1L)", "bigint(NULL)"
    )
    return updated_nodes.df.selectExpr(
        "node", "bound AS level", "0L AS neighbours", "bound"
    ).union(neighbour_deltas)
