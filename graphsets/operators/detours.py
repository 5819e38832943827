"""Detours: two-hop paths `src -> via -> dst` for which a direct edge `src -> dst` also exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.weights import TOLERANCE
from graphsets.operators.edges import build_simple_graph
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.scratch import Snapshot, snapshot


def dominated_links(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, weight, detour_weight, via)` for edges that weigh more than their shortest detour.

    No shortest path uses these edges, so they can all be removed without changing any distance.
    """
    links = snapshot(build_simple_graph(edges).drop("edge_count"))
    return (
        find_detours(links, lighter_only=True)
        .groupBy("src", "dst", "weight")
        .agg(expr("min(struct(detour_weight, via)) AS detour"))
        .select("src", "dst", "weight", "detour.*")
    )


def find_detours(links: Snapshot, lighter_only: bool = False) -> DataFrame:
    """Return `(src, dst, weight, via, detour_weight)` for each detour in distinct edges without self-loops.

    Joining each node's incoming and outgoing edges would be quadratic at high-degree nodes. Instead, each
    edge generates candidates at its lower-degree endpoint and looks up the closing edge, as in standard
    O(m^1.5) triangle enumeration. With `lighter_only`, most candidates are pruned early by weight.
    """

    def weight_filter_sql(detour_weight: str) -> str:
        return f"weight - ({detour_weight}) > {TOLERANCE}" if lighter_only else "true"

    endpoints_sql = """array(struct(struct(src AS node, true AS leaving) AS corner, dst AS via),
                         struct(struct(dst AS node, false AS leaving) AS corner, src AS via))"""
    incident_edges = links.df.selectExpr(f"inline({endpoints_sql})", "weight AS leg")
    endpoint_stats = snapshot(
        incident_edges.groupBy("corner").agg(
            expr("count(*) AS legs"), expr("min(leg) AS lightest")
        )
    )
    out_stats = endpoint_stats.where("corner.leaving").select(
        "corner.node AS src", "legs AS exits", "lightest AS lightest_exit"
    )
    in_stats = endpoint_stats.where("NOT corner.leaving").select(
        "corner.node AS dst", "legs AS entries", "lightest AS lightest_entry"
    )
    keyed_edges = snapshot(
        lookup_join(links.df, {"src": out_stats, "dst": in_stats})
        .where(weight_filter_sql("lightest_exit + lightest_entry"))
        .selectExpr(
            *links.df.columns,
            "struct(IF(exits <= entries, src, dst) AS node, exits <= entries AS leaving) AS corner",
            "IF(exits <= entries, lightest_entry, lightest_exit) AS lightest_other_leg",
        )
    )
    candidates = (
        tiled_join(keyed_edges.df, incident_edges, "corner")
        .where(
            f"via <> src AND via <> dst AND {weight_filter_sql('leg + lightest_other_leg')}"
        )
        .selectExpr(
            *links.df.columns,
            "via",
            "leg",
            "IF(corner.leaving, via, src) AS other_src",
            "IF(corner.leaving, dst, via) AS other_dst",
        )
    )
    closing_edges = links.select(
        "src AS other_src", "dst AS other_dst", "weight AS other_leg"
    )
    return (
        lookup_join(candidates, {("other_src", "other_dst"): closing_edges})
        .where(weight_filter_sql("leg + other_leg"))
        .selectExpr("src", "dst", "weight", "via", "leg + other_leg AS detour_weight")
    )
