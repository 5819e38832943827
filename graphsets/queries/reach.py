"""Reachability and connectivity queries on the edge table, ignoring edge weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.operators import components, neighbourhoods, pair_reach, reach
from graphsets.queries.common import (
    BASE_NODE,
    GRAPH_CTES,
    anchors_sql,
    graph_edges,
    hops_cte,
)
from graphsets.sources.datasets import read_anchors, read_table


def hops_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from the base node to each reachable node."""
    return reach.hops_from(graph_edges(spark, data_dir), BASE_NODE)


HOPS_FROM_SOURCE_SQL = (
    f"WITH RECURSIVE {GRAPH_CTES}, {hops_cte('reached')} SELECT node, hops FROM reached"
)


def reachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes reachable from the base node, including the base node itself."""
    return reach.reachable_from(graph_edges(spark, data_dir), BASE_NODE)


REACHABLE_NODES_SQL = f"SELECT node FROM ({HOPS_FROM_SOURCE_SQL})"


def reachable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes reachable from the base node, excluding the base node itself."""
    return reach.count_reachable(graph_edges(spark, data_dir), BASE_NODE)


REACHABLE_COUNT_SQL = (
    f"SELECT count(*) AS reachable FROM ({HOPS_FROM_SOURCE_SQL}) WHERE hops > 0"
)


def hop_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-hop and cumulative counts of nodes reachable from each configured source."""
    return reach.compute_hop_profile(
        graph_edges(spark, data_dir), read_anchors(spark, data_dir, "source")
    )


HOP_PROFILE_BY_SOURCE_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {hops_cte("reached", sources=anchors_sql("source"))}
SELECT source, hops, count(*) AS node_count,
       (sum(count(*)) OVER (PARTITION BY source ORDER BY hops) - 1)::BIGINT AS reachable
FROM reached GROUP BY source, hops"""


def reach_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node as upstream of the base node, downstream, both or neither."""
    return reach.reach_classes(graph_edges(spark, data_dir), BASE_NODE)


REACH_CLASSES_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, reversed AS (SELECT dst AS src, src AS dst FROM arcs),
{hops_cte("downstream")}, {hops_cte("upstream", "reversed")}
SELECT node, CASE WHEN downstream.hops + upstream.hops IS NOT NULL THEN 'both'
                  WHEN downstream.hops IS NOT NULL THEN 'downstream'
                  WHEN upstream.hops IS NOT NULL THEN 'upstream' ELSE 'neither' END AS reach_class
FROM nodes LEFT JOIN downstream USING (node) LEFT JOIN upstream USING (node)"""


def request_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's destination is reachable from its source."""
    return pair_reach.request_reachability(
        read_table(spark, data_dir, "route_requests"), graph_edges(spark, data_dir)
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components of the graph."""
    return components.weak_components(graph_edges(spark, data_dir))


def components_cte(nodes: str, edge_table: str) -> str:
    """Build CTEs ending in `components(node, component)`.

    Each node is labelled with the minimum node ID in its weakly connected component of `edge_table`.
    """
    return f"""
both_ways AS (SELECT src, dst FROM {edge_table} UNION SELECT dst, src FROM {edge_table}),
components(node, component) USING KEY (node) AS (
  SELECT node, node FROM {nodes}
  UNION ALL
  SELECT dst, min(new.component)
  FROM components new JOIN both_ways ON src = new.node JOIN recurring.components known ON known.node = dst
  WHERE new.component < known.component GROUP BY dst)"""


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {components_cte("nodes", "arcs")}
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM components"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components of the graph."""
    return components.strong_components(graph_edges(spark, data_dir))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other nodes are reachable from each node, within three hops and in total."""
    counts_df = neighbourhoods.approx_reach_counts(
        graph_edges(spark, data_dir), nearby_hops=3
    )
    return counts_df.withColumnRenamed("nearby", "within_three")


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of node pairs within each hop count from 1 to 12."""
    return neighbourhoods.approx_hop_plot(graph_edges(spark, data_dir), max_hops=12)
