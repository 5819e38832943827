"""Aggregation, profiling and data quality queries on the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.weights import FINITE_WEIGHT
from graphsets.jobs.publish import publish_simple_graph
from graphsets.operators import detours, edges
from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import GRAPH_CTES, graph_edges, read_routable_edges


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nodes of the graph."""
    return edges.vertices(graph_edges(spark, data_dir))


VERTICES_SQL = f"WITH {GRAPH_CTES} SELECT node FROM nodes"


def avg_in_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weight of each node's incoming edges."""
    return edges.avg_in_weight(graph_edges(spark, data_dir))


AVG_IN_WEIGHT_SQL = """
SELECT dst AS node, avg(weight) AS avg_weight
FROM graph_edges WHERE dst IS NOT NULL AND isfinite(weight) GROUP BY dst"""


def avg_out_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weight of each node's outgoing edges."""
    return edges.avg_out_weight(graph_edges(spark, data_dir))


AVG_OUT_WEIGHT_SQL = """
SELECT src AS node, avg(weight) AS avg_weight
FROM graph_edges WHERE src IS NOT NULL AND isfinite(weight) GROUP BY src"""


def avg_out_weight_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with outgoing edges, sorted by mean outgoing weight in descending order."""
    return edges.sort_by_avg_out_weight(graph_edges(spark, data_dir))


AVG_OUT_WEIGHT_SORTED_SQL = f"{AVG_OUT_WEIGHT_SQL} ORDER BY avg_weight DESC, node"


def node_weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of each node's finite incoming and outgoing weights."""
    return edges.node_weight_profile(graph_edges(spark, data_dir).where(FINITE_WEIGHT))


NODE_WEIGHT_PROFILE_SQL = """
WITH used AS (SELECT * FROM graph_edges WHERE isfinite(weight))
SELECT node, coalesce(incoming.n, 0) AS in_count, incoming.mean AS avg_in_weight,
       coalesce(outgoing.n, 0) AS out_count, outgoing.mean AS avg_out_weight
FROM (SELECT dst AS node, count(*) AS n, avg(weight) AS mean FROM used GROUP BY dst) incoming
FULL JOIN (SELECT src AS node, count(*) AS n, avg(weight) AS mean FROM used GROUP BY src) outgoing USING (node)
WHERE node IS NOT NULL"""


def approx_in_edge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's incoming weight percentiles and number of distinct source nodes."""
    return edges.profile_in_edges(graph_edges(spark, data_dir))


def in_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's sorted incoming adjacency list in chunks of at most 1000 edges."""
    return edges.in_adjacency(graph_edges(spark, data_dir), chunk_size=1000)


IN_ADJACENCY_SQL = """
SELECT dst AS node, chunk, list({src: src, weight: weight} ORDER BY src, weight) AS in_edges
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src, weight) - 1) // 1000 AS chunk
      FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight))
GROUP BY dst, chunk"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes with each in-degree and out-degree."""
    return edges.degree_distribution(graph_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {GRAPH_CTES}
SELECT direction, degree, count(*) AS node_count
FROM (SELECT 'in' AS direction, count(src) AS degree FROM nodes LEFT JOIN graph_edges ON dst = node GROUP BY node
      UNION ALL
      SELECT 'out', count(dst) FROM nodes LEFT JOIN graph_edges ON src = node GROUP BY node)
GROUP BY direction, degree"""


def edge_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of data quality metrics for the edge table."""
    return edges.audit_edge_quality(graph_edges(spark, data_dir))


EDGE_QUALITY_AUDIT_SQL = f"""
WITH {GRAPH_CTES}, different AS (SELECT DISTINCT * FROM graph_edges)
SELECT count(*) AS total_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS null_endpoints,
       count(*) FILTER (weight IS NULL) AS null_weights,
       count(*) FILTER (NOT isfinite(weight)) AS non_finite_weights,
       count(*) FILTER (isfinite(weight) AND weight < 0) AS negative_weights,
       count(*) FILTER (weight = 0) AS zero_weights,
       count(*) FILTER (src = dst) AS self_loops,
       count(*) - (SELECT count(*) FROM different) AS repeated_rows,
       (SELECT count(*) - count(DISTINCT edge_id) FROM different) AS reused_ids,
       (SELECT count(*) FROM different SEMI JOIN arcs USING (src, dst)) - (SELECT count(*) FROM arcs) AS parallel_edges
FROM graph_edges"""


def simple_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the graph without self-loops or invalid rows, deduplicating parallel edges by minimum weight."""
    graph_table, _ = publish_simple_graph(
        graph_edges(spark, data_dir), create_work_folder(spark, "simple_graph")
    )
    return graph_table.read()


SIMPLE_GRAPH_BUILD_SQL = """
SELECT src, dst, min(weight) AS weight, count(*) AS edge_count
FROM graph_edges WHERE src <> dst AND isfinite(weight) AND weight >= 0 GROUP BY src, dst"""


def dominated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges for which a two-hop path has a lower total weight."""
    return detours.dominated_links(read_routable_edges(spark, data_dir))


DOMINATED_LINKS_SQL = f"""
WITH {GRAPH_CTES}, proper AS (SELECT * FROM links WHERE src <> dst)
SELECT direct.src, direct.dst, direct.weight, one.weight + two.weight AS detour_weight, one.dst AS via
FROM proper one JOIN proper two ON two.src = one.dst JOIN proper direct ON direct.src = one.src AND direct.dst = two.dst
WHERE direct.weight - detour_weight > 1e-9
QUALIFY row_number() OVER (PARTITION BY direct.src, direct.dst ORDER BY detour_weight, via) = 1"""
