"""Distance, shortest path and route request queries on the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.jobs.publish import (
    publish_landmark_distances,
    publish_node_report,
    publish_routing_table,
)
from graphsets.jobs.resumable import ResumableRoutes
from graphsets.operators import alternatives, distances, requests, routes
from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import (
    BASE_NODE,
    BASE_NODE_SQL,
    GRAPH_CTES,
    anchors_sql,
    distances_cte,
    graph_edges,
    hops_cte,
    read_routable_edges,
    with_path_text,
)
from graphsets.sources.datasets import read_anchor_table, read_anchors, read_table

_REQUESTS_CTE = "requests AS (SELECT DISTINCT request_id, src, dst FROM route_requests)"
_REVERSED_CTE = "reversed AS (SELECT dst AS src, src AS dst, weight FROM links)"


def route_ctes(links: str = "links", targets: str = BASE_NODE_SQL) -> str:
    """Build CTEs ending in `routes(target, node, distance, ids, route_count)`.

    The CTEs enumerate the shortest paths with the fewest edges and select the lexicographically smallest.
    """
    return f"""
{distances_cte("shortest", links, targets)},
tight AS (
  SELECT head.target, link.src, link.dst
  FROM {links} link JOIN shortest head ON head.node = link.dst
  JOIN shortest tail ON tail.node = link.src AND tail.target = head.target
  WHERE link.weight + head.distance - tail.distance <= 1e-9),
fewest(target, node, edge_count) USING KEY (target, node) AS (
  SELECT target, node, 0 FROM shortest WHERE node = target
  UNION ALL
  SELECT DISTINCT new.target, tight.src, new.edge_count + 1
  FROM fewest new JOIN tight ON tight.target = new.target AND tight.dst = new.node
  ANTI JOIN recurring.fewest known ON known.target = new.target AND known.node = tight.src),
walks(target, node, ids) AS (
  SELECT target, node, [node] FROM shortest WHERE node = target
  UNION ALL
  SELECT walks.target, tight.src, list_prepend(tight.src, ids)
  FROM walks JOIN tight ON tight.target = walks.target AND tight.dst = walks.node
  JOIN fewest ON fewest.target = walks.target AND fewest.node = tight.src AND edge_count = len(ids)),
routes AS (
  SELECT target, node, distance, min(ids) AS ids, count(*) AS route_count
  FROM walks JOIN shortest USING (target, node) GROUP BY target, node, distance)"""


ROUTE_COLUMNS_SQL = "node, distance, array_to_string(ids, '->') AS path"


def distances_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest weighted distance from each node to the base node."""
    return distances.distances_to(read_routable_edges(spark, data_dir), BASE_NODE)


DISTANCES_TO_TARGET_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances_cte('shortest')} SELECT node, distance FROM shortest"""


def shortest_paths_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance and shortest path to the base node, breaking ties deterministically."""
    return with_path_text(
        routes.shortest_paths_to(read_routable_edges(spark, data_dir), BASE_NODE)
    )


SHORTEST_PATHS_TO_TARGET_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {route_ctes()} SELECT {ROUTE_COLUMNS_SQL} FROM routes"


def shortest_routes_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths to node 1, stopping after three hops and resuming from the checkpoint if unfinished."""
    edges_df = read_routable_edges(spark, data_dir)
    state_dir = create_work_folder(spark, "route_state")
    output_dir = create_work_folder(spark, "routes")
    finished = ResumableRoutes(spark, state_dir, output_dir, target=1).run(
        edges_df, max_hops=3
    )
    resumed_job = ResumableRoutes(spark, state_dir, output_dir, target=1)
    if not finished:
        resumed_job.run(edges_df)
    return with_path_text(resumed_job.routes.read())


SHORTEST_ROUTES_RESTART_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {route_ctes(targets="(SELECT 1::BIGINT AS node)")}
SELECT {ROUTE_COLUMNS_SQL} FROM routes"""


def tied_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's shortest paths to the base node that tie for the fewest edges."""
    return routes.tied_route_counts(read_routable_edges(spark, data_dir), BASE_NODE)


TIED_ROUTE_COUNTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {route_ctes()}
SELECT node, distance, len(ids) - 1 AS edge_count, route_count::DOUBLE AS route_count FROM routes"""


def routing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the distance and next hop from each node to each configured target."""
    targets = read_anchors(spark, data_dir, "target")
    return publish_routing_table(
        read_routable_edges(spark, data_dir),
        targets,
        create_work_folder(spark, "routing_table"),
    ).read()


ROUTING_TABLE_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {route_ctes(targets=anchors_sql("target"))}
SELECT target, node, distance, ids[2] AS next_hop FROM routes"""


def nearest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's nearest configured target by weighted distance."""
    return distances.nearest_target(
        read_routable_edges(spark, data_dir),
        read_anchor_table(spark, data_dir, "target"),
    )


def round_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbound, inbound and round-trip distances between the base node and each node."""
    return distances.round_trip_distances(
        read_routable_edges(spark, data_dir), BASE_NODE
    )


ROUND_TRIP_DISTANCES_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {_REVERSED_CTE}, {distances_cte("there", "reversed")}, {distances_cte("back")}
SELECT node, there.distance AS outbound, back.distance AS inbound, outbound + inbound AS round_trip
FROM there FULL JOIN back USING (node)"""


def hop_limited_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's shortest distance to the base node for each hop limit from 1 to 5."""
    return distances.hop_limited_distances(
        read_routable_edges(spark, data_dir), BASE_NODE, max_edges=5
    )


HOP_LIMITED_DISTANCES_SQL = f"""
WITH RECURSIVE {GRAPH_CTES},
exactly(node, edge_count, distance) AS (
  SELECT node, 0, 0::DOUBLE FROM {BASE_NODE_SQL} WHERE node IN (SELECT src FROM links UNION SELECT dst FROM links)
  UNION ALL
  SELECT src, edge_count + 1, min(distance + weight)
  FROM exactly JOIN links ON dst = node WHERE edge_count < 5 GROUP BY src, edge_count)
SELECT node, max_edges, min(distance) AS distance
FROM exactly JOIN range(1, 6) limits(max_edges) ON edge_count <= max_edges GROUP BY node, max_edges"""


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes left with a longer path, or no path, to the base node when the closed nodes are removed."""
    closed_nodes_df = read_anchor_table(spark, data_dir, "closed")
    return distances.closure_impact(
        read_routable_edges(spark, data_dir), BASE_NODE, closed_nodes_df
    )


CLOSURE_IMPACT_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, closed AS {anchors_sql("closed")},
open_links AS (SELECT * FROM links WHERE src NOT IN (FROM closed) AND dst NOT IN (FROM closed)),
{distances_cte("with_all")}, {distances_cte("without_closed", "open_links")}
SELECT node, with_all.distance AS distance_before, without_closed.distance AS distance_after
FROM with_all LEFT JOIN without_closed USING (node)
WHERE node <> with_all.target AND node NOT IN (FROM closed)
  AND (distance_after IS NULL OR distance_after - distance_before > 1e-6)"""


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three shortest simple paths from each configured source to the base node."""
    sources = read_anchors(spark, data_dir, "source")
    return with_path_text(
        alternatives.alternative_routes(
            read_routable_edges(spark, data_dir), sources, BASE_NODE, count=3
        )
    )


def node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each node's mean weights, distance to the base node and hop count from it."""
    output_dir = create_work_folder(spark, "node_report")
    return publish_node_report(
        graph_edges(spark, data_dir),
        source=BASE_NODE,
        target=BASE_NODE,
        output=output_dir,
    ).read()


NODE_REPORT_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances_cte("shortest")}, {hops_cte("reached")},
weighed AS (SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight))
SELECT node, avg_in_weight, avg_out_weight, IF(node = {BASE_NODE}, 0, distance) AS distance, hops
FROM nodes
LEFT JOIN (SELECT dst AS node, avg(weight) AS avg_in_weight FROM weighed GROUP BY dst) USING (node)
LEFT JOIN (SELECT src AS node, avg(weight) AS avg_out_weight FROM weighed GROUP BY src) USING (node)
LEFT JOIN shortest USING (node) LEFT JOIN reached USING (node)"""


def route_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and path for each request, or a status explaining why it could not be routed."""
    requests_df = read_table(spark, data_dir, "route_requests")
    targets = read_anchors(spark, data_dir, "target")
    return with_path_text(
        requests.answer_requests(
            requests_df, read_routable_edges(spark, data_dir), targets
        )
    )


ROUTE_REQUEST_ANSWERS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {_REQUESTS_CTE}, {route_ctes(targets=anchors_sql("target"))}
SELECT request_id,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'invalid' WHEN dst NOT IN {anchors_sql("target")} THEN 'not_served'
            WHEN ids IS NULL THEN 'no_route' ELSE 'ok' END AS status,
       distance, array_to_string(ids, '->') AS path
FROM requests LEFT JOIN routes ON node = src AND target = dst"""


def route_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests routed over each edge on their shortest path to the base node."""
    return requests.link_load(
        read_table(spark, data_dir, "route_requests"),
        read_routable_edges(spark, data_dir),
        BASE_NODE,
    )


ROUTE_LINK_LOAD_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {_REQUESTS_CTE}, {route_ctes()}
SELECT ids[step] AS src, ids[step + 1] AS dst, count(*) AS requests
FROM (SELECT ids, unnest(range(1, len(ids))) AS step FROM requests JOIN routes ON node = src AND target = dst)
GROUP BY ALL"""


def landmark_distance_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upper bound on each request's distance, using precomputed landmark distances."""
    landmarks = read_anchors(spark, data_dir, "landmark")
    landmark_table = publish_landmark_distances(
        read_routable_edges(spark, data_dir),
        landmarks,
        create_work_folder(spark, "landmarks"),
    )
    return requests.landmark_bounds(
        read_table(spark, data_dir, "route_requests"), landmark_table.read()
    )


LANDMARK_DISTANCE_ESTIMATES_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {_REQUESTS_CTE}, {_REVERSED_CTE},
{distances_cte("there", targets=anchors_sql("landmark"))},
{distances_cte("onwards", "reversed", anchors_sql("landmark"))}
SELECT request_id,
       min(IF(src = dst AND src IN (SELECT src FROM links UNION SELECT dst FROM links),
              0, there.distance + onwards.distance)) AS upper_bound
FROM requests LEFT JOIN there ON there.node = src
LEFT JOIN onwards ON onwards.node = dst AND onwards.target = there.target
GROUP BY request_id"""
