"""Queries that backfill the streaming jobs from the archived feeds.

Each feed is written to an input directory in several batches. After each batch, the job resumes
from its checkpoint, processes all available data and stops, as it would in a scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import (
    BASE_NODE,
    CHANGED_EDGES_CTE,
    EDGE_LINE_CTES,
    GRAPH_CTES,
    THRESHOLD,
    anchors_sql,
    distances_cte,
    elements_cte,
    graph_edges,
    hops_cte,
    overlaps_cte,
    read_routable_edges,
)
from graphsets.queries.similarity import UPSERTS_CTE
from graphsets.sources.datasets import (
    SCHEMAS,
    read_anchors,
    read_set_records,
    read_table,
)
from graphsets.sources.replay import split_into_batches, restore_text_files
from graphsets.sources.text import stream_lines
from graphsets.streaming.base import StreamJob
from graphsets.streaming.edges import (
    DailyOutWeightStream,
    EdgeUpsertStream,
    HopsFromSourceStream,
    MeanInWeightStream,
    RouteDemandStream,
)
from graphsets.streaming.sets import BestMatchStream, RecentPairsStream

_BATCHES = 3


def _run_backfill(
    job: StreamJob, data_dir: str, feed_name: str, order: str = "received_at"
) -> DataFrame:
    input_dir = create_work_folder(job.spark, feed_name)
    for batch_df in split_into_batches(
        read_table(job.spark, data_dir, feed_name), order, _BATCHES
    ):
        batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(job.spark.readStream.schema(SCHEMAS[feed_name]).parquet(input_dir))
    return job.result()


def stream_mean_in_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean incoming weight after streaming all edge files."""
    job = MeanInWeightStream(spark, create_work_folder(spark, "means"))
    input_dir = create_work_folder(spark, "edge_files")
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "edge_lines"), "line_id", _BATCHES
    ):
        restore_text_files(batch_df, input_dir)
        job.catch_up(stream_lines(spark, input_dir))
    return job.result()


STREAM_MEAN_IN_WEIGHT_SQL = f"""
WITH {EDGE_LINE_CTES}
SELECT dst AS node, count(*) AS in_count, avg(weight) AS avg_weight FROM good_edges GROUP BY dst"""


def stream_daily_out_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean outgoing weight per day, excluding late-arriving edge changes."""
    return _run_backfill(
        DailyOutWeightStream(spark, create_work_folder(spark, "daily_weights")),
        data_dir,
        "edge_changes",
    )


STREAM_DAILY_OUT_WEIGHT_SQL = """
SELECT changed_at::DATE AS event_date, src AS node, count(*) AS change_count, avg(weight) AS avg_weight
FROM (SELECT DISTINCT * FROM edge_changes)
WHERE change_type <> 'delete' AND src IS NOT NULL AND isfinite(weight) AND received_at <= changed_at + INTERVAL 1 HOUR
GROUP BY event_date, src"""


def stream_edge_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each edge in the change feed."""
    return _run_backfill(
        EdgeUpsertStream(spark, create_work_folder(spark, "edge_upserts")),
        data_dir,
        "edge_changes",
    )


STREAM_EDGE_UPSERTS_SQL = """
SELECT edge_id, change_id, change_type = 'delete' AS deleted, src, dst, weight FROM edge_changes
QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1"""


def stream_hops_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop counts from the base node after streaming all edge changes."""
    job = HopsFromSourceStream(spark, create_work_folder(spark, "hops"), BASE_NODE)
    job.initialize(graph_edges(spark, data_dir))
    return _run_backfill(job, data_dir, "edge_changes")


STREAM_HOPS_FROM_SOURCE_SQL = f"""
WITH RECURSIVE {CHANGED_EDGES_CTE},
arcs AS MATERIALIZED (SELECT src, dst FROM changed_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
{hops_cte("reached")}
SELECT node, hops FROM reached"""


def stream_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly request count, routed request count and mean distance for each configured target."""
    job = RouteDemandStream(
        spark,
        create_work_folder(spark, "route_demand"),
        read_anchors(spark, data_dir, "target"),
    )
    job.initialize(read_routable_edges(spark, data_dir))
    return _run_backfill(job, data_dir, "route_requests", order="request_id")


STREAM_ROUTE_DEMAND_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances_cte("shortest", targets=anchors_sql("target"))}
SELECT dst AS target, requested_at::DATE AS event_date, hour(requested_at) AS event_hour,
       count(*) AS requests, count(distance) AS routed, avg(distance) AS avg_distance
FROM (SELECT DISTINCT * FROM route_requests) LEFT JOIN shortest ON node = src AND shortest.target = dst
WHERE dst IN {anchors_sql("target")}
GROUP BY dst, event_date, event_hour"""


def stream_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar stored record for each upsert in the change feed."""
    job = BestMatchStream(spark, create_work_folder(spark, "best_matches"))
    job.initialize(read_set_records(spark, data_dir), THRESHOLD)
    return _run_backfill(job, data_dir, "set_changes")


STREAM_BEST_MATCH_SQL = f"""
WITH {UPSERTS_CTE}, {elements_cte("incoming", "upserts", "change_id")}, {elements_cte("elements")},
{overlaps_cte("pairs", "incoming", "elements", "true")}
SELECT change_id, count(id_b) AS match_count, first(id_b ORDER BY similarity DESC, id_b) AS best_id,
       max(similarity) AS best_similarity
FROM upserts LEFT JOIN (FROM pairs WHERE similarity >= {THRESHOLD}) ON id_a = change_id AND id_b <> record_id
GROUP BY change_id"""


def stream_recent_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of similar records upserted within one hour of each other in event time."""
    job = RecentPairsStream(
        spark, create_work_folder(spark, "recent_pairs"), THRESHOLD, window_seconds=3600
    )
    return _run_backfill(job, data_dir, "set_changes")


STREAM_RECENT_SIMILAR_PAIRS_SQL = f"""
WITH {UPSERTS_CTE}, {elements_cte("elements", "upserts", "change_id")}, {overlaps_cte("pairs")}
SELECT id_a AS change_a, id_b AS change_b, similarity
FROM pairs JOIN upserts a ON a.change_id = id_a JOIN upserts b ON b.change_id = id_b
WHERE similarity >= {THRESHOLD} AND a.record_id <> b.record_id
  AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 3600 * 1000000::BIGINT"""
