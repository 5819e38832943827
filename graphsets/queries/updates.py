"""Queries that merge change feeds into tables and incrementally refresh materialized results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.sets import sorted_set
from graphsets.jobs.merges import UpsertTable
from graphsets.jobs.refreshes import (
    MaterializedDistances,
    MaterializedMeans,
    MaterializedPairs,
)
from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import (
    BASE_NODE,
    CHANGED_EDGES_CTE,
    CHANGED_RECORDS_CTE,
    GRAPH_CTES,
    SORTED_TOKENS_SQL,
    THRESHOLD,
    distances_cte,
    elements_cte,
    graph_edges,
    overlaps_cte,
)
from graphsets.sources.datasets import SCHEMAS, read_table
from graphsets.sources.replay import split_into_batches


def _merge_change_feed(
    spark: SparkSession, data_dir: str, name: str, feed: str, key: str
) -> DataFrame:
    table = UpsertTable(spark, create_work_folder(spark, name), SCHEMAS[name], key)
    table.start(read_table(spark, data_dir, name))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, feed), "received_at", count=2
    ):
        table.merge(batch_df)
    return table.read()


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edge change feed in batches and return the updated edge table."""
    return _merge_change_feed(spark, data_dir, "graph_edges", "edge_changes", "edge_id")


EDGE_CHANGES_MERGE_SQL = f"WITH {CHANGED_EDGES_CTE} SELECT * FROM changed_edges"


def set_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the set change feed in batches and return the updated records as sorted sets."""
    merged_df = _merge_change_feed(
        spark, data_dir, "set_records", "set_changes", "record_id"
    )
    return merged_df.selectExpr("record_id", f"{sorted_set('tokens')} AS tokens")


SET_CHANGES_MERGE_SQL = f"""
WITH {CHANGED_RECORDS_CTE} SELECT record_id, {SORTED_TOKENS_SQL} AS tokens FROM changed_records"""


def mean_in_weight_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized mean incoming weights from the edge changes and return them."""
    edges_df = graph_edges(spark, data_dir)
    means_view = MaterializedMeans(spark, create_work_folder(spark, "means"))
    means_view.build(edges_df)
    means_view.refresh(read_table(spark, data_dir, "edge_changes"))
    return means_view.read()


MEAN_IN_WEIGHT_REFRESH_SQL = f"""
WITH {CHANGED_EDGES_CTE}
SELECT dst AS node, count(*) AS in_count, avg(weight) AS avg_weight
FROM changed_edges WHERE dst IS NOT NULL AND isfinite(weight) GROUP BY dst"""


def distances_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance to the base node before and after an incremental refresh from the edge changes."""
    edges_df = graph_edges(spark, data_dir)
    distances_view = MaterializedDistances(
        spark, create_work_folder(spark, "distances"), BASE_NODE
    )
    distances_view.build(edges_df)
    return distances_view.refresh(read_table(spark, data_dir, "edge_changes"))


DISTANCES_REFRESH_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {CHANGED_EDGES_CTE},
new_links AS MATERIALIZED (
  FROM changed_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight >= 0),
{distances_cte("earlier")}, {distances_cte("later", "new_links")}
SELECT node, earlier.distance AS old_distance, later.distance AS new_distance
FROM earlier FULL JOIN later USING (node)"""


def similarity_pairs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized similar pairs from the record changes and return those added, removed or rescored."""
    records_df = read_table(spark, data_dir, "set_records")
    pairs_view = MaterializedPairs(spark, create_work_folder(spark, "pairs"), THRESHOLD)
    pairs_view.build(records_df)
    return pairs_view.refresh(read_table(spark, data_dir, "set_changes"))


SIMILARITY_PAIRS_REFRESH_SQL = f"""
WITH {CHANGED_RECORDS_CTE}, {elements_cte("old_elements")}, {elements_cte("new_elements", "changed_records")},
{overlaps_cte("old_pairs", "old_elements")}, {overlaps_cte("new_pairs", "new_elements")}
SELECT id_a, id_b,
       CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed' ELSE 'rescored' END
         AS pair_change,
       old_similarity, new_similarity
FROM (SELECT id_a, id_b, similarity AS old_similarity FROM old_pairs WHERE similarity >= {THRESHOLD})
FULL JOIN (SELECT id_a, id_b, similarity AS new_similarity FROM new_pairs WHERE similarity >= {THRESHOLD})
  USING (id_a, id_b)
WHERE old_similarity IS DISTINCT FROM new_similarity"""
