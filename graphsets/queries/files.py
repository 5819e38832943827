"""Queries that run the text readers, writers, loaders and jobs on the archived input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.jobs import text_jobs
from graphsets.jobs.loads import EdgeListLoader, SetRecordsLoader
from graphsets.operators.audits import audit_edge_files, audit_set_files
from graphsets.operators.edges import avg_in_weight
from graphsets.operators.routes import shortest_paths_to
from graphsets.operators.similarity import similarity_join
from graphsets.plans.scratch import create_work_folder
from graphsets.queries.common import (
    BASE_NODE,
    EDGE_LINE_CTES,
    SET_LINE_CTES,
    THRESHOLD,
    elements_cte,
    graph_edges,
    hops_cte,
    overlaps_cte,
    read_routable_edges,
    materialize_text_files,
    with_path_text,
)
from graphsets.queries.edge_tables import AVG_IN_WEIGHT_SQL
from graphsets.queries.routes import (
    ROUTE_COLUMNS_SQL,
    SHORTEST_PATHS_TO_TARGET_SQL,
    route_ctes,
)
from graphsets.queries.similarity import SIMILARITY_JOIN_SQL
from graphsets.sources import results
from graphsets.sources.datasets import read_set_records, read_table
from graphsets.sources.text import read_edges, read_sets


def mean_in_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mean incoming weight job on the edge files and return its output."""
    output_dir = create_work_folder(spark, "mean_in_weight")
    text_jobs.mean_in_weight(
        spark, materialize_text_files(spark, data_dir, "edge_lines"), output_dir
    )
    return results.read_node_values(spark, output_dir)


MEAN_IN_WEIGHT_JOB_SQL = f"""
WITH {EDGE_LINE_CTES} SELECT dst AS node, avg(weight) AS avg_weight FROM good_edges GROUP BY dst"""


def mean_out_weight_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that ranks nodes by mean outgoing weight and return its output with line numbers."""
    output_dir = create_work_folder(spark, "ranking")
    text_jobs.mean_out_weight_ranking(
        spark, materialize_text_files(spark, data_dir, "edge_lines"), output_dir
    )
    return results.read_node_values(spark, output_dir, numbered=True)


def shortest_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shortest path job on the edge files and return the paths to the base node."""
    output_dir = create_work_folder(spark, "routes")
    text_jobs.shortest_routes(
        spark,
        materialize_text_files(spark, data_dir, "edge_lines"),
        output_dir,
        BASE_NODE,
    )
    return with_path_text(results.read_paths(spark, output_dir))


SHORTEST_ROUTES_JOB_SQL = f"""
WITH RECURSIVE {EDGE_LINE_CTES},
links AS MATERIALIZED (SELECT src, dst, min(weight) AS weight FROM good_edges WHERE weight >= 0 GROUP BY src, dst),
{route_ctes()}
SELECT {ROUTE_COLUMNS_SQL} FROM routes"""


def reachable_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reachability job on the edge files and return the number of nodes reachable from the base node."""
    input_dir = materialize_text_files(spark, data_dir, "edge_lines")
    rejects_dir = create_work_folder(spark, "rejected")
    reachable_count = text_jobs.reachable_count(
        spark, input_dir, BASE_NODE, rejects_path=rejects_dir
    )
    return spark.sql(
        "SELECT bigint(:count) AS reachable", args={"count": reachable_count}
    )


REACHABLE_COUNT_JOB_SQL = f"""
WITH RECURSIVE {EDGE_LINE_CTES}, arcs AS MATERIALIZED (SELECT src, dst FROM parsed_edges WHERE has_ends),
{hops_cte("reached")}
SELECT count(*) AS reachable FROM reached WHERE hops > 0"""


def set_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the set similarity job on the set files and return the similar pairs."""
    output_dir = create_work_folder(spark, "pairs")
    text_jobs.set_similarity(
        spark,
        materialize_text_files(spark, data_dir, "set_lines"),
        output_dir,
        THRESHOLD,
    )
    return results.read_pairs(spark, output_dir)


SET_SIMILARITY_JOB_SQL = f"""
WITH {SET_LINE_CTES}, {elements_cte("elements", "good_sets")}, {overlaps_cte("pairs")}
SELECT id_a, id_b, similarity FROM pairs WHERE similarity >= {THRESHOLD}"""


def edge_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid weighted edges from the edge files."""
    return read_edges(
        spark, materialize_text_files(spark, data_dir, "edge_lines"), strict=False
    )


EDGE_LIST_SCAN_SQL = (
    f"WITH {EDGE_LINE_CTES} SELECT edge_id, src, dst, weight FROM good_edges"
)


def edge_pair_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the endpoints of every weighted or unweighted edge from the edge files."""
    return read_edges(
        spark,
        materialize_text_files(spark, data_dir, "edge_lines"),
        weighted=False,
        strict=False,
    )


EDGE_PAIR_SCAN_SQL = (
    f"WITH {EDGE_LINE_CTES} SELECT src, dst FROM parsed_edges WHERE has_ends"
)


def set_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from the set files."""
    return read_sets(
        spark, materialize_text_files(spark, data_dir, "set_lines"), strict=False
    ).toDF("record_id", "tokens")


SET_RECORDS_SCAN_SQL = f"""
WITH {SET_LINE_CTES}
SELECT record_id, list_sort(list_distinct(flatten(list(tokens)))) AS tokens FROM good_sets GROUP BY record_id"""


def node_values_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table's mean incoming weights as text and read them back."""
    output_dir = create_work_folder(spark, "node_values")
    results.write_node_values(
        avg_in_weight(graph_edges(spark, data_dir)).orderBy("node"), output_dir
    )
    return results.read_node_values(spark, output_dir)


NODE_VALUES_SINK_SQL = AVG_IN_WEIGHT_SQL


def paths_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table's shortest paths to the base node as text and read them back."""
    output_dir = create_work_folder(spark, "paths")
    results.write_paths(
        shortest_paths_to(read_routable_edges(spark, data_dir), BASE_NODE), output_dir
    )
    return with_path_text(results.read_paths(spark, output_dir))


PATHS_SINK_SQL = SHORTEST_PATHS_TO_TARGET_SQL


def pairs_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the record table's similar pairs as text and read them back."""
    output_dir = create_work_folder(spark, "pairs")
    results.write_pairs(
        similarity_join(read_set_records(spark, data_dir), THRESHOLD), output_dir
    )
    return results.read_pairs(spark, output_dir)


PAIRS_SINK_SQL = SIMILARITY_JOIN_SQL


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-blank edge lines and return the union of the edge and quarantine tables."""
    loader = EdgeListLoader(spark, create_work_folder(spark, "edge_list"))
    loader.load(read_table(spark, data_dir, "edge_lines"))
    quarantined_df = loader.quarantine.read().selectExpr(
        "line_id", "'malformed' AS status"
    )
    return loader.edges.read().unionByName(quarantined_df, allowMissingColumns=True)


EDGE_LIST_LOAD_SQL = f"""
WITH {EDGE_LINE_CTES}
SELECT line_id, IF(weight IS NULL, 'unweighted', 'weighted') AS status, edge_id, src, dst, weight
FROM parsed_edges WHERE has_ends
UNION ALL BY NAME
SELECT line_id, 'malformed' AS status FROM parsed_edges WHERE NOT has_ends AND NOT blank"""


def set_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the set lines and return the resulting record table."""
    loader = SetRecordsLoader(spark, create_work_folder(spark, "set_records"))
    loader.load(read_table(spark, data_dir, "set_lines"))
    return loader.records.read().withColumnRenamed("id", "record_id")


SET_RECORDS_LOAD_SQL = f"""
WITH {SET_LINE_CTES}
SELECT record_id, list_sort(list_distinct(flatten(list(tokens)))) AS tokens, count(*) AS line_count
FROM good_sets GROUP BY record_id"""


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's valid, blank, malformed and duplicate lines, and report its first malformed line."""
    edge_audit_df = audit_edge_files(read_table(spark, data_dir, "edge_lines"))
    set_audit_df = audit_set_files(read_table(spark, data_dir, "set_lines"))
    return edge_audit_df.selectExpr("'edges' AS kind", "*").union(
        set_audit_df.selectExpr("'sets' AS kind", "*")
    )


INPUT_FILE_AUDIT_SQL = f"""
WITH {EDGE_LINE_CTES}, {SET_LINE_CTES}
SELECT kind, file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT good AND NOT blank) AS malformed_lines,
       good_lines - count(DISTINCT line_text) FILTER (good) AS repeated_lines,
       min(line_id) FILTER (NOT good AND NOT blank) AS first_malformed
FROM (SELECT 'edges' AS kind, file_name, line_id, line_text, blank, weight IS NOT NULL AS good FROM parsed_edges
      UNION ALL
      SELECT 'sets', file_name, line_id, line_text, blank, good FROM parsed_sets)
GROUP BY kind, file_name"""
