"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphsets.sources import folders

EDGES_SCHEMA = "edge_id BIGINT, src BIGINT, dst BIGINT, weight DOUBLE"
SET_RECORDS_SCHEMA = "record_id BIGINT, tokens ARRAY<BIGINT>"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
_CHANGE_METADATA_SCHEMA = "change_id BIGINT, change_type STRING, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"

SCHEMAS = {
    "graph_edges": EDGES_SCHEMA,
    "edge_lines": LINES_SCHEMA,
    "edge_changes": f"{_CHANGE_METADATA_SCHEMA}, {EDGES_SCHEMA}",
    "route_requests": "request_id BIGINT, src BIGINT, dst BIGINT, requested_at TIMESTAMP_NTZ",
    "anchor_nodes": "node BIGINT, role STRING",
    "set_records": SET_RECORDS_SCHEMA,
    "set_lines": LINES_SCHEMA,
    "set_changes": f"{_CHANGE_METADATA_SCHEMA}, {SET_RECORDS_SCHEMA}",
    "pair_reviews": "review_id BIGINT, id_a BIGINT, id_b BIGINT, is_match BOOLEAN",
    "documents": "doc_id BIGINT, text STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
}

MAX_ANCHORS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, selecting only the columns declared in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        folders.join_path(data_dir, f"{name}.parquet")
    )


def read_set_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `set_records` as `(id, tokens)`, the schema that the set operators expect."""
    return read_table(spark, data_dir, "set_records").toDF("id", "tokens")


def read_anchor_table(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Read the distinct nodes with the given role from `anchor_nodes`, as `(node)`."""
    return (
        read_table(spark, data_dir, "anchor_nodes")
        .where(col("role") == role)
        .select("node")
        .distinct()
    )


def read_anchors(spark: SparkSession, data_dir: str, role: str) -> list[int]:
    """Collect `read_anchor_table` into a sorted list, for jobs that run a separate search per node.

    Raises `ValueError` instead of truncating if there are more than `MAX_ANCHORS` nodes.
    """
    anchor_rows = (
        read_anchor_table(spark, data_dir, role).orderBy("node").take(MAX_ANCHORS + 1)
    )
    if len(anchor_rows) > MAX_ANCHORS:
        raise ValueError(f"more than {MAX_ANCHORS} anchor nodes have the role {role!r}")
    return [row.node for row in anchor_rows]
