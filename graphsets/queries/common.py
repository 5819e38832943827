"""Parameters, table readers and SQL fragments shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.text import format_route
from graphsets.operators.edges import routable
from graphsets.plans.scratch import create_work_folder
from graphsets.sources.datasets import read_table
from graphsets.sources.replay import restore_text_files

BASE_NODE = 0
"""The default source and target node."""

THRESHOLD = 0.5
"""The minimum Jaccard similarity for two records to count as similar."""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `graph_edges` table."""
    return read_table(spark, data_dir, "graph_edges")


def read_routable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `graph_edges` that are valid for routing."""
    return routable(graph_edges(spark, data_dir))


def materialize_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore the text files archived in a table of raw lines and return their folder."""
    folder = create_work_folder(spark, table)
    restore_text_files(read_table(spark, data_dir, table), folder)
    return folder


def with_path_text(routes: DataFrame) -> DataFrame:
    """Format the `path` column as a string such as `4->2->0`."""
    return routes.selectExpr(
        *(
            f"{format_route(name)} AS path" if name == "path" else name
            for name in routes.columns
        )
    )


GRAPH_CTES = """
arcs AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (SELECT src AS node FROM arcs UNION SELECT dst FROM arcs),
links AS (
  SELECT src, dst, min(weight) AS weight FROM graph_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight >= 0 GROUP BY src, dst)"""

BASE_NODE_SQL = f"(SELECT {BASE_NODE}::BIGINT AS node)"


def anchors_sql(role: str) -> str:
    """Return a subquery that selects the anchor nodes with the given role."""
    return f"(SELECT DISTINCT node FROM anchor_nodes WHERE role = '{role}')"


def distances_cte(name: str, links: str = "links", targets: str = BASE_NODE_SQL) -> str:
    """Build a recursive shortest-path CTE `name(target, node, distance)` over `links(src, dst, weight)`."""
    return f"""
{name}(target, node, distance) USING KEY (target, node) AS (
  SELECT node, node, 0::DOUBLE FROM {targets}
  WHERE node IN (SELECT src FROM {links} UNION SELECT dst FROM {links})
  UNION ALL
  SELECT new.target, link.src, min(new.distance + link.weight)
  FROM {name} new JOIN {links} link ON link.dst = new.node
  LEFT JOIN recurring.{name} known ON known.target = new.target AND known.node = link.src
  WHERE known.distance IS NULL OR new.distance + link.weight < known.distance
  GROUP BY new.target, link.src)"""


def hops_cte(name: str, arcs: str = "arcs", sources: str = BASE_NODE_SQL) -> str:
    """Build CTEs that compute minimum hop counts over `arcs(src, dst)` as `name(source, node, hops)`."""
    return f"""
{name}_steps AS (SELECT dst AS src, src AS dst, 1 AS weight FROM {arcs}),
{distances_cte(f"{name}_search", f"{name}_steps", sources)},
{name} AS (SELECT target AS source, node, distance::BIGINT AS hops FROM {name}_search)"""


def elements_cte(
    name: str, records: str = "set_records", key: str = "record_id"
) -> str:
    """Build a CTE `name(id, token)` with the distinct non-null tokens of `records(key, tokens)`."""
    return f"""
{name} AS (
  SELECT DISTINCT * FROM (SELECT {key} AS id, unnest(tokens) AS token FROM {records}) WHERE token IS NOT NULL)"""


def overlaps_cte(
    name: str,
    left: str = "elements",
    right: str | None = None,
    condition: str = "a.id < b.id",
) -> str:
    """Build a CTE `name(id_a, id_b, shared, size_a, size_b, similarity)` of all pairs that share a token.

    This is a brute-force reference: it counts every shared token and uses none of the library's pruning filters.
    """
    right = right or left
    return f"""
{name} AS (
  SELECT *, shared / (size_a + size_b - shared) AS similarity
  FROM (SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
        FROM {left} a JOIN {right} b ON a.token = b.token AND {condition} GROUP BY a.id, b.id)
  JOIN (SELECT id AS id_a, count(*) AS size_a FROM {left} GROUP BY id) USING (id_a)
  JOIN (SELECT id AS id_b, count(*) AS size_b FROM {right} GROUP BY id) USING (id_b))"""


def changed_table_cte(
    name: str, table: str, change_feed: str, key: str, value_columns: str
) -> str:
    """Build a CTE that applies the latest upsert or delete for each key in `change_feed` to `table`."""
    return f"""
{name} AS (
  SELECT {key}, {value_columns} FROM {table} ANTI JOIN {change_feed} USING ({key})
  UNION ALL
  SELECT {key}, {value_columns} FROM {change_feed}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
      AND change_type <> 'delete')"""


CHANGED_EDGES_CTE = changed_table_cte(
    "changed_edges", "graph_edges", "edge_changes", "edge_id", "src, dst, weight"
)
CHANGED_RECORDS_CTE = changed_table_cte(
    "changed_records", "set_records", "set_changes", "record_id", "tokens"
)

SORTED_TOKENS_SQL = "coalesce(list_sort(list_distinct(tokens)), [])"

_FIELDS_SQL = r"regexp_extract_all(coalesce(line_text, ''), '[^ \t\r]+')"
_NUMBERS_SQL = "[CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END FOR field IN fields]"

EDGE_LINE_CTES = rf"""
edge_fields AS (
  SELECT *, {_FIELDS_SQL} AS fields, {_NUMBERS_SQL} AS numbers, try_cast(fields[4] AS DOUBLE) AS fourth FROM edge_lines),
parsed_edges AS (
  SELECT line_id, file_name, line_text, len(fields) = 0 AS blank,
         numbers[1] AS edge_id, numbers[2] AS src, numbers[3] AS dst, src IS NOT NULL AND dst IS NOT NULL AS has_ends,
         CASE WHEN has_ends AND len(fields) = 4 AND isfinite(fourth)
                   AND regexp_full_match(fields[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN fourth END AS weight
  FROM edge_fields),
good_edges AS (SELECT edge_id, src, dst, weight FROM parsed_edges WHERE weight IS NOT NULL)"""

SET_LINE_CTES = f"""
parsed_sets AS (
  SELECT *, {_FIELDS_SQL} AS fields, {_NUMBERS_SQL} AS numbers, len(fields) = 0 AS blank,
         NOT blank AND list_count(numbers) = len(fields) AS good
  FROM set_lines),
good_sets AS (SELECT numbers[1] AS record_id, numbers[2:] AS tokens FROM parsed_sets WHERE good)"""
