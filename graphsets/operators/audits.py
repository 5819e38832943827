"""Data quality checks on raw input lines `(line_id, file_name, line_text)` before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.sources.text import parse_edge_lines, parse_set_lines


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Return `good_lines`, `blank_lines`, `malformed_lines`, `repeated_lines` and `first_malformed` per file.

    A good line is a complete weighted edge. `repeated_lines` counts good lines that duplicate an
    earlier line in the same file.
    """
    return _summarize_by_file(
        parse_edge_lines(_deduplicate_lines(lines)), good="weighted"
    )


def audit_set_files(lines: DataFrame) -> DataFrame:
    """Return the same summary as `audit_edge_files` for set files, where a good line contains only integers."""
    return _summarize_by_file(parse_set_lines(_deduplicate_lines(lines)), good="good")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name", "line_text").agg(
        expr("count(*) AS copies"), expr("min(line_id) AS line_id")
    )


def _summarize_by_file(parsed_lines: DataFrame, good: str) -> DataFrame:
    is_malformed_sql = f"status NOT IN ('{good}', 'blank')"
    return parsed_lines.groupBy("file_name").agg(
        expr(f"sum(IF(status = '{good}', copies, 0)) AS good_lines"),
        expr("sum(IF(status = 'blank', copies, 0)) AS blank_lines"),
        expr(f"sum(IF({is_malformed_sql}, copies, 0)) AS malformed_lines"),
        expr(f"sum(IF(status = '{good}', copies - 1, 0)) AS repeated_lines"),
        expr(f"min(IF({is_malformed_sql}, line_id, NULL)) AS first_malformed"),
    )
