"""Load raw lines `(line_id, file_name, line_text)` into typed tables.

Lines whose id already exists in the target table are skipped, so loads are idempotent and safe to
retry after a failure, and later loads append only new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.plans.scratch import scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.sources.datasets import EDGES_SCHEMA, LINES_SCHEMA
from graphsets.sources.tables import Table
from graphsets.sources.text import merge_set_lines, parse_edge_lines, parse_set_lines

_TEXT_IF_MALFORMED = "IF(status = 'malformed', line_text, NULL) AS line_text"


class EdgeListLoader:
    """Loads edges, with or without a valid weight, into `edges` and malformed lines into `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.edges = Table(
            spark,
            folders.join_path(folder, "edges"),
            f"line_id BIGINT, status STRING, {EDGES_SCHEMA}",
        )
        self.quarantine = Table(
            spark, folders.join_path(folder, "quarantine"), LINES_SCHEMA
        )

    def load(self, lines: DataFrame) -> None:
        """Validate the lines and append the new ones."""
        with scratch_scope(lines.sparkSession):
            parsed = _materialize_parsed_lines(parse_edge_lines(lines))
            _append_new_lines(self.edges, parsed.where("status <> 'malformed'"))
            _append_new_lines(self.quarantine, parsed.where("status = 'malformed'"))


class SetRecordsLoader:
    """Loads sets into `records`, one row per id, and malformed lines into `quarantine`.

    Valid lines are also stored, so that a later line can extend a record from an earlier load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        record_schema = "id BIGINT, tokens ARRAY<BIGINT>"
        self.records = Table(
            spark,
            folders.join_path(folder, "records"),
            f"{record_schema}, line_count BIGINT",
        )
        self.quarantine = Table(
            spark, folders.join_path(folder, "quarantine"), LINES_SCHEMA
        )
        self._good_lines = Table(
            spark,
            folders.join_path(folder, "good_lines"),
            f"line_id BIGINT, {record_schema}",
        )

    def load(self, lines: DataFrame) -> None:
        """Validate the lines, append the new ones, and rebuild the records table."""
        with scratch_scope(lines.sparkSession):
            parsed = _materialize_parsed_lines(parse_set_lines(lines))
            _append_new_lines(self._good_lines, parsed.where("status = 'good'"))
            _append_new_lines(self.quarantine, parsed.where("status = 'malformed'"))
            self.records.replace(merge_set_lines(self._good_lines.read()))


def _materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    return snapshot(
        parsed.where("status <> 'blank'").selectExpr(
            "* EXCEPT (line_text)", _TEXT_IF_MALFORMED
        )
    ).df


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    table.add(
        lines.join(table.read(), "line_id", "left_anti") if table.exists() else lines
    )
