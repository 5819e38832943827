"""An edge store that applies a change feed and supports lookups by node without a full scan.

The base edges are stored in two layouts, one sorted by each endpoint, so that readers can use Parquet
statistics to skip to the pages for the requested nodes. Batches never rewrite the base edges. Each
batch appends to a single change log: its winning changes, with a count of +1 unless they are deletes,
and the rows they replace, with a count of -1. A node's current edges are its rows with a positive net count.

Compaction merges the log into the sorted layouts. Each layout's commit records how many batches it
includes, so readers apply only later batches and a failure between the two layout commits is safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from graphsets.operators.changes import TableRevision, apply_changes, get_latest_changes
from graphsets.plans.joins import fetch_by_keys
from graphsets.plans.scratch import Snapshot, run_concurrently, scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.sources.datasets import EDGES_SCHEMA
from graphsets.sources.tables import Table

_EDGE_COLUMNS = ("edge_id", "src", "dst", "weight")
_CHANGE_ORDER = "struct(changed_at, change_id)"


class EdgeStore:
    """An edge table in which the latest change to an `edge_id` replaces all rows with that id.

    Batches may arrive out of order and may be replayed. Each batch is one atomic commit: if it is
    interrupted, the graph is unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.layouts = {
            endpoint: Table(
                spark, folders.join_path(folder, f"by_{endpoint}"), EDGES_SCHEMA
            )
            for endpoint in ("src", "dst")
        }
        log_schema = f"{EDGES_SCHEMA}, changed_at TIMESTAMP_NTZ, change_id BIGINT, copies BIGINT, batch BIGINT"
        self.log = Table(spark, folders.join_path(folder, "log"), log_schema)

    def start(self, edges: DataFrame) -> None:
        """Write the base edges unless they already exist. A high-degree node's edges span multiple files."""

        def write_layout(endpoint: str) -> None:
            if not self.layouts[endpoint].exists():
                self.layouts[endpoint].replace(_range_partition_by(edges, endpoint))

        run_concurrently(
            edges.sparkSession,
            *(partial(write_layout, endpoint) for endpoint in self.layouts),
        )

    @contextmanager
    def merging(self, changes: DataFrame) -> Iterator[TableRevision]:
        """Yield the pending revision for a batch, and commit it if the block exits without an error.

        After a failure before the commit, retrying the batch yields the same revision.
        """
        with scratch_scope(changes.sparkSession):
            latest_changes = snapshot(
                get_latest_changes(changes, "edge_id", _EDGE_COLUMNS[1:])
            )
            if self.log.exists():
                log_by_edge = fetch_by_keys(
                    self.log.read, "edge_id", latest_changes
                ).groupBy("edge_id")
                candidates = latest_changes.df.join(
                    log_by_edge.agg(expr(f"max({_CHANGE_ORDER}) AS decided")),
                    "edge_id",
                    "left",
                )
                latest_changes = snapshot(
                    candidates.where(
                        f"decided IS NULL OR {_CHANGE_ORDER} > decided"
                    ).drop("decided")
                )
            revision = _StoredRevision(self, latest_changes)
            yield revision
            if latest_changes.rows:
                batch_id = self.log.next_batch()
                self.log.add(
                    revision.entries.withColumn("batch", lit(batch_id)), batch_id
                )

    def compact(self) -> None:
        """Rewrite the sorted layouts with the current edges, so that lookups can skip existing log entries.

        The log is retained because it determines whether a late-arriving change still applies.
        """

        def compact_layout(endpoint: str) -> None:
            layout = self.layouts[endpoint]
            if layout.next_batch() < num_batches:
                rows = (
                    layout.read()
                    .selectExpr("*", "1L AS copies")
                    .union(self.unfolded(endpoint).select(*_EDGE_COLUMNS, "copies"))
                )
                edges = snapshot(_present(rows)).df.selectExpr(
                    *_EDGE_COLUMNS, "explode(sequence(1, copies))"
                )
                layout.replace(
                    _range_partition_by(edges, endpoint), batch_id=num_batches - 1
                )

        spark = self.log.spark
        num_batches = self.log.next_batch()
        with scratch_scope(spark):
            run_concurrently(
                spark, *(partial(compact_layout, endpoint) for endpoint in self.layouts)
            )

    def unfolded(self, endpoint: str) -> DataFrame:
        """Return the log entries not yet compacted into the layout sorted by `endpoint`."""
        num_compacted = self.layouts[endpoint].next_batch()
        return self.log.read(
            f"batch >= {num_compacted}" if num_compacted else "true"
        ).drop("batch")


class _StoredRevision(TableRevision):
    """A lazy revision that reads only the requested parts of the store."""

    def __init__(self, store: EdgeStore, latest_changes: Snapshot):
        self._layouts = {
            endpoint: table.read().selectExpr("*", "1L AS copies")
            for endpoint, table in store.layouts.items()
        }
        self._logs = {endpoint: store.unfolded(endpoint) for endpoint in store.layouts}
        self._winners = latest_changes
        self._changes = latest_changes.df.selectExpr(
            *_EDGE_COLUMNS, "changed_at", "change_id", "bigint(NOT deleted) AS copies"
        )
        self.added = self._changes.where("copies > 0").select(*_EDGE_COLUMNS)

    @cached_property
    def entries(self) -> DataFrame:
        """The log entries to append for this batch."""
        rows = self._layouts["src"].union(
            self._logs["src"].select(*_EDGE_COLUMNS, "copies")
        )
        retractions = _present(
            fetch_by_keys(rows.where, "edge_id", self._winners)
        ).withColumn("copies", -col("copies"))
        return self._changes.unionByName(retractions, allowMissingColumns=True)

    @cached_property
    def removed(self) -> DataFrame:
        # Materialize the entries, since an incremental repair reads them on every iteration.
        self.entries = snapshot(self.entries).df
        return self.entries.where("copies < 0").select(*_EDGE_COLUMNS)

    @cached_property
    def table(self) -> DataFrame:
        latest_expr = "max(struct(changed_at, change_id, copies = 0 AS deleted, src, dst, weight)) AS latest"
        latest = (
            self._logs["src"]
            .union(self._changes)
            .where("copies >= 0")
            .groupBy("edge_id")
            .agg(expr(latest_expr))
        )
        base_edges = self._layouts["src"].drop("copies")
        return apply_changes(
            base_edges, snapshot(latest.select("edge_id", "latest.*")), "edge_id"
        )

    def rows_with(self, column: str, keys: Snapshot) -> DataFrame:
        deltas = self._logs[column].union(self.entries).select(*_EDGE_COLUMNS, "copies")
        return _present(
            fetch_by_keys(self._layouts[column].union(deltas).where, column, keys)
        )

    def sizes(self) -> tuple[int, int]:
        return (
            self._winners.rows,
            self._layouts["src"]
            .union(self._logs["src"].select(*_EDGE_COLUMNS, "copies"))
            .count(),
        )


def _range_partition_by(edges: DataFrame, endpoint: str) -> DataFrame:
    return edges.repartitionByRange(endpoint, "edge_id").sortWithinPartitions(endpoint)


def _present(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_EDGE_COLUMNS)
        .agg(expr("sum(copies) AS copies"))
        .where("copies > 0")
    )
