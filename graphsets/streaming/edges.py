"""Streaming jobs for edge files, edge change feeds and route requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from graphsets.functions.literals import in_node_ids
from graphsets.functions.weights import FINITE_WEIGHT
from graphsets.jobs.edge_store import EdgeStore
from graphsets.jobs.merges import UpsertTable
from graphsets.operators.changes import NOT_DELETE
from graphsets.operators.distances import distances_to_each
from graphsets.operators.reach import hops_from
from graphsets.operators.repair import find_changed_hops
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import (
    Snapshot,
    run_concurrently,
    measure,
    scratch_scope,
    snapshot,
)
from graphsets.sources import folders
from graphsets.sources.datasets import EDGES_SCHEMA
from graphsets.sources.text import parse_edge_lines
from graphsets.streaming.base import StreamJob, add_running_totals


class MeanInWeightStream(StreamJob):
    """Maintains each node's mean incoming weight from a stream of edge lines (see `stream_lines`).

    Non-blank lines that are not valid weighted edges are quarantined in the `rejected` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejected = self._table("rejected", "file_name STRING, line_text STRING")
        self._means = self._table(
            "means",
            "node BIGINT, in_count BIGINT, weight_sum DOUBLE, avg_weight DOUBLE",
            "node",
        )

    def result(self) -> DataFrame:
        """Return `(node, in_count, avg_weight)`."""
        return self._means.read().drop("weight_sum")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        rejected = (
            "IF(status = 'weighted', NULL, struct(file_name, line_text)) AS rejected"
        )
        return (
            parse_edge_lines(stream)
            .where("status <> 'blank'")
            .selectExpr("dst AS node", "weight", rejected)
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.add(
            batch.where("rejected IS NOT NULL").select("rejected.*"), batch_id
        )
        batch_totals = (
            batch.where("rejected IS NULL")
            .groupBy("node")
            .agg(expr("count(*) AS in_count"), expr("sum(weight) AS weight_sum"))
        )
        totals = add_running_totals(self._means.read(), batch_totals, self._means.keys)
        self._means.add(
            totals.selectExpr("*", "weight_sum / in_count AS avg_weight"), batch_id
        )


class DailyOutWeightStream(StreamJob):
    """Maintains each node's daily mean outgoing weight from edge changes that may arrive out of order.

    Changes received more than an hour after their event time go to the `late` table instead, so a
    day is final one hour after it ends. Lateness is computed from each row's timestamps rather than
    a watermark, so it does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, once_per=("change_id", "received_at"))
        self.late = self._table(
            "late",
            "change_id BIGINT, src BIGINT, weight DOUBLE, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
        )
        self._days = self._table(
            "days",
            "event_date DATE, node BIGINT, change_count BIGINT, weight_sum DOUBLE, avg_weight DOUBLE",
            "event_date",
            "node",
        )

    def result(self) -> DataFrame:
        """Return `(event_date, node, change_count, avg_weight)`, including days that are not yet final."""
        return self._days.read().drop("weight_sum")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(
            f"{NOT_DELETE} AND src IS NOT NULL AND {FINITE_WEIGHT}"
        ).selectExpr(
            *self.late.schema.names,
            "received_at > changed_at + INTERVAL 1 HOUR AS is_late",
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self.late.add(batch.where("is_late"), batch_id)
        batch_totals = snapshot(
            batch.where("NOT is_late")
            .groupBy(expr("date(changed_at) AS event_date"), expr("src AS node"))
            .agg(expr("count(*) AS change_count"), expr("sum(weight) AS weight_sum")),
            first_day="nvl(min(unix_date(event_date)), 0)",
        )
        stored_totals = self._days.read(
            f"event_date >= date_from_unix_date({batch_totals.metrics['first_day']})"
        )
        totals = add_running_totals(stored_totals, batch_totals.df, self._days.keys)
        self._days.add(
            totals.selectExpr("*", "weight_sum / change_count AS avg_weight"), batch_id
        )


class EdgeUpsertStream(StreamJob):
    """Maintains the latest state of each edge from a change feed, handling late and duplicate changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = UpsertTable(
            spark, folders.join_path(folder, "edges"), EDGES_SCHEMA, "edge_id"
        )

    def result(self) -> DataFrame:
        """Return `(edge_id, change_id, deleted, src, dst, weight)`. Deleted edges remain as tombstones."""
        return self._edges.versions.read().select(
            "edge_id", "change_id", "deleted", "src", "dst", "weight"
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._edges.merge(batch)


class HopsFromSourceStream(StreamJob):
    """Maintains hop counts from a source node as a change feed adds and removes edges.

    Each batch incrementally recomputes the hop counts affected by its edge changes, and writes only
    the counts that changed.
    """

    def __init__(self, spark: SparkSession, folder: str, source: int):
        super().__init__(spark, folder)
        self._edges = EdgeStore(spark, folders.join_path(folder, "edges"))
        self._hops = self._table("hops", "node BIGINT, hops BIGINT", "node")
        self._source = source

    def initialize(self, edges: DataFrame) -> None:
        """Store the initial graph and its hop counts, unless they already exist."""

        def initialize_hops() -> None:
            if not self._hops.exists():
                self._hops.replace(hops_from(edges, self._source))

        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                initialize_hops,
                lambda: self._edges.start(_with_null_weight(edges)),
            )

    def compact(self) -> None:
        """Compact the accumulated changes into the stored edges. Call only while the stream is stopped."""
        self._edges.compact()

    def result(self, node_filter: str = "true") -> DataFrame:
        """Return `(node, hops)` for the nodes that are reachable from the source and match `node_filter`."""
        return self._hops.read("hops IS NOT NULL", node_filter)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with self._edges.merging(_with_null_weight(batch)) as revision:
            if not self._hops.has_batch(batch_id):
                self._hops.add(
                    find_changed_hops(revision, self._source, self.result), batch_id
                )


def _with_null_weight(edges: DataFrame) -> DataFrame:
    return edges.withColumn("weight", lit(None).cast("double"))


class RouteDemandStream(StreamJob):
    """Maintains request count, routed count and mean distance per target and hour, including late requests."""

    def __init__(self, spark: SparkSession, folder: str, targets: Iterable[int]):
        super().__init__(spark, folder, once_per=("request_id", "requested_at"))
        self._targets = list(targets)
        self._distances = self._table(
            "distances", "target BIGINT, node BIGINT, distance DOUBLE"
        )
        self._hours = self._table(
            "hours",
            """target BIGINT, event_date DATE, event_hour BIGINT,
               requests BIGINT, routed BIGINT, distance_sum DOUBLE, avg_distance DOUBLE""",
            "target",
            "event_date",
            "event_hour",
        )
        self._measured_distances: Snapshot | None = None

    def initialize(self, edges: DataFrame) -> None:
        """Compute and store the distances to all targets, unless they already exist."""
        if not self._distances.exists():
            with scratch_scope(self.spark):
                self._distances.replace(distances_to_each(edges, self._targets))

    def result(self) -> DataFrame:
        """Return `(target, event_date, event_hour, requests, routed, avg_distance)`."""
        return self._hours.read().drop("distance_sum")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        if not self._distances.exists():
            raise RuntimeError("call initialize before starting the stream")
        self._measured_distances = self._measured_distances or measure(
            self._distances.read()
        )
        return stream.where(in_node_ids("dst", self._targets)).selectExpr(
            "*",
            "dst AS target",
            "src AS node",
            "date(requested_at) AS event_date",
            "hour(requested_at) AS event_hour",
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = (
            lookup_join(batch, {("target", "node"): self._measured_distances}, "left")
            .groupBy(*self._hours.keys)
            .agg(
                expr("count(*) AS requests"),
                expr("count(distance) AS routed"),
                expr("sum(distance) AS distance_sum"),
            )
        )
        totals = add_running_totals(self._hours.read(), batch_totals, self._hours.keys)
        self._hours.add(
            totals.selectExpr("*", "try_divide(distance_sum, routed) AS avg_distance"),
            batch_id,
        )
