"""Materialized views that are refreshed incrementally when their input changes.

`build` stores a base table together with its result. `refresh` merges a batch of changes into that
table and recomputes only the affected part of the result. Batches may arrive out of order and may be
replayed. An interrupted refresh must be retried before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.literals import double
from graphsets.functions.sets import validate_threshold
from graphsets.jobs.edge_store import EdgeStore
from graphsets.jobs.key_index import KeyIndex
from graphsets.jobs.merges import UpsertTable
from graphsets.operators.changes import TableRevision
from graphsets.operators.distances import distances_to
from graphsets.operators.edges import summarize_in_weights, routable
from graphsets.operators.repair import find_changed_distances
from graphsets.operators.scoring import (
    canonicalize_pairs,
    filter_records_in_pairs,
    score_pairs,
)
from graphsets.operators.similarity import similarity_join
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import (
    run_concurrently,
    scratch_scope,
    snapshot,
    make_parallel_and_reusable,
    create_work_folder,
)
from graphsets.sources import folders
from graphsets.sources.datasets import SET_RECORDS_SCHEMA
from graphsets.sources.tables import Table


class MaterializedMeans:
    """Maintains `(node, in_count, avg_weight)` over the finite weights of each node's incoming edges."""

    def __init__(self, spark: SparkSession, folder: str):
        self._edges = UpsertTable(
            spark,
            folders.join_path(folder, "edges"),
            "edge_id BIGINT, dst BIGINT, weight DOUBLE",
            "edge_id",
        )
        self._table = Table(
            spark,
            folders.join_path(folder, "means"),
            "node BIGINT, in_count BIGINT, avg_weight DOUBLE",
            ["node"],
        )

    def build(self, edges: DataFrame) -> None:
        """Store the edges and the means of all nodes, unless they already exist."""
        self._edges.start(edges)
        if not self._table.exists():
            self._table.replace(summarize_in_weights(edges))

    def refresh(self, changes: DataFrame) -> None:
        """Recompute and upsert the means for the old and new destinations of each changed edge."""
        with self._edges.merging(changes) as revision:
            affected_nodes = snapshot(
                revision.removed.union(revision.added).select("dst").dropna().distinct()
            )
            incoming_edges = lookup_join(
                revision.table, {"dst": affected_nodes}, "left_semi"
            )
            means = affected_nodes.df.toDF("node").join(
                summarize_in_weights(incoming_edges), "node", "left"
            )
            self._table.add(means.fillna({"in_count": 0}))

    def read(self) -> DataFrame:
        """Return the stored means, excluding nodes with no remaining incoming edges."""
        return self._table.read("in_count > 0")


class MaterializedDistances:
    """Maintains shortest-path distances `(node, distance)` to one target over the routable edges."""

    def __init__(self, spark: SparkSession, folder: str, target: int):
        self._edges = EdgeStore(spark, folders.join_path(folder, "edges"))
        self._table = Table(
            spark,
            folders.join_path(folder, "distances"),
            "node BIGINT, distance DOUBLE",
            ["node"],
        )
        self._target = target

    def build(self, edges: DataFrame) -> None:
        """Store the edges and the distances of all nodes that can reach the target, unless they already exist."""

        def build_distances() -> None:
            if not self._table.exists():
                self._table.replace(distances_to(routable(edges), self._target))

        with scratch_scope(edges.sparkSession):
            run_concurrently(
                edges.sparkSession, build_distances, lambda: self._edges.start(edges)
            )

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Upsert changed distances and return `(node, old_distance, new_distance)`, with null for unreachable."""
        old_distances = self.read()
        with self._edges.merging(changes) as revision:
            self._table.add(find_changed_distances(revision, self._target, self.read))
        return old_distances.toDF("node", "old_distance").join(
            self.read().toDF("node", "new_distance"), "node", "full"
        )

    def compact(self) -> None:
        """Compact accumulated changes into the stored edges and distances, so that later refreshes read less."""
        self._edges.compact()
        if self._table.exists():
            with scratch_scope(self._table.spark):
                self._table.replace(self.read())

    def read(self, node_filter: str = "true") -> DataFrame:
        """Return the stored distances, optionally filtered by a SQL predicate on `node`."""
        return self._table.read("distance IS NOT NULL", node_filter)


class MaterializedPairs:
    """Maintains `(id_a, id_b, similarity)` for pairs of records `(record_id, tokens)` that meet a Jaccard threshold."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float):
        self._threshold = validate_threshold(threshold)
        self._records = UpsertTable(
            spark, folders.join_path(folder, "records"), SET_RECORDS_SCHEMA, "record_id"
        )
        self._index = KeyIndex(spark, folders.join_path(folder, "index"), threshold)
        self._table = Table(
            spark,
            folders.join_path(folder, "pairs"),
            "id_a BIGINT, id_b BIGINT, similarity DOUBLE",
            ["id_a", "id_b"],
        )

    def build(self, records: DataFrame) -> None:
        """Store the records, their index and all similar pairs, unless they already exist."""
        self._records.start(records)
        if not self._table.exists():
            with scratch_scope(records.sparkSession):
                sets = make_parallel_and_reusable(_records_to_sets(records))
                pairs, _ = run_concurrently(
                    records.sparkSession,
                    lambda: similarity_join(sets, self._threshold),
                    lambda: self._index.add(sets, stored=None),
                )
                self._table.replace(pairs)

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Encode and match only the changed records, then upsert and return the resulting pair changes.

        Columns: `id_a`, `id_b`, `pair_change` (`added`, `removed` or `rescored`), `old_similarity`
        and `new_similarity`.
        """
        spark = changes.sparkSession
        report_path = create_work_folder(spark, "pair_changes")
        with self._records.merging(changes) as revision:
            self._differences(revision).write.parquet(report_path)
            pair_changes = spark.read.parquet(report_path)
            self._table.add(
                pair_changes.withColumnRenamed("new_similarity", "similarity")
            )
        return pair_changes

    def read(self) -> DataFrame:
        """Return the stored pairs."""
        return self._table.read("similarity IS NOT NULL")

    def _differences(self, revision: TableRevision) -> DataFrame:
        encoded = self._index.add(
            _records_to_sets(revision.added), lambda _: _records_to_sets(revision.table)
        )
        candidates = snapshot(canonicalize_pairs(self._index.candidates(encoded)))
        scored = score_pairs(
            candidates.df,
            filter_records_in_pairs(candidates, _records_to_sets(revision.table)).df,
        )
        new_pairs = scored.where(f"similarity >= {double(self._threshold)}").selectExpr(
            "id_a", "id_b", "similarity AS new_similarity"
        )
        changed_ids = snapshot(
            revision.removed.union(revision.added).select("record_id").distinct()
        )
        changed_flags = {
            f"id_{side}": changed_ids.select(
                f"record_id AS id_{side}", f"true AS changed_{side}"
            )
            for side in "ab"
        }
        old_pairs = lookup_join(self.read(), changed_flags, "left").where(
            "changed_a OR changed_b"
        )
        change_type = """CASE WHEN old_similarity IS NULL THEN 'added'
                       WHEN new_similarity IS NULL THEN 'removed'
                       ELSE 'rescored' END"""
        return (
            old_pairs.selectExpr("id_a", "id_b", "similarity AS old_similarity")
            .join(new_pairs, ["id_a", "id_b"], "full")
            .where("old_similarity IS DISTINCT FROM new_similarity")
            .selectExpr(
                "id_a",
                "id_b",
                f"{change_type} AS pair_change",
                "old_similarity",
                "new_similarity",
            )
        )


def _records_to_sets(records: DataFrame) -> DataFrame:
    return records.selectExpr("record_id AS id", "0 AS zone", "tokens")
