"""Streaming jobs for a record change feed. Both process each upsert once, even if it is late or superseded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.literals import double, in_node_ids
from graphsets.functions.sets import distinct_tokens, jaccard
from graphsets.functions.times import epoch_seconds
from graphsets.jobs.key_index import KeyIndex, zone_to_partition
from graphsets.operators.changes import NOT_DELETE
from graphsets.operators.scoring import (
    canonicalize_pairs,
    filter_records_in_pairs,
    join_pair_records,
)
from graphsets.operators.set_index import SetIndex
from graphsets.plans.scratch import scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.streaming.base import StreamJob

_CHANGE_DEDUP_COLUMNS = ("change_id", "received_at")


class BestMatchStream(StreamJob):
    """Finds the best match for each incoming record in an indexed collection, excluding self-matches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _CHANGE_DEDUP_COLUMNS)
        self._index_folder = folders.join_path(folder, "index")
        self._index: SetIndex | None = None
        self._answers = self._table(
            "answers",
            "change_id BIGINT, match_count BIGINT, best_id BIGINT, best_similarity DOUBLE",
        )

    def initialize(self, sets: DataFrame, threshold: float) -> None:
        """Build and save an index of the `(id, tokens)` collection, unless one already exists."""
        try:
            self._index = SetIndex.load(self.spark, self._index_folder)
        except FileNotFoundError:
            with scratch_scope(self.spark):
                SetIndex.build(sets, threshold).save(self._index_folder)

    def result(self) -> DataFrame:
        """Return `(change_id, match_count, best_id, best_similarity)`; the last two are null if nothing matches."""
        return self._answers.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        self._index = self._index or SetIndex.load(self.spark, self._index_folder)
        return stream.where(NOT_DELETE)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        if not self._answers.has_batch(batch_id):
            matches = self._index.best_matches(
                batch.selectExpr("change_id AS id", "tokens", "record_id AS own_id")
            )
            self._answers.add(matches.withColumnRenamed("id", "change_id"), batch_id)


class RecentPairsStream(StreamJob):
    """Finds pairs of similar upserts to different records that occur within a time window.

    Event time is divided into buckets (`zone`) of the window length. Each new change is encoded once
    and matched against the indexed keys in its own bucket and the two adjacent ones. Keys and history
    are partitioned by time, so a batch reads only the partitions for its own time range, and each
    partition ranks tokens by its own token frequencies.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float,
        window_seconds: int = 3600,
    ):
        super().__init__(spark, folder, _CHANGE_DEDUP_COLUMNS)
        self._index = KeyIndex(
            spark, folders.join_path(folder, "index"), threshold, zones_apart=1
        )
        self._threshold = threshold
        self._window_seconds = window_seconds
        self._history = self._table(
            "history",
            """id BIGINT, record_id BIGINT, changed_at TIMESTAMP_NTZ, tokens ARRAY<BIGINT>,
               zone BIGINT, partition BIGINT""",
            partition_by=["partition"],
        )
        self._pairs = self._table(
            "pairs", "change_a BIGINT, change_b BIGINT, similarity DOUBLE"
        )

    def result(self) -> DataFrame:
        """Return `(change_a, change_b, similarity)`. A pair is written in the batch where its second change arrives."""
        return self._pairs.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        zone = f"floor({epoch_seconds('changed_at')} / {self._window_seconds}) AS zone"
        return stream.where(NOT_DELETE).selectExpr(
            "* EXCEPT (tokens)", zone, f"{distinct_tokens('tokens')} AS tokens"
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        if self._pairs.has_batch(batch_id):
            return
        changes = batch.selectExpr(
            "*", "change_id AS id", f"{zone_to_partition('zone')} AS partition"
        )
        self._history.add(changes, batch_id)
        encoded = self._index.add(changes, self._history.read, batch_id)
        candidates = snapshot(canonicalize_pairs(self._index.candidates(encoded)))
        history = self._history.read(
            in_node_ids("partition", encoded.metrics["partitions"])
        )
        similarity = jaccard(
            "size(array_intersect(tokens_a, tokens_b))",
            "size(tokens_a)",
            "size(tokens_b)",
        )
        pairs = (
            join_pair_records(candidates, filter_records_in_pairs(candidates, history))
            .where("record_id_a <> record_id_b")
            .where(
                f"abs(changed_at_a - changed_at_b) <= INTERVAL {self._window_seconds} SECONDS"
            )
            .selectExpr(
                "id_a AS change_a", "id_b AS change_b", f"{similarity} AS similarity"
            )
        )
        self._pairs.add(
            pairs.where(f"similarity >= {double(self._threshold)}"), batch_id
        )
