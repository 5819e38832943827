"""Base class and shared utilities for the streaming jobs.

Each job stores its Spark checkpoint and its tables in one folder. Spark may replay the last
micro-batch after a restart, but tables skip batches they have already committed, which gives
exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphsets.functions.literals import in_node_ids
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import Snapshot, scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.sources.tables import Table


class SeenIdStore:
    """Deduplicates a stream by tracking the ids seen so far in a table partitioned by day.

    Duplicates must have the same `time_col` value, so a batch reads only the partitions for its own
    days. Unlike a watermark, this never drops late rows, and unlike Spark's state store, it holds
    no state in memory.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, time_col: str):
        self._table = Table(
            spark, path, f"{key} BIGINT, batch_id BIGINT, day INT", partition_by=["day"]
        )
        self._key = key
        self._day = f"nvl(unix_date(date({time_col})), 0)"

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> Snapshot:
        """Return one row per id not seen in earlier batches, and record the ids. Retries return the same rows."""
        spark, key = self._table.spark, self._key
        deduped = snapshot(
            batch.dropDuplicates([key]), spark, days=f"collect_set({self._day})"
        )
        new_rows = deduped
        if batch_id > 0:
            seen_ids = self._table.read(
                f"batch_id < {batch_id} AND {in_node_ids('day', deduped.metrics['days'])}"
            )
            duplicate_ids = lookup_join(
                seen_ids, {key: deduped.select(key)}, "left_semi"
            )
            new_rows = snapshot(
                deduped.df.join(duplicate_ids.hint("merge"), key, "left_anti")
            )
        self._table.add(
            new_rows.df.selectExpr(
                key, f"{batch_id} AS batch_id", f"{self._day} AS day"
            ),
            batch_id,
        )
        return new_rows


class StreamJob(ABC):
    """Base class for streaming queries whose micro-batches update tables in `folder`.

    Pass `once_per` as `(id column, timestamp column)` to deduplicate the stream by id.
    """

    def __init__(
        self, spark: SparkSession, folder: str, once_per: tuple[str, str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self._seen = once_per and SeenIdStore(
            spark, folders.join_path(self.folder, "seen"), *once_per
        )

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every `interval` until it is stopped."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations inside the streaming query, before `foreachBatch`."""
        return stream

    @abstractmethod
    def _update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables. The batch is safe to read multiple times."""

    def _table(
        self, name: str, schema: str, *keys: str, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(
            self.spark, folders.join_path(self.folder, name), schema, keys, partition_by
        )

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                staged = (
                    self._seen.first_deliveries(batch, batch_id)
                    if self._seen
                    else snapshot(batch, self.spark)
                )
                if staged.rows:
                    self._update(staged.df, batch_id)

        writer = (
            self._prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", folders.join_path(self.folder, "checkpoint")
        ).start()


def add_running_totals(
    stored_totals: DataFrame, batch_totals: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return `batch_totals` with the stored total for the same key added to each non-key column."""
    sum_cols = [name for name in batch_totals.columns if name not in keys]
    previous_totals = stored_totals.selectExpr(
        *keys, *(f"{name} AS stored_{name}" for name in sum_cols)
    )
    return batch_totals.join(previous_totals, list(keys), "left").selectExpr(
        *keys,
        *(f"nvl({name}, 0) + nvl(stored_{name}, 0) AS {name}" for name in sum_cols),
    )
