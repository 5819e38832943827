"""Sharded n-gram tables with distributed counting and bulk lookups.

Tables are sharded by a hash of the whole n-gram, so frequent words do not cause skew. The most
frequent entries of each shard are also broadcast, so lookups of those keys are never shuffled.
Known hot keys can be added to the broadcast entries, even if they are missing from the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from graphsets.llm import packed
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import Setting

MAX_BROADCAST_NGRAMS = Setting("spark.graphsets.broadcastNgrams", 2**18)
"""Approximate number of a table's most frequent entries to broadcast. Does not affect results."""

RESULT_KIND = -1
"""Sentinel table index for result records, which are summed rather than looked up."""

Requests = Iterator[tuple[int, np.ndarray]]
"""`(table index, records)` chunks to look up. The leading fields of each record are its key."""

_ENTRIES, _FREQUENT, _HISTOGRAM = 0, 1, 2


@dataclass(frozen=True)
class NgramTable:
    """Materialized records (`width` words, a count and any extra fields) with a local copy of the most frequent ones."""

    saved: Snapshot
    width: int
    shards: int
    frequent: np.ndarray = field(repr=False)

    def histogram(self, max_count: int) -> tuple[np.ndarray, int]:
        """Return the number of entries per count (0 to `max_count`, then an overflow bin) and the sum of all counts."""

        def unpack_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(records), ["count", "entries"])
                for _, _, records in packed.unpack_batches(batches)
            )

        counts = (
            self.saved.df.where(f"kind = {_HISTOGRAM}")
            .hint("rebalance")
            .mapInArrow(unpack_histograms, "count BIGINT, entries BIGINT")
        )
        bins = counts.groupBy(least("count", lit(max_count + 1))).agg(
            F.sum("entries"), expr("sum(count * entries)")
        )
        entries_per_bin = np.zeros(max_count + 2, np.int64)
        total = 0
        for count, num_entries, bin_total in bins.collect():
            entries_per_bin[count], total = num_entries, total + bin_total
        return entries_per_bin, total


def count_records(
    source: DataFrame,
    read_records: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    width: int,
    shards: int,
) -> NgramTable:
    """Build a table from the `(words..., count)` records of `read_records`, summing before and after the shuffle."""

    def combine_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            packed.partition_records(packed.sum_by_key([records], width), width, shards)
            for records in read_records(batches)
        )

    return build_table(
        source.mapInArrow(combine_and_partition, packed.SCHEMA), width, 1, shards
    )


def build_table(
    partitioned_df: DataFrame,
    width: int,
    num_fields: int,
    shards: int,
    derive_entries: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> NgramTable:
    """Sum partitioned records by key, derive entries with `num_fields` value fields, and materialize them."""
    broadcast_per_shard = (
        MAX_BROADCAST_NGRAMS(partitioned_df.sparkSession) // shards + 1
    )

    def build_shard(
        shard: int, chunks: packed.RecordChunks
    ) -> Iterator[pa.RecordBatch]:
        entries = derive_entries(
            packed.sum_by_key((records for _, records in chunks), width)
        )
        num_infrequent = max(entries.shape[1] - broadcast_per_shard, 0)
        yield packed.send(entries, shard, _ENTRIES)
        yield packed.send(
            entries.take(
                np.argpartition(entries[width], num_infrequent)[num_infrequent:], axis=1
            ),
            shard,
            _FREQUENT,
        )
        yield packed.send(
            np.stack(np.unique(entries[width], return_counts=True)), shard, _HISTOGRAM
        )

    table_snapshot = snapshot(packed.map_shards(partitioned_df, shards, build_shard))
    frequent_chunks = packed.unpack_batches(
        table_snapshot.df.where(f"kind = {_FREQUENT}").toArrow().to_batches()
    )
    frequent = np.hstack(
        [
            np.zeros((width + num_fields, 0), np.int64),
            *(records for _, _, records in frequent_chunks),
        ]
    )
    return NgramTable(table_snapshot, width, shards, frequent)


def read_table_entries(table: NgramTable) -> DataFrame:
    """Return the table's entries as packed rows, one per shard."""
    return table.saved.df.where(f"kind = {_ENTRIES}")


def with_answers(table: NgramTable, keys: np.ndarray) -> NgramTable:
    """Return the table with a bounded list of extra `keys` in its broadcast entries. Missing keys get a count of 0."""
    width = table.width
    num_fields = len(table.frequent) - table.width

    def filter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = packed.RecordIndex(keys, width)
        for shard, _, entries in packed.unpack_batches(batches):
            yield packed.send(
                entries.compress(key_index.find(entries[:width])[0], 1), shard
            )

    matched_chunks = packed.unpack_batches(
        read_table_entries(table)
        .mapInArrow(filter_entries, packed.SCHEMA)
        .toArrow()
        .to_batches()
    )
    prefetched_entries = packed.sum_by_key(
        [
            np.pad(keys, ((0, num_fields), (0, 0))),
            *(entries for _, _, entries in matched_chunks),
        ],
        width,
    )
    return replace(table, frequent=np.hstack([table.frequent, prefetched_entries]))


def resolve_lookups(
    source: DataFrame,
    read_requests: Callable[[Iterator[pa.RecordBatch]], Requests],
    tables: Sequence[NgramTable],
    on_lookup: Callable[[int, np.ndarray, np.ndarray, np.ndarray], Requests],
    depth: Sequence[int],
    result_width: int,
) -> Snapshot:
    """Resolve the lookup requests from `read_requests`, along with any follow-up requests.

    `on_lookup(table, records, found, fields)` turns lookup responses into follow-up requests and
    `RESULT_KIND` records, which are returned partitioned by their first `result_width` fields.
    Broadcast keys are resolved map-side; the rest are shuffled and streamed against their shard's
    entries. Each element of `depth` is one shuffle round and gives the number of leading `tables`
    that can still be queried in that round.
    """
    shards = tables[0].shards
    widths = [table.width for table in tables]
    frequent = [table.frequent for table in tables]

    def dispatch(requests: Requests) -> Iterator[pa.RecordBatch]:
        get_broadcast_index = cache(
            lambda table: packed.RecordIndex(frequent[table], widths[table])
        )

        def resolve_map_side(pending: Requests) -> Requests:
            for table, records in pending:
                if table != RESULT_KIND and records.size:
                    found, fields = get_broadcast_index(table).find(
                        records[: widths[table]]
                    )
                    fields = fields.compress(found, 1)
                    yield from resolve_map_side(
                        on_lookup(
                            table, records.compress(found, 1), fields[0] > 0, fields
                        )
                    )
                    records = records.compress(~found, 1)
                yield table, records

        for table, records in packed.coalesce_chunks(resolve_map_side(requests)):
            if table == RESULT_KIND:
                yield packed.partition_records(
                    packed.sum_by_key([records], result_width),
                    result_width,
                    shards,
                    RESULT_KIND,
                )
            else:
                yield packed.partition_records(
                    records, widths[table], shards, 2 * table + 1
                )

    def resolve_in_shard(chunks: packed.RecordChunks) -> Requests:
        """Resolve one shard's requests. A table's entries have kind `2 * table`, so they sort just before its requests."""
        for table, table_chunks in groupby(chunks, lambda chunk: chunk[0] // 2):
            shard_index = packed.RecordIndex(frequent[table][:, :0], widths[table])
            for kind, kind_chunks in groupby(table_chunks, itemgetter(0)):
                for _, records in packed.coalesce_chunks(kind_chunks):
                    if kind == 2 * table:
                        shard_index = packed.RecordIndex(records, widths[table])
                    else:
                        yield from on_lookup(
                            table, records, *shard_index.find(records[: widths[table]])
                        )

    def process_shard(
        shard: int, chunks: packed.RecordChunks
    ) -> Iterator[pa.RecordBatch]:
        for is_result, group in groupby(chunks, lambda chunk: chunk[0] == RESULT_KIND):
            if is_result:
                yield packed.send(
                    packed.sum_by_key((records for _, records in group), result_width),
                    shard,
                    RESULT_KIND,
                )
            else:
                yield from dispatch(resolve_in_shard(group))

    rows = source.mapInArrow(
        lambda batches: dispatch(read_requests(batches)), packed.SCHEMA
    )
    current_snapshot = None
    for num_tables in depth:
        for table_index, table in enumerate(tables[:num_tables]):
            rows = rows.union(
                read_table_entries(table).withColumn("kind", lit(2 * table_index))
            )
        previous_snapshot = current_snapshot
        current_snapshot = snapshot(
            packed.map_shards(rows, shards, process_shard),
            waiting=f"count_if(kind <> {RESULT_KIND})",
        )
        if previous_snapshot:
            previous_snapshot.release()
        if not current_snapshot.metrics["waiting"]:
            break
        rows = current_snapshot.df
    return current_snapshot
