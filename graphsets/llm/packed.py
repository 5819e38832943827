"""Shuffle tables with billions of small integer records as compressed arrays.

Stored as Spark rows, one record per word takes several times the space of the corpus itself.
Instead, a `(shard, kind, data)` row packs all records that one batch sends to one shard, and Spark
shuffles and stores those rows. Within a task, records are an `int64` matrix with one column per
record, whose first `width` rows form the key.

A batch is split into at most `FAN_OUT` rows, since smaller rows would not be worth packing. With
more shards than that, records are routed through a multi-stage shuffle in which each stage narrows
the shard range by that factor. Rows that may need repartitioning carry their key `width`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from graphsets.llm.words import combine_hashes, find_run_starts

SCHEMA = "shard BIGINT, kind BIGINT, data BINARY, width BIGINT"

FAN_OUT = 512

SLICE_BYTES = 4 * 1024 * 1024
"""Bytes of text per slice, chosen to yield enough records to be worth partitioning."""

RecordChunks = Iterator[tuple[int, np.ndarray]]
"""A shard's `(kind, records)` chunks, in ascending order of kind."""

_GATHERED_RECORDS = 500_000
_UNMERGED_RECORDS = 1_000_000
_USED_BYTES = (np.arange(8) < np.arange(9)[:, None]).view(np.uint64).ravel()


def pack(records: np.ndarray) -> bytes:
    """Serialize records by stripping the leading zero bytes of each value and compressing with zstd."""
    values = np.ascontiguousarray(records, "<i8").view("<u8").ravel()
    lengths = np.zeros(len(values), np.uint8)
    for length in range(8):
        lengths += values >= np.uint64(256**length)
    significant_bytes = values.view(np.uint8)[_USED_BYTES[lengths].view(bool)]
    compressed_parts = [
        pa.compress(part, "zstd", asbytes=True) for part in (lengths, significant_bytes)
    ]
    return np.array(
        [*records.shape, len(significant_bytes), len(compressed_parts[0])], "<u4"
    ).tobytes() + b"".join(compressed_parts)


def unpack(data: pa.Buffer | bytes) -> np.ndarray:
    """Deserialize records produced by `pack`."""
    num_fields, num_records, num_bytes, lengths_size = np.frombuffer(
        data, "<u4", 4
    ).tolist()
    lengths = np.frombuffer(
        pa.decompress(data[16 : 16 + lengths_size], num_fields * num_records, "zstd"),
        np.uint8,
    )
    values = np.zeros(num_fields * num_records, "<i8")
    significant_bytes = np.frombuffer(
        pa.decompress(data[16 + lengths_size :], num_bytes, "zstd"), np.uint8
    )
    values.view(np.uint8)[_USED_BYTES[lengths].view(bool)] = significant_bytes
    return values.reshape(num_fields, num_records)


def partition_records(
    records: np.ndarray, width: int, shards: int, kind: int = 0, step: int = 0
) -> pa.RecordBatch:
    """Hash-partition records by key into rows addressed to their final shard, or to a relay shard for this `step`."""
    target_shards = (
        combine_hashes(records[:width]).view(np.uint64) % np.uint64(shards)
    ).astype(np.int64)
    if (span := _get_shard_spans(shards)[step]) > 1:
        # Choose the relay by partition id, so tasks spread across the shard range and retries use the same relay.
        task_context = TaskContext.get()
        range_starts = target_shards - target_shards % span
        target_shards = range_starts + (
            task_context.partitionId() if task_context else 0
        ) % np.minimum(span, shards - range_starts)
    order = np.argsort(
        (target_shards // span % FAN_OUT).astype(np.uint16), kind="stable"
    )
    target_shards = target_shards[order]
    records = records.take(order, axis=1)
    starts = find_run_starts(target_shards)
    return _rows(
        target_shards[starts], kind, np.split(records, starts, axis=1)[1:], width
    )


def _get_shard_spans(shards: int) -> list[int]:
    """Return the size of a record's remaining destination shard range after each shuffle stage."""
    spans = [1]
    while spans[0] * FAN_OUT < shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def send(records: np.ndarray, shard: int, kind: int = 0) -> pa.RecordBatch:
    """Pack all records into one row addressed to `shard`. Return an empty batch if there are no records."""
    return _rows([shard], kind, [records]) if records.size else _rows([], kind, [])


def _rows(
    shards: Iterable[int], kind: int, chunks: list[np.ndarray], width: int = 0
) -> pa.RecordBatch:
    data = pa.array([pack(chunk) for chunk in chunks], pa.binary())
    kinds, widths = (np.full(len(data), value) for value in (kind, width))
    return pa.record_batch(
        {
            "shard": np.array(shards, np.int64),
            "kind": kinds,
            "data": data,
            "width": widths,
        }
    )


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield `(shard, kind, records)` for each packed row."""
    for batch in batches:
        for shard, kind, data in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["data"]
        ):
            yield shard, kind, unpack(data.as_buffer())


def map_shards(
    rows: DataFrame,
    shards: int,
    process_shard: Callable[[int, RecordChunks], Iterator[pa.RecordBatch]],
    schema: str = SCHEMA,
) -> DataFrame:
    """Shuffle the rows by shard and stream each shard's chunks through `process_shard`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(unpack_batches(batches), itemgetter(0)):
            yield from process_shard(shard, (chunk[1:] for chunk in chunks))

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        return df.repartitionById(shards, df.shard.cast("int"))

    for step in range(1, len(_get_shard_spans(shards))):
        rows = repartition_by_shard(rows).mapInArrow(
            partial(_forward_records, shards=shards, step=step), SCHEMA
        )
    return (
        repartition_by_shard(rows)
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(process_partition, schema)
    )


def _forward_records(
    batches: Iterator[pa.RecordBatch], shards: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce a relay shard's records and repartition them for the next stage.

    Rows created by `send` are already at their destination and pass through unchanged.
    """
    passthrough_batches = []

    def iter_relayed_chunks() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            passthrough_batches.append(batch.filter(widths == 0))
            chunks = zip(
                unpack_batches([batch.filter(widths > 0)]), widths[widths > 0].tolist()
            )
            yield from (
                ((kind, width), records) for (_, kind, records), width in chunks
            )

    yield from (
        partition_records(records, width, shards, kind, step)
        for (kind, width), records in coalesce_chunks(iter_relayed_chunks())
    )
    yield from passthrough_batches


def coalesce_chunks(
    chunks: Iterable[tuple[Hashable, np.ndarray]],
) -> Iterator[tuple[Hashable, np.ndarray]]:
    """Concatenate small chunks of the same kind into larger ones."""
    buffers = defaultdict(list)
    counts = defaultdict(int)
    for kind, records in chunks:
        buffers[kind].append(records)
        counts[kind] += records.shape[1]
        if counts[kind] > _GATHERED_RECORDS:
            del counts[kind]
            yield kind, np.concatenate(buffers.pop(kind), axis=1)
    yield from (
        (kind, np.concatenate(buffer, axis=1)) for kind, buffer in buffers.items()
    )


def sum_by_key(chunks: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Group records by key and sum their value fields. Memory use scales with the number of distinct keys."""
    buffer, num_unmerged = [], 0
    for chunk in chunks:
        if num_unmerged > _UNMERGED_RECORDS:
            buffer = [_merge_chunks(buffer, width)]
            num_unmerged = 0
        buffer.append(chunk)
        num_unmerged += chunk.shape[1]
    return _merge_chunks(buffer, width)


def _merge_chunks(chunks: list[np.ndarray], width: int) -> np.ndarray:
    records = np.concatenate(chunks, axis=1) if len(chunks) > 1 else chunks[0]
    group_ids, keys = pd.factorize(combine_hashes(records[:width]))
    merged = np.zeros((len(records), len(keys)), np.int64)
    for field_index, (target, source) in enumerate(zip(merged, records)):
        if field_index < width:
            target[group_ids] = source
        else:
            np.add.at(target, group_ids, source)
    return merged


class RecordIndex:
    """Hash index from record keys to their value fields. Keys must be unique."""

    def __init__(self, records: np.ndarray, width: int) -> None:
        self._keys = pd.Index(combine_hashes(records[:width]))
        self._values = np.pad(records[width:], ((0, 0), (0, 1)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found, and each key's value fields (zeros if missing)."""
        indices = self._keys.get_indexer(combine_hashes(keys))
        return indices >= 0, self._values.take(indices, axis=1)
