"""Block-partitioned graph layout for propagating sparse bitsets along edges.

One Spark row per edge per hop costs far more than the few bits it carries. Instead, nodes are
hash-partitioned into blocks, and each block sends all its bits for another block in a few compressed
rows. Messages use channel indices known to both blocks, so no node ids are sent. A channel carries
either one sender's bits to all its receivers in a block, or the merged bits of a block's senders to
one hub. In both cases, a hub's edges are distributed across the blocks of their other endpoints.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from graphsets.plans.joins import lookup_join
from graphsets.plans.network import create_fixed_plan_session, bind_to_session
from graphsets.plans.scratch import Snapshot

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINK_BATCH_SIZE = 10_000

SparseCells = tuple[np.ndarray, np.ndarray]
"""The non-zero bytes of a matrix, as ascending row-major indices and their values."""


def partition_into_blocks(
    edges: DataFrame, hubs: Snapshot, label_sql: str, num_blocks: int
) -> DataFrame:
    """Group `(sender, receiver)` edges into `(block, labels, ends)`, co-partitioned with later hops.

    `hubs` lists each `receiver` with too many edges for one block. `label_sql` is a SQL expression
    for the initial label of a `node`, which must be an integer below 2^31.
    """

    def build_endpoint_sql(node_col: str, peer_col: str, side: int) -> str:
        return f"""struct(int(pmod(xxhash64({node_col}), {num_blocks})) AS block,
                          int(pmod(xxhash64({peer_col}), {num_blocks})) * 4 + nvl(to_hub, 0) + {side} AS port,
                          IF(to_hub IS NULL, sender, receiver) AS channel, {node_col} AS node)"""

    flagged_edges = lookup_join(
        edges, {"receiver": hubs.select("receiver", "2 AS to_hub")}, "left"
    )
    ends = flagged_edges.selectExpr(
        f"inline(array({build_endpoint_sql('sender', 'receiver', 1)}, {build_endpoint_sql('receiver', 'sender', 0)}))"
    )
    ends = bind_to_session(
        create_fixed_plan_session(edges.sparkSession, num_blocks), ends
    )
    return (
        ends.repartition(num_blocks, "block", "port")
        .distinct()
        .selectExpr("*", f"int({label_sql}) AS label")
        .groupBy("block")
        .applyInArrow(_reindex_block, "block INT, labels BINARY, ends BINARY")
        .repartition(num_blocks, "block")
    )


def _reindex_block(ends: pa.Table) -> pa.Table:
    """Pack a block into one row, replacing node ids and each port's channel ids with zero-based indices."""
    port, channel, node, label = (
        ends[name].to_numpy() for name in ("port", "channel", "node", "label")
    )
    _, first_indices, node = np.unique(node, return_index=True, return_inverse=True)
    order = np.lexsort((channel, port))
    port = port[order]
    channel = channel[order]
    node = node[order]
    channel_index = np.cumsum(np.r_[False, channel[1:] != channel[:-1]])
    channel_index -= channel_index[np.searchsorted(port, port)]
    reindexed = np.stack([port, channel_index, node]).astype(np.int32)
    return pa.table(
        {
            "block": ends["block"][:1],
            "labels": [label[first_indices].tobytes()],
            "ends": [reindexed.tobytes()],
        }
    )


@dataclass(frozen=True)
class GraphBlock:
    """A deserialized row of `partition_into_blocks`. Its methods take matrices with one row of bytes per node.

    A port is encoded as 4 * the peer block, plus 2 for edges to hubs, plus 1 on the sending side.
    """

    number: int
    labels: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> GraphBlock:
        labels, ends = (
            np.frombuffer(row[name][0].as_buffer(), np.int32)
            for name in ("labels", "ends")
        )
        return cls(row["block"][0].as_py(), labels, ends.reshape(3, -1))

    def send(self, matrix: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield `(block, port, payload)` messages that deliver each node's row to its receivers."""
        cells = to_sparse_cells(matrix)
        for port in np.unique(self.ends[0][self.ends[0] % 2 == 1]).tolist():
            channels, nodes = self._ends_at(port)
            for indices, values in _iter_copied_cells(
                cells, nodes, channels, matrix.shape[1]
            ):
                indices, inverse = np.unique(indices, return_inverse=True)
                merged = np.zeros(len(indices), np.uint8)
                np.bitwise_or.at(merged, inverse, values)
                yield port // 4, self.number * 4 + (port & 2), pack_cells(
                    (indices, merged)
                )

    def receive(self, matrix: np.ndarray, port: int, payload: bytes) -> None:
        """Merge a message into its receivers' rows with an in-place bitwise OR."""
        for indices, values in _iter_copied_cells(
            unpack_cells(payload), *self._ends_at(port), matrix.shape[1]
        ):
            np.bitwise_or.at(matrix.reshape(-1), indices, values)

    def _ends_at(self, port: int) -> np.ndarray:
        start, stop = np.searchsorted(
            self.ends[0], np.array([port, port + 1], np.int32)
        )
        return self.ends[1:, start:stop].astype(np.int64)


def _iter_copied_cells(
    cells: SparseCells, sources: np.ndarray, targets: np.ndarray, width: int
) -> Iterator[SparseCells]:
    """Yield the cells of each source row reindexed to its target row, one batch of edges at a time."""
    indices, values = cells
    for batch_start in range(0, len(sources), _LINK_BATCH_SIZE):
        source_offsets, target_offsets = (
            rows[batch_start : batch_start + _LINK_BATCH_SIZE] * width
            for rows in (sources, targets)
        )
        starts = np.searchsorted(indices, source_offsets)
        counts = np.searchsorted(indices, source_offsets + width) - starts
        if total := counts.sum():
            selected = np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(
                total
            )
            yield indices[selected] + np.repeat(
                target_offsets - source_offsets, counts
            ), values[selected]


def to_sparse_cells(matrix: np.ndarray) -> SparseCells:
    indices = np.flatnonzero(matrix != 0)
    return indices, matrix.reshape(-1)[indices]


def pack_cells(cells: SparseCells) -> bytes:
    """Delta-encode and compress cells. Most deltas are small, so they compress best split into byte planes."""
    indices, values = cells
    deltas = np.diff(indices, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    compressor = zlib.compressobj(memLevel=7, strategy=zlib.Z_RLE)
    return (
        compressor.compress(deltas.T.tobytes() + values.tobytes()) + compressor.flush()
    )


def unpack_cells(payload: bytes) -> SparseCells:
    byte_planes = np.frombuffer(zlib.decompress(payload), np.uint8).reshape(5, -1)
    return byte_planes[:4].T.copy().view("<u4").cumsum(dtype=np.int64), byte_planes[4]
