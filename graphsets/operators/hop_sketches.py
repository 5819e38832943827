"""Per-hop reachability sketches for all nodes, with landmark pruning to reduce shuffle volume.

A node that is `d` edges from a landmark reaches in `h` hops all that the landmark reaches in `h - d`.
The sketches of a few landmarks are shared with all tasks, so those bits need not be propagated, as
in pruned landmark labelling (Akiba, Iwata and Yoshida, 2013). A node sends only its remaining new
bits, plus a flag for each newly reached landmark. The sketches are identical to those of unpruned
unions for any choice of landmarks; the more paths go through the landmarks, the less data is sent.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import node_id
from graphsets.functions.sketches import BitSketch
from graphsets.plans.blocks import (
    GraphBlock,
    to_sparse_cells,
    partition_into_blocks,
    pack_cells,
    unpack_cells,
)
from graphsets.plans.scratch import make_reusable, scratch_scope, snapshot
from graphsets.plans.settings import HOT_KEY_ROWS, get_task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_LANDMARKS = 16
_MARK_BYTES = 8
_POSITION_BITS = 16

# Sentinel port and block ids. Besides messages, each block emits two state rows for its own next hop
# and result rows for the driver, which are addressed to _NO_BLOCK.
_KEPT_BITS = -1
_KEPT_AGES = -2
_NO_BLOCK = -1
_TOTAL = -1
_HOP_OUTPUT_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("port", pa.int32()),
        ("bits", pa.binary()),
        ("pairs", pa.int64()),
    ]
)


def estimate_pairs_by_hop(links: DataFrame, max_hops: int) -> list[int]:
    """Estimate the number of pairs of distinct nodes within 1 to `max_hops` hops over `(sender, receiver)` links."""
    spark, pair_counts = links.sparkSession, []
    with scratch_scope(spark):
        links = make_reusable(links)
        endpoints = links.selectExpr(
            "stack(2, sender, 1, receiver, 0) AS (node, sends)"
        ).groupBy("node")
        degrees = endpoints.agg(
            expr("sum(sends) AS sends"), expr("sum(1 - sends) AS receives")
        )
        nodes = snapshot(degrees, links="sum(sends)")
        if not nodes.rows:
            return [0] * max_hops
        sketch = BitSketch(nodes.rows)
        num_blocks = get_task_count(spark, nodes.metrics["links"] // 2 + 2 * nodes.rows)
        landmarks = (
            nodes.df.orderBy(expr("-double(sends) * receives"), "node")
            .limit(_NUM_LANDMARKS)
            .collect()
        )
        when_clauses = " ".join(
            f"WHEN {node_id(row.node)} THEN {rank}"
            for rank, row in enumerate(landmarks, 1)
        )
        label_sql = f"shiftleft(CASE node {when_clauses} ELSE 0 END, {_POSITION_BITS}) | {sketch.position('node')}"
        hubs = snapshot(
            nodes.df.where(f"receives > {HOT_KEY_ROWS(spark)}").selectExpr(
                "node AS receiver"
            )
        )
        layout = partition_into_blocks(links, hubs, label_sql, num_blocks).persist()

        history = np.zeros(
            (1, _NUM_LANDMARKS, len(sketch.words) + _MARK_BYTES // 8), np.uint64
        )
        cached_dfs = [layout]
        messages = layout.sparkSession.range(0).selectExpr(
            "0 AS block", "0 AS port", "binary('') AS bits"
        )
        try:
            for hop in range(max_hops + 1):
                run_hop = partial(
                    _BlockHop.take,
                    _BlockHop(hop, max_hops, history, sketch.estimates()),
                )
                rows = layout.groupBy("block").cogroup(messages.groupBy("block"))
                rows = rows.applyInArrow(
                    run_hop, "block INT, port INT, bits BINARY, pairs BIGINT"
                ).persist()
                cached_dfs.append(rows)
                history = np.concatenate([history, np.zeros_like(history[:1])])
                for result in rows.where(f"block = {_NO_BLOCK}").collect():
                    if result.port == _TOTAL:
                        pair_counts.append((hop, result.pairs))
                    else:
                        history[-1, result.port] = np.frombuffer(result.bits, np.uint64)
                if len(cached_dfs) > 2:
                    cached_dfs.pop(1).unpersist()
                messages = rows.where(f"block <> {_NO_BLOCK}").selectExpr(
                    "block + 0 AS block", "port", "bits"
                )
            # Collecting from a cached DataFrame does not release its upstream shuffle files.
            messages.rdd.cleanShuffleDependencies()
        finally:
            for df in reversed(cached_dfs):
                df.unpersist()
    return [
        sum(pairs for pair_hop, pairs in pair_counts if pair_hop == hop)
        for hop in range(1, max_hops + 1)
    ]


@dataclass(frozen=True)
class _BlockHop:
    """One propagation hop for a graph block. Hop 0 initializes each node with its own bit.

    A node's row is its sketch followed by landmark flags. Its *age* for a landmark is the number of
    hops since it received that flag, starting at 1, and `history[age, landmark]` is the sketch of the
    nodes it reaches through the landmark at that age.
    """

    number: int
    max_hops: int
    history: np.ndarray
    estimates: np.ndarray

    def take(self, layout: pa.Table, messages: pa.Table) -> pa.Table:
        """Run the hop and return the block's results, plus its state and outgoing messages unless it is the last."""
        block = GraphBlock.of(layout)
        received, saved_bits, ages = self._gathered(block, messages)
        landmark_rows = np.flatnonzero(block.labels >> _POSITION_BITS)
        landmarks = (block.labels[landmark_rows] >> _POSITION_BITS) - 1

        flags = np.unpackbits(
            received[:, -_MARK_BYTES:], axis=1, count=_NUM_LANDMARKS
        ).astype(bool) & (ages == 0)
        received[:, -_MARK_BYTES:] = 0
        ages = ages + (flags | (ages > 0))
        # A landmark looks up its own sketch from the previous hop.
        flags[landmark_rows, landmarks], ages[landmark_rows, landmarks] = (
            self.number == 0,
            self.number,
        )

        landmark_bits = np.zeros_like(received).view(np.uint64)
        for landmark in range(_NUM_LANDMARKS):
            landmark_bits |= self.history[:, landmark][ages[:, landmark]]
        sketches = (received | saved_bits).view(np.uint64) | landmark_bits
        pair_count = (self.estimates[np.bitwise_count(sketches).sum(axis=1)] - 1).sum()
        rows = [(_NO_BLOCK, _TOTAL, None, int(pair_count))]
        rows += [
            (_NO_BLOCK, int(idx), sketches[row].tobytes(), None)
            for row, idx in zip(landmark_rows, landmarks)
        ]
        if self.number < self.max_hops:
            residual_bits = (sketches & ~landmark_bits).view(np.uint8)
            residual_bits[landmark_rows] = 0
            rows.append(
                (
                    block.number,
                    _KEPT_BITS,
                    pack_cells(to_sparse_cells(residual_bits)),
                    None,
                )
            )
            rows.append(
                (
                    block.number,
                    _KEPT_AGES,
                    zlib.compress(ages.T.tobytes(), level=1),
                    None,
                )
            )
            residual_bits &= ~saved_bits
            residual_bits[:, -_MARK_BYTES:][:, : _NUM_LANDMARKS // 8] = np.packbits(
                flags, axis=1
            )
            rows += [(*message, None) for message in block.send(residual_bits)]
        return pa.table(list(map(list, zip(*rows))), schema=_HOP_OUTPUT_SCHEMA)

    def _gathered(
        self, block: GraphBlock, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode messages into each node's received bits, and its saved bits and ages from the previous hop."""
        num_nodes = len(block.labels)
        received, saved_bits = np.zeros(
            (2, num_nodes, 8 * self.history.shape[2]), np.uint8
        )
        ages = np.zeros(
            (num_nodes, _NUM_LANDMARKS), np.min_scalar_type(self.max_hops + 1)
        )
        if self.number == 0:
            positions = block.labels % 2**_POSITION_BITS
            received[np.arange(num_nodes), positions // 8] = 1 << positions % 8
        for port, payload in zip(
            messages["port"].to_pylist(), messages["bits"].to_pylist()
        ):
            if port == _KEPT_BITS:
                saved_bits.put(*unpack_cells(payload))
            elif port == _KEPT_AGES:
                ages[:] = (
                    np.frombuffer(zlib.decompress(payload), ages.dtype)
                    .reshape(-1, num_nodes)
                    .T
                )
            else:
                block.receive(received, port, payload)
        return received, saved_bits, ages
