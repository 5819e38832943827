"""Compress sets of hashed elements into weighted tokens for a set similarity join.

Element frequencies are counted across all sets. An element that occurs in only one set just adds to
that set's size. Elements with identical posting lists are interchangeable and are merged into one
weighted token, so each set reduces to a few tokens, and sets with too few shared elements are pruned.
Postings are ordinary rows that Spark shuffles, sorts and spills, so their cost does not depend on the
number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from graphsets.llm.documents import limit_arrow_batch_size
from graphsets.llm.words import combine_hashes, sizes_to_segment_ids, find_run_starts
from graphsets.plans.joins import MAX_SKEWED_KEYS
from graphsets.plans.scratch import Snapshot, shuffles_released, snapshot
from graphsets.plans.settings import HOT_KEY_ROWS, get_parallelism

Reader = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]]
"""Converts record batches to `(elements, nodes)` arrays in which each set is complete and contiguous."""

Sampler = Callable[[float], DataFrame]
"""Returns a random sample with the given fraction of a table's rows."""

_HOT_KEY_SAMPLE_HITS = 50
_POSTINGS_PER_BATCH = 200_000

# Sentinel `frequency` values for the row that carries a set's size and for uncounted hot elements.
_SIZE, _HOT = 0, 2**62


def build_token_sets(
    source_df: DataFrame,
    reader: Reader,
    threshold: float,
    sampler: Sampler | None = None,
) -> Snapshot:
    """Return `(node, size, tokens, weights, reaches)` for each non-empty set `reader` extracts from `source_df`.

    Tokens are sorted by ascending frequency. A set that cannot reach the Jaccard `threshold` with any
    other set has no tokens. Similar sets must share a token in their prefixes (prefix filtering), and
    `reaches` holds the suffix weight of each prefix token: its weight plus that of all later tokens.
    Pass `sampler` if `source_df` can be sampled without computing it in full.
    """
    spark = source_df.sparkSession
    hot_elements = _find_hot_elements(
        sampler or partial(source_df.sample, seed=1), reader, HOT_KEY_ROWS(spark)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield postings. Rows with a weight skip frequency counting: set sizes (null element) and hot elements."""
        hot_index = pd.Index(hot_elements)
        for elements, nodes in reader(batches):
            set_starts = find_run_starts(nodes)
            is_cold = hot_index.get_indexer(elements) < 0
            yield _to_record_batch(
                element=elements,
                node=nodes,
                weight=pa.array(np.ones_like(nodes), mask=is_cold),
            )
            sizes = np.diff(set_starts, append=len(nodes))
            yield _to_record_batch(
                element=pa.nulls(len(set_starts), pa.int64()),
                node=nodes[set_starts],
                weight=sizes,
            )

    tokens_df = (
        source_df.mapInArrow(
            emit_postings, "element BIGINT, node BIGINT, weight BIGINT"
        )
        .repartition(get_parallelism(spark), expr("IF(weight IS NULL, element, node)"))
        .sortWithinPartitions("element")
        .mapInArrow(
            _postings_to_tokens,
            "node BIGINT, frequency BIGINT, token BIGINT, weight BIGINT",
        )
    )
    suffix_weight_expr = "sum(weight) OVER (PARTITION BY node ORDER BY frequency DESC, token DESC ROWS UNBOUNDED PRECEDING) AS reach"
    token_list_expr = f"collect_list(IF(frequency = {_SIZE}, NULL, struct(frequency, token, weight, reach)))"
    sets_df = (
        tokens_df.repartition("node")
        .groupBy("node", "frequency", "token")
        .agg(expr("sum(weight) AS weight"))
        .selectExpr("*", suffix_weight_expr)
        .groupBy("node")
        .agg(
            expr(f"max(IF(frequency = {_SIZE}, weight, 0)) AS size"),
            expr(f"sort_array({token_list_expr}) AS held"),
        )
        .selectExpr(
            "*",
            f"filter(held.reach, reach -> reach >= {threshold * (1 - 1e-12)}D * size) AS reaches",
        )
        .withColumn("held", expr("IF(size(reaches) > 0, held, array())"))
        .selectExpr(
            "node", "size", "held.token AS tokens", "held.weight AS weights", "reaches"
        )
    )
    with shuffles_released(spark), limit_arrow_batch_size(spark):
        return snapshot(sets_df)


def _find_hot_elements(
    sampler: Sampler, reader: Reader, hot_key_rows: int
) -> np.ndarray:
    """Return a bounded list of elements estimated from a sample to occur in more than `hot_key_rows` sets.

    These would cause partition skew, so they are ranked last instead of counted. The join result is unaffected.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_key_rows)

    def explode_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(element=elements) for elements, _ in reader(batches))

    counts_df = (
        sampler(fraction)
        .mapInArrow(explode_elements, "element BIGINT")
        .groupBy("element")
        .count()
    )
    hot_df = counts_df.where(col("count") > fraction * hot_key_rows).orderBy(
        desc("count")
    )
    return np.array([row.element for row in hot_df.take(MAX_SKEWED_KEYS)], np.int64)


def _postings_to_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert postings sorted by element to tokens, buffering the last element until its posting list is complete."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for batch in batches:
        weighted = batch.filter(batch["weight"].is_valid())
        postings = batch.filter(batch["weight"].is_null())
        if len(weighted):
            frequencies = np.where(
                weighted["element"].is_null().to_numpy(zero_copy_only=False),
                _SIZE,
                _HOT,
            )
            yield _to_record_batch(
                node=weighted["node"],
                frequency=frequencies,
                token=weighted[0],
                weight=weighted["weight"],
            )
        buffer.append(
            np.stack([postings["element"].to_numpy(), postings["node"].to_numpy()])
        )
        num_buffered += len(postings)
        if num_buffered > _POSTINGS_PER_BATCH:
            records = np.hstack(buffer)
            last_element_start = np.searchsorted(records[0], records[0, -1])
            yield _merge_shared_elements(*records[:, :last_element_start])
            buffer = [records[:, last_element_start:]]
            num_buffered = 0
    yield _merge_shared_elements(*np.hstack(buffer))


def _merge_shared_elements(elements: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """Hash the posting list of each element shared by several sets, and merge equal hashes into one weighted token."""
    frequencies = np.diff(find_run_starts(elements), append=len(elements))
    nodes = nodes[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    element_idx = sizes_to_segment_ids(frequencies)
    tokens = np.zeros(len(frequencies), np.int64)
    np.add.at(tokens, element_idx, combine_hashes([nodes]))
    _, first_idx, counts = np.unique(tokens, return_index=True, return_counts=True)
    weights = np.zeros_like(tokens)
    weights[first_idx] = counts
    nodes = nodes[weights[element_idx] > 0]
    element_idx = element_idx[weights[element_idx] > 0]
    return _to_record_batch(
        node=nodes,
        frequency=frequencies[element_idx],
        token=tokens[element_idx],
        weight=weights[element_idx],
    )


def _to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(columns)
