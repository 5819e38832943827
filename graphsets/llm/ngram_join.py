"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps would be
saturated. The sets are therefore grouped into blocks first, and each block gets its own trees:

1. Deduplicate identical texts so that they share one set.
2. Count each shingle across all sets and compress each set to a few weighted tokens (`build_token_sets`).
3. Assign each set to the blocks of its rarest tokens, as required by the prefix filter. Split large
   blocks into tiles.
4. Traverse the signature trees within each tile, then across the tile pairs of a block that could
   still contain a new edge.

Results are neither capped nor sampled. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.llm.documents import DOC_KEY_EXPR, select_rows_by_key
from graphsets.llm.groups import find_connected_components
from graphsets.llm.signature_tree import SetCollection, find_similar_pairs
from graphsets.llm.token_sets import build_token_sets
from graphsets.llm.words import (
    combine_hashes,
    ngrams,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    split_batches,
    tokenize_whitespace,
)
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.scratch import Snapshot, keep_only_result, snapshot
from graphsets.plans.settings import TILE_ROWS, get_parallelism

_CONTENT_HASH_EXPR = (
    "struct(xxhash64(text) AS low, xxhash64(1, text) AS high) AS content"
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Shingle length (`words`) and minimum Jaccard similarity (`percent`) for two texts to match.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `words` words
    yields a single shingle containing all of them. A null or blank text has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need at least one word and a percentage above 0 and at most 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, component_size)` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and is null only if
    every id in the component is null. `component_size` counts rows, including duplicates. Rows that
    share an id are matched by text like any other rows. Texts are never truncated, other columns
    are ignored, and an empty input produces an empty result.
    """
    return _cluster_documents(docs, config).df.selectExpr(
        "doc.doc_id", "n_shingles", "keeper.doc_id AS component_id", "component_size"
    )


def dedup_documents(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each group found by `find_near_duplicate_groups`."""
    canonical_keys = (
        _cluster_documents(docs, config)
        .df.where("doc = keeper")
        .groupBy("doc")
        .agg(expr("count(*) AS deliveries"))
    )
    return select_rows_by_key(docs, snapshot(canonical_keys)).select("row.*")


def find_similar_text_pairs(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `(doc_a, doc_b, similarity)` for every matching pair of distinct texts.

    Each text is identified by its smallest `doc_id`. The number of pairs is quadratic in the size of
    a near-duplicate group; `find_near_duplicate_groups` avoids that cost.
    """
    _, distinct_texts = _dedup_exact_texts(docs)
    edges = _links(
        _build_shingle_token_sets(docs, distinct_texts, config),
        config.percent,
        spanning=False,
    )
    id_lookups = {
        endpoint: distinct_texts.select(
            f"node AS {endpoint}", f"doc.doc_id AS {endpoint}_id"
        )
        for endpoint in ("src", "dst")
    }
    sorted_ids_expr = "array_sort(array(src_id, dst_id))"
    return lookup_join(edges, id_lookups).selectExpr(
        f"{sorted_ids_expr}[0] AS doc_a", f"{sorted_ids_expr}[1] AS doc_b", "similarity"
    )


def _cluster_documents(docs: DataFrame, config: NearDuplicateConfig) -> Snapshot:
    """Return `(doc, n_shingles, keeper, component_size)` per row; `keeper` is the group's canonical document."""

    def compute_clusters() -> DataFrame:
        doc_hashes, distinct_texts = _dedup_exact_texts(docs)
        token_sets = _build_shingle_token_sets(docs, distinct_texts, config)
        components = find_connected_components(
            _links(token_sets, config.percent, spanning=True)
        )
        node_components = snapshot(
            lookup_join(token_sets.select("node", "size"), {"node": components}, "left")
        )
        text_components = snapshot(
            lookup_join(distinct_texts, {"node": node_components}).selectExpr(
                "content", "size", "nvl(component, node) AS component"
            )
        )
        doc_components = snapshot(
            lookup_join(doc_hashes, {"content": text_components}, "left").select(
                "doc", "size", "component"
            )
        )
        clustered_docs = doc_components.where("component IS NOT NULL")
        canonical_doc = expr("min_by(doc, struct(doc.doc_id IS NULL, doc)) AS keeper")
        component_stats = snapshot(
            clustered_docs.df.groupBy("component").agg(
                canonical_doc, expr("count(*) AS component_size")
            )
        )
        return (
            lookup_join(clustered_docs, {"component": component_stats})
            .selectExpr("doc", "size AS n_shingles", "keeper", "component_size")
            .union(
                doc_components.df.where("component IS NULL").selectExpr(
                    "doc", "0L", "doc", "1L"
                )
            )
        )

    return keep_only_result(docs.sparkSession, compute_clusters)


def _dedup_exact_texts(docs: DataFrame) -> tuple[Snapshot, Snapshot]:
    """Return `(doc, content)` per row, and `(content, doc, deliveries, node)` for each distinct text's first document."""
    doc_hashes = snapshot(
        docs.selectExpr(DOC_KEY_EXPR, _CONTENT_HASH_EXPR, "octet_length(text) AS bytes")
    )
    first_docs = (
        doc_hashes.df.where("bytes > 0")
        .groupBy("content", "bytes", "doc")
        .agg(expr("count(*) AS deliveries"))
        .groupBy("content", "bytes")
        .agg(expr("min(struct(doc.doc_id IS NULL, doc, deliveries)) AS earliest"))
    )
    distinct_texts = first_docs.selectExpr(
        "content",
        "bytes",
        "earliest.doc",
        "earliest.deliveries",
        "monotonically_increasing_id() AS node",
    )
    return doc_hashes, snapshot(distinct_texts, text_bytes="nvl(sum(bytes), 0)")


def _extract_shingles(
    texts: pa.Array, shingle_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the row index that each hash belongs to."""
    words = tokenize_whitespace(texts)
    word_counts = words.sizes()
    padded_sizes = np.where(word_counts > 0, np.maximum(word_counts, shingle_length), 0)
    offsets = sizes_to_offsets(padded_sizes)
    padded_hashes = np.zeros(offsets[-1], np.int64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.maximum(padded_sizes - shingle_length + 1, 0)
    shingles = ngrams(padded_hashes, shingle_length)[
        concat_ranges(offsets[:-1], shingle_counts)
    ]
    row_indices = sizes_to_segment_ids(shingle_counts)
    is_first_occurrence = ~pd.Index(
        combine_hashes([shingles, row_indices])
    ).duplicated()
    return shingles[is_first_occurrence], row_indices[is_first_occurrence]


def _build_shingle_token_sets(
    docs: DataFrame, distinct_texts: Snapshot, config: NearDuplicateConfig
) -> Snapshot:
    """Build a weighted token set from the shingles of each distinct text (see `build_token_sets`)."""

    def read_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches(batches):
            shingles, row_indices = _extract_shingles(batch["text"], config.words)
            yield shingles, batch["node"].to_numpy()[row_indices]

    def fetch_texts(doc_keys: Snapshot) -> DataFrame:
        rows = select_rows_by_key(
            docs.select("doc_id", "text"), doc_keys.select("doc", "deliveries", "node")
        )
        return rows.select("node", "row.text")

    def sample_texts(fraction: float) -> DataFrame:
        """Sample before the join to avoid shuffling all texts."""
        return fetch_texts(snapshot(distinct_texts.df.sample(fraction, seed=1)))

    return build_token_sets(
        fetch_texts(distinct_texts), read_shingles, config.percent / 100, sample_texts
    )


def _assign_blocks(token_sets: Snapshot) -> Snapshot:
    """Return `(block, node, reach)` assignments such that all sets sharing a prefix token share a block.

    Tokens with the same minimum node hash map to the same block, so a group of near-duplicates is
    compared only a few times rather than once per token.
    """
    prefixes = token_sets.df.selectExpr(
        "node", "tokens", "posexplode(reaches) AS (place, reach)"
    )
    prefixes = prefixes.selectExpr("node", "reach", "tokens[place] AS token")
    token_blocks = prefixes.groupBy("token").agg(
        expr("min(xxhash64(node)) AS block"), expr("count(*) AS holders")
    )
    assignments = lookup_join(
        prefixes, {"token": snapshot(token_blocks.where("holders > 1"))}
    )
    return snapshot(
        assignments.groupBy("block", "node").agg(expr("max(reach) AS reach"))
    )


def _links(token_sets: Snapshot, percent: int, spanning: bool) -> Snapshot:
    """Return all `(src, dst, similarity)` edges or, with `spanning`, a subset with the same connected components."""
    members = _assign_blocks(token_sets)
    tile_rows = TILE_ROWS(token_sets.df.sparkSession)
    block_sizes = members.df.groupBy("block").count()
    blocks = snapshot(
        block_sizes.selectExpr("block", f"ceil(count / {tile_rows}) AS tiles"),
        most_tiles="nvl(max(tiles), 0)",
    )
    candidate_sets = token_sets.where("size(tokens) > 0").select("* EXCEPT (reaches)")
    tiled = lookup_join(members, {"block": blocks, "node": candidate_sets})
    tiled = tiled.selectExpr("*", "pmod(xxhash64(block, node), tiles) AS tile")
    intra_tile_units = tiled.selectExpr(
        "*", "xxhash64(block, tile) AS unit", "false AS on_right", "node AS part"
    )
    if blocks.metrics["most_tiles"] < 2:
        return snapshot(_find_links_in_units(intra_tile_units, percent, spanning))

    # Tile large blocks again with a different hash to connect tiles that hold the same near-duplicate group.
    retiled_units = intra_tile_units.where("tiles > 1").withColumn(
        "unit", expr("xxhash64(pmod(xxhash64(node, block), tiles), block)")
    )
    edges = snapshot(
        _find_links_in_units(
            intra_tile_units.union(retiled_units) if spanning else intra_tile_units,
            percent,
            spanning,
        )
    )
    large_block_members = lookup_join(
        tiled.where("tiles > 1"),
        {"node": find_connected_components(edges.where(str(spanning)))},
        "left",
    )
    large_block_members = snapshot(
        large_block_members.selectExpr(
            "* EXCEPT (component, tile)", "nvl(component, node) AS part"
        )
    )
    return snapshot(
        edges.df.union(
            _find_links_in_units(
                _replicate_to_tile_pairs(large_block_members, percent, tile_rows),
                percent,
                spanning,
            )
        ).distinct()
    )


def _replicate_to_tile_pairs(
    members: Snapshot, percent: int, tile_rows: int
) -> DataFrame:
    """Replicate the members of large blocks to every tile pair that may contain a new edge.

    This is the top level of the traversal. A block's largest connected component needs no internal
    comparisons, so it is tiled separately. Tile pairs are pruned by their set sizes and overlap
    bounds (`reach`).
    """
    components_by_block = members.df.groupBy("block", "part").count().groupBy("block")
    block_stats = snapshot(
        components_by_block.agg(
            expr("max_by(part, count) AS largest"),
            expr("max(count) AS inner"),
            expr("sum(count) AS total"),
        )
    )
    tile_expr = f"pmod(xxhash64(node), ceil(IF(part = largest, inner, total - inner) / {tile_rows}))"
    tiled = snapshot(
        lookup_join(members, {"block": block_stats.where("total > inner")}).selectExpr(
            "*", f"IF(part = largest, -1 - {tile_expr}, {tile_expr}) AS tile"
        )
    )
    bounds = expr(
        "struct(tile, min(size) AS least, max(size) AS most, max(reach) AS reach) AS b"
    )
    tiles = snapshot(tiled.df.groupBy("block", "tile").agg(bounds)).df
    candidate_filter = (
        f"b.tile <= a.tile AND 100 * a.most >= {percent} * b.least AND 100 * b.most >= {percent} * a.least"
        f" AND {100 + percent} * least(a.reach, b.reach) >= {percent} * (a.least + b.least)"
    )
    tile_pairs = tiled_join(
        tiles.where("tile >= 0").selectExpr("block", "b AS a"),
        tiles.drop("tile"),
        "block",
    ).where(candidate_filter)
    pair_sides = tile_pairs.selectExpr(
        "block",
        "xxhash64(block, a, b) AS unit",
        "posexplode(array_distinct(array(a.tile, b.tile))) AS (side, tile)",
    )
    join_key_expr = "struct(block, tile) AS place"
    return tiled_join(
        tiled.df.selectExpr("*", join_key_expr),
        pair_sides.selectExpr(join_key_expr, "unit", "side = 1 AS on_right"),
        "place",
    )


def _find_links_in_units(members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Find edges by traversing the signature trees of each work `unit` (a single tile or a tile pair)."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _batch_by_unit(batches):
            nodes = unit["node"].to_numpy()
            on_right = unit["on_right"].to_numpy(zero_copy_only=False)
            offsets = unit["tokens"].offsets.to_numpy()
            sets = SetCollection(
                *(unit[name].to_numpy() for name in ("size", "reach", "part")),
                *(unit[name].flatten().to_numpy() for name in ("tokens", "weights")),
                offsets - offsets[0],
            )
            right_indices = np.flatnonzero(on_right) if on_right.any() else None
            pairs = np.fromiter(
                find_similar_pairs(
                    sets, np.flatnonzero(~on_right), right_indices, percent, spanning
                ),
                (np.int64, 3),
            )
            if len(pairs):
                a, b, overlap = pairs.T
                similarity = overlap / (sets.sizes[a] + sets.sizes[b] - overlap)
                endpoints = np.minimum(nodes[a], nodes[b]), np.maximum(
                    nodes[a], nodes[b]
                )
                yield pa.record_batch(
                    [*endpoints, similarity], ["src", "dst", "similarity"]
                )

    units = members.select(
        "unit", "on_right", "node", "size", "reach", "part", "tokens", "weights"
    )
    sorted_units = units.repartition(
        get_parallelism(members.sparkSession), "unit"
    ).sortWithinPartitions("unit", "node")
    return sorted_units.mapInArrow(
        find_edges, "src BIGINT, dst BIGINT, similarity DOUBLE"
    ).distinct()


def _batch_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per `unit`. The input batches must be sorted by `unit`."""

    def iter_unit_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            units = batch["unit"].to_numpy()
            starts = find_run_starts(units).tolist()
            yield from (
                (units[start], batch[start:stop])
                for start, stop in zip(starts, [*starts[1:], len(batch)])
            )

    for _, slices in groupby(iter_unit_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
