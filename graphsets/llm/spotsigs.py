"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a stop word (the anchor) followed by the next few content words. Stop words are
frequent in prose but rare in menus and captions, so the signature set captures a page's main content
rather than its boilerplate. Fingerprints are compared by the Jaccard similarity of their sets.

For matching, sets are partitioned by length so that any match is in the same or an adjacent partition.
Within a partition, sets are joined on their rarest signatures (prefix filtering). Pairs that cannot
reach the threshold are pruned by a length filter, a positional filter on the remaining signatures of
each set, and a bitmap filter that detects signatures present in only one of the two sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nvl,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from graphsets.llm.documents import select_rows_by_key, limit_arrow_batch_size
from graphsets.llm.groups import find_bucket_components
from graphsets.llm.token_sets import build_token_sets
from graphsets.llm.words import (
    combine_hashes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    tokenize_normalised,
    find_run_starts,
    split_batches,
    slice_texts,
)
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.scratch import (
    Snapshot,
    keep_only_result,
    shuffles_released,
    snapshot,
)

# Stop words for English, French, German and Spanish: articles, forms of "to be" and common linking words.
COMMON_WORDS = (
    "a an the is are was were be of and to in that it for with as on by this "
    "le la les un une des du de est et que qui dans pour sur "
    "der die das den dem ein eine ist und zu von mit im für nicht "
    "el los las una es y en del por con para se"
)

_DOC_KEY_EXPR = "struct(doc_id, xxhash64(signatures) AS digest) AS doc"
_BITMAP_COLUMNS = ("bitmap0", "bitmap1")


def hash_anchor_words(words: str) -> tuple[int, ...]:
    """Tokenize and hash `words` for use as `SpotSigsConfig.anchors`."""
    return tuple(tokenize_normalised(pa.array([words])).hashes.tolist())


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature extraction parameters: each anchor is followed by `chain` content words spaced `distance` apart.

    The same rule applies to all text: a word is an anchor if it is in `anchors`, or if no word from
    `anchors` occurs within `reach` words of it. Text in a language that the anchors do not cover is
    therefore still fingerprinted, regardless of what else the document contains.
    """

    anchors: tuple[int, ...] = field(
        default=hash_anchor_words(COMMON_WORDS), repr=False
    )
    chain: int = 2
    distance: int = 1
    reach: int = 12

    def __post_init__(self) -> None:
        if min(self.chain, self.distance, self.reach) < 1:
            raise ValueError("chain, distance and reach must be positive")


def learn_anchors(
    docs: DataFrame,
    config: SpotSigsConfig = SpotSigsConfig(),
    most: int = 64,
    coverage: float = 0.25,
) -> SpotSigsConfig:
    """Return a copy of `config` that uses the most frequent words in the corpus as anchors.

    Selects up to `most` words that together make up at most a fraction `coverage` of all word
    occurrences. Ties are broken by word hash. An empty input yields no anchors.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            codes, unique_hashes = pd.factorize(
                tokenize_normalised(batch["text"]).hashes
            )
            yield pa.record_batch({"word": unique_hashes, "n": np.bincount(codes)})
            # The row with a null word holds the total count, so it sorts first.
            yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(codes)]})

    word_counts_df = (
        docs.select("text")
        .mapInArrow(count_words, "word BIGINT, n BIGINT")
        .groupBy("word")
        .agg(expr("sum(n) AS n"))
    )
    with shuffles_released(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        top_rows = word_counts_df.orderBy(desc("n"), "word").take(most + 1)
    cumulative_counts = np.cumsum([row.n for row in top_rows[1:]])
    return replace(
        config,
        anchors=tuple(
            row.word
            for row, n in zip(top_rows[1:], cumulative_counts)
            if n <= coverage * top_rows[0].n
        ),
    )


def extract_signatures(
    text: Column | str, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the distinct spot signatures of the full text as a sorted array of 48-bit hashes.

    Case and punctuation are ignored, and a chain may be truncated at the end of the text. Text that
    is null or contains no words has no signatures; any other text has at least one.
    """

    @arrow_udf("array<bigint>")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signatures(texts[batch_slice], config)
                for batch_slice in slice_texts(texts)
            ]
        )

    return extract(text)


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a signature array as a string of space-separated hexadecimal values."""
    return array_join(transform(fingerprint, F.hex), " ")


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature arrays, or 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def fingerprint_documents(
    docs: DataFrame, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return `(doc_id, signatures)` for each row, including duplicates and null ids. Other columns are ignored."""
    return docs.select("doc_id", extract_signatures("text", config).alias("signatures"))


def match_fingerprints(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `(doc_id, class_id, class_size)` for each `(doc_id, signatures)` row, using `cluster_fingerprints`."""
    clusters = cluster_fingerprints(fingerprints, threshold)
    return with_cluster_columns(
        fingerprints.select("doc_id", "signatures"), clusters
    ).drop("signatures")


def cluster_fingerprints(fingerprints: DataFrame, threshold: float = 0.8) -> Snapshot:
    """Assign a cluster to each distinct fingerprint in `(doc_id, signatures)`, for use with `with_cluster_columns`.

    Clusters are the connected components of fingerprints with a similarity of at least `threshold`.
    `class_id` is the cluster's minimum id (null only if all ids are null) and `class_size` is its row
    count, including duplicates. Identical fingerprints are never compared, and near-duplicates only
    until they are connected. An empty input yields no clusters. The input is scanned several times
    and is not persisted.
    """

    def build_clusters() -> DataFrame:
        distinct_fingerprints, token_sets, members_df = _partition_fingerprints(
            fingerprints, threshold
        )
        # Prefer the set with the fewest unshared signatures, since it can match the most other sets.
        components = find_bucket_components(
            members_df,
            lambda pairs_df: _links(pairs_df, token_sets, threshold),
            "struct(size - reach, node)",
        )
        assignments = snapshot(
            lookup_join(distinct_fingerprints, {"node": components}, "left").withColumn(
                "node", nvl("component", "node")
            )
        )
        clusters_df = assignments.df.groupBy("node").agg(
            expr("min(least_id) AS class_id"), expr("sum(rows) AS class_size")
        )
        return lookup_join(assignments, {"node": snapshot(clusters_df)}).select(
            "doc.digest", "class_id", "class_size"
        )

    with shuffles_released(fingerprints.sparkSession), limit_arrow_batch_size(
        fingerprints.sparkSession
    ):
        return keep_only_result(fingerprints.sparkSession, build_clusters)


def with_cluster_columns(df: DataFrame, clusters: Snapshot) -> DataFrame:
    """Add `class_id` and `class_size` to rows with `doc_id` and `signatures`. Empty fingerprints are singletons."""
    keyed_df = df.select(
        struct("*").alias("row"), xxhash64("signatures").alias("digest")
    )
    row_struct = col("row").withField("class_id", expr("nvl(class_id, row.doc_id)"))
    row_struct = row_struct.withField("class_size", expr("nvl(class_size, 1)"))
    return (
        lookup_join(keyed_df, {"digest": clusters}, "left")
        .select(row_struct.alias("row"))
        .select("row.*")
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return `(doc_a, doc_b, likeness)` for each matching pair of distinct fingerprints, identified by their minimum ids.

    A large group of near-duplicates produces a quadratic number of pairs; `match_fingerprints` avoids this.
    """
    distinct_fingerprints, token_sets, members_df = _partition_fingerprints(
        fingerprints, threshold
    )
    other_members_df = members_df.selectExpr(
        "bucket", *(f"{name} AS other_{name}" for name in members_df.columns[1:])
    )
    edges = _links(
        tiled_join(members_df, other_members_df, "bucket").where("node < other_node"),
        token_sets,
        threshold,
    )
    id_lookups = {
        endpoint: distinct_fingerprints.select(
            f"node AS {endpoint}", f"least_id AS {endpoint}_id"
        )
        for endpoint in ("src", "dst")
    }
    sorted_ids = "array_sort(array(src_id, dst_id))"
    return lookup_join(edges, id_lookups).selectExpr(
        f"{sorted_ids}[0] AS doc_a", f"{sorted_ids}[1] AS doc_b", "likeness"
    )


def _compute_signatures(texts: pa.Array, config: SpotSigsConfig) -> pa.Array:
    words = tokenize_normalised(texts)
    hashes = words.hashes
    row_ids = sizes_to_segment_ids(words.sizes())
    positions = np.arange(len(words.hashes))
    is_stop_word = pd.Index(hashes).isin(np.array(config.anchors, np.int64))
    stop_words_before = sizes_to_offsets(is_stop_word)
    window_starts = np.maximum(positions - config.reach, words.offsets[row_ids])
    window_ends = np.minimum(positions + config.reach + 1, words.offsets[row_ids + 1])
    anchor_positions = np.flatnonzero(
        is_stop_word
        | (stop_words_before[window_starts] == stop_words_before[window_ends])
    )
    row_ids = row_ids[anchor_positions]
    content_hashes = np.append(hashes[~is_stop_word], 0)
    content_words_before = sizes_to_offsets(~is_stop_word)
    chain_starts = content_words_before[anchor_positions + 1]
    content_ends = content_words_before[words.offsets[row_ids + 1]]
    chain_indices = (
        chain_starts + step * config.distance - 1 for step in range(1, config.chain + 1)
    )
    signatures = combine_hashes(
        [
            hashes[anchor_positions],
            *(
                content_hashes[np.where(index < content_ends, index, -1)]
                for index in chain_indices
            ),
        ]
    ) & (2**48 - 1)
    order = np.argsort(signatures)
    order = order[
        np.argsort(row_ids[order].astype(np.min_scalar_type(len(texts))), kind="stable")
    ]
    unique_indices = order[find_run_starts(row_ids[order], signatures[order])]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(
            np.bincount(row_ids[unique_indices], minlength=len(texts))
        ).astype(np.int32),
        signatures[unique_indices],
    )


def _partition_fingerprints(
    fingerprints: DataFrame, threshold: float
) -> tuple[Snapshot, Snapshot, DataFrame]:
    """Return the distinct fingerprints, the token sets of those that may match, and their `(bucket, node, bounds...)`.

    Buckets are keyed by length partition and token. Each set is assigned to its own partition and
    replicated to the one below with `guest = 1`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    fingerprints = fingerprints.select("doc_id", "signatures")
    non_empty_keys_df = snapshot(
        fingerprints.selectExpr(_DOC_KEY_EXPR, "size(signatures) AS size")
    ).df.where("size > 0")
    distinct_fingerprints = snapshot(
        non_empty_keys_df.groupBy("doc")
        .agg(expr("count(*) AS deliveries"))
        .groupBy("doc.digest")
        .agg(
            expr("min(struct(doc, deliveries)) AS one"),
            F.min("doc.doc_id"),
            F.sum("deliveries"),
        )
        .toDF("digest", "one", "least_id", "rows")
        .selectExpr(
            "one.*", "least_id", "rows", "monotonically_increasing_id() AS node"
        )
    )

    def flatten_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for nodes, signature_lists in (batch.columns for batch in batches):
            yield signature_lists.flatten().to_numpy(), np.repeat(
                nodes.to_numpy(), signature_lists.value_lengths().to_numpy()
            )

    representatives_df = select_rows_by_key(
        fingerprints,
        distinct_fingerprints.select("doc", "deliveries", "node"),
        _DOC_KEY_EXPR,
    )
    token_sets = build_token_sets(
        representatives_df.select("node", "row.signatures"),
        flatten_signatures,
        threshold,
    )
    token_sets = snapshot(token_sets.df.where("size(reaches) > 0"))
    length_partition = f"floor(ln(size) / {1e-6 - math.log(threshold)}D)"
    bitmap_exprs = (
        f"""aggregate(filter(tokens, token -> pmod(shiftright(token, 6), {len(_BITMAP_COLUMNS)}) = {i}), 0L,
                      (bits, token) -> bits | shiftleft(1L, int(token & 63))) AS {name}"""
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    members_df = (
        token_sets.df.selectExpr(
            "node", "size", "tokens", "reaches", "reaches[0] AS held", *bitmap_exprs
        )
        .selectExpr("* EXCEPT (reaches)", "posexplode(reaches) AS (place, reach)")
        .selectExpr("*", "explode(array(0, 1)) AS guest")
        .selectExpr(
            f"xxhash64({length_partition} - guest, tokens[place]) AS bucket",
            "* EXCEPT (tokens, place)",
        )
    )
    return distinct_fingerprints, token_sets, members_df


def _links(pairs_df: DataFrame, token_sets: Snapshot, threshold: float) -> Snapshot:
    """Return `(src, dst, likeness)` for the candidate pairs that pass pruning and an exact Jaccard check."""
    relaxed_threshold = f"{threshold * (1 - 1e-9)}D"

    def build_overlap_bound(prefix: str, other_prefix: str) -> str:
        return " - ".join(
            [
                f"{prefix}held",
                *(
                    f"bit_count({prefix}{name} & ~{other_prefix}{name})"
                    for name in _BITMAP_COLUMNS
                ),
            ]
        )

    max_overlap = f"least(reach, other_reach, {build_overlap_bound('', 'other_')}, {build_overlap_bound('other_', '')})"
    candidates_df = (
        pairs_df.where(
            f"guest + other_guest < 2 AND least(size, other_size) >= {relaxed_threshold} * greatest(size, other_size)"
        )
        .where(
            f"(1 + {relaxed_threshold}) * {max_overlap} >= {relaxed_threshold} * (size + other_size)"
        )
        .selectExpr(
            "least(node, other_node) AS src",
            "greatest(node, other_node) AS dst",
            "size + other_size AS sizes",
        )
        .distinct()
    )
    set_lookups = {
        endpoint: token_sets.select(
            f"node AS {endpoint}", f"struct(tokens, weights) AS {endpoint}_set"
        )
        for endpoint in ("src", "dst")
    }
    # A token's weight is the number of signatures it represents, so expand it into that many elements.
    expand_token = "(token, weight) -> sequence(token DIV 2, token DIV 2 + weight - 1)"
    src_elements, dst_elements = (
        f"flatten(zip_with({endpoint}_set.tokens, {endpoint}_set.weights, {expand_token}))"
        for endpoint in set_lookups
    )
    overlap_expr = (
        f"stack(1, size(array_intersect({src_elements}, {dst_elements}))) AS shared"
    )
    overlaps_df = lookup_join(candidates_df, set_lookups).selectExpr(
        "src", "dst", "sizes", overlap_expr
    )
    scored_df = overlaps_df.selectExpr(
        "src", "dst", "shared / (sizes - shared) AS likeness"
    )
    return snapshot(scored_df.where(col("likeness") >= threshold))
