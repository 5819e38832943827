"""Similarity scoring for externally generated candidate pairs `(id_a, id_b, ...)`.

Extra columns, the order within each pair and duplicate pairs are preserved. Pairs with a null or
unknown id are dropped. The input may be skewed: one record can appear in any fraction of the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from graphsets.functions.sets import distinct_tokens, jaccard, meets_percent
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import Snapshot, snapshot


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs, putting the smaller id in `id_a`."""
    return pairs.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    ).distinct()


def filter_records_in_pairs(pairs: Snapshot, records: DataFrame) -> Snapshot:
    """Return the records whose `id` appears in a pair. With few pairs, a large table is scanned but not shuffled."""
    ids = pairs.df.selectExpr("explode(array(id_a, id_b)) AS id").distinct()
    return snapshot(
        lookup_join(
            records,
            {"id": replace(pairs, df=ids, rows=2 * pairs.rows, bytes=2 * pairs.bytes)},
            "left_semi",
        )
    )


def join_pair_records(
    pairs: DataFrame | Snapshot, left: Snapshot, right: Snapshot | None = None
) -> DataFrame:
    """Join pairs to tables keyed by `id`, suffixing the added columns with `_a` for `id_a` and `_b` for `id_b`."""
    lookups = {
        f"id_{side}": records.select(
            *(f"{name} AS {name}_{side}" for name in records.df.columns)
        )
        for side, records in (("a", left), ("b", right or left))
    }
    return lookup_join(pairs, lookups)


def compute_pair_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `size_a`, `size_b` and `shared`, the size of the intersection."""
    records = snapshot(sets.selectExpr("id", f"{distinct_tokens('tokens')} AS tokens"))
    return join_pair_records(pairs, records).selectExpr(
        *pairs.columns,
        "bigint(size(tokens_a)) AS size_a",
        "bigint(size(tokens_b)) AS size_b",
        "bigint(size(array_intersect(tokens_a, tokens_b))) AS shared",
    )


def score_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `shared` and the exact Jaccard `similarity`, which is 0 if either set is empty."""
    return compute_pair_overlaps(pairs, sets).selectExpr(
        *pairs.columns, "shared", f"{jaccard()} AS similarity"
    )


def evaluate_thresholds(
    labelled_pairs: DataFrame, sets: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute precision and recall at each threshold against pairs with a ground-truth `is_match` label.

    Columns: `threshold_pct`, `accepted`, `matches`, `accepted_matches`, `match_precision` and
    `match_recall`. A ratio is null if its denominator is 0.
    """
    rows = (
        f"{pct}L, count_if({meets_percent(pct)}), count_if(is_match), count_if(is_match AND {meets_percent(pct)})"
        for pct in threshold_pcts
    )
    return (
        compute_pair_overlaps(
            labelled_pairs.where("is_match IS NOT NULL").select(
                "id_a", "id_b", "is_match"
            ),
            sets,
        )
        .selectExpr(
            f"stack({len(threshold_pcts)}, {', '.join(rows)}) AS (threshold_pct, accepted, matches, accepted_matches)"
        )
        .selectExpr(
            "*",
            "try_divide(accepted_matches, accepted) AS match_precision",
            "try_divide(accepted_matches, matches) AS match_recall",
        )
    )


def build_bottom_k_sketches(sets: DataFrame, size: int = 256) -> DataFrame:
    """Return `(id, summary)`: a bottom-k sketch holding the `size` smallest token hashes of each set."""
    hashes = f"transform({distinct_tokens('tokens')}, token -> xxhash64(token))"
    return sets.selectExpr("id", f"slice(sort_array({hashes}), 1, {size}) AS summary")


def estimate_similarity(
    pairs: DataFrame, sketches: DataFrame, size: int = 256
) -> DataFrame:
    """Add an `estimate` of the Jaccard similarity, using only `build_bottom_k_sketches` output of the same `size`.

    The smallest hashes of two sketches are a uniform sample of the union, and the estimate is the
    fraction of that sample present in both. It is exact if the union fits in a sketch, and otherwise
    has a standard error of at most 0.5 / sqrt(size).
    """
    sample = f"slice(sort_array(array_union(summary_a, summary_b)), 1, {size})"
    intersection_size = (
        "size(array_intersect(sample, array_intersect(summary_a, summary_b)))"
    )
    return (
        join_pair_records(pairs, snapshot(sketches))
        .selectExpr("*", f"{sample} AS sample")
        .selectExpr(
            *pairs.columns,
            f"nvl(try_divide({intersection_size}, size(sample)), 0D) AS estimate",
        )
    )
