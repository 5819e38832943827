"""The individual stages of prefix blocking, for inspecting skew and feeding other scorers.

If all sets list their tokens in one global order, two sets that meet a Jaccard threshold share a
token among their first `n - ceil(threshold * n) + 1`. The order is `'token'` (by value) or
`'frequency'` (rarest first, ties by value), which keeps frequent tokens out of most prefixes.
`similarity_join` builds on the same idea with more selective filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.functions.sets import validate_threshold, prefix_length
from graphsets.operators.sets import normalize_sets, postings, count_token_frequencies
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.numbering import collect_chunked_lists
from graphsets.plans.scratch import snapshot
from graphsets.plans.settings import get_task_count


def prefix_tokens(sets: DataFrame, threshold: float, order: str = "token") -> DataFrame:
    """Return `(id, size, token)` for each set's blocking tokens. Empty sets produce no rows."""
    length = prefix_length("size", validate_threshold(threshold))
    if order == "token":
        prefixes = normalize_sets(sets).selectExpr(
            "id", "size", f"explode(slice(tokens, 1, {length})) AS token"
        )
    elif order == "frequency":
        prefixes = _rank_postings(sets).where(f"frequency_rank <= {length}")
    else:
        raise ValueError(f"the order must be 'token' or 'frequency', not {order!r}")
    return prefixes.select("id", "size", "token")


def prefix_index(sets: DataFrame, threshold: float, order: str = "token") -> DataFrame:
    """Return `(token, ids)`: the ascending record ids for each blocking token shared by two or more records.

    Each posting list is a single array. Use `prefix_index_chunks` if a list could be too large for one row.
    """
    return (
        prefix_tokens(sets, threshold, order)
        .groupBy("token")
        .agg(expr("sort_array(collect_list(id)) AS ids"))
        .where("size(ids) > 1")
    )


def prefix_index_chunks(
    sets: DataFrame, threshold: float, order: str = "token", chunk_size: int = 1000
) -> DataFrame:
    """Return `(token, chunk, ids)`: the posting lists of `prefix_index` in chunks, never collecting a full list."""
    if chunk_size < 2:
        raise ValueError(f"chunk_size must be at least 2, not {chunk_size}")
    entries = snapshot(prefix_tokens(sets, threshold, order).drop("size")).df
    chunks = collect_chunked_lists(entries, "token", chunk_size).selectExpr(
        "token", "chunk", "entries.id AS ids"
    )
    return chunks.where("chunk > 0 OR size(ids) > 1")


def candidate_pairs(
    sets: DataFrame, threshold: float, order: str = "token"
) -> DataFrame:
    """Return the `(id_a, id_b)` pairs, with `id_a < id_b`, that share a blocking token and pass the size filter."""
    prefixes = snapshot(prefix_tokens(sets, threshold, order)).df
    return (
        tiled_join(
            prefixes.toDF("id_a", "size_a", "token"),
            prefixes.toDF("id_b", "size_b", "token"),
            "token",
        )
        .where(
            f"id_a < id_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {double(float(threshold))}"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def prefix_join_cost(sets: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Compute the cost of the blocking join for each threshold and token order, without running it.

    Columns: `threshold_pct`; `token_order` (`none` keeps every token); `postings`, the rows on each
    side of the join; `join_rows`, the pairs it compares; and `largest_group`, the maximum number of
    records that share one blocking token.
    """
    plans = []
    for pct in threshold_pcts:
        validate_threshold(pct / 100)
        length = f"size - ({pct} * size + 99) DIV 100 + 1"
        plans += [(pct, "none", "true")]
        plans += [
            (pct, order, f"{order}_rank <= {length}")
            for order in ("token", "frequency")
        ]
    group_sizes = (
        _rank_postings(sets)
        .groupBy("token")
        .agg(
            *(
                expr(f"count_if({predicate}) AS k{i}")
                for i, (_, _, predicate) in enumerate(plans)
            )
        )
    )
    rows = (
        f"{pct}L, '{order}', nvl(sum(k{i}), 0), nvl(sum(k{i} * (k{i} - 1) DIV 2), 0), nvl(max(k{i}), 0)"
        for i, (pct, order, _) in enumerate(plans)
    )
    return group_sizes.selectExpr(
        f"stack({len(plans)}, {', '.join(rows)}) AS (threshold_pct, token_order, postings, join_rows, largest_group)"
    )


def _rank_postings(sets: DataFrame) -> DataFrame:
    """Return postings with each token's 1-based rank within its set, under both token orders."""
    frequencies = snapshot(
        count_token_frequencies(sets), postings="nvl(sum(frequency), 0)"
    )
    num_partitions = get_task_count(sets.sparkSession, frequencies.metrics["postings"])
    postings_df = lookup_join(postings(sets), {"token": frequencies}).repartition(
        num_partitions, "id"
    )
    return postings_df.selectExpr(
        "id",
        "size",
        "token",
        "row_number() OVER (PARTITION BY id ORDER BY token) AS token_rank",
        "row_number() OVER (PARTITION BY id ORDER BY frequency, token) AS frequency_rank",
    )
