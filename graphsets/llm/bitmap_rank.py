"""Rank ids within each group using compressed bitmaps, without sorting the rows.

A container covers 4,096 consecutive ids of one group. It stores only its non-empty 64-bit words, a
summary word that marks which words are present, and a directory of cumulative popcounts. Each task
sets the bits for its own rows, and the partial words are merged with bitwise OR. An id's rank is
the container's base offset, plus a directory entry, plus a popcount. Only the containers are
sorted, to compute their base offsets.

A bitmap cannot represent duplicates, so each container also lists its duplicate ids with their
extra row counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import Snapshot, snapshot

# Null ids map to a dedicated container that sorts before all others.
_BITMAP_POSITION_EXPRS = (
    "nvl(shiftright(id, 12), shiftleft(1L, 63)) AS container",
    "int(nvl(id & 4095, 0)) AS low",
)


@dataclass(frozen=True)
class RankIndex:
    """Containers `(group, container, summary, words, directory, repeats, size, base)` and a duplicate-id flag."""

    containers: Snapshot
    has_repeats: bool


def build_index(df: DataFrame) -> RankIndex:
    """Build a rank index over `(group, id)`: a non-null key and a long that may be null or duplicated."""
    ids = df.selectExpr("group", *_BITMAP_POSITION_EXPRS)
    words = ids.groupBy("group", "container", expr("shiftright(low, 6) AS slot")).agg(
        expr("bit_or(shiftleft(1L, low & 63)) AS bits"), expr("count(*) AS size")
    )
    append_popcount = "(counts, word) -> array_append(counts, element_at(counts, -1) + bit_count(word))"
    merged = snapshot(
        words.groupBy("group", "container")
        .agg(
            expr("bit_or(shiftleft(1L, slot)) AS summary"),
            expr("map_from_entries(collect_list(struct(slot, bits))) AS slots"),
            expr("sum(size) AS size"),
        )
        .selectExpr(
            "* EXCEPT (slots)",
            "array_compact(transform(sequence(0, 63), slot -> slots[slot])) AS words",
        )
        .selectExpr("*", f"aggregate(words, array(0), {append_popcount}) AS directory"),
        repeating="count_if(size > element_at(directory, -1))",
    )
    containers = merged.df.selectExpr(
        "*", "CAST(NULL AS ARRAY<STRUCT<low: INT, surplus: BIGINT>>) AS repeats"
    )
    if merged.metrics["repeating"]:
        duplicate_counts = (
            ids.groupBy("group", "container", "low")
            .agg(expr("count(*) - 1 AS surplus"))
            .where("surplus > 0")
        )
        duplicates = duplicate_counts.groupBy("group", "container").agg(
            expr("collect_list(struct(low, surplus)) AS repeats")
        )
        containers = lookup_join(
            merged, {("group", "container"): snapshot(duplicates)}, "left"
        )
    index_df = with_offset(
        containers, ["container"], within=["group"], length="size"
    ).withColumnRenamed("offset", "base")
    return RankIndex(snapshot(index_df), bool(merged.metrics["repeating"]))


def with_rank(df: DataFrame, index: RankIndex) -> DataFrame:
    """Add `rank` and `sharing` to `(group, id, ...)`: the number of indexed rows in the group with a
    smaller id and with the same id, respectively. Both are null for ids missing from the index.
    """

    def popcount_below(word: str, bit: str) -> str:
        return f"bit_count({word} & ~shiftleft(-1L, {bit}))"

    def count_duplicates(comparison: str) -> str:
        merge_expr = f"(total, other) -> total + IF(other.low {comparison} low, other.surplus, 0)"
        return (
            f"nvl(aggregate(repeats, 0L, {merge_expr}), 0)"
            if index.has_repeats
            else "0L"
        )

    word_index = popcount_below("summary", "shiftright(low, 6)")
    is_indexed = f"bit_get(summary, shiftright(low, 6)) = 1 AND bit_get(get(words, {word_index}), low & 63) = 1"
    rank = f"base + directory[{word_index}] + {popcount_below(f'words[{word_index}]', 'low & 63')} + {count_duplicates('<')}"
    joined = lookup_join(
        df.selectExpr("*", *_BITMAP_POSITION_EXPRS),
        {("group", "container"): index.containers},
        "left",
    )
    return joined.selectExpr(
        *df.columns,
        f"IF({is_indexed}, {rank}, NULL) AS rank",
        f"IF({is_indexed}, 1 + {count_duplicates('=')}, NULL) AS sharing",
    )
