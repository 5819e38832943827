"""Equi-joins that keep partitions balanced under key skew.

Skewed keys are detected from a sample. The sample affects only partitioning, never the join
result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from graphsets.functions.literals import in_node_ids
from graphsets.plans.scratch import Snapshot, is_costly, make_reusable, snapshot
from graphsets.plans.settings import (
    HOT_KEY_ROWS,
    TILE_ROWS,
    get_broadcast_limit,
    get_parallelism,
)

# The list of skewed keys is broadcast, so its length is capped. Any key beyond the cap accounts for
# less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 20_000

# Expected number of sampled rows for a key at the skew threshold.
_TARGET_SAMPLE_HITS = 50

# Maximum number of ids to inline in a filter, where predicate pushdown can skip non-matching pages.
_MAX_IN_LIST_KEYS = 1_000

# The Bloom filter is a table of 64-bit words. At maximum load, its false positive rate is about 1 in 6.
_FILTER_ROW_BYTES = 32
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16

# A lookup table is worth prefiltering if it has more than this many bytes per probe-side row.
_PREFILTER_BYTES_PER_ROW = 128

Expansion = Callable[[DataFrame], DataFrame]

Reader = Callable[[str], DataFrame]
"""A function that reads the rows of a stored table matching a SQL predicate."""


def lookup_join(
    rows: DataFrame | Snapshot,
    tables: Mapping[str | tuple[str, ...], Snapshot],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to lookup tables that have one or a few rows per key.

    `tables` maps a join key, or a tuple of keys, to each table. A side is broadcast only if its
    measured size is within the limit, overriding Spark's estimate from compressed file size.
    Otherwise, rows with skewed keys are salted across tasks and the matching lookup rows are
    replicated. Skew detection takes an extra pass over `rows`, so they are materialized first if
    expensive to compute. A table much larger than `rows` is prefiltered by their keys.
    """
    rows_snapshot = rows if isinstance(rows, Snapshot) else None
    spark = (rows_snapshot.df if rows_snapshot else rows).sparkSession
    broadcast_limit = get_broadcast_limit(spark)
    hot_key_rows = HOT_KEY_ROWS(spark)
    if (
        not rows_snapshot
        and any(table.bytes > broadcast_limit for table in tables.values())
        and is_costly(rows)
    ):
        rows_snapshot = snapshot(rows)
    joined = source = rows_snapshot.df if rows_snapshot else rows
    for key, table in tables.items():
        keys = [key] if isinstance(key, str) else list(key)
        if table.bytes <= broadcast_limit:
            joined = joined.join(broadcast(table.df), keys, how)
            continue
        lookup_df = table.df
        if rows_snapshot and rows_snapshot.bytes <= broadcast_limit:
            lookup_df = lookup_df.join(
                broadcast(source.select(*keys)), keys, "left_semi"
            )
        elif (
            rows_snapshot
            and table.bytes > _PREFILTER_BYTES_PER_ROW * rows_snapshot.rows
        ):
            lookup_df = _prefilter_by_keys(lookup_df, keys, rows_snapshot)
        if how == "left_semi":
            # Materialize the rows, or Spark pushes the semi-join below the prefilter.
            joined = make_reusable(_prefilter_by_keys(joined, keys, table))
        is_small = rows_snapshot and rows_snapshot.rows <= hot_key_rows
        if (
            is_small
            or not (
                skewed_keys := _find_skewed_keys({"_left": source}, keys, hot_key_rows)
            ).rows
        ):
            joined = joined.join(lookup_df.hint("merge"), keys, how)
        else:
            left = _salt_rows(joined, skewed_keys, keys, split="_left")
            right = _salt_rows(lookup_df, skewed_keys, keys, copy="_left")
            joined = left.join(right.hint("merge"), [*keys, "_left"], how).drop("_left")
    return joined


def fetch_by_keys(reader: Reader, key: str, keys: Snapshot) -> DataFrame:
    """Read the rows of a large table whose integer `key` is in `keys`."""
    if keys.rows > _MAX_IN_LIST_KEYS:
        return lookup_join(reader("true"), {key: keys.select(key)}, "left_semi")
    return reader(
        in_node_ids(key, {row[0] for row in keys.df.select(key).dropna().collect()})
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join that handles skew on both sides.

    Each side of a skewed key is split into salt buckets, and each pair of buckets (a tile) is joined
    separately, so no task processes a whole group. The partition count is explicit because adaptive
    query execution sizes partitions by input, and the output can be far larger.
    """
    left = make_reusable(left)
    right = make_reusable(right)
    skewed_keys = _find_skewed_keys(
        {"_left": left, "_right": right}, [key], TILE_ROWS(left.sparkSession)
    )
    return _join_salted_tiles(left, right, key, skewed_keys)


def tiled_self_join(
    rows: Snapshot, expand_left: Expansion, expand_right: Expansion, key: str
) -> DataFrame:
    """Run a `tiled_join` of two row-wise expansions of the same table.

    Skewed keys are detected by expanding a sample of the rows, so neither side is computed twice.
    """
    tile_rows = TILE_ROWS(rows.df.sparkSession)
    sample = rows.df.sample(_sample_fraction(tile_rows), seed=1)
    skewed_keys = _find_skewed_keys_in_sample(
        {"_left": expand_left(sample), "_right": expand_right(sample)}, [key], tile_rows
    )
    return _join_salted_tiles(
        expand_left(rows.df), expand_right(rows.df), key, skewed_keys
    )


def _join_salted_tiles(
    left: DataFrame, right: DataFrame, key: str, skewed_keys: Snapshot
) -> DataFrame:
    spark, keys = left.sparkSession, [key]
    if skewed_keys.rows:
        left = _salt_rows(left, skewed_keys, keys, split="_left", copy="_right")
        right = _salt_rows(right, skewed_keys, keys, split="_right", copy="_left")
        keys = [key, "_left", "_right"]
    num_partitions = get_parallelism(spark)
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
    return joined.drop("_left", "_right")


def fan_out(rows: Snapshot, table: DataFrame, key: str) -> DataFrame:
    """Inner-join a search frontier to a large table that has many rows per key.

    A small frontier is broadcast, so the table is scanned without a shuffle. Otherwise, the table is
    prefiltered by the frontier's keys so that few non-matching rows are shuffled.
    """
    if rows.bytes <= get_broadcast_limit(table.sparkSession):
        return table.join(broadcast(rows.df), key)
    return tiled_join(_prefilter_by_keys(table, [key], rows), rows.df, key)


def anti_join_keys(rows: DataFrame, key: str, excluded_keys: Snapshot) -> DataFrame:
    """Remove a small fraction of a large table with an anti-join, shuffling little more than that fraction."""
    excluded_keys = excluded_keys.keys(key)
    if excluded_keys.bytes > get_broadcast_limit(rows.sparkSession):
        rows = make_reusable(rows)
        if splits := _split_by_bloom_filter(rows, [key], excluded_keys):
            possible_matches, non_matches = splits
            return lookup_join(
                possible_matches, {key: excluded_keys}, "left_anti"
            ).unionByName(non_matches)
    return lookup_join(rows, {key: excluded_keys}, "left_anti")


def _prefilter_by_keys(
    df: DataFrame, keys: list[str], filter_keys: Snapshot
) -> DataFrame:
    """Keep rows whose keys may be in `filter_keys`, or all rows if `_split_by_bloom_filter` does not apply."""
    splits = _split_by_bloom_filter(df, keys, filter_keys)
    return splits[0] if splits else df


def _split_by_bloom_filter(
    df: DataFrame, keys: list[str], filter_keys: Snapshot
) -> tuple[DataFrame, DataFrame] | None:
    """Split `df`, without shuffling it, into rows whose keys may be in `filter_keys` and all other rows.

    Uses a broadcast, blocked Bloom filter in which each key sets three bits of one word. Returns
    `None` if the filter would be too large to broadcast or the keys are not `int` or `bigint`.
    """
    num_words = min(
        get_broadcast_limit(df.sparkSession) // _FILTER_ROW_BYTES,
        filter_keys.rows // _KEYS_PER_WORD + 1,
    )
    key_types = {
        dtype for side in (df, filter_keys.df) for _, dtype in side.select(*keys).dtypes
    }
    if filter_keys.rows >= num_words * _MOST_KEYS_PER_WORD or not key_types <= {
        "int",
        "bigint",
    }:
        return None
    hash_sql = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    word_sql = f"shiftrightunsigned({hash_sql}, 18) % {num_words} AS _word"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = snapshot(
        filter_keys.df.groupBy(expr(word_sql)).agg(
            expr(f"bit_or({mask_sql}) AS _marks")
        )
    )
    joined = df.selectExpr("*", word_sql).join(
        broadcast(bloom_filter.df), "_word", "left"
    )
    might_contain = f"(({mask_sql}) & ~_marks) = 0"
    return tuple(
        joined.where(predicate).drop("_word", "_marks")
        for predicate in (might_contain, f"({might_contain}) IS NOT TRUE")
    )


def _key_hash_sql(keys: list[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _key"


def _sample_fraction(rows_per_bucket: int) -> float:
    return min(1.0, _TARGET_SAMPLE_HITS / rows_per_bucket)


def _find_skewed_keys(
    sides: Mapping[str, DataFrame], keys: list[str], rows_per_bucket: int
) -> Snapshot:
    """Return the hashes of the most skewed keys, with the number of salt buckets for each side."""
    samples = {
        name: side.select(*keys).sample(_sample_fraction(rows_per_bucket), seed=1)
        for name, side in sides.items()
    }
    return _find_skewed_keys_in_sample(samples, keys, rows_per_bucket)


def _find_skewed_keys_in_sample(
    samples: Mapping[str, DataFrame], keys: list[str], rows_per_bucket: int
) -> Snapshot:
    first, *others = (
        side.selectExpr(_key_hash_sql(keys), f"'{name}' AS side")
        for name, side in samples.items()
    )
    sample = first.union(*others) if others else first
    hits_per_bucket = _sample_fraction(rows_per_bucket) * rows_per_bucket
    max_buckets = 4 * get_parallelism(sample.sparkSession)
    return snapshot(
        sample.groupBy("_key")
        .agg(*(expr(f"count_if(side = '{name}') AS {name}") for name in samples))
        .where(" OR ".join(f"{name} > {hits_per_bucket}" for name in samples))
        .orderBy(expr(f"-({' + '.join(samples)})"))
        .limit(MAX_SKEWED_KEYS)
        .selectExpr(
            "_key",
            *(
                f"int(least(greatest(ceil({name} / {hits_per_bucket}), 1), {max_buckets})) AS {name}_parts"
                for name in samples
            ),
        )
    )


def _salt_rows(
    df: DataFrame,
    skewed_keys: Snapshot,
    keys: list[str],
    split: str | None = None,
    copy: str | None = None,
) -> DataFrame:
    """Assign each row to one salt bucket of side `split` and replicate it to every bucket of side `copy`.

    The salt depends on the row's values and input partition, not on row order, so it is deterministic
    across task retries and duplicate rows are still spread across buckets.
    """
    columns = [f"`{name}`" for name in df.columns]
    hashable_columns = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    select_exprs = list(columns)
    if split:
        row_hash = f"hash({', '.join(hashable_columns)}, spark_partition_id())"
        select_exprs.append(
            f"IF({split}_parts > 1, pmod({row_hash}, {split}_parts), 0) AS {split}"
        )
    if copy:
        select_exprs.append(f"explode(sequence(0, nvl({copy}_parts, 1) - 1)) AS {copy}")
    with_bucket_counts = df.selectExpr("*", _key_hash_sql(keys)).join(
        broadcast(skewed_keys.df), "_key", "left"
    )
    return with_bucket_counts.selectExpr(*select_exprs)
