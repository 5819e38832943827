"""Row numbering and ranking without moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import snapshot
from graphsets.plans.settings import get_parallelism

_SERIAL_BITS = 55


def unique_code_sql(band: str) -> str:
    """Return SQL for a unique 64-bit code per row that sorts by `band`, an integer from -256 to 255.

    This avoids a global sort when an approximate order is enough. The codes depend on row order,
    so they must be materialized before use.
    """
    return f"{min_code_sql(band)} + monotonically_increasing_id()"


def min_code_sql(band: str | int) -> str:
    """Return SQL for the smallest code that `unique_code_sql` can generate for `band`."""
    return f"shiftleft(bigint({band}), {_SERIAL_BITS})"


def with_offset(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = (), length: str = "1"
) -> DataFrame:
    """Add an `offset` column: the sum of `length` over the preceding rows in the same group.

    With the default length, this is the zero-based row number. The `within` and `order` columns must
    be non-null and form a unique key. Rows are range-partitioned, and each partition's running sum is
    shifted by the group's total in earlier partitions. Only the first group in a partition can have
    a shift, so the broadcast table of shifts has at most one row per partition.
    """
    num_partitions = get_parallelism(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *within, *order)
    window = f"PARTITION BY {', '.join([*within, '_range'])} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    with_range_id = snapshot(
        partitioned.selectExpr("*", "spark_partition_id() AS _range")
    ).df
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    shifts = (
        with_range_id.groupBy("_range", *within)
        .agg(expr(f"sum({length}) AS _total"))
        .selectExpr(
            "_range",
            *within,
            f"sum(_total) OVER ({partition_clause} ORDER BY _range) - _total AS _shift",
        )
        .where("_shift > 0")
    )
    with_shifts = with_range_id.join(broadcast(shifts), ["_range", *within], "left")
    return with_shifts.repartitionById(num_partitions, "_range").selectExpr(
        *df.columns,
        f"nvl(_shift, 0) + sum({length}) OVER ({window}) - {length} AS offset",
    )


def collect_chunked_lists(df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Collect each key's other columns into a sorted, chunked list of structs: `(<key>, chunk, entries)`.

    Chunks are numbered from 0, and only the last may be shorter than `chunk_size`. Lists that fit in one
    chunk are collected directly. Longer lists are numbered with `with_offset` and collected per chunk, so
    no task holds an entire list; duplicate entries are run-length encoded until that final step.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, not {chunk_size}")
    fields = [name for name in df.columns if name != key]
    entry = f"struct({', '.join(fields)})"
    oversized_keys = snapshot(
        df.groupBy(key).count().where(f"count > {chunk_size}").select(key)
    )
    single_chunk_lists = (
        lookup_join(df, {key: oversized_keys}, "left_anti")
        .repartition(key)
        .groupBy(key)
        .agg(expr("0L AS chunk"), expr(f"sort_array(collect_list({entry})) AS entries"))
    )
    if not oversized_keys.rows:
        return single_chunk_lists
    runs = (
        lookup_join(df, {key: oversized_keys}, "left_semi")
        .groupBy(key, *fields)
        .agg(expr("count(*) AS copies"))
    )
    chunk_ids = (
        f"sequence(offset DIV {chunk_size}, (offset + copies - 1) DIV {chunk_size})"
    )
    copies_in_chunk = f"least(offset + copies, (chunk + 1) * {chunk_size}) - greatest(offset, chunk * {chunk_size})"
    return single_chunk_lists.union(
        with_offset(runs, order=fields, within=[key], length="copies")
        .selectExpr("*", f"explode({chunk_ids}) AS chunk")
        .repartition(key, "chunk")
        .groupBy(key, "chunk")
        .agg(
            expr(
                f"sort_array(flatten(collect_list(array_repeat({entry}, int({copies_in_chunk}))))) AS entries"
            )
        )
    )


def top_n_per_group(df: DataFrame, within: str, order: str, n: int) -> DataFrame:
    """Return the top `n` rows of each group by the SQL `order`, with a one-based rank in `place`.

    Each task emits at most `n` rows per group, however large the group is. Spark applies this window
    group limit itself for small limits on `row_number`; larger limits get an explicit pre-filter here.
    """

    def take_top_n(rows: DataFrame, partition_by: str) -> DataFrame:
        rank_sql = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS place"
        )
        return rows.selectExpr(*df.columns, rank_sql).where(f"place <= {n}")

    candidates = df
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates = take_top_n(
            df.selectExpr("*", "spark_partition_id() AS _task"), f"{within}, _task"
        )
    return take_top_n(candidates, within).selectExpr(
        *df.columns, "bigint(place) AS place"
    )
