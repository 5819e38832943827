"""Writers and readers for results stored as tab-separated text.

Sorted results are written as multiple part files that are globally ordered by file name, which
avoids coalescing to a single partition. Doubles are written at full precision and round-trip
exactly. Writers fail if the output folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.functions.text import ROUTE_SEPARATOR, format_route
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import make_reusable, snapshot


def write_node_values(values: DataFrame, path: str) -> None:
    """Write `(node, avg_weight)` as `node<TAB>avg_weight`, preserving row order."""
    _write(values, path, "node", "avg_weight")


def write_paths(paths: DataFrame, path: str) -> None:
    """Write `(node, distance, path)` as `node<TAB>distance<TAB>4->2->0`, sorted by node."""
    _write(
        make_reusable(paths).orderBy("node"),
        path,
        "node",
        "distance",
        format_route("path"),
    )


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write `(id_a, id_b, similarity)` as `(id_a,id_b)<TAB>similarity`, sorted by the ids."""
    _write(
        make_reusable(pairs).orderBy("id_a", "id_b"),
        path,
        "concat('(', id_a, ',', id_b, ')')",
        "similarity",
    )


def read_node_values(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read `(node, avg_weight)`. If `numbered`, add a 1-based `line_no` across all files in name order."""
    lines = (
        _read_numbered_lines(spark, path) if numbered else spark.read.text(str(path))
    )
    return _split_lines(lines, r"\t").selectExpr(
        "bigint(parts[0]) AS node", "double(parts[1]) AS avg_weight", *lines.columns[1:]
    )


def read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Read `(node, distance, path)` from the output of `write_paths`."""
    return _split_lines(spark.read.text(str(path)), r"\t").selectExpr(
        "bigint(parts[0]) AS node",
        "double(parts[1]) AS distance",
        f"CAST(split(parts[2], '{ROUTE_SEPARATOR}') AS ARRAY<BIGINT>) AS path",
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read `(id_a, id_b, similarity)` from the output of `write_pairs`."""
    return _split_lines(spark.read.text(str(path)), r"[(,)\t]+").selectExpr(
        "bigint(parts[1]) AS id_a",
        "bigint(parts[2]) AS id_b",
        "double(parts[3]) AS similarity",
    )


def _write(df: DataFrame, path: str, *exprs: str) -> None:
    fields_sql = ", ".join(f"string({expr})" for expr in exprs)
    df.selectExpr(rf"concat_ws('\t', {fields_sql})").write.mode("errorifexists").text(
        str(path)
    )


def _split_lines(lines: DataFrame, separator: str) -> DataFrame:
    return lines.selectExpr("*", f"split(value, r'{separator}') AS parts")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a global `line_no`. Each file block is read in order, so only per-block counts need sorting."""
    lines = snapshot(
        spark.read.text(str(path)).selectExpr(
            "value",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
        )
    ).df
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.expr("count(*) AS lines"), F.expr("max(serial) AS last_serial"))
        .selectExpr(
            "file_name",
            "block",
            "sum(lines) OVER (ORDER BY file_name, block) - last_serial AS shift",
        )
    )
    return lookup_join(lines, {("file_name", "block"): snapshot(offsets)}).selectExpr(
        "value", "serial + shift AS line_no"
    )
