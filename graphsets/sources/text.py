"""Readers for the edge list and set text formats.

An edge line is `edge_id src dst weight`, and a set line is `id token token ...`. Fields are
separated by spaces, tabs or CRs, ids and tokens are 64-bit integers, and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphsets.functions.text import fields, parse_finite_decimal, parse_integer

_LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `(file_name, line_text)` from a file, a glob, or recursively from a folder."""
    return spark.read.text(
        str(path), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream `(file_name, line_text)` from files as they arrive in a folder."""
    stream = spark.readStream.options(**options).text(
        str(folder), lineSep="\n", recursiveFileLookup=True
    )
    return stream.selectExpr(*_LINE_COLUMNS)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and add the columns `status`, `edge_id`, `src`, `dst` and `weight`.

    The status is `blank` if there are no fields, `malformed` unless the second and third are
    integers, `weighted` if there are exactly four and the last is a finite decimal, and otherwise
    `unweighted`. Unparseable values are null, as are all values of a malformed line.
    """
    parsed = _parse_once(
        lines,
        "size(fields) AS field_count",
        f"{parse_integer('get(fields, 0)')} AS edge_id",
        f"{parse_integer('get(fields, 1)')} AS src",
        f"{parse_integer('get(fields, 2)')} AS dst",
        f"IF(size(fields) = 4, {parse_finite_decimal('get(fields, 3)')}, NULL) AS weight",
    )
    status = """CASE WHEN field_count = 0 THEN 'blank'
                     WHEN src IS NULL OR dst IS NULL THEN 'malformed'
                     WHEN weight IS NULL THEN 'unweighted'
                     ELSE 'weighted' END"""
    exprs = (
        f"IF(src IS NULL OR dst IS NULL, NULL, {name}) AS {name}"
        for name in ("edge_id", "src", "dst", "weight")
    )
    return parsed.selectExpr(*lines.columns, f"{status} AS status", *exprs)


def parse_set_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and add the columns `status` (`good`, `blank` or `malformed`), `id` and `tokens`.

    Any non-integer field makes the whole line malformed, with null `id` and `tokens`.
    """
    parsed = _parse_once(
        lines, f"transform(fields, field -> {parse_integer('field')}) AS numbers"
    )
    status = """CASE WHEN size(numbers) = 0 THEN 'blank'
                     WHEN exists(numbers, number -> number IS NULL) THEN 'malformed'
                     ELSE 'good' END"""
    return parsed.selectExpr("*", f"{status} AS status").selectExpr(
        *lines.columns,
        "status",
        "IF(status = 'good', numbers[0], NULL) AS id",
        "IF(status = 'good', slice(numbers, 2, size(numbers)), NULL) AS tokens",
    )


def merge_set_lines(records: DataFrame) -> DataFrame:
    """Merge lines into one `(id, tokens, line_count)` row per id, with tokens deduplicated and sorted."""
    return (
        records.selectExpr("id", "posexplode_outer(tokens) AS (position, token)")
        .groupBy("id")
        .agg(
            expr("sort_array(collect_set(token)) AS tokens"),
            expr("count_if(nvl(position, 0) = 0) AS line_count"),
        )
    )


def read_edges(
    spark: SparkSession, path: str, weighted: bool = True, strict: bool = True
) -> DataFrame:
    """Read `(edge_id, src, dst, weight)` from edge list files, or only `(src, dst)` if not `weighted`.

    In unweighted mode, a line only needs valid endpoints. An invalid line fails the query if
    `strict`, and is skipped otherwise.
    """
    is_valid = (
        "status = 'weighted'" if weighted else "status IN ('weighted', 'unweighted')"
    )
    columns = ("edge_id", "src", "dst", "weight") if weighted else ("src", "dst")
    return _filter_valid_lines(
        parse_edge_lines(read_lines(spark, path)), is_valid, strict
    ).select(*columns)


def read_sets(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read `(id, tokens)` from set files, merging lines with the same id into one record.

    A malformed line fails the query if `strict`, and is skipped otherwise.
    """
    return merge_set_lines(
        _filter_valid_lines(
            parse_set_lines(read_lines(spark, path)), "status = 'good'", strict
        )
    ).drop("line_count")


def _parse_once(lines: DataFrame, *exprs: str) -> DataFrame:
    """Add columns computed by SQL expressions over each line's `fields` array.

    The expressions are wrapped in a generator so that Spark does not inline the parsing into every
    downstream filter.
    """
    split_df = lines.selectExpr("*", f"{fields('line_text')} AS fields")
    return split_df.selectExpr(
        *lines.columns, f"inline(array(struct({', '.join(exprs)})))"
    )


def _filter_valid_lines(parsed: DataFrame, is_valid: str, strict: bool) -> DataFrame:
    if not strict:
        return parsed.where(is_valid)
    error_message = (
        "format_string('malformed line in %s: %.200s', file_name, line_text)"
    )
    return parsed.where(
        f"CASE WHEN {is_valid} THEN true WHEN status = 'blank' THEN false ELSE raise_error({error_message}) END"
    )
