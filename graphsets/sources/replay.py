"""Replay archived input in its original format, for reruns and backfills.

Every row is emitted exactly once, with its meaning unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from graphsets.functions.literals import double
from graphsets.functions.times import epoch_seconds


def restore_text_files(lines: DataFrame, folder: str) -> None:
    """Append archived `(file_name, line_text)` rows to a folder as text files.

    The output is partitioned by `file_name`, so a large file can be written and read in parallel.
    """
    # Pad a leading byte order mark: any line may start a part file, where the reader would strip it.
    text_df = lines.selectExpr(
        "file_name",
        r"IF(startswith(line_text, '\uFEFF'), ' ', '') || nvl(line_text, '')",
    )
    text_df.write.mode("append").partitionBy("file_name").text(str(folder))


def split_into_batches(
    df: DataFrame, order_col: str, count: int
) -> Iterator[DataFrame]:
    """Split `df` into `count` batches of similar size, ascending by a non-null numeric or timestamp column."""
    sort_key = (
        epoch_seconds(order_col)
        if dict(df.dtypes)[order_col] == "timestamp_ntz"
        else order_col
    )
    quantiles = ", ".join(double(i / count) for i in range(1, count + 1))
    bounds = (
        df.selectExpr(
            f"percentile_approx({sort_key}, array({quantiles}), 1000)"
        ).first()[0]
        or [0] * count
    )
    for low, high in pairwise([None, *bounds[:-1], None]):
        lower_filter = "true" if low is None else f"{sort_key} > {low}"
        upper_filter = "true" if high is None else f"{sort_key} <= {high}"
        yield df.where(f"{lower_filter} AND {upper_filter}")
