"""Document keys, and helpers for joining per-document results back to the full rows.

A document is identified by its `doc_id` and `text` together. Ids may therefore be null or reused,
and rows that match on both are duplicates of the same document.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import Snapshot
from graphsets.plans.settings import configured

_BATCH_BYTES = 4 * 1024 * 1024

DOC_KEY_EXPR = "struct(doc_id, xxhash64(text) AS text_hash) AS doc"
"""SQL expression for the document key. Structs compare null fields as equal, so it is a null-safe join key."""


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at the size Python processes at once, to reduce off-heap memory use."""
    return configured(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def wrap_rows(docs: DataFrame, key_expr: str = DOC_KEY_EXPR) -> DataFrame:
    """Return `(row, doc)`, nesting all columns in a struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), expr(key_expr))


def select_rows_by_key(
    docs: DataFrame, selected_keys: Snapshot, key_expr: str = DOC_KEY_EXPR
) -> DataFrame:
    """Join each `doc` key in `selected_keys` to a single wrapped row of `docs`.

    The `deliveries` column of `selected_keys` is the row count per key. Only keys with multiple rows
    are aggregated to deduplicate them.
    """
    unique_rows = lookup_join(
        wrap_rows(docs, key_expr), {"doc": selected_keys.where("deliveries = 1")}
    )
    duplicate_keys = selected_keys.where("deliveries > 1")
    if duplicate_keys.df.isEmpty():
        return unique_rows
    duplicate_groups = lookup_join(
        wrap_rows(docs, key_expr), {"doc": duplicate_keys}
    ).groupBy(*selected_keys.df.columns)
    return unique_rows.unionByName(
        duplicate_groups.agg(expr("min_by(row, to_json(row)) AS row"))
    )
