"""Pair each document's text with the next document's text, for comparing adjacent documents in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.llm.documents import DOC_KEY_EXPR, select_rows_by_key
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import snapshot
from graphsets.plans.settings import get_parallelism

_RANGE_BYTES = 32 * 1024 * 1024
_ROW_BYTES = 64
_REPEATS_PER_BATCH = 10_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text, following)` for each row, pairing by ascending id and wrapping from last to first.

    Null text is treated as empty, null ids sort last, and ties are broken by a hash of the text. Only
    the keys are sorted globally: they partition the documents into ranges of equal byte size, and the
    first text of each range is also copied to the previous range. Duplicate rows are shuffled once,
    and all copies but one are paired with their own text.
    """
    num_partitions = get_parallelism(docs.sparkSession)
    texts_df = docs.selectExpr("doc_id", "nvl(text, '') AS text")
    keys_df = texts_df.selectExpr(
        DOC_KEY_EXPR,
        "doc_id IS NULL AS no_id",
        f"octet_length(text) + {_ROW_BYTES}L AS bytes",
    )
    keys_df = snapshot(
        keys_df.groupBy(*keys_df.columns).agg(expr("count(*) AS deliveries"))
    ).df
    key_offsets = snapshot(
        with_offset(keys_df, ["no_id", "doc"], length="bytes"),
        total="nvl(sum(bytes), 1)",
        most="nvl(max(deliveries), 1)",
    )
    total_bytes = key_offsets.metrics["total"]
    range_bytes = min(_RANGE_BYTES, total_bytes // num_partitions + 1)
    current_range = f"int((offset + bytes - 1) DIV {range_bytes})"
    previous_range = f"int(pmod(offset - 1, {total_bytes}) DIV {range_bytes})"
    paired_df = (
        select_rows_by_key(texts_df, key_offsets)
        .selectExpr(
            "*",
            f"explode(IF(offset = 0 OR {current_range} <> {previous_range}, array(false, true), array(false))) AS lent",
        )
        .selectExpr(
            "row.*",
            "deliveries",
            "offset",
            "lent",
            f"IF(lent, {previous_range}, {current_range}) AS range",
        )
        .repartitionById(num_partitions, "range")
        .selectExpr(
            "*",
            "lead(text) OVER (PARTITION BY range ORDER BY lent, offset) AS following",
        )
        .where("NOT lent")
        .select("doc_id", "text", "following")
    )
    if key_offsets.metrics["most"] == 1:
        return paired_df
    return paired_df.union(
        select_rows_by_key(texts_df, key_offsets.where("deliveries > 1"))
        .selectExpr(
            "row",
            "deliveries",
            f"explode(sequence(2L, deliveries, {_REPEATS_PER_BATCH})) AS start",
        )
        .repartition(num_partitions)
        .selectExpr(
            "row",
            f"explode(sequence(start, least(start + {_REPEATS_PER_BATCH - 1}, deliveries)))",
        )
        .select("row.doc_id", "row.text", "row.text")
    )
