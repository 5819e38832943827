"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target is its weighted share of the word budget, capped at a multiple of its size. Every
document first gets `floor(target / source_size)` guaranteed copies. The remainder of the target is
filled by a sample with a fixed word count: documents are ranked by the odds of a uniform random
number divided by the odds of their inclusion probability, and selected in that order until the
target is reached. The running total is computed per range, so a large source is never processed in
a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from graphsets.llm.documents import select_rows_by_key
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import Snapshot, snapshot

_WORD_COUNT_EXPR = r"bigint(nvl(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)) AS size"
_DOC_SOURCE_KEY_EXPR = "struct(doc_id, xxhash64(text) AS text_hash, source) AS doc"

# Non-null join key that sorts sources by code point, with the null source last.
_STRATUM_EXPR = "nvl(concat('0', doc.source), '1') AS stratum"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling parameters for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total word budget is `budget` times
    the input word count. No document is sampled more than `max_copies` times; a source's shortfall is
    redistributed to the others by weight. `priority` is a SQL expression over a document's `size`;
    inclusion probabilities within a source are proportional to it. The default slightly favours longer
    documents over stubs, while `"1"` samples uniformly.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    priority: str = "log1p(size)"
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "need some weights, none negative, a budget of at least 0 and max_copies of at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan `(doc_id, size, source_size, target, taken, copies, source)` for each row of `docs`.

    Sizes count words separated by ASCII whitespace, and `taken` is `copies * size`. Each source ends
    up within half a document of its target. A null source is treated like any other, null and blank
    texts are never sampled, and duplicate rows are sampled independently. The result is deterministic
    for a given input and seed, regardless of row order or partitioning: rank ties, such as between
    documents with inclusion probability 0 or 1, are broken by `doc_id` (nulls first) and then by text
    hash. Texts are never truncated, and empty input gives an empty plan.
    """
    return _sample_documents(docs, config).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "doc.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each row of `docs` repeated as many times as `plan_mix` specifies.

    The `copy` column numbers each document's copies from 1 and overwrites any existing column of that name.
    """
    counts_df = (
        _sample_documents(docs, config)
        .groupBy("doc")
        .agg(expr("count(*) AS deliveries"), expr("sum(copies) AS copies"))
    )
    sampled_df = select_rows_by_key(
        docs, snapshot(counts_df.where("copies > 0")), _DOC_SOURCE_KEY_EXPR
    )
    exploded_df = sampled_df.selectExpr("row", "explode(sequence(1L, copies)) AS copy")
    return exploded_df.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes_df = (
        docs.selectExpr(_DOC_SOURCE_KEY_EXPR, _WORD_COUNT_EXPR)
        .groupBy("doc", "size")
        .agg(expr("count(*) AS deliveries"))
    )
    doc_stats = snapshot(
        sizes_df.selectExpr(
            "*", _STRATUM_EXPR, f"double({config.priority}) AS priority"
        )
    )
    sources_df = doc_stats.df.groupBy("stratum", "doc.source").agg(
        expr("sum(size * deliveries) AS source_size"),
        expr(
            "double(sum(cast(priority * size * deliveries AS DECIMAL(28, 6)))) AS priority_mass"
        ),
    )
    targets = snapshot(
        _targets(
            snapshot(_assign_source_weights(snapshot(sources_df).df, config.weights)),
            config,
        )
        .selectExpr("*", "nvl(floor(try_divide(target, source_size)), 0) AS certain")
        .selectExpr(
            "* EXCEPT (source, weight)", "target - certain * source_size AS remainder"
        )
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64({config.seed}L, doc, delivery), 12) + 0.5D) / {2**52}"
    ranked_df = (
        lookup_join(doc_stats, {"stratum": targets})
        .selectExpr("*", "explode(sequence(1L, deliveries)) AS delivery")
        .selectExpr(
            "*",
            f"{uniform_expr} AS u",
            "least(nvl(try_divide(remainder * priority, priority_mass), 0), 1) AS p",
        )
        .selectExpr(
            "stratum",
            "doc",
            "delivery",
            "size",
            "nvl(try_divide(u * (1 - p), (1 - u) * p), double('inf')) AS rank",
        )
    )
    cumulative_df = with_offset(
        ranked_df, order=["rank", "doc", "delivery"], within=["stratum"], length="size"
    )
    return lookup_join(cumulative_df, {"stratum": targets}).selectExpr(
        "*",
        "IF(size = 0, 0L, certain + bigint(offset + size / 2 <= remainder)) AS copies",
    )


def _assign_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(source_weights)).cast("array<string>"),
            lit(list(source_weights.values())),
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, "source")
        )
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    weight_index = (col("offset") % len(weights)).cast("int")
    return (
        with_offset(sources_df, order=["stratum"])
        .withColumn("weight", get(weight_array, weight_index))
        .drop("offset")
    )


def _targets(sources: Snapshot, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: increase the words per unit of weight until no more sources reach their cap."""
    cap = col("source_size") * config.max_copies
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_uncapped = col("weight") * words_per_weight <= cap
        totals = sources.df.agg(
            F.sum("source_size").alias("words"),
            count_if(~is_uncapped).alias("capped"),
            F.sum(when(is_uncapped, 0).otherwise(cap)).alias("capped_words"),
            F.sum(when(is_uncapped, col("weight").cast("decimal(28, 12)"))).alias(
                "open_weight"
            ),
        ).first()
        if totals.capped == prev_capped_count or not totals.open_weight:
            return sources.df.withColumn(
                "target", least(col("weight") * words_per_weight, cap.cast("double"))
            )
        prev_capped_count = totals.capped
        words_per_weight = max(
            words_per_weight,
            (config.budget * totals.words - totals.capped_words)
            / float(totals.open_weight),
        )
