"""Fuzzy line deduplication with SimHash, using only built-in Spark functions.

Each line is normalised to lower-case runs of letters and digits, and a SimHash fingerprint is
computed from its distinct words. Lines are joined on pigeonhole blocks of their fingerprints,
neighbours are linked if they meet the edit similarity threshold, and the first occurrence in each
connected component is kept.

Identical lines are collapsed into one node up front, and clusters of near duplicates are linked
through a representative, so neither needs an all-pairs comparison. Text is fetched only for lines
with a similar fingerprint to another line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from graphsets.llm.documents import DOC_KEY_EXPR, wrap_rows
from graphsets.llm.edit_similarity import is_similar
from graphsets.llm.groups import find_bucket_components
from graphsets.llm.simhash import (
    SimHashConfig,
    compute_fingerprints,
    assign_candidate_buckets,
)
from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import (
    Snapshot,
    keep_only_result,
    shuffles_released,
    snapshot,
)
from graphsets.plans.settings import configured, get_parallelism

# Lines averaging more bytes per word than this are assumed to use a script without spaces.
_UNSPACED_BYTES = 24


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching parameters: normalised lines are linked if they are neighbours under `hashing` and meet `min_similarity`.

    Edit similarity is one minus the Levenshtein distance divided by the longer length. Neighbour
    search is probabilistic: default recall is about 99% for lines with one word in twenty replaced,
    and 80% with one in ten. Lines that are identical after normalisation are never missed.
    """

    min_similarity: float = 0.85
    hashing: SimHashConfig = SimHashConfig()

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {self.min_similarity}"
            )


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `(doc_id, text, n_lines, n_removed)` for each row, with duplicate lines removed from `text`.

    Lines are split on LF and may have any length. Occurrences are ordered by `doc_id` (nulls first,
    ties broken by text hash) and position, so duplicates within a document are also removed. Lines
    without a letter or digit are always kept. Null text stays null and has zero lines; text with all
    lines removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result. Other columns are ignored, and empty input gives an empty result.
    """
    return _apply_line_removals(
        docs.select("doc_id", "text"), config, copy_share=None
    ).selectExpr(
        "row.doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "bigint(n_removed) AS n_removed",
    )


def drop_duplicate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    copy_share: float | None = 0.8,
) -> DataFrame:
    """Apply `dedup_lines` to `text`, then drop documents that became blank or are near duplicates of an earlier one.

    A document is a near duplicate if the removed lines it shares with a single earlier document make
    up at least `copy_share` of both, excluding lines removed from either as duplicates of other
    documents. It is dropped entirely, because the remaining fragment could no longer be detected as
    a near duplicate. Pass `copy_share=None` to keep these fragments. Other columns pass through.
    """
    retained_df = _apply_line_removals(docs, config, copy_share).where(
        r"n_removed = 0 OR (NOT is_copy AND text RLIKE '\\S')"
    )
    return retained_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def compute_line_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `(doc_id, text_hash, position, node, length, fingerprint...)` for each line that contains words.

    `node` is a 64-bit hash of the normalised line, and `length` is its size in bytes. For scripts
    without spaces, character trigrams are used as features instead of words.
    """
    trigrams_expr = "regexp_extract_all(normalised, '(?=(...))', 1)"
    features_expr = f"array_distinct(IF(length > {_UNSPACED_BYTES} * size(words), {trigrams_expr}, words)) AS features"
    lines_df = (
        # Give each row a unique id so that the SimHash bit votes of duplicate rows are not summed together.
        docs.selectExpr(
            "doc_id",
            "xxhash64(text) AS text_hash",
            "monotonically_increasing_id() AS serial",
            "text",
        )
        .selectExpr(
            "* EXCEPT (text)", r"posexplode_outer(split(text, '\n')) AS (position, raw)"
        )
        .selectExpr("* EXCEPT (raw)", f"{_extract_words('raw')} AS words")
        .selectExpr("*", "array_join(words, ' ') AS normalised")
        .selectExpr(
            "*", "xxhash64(normalised) AS node", "octet_length(normalised) AS length"
        )
        .selectExpr("* EXCEPT (words, normalised)", features_expr)
    )
    return compute_fingerprints(lines_df, config).drop("serial")


def _extract_words(line_expr: str) -> str:
    return rf"regexp_extract_all(lower({line_expr}), '[\\p{{L}}\\p{{M}}\\p{{N}}]+', 0)"


def _apply_line_removals(
    docs: DataFrame, config: LineDedupConfig, copy_share: float | None
) -> DataFrame:
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", "text")
    # The JVM does not JIT-compile methods above this size, and codegen for a wide fingerprint's bit votes exceeds it.
    with shuffles_released(spark), configured(
        spark, "spark.sql.codegen.hugeMethodLimit", 8000
    ):
        removals = keep_only_result(
            spark, lambda: _find_lines_to_remove(texts_df, config, copy_share)
        )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    return (
        lookup_join(wrap_rows(docs), {"doc": removals}, "left")
        .selectExpr("row", "removed", "is_copy", r"split(row.text, '\n') AS lines")
        .selectExpr(
            "row",
            "is_copy",
            rf"IF(removed IS NULL, row.text, concat_ws('\n', {retained_lines_expr})) AS text",
            "nvl(array_size(lines), 0) AS n_lines",
            "nvl(array_size(removed), 0) AS n_removed",
        )
    )


def _find_lines_to_remove(
    docs: DataFrame, config: LineDedupConfig, copy_share: float | None
) -> DataFrame:
    """Return `(doc, removed, is_copy)`, where `removed` holds the positions of lines that are not first in their cluster."""
    occurrences = snapshot(compute_line_fingerprints(docs, config.hashing))
    location_aggs = (
        expr(f"first({name}) AS {name}") for name in ("doc_id", "text_hash", "position")
    )
    grouped_lines = occurrences.df.groupBy("node", "length", *config.hashing.columns)
    distinct_lines = snapshot(
        grouped_lines.agg(expr("count(*) AS copies"), *location_aggs)
    )
    clusters = _cluster_similar_lines(docs, distinct_lines, config)
    unclustered_df = lookup_join(
        distinct_lines.where("copies > 1").select("node"),
        {"node": clusters},
        "left_anti",
    )
    duplicate_clusters = snapshot(
        clusters.df.union(unclustered_df.distinct().select("node", "node"))
    )

    locations = occurrences.select(
        "struct(doc_id, text_hash) AS doc", "position", "node", "length"
    )
    clustered_lines = snapshot(
        lookup_join(locations, {"node": duplicate_clusters}).drop("node")
    )
    first_occurrences = snapshot(
        clustered_lines.df.groupBy("component").agg(
            expr("min(struct(doc, position)) AS keeper")
        )
    )
    duplicates_df = lookup_join(
        clustered_lines, {"component": first_occurrences}
    ).where("struct(doc, position) <> keeper")
    removals_df = duplicates_df.groupBy("doc").agg(
        expr("collect_set(position) AS removed")
    )
    if copy_share is None:
        return removals_df.selectExpr("*", "false AS is_copy")
    copied_docs = _find_copied_docs(locations.df, duplicates_df, copy_share).select(
        "doc", "true AS is_copy"
    )
    return lookup_join(removals_df, {"doc": copied_docs}, "left").fillna(
        {"is_copy": False}
    )


def _find_copied_docs(
    locations_df: DataFrame, duplicates_df: DataFrame, copy_share: float
) -> Snapshot:
    """Return the documents whose overlap with a single earlier document is at least `copy_share` of both."""
    overlaps = (
        duplicates_df.selectExpr("doc", "position", "length", "keeper.doc AS source")
        .repartition("doc")
        .distinct()
    )
    overlaps = snapshot(
        overlaps.groupBy("doc", "source").agg(expr("sum(length) AS lost"))
    )
    lengths_df = (
        locations_df.select("doc", "position", "length")
        .repartition("doc")
        .distinct()
        .groupBy("doc")
        .sum("length")
    )
    deltas_df = lengths_df.union(overlaps.df.selectExpr("doc", "-lost")).toDF(
        "doc", "length"
    )
    retained = snapshot(deltas_df.groupBy("doc").agg(expr("sum(length) AS kept")))
    pairs_df = lookup_join(
        overlaps.where("doc <> source"),
        {"doc": retained, "source": retained.select("doc AS source", "kept AS whole")},
    )
    return snapshot(
        pairs_df.where(f"lost >= {copy_share}D * greatest(kept + lost, whole)")
        .select("doc")
        .distinct()
    )


def _cluster_similar_lines(
    docs: DataFrame, lines: Snapshot, config: LineDedupConfig
) -> Snapshot:
    """Return `(node, component)` for each distinct line that is linked to another line."""
    bucket_members = assign_candidate_buckets(lines, config.hashing)
    line_texts = snapshot(
        _fetch_normalised_lines(
            docs, lines, snapshot(bucket_members.select("node").distinct())
        )
    )
    return find_bucket_components(
        bucket_members, lambda pairs_df: _verify_pairs(pairs_df, line_texts, config)
    )


def _fetch_normalised_lines(
    docs: DataFrame, lines: Snapshot, candidate_nodes: Snapshot
) -> DataFrame:
    """Return `(node, words)` for `candidate_nodes`, reading each line from a single occurrence."""
    locations = lookup_join(lines, {"node": candidate_nodes}, "left_semi").groupBy(
        expr("struct(doc_id, text_hash) AS doc")
    )
    locations = snapshot(
        locations.agg(expr("collect_set(struct(position, node)) AS places"))
    )
    return (
        lookup_join(docs.selectExpr(DOC_KEY_EXPR, "text"), {"doc": locations})
        .selectExpr(r"split(text, '\n') AS lines", "places")
        .selectExpr("lines", "inline(places)")
        .selectExpr(
            "node", f"array_join({_extract_words('lines[position]')}, ' ') AS words"
        )
        .distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, line_texts: Snapshot, config: LineDedupConfig
) -> Snapshot:
    """Return `(src, dst)` for candidate pairs that are SimHash neighbours and meet the edit similarity threshold."""
    candidates_df = (
        pairs_df.where(config.hashing.are_neighbours())
        .selectExpr(
            "least(node, other_node) AS src", "greatest(node, other_node) AS dst"
        )
        .repartition(get_parallelism(pairs_df.sparkSession), "src", "dst")
        .distinct()
    )
    lookups = {
        key: line_texts.select(f"node AS {key}", f"words AS {alias}")
        for key, alias in (("src", "a"), ("dst", "b"))
    }
    return snapshot(
        lookup_join(candidates_df, lookups)
        .where(is_similar("a", "b", config.min_similarity))
        .select("src", "dst")
    )
