"""License detection with MinHash LSH over sliding windows, using only built-in Spark functions.

Documents and templates are tokenised into three-word shingles. Documents are split into windows
with 50% overlap, and templates into windows of the same width with a stride of one. A collision on
any MinHash band makes the template a candidate at that position. Candidates are then verified by
containment: the fraction of the template's shingles that appear in the passage.

A verbatim notice always shares an identical window with its template, so it is never missed. For
modified notices, the number of bands is derived from the configured collision probability.

Related licenses can differ by only a word or two, which the containment threshold tolerates. Each
template therefore lists the key phrases that identify its license and version, and a match is exact
only if all of them appear unchanged.

Templates are broadcast in size-limited shards; only candidate passages are shuffled.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit

from graphsets.llm.documents import DOC_KEY_EXPR
from graphsets.llm.license_notices import NOTICES
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import Setting

MAX_TEMPLATE_SHINGLES = Setting("spark.graphsets.templateShingles", 100_000)
"""Number of template shingles per broadcast shard. Each shard requires one pass over the documents."""

_SHINGLE_WORDS = 3
_WINDOW, _STRIDE = 4, 2


@dataclass(frozen=True)
class LicenseScanConfig:
    """Similarity thresholds and LSH parameters for matching passages to templates.

    A passage matches if it contains at least `min_containment` of the template's shingles. A window
    with Jaccard similarity `window_similarity` to a template window (by default, three of four
    shingles shared) collides with probability at least `collision_probability`; a match has several
    such windows. Templates too short to fill a window at every alignment are looked up by
    individual shingles instead.
    """

    min_containment: float = 0.8
    window_similarity: float = 0.6
    collision_probability: float = 0.99
    rows_per_band: int = 2

    def __post_init__(self) -> None:
        thresholds = (self.window_similarity, self.collision_probability)
        if (
            not 0 < self.min_containment <= 1
            or not all(0 < value < 1 for value in thresholds)
            or self.rows_per_band < 1
        ):
            raise ValueError(
                "need shares between 0 and 1 and at least one row per band"
            )

    @property
    def bands(self) -> int:
        """The smallest `b` such that `1 - (1 - window_similarity ** rows_per_band) ** b >= collision_probability`."""
        return math.ceil(
            math.log1p(-self.collision_probability)
            / math.log1p(-(self.window_similarity**self.rows_per_band))
        )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return `(license, text, names)` for the standard notices of common licenses."""
    notices_json = json.dumps(
        [dict(zip(("license", "text", "names"), notice)) for notice in NOTICES]
    )
    notices = from_json(
        lit(notices_json),
        "ARRAY<STRUCT<license: STRING, text: STRING, names: ARRAY<STRING>>>",
    )
    return spark.range(1, numPartitions=1).select(inline(notices))


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return the best match per document and license as `(doc_id, license, containment, first_word, exact)`.

    `templates` needs `license` and `text` columns; rows with a null or with fewer than three words
    are ignored. The optional array column `names` holds the key phrases of the text (three or more
    words each) that identify the license, and defaults to the whole text. A match is `exact` if it
    contains every key phrase and none is just a prefix of a longer identifier, like "MIT" in "MIT-0".
    Otherwise the notice was modified or belongs to a related license with no template, and `license`
    is only the closest match.

    Words are runs of letters and digits, compared case-insensitively and indexed from 0. When matches
    overlap, as with two versions of a license, only the best are kept, including ties. They are
    ranked by exactness, then containment, then the number of matched shingles. Texts are never
    truncated, duplicate rows are reported once, and the result is empty if either input is empty.
    """
    return _find_matches(docs, templates, config).selectExpr(
        "doc.doc_id", "license", "containment", "first_word", "exact"
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Summarise `find_license_matches` per row as `(doc_id, license, containment, licenses, n_licenses, exact, inexact)`.

    `licenses` is sorted, and `inexact` lists those without an exact match. `license` is the best
    match, ranked by `exact`, then containment, then earliest position. Rows with no match, including
    those with null text, have a null `license`, `exact` set to false and a containment of 0.
    """
    best_match_expr = "min(struct(NOT exact, -containment, first_word, license, containment, exact)) AS best"
    summary_df = (
        _find_matches(docs, templates, config)
        .groupBy("doc")
        .agg(
            expr(best_match_expr),
            expr("sort_array(collect_list(license)) AS licenses"),
            expr("sort_array(collect_list(IF(exact, NULL, license))) AS inexact"),
        )
    )
    summary_df = summary_df.select(
        "doc", "best.license", "best.containment", "best.exact", "licenses", "inexact"
    )
    return lookup_join(
        docs.selectExpr(DOC_KEY_EXPR), {"doc": snapshot(summary_df)}, "left"
    ).selectExpr(
        "doc.doc_id",
        "license",
        "nvl(containment, 0) AS containment",
        "nvl(licenses, array()) AS licenses",
        "bigint(nvl(array_size(licenses), 0)) AS n_licenses",
        "nvl(exact, false) AS exact",
        "nvl(inexact, array()) AS inexact",
    )


def _hash_words(text_expr: str) -> str:
    """Return SQL that hashes each word. The lowest bit (joiner bit) is set if `-` or `.` joins the word to the next."""
    words_expr = rf"regexp_extract_all(lower(nvl({text_expr}, '')), '[\\p{{L}}\\p{{N}}]++(?:[-.](?=[\\p{{L}}\\p{{N}}]))?', 0)"
    joined_hash = "xxhash64(left(word, length(word) - 1)) | 1"
    return f"transform({words_expr}, word -> IF(endswith(word, '-') OR endswith(word, '.'), {joined_hash}, xxhash64(word) & -2))"


def _build_shingles(words_col: str) -> str:
    """Return SQL that shingles `_hash_words` output. Each shingle keeps its last word's joiner bit, used only for `exact`."""
    word_hashes = ", ".join(
        f"{words_col}[place + {offset}] | 1" for offset in range(_SHINGLE_WORDS)
    )
    shingle_expr = (
        f"xxhash64({word_hashes}) & -2 | {words_col}[place + {_SHINGLE_WORDS - 1}] & 1"
    )
    return f"transform(array_repeat(0, size({words_col}) - {_SHINGLE_WORDS - 1}), (unused, place) -> {shingle_expr})"


def _mask_joiner_bit(shingles_col: str) -> str:
    return f"transform({shingles_col}, shingle -> shingle | 1)"


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with its ordered `shingles`. The `stack` generator stops Spark inlining and recomputing each step."""
    return df.selectExpr(
        "* EXCEPT (text)", f"stack(1, {_hash_words('text')}) AS words"
    ).selectExpr(
        "* EXCEPT (words)", f"stack(1, {_build_shingles('words')}) AS shingles"
    )


def _with_band_keys(df: DataFrame, stride: int, config: LicenseScanConfig) -> DataFrame:
    """Add `(start, band, key)` for each window of `shingles`. Negative bands use individual shingles as keys."""
    window_cols = [f"member{offset}" for offset in range(_WINDOW)]
    minhash_exprs = (
        f"least({', '.join(f'xxhash64({name} ^ (band * {config.rows_per_band} + {row}))' for name in window_cols)})"
        for row in range(config.rows_per_band)
    )
    return (
        df.selectExpr(
            "*",
            f"explode(IF(size(shingles) > 0, sequence(0, size(shingles) - 1, {stride}), NULL)) AS start",
        )
        .selectExpr(
            "*",
            *(
                f"nvl(get(shingles, start + {offset}), 0) | 1 AS {name}"
                for offset, name in enumerate(window_cols)
            ),
        )
        .selectExpr("*", f"explode(sequence({-stride}, {config.bands - 1})) AS band")
        .selectExpr(
            *df.columns,
            "start",
            "band",
            f"IF(band < 0, nvl(get(shingles, start - band - 1), 0) | 1, xxhash64({', '.join(minhash_exprs)})) AS key",
        )
    )


def _build_template_catalog(templates: DataFrame) -> Snapshot:
    """Return `(template, license, shingles, names, length, shard)`, using the cumulative shingle offset as template id."""
    names_expr = (
        "nvl(names, array(text))" if "names" in templates.columns else "array(text)"
    )
    names_expr = f"transform(transform({names_expr}, name -> {_hash_words('name')}), own -> {_build_shingles('own')}) AS names"
    valid_df = _with_shingles(
        templates.selectExpr("license", "text", names_expr).dropna()
    ).where("size(shingles) > 0")
    distinct_df = valid_df.distinct().selectExpr(
        "*", "size(shingles) AS length", "xxhash64(shingles, names) AS digest"
    )
    distinct_df = snapshot(distinct_df).df
    catalog_df = with_offset(
        distinct_df, ["license", "digest"], length="length"
    ).selectExpr(
        "offset AS template",
        "license",
        "shingles",
        "names",
        "length",
        f"offset DIV {MAX_TEMPLATE_SHINGLES(templates.sparkSession)} AS shard",
    )
    return snapshot(catalog_df, shards="collect_set(shard)")


def _find_candidates(
    docs: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return `(doc, template, first, passage)` with the shingles surrounding each LSH collision.

    A passage covers the template length plus 25% padding on each side. Its start is rounded down so
    that multiple collisions within one notice produce the same passage and can be deduplicated.
    """
    has_full_window = f"length >= {_WINDOW + _STRIDE - 1}"
    index_df = (
        _with_band_keys(templates.select("template", "length", "shingles"), 1, config)
        .where(
            f"IF({has_full_window}, band >= 0 AND start + {_WINDOW} <= length, band < 0)"
        )
        .selectExpr(
            "key",
            "template",
            "length",
            "start AS lead",
            f"int(length DIV 4 + {_WINDOW}) AS slack",
        )
    )
    return (
        _with_band_keys(
            _with_shingles(docs.selectExpr(DOC_KEY_EXPR, "text")), _STRIDE, config
        )
        .join(broadcast(index_df), "key")
        .selectExpr(
            "*", "int(greatest(start - lead - slack, 0) DIV slack * slack) AS first"
        )
        .selectExpr(
            "doc",
            "template",
            "first",
            "slice(shingles, first + 1, length + 3 * slack) AS passage",
        )
    )


def _find_matches(
    docs: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    catalog = _build_template_catalog(templates)
    shards = (
        catalog.df.where(col("shard") == shard)
        for shard in catalog.metrics["shards"] or [0]
    )
    candidates_df = reduce(
        DataFrame.union,
        (
            snapshot(_find_candidates(docs, shard, config).distinct()).df
            for shard in shards
        ),
    )
    template_lookup = catalog.select(
        "template",
        "license",
        "names",
        f"array_distinct({_mask_joiner_bit('shingles')}) AS wanted",
    )
    has_phrase = f"size(array_except({_mask_joiner_bit('name')}, passage)) = 0 AND array_contains(tied, try_element_at(name, -1))"
    verified_df = (
        lookup_join(candidates_df, {"template": template_lookup})
        .selectExpr(
            "* EXCEPT (passage)",
            "passage AS tied",
            f"stack(1, {_mask_joiner_bit('passage')}) AS untied",
        )
        .withColumnRenamed("untied", "passage")
        .selectExpr("*", "array_intersect(passage, wanted) AS shared")
        .selectExpr("*", "size(shared) / size(wanted) AS containment")
        .where(col("containment") >= config.min_containment)
        .selectExpr(
            "doc",
            "license",
            f"struct(forall(names, name -> nvl({has_phrase}, true)) AS exact, containment, size(shared) AS found) AS fit",
            "first + array_position(passage, get(shared, 0)) - 1 AS first_word",
            "first + array_position(passage, try_element_at(shared, -1)) - 1 AS last_start",
        )
    )
    # Resolve overlaps: keep a match only if it ranks highest at every position it covers.
    return (
        verified_df.selectExpr(
            "*", "explode(sequence(first_word, last_start)) AS place"
        )
        .repartition("doc")
        .selectExpr("*", "fit = max(fit) OVER (PARTITION BY doc, place) AS is_best")
        .groupBy("doc", "license", "fit", "first_word", "last_start")
        .agg(expr("every(is_best) AS stands"))
        .where("stands")
        .groupBy("doc", "license")
        .agg(
            expr(
                "max(struct(fit.exact, fit.containment, -first_word, first_word)) AS best"
            )
        )
        .select("doc", "license", "best.containment", "best.first_word", "best.exact")
    )
