"""Basic operations on a collection of sets `(id, tokens)`.

Ids must be unique. A record's set consists of the distinct non-null elements of its array, and a
null array is treated as empty. Tokens may be of any type that Spark can sort and hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.functions.literals import double
from graphsets.functions.sets import distinct_tokens, sorted_set
from graphsets.functions.text import fields
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import snapshot

_COUNT_MIN_DEPTH = 2


def normalize_sets(sets: DataFrame) -> DataFrame:
    """Return `(id, tokens, size)` with tokens deduplicated and sorted ascending. Empty sets are kept."""
    return sets.selectExpr("id", f"{sorted_set('tokens')} AS tokens").selectExpr(
        "*", "bigint(size(tokens)) AS size"
    )


def word_sets(documents: DataFrame) -> DataFrame:
    """Tokenize `(id, text)` into `(id, tokens)` of distinct words, splitting on spaces, tabs, CRs and LFs."""
    return documents.selectExpr("id", f"array_distinct({fields('text')}) AS tokens")


def postings(sets: DataFrame) -> DataFrame:
    """Explode sets into `(id, size, token)`, with one row per element."""
    # With a plain `explode`, Spark adds an empty-array filter that recomputes each set.
    return (
        sets.selectExpr("id", f"{distinct_tokens('tokens')} AS tokens")
        .selectExpr(
            "id", "bigint(size(tokens)) AS size", "explode_outer(tokens) AS token"
        )
        .where("token IS NOT NULL")
    )


def count_token_frequencies(sets: DataFrame) -> DataFrame:
    """Return `(token, frequency)`, where `frequency` is the number of sets containing the token."""
    return postings(sets).groupBy("token").agg(F.expr("count(*) AS frequency"))


def build_frequency_dictionary(sets: DataFrame) -> DataFrame:
    """Return `(token, frequency, code)` with zero-based codes ordered by ascending frequency, then token."""
    frequencies = snapshot(count_token_frequencies(sets)).df
    return with_offset(frequencies, order=["frequency", "token"]).withColumnRenamed(
        "offset", "code"
    )


def recode_sets(sets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary-encode sets as `(id, codes)`, sorted ascending. Tokens not in the dictionary are dropped."""
    tokens = sets.selectExpr(
        "id", f"explode_outer({distinct_tokens('tokens')}) AS token"
    )
    return (
        lookup_join(
            tokens, {"token": snapshot(dictionary.select("token", "code"))}, "left"
        )
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(code)) AS codes"))
    )


def identical_set_groups(sets: DataFrame) -> DataFrame:
    """Return `(id, group_id, group_size)` for records with duplicate non-empty sets.

    `group_id` is the smallest id in the group. Sets are compared by value rather than by hash, and
    group members are only counted, never collected into an array.
    """
    records = normalize_sets(sets).select("id", "tokens")
    groups = records.groupBy("tokens").agg(
        F.expr("min(id) AS group_id"), F.expr("count(*) AS group_size")
    )
    duplicate_groups = snapshot(groups.where("group_size > 1")).where(
        "size(tokens) > 0"
    )
    return lookup_join(records, {"tokens": duplicate_groups}).drop("tokens")


def find_frequent_tokens(
    sets: DataFrame, share: float = 0.01, counters: int = 2**14
) -> DataFrame:
    """Return `(token, frequency)` for tokens that occur in at least the fraction `share` of records.

    A count-min sketch over all elements gives an upper bound on each token's frequency. Only tokens
    it cannot prune are counted, so the full vocabulary is never shuffled. The result is exact for
    any sketch width (`counters`); a width of about `2 * mean set size / share` prunes most tokens.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must satisfy 0 < s <= 1, not {share}")
    cell_exprs = {
        f"cell{row}": f"{row * counters} + pmod(xxhash64({row}, token), {counters})"
        for row in range(_COUNT_MIN_DEPTH)
    }
    sketch = snapshot(
        sets.selectExpr(
            f"posexplode_outer({distinct_tokens('tokens')}) AS (place, token)"
        )
        .selectExpr("*", f"explode(array({', '.join(cell_exprs.values())})) AS cell")
        .groupBy("cell")
        .agg(
            F.expr("count(token) AS frequency"),
            F.expr("count_if(nvl(place, 0) = 0) AS records"),
        ),
        records=f"nvl(sum(records), 0) DIV {_COUNT_MIN_DEPTH}",
    )
    is_frequent = (
        f"try_divide(frequency, {sketch.metrics['records']}) >= {double(share)}"
    )
    token_cells = postings(sets).selectExpr(
        "token", *(f"{expr} AS {name}" for name, expr in cell_exprs.items())
    )
    candidates = lookup_join(
        token_cells,
        {
            name: sketch.where(is_frequent).select(f"cell AS {name}")
            for name in cell_exprs
        },
        "left_semi",
    )
    return (
        candidates.groupBy("token")
        .agg(F.expr("count(*) AS frequency"))
        .where(is_frequent)
    )
