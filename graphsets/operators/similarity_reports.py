"""Similarity reports whose output is much smaller than the full list of similar pairs.

They operate on classes of duplicate records (see `encoding`), so a set shared by millions of
records takes one row instead of a quadratic number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr

from graphsets.functions.literals import double
from graphsets.functions.sets import meets_percent
from graphsets.operators.blocking import (
    Blocking,
    jaccard_min_overlap_sql,
    plausible_pairs,
)
from graphsets.operators.components import weak_components
from graphsets.operators.encoding import (
    EncodedCollection,
    Vocabulary,
    encode_for_self_join,
)
from graphsets.operators.scoring import join_pair_records
from graphsets.operators.sets import postings
from graphsets.operators.similarity import (
    find_class_pairs,
    build_self_pairs,
    score_classes,
    find_similar_classes,
)
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.numbering import top_n_per_group
from graphsets.plans.scratch import Snapshot, snapshot, make_parallel_and_reusable

RECORD_PAIRS = "IF(id_a = id_b, copies_a * (copies_a - 1) DIV 2, copies_a * copies_b)"
"""SQL expression for the number of record pairs that a class pair represents."""

_PAIR_ORDER = "similarity DESC, id_a, id_b"


def sweep_thresholds(sets: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Return `(threshold_pct, pair_count, record_count)` for each threshold, using a single similarity join."""
    _, pairs = find_similar_classes(
        postings(make_parallel_and_reusable(sets)), min(threshold_pcts) / 100
    )
    when_clauses = " ".join(
        f"WHEN {meets_percent(pct)} THEN {pct}"
        for pct in sorted(threshold_pcts, reverse=True)
    )
    sides_sql = f"""array(struct(id_a AS id, copies_a AS copies, {RECORD_PAIRS} AS pairs),
                      struct(id_b AS id, copies_b AS copies, 0L AS pairs))"""
    class_stats = (
        pairs.selectExpr(f"CASE {when_clauses} END AS met", f"inline({sides_sql})")
        .groupBy("id", "copies")
        .agg(
            expr("max(met) AS best"),
            *(
                expr(f"sum(IF(met >= {pct}, pairs, 0)) AS pairs{pct}")
                for pct in set(threshold_pcts)
            ),
        )
    )
    row_exprs = (
        f"{pct}L, nvl(sum(pairs{pct}), 0), nvl(sum(IF(best >= {pct}, copies, 0)), 0)"
        for pct in threshold_pcts
    )
    return class_stats.selectExpr(
        f"stack({len(threshold_pcts)}, {', '.join(row_exprs)}) AS (threshold_pct, pair_count, record_count)"
    )


def find_nearest_sets(sets: DataFrame, threshold: float, count: int) -> DataFrame:
    """Return `(id, place, neighbour_id, similarity)` for each record's `count` nearest neighbours.

    Ties are broken by id. Records in a class share one shortlist, which has an extra entry so that
    each record can exclude itself.
    """
    collection, pairs = find_similar_classes(
        postings(make_parallel_and_reusable(sets)), threshold
    )
    symmetric_pairs_sql = "array_distinct(array(struct(id_a AS id, id_b AS other), struct(id_b AS id, id_a AS other)))"
    first_members = _first_members(collection, count + 1).select(
        "id AS other", "members"
    )
    candidates = lookup_join(
        pairs.selectExpr(f"inline({symmetric_pairs_sql})", "similarity"),
        {"other": first_members},
    )
    candidates = candidates.selectExpr(
        "id", "similarity", "explode(members) AS neighbour_id"
    )
    shortlists = (
        top_n_per_group(candidates, "id", "similarity DESC, neighbour_id", count + 1)
        .groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, neighbour_id, similarity))) AS shortlist"
            )
        )
    )
    neighbours_sql = (
        f"slice(filter(shortlist, entry -> entry.neighbour_id <> member), 1, {count})"
    )
    return (
        lookup_join(collection.members.df, {"id": snapshot(shortlists)})
        .selectExpr("member", f"posexplode({neighbours_sql}) AS (position, entry)")
        .selectExpr(
            "member AS id",
            "position + 1L AS place",
            "entry.neighbour_id",
            "entry.similarity",
        )
    )


def find_top_similar_pairs(sets: DataFrame, count: int) -> DataFrame:
    """Return `(id_a, id_b, similarity, place)` for the top `count` pairs of overlapping, non-identical sets.

    Pairs are ranked by similarity, with ties broken by the smallest ids. The join runs at decreasing
    thresholds, cheapest first, but never below a lower bound that enough pairs are known to meet.
    """
    vocabulary, collection = encode_for_self_join(
        postings(make_parallel_and_reusable(sets))
    )
    top_class_pairs = _find_top_class_pairs(collection, vocabulary, count)

    # Within a class pair, the pair of the i-th and j-th records has a rank of at least i * j / 2.
    return (
        join_pair_records(top_class_pairs.df, _first_members(collection, count + 1))
        .selectExpr(
            "similarity",
            "one_class",
            "members_b",
            "posexplode(members_a) AS (position, id_a)",
        )
        .selectExpr(
            "*",
            f"explode(slice(members_b, 1, int({2 * count} / (position + 1)))) AS id_b",
        )
        .where("id_a < id_b OR NOT one_class")
        .selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
        )
        .orderBy(desc("similarity"), "id_a", "id_b")
        .limit(count)
        .selectExpr("*", f"bigint(row_number() OVER (ORDER BY {_PAIR_ORDER})) AS place")
    )


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return `(id, cluster_id, cluster_size)` for the connected components of the similarity graph.

    `cluster_id` is the smallest id in the cluster. A record with no match forms a singleton cluster.
    """
    collection, pairs = find_similar_classes(
        postings(make_parallel_and_reusable(sets)), threshold
    )
    edges = snapshot(pairs.selectExpr("id_a AS src", "id_b AS dst")).df
    components = snapshot(
        weak_components(edges).selectExpr("node AS id", "component AS cluster_id")
    )
    clustered = snapshot(
        lookup_join(collection.members.df, {"id": components}).selectExpr(
            "member AS id", "cluster_id"
        )
    ).df
    cluster_sizes = snapshot(
        clustered.groupBy("cluster_id").agg(expr("count(*) AS cluster_size"))
    )
    return (
        sets.select("id")
        .join(lookup_join(clustered, {"cluster_id": cluster_sizes}), "id", "left")
        .selectExpr(
            "id",
            "nvl(cluster_id, id) AS cluster_id",
            "nvl(cluster_size, 1) AS cluster_size",
        )
    )


def _find_top_class_pairs(
    collection: EncodedCollection, vocabulary: Vocabulary, count: int
) -> Snapshot:
    """Return `(id_a, id_b, one_class, similarity)` for class pairs that cover the top `count` record pairs."""
    classes = collection.classes

    def select_top_pairs(pairs: DataFrame) -> Snapshot:
        non_identical = (
            pairs.where("similarity < 1")
            .selectExpr(
                "least(id_a, id_b)",
                "greatest(id_a, id_b)",
                "id_a = id_b",
                "similarity",
                RECORD_PAIRS,
            )
            .toDF("id_a", "id_b", "one_class", "similarity", "record_pairs")
        )
        # A class id is its smallest record id, so only the top class pairs can contain top record pairs.
        return snapshot(
            top_n_per_group(non_identical, "one_class", _PAIR_ORDER, count),
            found="nvl(sum(double(record_pairs)), 0)",
        )

    # Distinct similarity values differ by at least 2 * epsilon.
    epsilon = 1 / (8 * max(classes.metrics["longest"], 1) ** 2)
    threshold = 0.9
    lower_bound_pairs = None
    cutoff = None
    while (
        cutoff is None
        or threshold > cutoff.similarity + epsilon
        and cutoff.id_a is not None
    ):
        top_pairs = select_top_pairs(
            find_class_pairs(collection, vocabulary, threshold)
        )
        if top_pairs.metrics["found"] >= count:
            return top_pairs
        lower_bound_pairs = lower_bound_pairs or _find_lower_bound_pairs(classes, count)
        cutoff = _get_cutoff_pair(
            lower_bound_pairs.df.unionByName(
                top_pairs.df.select("id_a", "id_b", "similarity")
            ),
            count,
        )
        threshold = max(threshold - 0.2, threshold / 2)

    # Many pairs can tie at the cutoff similarity, but only those with a small enough id can qualify.
    pairs = find_class_pairs(collection, vocabulary, cutoff.similarity + epsilon).where(
        f"similarity > {double(cutoff.similarity)}"
    )
    if cutoff.id_a is None:
        return select_top_pairs(pairs)
    blocking = Blocking(vocabulary.is_common, cutoff.similarity, cutoff.similarity)
    key_matches = fan_out(
        snapshot(blocking.keys_a(classes.df.where(col("id") <= cutoff.id_a))),
        blocking.keys_b(classes.df),
        "key",
    )
    candidates = plausible_pairs(
        key_matches.where("id_a < id_b"), jaccard_min_overlap_sql(cutoff.similarity)
    ).union(build_self_pairs(classes))
    return select_top_pairs(
        pairs.union(
            score_classes(candidates, classes, classes).where(
                f"similarity = {double(cutoff.similarity)}"
            )
        )
    )


def _find_lower_bound_pairs(classes: Snapshot, count: int) -> Snapshot:
    """Return the top `count` `(id_a, id_b, similarity)` by the lower bound that one shared token implies.

    The bound decreases with set size, so the classes in each token's posting list are paired in size
    order, and only while a pair can still rank in that token's top `count`.
    """
    top_postings = top_n_per_group(
        classes.df.selectExpr("size", "id", "explode(codes) AS code"),
        "code",
        "size, id",
        count + 1,
    )
    return snapshot(
        top_postings.groupBy("code")
        .agg(expr("sort_array(collect_list(struct(size, id))) AS holders"))
        .select("holders")
        .distinct()
        .selectExpr("holders", "posexplode(holders) AS (place, a)")
        .selectExpr(
            "a",
            f"explode(slice(holders, place + 2, greatest(int({2 * count} / (place + 1)) - place, 0))) AS b",
        )
        .selectExpr(
            "least(a.id, b.id) AS id_a",
            "greatest(a.id, b.id) AS id_b",
            "1 / (a.size + b.size - 1) AS similarity",
        )
        .distinct()
        .orderBy(desc("similarity"), "id_a", "id_b")
        .limit(count)
    )


def _get_cutoff_pair(pairs: DataFrame, count: int) -> Row:
    """Return the `similarity` and `id_a` of the pair at rank `count`, or 0 and null if there are fewer pairs."""
    deduplicated = pairs.groupBy("id_a", "id_b").agg(
        expr("max(similarity) AS similarity")
    )
    return deduplicated.orderBy(desc("similarity"), "id_a").offset(
        count - 1
    ).first() or Row(similarity=0.0, id_a=None)


def _first_members(collection: EncodedCollection, count: int) -> Snapshot:
    """Return `(id, members)` with the `count` smallest record ids of each class, sorted ascending."""
    first_members = top_n_per_group(collection.members.df, "id", "member", count)
    return snapshot(
        first_members.groupBy("id").agg(
            expr("sort_array(collect_list(member)) AS members")
        )
    )
