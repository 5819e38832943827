"""Exact similarity joins over collections of sets `(id, tokens)`.

Every join encodes the sets (`encoding`), finds candidate pairs of classes (`blocking`), fetches
the two sets once per pair to score it, and only then turns classes back into records. Empty sets
match nothing, and a threshold outside 0 < t <= 1 is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.functions.sets import (
    validate_threshold,
    distinct_tokens,
    jaccard,
    shared_weight,
    total,
)
from graphsets.operators.blocking import (
    TOKEN_WEIGHT,
    Blocking,
    jaccard_min_overlap_sql,
    plausible_pairs,
)
from graphsets.operators.encoding import (
    EncodedCollection,
    Vocabulary,
    encode_for_self_join,
)
from graphsets.operators.prefixes import candidate_pairs
from graphsets.operators.scoring import score_pairs, join_pair_records
from graphsets.operators.sets import postings
from graphsets.plans.joins import lookup_join, tiled_self_join
from graphsets.plans.scratch import Snapshot, snapshot, make_parallel_and_reusable

_SHARED_TOKENS = "bigint(size(array_intersect(codes_a, codes_b)))"
_SHARED_WEIGHT = shared_weight("weights_a", "weights_b")


def similarity_join(
    sets: DataFrame, threshold: float, order: str = "frequency"
) -> DataFrame:
    """`(id_a, id_b, similarity)`: each pair with Jaccard similarity >= threshold once, `id_a < id_b`.

    The `order` changes only the cost. With `'token'`, sets are blocked as they are, without being
    encoded, which suits tokens that are already numbered from rare to common.
    """
    threshold = validate_threshold(threshold)
    if order != "frequency":
        scored = score_pairs(candidate_pairs(sets, threshold, order), sets)
        return scored.where(f"similarity >= {double(threshold)}").drop("shared")
    collection, pairs = find_similar_classes(
        postings(make_parallel_and_reusable(sets)), threshold
    )
    return record_pairs(collection, pairs.select("id_a", "id_b", "similarity"))


def containment_join(sets: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """`(inner_id, outer_id, containment)`: records of `min_size` or more that lie mostly in another.

    Containment is the share of the inner set that the outer one holds, whatever the outer's size.
    """
    threshold = validate_threshold(threshold)
    vocabulary, collection = encode_for_self_join(
        postings(make_parallel_and_reusable(sets))
    )
    classes = collection.classes
    blocking = Blocking(
        vocabulary.is_common, 0.0, threshold, least_overlap=threshold * min_size
    )
    met = tiled_self_join(
        classes,
        blocking.keys_a,
        lambda inner: blocking.keys_b(inner.where(f"size >= {min_size}")),
        "key",
    )
    candidates = plausible_pairs(
        met.where("id_a <> id_b OR copies_a > 1"), f"{double(threshold)} * size_b"
    )
    contained = (
        score_classes(candidates, classes, classes)
        .selectExpr(
            "id_b AS inner_id", "id_a AS outer_id", "shared / size_b AS containment"
        )
        .where(f"containment >= {double(threshold)}")
    )
    return collection.expand(
        collection.expand(contained, "inner_id"), "outer_id"
    ).where("inner_id <> outer_id")


def idf_weighted_join(sets: DataFrame, threshold: float) -> DataFrame:
    """`(id_a, id_b, similarity)` by weighted Jaccard similarity, so that rare tokens count for more.

    A token in `f` of the `N` non-empty sets weighs `ln(1 + N / f)`.
    """
    threshold = validate_threshold(threshold)
    sets = make_parallel_and_reusable(sets)
    vocabulary, collection = encode_for_self_join(postings(sets))
    classes = _add_idf_weights(
        collection,
        vocabulary,
        sets.where(f"size({distinct_tokens('tokens')}) > 0").count(),
    )
    blocking = Blocking.within_one_collection(
        vocabulary.is_common, threshold, measure=TOKEN_WEIGHT
    )
    candidates = generate_self_join_candidates(classes, blocking)
    pairs = score_classes(candidates, classes, classes, _SHARED_WEIGHT).where(
        f"similarity >= {double(threshold)}"
    )
    return record_pairs(collection, pairs.select("id_a", "id_b", "similarity"))


def find_similar_classes(
    elements: DataFrame, threshold: float, min_size: int = 1
) -> tuple[EncodedCollection, DataFrame]:
    """Encode `postings` and find their `class_pairs`, for work that need not list every pair of copies."""
    threshold = validate_threshold(threshold)
    vocabulary, collection = encode_for_self_join(elements, threshold, min_size)
    return collection, find_class_pairs(collection, vocabulary, threshold)


def find_class_pairs(
    collection: EncodedCollection, vocabulary: Vocabulary, threshold: float
) -> DataFrame:
    """Each pair of similar classes once, in either order, as `score_classes` returns it.

    A class is paired with itself if its records are similar to each other.
    """
    classes = collection.classes
    candidates = generate_self_join_candidates(
        classes, Blocking.within_one_collection(vocabulary.is_common, threshold)
    )
    return score_classes(candidates, classes, classes).where(
        f"similarity >= {double(threshold)}"
    )


def score_classes(
    candidates: DataFrame, left: Snapshot, right: Snapshot, shared: str = _SHARED_TOKENS
) -> DataFrame:
    """Give candidate pairs the `size` and `copies` of both sides, `shared` and `similarity`."""
    kept = ("id_a", "id_b", "size_a", "size_b", "copies_a", "copies_b")
    # As the output of a generator, `shared` is computed once instead of being copied into filters.
    return (
        join_pair_records(candidates, left, right)
        .selectExpr(*kept, f"explode(array({shared})) AS shared")
        .selectExpr("*", f"{jaccard()} AS similarity")
    )


def record_pairs(collection: EncodedCollection, pairs: DataFrame) -> DataFrame:
    """Pairs of classes as pairs of their records, with `id_a < id_b` and the other columns kept."""
    marked = pairs.selectExpr("*", "id_a = id_b AS one_class")
    return (
        collection.expand(collection.expand(marked, "id_a"), "id_b")
        .where("id_a < id_b OR NOT one_class")
        .selectExpr(
            "least(id_a, id_b) AS id_a",
            "greatest(id_a, id_b) AS id_b",
            *pairs.columns[2:],
        )
    )


def build_self_pairs(classes: Snapshot) -> DataFrame:
    """Each class of several records as a candidate pair with itself."""
    return classes.df.where("copies > 1").selectExpr("id AS id_a", "id AS id_b")


def generate_self_join_candidates(classes: Snapshot, blocking: Blocking) -> DataFrame:
    """The `(id_a, id_b)` worth scoring in a Jaccard self-join."""
    met = tiled_self_join(classes, blocking.keys_a, blocking.keys_b, "key")
    ordered = met.where("size_a > size_b OR size_a = size_b AND id_a > id_b")
    demand = jaccard_min_overlap_sql(blocking.share_a)
    return plausible_pairs(
        blocking.with_further_meetings(ordered, demand), demand
    ).union(build_self_pairs(classes))


def _add_idf_weights(
    collection: EncodedCollection, vocabulary: Vocabulary, set_count: int
) -> Snapshot:
    """The classes with `size` as a weight, plus the `weights`, `tails` and `lightest` of their codes."""
    weights = vocabulary.tokens.select(
        "code", f"ln(1 + {set_count} / frequency) AS weight"
    )
    codes = collection.classes.df.selectExpr(
        "id", "size", "copies", "bitmap", "explode(codes) AS code"
    )
    return snapshot(
        lookup_join(codes, {"code": weights})
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY id ORDER BY code DESC ROWS UNBOUNDED PRECEDING) AS tail",
        )
        .groupBy("id", "size", "copies", "bitmap")
        .agg(expr("sort_array(collect_list(struct(code, weight, tail))) AS entries"))
        .selectExpr(
            "id",
            f"{total('entries.weight')} + (size - size(entries)) * ln(1 + {set_count}) AS size",
            "copies",
            "bitmap",
            "entries.code AS codes",
            "map_from_arrays(entries.code, entries.weight) AS weights",
            "concat(entries.tail, array(0D)) AS tails",
            "array_min(entries.weight) AS lightest",
        )
    )
