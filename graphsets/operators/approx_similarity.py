"""Cheaper approximations of the exact similarity join. Both are deterministic, as sampling is hash-based.

Both join a sample of the sets exactly against the full collection and scale up the pair counts
(Horvitz-Thompson). A set is sampled in proportion to its number of copies, and each pair is
attributed to the side with more copies, so large duplicate groups add no variance. The sample starts
at the size implied by the error target and grows one stratum at a time until the target is met. If
similar pairs are very rare, it ends up including all sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.functions.sets import validate_threshold, jaccard, meets_percent
from graphsets.operators.blocking import (
    Blocking,
    jaccard_min_overlap_sql,
    plausible_pairs,
)
from graphsets.operators.encoding import (
    EncodedCollection,
    Vocabulary,
    build_vocabulary,
    encode,
    encode_for_self_join,
)
from graphsets.operators.scoring import join_pair_records
from graphsets.operators.sets import postings
from graphsets.operators.similarity import (
    build_self_pairs,
    record_pairs,
    score_classes,
    generate_self_join_candidates,
)
from graphsets.operators.similarity_reports import RECORD_PAIRS
from graphsets.plans.joins import fan_out
from graphsets.plans.scratch import snapshot, make_parallel_and_reusable

# Safety margin on the sample size implied by the current error, and the maximum growth factor per iteration.
_SAMPLE_MARGIN, _MOST_GROWTH = 1.3, 16

# The minimum sampling rate at which a class is included. Hash-based, so it is stable across runs.
_ENTRY_RATE = "((xxhash64(id) / pow(2, 64) + 0.5) / copies)"


def approx_similarity_join(
    sets: DataFrame, threshold: float, miss_rate: float = 0.02
) -> DataFrame:
    """Return `(id_a, id_b, similarity)` for nearly all similar pairs, each with its exact score.

    The exact join blocks on every token that could be a pair's rarest shared token. Most similar
    pairs share one of their very rarest tokens, while the later, more frequent tokens cause most of
    the work. A sample is used to choose how many of a set's rarest tokens to use as blocking keys so
    that, with about 97% confidence, the fraction of missed pairs is below `miss_rate`. Identical sets
    are never missed.
    """
    threshold = validate_threshold(threshold)
    if not 0 < miss_rate < 1:
        raise ValueError(f"the miss rate must lie between 0 and 1, not {miss_rate}")
    token_postings = postings(make_parallel_and_reusable(sets))
    vocabulary = build_vocabulary(token_postings, min_frequency=2, repeatable=True)
    collection = encode(token_postings, vocabulary, least_share=threshold)
    classes = collection.classes
    scored = score_classes(
        generate_self_join_candidates(
            classes, tune_blocking_depth(collection, vocabulary, threshold, miss_rate)
        ),
        classes,
        classes,
    )
    return record_pairs(
        collection,
        scored.where(f"similarity >= {double(threshold)}").select(
            "id_a", "id_b", "similarity"
        ),
    )


def tune_blocking_depth(
    collection: EncodedCollection,
    vocabulary: Vocabulary,
    threshold: float,
    miss_rate: float,
) -> Blocking:
    """Return a self-join blocking limited to the smallest prefix depth that meets `miss_rate` on a sample."""
    is_similar_sql = f"{jaccard()} >= {double(threshold)}"
    pairs = _sample_candidate_pairs(
        collection,
        vocabulary,
        threshold,
        [is_similar_sql],
        relative_error=(miss_rate / 4) ** 0.5,
    ).where(is_similar_sql)
    pairs_by_cutoff = pairs.selectExpr("*", "explode(sequence(0, depth)) AS cut")
    miss_estimates = snapshot(
        _estimate_pair_counts(pairs_by_cutoff, "cut", "depth > cut"),
        pairs="nvl(max(estimate), 0)",
    )
    rejected_cutoffs = miss_estimates.df.where(
        f"estimate + 2 * error > {double(miss_rate * miss_estimates.metrics['pairs'])}"
    )
    depth = rejected_cutoffs.selectExpr("nvl(max(cut), 0) + 1").first()[0]
    return Blocking.within_one_collection(
        vocabulary.is_common, threshold, likely_first=f"first < {depth}"
    )


def approx_pair_counts(
    sets: DataFrame, threshold_pcts: Sequence[int], relative_error: float = 0.04
) -> DataFrame:
    """Return `(threshold_pct, estimated_pairs)`, the estimated size of the exact join at each threshold.

    The relative standard error of every estimate is at most `relative_error`.
    """
    threshold = validate_threshold(min(threshold_pcts) / 100)
    vocabulary, collection = encode_for_self_join(
        postings(make_parallel_and_reusable(sets)), least_share=threshold
    )
    pairs = _sample_candidate_pairs(
        collection,
        vocabulary,
        threshold,
        list(map(meets_percent, threshold_pcts)),
        relative_error,
    )
    row_exprs = (
        f"{pct}L, bigint(rint(nvl(sum(IF({meets_percent(pct)}, weight, 0)), 0)))"
        for pct in threshold_pcts
    )
    return pairs.selectExpr(
        f"stack({len(threshold_pcts)}, {', '.join(row_exprs)}) AS (threshold_pct, estimated_pairs)"
    )


def _sample_candidate_pairs(
    collection: EncodedCollection,
    vocabulary: Vocabulary,
    threshold: float,
    conditions: Sequence[str],
    relative_error: float,
) -> DataFrame:
    """Sample enough candidate pairs to estimate the count for each SQL condition within `relative_error`.

    `weight` is the number of record pairs that a row represents, and `depth` is the prefix length
    at which the codes of both sets include a shared one.
    """
    classes = collection.classes
    blocking = Blocking(vocabulary.is_common, threshold, threshold)
    all_keys = snapshot(blocking.keys_b(classes.df)).df
    depth_sql = "greatest(array_position(codes_a, get(common, 0)), array_position(codes_b, get(common, 0)))"
    strata = []
    previous_rate = -1.0
    rate = min(relative_error**-2 / max(collection.record_count, 1), 1.0)
    while True:
        stratum = classes.df.where(
            f"{_ENTRY_RATE} > {double(previous_rate)} AND {_ENTRY_RATE} <= {double(rate)}"
        )
        key_matches = fan_out(snapshot(blocking.keys_a(stratum)), all_keys, "key")
        candidates = plausible_pairs(
            key_matches.where("(copies_a, id_a) > (copies_b, id_b)"),
            jaccard_min_overlap_sql(threshold),
        )
        scored = (
            join_pair_records(
                candidates if strata else candidates.union(build_self_pairs(classes)),
                classes,
            )
            .selectExpr("*", "array_intersect(codes_a, codes_b) AS common")
            .selectExpr(
                "* EXCEPT (codes_a, codes_b, common)",
                "size(common) AS shared",
                f"{depth_sql} AS depth",
            )
        )
        strata.append(snapshot(scored).df)
        pairs = reduce(DataFrame.union, strata).selectExpr(
            "*",
            f"{double(rate)} AS rate",
            "IF(id_a = id_b, 1D, least(copies_a * rate, 1D)) AS chance",
            f"{RECORD_PAIRS} / chance AS weight",
        )
        pairs_by_condition = pairs.selectExpr(
            "*", f"posexplode(array({', '.join(conditions)})) AS (condition, met)"
        )
        max_relative_error = (
            _estimate_pair_counts(pairs_by_condition, "condition", "met")
            .selectExpr("nvl(max(nvl(try_divide(error, estimate), 1)), 1)")
            .first()[0]
        )
        if rate >= 1 or max_relative_error <= relative_error:
            return pairs
        previous_rate = rate
        rate = min(
            rate
            * min(
                _SAMPLE_MARGIN * (max_relative_error / relative_error) ** 2,
                _MOST_GROWTH,
            ),
            1.0,
        )


def _estimate_pair_counts(pairs: DataFrame, group: str, condition: str) -> DataFrame:
    """Return `(<group>, estimate, error)` for the number of pairs that satisfy `condition`.

    The standard error allows for one additional pair that the sample missed.
    """
    contributions = pairs.groupBy(group, "id_a", "rate", "chance").agg(
        expr(f"sum(IF({condition}, weight, 0)) AS credit")
    )
    std_error_sql = "sqrt(sum((1 - chance) * credit * credit) + (1 - min(rate)) / pow(min(rate), 2))"
    return contributions.groupBy(group).agg(
        expr("sum(credit) AS estimate"), expr(f"{std_error_sql} AS error")
    )
