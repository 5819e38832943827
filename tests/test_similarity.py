"""Tests that check the similarity joins against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from graphsets import prefix_tokens
from graphsets.operators import (
    approx_similarity,
    blocking,
    similarity,
    similarity_reports,
)
from graphsets.operators.set_index import SetIndex
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    make_df,
    random_records,
    collect_rows,
    make_sets_df,
    settings,
)


@pytest.mark.parametrize("threshold", [0.05, 1 / 3, 0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, as_if_large, threshold):
    records = random_records(int(100 * threshold))
    assert_rows_equal(
        similarity.similarity_join(make_sets_df(spark, records), threshold),
        brute_force.similar_pairs(records, threshold),
    )


def test_matches_sets_across_size_limit_for_two_token_keys(spark, as_if_large):
    rng = random.Random(0)
    records = {size: rng.sample(range(size + 6), size) for size in range(16, 100, 3)}
    assert_rows_equal(
        similarity.similarity_join(make_sets_df(spark, records), 0.5),
        brute_force.similar_pairs(records, 0.5),
    )


def test_includes_pair_exactly_at_threshold_despite_floating_point_error(spark):
    records = {9: [str(n) for n in range(1, 26)], 3: [str(n) for n in range(19, 26)]}
    assert_rows_equal(
        similarity.similarity_join(make_sets_df(spark, records, "STRING"), 0.28),
        [(3, 9, 0.28)],
    )


@pytest.mark.parametrize("threshold", [0, -0.5, 1.1, NAN])
@pytest.mark.parametrize(
    "operator",
    [
        similarity.similarity_join,
        similarity.containment_join,
        prefix_tokens,
        SetIndex.build,
    ],
)
def test_rejects_out_of_range_thresholds(spark, operator, threshold):
    with pytest.raises(ValueError, match="threshold"):
        operator(make_sets_df(spark, {1: [1]}), threshold)


def test_containment_join_checks_both_directions(spark, as_if_large):
    records = random_records(1) | {9001: list(range(120))}
    token_sets = brute_force.as_sets(records)
    scores = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a]))
        for a, b in permutations(token_sets, 2)
        if len(token_sets[a]) >= 3
    ]
    actual_df = similarity.containment_join(
        make_sets_df(spark, records), 0.8, min_size=3
    )
    assert_rows_equal(actual_df, [row for row in scores if row[2] >= 0.8])


def test_idf_weighted_join_matches_brute_force(spark, as_if_large):
    records = random_records(2)
    token_sets = {
        key: tokens for key, tokens in brute_force.as_sets(records).items() if tokens
    }
    frequency = Counter(token for tokens in token_sets.values() for token in tokens)

    def sum_idf(tokens):
        return sum(math.log(1 + len(token_sets) / frequency[token]) for token in tokens)

    scores = [
        (
            a,
            b,
            sum_idf(token_sets[a] & token_sets[b])
            / sum_idf(token_sets[a] | token_sets[b]),
        )
        for a, b in combinations(sorted(token_sets), 2)
    ]
    actual = collect_rows(
        similarity.idf_weighted_join(make_sets_df(spark, records), 0.41)
    )
    assert_rows_equal(actual, [row for row in scores if row[2] >= 0.41])
    assert {score for a, b, score in actual if token_sets[a] == token_sets[b]} == {1.0}


def test_index_matches_batch_and_excludes_self_from_best_matches(spark, as_if_large):
    records = random_records(4)
    indexed_sets = brute_force.as_sets(records)
    batch = [
        (query_id, tokens, own_id)
        for query_id, (own_id, tokens) in enumerate(
            [*records.items(), *random_records(5, 30).items()]
        )
    ]
    query_sets = brute_force.as_sets(
        {query_id: tokens for query_id, tokens, _ in batch}
    )
    scores = [
        (a, b, brute_force.jaccard(query_sets[a], indexed_sets[b]))
        for a in query_sets
        for b in indexed_sets
    ]
    expected_matches = [row for row in scores if row[2] >= 0.5]
    expected_best = []
    for query_id, _, own_id in batch:
        ranked = sorted(
            (-score, b)
            for a, b, score in expected_matches
            if a == query_id and b != own_id
        )
        expected_best.append(
            (query_id, len(ranked), ranked[0][1], -ranked[0][0])
            if ranked
            else (query_id, 0, None, None)
        )

    index = SetIndex.build(make_sets_df(spark, records), 0.5)
    batch_df = make_df(spark, batch, "id BIGINT, tokens ARRAY<BIGINT>, own_id BIGINT")
    assert_rows_equal(index.matches(batch_df), expected_matches)
    assert_rows_equal(index.best_matches(batch_df), expected_best)


def test_nearest_sets_break_ties_by_smallest_id(spark):
    records = random_records(6)
    pairs = brute_force.similar_pairs(records, 0.4)
    expected = []
    for key in records:
        ranked = sorted((-score, a + b - key) for a, b, score in pairs if key in (a, b))
        expected += [
            (key, rank, other_id, -neg_score)
            for rank, (neg_score, other_id) in enumerate(ranked[:3], 1)
        ]
    assert_rows_equal(
        similarity_reports.find_nearest_sets(
            make_sets_df(spark, records), 0.4, count=3
        ),
        expected,
    )


@pytest.mark.parametrize("count", [40, 5000])
def test_finds_top_pairs_without_threshold(spark, count):
    records = random_records(7, count=40)
    ranked = sorted(
        (-score, a, b)
        for a, b, score in brute_force.similar_pairs(records, 1e-9)
        if score < 1
    )
    expected = [
        (a, b, -neg_score, rank)
        for rank, (neg_score, a, b) in enumerate(ranked[:count], 1)
    ]
    assert_rows_equal(
        similarity_reports.find_top_similar_pairs(make_sets_df(spark, records), count),
        expected,
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each join on blocking keys."""
    row_counts = []

    def filter_spy(joined_df, requirement):
        row_counts.append(joined_df.count())
        return blocking.plausible_pairs(joined_df, requirement)

    for module in (approx_similarity, similarity, similarity_reports):
        monkeypatch.setattr(module, "plausible_pairs", filter_spy)
    return row_counts


def test_top_pairs_avoid_join_explosion_on_hot_token(spark, joined_rows):
    records = {
        key: [-1, *range(1000 * key, 1000 * key + 1 + key * 7 % 300)]
        for key in range(400)
    }
    records |= {
        key: [-1, -key // 2, *range(1000 * key, 1000 * key + 30)]
        for key in range(400, 700)
    }
    ranked = sorted(
        (-score, a, b) for a, b, score in brute_force.similar_pairs(records, 1e-9)
    )
    expected = [
        (a, b, -neg_score, rank)
        for rank, (neg_score, a, b) in enumerate(ranked[:20], 1)
    ]
    assert_rows_equal(
        similarity_reports.find_top_similar_pairs(make_sets_df(spark, records), 20),
        expected,
    )
    assert sum(joined_rows) < len(records)


def test_reports_count_duplicates_without_materializing_pairs(spark):
    num_copies = 100_000
    duplicates_df = spark.range(num_copies).selectExpr(
        "id", "array(1L, 2L, 3L, 4L) AS tokens"
    )
    near_duplicates_df = spark.range(num_copies, 2 * num_copies).selectExpr(
        "id", "array(1L, 2L, 3L, 4L, -id) AS tokens"
    )
    sets_df = duplicates_df.union(near_duplicates_df)
    pairs_per_group = num_copies * (num_copies - 1) // 2

    assert_rows_equal(
        similarity_reports.sweep_thresholds(sets_df, [60, 80, 100]),
        [
            (60, 2 * pairs_per_group + num_copies**2, 2 * num_copies),
            (80, pairs_per_group + num_copies**2, 2 * num_copies),
            (100, pairs_per_group, num_copies),
        ],
    )
    assert_rows_equal(
        similarity_reports.cluster_similar_sets(sets_df, 0.8).drop("id").distinct(),
        [(0, 2 * num_copies)],
    )


def test_approximate_join_generates_fewer_candidates_with_many_common_tokens(
    spark, joined_rows
):
    # Groups of three large sets drawn from 6,000 common tokens; each set adds one more token from the same pool.
    group_tokens_expr = (
        "transform(sequence(1, 60), place -> pmod(xxhash64(id DIV 3, place), 6000))"
    )
    sets_df = spark.range(3000).selectExpr(
        "id", f"array_append({group_tokens_expr}, pmod(xxhash64(id), 6000)) AS tokens"
    )
    with settings(spark, {"spark.graphsets.commonTokenSets": "8"}):
        exact_pairs = set(collect_rows(similarity.similarity_join(sets_df, 0.8)))
        exact_row_count = joined_rows.pop()
        approx_pairs = set(
            collect_rows(approx_similarity.approx_similarity_join(sets_df, 0.8))
        )
    assert (
        approx_pairs <= exact_pairs
        and len(approx_pairs) >= 0.95 * len(exact_pairs) > 2000
    )
    assert 2 * sum(joined_rows) < exact_row_count


def test_approximate_join_skips_empty_sets(spark):
    records = {1: None, 2: [], 3: [None], 4: [5, 5, None], 5: [5]}
    assert_rows_equal(
        approx_similarity.approx_similarity_join(make_sets_df(spark, records), 0.5),
        [(4, 5, 1.0)],
    )
