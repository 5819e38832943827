"""Tests for set preprocessing, blocking and scoring."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from graphsets.operators import prefixes, scoring, sets
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    get_executed_plan,
    random_records,
    collect_rows,
    make_sets_df,
    settings,
)

PAIRS_SCHEMA = "id_a BIGINT, id_b BIGINT"


def test_normalize_drops_null_and_duplicate_tokens_but_keeps_records(spark):
    normalized_df = sets.normalize_sets(
        make_sets_df(spark, {1: [10, None, 9, 10], 2: None, 3: [None]})
    )
    expected = [(1, [9, 10], 2), (2, [], 0), (3, [], 0)]
    assert_rows_equal(normalized_df, expected)
    assert_rows_equal(sets.normalize_sets(normalized_df), expected)


def test_word_sets_split_on_ascii_whitespace_only(spark):
    documents_df = make_df(
        spark, [(1, " a\tA\r\na  b\u00a0c\x0bd "), (2, None)], "id BIGINT, text STRING"
    )
    assert_rows_equal(
        sets.word_sets(documents_df), [(1, ["a", "A", "b\u00a0c\x0bd"]), (2, [])]
    )


def test_recode_assigns_codes_by_ascending_token_frequency(spark, as_if_large):
    records = random_records(1)
    token_sets = brute_force.as_sets(records)
    frequency = Counter(token for tokens in token_sets.values() for token in tokens)
    token_order = sorted(frequency, key=lambda token: (frequency[token], token))
    sets_df = make_sets_df(spark, records)
    recoded_df = sets.recode_sets(sets_df, sets.build_frequency_dictionary(sets_df))
    assert_rows_equal(
        recoded_df,
        [
            (key, sorted(map(token_order.index, tokens)))
            for key, tokens in token_sets.items()
        ],
    )


def test_identical_set_groups_ignore_token_order_and_duplicates(spark, as_if_large):
    records = {key: [2, 1] for key in range(10, 30)} | {
        3: [1, 2, 2, None],
        4: [1],
        5: [],
        6: None,
    }
    assert_rows_equal(
        sets.identical_set_groups(make_sets_df(spark, records)),
        [(key, 3, 21) for key in (3, *range(10, 30))],
    )


@pytest.mark.parametrize("own_tokens", [3, 120, 900])
def test_finds_frequent_tokens_among_many_rare_tokens(spark, own_tokens):
    records = {
        key: [
            *range(1000 * key, 1000 * key + own_tokens),
            -1 - key % 100,
            -500 - key % 125,
        ]
        for key in range(500)
    }
    assert_rows_equal(
        sets.find_frequent_tokens(make_sets_df(spark, records), 0.01),
        [(token, 5) for token in range(-100, 0)],
    )


@pytest.mark.parametrize("order", ["token", "frequency"])
def test_prefix_blocking_matches_reference_with_no_false_negatives(
    spark, as_if_large, order
):
    records = random_records(2)
    token_sets = brute_force.as_sets(records)
    frequency = Counter(
        token
        for tokens in token_sets.values()
        for token in tokens
        if order == "frequency"
    )
    prefix_by_id = {
        key: sorted(tokens, key=lambda token: (frequency[token], token))[
            : len(tokens) - math.ceil(len(tokens) / 2) + 1
        ]
        for key, tokens in token_sets.items()
    }
    inverted_index = {
        token: sorted(key for key in prefix_by_id if token in prefix_by_id[key])
        for token in set().union(*prefix_by_id.values())
    }
    candidates = [
        (a, b)
        for a, b in combinations(sorted(token_sets), 2)
        if set(prefix_by_id[a]) & set(prefix_by_id[b])
        and 0.5 <= len(token_sets[a]) / len(token_sets[b]) <= 2
    ]
    sets_df = make_sets_df(spark, records)

    assert_rows_equal(
        prefixes.prefix_index(sets_df, 0.5, order),
        [entry for entry in inverted_index.items() if len(entry[1]) > 1],
    )
    assert_rows_equal(prefixes.candidate_pairs(sets_df, 0.5, order), candidates)
    assert {pair[:2] for pair in brute_force.similar_pairs(records, 0.5)} <= set(
        candidates
    )


def test_prefix_is_not_shortened_by_floating_point_error(spark):
    assert (
        prefixes.prefix_tokens(make_sets_df(spark, {0: list(range(25))}), 0.28).count()
        == 25 - 7 + 1
    )


def test_score_pairs_keeps_duplicate_reversed_and_self_pairs(spark, either_size):
    pairs = [(1, 2)] * 8 + [(2, 1), (1, 1), (3, 3), (1, 3), (1, None), (9, 1)]
    scored_df = scoring.score_pairs(
        make_df(spark, pairs, PAIRS_SCHEMA),
        make_sets_df(spark, {1: [1, 2, 3, 3], 2: [2, 3, 4, None], 3: None}),
    )
    assert_rows_equal(
        scored_df,
        [(1, 2, 2, 0.5)] * 8
        + [(2, 1, 2, 0.5), (1, 1, 3, 1.0), (3, 3, 0, 0.0), (1, 3, 0, 0.0)],
    )


def test_sketches_have_bounded_size_and_estimate_similarity_of_large_sets(spark):
    rng = random.Random(3)
    records = {
        key: rng.sample(range(3000), rng.choice([40, 900, 2500])) for key in range(20)
    }
    records |= {20: list(reversed(records[0])), 21: None}
    token_sets = brute_force.as_sets(records)
    sketches_df = scoring.build_bottom_k_sketches(make_sets_df(spark, records))
    pairs_df = make_df(spark, [(a, b) for a in records for b in records], PAIRS_SCHEMA)
    estimates = {
        (a, b): estimate
        for a, b, estimate in collect_rows(
            scoring.estimate_similarity(pairs_df, sketches_df)
        )
    }
    errors = sorted(
        abs(estimate - brute_force.jaccard(token_sets[a], token_sets[b]))
        for (a, b), estimate in estimates.items()
    )

    assert max(len(sketch) for _, sketch in collect_rows(sketches_df)) == 256
    assert errors[int(0.98 * len(errors))] <= 0.1 and errors[-1] <= 0.25
    assert all(estimate == estimates[b, a] for (a, b), estimate in estimates.items())
    assert (estimates[0, 20], estimates[0, 21], estimates[21, 21]) == (1.0, 0.0, 0.0)


@pytest.mark.parametrize("records", [100, 200])
def test_token_ranking_partition_count_scales_with_postings(spark, records):
    sets_df = make_sets_df(
        spark, {key: list(range(key, key + 10)) for key in range(records)}
    )
    with settings(spark, {"spark.graphsets.taskRows": "50"}):
        assert f", {records // 5}), REPARTITION_BY_NUM" in get_executed_plan(
            prefixes.prefix_join_cost(sets_df, [50])
        )
