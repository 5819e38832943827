"""Tests for the five core queries on inputs small enough to verify by hand."""

import pytest

import graphsets
from tests.support import assert_rows_equal, make_edges_df, make_sets_df

# Two five-node graphs as (src, dst, weight). In the second, node 1 has two routes of weight 7 to node 0.
MEANS_GRAPH = [
    (0, 1, 10.0),
    (0, 2, 5.0),
    (1, 2, 2.0),
    (1, 3, 1.0),
    (2, 1, 3.0),
    (2, 3, 9.0),
    (2, 4, 2.0),
    (3, 4, 4.0),
    (4, 0, 7.0),
    (4, 3, 5.0),
]
ROUTES_GRAPH = [
    (0, 1, 10.0),
    (1, 2, 3.0),
    (1, 3, 1.0),
    (2, 1, 3.0),
    (2, 0, 5.0),
    (2, 3, 9.0),
    (2, 4, 2.0),
    (3, 4, 4.0),
    (4, 0, 2.0),
    (4, 3, 6.0),
]

# Six sets keyed by record ID. Three pairs have a Jaccard similarity of exactly 0.5.
SIX_SETS = {
    0: [1, 4, 5, 6],
    1: [2, 3, 6],
    2: [4, 5, 6],
    3: [1, 4, 6],
    4: [2, 5, 6],
    5: [3, 5],
}


def test_mean_incoming_weights(spark):
    means = graphsets.avg_in_weight(make_edges_df(spark, MEANS_GRAPH))
    assert_rows_equal(means, [(0, 7.0), (1, 6.5), (2, 3.5), (3, 5.0), (4, 3.0)])


def test_ranking_by_mean_outgoing_weight(spark):
    ranking = graphsets.sort_by_avg_out_weight(make_edges_df(spark, MEANS_GRAPH))
    assert ranking.collect() == [(0, 7.5), (4, 6.0), (2, 14 / 3), (3, 4.0), (1, 1.5)]


def test_hop_counts_from_source(spark):
    assert_rows_equal(
        graphsets.hops_from(make_edges_df(spark, MEANS_GRAPH), 0),
        [(0, 0), (1, 1), (2, 1), (3, 2), (4, 2)],
    )


def test_blocking_by_token_value(spark):
    sets = make_sets_df(spark, SIX_SETS)
    expected_index = [
        (1, [0, 3]),
        (2, [1, 4]),
        (3, [1, 5]),
        (4, [0, 2, 3]),
        (5, [0, 2, 4, 5]),
    ]
    assert_rows_equal(graphsets.prefix_index(sets, 0.5), expected_index)
    assert graphsets.candidate_pairs(sets, 0.5).count() == 10


@pytest.mark.parametrize("order", ["token", "frequency"])
def test_similarity_join_is_independent_of_token_order(spark, order):
    pairs = graphsets.similarity_join(make_sets_df(spark, SIX_SETS), 0.5, order)
    assert_rows_equal(
        pairs, [(0, 2, 0.75), (0, 3, 0.75), (1, 4, 0.5), (2, 3, 0.5), (2, 4, 0.5)]
    )
