"""Tests for reports on small inputs with hand-computed expected results."""

from graphsets.operators import distances, edges, prefixes, reach, scoring
from tests.support import NAN, assert_rows_equal, make_edges_df, make_df, make_sets_df

# A cycle 0 -> 1 -> 2 -> 0 with a high-weight edge 1 -> 0, an in-edge from 3, an out-edge to 4,
# and a disconnected component 5 -> 6.
GRAPH = [
    (0, 1, 1.0),
    (1, 2, 2.0),
    (2, 0, 4.0),
    (1, 0, 9.0),
    (3, 1, 5.0),
    (2, 4, 1.0),
    (5, 6, 1.0),
]
RECORDS = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [1, 5], 4: [1], 5: None}
REQUESTS_SCHEMA = "request_id BIGINT, src BIGINT, dst BIGINT"


def test_round_trip_distances(spark):
    expected = [
        (0, 0.0, 0.0, 0.0),
        (1, 1.0, 6.0, 7.0),
        (2, 3.0, 4.0, 7.0),
        (3, None, 11.0, None),
        (4, 4.0, None, None),
    ]
    assert_rows_equal(
        distances.round_trip_distances(make_edges_df(spark, GRAPH), 0), expected
    )


def test_hop_profile(spark):
    expected = [(1, 0, 1, 0), (1, 1, 2, 2), (1, 2, 1, 3), (6, 0, 1, 0)]
    assert_rows_equal(
        reach.compute_hop_profile(make_edges_df(spark, GRAPH), [1, 6, 99]), expected
    )


def test_reach_classes(spark):
    expected = ["both", "both", "both", "upstream", "downstream", "neither", "neither"]
    assert_rows_equal(
        reach.reach_classes(make_edges_df(spark, GRAPH), 0), enumerate(expected)
    )


def test_node_weight_profile(spark):
    rows = [(0, 1, 1.0), (0, 1, 4.0), (1, 1, -2.0), (None, 0, 6.0), (2, 0, NAN)]
    expected = [(0, 1, 6.0, 2, 2.5), (1, 3, 1.0, 1, -2.0), (2, 0, None, 0, None)]
    assert_rows_equal(edges.node_weight_profile(make_edges_df(spark, rows)), expected)


def test_evaluate_thresholds(spark):
    labels_df = make_df(
        spark,
        [(1, 2, True), (3, 4, False), (2, 3, True), (1, 4, None), (1, 9, True)],
        "id_a BIGINT, id_b BIGINT, is_match BOOLEAN",
    )
    expected = [
        (25, 3, 2, 2, 2 / 3, 1.0),
        (50, 2, 2, 1, 0.5, 0.5),
        (75, 1, 2, 1, 1.0, 0.5),
        (90, 0, 2, 0, None, 0.0),
    ]
    assert_rows_equal(
        scoring.evaluate_thresholds(
            labels_df, make_sets_df(spark, RECORDS), [25, 50, 75, 90]
        ),
        expected,
    )


def test_prefix_join_cost(spark):
    # With tokens ordered by value, the prefixes are [1, 2, 3], [1, 2], [1, 5] and [1].
    # Ordered by ascending frequency, they are [4, 2, 3], [2, 3], [5, 1] and [1].
    costs_df = prefixes.prefix_join_cost(make_sets_df(spark, RECORDS), [50])
    assert_rows_equal(
        costs_df.drop("token_order"), [(50, 10, 8, 4), (50, 8, 7, 4), (50, 8, 3, 2)]
    )
    assert_rows_equal(
        costs_df.where("join_rows <> 7").select("token_order", "join_rows"),
        [("none", 8), ("frequency", 3)],
    )


def test_prefix_index_chunks(spark):
    chunks_df = prefixes.prefix_index_chunks(
        make_sets_df(spark, RECORDS), 0.5, chunk_size=3
    )
    assert_rows_equal(chunks_df, [(1, 0, [1, 2, 3]), (1, 1, [4]), (2, 0, [1, 2])])
