"""Tests that link suggestion shuffles adjacency lists instead of individual two-hop paths."""

from graphsets.models.links import suggest_links
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    random_edges,
    collect_rows,
    settings,
    work_done,
)


def test_two_hop_paths_are_not_shuffled_individually(spark):
    edges_df = spark.range(10_000).selectExpr(
        "id % 1000 AS src", "pmod(xxhash64(id), 1000) AS dst"
    )
    with work_done(spark) as metrics:
        assert suggest_links(edges_df).count() == 10_000
    # The graph has about 100,000 two-hop paths.
    assert metrics["shuffled"] < 60_000


def test_suggestions_are_independent_of_hub_threshold(spark):
    edges_df = make_edges_df(
        spark,
        random_edges(2, nodes=60, count=400) + [(3, node, 1.0) for node in range(45)],
    )
    rows_without_hubs = collect_rows(suggest_links(edges_df))
    with settings(spark, {"spark.graphsets.tileRows": "7"}):
        assert_rows_equal(suggest_links(edges_df), rows_without_hubs)
    assert_rows_equal(
        suggest_links(make_edges_df(spark, [(1, 1, 1.0), (None, 2, 1.0)])), []
    )
