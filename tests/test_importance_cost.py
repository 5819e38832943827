"""Tests for the large-graph code path of PageRank."""

import pytest

from graphsets.operators.importance import page_rank
from tests.support import (
    IN_PLACE_CONF,
    make_edges_df,
    random_edges,
    collect_rows,
    settings,
    work_done,
)
from tests.test_structure import reference_pagerank


def test_uniform_residual_is_not_shuffled(spark):
    edges = random_edges(1, nodes=400, count=4000)
    with settings(spark, IN_PLACE_CONF), work_done(spark) as metrics:
        scores = dict(collect_rows(page_rank(make_edges_df(spark, edges))))
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)
    assert metrics["shuffled"] < 25_000


def test_scores_are_within_tolerance_with_self_loops_chains_and_dangling_nodes(spark):
    edges = [
        (1, 1, None),
        (1, 2, 1.0),
        (1, 2, 1.0),
        (4, 4, 0.0),
        *((1, node, 1.0) for node in range(5, 30)),
    ]
    edges += [(node, node + 1, 1.0) for node in range(29, 36)] + [
        (50, 51, 1.0),
        (51, 50, 1.0),
        (51, 2, 1.0),
    ]
    with settings(spark, IN_PLACE_CONF | {"spark.graphsets.hotKeyRows": "5"}):
        scores = dict(collect_rows(page_rank(make_edges_df(spark, edges))))
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)
