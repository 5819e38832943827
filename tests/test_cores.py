"""Tests for the write cost of late iterations in k-core decomposition."""

from itertools import combinations, pairwise

from graphsets.operators.cores import core_numbers
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    random_edges,
    settings,
    work_done,
)
from tests.test_centrality import reference_core_numbers


def test_dangling_chain_does_not_rewrite_converged_nodes_every_iteration(spark):
    triangles = [
        link
        for start in range(1000, 4000, 3)
        for link in combinations(range(start, start + 3), 2)
    ]
    edges = [
        *random_edges(3),
        *((*link, 1.0) for link in (*triangles, *pairwise([7, *range(100, 118)]))),
    ]
    with settings(spark, {"spark.graphsets.sparseRoundNodes": "1"}), work_done(
        spark
    ) as metrics:
        cores_df = core_numbers(make_edges_df(spark, edges))
    assert_rows_equal(cores_df, reference_core_numbers(edges))
    assert metrics["written"] < 8 * 3000
