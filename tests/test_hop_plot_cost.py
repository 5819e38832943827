"""Tests that the hop plot matches naive sketch unions while shuffling far less data than full sketches."""

import random

import pytest

from graphsets.functions.sketches import BitSketch
from graphsets.operators.neighbourhoods import approx_hop_plot
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    make_df,
    random_edges,
    collect_rows,
    work_done,
)


def reference_hop_plot(spark, edges, max_hops):
    """Yield `(hops, estimated_pairs)`, merging the full sketches of each node's successors at every hop."""
    links = [(src, dst) for src, dst, _ in edges if None not in (src, dst)]
    nodes_df = make_df(
        spark, {(node,) for link in links for node in link}, "node BIGINT"
    )
    sketch = BitSketch(nodes_df.count())
    estimates = make_df(
        spark,
        [(bits,) for bits in range(sketch.levels * sketch.buckets + 1)],
        "bits INT",
    )
    estimates = dict(
        collect_rows(estimates.selectExpr("bits", sketch.estimate("bits")))
    )
    bitmaps = {
        node: 1 << position
        for node, position in collect_rows(
            nodes_df.selectExpr("node", sketch.position("node"))
        )
    }
    for hops in range(1, max_hops + 1):
        previous_bitmaps = dict(bitmaps)
        for src, dst in links:
            bitmaps[src] |= previous_bitmaps[dst]
        yield hops, sum(estimates[bits.bit_count()] - 1 for bits in bitmaps.values())


def test_estimates_match_naive_sketch_unions(spark, either_size):
    chain = [(node, node + 1, None) for node in range(1000, 1020)] + [
        (1020, 7, None),
        (3, 1000, None),
    ]
    edges = [
        *random_edges(1, nodes=400, count=700),
        *chain,
        (None, 1, 1.0),
        (2000, None, 1.0),
        (2001, 2001, 1.0),
    ]
    edges += edges[:50]
    assert_rows_equal(
        approx_hop_plot(make_edges_df(spark, edges), max_hops=7),
        reference_hop_plot(spark, edges, 7),
    )


@pytest.mark.parametrize("edges", [[], [(None, 1, 1.0)], [(1, 1, 1.0)]])
def test_graph_without_links_has_no_pairs(spark, edges):
    assert_rows_equal(
        approx_hop_plot(make_edges_df(spark, edges), max_hops=2), [(1, 0), (2, 0)]
    )


def test_hub_reachability_is_not_shuffled_per_edge(spark):
    rng, num_nodes = random.Random(1), 8000
    edges = [
        (node, rng.randrange(num_nodes), None)
        for node in range(num_nodes)
        for _ in range(5)
    ]
    edges += [(node, 0, None) for node in range(0, num_nodes, 2)] + [
        (0, node, None) for node in range(0, num_nodes, 40)
    ]
    with work_done(spark, with_bytes=True) as metrics:
        actual = collect_rows(approx_hop_plot(make_edges_df(spark, edges), max_hops=8))
    assert_rows_equal(actual, reference_hop_plot(spark, edges, 8))
    assert metrics["shuffled_bytes"] < 180 * len(edges)
    assert metrics["shuffled"] < 5 * len(edges)
