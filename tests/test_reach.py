"""Tests for reachability, strongly connected components and approximate neighbourhood sizes."""

import math
import random
from itertools import product

import pytest

from graphsets.operators import pair_reach, reach
from graphsets.operators.neighbourhoods import approx_hop_plot
from graphsets.operators.pair_reach import request_reachability
from graphsets.queries import reach as queries
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    collect_rows,
    read_table_rows,
)


def make_multi_component_graph(seed: int) -> list[tuple]:
    """Generate a sparse DAG, then add small cycles, a hub, an isolated self-loop and an edge with a null endpoint."""
    rng = random.Random(seed)
    ids = rng.sample(range(-20, 200), 60)
    arcs = [tuple(ids[i] for i in sorted(rng.sample(range(60), 2))) for _ in range(55)]
    arcs += [
        (ids[start + step], ids[start + (step + 1) % 3])
        for start in range(0, 60, 10)
        for step in range(3)
    ]
    arcs += [(node, 300) for node in ids[:12]] + [(500, 500), (501, None)]
    return [(src, dst, NAN) for src, dst in arcs]


@pytest.fixture(scope="module")
def sample_closure(data_root):
    return brute_force.TransitiveClosure(
        read_table_rows(data_root / "sf0.01", "graph_edges", "src", "dst")
    )


def test_hops_ignore_weights_and_distinguish_large_ids(spark):
    large_id = 2**53
    edges_df = make_edges_df(
        spark,
        [
            (large_id + 1, 1, None),
            (1, 2, -1.0),
            (2, large_id + 1, NAN),
            (large_id, 3, 1.0),
            (2, None, 1.0),
        ],
    )
    assert_rows_equal(
        reach.hops_from(edges_df, large_id + 1), [(large_id + 1, 0), (1, 1), (2, 2)]
    )


@pytest.mark.parametrize(("source", "count"), [(0, 1), (7, 0)])
def test_count_reachable_excludes_source(spark, source, count):
    assert_rows_equal(
        reach.count_reachable(make_edges_df(spark, [(0, 1, 1.0), (1, 0, 1.0)]), source),
        [(count,)],
    )


def test_all_pairs_reachability_matches_transitive_closure(spark, as_if_large):
    edges = make_multi_component_graph(3)
    closure = brute_force.TransitiveClosure(edges)
    requests = [
        (request_id, *pair)
        for request_id, pair in enumerate(product([*closure.bit, 501, None], repeat=2))
    ]
    result_df = request_reachability(
        make_df(
            spark, requests + requests[:9], "request_id BIGINT, src BIGINT, dst BIGINT"
        ),
        make_edges_df(spark, edges),
    )
    assert_rows_equal(
        result_df,
        [
            (request_id, None if None in endpoints else closure.reaches(*endpoints))
            for request_id, *endpoints in requests
        ],
    )


@pytest.mark.parametrize("turned", [False, True])
def test_deep_dag_traversal_does_not_revisit_nodes(spark, monkeypatch, turned):
    rng, width, depth = random.Random(4), 40, 12
    # Links skip up to two layers, so a node is reachable by paths of many different lengths.
    links = {
        (node, node + rng.randint(1, 3) * width + rng.randint(-1, 1))
        for node in range(width * depth)
        for _ in range(3)
    }
    pairs = [
        (source, target)
        for source in (5, 20, 33)
        for target in range(width, width * depth)
    ]
    if turned:
        links, pairs = ([pair[::-1] for pair in rows] for rows in (links, pairs))
    visits, original_fan_out = [], pair_reach.fan_out
    monkeypatch.setattr(
        pair_reach,
        "fan_out",
        lambda frontier, *args: visits.extend(
            collect_rows(frontier.df.select("src", "at"))
        )
        or original_fan_out(frontier, *args),
    )

    reachable_pairs = pair_reach._find_reachable_pairs(
        *(make_df(spark, rows, "src BIGINT, dst BIGINT") for rows in (pairs, links))
    )
    closure = brute_force.TransitiveClosure([(*link, 1.0) for link in links])
    assert_rows_equal(
        reachable_pairs.df, [pair for pair in pairs if closure.reaches(*pair)]
    )
    assert 3 < len(visits) == len(set(visits)) and {source for source, _ in visits} <= {
        5,
        20,
        33,
    }


def test_strong_components_on_sample_graph(spark, data_root, sample_closure):
    assert_rows_equal(
        queries.strong_components(spark, str(data_root / "sf0.01")),
        sample_closure.components(),
    )


def test_reachability_on_sample_requests(spark, data_root, sample_closure):
    requests = set(
        read_table_rows(
            data_root / "sf0.01", "route_requests", "request_id", "src", "dst"
        )
    )
    expected = [
        (request_id, None if None in endpoints else sample_closure.reaches(*endpoints))
        for request_id, *endpoints in requests
    ]
    assert_rows_equal(
        queries.request_reachability(spark, str(data_root / "sf0.01")), expected
    )


def test_approx_reach_counts_are_within_tolerance(spark, data_root, sample_closure):
    estimates = collect_rows(
        queries.approx_reach_counts(spark, str(data_root / "sf0.01"))
    )
    assert sorted(node for node, _, _ in estimates) == sorted(sample_closure.bit)
    assert all(0 <= nearby <= reachable for _, nearby, reachable in estimates)
    for column_index, hops in ((1, 3), (2, math.inf)):
        exact_counts = sample_closure.others_within(hops)
        num_within_tolerance = sum(
            abs(row[column_index] - exact_counts[row[0]])
            <= max(2, 0.15 * exact_counts[row[0]])
            for row in estimates
        )
        assert num_within_tolerance >= 0.95 * len(estimates)
        assert all(
            row[column_index] == 0 for row in estimates if exact_counts[row[0]] == 0
        )


def test_hop_plot_is_within_tolerance_and_non_decreasing(
    spark, data_root, sample_closure
):
    hops, estimates = zip(
        *sorted(collect_rows(queries.approx_hop_plot(spark, str(data_root / "sf0.01"))))
    )
    assert hops == tuple(range(1, 13))
    assert list(estimates) == sorted(estimates)
    assert estimates == pytest.approx(
        [sum(sample_closure.others_within(h).values()) for h in hops], rel=0.15
    )


def test_hop_plot_on_small_graph(spark):
    edges_df = make_edges_df(
        spark, [(1, 2, None), (1, 2, 1.0), (2, 3, NAN), (3, 3, 1.0), (None, 1, 1.0)]
    )
    assert_rows_equal(approx_hop_plot(edges_df, max_hops=3), [(1, 2), (2, 3), (3, 3)])
