"""Tests for shortest-path distances, routes and route request queries."""

from itertools import islice, pairwise

import pytest

from graphsets import NotSettledError
from graphsets.operators import distances
from graphsets.operators.alternatives import alternative_routes
from graphsets.operators.changes import TableRevision
from graphsets.operators.repair import find_changed_distances
from graphsets.plans.scratch import snapshot
from graphsets.queries import routes as queries
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    random_edges,
    recorded_plans,
    collect_rows,
    settings,
    read_table_rows,
    work_done,
)

REQUESTS_SCHEMA = "request_id BIGINT, src BIGINT, dst BIGINT"


def test_search_runs_until_convergence(spark):
    edges_df = make_edges_df(
        spark, [edge for k in range(1, 31) for edge in ((k, k - 1, 1e3), (k, 0, 1e5))]
    )
    assert_rows_equal(
        distances.distances_to(edges_df, 0), [(k, k * 1e3) for k in range(31)]
    )
    with pytest.raises(NotSettledError):
        distances.distances_to(edges_df, 0, max_hops=5)


@pytest.mark.parametrize("weight", [-2.0, NAN, INF])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(Exception, match="edge 1->0 has the unusable weight"):
        distances.distances_to(make_edges_df(spark, [(1, 0, weight)]), 0)


def test_handles_more_targets_than_per_search_limit(spark):
    edges = random_edges(4, nodes=22)
    targets = range(18)
    expected = [
        (t, node, d)
        for t in targets
        for node, d in brute_force.distances_to(edges, t).items()
    ]
    assert_rows_equal(
        distances.distances_to_each(make_edges_df(spark, edges), targets), expected
    )


def test_hop_limit_forces_higher_weight_routes(spark, as_if_large):
    direct_edges = [(node, 0, 9.0) for node in range(2, 12)]
    limited_df = distances.hop_limited_distances(
        make_edges_df(spark, [*direct_edges, (2, 1, 1.0), (1, 0, 1.0), (20, 2, 1.0)]),
        0,
        2,
    )
    assert_rows_equal(
        limited_df.where("node IN (2, 20)"), [(2, 1, 9.0), (2, 2, 2.0), (20, 2, 10.0)]
    )


def test_closing_target_disconnects_all_nodes(spark):
    edges_df = make_edges_df(
        spark, [(1, 0, 1.0), (2, 1, 1.0), (2, 0, 5.0), (3, 1, 1.0), (4, 0, 1.0)]
    )
    assert_rows_equal(
        distances.closure_impact(edges_df, 0, [1]), [(2, 2.0, 5.0), (3, 2.0, None)]
    )
    assert_rows_equal(
        distances.closure_impact(edges_df, 0, [0, 1, 2]),
        [(3, 2.0, None), (4, 1.0, None)],
    )


def apply_distance_changes(spark, unchanged_edges, removed_edges, added_edges):
    """Return the distances to node 0 after applying the updates from `find_changed_distances`."""
    stored_distances = brute_force.distances_to(unchanged_edges + removed_edges, 0)
    revision = TableRevision(
        *(
            make_edges_df(spark, edges)
            for edges in (removed_edges, added_edges, unchanged_edges + added_edges)
        )
    )
    updates = dict(
        collect_rows(
            find_changed_distances(
                revision,
                0,
                snapshot(
                    make_df(
                        spark, stored_distances.items(), "node BIGINT, distance DOUBLE"
                    )
                ),
            )
        )
    )
    assert all(
        stored_distances.get(node) != distance for node, distance in updates.items()
    )
    return {
        node: distance
        for node, distance in (stored_distances | updates).items()
        if distance is not None
    }


@pytest.mark.parametrize("sparse_ratio", ["1", "1000"])
def test_incremental_update_matches_full_recompute(spark, request, sparse_ratio):
    if sparse_ratio != "1":
        request.getfixturevalue("as_if_large")
    initial_edges = random_edges(5)
    added_edges = random_edges(6, count=10)[:10]
    expected = brute_force.distances_to(initial_edges[::2] + added_edges, 0)
    assert len(expected) > 10
    with settings(spark, {"spark.graphsets.sparseHopRatio": sparse_ratio}):
        assert_rows_equal(
            apply_distance_changes(
                spark, initial_edges[::2], initial_edges[1::2], added_edges
            ).items(),
            expected.items(),
        )


@pytest.mark.parametrize("sparse_ratio", ["1", "1000"])
def test_zero_weight_cycle_does_not_retain_stale_distances(spark, sparse_ratio):
    with settings(spark, {"spark.graphsets.sparseHopRatio": sparse_ratio}):
        assert apply_distance_changes(
            spark, [(1, 2, 0.0), (2, 1, 0.0)], [(1, 0, 1.0)], [(3, 0, 4.0)]
        ) == {0: 0.0, 3: 4.0}


def test_target_is_included_only_when_it_has_edges(spark):
    assert apply_distance_changes(spark, [(2, 1, 1.0)], [(1, 0, 1.0)], []) == {}
    assert apply_distance_changes(spark, [(2, 1, 1.0)], [], [(1, 0, 1.0)]) == {
        0: 0.0,
        1: 1.0,
        2: 2.0,
    }


def test_small_incremental_update_shuffles_far_less_than_full_recompute(spark):
    tree_df = spark.range(1, 30_000).selectExpr(
        "id AS src", "id DIV 8 AS dst", "1D AS weight"
    )
    removed_df = tree_df.where("src BETWEEN 3000 AND 3009")
    added_df = removed_df.withColumn("dst", removed_df.dst % 7)
    updated_df = snapshot(
        tree_df.where("src NOT BETWEEN 3000 AND 3009").union(added_df)
    ).df
    stored_distances = distances.compute_distance_snapshot(tree_df, 0)
    with work_done(spark) as incremental_metrics:
        changed_rows = collect_rows(
            find_changed_distances(
                TableRevision(removed_df, added_df, updated_df), 0, stored_distances
            )
        )
    with work_done(spark) as recompute_metrics:
        recomputed_df = distances.distances_to(updated_df, 0)
    assert_rows_equal(
        changed_rows, collect_rows(recomputed_df.subtract(stored_distances.df))
    )
    assert (
        len(changed_rows) == 90
        and 0 < 50 * incremental_metrics["shuffled"] < recompute_metrics["shuffled"]
    )


def test_search_with_sparse_hops_matches_brute_force(spark):
    edges = [(node, node - 1, 1.0) for node in range(1, 6)] + [
        (node, 0, 9.0) for node in range(2, 9)
    ]
    sparse_conf = {
        "spark.graphsets.sparseHopRatio": "2",
        "spark.graphsets.sparseHopNodes": "1",
        "spark.graphsets.hopsPerPass": "1",
    }
    with settings(spark, sparse_conf):
        assert_rows_equal(
            distances.distances_to(make_edges_df(spark, edges), 0),
            brute_force.distances_to(edges, 0).items(),
        )


def assert_k_shortest_simple_paths(
    actual: list[tuple], edges: list[tuple], sources: set[int], count: int
) -> None:
    expected = [
        (source, rank, length)
        for source in sources - {0}
        for rank, (length, _) in enumerate(
            islice(brute_force.loop_free_routes(edges, source, 0), count), 1
        )
    ]
    assert expected
    assert_rows_equal([row[:3] for row in actual], expected)
    min_weights = brute_force.min_weight_links(edges)
    assert len({path for *_, path in actual}) == len(actual)
    for source, _, distance, path in actual:
        assert (path[0], path[-1], len(set(path))) == (source, 0, len(path))
        assert sum(min_weights[edge] for edge in pairwise(path)) == pytest.approx(
            distance
        )


def test_alternative_routes_match_brute_force(spark):
    single_route_edges = [(100, 0, 1.0), (100, 101, 0.0), (101, 100, 0.0)]
    edges = random_edges(7, nodes=12, count=25) + single_route_edges
    sources = {*range(10), 100, 999}
    actual = collect_rows(
        alternative_routes(make_edges_df(spark, edges), sources, 0, count=4)
    )
    assert_k_shortest_simple_paths(actual, edges, sources, count=4)


def test_alternative_routes_respect_broadcast_threshold(spark):
    edges = [(1, 0, 1.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 1.0)]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        actual = collect_rows(
            alternative_routes(make_edges_df(spark, edges), [1, 2], 0, count=2)
        )
    assert_k_shortest_simple_paths(actual, edges, {1, 2}, count=2)
    assert "BroadcastHashJoin [source" not in "".join(plans)


def test_alternative_routes_on_sample_graph(spark, data_root):
    data_dir = data_root / "sf0.001"
    sources = {
        node
        for node, role in read_table_rows(data_dir, "anchor_nodes", "node", "role")
        if role == "source"
    }
    actual = [
        (*rest, tuple(map(int, path.split("->"))))
        for *rest, path in queries.alternative_routes(spark, str(data_dir)).collect()
    ]
    assert_k_shortest_simple_paths(
        actual,
        read_table_rows(data_dir, "graph_edges", "src", "dst", "weight"),
        sources,
        count=3,
    )


def test_nearest_target_on_sample_graph(spark, data_root):
    data_dir = data_root / "sf0.001"
    edges = read_table_rows(data_dir, "graph_edges", "src", "dst", "weight")
    targets = {
        node
        for node, role in read_table_rows(data_dir, "anchor_nodes", "node", "role")
        if role == "target"
    }
    expected_by_target = {
        target: brute_force.distances_to(edges, target) for target in targets
    }
    actual = collect_rows(queries.nearest_target(spark, str(data_dir)))

    assert sorted(node for node, _, _ in actual) == sorted(
        set().union(*expected_by_target.values())
    )
    for node, target, distance in actual:
        assert (
            distance
            == expected_by_target[target][node]
            == min(
                node_distances.get(node, INF)
                for node_distances in expected_by_target.values()
            )
        )
