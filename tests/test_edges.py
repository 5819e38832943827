"""Tests for edge table aggregations and data quality checks."""

import math
import random

import pytest

from graphsets.operators import edges as operators
from graphsets.operators.detours import dominated_links
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    get_executed_plan,
    random_edges,
    collect_rows,
)

DIRTY_EDGES = [
    (1, 2, 4.0),
    (1, 2, 4.0),
    (3, 2, -2.0),
    (2, 2, 0.0),
    (None, 2, 9.0),
    (1, None, 1.0),
    (4, 5, NAN),
    (4, 5, -INF),
    (6, 1, None),
]


def test_avg_weight_includes_all_finite_weights(spark):
    edges_df = make_edges_df(spark, DIRTY_EDGES)
    assert_rows_equal(operators.avg_in_weight(edges_df), [(2, 3.0)])
    assert_rows_equal(
        operators.avg_out_weight(edges_df), [(1, 3.0), (2, 0.0), (3, -2.0)]
    )


def test_avg_weight_prunes_columns_and_pre_aggregates_before_single_shuffle(
    spark, tmp_path
):
    make_edges_df(spark, DIRTY_EDGES).write.parquet(str(tmp_path / "edges"))
    plan = get_executed_plan(
        operators.avg_in_weight(spark.read.parquet(str(tmp_path / "edges")))
    )
    assert "ReadSchema: struct<dst:bigint,weight:double>" in plan
    assert "IsNotNull(dst)" in plan
    assert "partial_avg" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("ascending", "order"), [(False, [3, 1, 2]), (True, [1, 2, 3])]
)
def test_ranking_breaks_ties_by_node(spark, ascending, order):
    edges_df = make_edges_df(spark, [(2, 9, 3.0), (1, 9, 3.0), (3, 9, 5.0)])
    assert [
        row.node
        for row in operators.sort_by_avg_out_weight(edges_df, ascending).collect()
    ] == order


def test_vertices_and_degrees_exclude_edges_with_null_endpoints(spark):
    edges_df = make_edges_df(
        spark, [(1, 1, None), (1, 2, NAN), (1, 2, 1.0), (8, None, 1.0), (None, 9, 1.0)]
    )
    assert_rows_equal(operators.vertices(edges_df), [(1,), (2,)])
    assert_rows_equal(
        operators.degree_distribution(edges_df),
        [("in", 1, 1), ("in", 2, 1), ("out", 0, 1), ("out", 3, 1)],
    )


def test_every_edge_is_routable_or_has_rejection_reason(spark):
    edges_df = make_edges_df(spark, DIRTY_EDGES)
    assert_rows_equal(
        operators.routable(edges_df).select("edge_id"), [(0,), (1,), (3,)]
    )
    assert dict(
        collect_rows(
            operators.get_unroutable_edges(edges_df).select("edge_id", "reason")
        )
    ) == {
        2: "negative_weight",
        4: "null_endpoint",
        5: "null_endpoint",
        6: "non_finite_weight",
        7: "non_finite_weight",
        8: "null_weight",
    }


def test_quality_audit_uses_null_safe_and_nan_safe_equality(spark):
    rows = [
        (1, 1, 2, NAN),
        (1, 1, 2, NAN),
        (1, 1, 2, -1.0),
        (2, None, 2, None),
        (2, None, 2, None),
        (3, 4, 4, -0.0),
    ]
    edges_df = make_df(
        spark, rows, "edge_id BIGINT, src BIGINT, dst BIGINT, weight DOUBLE"
    )
    assert_rows_equal(
        operators.audit_edge_quality(edges_df), [(6, 2, 2, 2, 1, 1, 1, 2, 1, 1)]
    )
    assert_rows_equal(operators.audit_edge_quality(edges_df.limit(0)), [(0,) * 10])


def test_adjacency_splits_duplicate_entries_across_chunks(spark):
    edges = random_edges(1) + [(3, 7, 1.0)] * 11 + [(3, 7, -1.0)]
    expected = []
    for node in {dst for _, dst, _ in edges}:
        entries = sorted((src, weight) for src, dst, weight in edges if dst == node)
        expected += [
            (node, start // 4, entries[start : start + 4])
            for start in range(0, len(entries), 4)
        ]
    invalid_edges = [(None, 7, 1.0), (3, 7, NAN), (3, 7, None)]
    assert_rows_equal(
        operators.in_adjacency(
            make_edges_df(spark, edges + invalid_edges), chunk_size=4
        ),
        expected,
    )


def test_in_edge_profile_is_within_error_bounds(spark):
    rng = random.Random(0)
    hub_edges = [(rng.randrange(20_000), 7, rng.expovariate(1)) for _ in range(30_000)]
    low_degree_edges = [
        (1, 2, 5.0),
        (1, 2, -1.0),
        (3, 2, 9.0),
        (4, 2, NAN),
        (None, 2, 0.0),
    ]
    profile = {
        node: stats
        for node, *stats in collect_rows(
            operators.profile_in_edges(
                make_edges_df(spark, hub_edges + low_degree_edges)
            )
        )
    }

    assert profile[2] == [3, 5.0, 9.0, 2]
    count, median, p95, distinct_sources = profile[7]
    weights = sorted(weight for _, _, weight in hub_edges)
    assert count == len(hub_edges)
    assert abs(weights.index(median) / count - 0.5) < 0.01
    assert abs(weights.index(p95) / count - 0.95) < 0.01
    assert math.isclose(
        distinct_sources, len({src for src, _, _ in hub_edges}), rel_tol=0.1
    )


def test_dominated_links_match_brute_force(spark, either_size):
    edges = random_edges(2, nodes=14)
    links = {
        link: weight
        for link, weight in brute_force.min_weight_links(edges).items()
        if link[0] != link[1]
    }
    expected = []
    for (src, dst), weight in links.items():
        detours = [
            (first_weight + links[via, dst], via)
            for (start, via), first_weight in links.items()
            if start == src and (via, dst) in links
        ]
        if detours and weight - min(detours)[0] > 1e-9:
            expected.append((src, dst, weight, *min(detours)))
    assert expected
    assert_rows_equal(dominated_links(make_edges_df(spark, edges)), expected)


def test_quality_audit_plan_has_no_expand(spark):
    assert "Expand" not in get_executed_plan(
        operators.audit_edge_quality(make_edges_df(spark, DIRTY_EDGES))
    )
