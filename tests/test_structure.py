"""Tests for PageRank, communities, dominators, spanning forests and triangles against reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from graphsets.operators.backbone import spanning_forest
from graphsets.operators.importance import page_rank
from graphsets.operators.triangles import count_triangles
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    random_edges,
    collect_rows,
    read_table_rows,
)

RING_OF_CLIQUES = [
    *(
        (a, b, None)
        for start in range(0, 30, 6)
        for a, b in combinations(range(start, start + 6), 2)
    ),
    *[(start + 5, (start + 6) % 30, 1.0) for start in range(0, 30, 6)] * 20,
    (50, 50, 1.0),
    (51, None, 1.0),
]
CHAIN_WITH_BYPASS = [
    *((node + 1, node, 1.0) for node in range(69)),
    *((src, dst, 9.0) for src, dst in pairwise([67, *range(100, 106), 61])),
    (63, 66, 1.0),
]


@pytest.fixture(scope="module")
def sample(data_root):
    edges = read_table_rows(
        data_root / "sf0.001", "graph_edges", "src", "dst", "weight"
    )
    return [edge for edge in edges if None not in edge[:2]]


@pytest.fixture(scope="module")
def community_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("communities"))


def usable(edges):
    return [
        edge for edge in edges if edge[2] is not None and 0 <= edge[2] < float("inf")
    ]


def reference_pagerank(edges):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for src, dst, _ in edges:
        adjacency[node_index[dst], node_index[src]] += 1
    adjacency[:, adjacency.sum(0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(0)
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )


def reference_spanning_forest(edges):
    components = {node: {node} for edge in edges for node in edge[:2]}
    for weight, a, b in sorted(
        (weight, *sorted(endpoints)) for *endpoints, weight in edges
    ):
        if b not in components[a]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
            yield a, b, weight


def brute_force_dominators(edges, target):
    predecessors = defaultdict(set)
    for src, dst, _ in edges:
        predecessors[dst].add(src)

    def find_nodes_reaching_target(removed_node):
        visited = frontier = {target} - {removed_node}
        while (
            frontier := {src for node in frontier for src in predecessors[node]}
            - visited
            - {removed_node}
        ):
            visited = visited | frontier
        return visited

    nodes = find_nodes_reaching_target(None)
    dominated = {
        node: nodes - find_nodes_reaching_target(node) - {node} for node in nodes
    }
    by_dominated_count = sorted(nodes, key=lambda node: len(dominated[node]))
    return [
        (
            node,
            next((c for c in by_dominated_count if node in dominated[c]), None),
            len(dominated[node]),
        )
        for node in nodes
    ]


def test_pagerank_handles_self_loops_parallel_edges_and_dangling_nodes(
    spark, as_if_large
):
    edges = [
        (1, 1, None),
        (1, 2, 1.0),
        (1, 2, 1.0),
        (2, 3, -1.0),
        (4, 4, 0.0),
        *((1, n, 1.0) for n in range(5, 20)),
    ]
    scores = dict(
        collect_rows(page_rank(make_edges_df(spark, [*edges, (1, None, 1.0)])))
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)


def test_spanning_forest_breaks_ties_by_id(spark, as_if_large):
    edges = [
        (src, dst, float(round(weight))) for src, dst, weight in random_edges(3)
    ] + [(90, 91, 2.0), (92, 92, 0.0)]
    assert_rows_equal(
        spanning_forest(make_edges_df(spark, edges)), reference_spanning_forest(edges)
    )


def test_counts_triangles_around_hub_node(spark, as_if_large):
    edges = [*random_edges(5, nodes=16), (90, 90, 1.0), (91, 92, None)]
    neighbours = {node: set() for edge in edges for node in edge[:2]}
    for src, dst, _ in edges:
        neighbours[src] |= {dst} - {src}
        neighbours[dst] |= {src} - {dst}
    triangle_flags = {
        node: [b in neighbours[a] for a, b in combinations(adjacent, 2)]
        for node, adjacent in neighbours.items()
    }
    expected = [
        (
            node,
            len(neighbours[node]),
            sum(flags),
            sum(flags) / len(flags) if flags else None,
        )
        for node, flags in triangle_flags.items()
    ]
    assert_rows_equal(count_triangles(make_edges_df(spark, edges)), expected)
