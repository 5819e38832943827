"""Tests for core numbers, component layers and betweenness against reference implementations."""

from collections import Counter, defaultdict
from graphlib import TopologicalSorter
from itertools import combinations, pairwise

import pytest
from graphsets.operators import betweenness
from graphsets.operators.betweenness import estimate_betweenness
from graphsets.operators.cores import core_numbers
from graphsets.sources.tables import Table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    random_edges,
    collect_rows,
    settings,
    read_table_rows,
)

DEGENERATE_EDGES = [
    (90, 90, 1.0),
    (91, None, 1.0),
    (None, 92, 1.0),
    (93, 94, None),
    (93, 94, None),
]

# From 0 to 6 there are three shortest paths through 4 and one through 5. The graph also has equal-weight
# paths with more hops, and a zero-weight cycle.
TIED_PATH_EDGES = [
    *((a, b, 1.0) for middle in (1, 2, 3) for a, b in pairwise([0, middle, 4, 6])),
    *((a, b, 1.0) for a, b in pairwise([0, 7, 5, 6])),
    *[(4, 8, 0.0), (8, 4, 0.0), (8, 6, 1.0), (0, 6, 3.5)],
]


def reference_core_numbers(edges):
    adjacency = defaultdict(set)
    for src, dst, _ in edges:
        if None not in (src, dst):
            adjacency[src] |= {dst} - {src}
            adjacency[dst] |= {src} - {dst}
    cores, k = {}, 0
    while adjacency:
        low_degree_nodes = [
            node for node, neighbours in adjacency.items() if len(neighbours) <= k
        ]
        for node in low_degree_nodes:
            cores[node] = k
            for neighbour in adjacency.pop(node):
                adjacency[neighbour].discard(node)
        k += not low_degree_nodes
    return list(cores.items())


def reference_condensation(edges):
    """Return the expected rows of the `components` and `links` tables."""
    members = brute_force.TransitiveClosure(edges).components()
    component_of = {node: component for node, component, _ in members}
    sizes = {component: size for _, component, size in members}
    links = Counter(
        (component_of[a], component_of[b])
        for a, b, _ in edges
        if None not in (a, b) and component_of[a] != component_of[b]
    )
    predecessors = {component: [] for component in sizes}
    out_degrees = Counter(src for src, _ in links)
    layers = {}
    for src, dst in links:
        predecessors[dst].append(src)
    for component in TopologicalSorter(predecessors).static_order():
        layers[component] = max(
            (layers[predecessor] + 1 for predecessor in predecessors[component]),
            default=0,
        )
    components = [
        (
            component,
            size,
            len(predecessors[component]),
            out_degrees[component],
            layers[component],
        )
        for component, size in sizes.items()
    ]
    return components, [(*link, count) for link, count in links.items()]


def exact_betweenness(edges):
    nodes = {node for link in brute_force.min_weight_links(edges) for node in link}
    scores = dict.fromkeys(nodes, 0.0)
    for target in nodes:
        for paths in brute_force.best_routes(edges, target).values():
            for path in paths:
                for node in path[1:-1]:
                    scores[node] += 1 / (len(paths) * len(nodes) * (len(nodes) - 1))
    return scores


@pytest.fixture(scope="module")
def sample(data_root):
    return read_table_rows(data_root / "sf0.001", "graph_edges", "src", "dst", "weight")


def test_hub_core_number_is_bounded_by_its_neighbours(spark, either_size):
    clique = combinations(range(40, 47), 2)
    star = ((leaf, 47) for leaf in range(45, 75))
    edges = [
        *random_edges(3),
        *((*link, 1.0) for link in (*clique, *star, (74, 75), (75, 76))),
        *DEGENERATE_EDGES,
    ]
    rows = collect_rows(core_numbers(make_edges_df(spark, edges)))
    assert_rows_equal(rows, reference_core_numbers(edges))
    assert {(40, 6), (47, 2), (75, 1), (90, 0)} <= set(rows)


def test_hub_betweenness_without_broadcasts(spark, as_if_large):
    edges = [edge for leaf in range(1, 9) for edge in ((leaf, 0, 1.0), (0, leaf, 2.0))]
    assert_rows_equal(
        estimate_betweenness(make_edges_df(spark, edges), min_trips=81),
        exact_betweenness(edges).items(),
    )


def test_betweenness_rejects_zero_targets(spark):
    with pytest.raises(ValueError, match="positive"):
        estimate_betweenness(make_edges_df(spark, TIED_PATH_EDGES), goals=0)


def test_betweenness_batches_targets_on_large_graph(spark, monkeypatch):
    edges = [edge for leaf in range(1, 18) for edge in ((leaf, 0, 1.0), (0, leaf, 2.0))]
    original_steps = betweenness._steps
    batch_sizes = []
    monkeypatch.setattr(
        betweenness,
        "_steps",
        lambda links, targets: batch_sizes.append(len(targets))
        or original_steps(links, targets),
    )
    with settings(spark, {"spark.graphsets.placesAtOnce": "1"}):
        estimates_df = estimate_betweenness(
            make_edges_df(spark, edges), min_trips=18 * 18
        )
    assert_rows_equal(estimates_df, exact_betweenness(edges).items())
    assert batch_sizes == [16, 2]
