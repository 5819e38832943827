"""Brute-force reference implementations in plain Python, for verifying results on small inputs."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations


def min_weight_links(edges: Iterable[tuple]) -> dict[tuple[int, int], float]:
    min_weights: dict[tuple[int, int], float] = {}
    for src, dst, weight in edges:
        if None not in (src, dst, weight) and 0 <= weight < math.inf:
            min_weights[src, dst] = min(weight, min_weights.get((src, dst), math.inf))
    return min_weights


def distances_to(edges: Iterable[tuple], target: int) -> dict[int, float]:
    """Compute shortest distances to `target` with Dijkstra's algorithm."""
    min_weights = min_weight_links(edges)
    predecessors = defaultdict(list)
    for (src, dst), weight in min_weights.items():
        predecessors[dst].append((src, weight))
    settled: dict[int, float] = {}
    queue = [(0.0, target)] if any(target in edge for edge in min_weights) else []
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = distance
            for predecessor, weight in predecessors[node]:
                heapq.heappush(queue, (distance + weight, predecessor))
    return settled


def best_routes(edges: list[tuple], target: int) -> dict[int, list[tuple[int, ...]]]:
    """Return each node's shortest paths to `target`, keeping those with the fewest hops, in sorted order."""
    dist = distances_to(edges, target)
    tight_edges = [
        (a, b)
        for (a, b), w in min_weight_links(edges).items()
        if b in dist and w + dist[b] - dist[a] <= 1e-9
    ]
    routes = {target: [(target,)]} if dist else {}
    while len(routes) < len(dist):
        frontier = defaultdict(list)
        for src, dst in tight_edges:
            if src not in routes and dst in routes:
                frontier[src] += [(src, *route) for route in routes[dst]]
        routes |= {node: sorted(node_routes) for node, node_routes in frontier.items()}
    return routes


def loop_free_routes(
    edges: list[tuple], source: int, target: int
) -> Iterator[tuple[float, tuple[int, ...]]]:
    """Yield every simple path from `source` to `target` in ascending order of total weight."""
    dist_to_target = distances_to(edges, target)
    successors = defaultdict(list)
    for (src, dst), weight in min_weight_links(edges).items():
        if dst in dist_to_target:
            successors[src].append((dst, weight))
    queue = [(0.0, 0.0, (source,))]
    while queue:
        _, length, route = heapq.heappop(queue)
        if route[-1] == target:
            yield length, route
            continue
        for node, weight in successors[route[-1]]:
            if node not in route:
                heapq.heappush(
                    queue,
                    (
                        length + weight + dist_to_target[node],
                        length + weight,
                        (*route, node),
                    ),
                )


class TransitiveClosure:
    """All-pairs reachability. `levels[h][node]` is a bitset of the nodes within `h` hops, including `node`."""

    def __init__(self, edges: Iterable[tuple]):
        arcs = {
            (src, dst) for src, dst, *_ in edges if src is not None and dst is not None
        }
        self.bit = {
            node: 1 << index
            for index, node in enumerate({node for arc in arcs for node in arc})
        }
        self.levels = [self.bit]
        while len(self.levels) < 2 or self.levels[-1] != self.levels[-2]:
            next_level = dict(self.levels[-1])
            for src, dst in arcs:
                next_level[src] |= self.levels[-1][dst]
            self.levels.append(next_level)

    def reaches(self, src: int, dst: int) -> bool:
        return bool(self.levels[-1].get(src, 0) & self.bit.get(dst, 0))

    def others_within(self, hops: float) -> dict[int, int]:
        return {
            node: bits.bit_count() - 1
            for node, bits in self.levels[min(hops, len(self.levels) - 1)].items()
        }

    def components(self) -> list[tuple[int, int, int]]:
        """Return `(node, min id, size)` for the strongly connected components, grouping nodes by reachable set."""
        groups = defaultdict(list)
        for node, bits in self.levels[-1].items():
            groups[bits].append(node)
        return [
            (node, group[0], len(group))
            for group in map(sorted, groups.values())
            for node in group
        ]


def weak_components(edges: list[tuple]) -> list[tuple[int, int, int]]:
    return TransitiveClosure(
        [*edges, *((dst, src) for src, dst, *_ in edges)]
    ).components()


def as_sets(records: Mapping[int, list | None]) -> dict[int, frozenset]:
    return {
        record_id: frozenset(tokens or ()) - {None}
        for record_id, tokens in records.items()
    }


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0


def similar_pairs(
    records: Mapping[int, list | None], threshold: float
) -> list[tuple[int, int, float]]:
    sets = as_sets(records)
    scored_pairs = (
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]
