"""Approximate reachability counts for all nodes, based on ANF (Palmer, Gibbons and Faloutsos, 2002).

An exact answer needs one search per node. Instead, each node holds a fixed-size sketch of the nodes
it reaches and unions it with its successors' sketches at every hop. The standard error is about 4%,
and the estimates are deterministic for a given graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from graphsets.functions.literals import node_id
from graphsets.functions.sketches import BitSketch
from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.operators.edges import get_top_hub_nodes, compute_degrees, reverse_edges
from graphsets.operators.hop_sketches import estimate_pairs_by_hop
from graphsets.operators.reach import build_forward_network, hops_from
from graphsets.plans.joins import lookup_join
from graphsets.plans.network import (
    OWN_LINK,
    Network,
    PropagationRule,
    build_min_rule,
    saved_state,
)
from graphsets.plans.scratch import Snapshot


def approx_reach_counts(edges: DataFrame, nearby_hops: int = 3) -> DataFrame:
    """Return `(node, nearby, reachable)`: estimated counts of other nodes reached within `nearby_hops` and overall."""
    with build_forward_network(reverse_edges(edges)) as network:
        sketch, initial_state = _init_sketches(network)
        nearby = network.advance(initial_state, _build_union_rule(sketch), nearby_hops)
        reachable = network.settle(
            _seed_with_hub_reach(edges, network, nearby, sketch),
            _build_union_rule(sketch),
        )
    count_sql = f"{sketch.estimate('bits')} - 1"
    return nearby.df.selectExpr("node", f"{count_sql} AS nearby").join(
        reachable.df.selectExpr("node", f"{count_sql} AS reachable"), "node"
    )


def approx_hop_plot(edges: DataFrame, max_hops: int = 12) -> DataFrame:
    """Return `(hops, estimated_pairs)`: the number of ordered pairs of distinct nodes at most `hops` edges apart."""
    if max_hops < 1:
        raise ValueError(f"max_hops must be positive, not {max_hops}")
    links = edges.where(HAS_ENDPOINTS).selectExpr(
        "bigint(dst) AS sender", "bigint(src) AS receiver"
    )
    totals = ", ".join(
        f"{hops}L, {pairs}L"
        for hops, pairs in enumerate(estimate_pairs_by_hop(links, max_hops), 1)
    )
    return edges.sparkSession.range(1).selectExpr(
        f"stack({max_hops}, {totals}) AS (hops, estimated_pairs)"
    )


def _init_sketches(network: Network) -> tuple[BitSketch, DataFrame]:
    """Return a sketch sized for the graph and the initial state, in which each node's sketch holds only itself."""
    sketch = BitSketch(network.node_count)
    positions = network.seed(f"{sketch.position('node')} AS position")
    return sketch, positions.selectExpr(
        "node", *sketch.of_position("position"), "1 AS bits", "active"
    )


def _seed_with_hub_reach(
    edges: DataFrame, network: Network, state: Snapshot, sketch: BitSketch
) -> Snapshot:
    """Merge the top hub's full reachability sketch into every node that reaches the hub.

    Two plain searches replace most of the hops that would propagate full sketches. A node with no
    bits beyond the hub's sketch can be deactivated, since all its predecessors get the same bits.
    """
    if not state.metrics["active"]:
        return state
    (hub,) = get_top_hub_nodes(compute_degrees(edges), 1)
    descendants = hops_from(edges, hub).selectExpr(
        f"{sketch.position('node')} AS position"
    )
    hub_sketch = (
        descendants.selectExpr(*sketch.of_position("position"))
        .agg(*map(bit_or, sketch.words))
        .first()
    )
    initial_state = network.seed("0 AS mark", where=f"node = {node_id(hub)}")
    ancestors = network.settle(initial_state, build_min_rule("mark", step="0")).keys(
        "node", "mark"
    )
    hub_bits = {
        word: f"IF(mark IS NULL, 0L, bigint('{bits}'))"
        for word, bits in zip(sketch.words, hub_sketch)
    }
    extra_bits = " | ".join(f"({word} & ~{bits})" for word, bits in hub_bits.items())
    return saved_state(
        lookup_join(state, {"node": ancestors}, "left")
        .selectExpr(
            "node",
            *(f"{w} | {bits} AS {w}" for w, bits in hub_bits.items()),
            f"{extra_bits} AS more",
            "active",
        )
        .selectExpr(
            "node",
            *sketch.words,
            f"{' + '.join(f'bit_count({word})' for word in sketch.words)} AS bits",
            "active AND more <> 0 AS active",
        )
    )


def _build_union_rule(sketch: BitSketch) -> PropagationRule:
    bit_count_sql = " + ".join(f"bit_count(bit_or({word}))" for word in sketch.words)
    return PropagationRule(
        offer=f"{', '.join(sketch.words)}, IF({OWN_LINK}, bits, 0) AS own_bits",
        combine=", ".join(
            [
                *(f"bit_or({word}) AS {word}" for word in sketch.words),
                f"{bit_count_sql} AS bits",
            ]
        ),
        changed=f"{bit_count_sql} > max(own_bits)",
    )
