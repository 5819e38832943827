"""Single points of failure on paths to a target, computed as the dominator tree of the reversed graph.

A node's dominators all lie on its shortest path, and these paths form a tree. The nodes it can
bypass are therefore stored as a bitmask of positions on that path, indexed from the target. An edge
lets its source bypass any node that its destination can bypass, and any node not on the destination's
path. Bitmasks are combined by bitwise OR on the map side, so high-degree nodes add no extra cost.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from graphsets.operators.edges import join_endpoint_values
from graphsets.operators.routes import shortest_paths_to
from graphsets.plans.joins import lookup_join
from graphsets.plans.network import OWN_LINK, Network, PropagationRule
from graphsets.plans.scratch import make_reusable, snapshot

_BITS_PER_WORD = 64


def choke_points(edges: DataFrame, target: int) -> DataFrame:
    """Return `(node, choke_point, dependents)` for every node that can reach the target, ignoring weights.

    A node is dominated by another if all of its paths to the target pass through it. `choke_point` is
    the immediate dominator, which is null only for the target. `dependents` is the number of nodes
    that removing the node would disconnect. The result is empty if the target has no incident edges.
    """
    unit_edges = make_reusable(
        edges.selectExpr("bigint(src)", "bigint(dst)", "1D AS weight")
    )
    routes = snapshot(
        shortest_paths_to(unit_edges, target).selectExpr(
            "node", "reverse(path) AS route"
        ),
        longest="nvl(max(size(route)), 0)",
    )
    word_indices = range(routes.metrics["longest"] // _BITS_PER_WORD + 1)
    links = join_endpoint_values(unit_edges, routes, "route").selectExpr(
        "dst AS node",
        "src AS neighbour",
        "double(size(array_intersect(src_route, dst_route))) AS shared",
        "double(size(src_route) - 1) AS ahead",
    )
    with Network(links) as network:
        initial_state = network.seed(
            *(f"0L AS bypassed{word}" for word in word_indices)
        )
        bypass_masks = network.settle(
            initial_state, reduce(and_, map(_build_bypass_rule, word_indices))
        )

    bitmask = f"array({', '.join(f'nvl(bypassed{word}, 0)' for word in word_indices)})"
    is_dominator = f"stop <> node AND getbit({bitmask}[int(place DIV {_BITS_PER_WORD})], place % {_BITS_PER_WORD}) = 0"
    dominators = snapshot(
        lookup_join(routes, {"node": bypass_masks}, "left").selectExpr(
            "node", f"filter(route, (stop, place) -> {is_dominator}) AS needed"
        )
    )
    dependent_counts = snapshot(
        dominators.df.select(explode("needed").alias("node")).groupBy("node").count()
    )
    return lookup_join(dominators, {"node": dependent_counts}, "left").selectExpr(
        "node",
        "try_element_at(needed, -1) AS choke_point",
        "nvl(count, 0) AS dependents",
    )


def _build_bypass_rule(word: int) -> PropagationRule:
    """Build the propagation rule for one bitmask word. `shared` is the endpoints' common path prefix length."""

    def prefix_mask_sql(length_col: str) -> str:
        num_bits = f"greatest(int({length_col}) - {word * _BITS_PER_WORD}, 0)"
        return f"IF({num_bits} >= {_BITS_PER_WORD}, -1L, ~shiftleft(-1L, {num_bits}))"

    mask_col = f"bypassed{word}"
    return PropagationRule(
        offer=f"""IF({OWN_LINK}, {mask_col}, ({mask_col} | ~{prefix_mask_sql("shared")}) & {prefix_mask_sql("ahead")}) AS {mask_col},
                  IF({OWN_LINK}, {mask_col}, 0L) AS own_{mask_col}""",
        combine=f"bit_or({mask_col}) AS {mask_col}",
        changed=f"bit_or({mask_col}) <> bit_or(own_{mask_col})",
    )
