"""Analytics for large directed graphs and collections of sets, as Spark DataFrame functions.

This module exports the most commonly used functions. The rest of the API is in the subpackages:
`operators`, `jobs`, `streaming`, `models`, and `queries`, which runs all of them on a directory of tables.
"""

from graphsets.operators.backbone import spanning_forest
from graphsets.operators.betweenness import estimate_betweenness
from graphsets.operators.choke_points import choke_points
from graphsets.operators.cores import core_numbers
from graphsets.operators.distances import distances_from, distances_to
from graphsets.operators.edges import (
    avg_in_weight,
    avg_out_weight,
    in_adjacency,
    routable,
    sort_by_avg_out_weight,
    vertices,
)
from graphsets.operators.importance import page_rank
from graphsets.operators.prefixes import candidate_pairs, prefix_index, prefix_tokens
from graphsets.operators.reach import count_reachable, hops_from, reachable_from
from graphsets.operators.scoring import score_pairs
from graphsets.operators.set_index import match_collections
from graphsets.operators.sets import normalize_sets, word_sets
from graphsets.operators.similarity import similarity_join
from graphsets.operators.triangles import count_triangles
from graphsets.plans.network import NotSettledError
from graphsets.plans.scratch import scratch_scope
from graphsets.sources.results import write_node_values, write_pairs, write_paths
from graphsets.sources.text import read_edges, read_sets

__all__ = [
    "NotSettledError",
    "avg_in_weight",
    "avg_out_weight",
    "candidate_pairs",
    "choke_points",
    "core_numbers",
    "count_reachable",
    "count_triangles",
    "distances_from",
    "distances_to",
    "estimate_betweenness",
    "hops_from",
    "in_adjacency",
    "match_collections",
    "normalize_sets",
    "page_rank",
    "prefix_index",
    "prefix_tokens",
    "reachable_from",
    "read_edges",
    "read_sets",
    "routable",
    "score_pairs",
    "scratch_scope",
    "sort_by_avg_out_weight",
    "spanning_forest",
    "vertices",
    "word_sets",
    "write_node_values",
    "write_pairs",
    "write_paths",
]
