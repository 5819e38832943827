"""Helpers that format Python values as SQL literals."""

from __future__ import annotations

import operator
from collections.abc import Iterable


def double(value: float) -> str:
    """Return an exact literal for a finite double. Without the suffix, Spark would parse `0.5` as a decimal."""
    return f"({float(value)!r}D)"


def node_id(node: int) -> str:
    """Return a BIGINT literal for a node id. Floats are rejected, since ids above 2**53 would silently collide."""
    return f"{operator.index(node)}L"


def in_node_ids(column: str, nodes: Iterable[int]) -> str:
    """Return an `IN` predicate that matches the given ids, or `false` if there are none."""
    id_list = ", ".join(map(node_id, nodes))
    return f"{column} IN ({id_list})" if id_list else "false"


def node_array_literal(nodes: Iterable[int]) -> str:
    """Return an `ARRAY<BIGINT>` literal of node ids."""
    return f"CAST(array({', '.join(map(node_id, nodes))}) AS ARRAY<BIGINT>)"
