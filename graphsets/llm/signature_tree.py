"""Signature trees over one tile of sets, and their dual traversal. Runs inside tasks.

A node holds the OR of its sets' token bitmaps and the range of their sizes. Two nodes cannot
contain a similar pair if the most that their sets could overlap is too little for their sizes, and
then nothing below them is visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from graphsets.llm.words import sizes_to_offsets, concat_ranges

_MOST_BITS = 2**16


class SetCollection(NamedTuple):
    """Set `i` has `sizes[i]` elements, of which at most `reaches[i]` can be in a pair of this block.

    Its shared elements are the `tokens` from `offsets[i]` on, each standing for `weights` elements.
    Sets with the same value in `groups` are already known to be connected.
    """

    sizes: np.ndarray
    reaches: np.ndarray
    groups: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, member: int) -> slice:
        """Where a set's tokens are."""
        return slice(self.offsets[member], self.offsets[member + 1])

    def overlap(self, first: int, second: int) -> int:
        """The exact number of elements in both sets."""
        one, other = self.of(first), self.of(second)
        _, places, _ = np.intersect1d(
            self.tokens[one],
            self.tokens[other],
            assume_unique=True,
            return_indices=True,
        )
        return int(self.weights[one][places].sum())


@dataclass(slots=True, eq=False)
class SignatureNode:
    """`hidden` is the most elements that any set below loses because they fall on the same bit."""

    bitmap: int
    hidden: int
    least: int
    most: int
    reach: int
    member: int
    count: int = 1
    children: tuple[SignatureNode, ...] = ()
    connected: bool = True


def find_similar_pairs(
    sets: SetCollection,
    left: np.ndarray,
    right: np.ndarray | None,
    percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """`(first, second, overlap)` for pairs of at least `percent` Jaccard similarity.

    Pairs have a member in `left` and one in `right`, or both in `left` if there is no `right`. With
    `spanning`, pairs that are already connected through others are left out, and so are whole node
    pairs; a group of near copies then takes about as many steps as it has members.
    """
    leaves = _build_leaves(sets)
    _, parents, places = np.unique(sets.groups, return_index=True, return_inverse=True)
    parents = parents[places].tolist()

    def group(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def is_connected(node: SignatureNode) -> bool:
        if not node.connected:
            low, high = node.children
            node.connected = (
                group(low.member) == group(high.member)
                and is_connected(low)
                and is_connected(high)
            )
        return node.connected

    root = _build_tree([leaves[member] for member in left])
    waiting = [
        (
            root,
            (
                root
                if right is None
                else _build_tree([leaves[member] for member in right])
            ),
        )
    ]
    while waiting:
        a, b = waiting.pop()
        if (
            spanning
            and group(a.member) == group(b.member)
            and is_connected(a)
            and is_connected(b)
        ):
            continue
        if not may_be_similar(a, b, percent):
            continue
        if a is b:
            if a.children:
                low, high = a.children
                waiting += [(high, high), (low, high), (low, low)]
        elif a.children or b.children:
            small, large = (a, b) if a.count < b.count else (b, a)
            waiting += [(small, child) for child in reversed(large.children)]
        elif (100 + percent) * (
            overlap := sets.overlap(a.member, b.member)
        ) >= percent * (a.least + b.least):
            parents[group(a.member)] = group(b.member)
            yield a.member, b.member, overlap


def may_be_similar(a: SignatureNode, b: SignatureNode, percent: int) -> bool:
    """Whether the greatest possible overlap of sets below two nodes suffices for their least sizes."""
    if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
        return False
    overlap = min(
        a.reach, b.reach, (a.bitmap & b.bitmap).bit_count() + min(a.hidden, b.hidden)
    )
    return (100 + percent) * overlap >= percent * (a.least + b.least)


def _build_leaves(sets: SetCollection) -> list[SignatureNode]:
    """Each element that two sets of the tile share gets a bit; they wrap around beyond `_MOST_BITS`."""
    _, firsts, places, holders = np.unique(
        sets.tokens, return_index=True, return_inverse=True, return_counts=True
    )
    widths = np.where(holders > 1, sets.weights[firsts], 0)
    starts = sizes_to_offsets(widths)
    length = int(np.clip(starts[-1], 1, _MOST_BITS))
    leaves = []
    for member, (size, reach) in enumerate(
        zip(sets.sizes.tolist(), sets.reaches.tolist())
    ):
        own = places[sets.of(member)]
        positions = concat_ranges(starts[own], widths[own])
        bits = np.zeros(length, bool)
        bits[positions % length] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        leaves.append(
            SignatureNode(
                bitmap,
                len(positions) - bitmap.bit_count(),
                size,
                size,
                min(reach, len(positions)),
                member,
            )
        )
    return leaves


def _build_tree(nodes: list[SignatureNode]) -> SignatureNode:
    """Pair up neighbours level by level, with sets of like size and like reach next to each other."""
    nodes = sorted(
        nodes,
        key=lambda leaf: (
            (leaf.least**2).bit_length(),
            leaf.least - leaf.reach,
            leaf.bitmap,
        ),
    )
    while len(nodes) > 1:
        nodes = [
            _merge_nodes(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ]
    return nodes[0]


def _merge_nodes(a: SignatureNode, b: SignatureNode | None = None) -> SignatureNode:
    if b is None:
        return a
    bounds = (
        max(a.hidden, b.hidden),
        min(a.least, b.least),
        max(a.most, b.most),
        max(a.reach, b.reach),
    )
    return SignatureNode(
        a.bitmap | b.bitmap,
        *bounds,
        a.member,
        a.count + b.count,
        (a, b),
        connected=False,
    )
