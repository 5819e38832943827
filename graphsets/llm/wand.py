"""Batched block-max WAND search with a fixed threshold. Runs on executors.

Index entries are grouped into blocks of consecutive ids, and the index stores each term's maximum
impact per block (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips any
block whose maximum impacts sum to less than the threshold. In the remaining blocks its cursors
advance from pivot to pivot, and only pivots are scored. These steps are vectorized across all
queries in a batch. Results are identical to exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from graphsets.llm.words import (
    slice_by_size,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

BLOCK_SIZE = 8

_CURSORS_PER_BATCH = 500_000
_LOWEST_SET_BIT = np.array(
    [BLOCK_SIZE, *((bits & -bits).bit_length() - 1 for bits in range(1, 2**BLOCK_SIZE))]
)


class BlockMaxIndex:
    """An inverted index built from parallel arrays with one element per posting."""

    def __init__(
        self, terms: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ) -> None:
        order = np.lexsort((entry_ids, terms))
        terms = terms[order]
        entry_ids = entry_ids[order]
        self._impacts = impacts[order]
        # A segment is the part of a term's posting list within one block. `_stretches` holds each term's segment offset.
        self._starts = find_run_starts(terms, entry_ids // BLOCK_SIZE)
        self._blocks = entry_ids[self._starts] // BLOCK_SIZE
        self._maxima = np.maximum.reduceat(self._impacts, self._starts)
        self._present = np.add.reduceat(
            1 << entry_ids % BLOCK_SIZE, self._starts
        ).astype(np.uint8)
        term_starts = find_run_starts(terms[self._starts])
        self._terms = pd.Index(terms[self._starts[term_starts]])
        self._stretches = np.append(term_starts, len(self._starts))
        self._block_count = int(self._blocks.max(initial=0)) + 1

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term in this index, or -1 if it is absent."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_sizes: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(query, entry, score)` for each score of at least `threshold`, which must be positive.

        Query `i` consists of the next `query_sizes[i]` distinct term ids in `terms`. An entry's score is
        the sum of its impacts for those terms.
        """
        segment_counts = np.diff(self._stretches)[terms]
        offsets = sizes_to_offsets(query_sizes)
        for query_slice in slice_by_size(
            np.diff(sizes_to_offsets(segment_counts)[offsets]) + self._block_count,
            _CURSORS_PER_BATCH,
        ):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            segments = concat_ranges(
                self._stretches[terms[term_slice]], segment_counts[term_slice]
            )
            pair_keys = (
                np.repeat(
                    sizes_to_segment_ids(query_sizes[query_slice]) * self._block_count,
                    segment_counts[term_slice],
                )
                + self._blocks[segments]
            )
            is_candidate = np.bincount(pair_keys, self._maxima[segments]) >= threshold
            candidate_keys = np.flatnonzero(is_candidate)
            cursor_mask = is_candidate[pair_keys]
            for pair_ids, pivots, scores in self._walk(
                sizes_to_offsets(is_candidate)[pair_keys[cursor_mask]],
                segments[cursor_mask],
                len(candidate_keys),
                threshold,
            ):
                queries, blocks = np.divmod(candidate_keys[pair_ids], self._block_count)
                yield from zip(
                    (queries + query_slice.start).tolist(),
                    (blocks * BLOCK_SIZE + pivots).tolist(),
                    scores.tolist(),
                )

    def score(self, terms: np.ndarray, entry_id: int) -> float:
        """Return the sum of one entry's impacts for the given distinct term ids, without applying a threshold."""
        segment_keys = terms * self._block_count + entry_id // BLOCK_SIZE
        entry_bit = 1 << entry_id % BLOCK_SIZE
        segments = np.minimum(
            np.searchsorted(self._cells, segment_keys), len(self._cells) - 1
        )
        segments = segments[
            (self._cells[segments] == segment_keys)
            & (self._present[segments] & entry_bit > 0)
        ]
        return float(
            self._impacts[
                self._starts[segments]
                + np.bitwise_count(self._present[segments] & (entry_bit - 1))
            ].sum()
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        """The composite (term, block) key of each segment, encoded as one integer, in ascending order."""
        return (
            sizes_to_segment_ids(np.diff(self._stretches)) * self._block_count
            + self._blocks
        )

    def _walk(
        self,
        pair_ids: np.ndarray,
        segments: np.ndarray,
        num_pairs: int,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND over `num_pairs` (query, block) pairs, where cursor `i` belongs to pair `pair_ids[i]`.

        Each cursor is a bitmask of its remaining postings. The pivot is the first entry at which the
        maximum impacts of the cursors positioned at or before it sum to at least the threshold.
        """
        cursors = self._present[segments]
        while len(pair_ids):
            upper_bounds = np.bincount(
                pair_ids * BLOCK_SIZE + _LOWEST_SET_BIT[cursors],
                self._maxima[segments],
                num_pairs * BLOCK_SIZE,
            )
            pivots = (
                upper_bounds.reshape(num_pairs, BLOCK_SIZE).cumsum(axis=1) < threshold
            ).sum(axis=1)
            pivot_bits = (1 << pivots).astype(np.uint8)[pair_ids]
            on_pivot = np.flatnonzero(cursors & pivot_bits)
            pivot_segments = segments[on_pivot]
            postings = self._starts[pivot_segments] + np.bitwise_count(
                self._present[pivot_segments] & (pivot_bits[on_pivot] - 1)
            )
            scores = np.bincount(pair_ids[on_pivot], self._impacts[postings], num_pairs)
            matches = np.flatnonzero(scores >= threshold)
            yield matches, pivots[matches], scores[matches]
            cursors &= ~(pivot_bits | (pivot_bits - 1))
            active = np.flatnonzero(cursors)
            pair_ids = pair_ids[active]
            segments = segments[active]
            cursors = cursors[active]
