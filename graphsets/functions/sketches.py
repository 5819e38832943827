"""A distinct-count sketch stored in plain 64-bit columns and merged with bitwise OR.

This is the Flajolet-Martin bit matrix: each item sets one bit, in a random bucket and at a level
that is half as likely as the previous one. Cardinality is estimated from the number of set bits
(Lang, 2017), with a standard error of 0.69 / sqrt(buckets), or less for small counts. Because the
sketches are ordinary columns, Spark merges them with codegen hash aggregation and no deserialization.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BitSketch:
    """Sketch layout for up to `most_items` distinct items. String arguments and results are SQL."""

    most_items: int
    bucket_bits: int = 8

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    @property
    def levels(self) -> int:
        return math.ceil(math.log2(max(1.0, self.most_items / self.buckets))) + 3

    @property
    def words(self) -> list[str]:
        """Names of the 64-bit columns that store the sketch."""
        return [f"word{i}" for i in range(math.ceil(self.levels * self.buckets / 64))]

    def position(self, item: str) -> str:
        """Return SQL for the index of the bit that an item sets."""
        level_bits = f"(shiftrightunsigned(xxhash64({item}), {self.bucket_bits}) | {1 << (self.levels - 1)}L)"
        level = f"bit_count(({level_bits} & -{level_bits}) - 1)"
        return (
            f"int({level} * {self.buckets} + (xxhash64({item}) & {self.buckets - 1}))"
        )

    def of_position(self, position: str) -> list[str]:
        """Return the column expressions for a sketch with only the given bit set."""
        return [
            f"IF(shiftright({position}, 6) = {i}, shiftleft(1L, {position} & 63), 0L) AS {word}"
            for i, word in enumerate(self.words)
        ]

    def estimate(self, set_bits: str) -> str:
        """Return SQL for the cardinality expected to set this many bits. Non-decreasing in `set_bits`."""
        estimates_csv = ",".join(map(str, self.estimates()))
        return f"CAST(split('{estimates_csv}', ',') AS ARRAY<BIGINT>)[{set_bits}]"

    def estimates(self) -> np.ndarray:
        """Return the lookup table used by `estimate`, indexed by the number of set bits."""
        level_probs = 0.5 ** np.minimum(np.arange(1, self.levels + 1), self.levels - 1)
        counts = np.geomspace(1, max(self.most_items, 1), 2000)
        expected_bits = (
            self.buckets
            * -np.expm1(np.outer(counts, np.log1p(-level_probs / self.buckets)))
        ).sum(axis=1)
        return np.rint(
            np.interp(np.arange(self.levels * self.buckets + 1), expected_bits, counts)
        ).astype(np.int64)
