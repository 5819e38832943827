"""Candidate pair generation for the exact similarity joins, with no false negatives.

Each join requires a minimum overlap between two encoded sets, measured in tokens or token weight.
Sets are joined on a blocking key built from their first shared token, which must occur early enough
in each set for the suffix to reach that overlap (the prefix and position filters of Xiao et al., 2008).

For sets made mostly of frequent tokens, such a key would match a fixed fraction of all records.
Short sets are therefore joined on their first *two* shared tokens when the first is common. Matched
pairs are checked against 64-bit token bitmaps (Sandes et al., 2020) inside the join, which prunes
most of them before the next shuffle, and keys that remain skewed are tiled.
Long sets saturate their bitmaps, so they are required to match on several keys instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from graphsets.functions.literals import double
from graphsets.operators.encoding import SLACK

# The number of two-token keys is quadratic in set length, so longer sets use single-token keys only.
_MAX_TOKENS_FOR_DOUBLE_KEYS = 64

_MAX_EXTRA_KEY_MATCHES = 8

MAX_OVERLAP_SQL = """least(reach_a, reach_b,
                       held_a - unit_a * bit_count(bitmap_a & ~bitmap_b),
                       held_b - unit_b * bit_count(bitmap_b & ~bitmap_a))"""
"""SQL for an upper bound on the overlap of two sets, assuming this is their first matching key."""


@dataclass(frozen=True)
class OverlapMeasure:
    """SQL expressions that define how overlap is measured on an equivalence class.

    `tail` measures the suffix of codes starting at a position; `unit` measures the lowest-weight code.
    """

    tail: str
    unit: str
    typical_unit: float


TOKEN_COUNT = OverlapMeasure(tail="(size(codes) - ({}))", unit="1", typical_unit=1)
TOKEN_WEIGHT = OverlapMeasure(tail="tails[{}]", unit="lightest", typical_unit=4)


@dataclass(frozen=True)
class Blocking:
    """Blocking key generator for a join between sides `a` and `b`.

    In any qualifying pair, the overlap is at least `share_a` of the size of `a`, at least `share_b`
    of the size of `b`, and at least `least_overlap`. `is_common` and `likely_first` are SQL predicates on
    a class and its `code` at position `first`. Approximate joins use the latter to prune keys.
    """

    is_common: str
    share_a: float
    share_b: float
    least_overlap: float = 0.0
    measure: OverlapMeasure = TOKEN_COUNT
    likely_first: str = "true"

    @classmethod
    def within_one_collection(
        cls, is_common: str, threshold: float, **options
    ) -> Blocking:
        """Create the blocking for a Jaccard self-join. `b` is always the smaller set, so it needs fewer keys."""
        return cls(is_common, threshold, 2 * threshold / (1 + threshold), **options)

    def keys_a(self, classes: DataFrame) -> DataFrame:
        """Generate keys for side `a`, using two-token keys instead where a second token must be shared."""
        first_token_overlap = f"{self._tail('first')} - {self._tail('first + 1')}"
        use_double_keys = (
            f"held <= {self._double_key_limit} AND {first_token_overlap} < demand"
        )
        return self._keys(classes, "a", self.share_a, use_double_keys, "first + 1")

    def keys_b(self, classes: DataFrame) -> DataFrame:
        """Generate both single-token and two-token keys for side `b`, to match whichever side `a` uses."""
        return self._keys(
            classes, "b", self.share_b, f"demand <= {self._double_key_limit}", "first"
        )

    def with_further_meetings(
        self, joined_df: DataFrame, min_overlap_sql: str
    ) -> DataFrame:
        """Add `further`, the minimum number of extra key matches for a pair that reaches `min_overlap_sql`.

        Prefixes are sized for the lowest overlap that any match of a set could require. For each token
        this pair requires beyond that, one more shared token falls in both prefixes. This only holds
        when every prefix token is a key.
        """
        if self.measure != TOKEN_COUNT or self.likely_first != "true":
            return joined_df
        base_overlap = f"greatest({self._demand('size_a', self.share_a)}, {self._demand('size_b', self.share_b)})"
        extra_overlap = f"greatest(ceil(({min_overlap_sql}) * {double(SLACK)}) - ceil({base_overlap}), 0)"
        extra_matches = f"IF(held_a > {self._double_key_limit}, least({extra_overlap}, {_MAX_EXTRA_KEY_MATCHES}), 0) AS further"
        reach_exprs = (f"reach_{side} + further AS reach_{side}" for side in "ab")
        return joined_df.selectExpr("*", extra_matches).selectExpr(
            "* EXCEPT (reach_a, reach_b)", *reach_exprs
        )

    def _demand(self, size_col: str, min_fraction: float) -> str:
        return f"greatest({size_col} * {double(min_fraction * SLACK)}, {double(self.least_overlap * SLACK)})"

    @property
    def _double_key_limit(self) -> str:
        return double(
            _MAX_TOKENS_FOR_DOUBLE_KEYS * self.measure.typical_unit * self.share_b
        )

    def _tail(self, position: str) -> str:
        return self.measure.tail.format(position)

    def _keys(
        self,
        classes: DataFrame,
        side: str,
        min_fraction: float,
        use_double_keys: str,
        second_start: str,
    ) -> DataFrame:
        """Explode classes into one row per blocking key. Single-token keys have `second` equal to `first`."""
        second_positions = f"""IF({self.is_common} AND {use_double_keys},
                         sequence({second_start}, size(codes) - 1), array(first))"""
        skipped = (
            f"IF(second = first, 0, {self._tail('first + 1')} - {self._tail('second')})"
        )
        return (
            classes.selectExpr(
                "*",
                f"{self._tail('0')} AS held",
                f"{self.measure.unit} AS unit",
                f"{self._demand('size', min_fraction)} AS demand",
            )
            .selectExpr("*", "posexplode(codes) AS (first, code)")
            .where(f"{self._tail('first')} >= demand AND ({self.likely_first})")
            .selectExpr("*", f"explode({second_positions}) AS second")
            .selectExpr("*", f"{self._tail('first')} - {skipped} AS reach")
            .where("reach >= demand")
            .selectExpr(
                "xxhash64(code, codes[second]) AS key",
                *(
                    f"{name} AS {name}_{side}"
                    for name in (
                        "id",
                        "size",
                        "copies",
                        "held",
                        "unit",
                        "bitmap",
                        "reach",
                    )
                ),
            )
        )


def plausible_pairs(joined_df: DataFrame, min_overlap_sql: str) -> DataFrame:
    """Return the distinct `(id_a, id_b)` pairs whose overlap upper bound reaches `min_overlap_sql`.

    If `with_further_meetings` was applied, pairs must also have the required number of key matches.
    """
    candidates = joined_df.where(
        f"{MAX_OVERLAP_SQL} >= ({min_overlap_sql}) * {double(SLACK)}"
    )
    if "further" not in joined_df.columns:
        return candidates.select("id_a", "id_b").distinct()
    return (
        candidates.groupBy("id_a", "id_b", "further")
        .count()
        .where("count > further")
        .select("id_a", "id_b")
    )


def jaccard_min_overlap_sql(threshold: float) -> str:
    """Return SQL for the overlap at which the Jaccard similarity of two sets equals `threshold`."""
    return f"{double(threshold / (1 + threshold))} * (size_a + size_b)"
