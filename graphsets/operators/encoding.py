"""Compact set encoding for the similarity joins.

Tokens are encoded as 64-bit codes ordered from rare to common. Tokens that cannot occur in any matching
record are dropped, but still count towards the set size. Records with the same codes and size then match
all other records identically, so they are deduplicated into an equivalence *class* and joined once.
Exact duplicates form a class, as do near-duplicates that differ only in tokens unique to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.numbering import min_code_sql, unique_code_sql
from graphsets.plans.scratch import Snapshot, is_costly, measure, small_tasks, snapshot
from graphsets.plans.settings import COMMON_TOKEN_SETS, TILE_ROWS, get_broadcast_limit

# Token order does not affect the resulting pairs, so frequency bands work as well as exact ranks.
_BANDS_PER_DOUBLING = 4

# Minimum fraction of postings that frequent tokens must cover for a second scan to cost less than the shuffle it avoids.
_LEAST_FREQUENT_SHARE = 0.25

SLACK = 1 - 1e-9
"""Scale factor for filter bounds, so that floating-point error cannot cause false negatives."""

BITMAP = "aggregate(codes, 0L, (bits, code) -> bits | shiftleft(1L, hash(code) & 63)) AS bitmap"
"""SQL for a 64-bit bitmap in which each of a set's `codes` sets one bit."""


@dataclass(frozen=True)
class Vocabulary:
    """A `(token, frequency, code)` lookup table and a SQL predicate for whether a `code` is a common token."""

    tokens: Snapshot
    is_common: str

    def coded(self, postings: DataFrame) -> DataFrame:
        """Return in-vocabulary postings with their `code`, avoiding a shuffle for the most frequent tokens."""
        code_lookup = {"token": self.tokens.select("token", "code")}
        if self._frequent is None:
            return lookup_join(postings, code_lookup)
        frequent_lookup = {"token": self._frequent}
        infrequent_df = lookup_join(postings, frequent_lookup, "left_anti")
        # Repeating the scan and broadcast anti join is cheaper than materializing the remaining rows.
        return lookup_join(postings, frequent_lookup).unionByName(
            lookup_join(
                infrequent_df if is_costly(postings) else measure(infrequent_df),
                code_lookup,
            )
        )

    @cached_property
    def _frequent(self) -> Snapshot | None:
        """The most frequent tokens that fit in a broadcast, or None if all fit or they cover too few postings."""
        broadcast_limit = get_broadcast_limit(self.tokens.df.sparkSession)
        if not 0 < broadcast_limit < self.tokens.bytes:
            return None
        bands = self.tokens.df.groupBy(
            expr(f"{_frequency_band_sql('frequency')} AS band")
        )
        bands = bands.agg(
            expr("count(*) AS tokens"), expr("sum(frequency) AS postings")
        ).collect()
        row_budget = self.tokens.rows * broadcast_limit // self.tokens.bytes
        selected_bands = []
        for band in sorted(bands, reverse=True):
            if (row_budget := row_budget - band.tokens) >= 0:
                selected_bands.append(band)
        if sum(band.postings for band in selected_bands) < _LEAST_FREQUENT_SHARE * sum(
            band.postings for band in bands
        ):
            return None
        return measure(
            self.tokens.df.where(
                f"{_frequency_band_sql('frequency')} >= {selected_bands[-1].band}"
            ).select("token", "code")
        )


def hashed_code_sql(frequency: str) -> str:
    """Return SQL for a deterministic code from a `token` and its frequency. The 55-bit hashes may collide."""
    return f"{min_code_sql(_frequency_band_sql(frequency))} + pmod(xxhash64(token), {min_code_sql(1)})"


def is_common_code_sql(spark: SparkSession) -> str:
    """Return a SQL predicate for whether a `code` belongs to a common token."""
    return f"code >= {min_code_sql(_frequency_band_sql(COMMON_TOKEN_SETS(spark)))}"


def _frequency_band_sql(frequency: str | int) -> str:
    return f"floor({_BANDS_PER_DOUBLING} * log2({frequency}))"


def build_vocabulary(
    postings: DataFrame, min_frequency: int, repeatable: bool = False
) -> Vocabulary:
    """Assign each token with at least `min_frequency` postings a unique code, or `hashed_code_sql` if `repeatable`."""
    code_sql = (
        hashed_code_sql("frequency")
        if repeatable
        else unique_code_sql(_frequency_band_sql("frequency"))
    )
    token_codes = (
        postings.groupBy("token")
        .agg(expr("count(*) AS frequency"))
        .where(f"frequency >= {min_frequency}")
        .selectExpr("*", f"{code_sql} AS code")
    )
    return Vocabulary(snapshot(token_codes), is_common_code_sql(postings.sparkSession))


class EncodedCollection:
    """Records `(id, size, codes, ...)` grouped into equivalence classes with `copies` and `bitmap` columns.

    Each class is identified by its minimum record id.
    """

    def __init__(self, records: DataFrame):
        self._records = snapshot(records)
        self._content = tuple(name for name in records.columns if name != "id")
        self.classes = snapshot(
            self._records.df.groupBy(*self._content)
            .agg(expr("min(id) AS id"), expr("count(*) AS copies"))
            .selectExpr("*", BITMAP),
            largest="nvl(max(copies), 0)",
            longest="nvl(max(size), 0)",
        )

    @property
    def record_count(self) -> int:
        return self._records.rows

    @cached_property
    def members(self) -> Snapshot:
        """The `(id, member)` mapping from each class to its records.

        Records are joined to classes on a content hash to avoid shuffling the sets. Every record matches
        its own class, so extra rows indicate a hash collision; only then is the full content compared.
        """
        digest_sql = f"{_digest(self._content)} AS digest"
        records = self._records.df.withColumnRenamed("id", "member")
        class_digests = self.classes.keys("id", digest_sql)
        members = snapshot(
            lookup_join(
                records.selectExpr("member", digest_sql), {"digest": class_digests}
            ).select("id", "member")
        )
        if members.rows == self.record_count:
            return members
        classes = self.classes.select("id", *self._content)
        return snapshot(
            lookup_join(records, {self._content: classes}).select("id", "member")
        )

    def expand(self, rows: DataFrame, column: str) -> DataFrame:
        """Emit one row per member of the class in `column`, replacing the class id with the record id."""
        max_class_size = self.classes.metrics["largest"]
        return (
            expand_classes(rows, column, self.members, max_class_size)
            if max_class_size > 1
            else rows
        )


def _digest(columns: tuple[str, ...]) -> str:
    return f"xxhash64({', '.join(columns)})"


def expand_classes(
    rows: DataFrame, column: str, members: Snapshot, largest: int
) -> DataFrame:
    """Like `EncodedCollection.expand`, for an `(id, member)` table with at most `largest` records per class."""
    members = members.select(f"id AS {column}", "member")
    joined = (
        lookup_join(rows, {column: members})
        if largest <= TILE_ROWS(rows.sparkSession)
        else tiled_join(rows, members.df, column)
    )
    return joined.selectExpr(
        *(f"member AS {name}" if name == column else name for name in rows.columns)
    )


def encode(
    postings: DataFrame,
    vocabulary: Vocabulary,
    least_share: float = 0.0,
    min_size: int = 1,
) -> EncodedCollection:
    """Encode distinct `(id, token)` rows, which may also include the set's `size`.

    Drops sets smaller than `min_size` and sets whose fraction of in-vocabulary tokens is below `least_share`.
    """
    codes_agg = expr("sort_array(collect_list(code)) AS codes")
    with small_tasks(postings.sparkSession):
        if "size" in postings.columns:
            encoded_sets = (
                vocabulary.coded(postings).groupBy("id", "size").agg(codes_agg)
            )
        else:
            coded_postings = lookup_join(
                postings, {"token": vocabulary.tokens.select("token", "code")}, "left"
            )
            encoded_sets = (
                coded_postings.repartition("id")
                .groupBy("id")
                .agg(expr("count(*) AS size"), codes_agg)
            )
        return EncodedCollection(
            encoded_sets.where(
                f"size >= {min_size} AND size(codes) >= greatest(size * {double(least_share * SLACK)}, 1)"
            )
        )


def encode_for_self_join(
    postings: DataFrame, least_share: float = 0.0, min_size: int = 1
) -> tuple[Vocabulary, EncodedCollection]:
    """Encode sets for a self-join, dropping tokens that occur only once because they cannot match."""
    vocabulary = build_vocabulary(postings, min_frequency=2)
    return vocabulary, encode(postings, vocabulary, least_share, min_size)
