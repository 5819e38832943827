"""A persistent, incrementally maintained index of blocking keys for a collection of sets.

Any token ordering finds the same pairs as long as both sets in a pair use it, but only ordering by
ascending frequency keeps the number of candidates low. Each index partition, such as a day, has its
own ordering and keeps running token counts. A batch normally encodes only its own sets. When a token
is common and its count reaches four times the frequency it was ranked by, its partition is reordered
and reindexed before any set is probed. Each token triggers a logarithmic number of such rebuilds.

Keys from an outdated set or ordering only produce false-positive candidates, which scoring rejects.
They are dropped when all partitions are rebuilt at once, as always happens for a collection without zones.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from graphsets.functions.literals import in_node_ids
from graphsets.functions.sets import validate_threshold
from graphsets.operators.blocking import (
    Blocking,
    jaccard_min_overlap_sql,
    plausible_pairs,
)
from graphsets.operators.encoding import BITMAP, is_common_code_sql, hashed_code_sql
from graphsets.operators.sets import postings
from graphsets.plans.joins import Reader, fan_out, lookup_join
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import COMMON_TOKEN_SETS
from graphsets.sources import folders
from graphsets.sources.tables import Table

ZONES_PER_PARTITION = 24

_REBUILD_GROWTH_FACTOR = 4
_KEYS_SCHEMA = """key BIGINT, id_b BIGINT, size_b BIGINT, held_b INT, unit_b INT,
           bitmap_b BIGINT, reach_b INT, partition BIGINT"""

# A token's count is the sum of `holders` over its rows. It is ranked by their maximum `frequency`.
_COUNTS_SCHEMA = "token BIGINT, holders BIGINT, frequency BIGINT, partition BIGINT"


def zone_to_partition(zone: str) -> str:
    """Return SQL for the partition that contains a zone."""
    return f"{zone} DIV {ZONES_PER_PARTITION}"


class KeyIndex:
    """Blocking keys for sets `(id, zone, tokens)`. Sets can match if their zones (e.g. hours) are within `zones_apart`."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float, zones_apart: int = 0
    ):
        self._threshold = validate_threshold(threshold)
        self._zones_apart = zones_apart
        self._rule = Table(spark, folders.join_path(folder, "rule"), "is_common STRING")
        self._counts = Table(
            spark,
            folders.join_path(folder, "counts"),
            _COUNTS_SCHEMA,
            partition_by=["partition"],
        )
        self._keys = Table(
            spark,
            folders.join_path(folder, "keys"),
            _KEYS_SCHEMA,
            partition_by=["partition"],
        )

    def add(
        self, sets: DataFrame, stored: Reader | None, batch_id: int | None = None
    ) -> Snapshot:
        """Index a batch of sets, and return them encoded for use with `candidates`.

        `stored` reads all current sets, including the new ones, given a predicate on `partition`; it is
        `None` if there are no other sets. The result's `partitions` metric lists where matches may be found.
        """
        is_new_batch = batch_id is None or not self._counts.has_batch(batch_id)
        batch_counts = _explode_tokens(sets, self._zones_apart).groupBy(
            "partition", "token"
        )
        count_expr = f"count_if({is_new_batch} AND partition = {zone_to_partition('id.zone')}) AS holders"
        batch_counts = snapshot(
            batch_counts.agg(expr(count_expr)), partitions="collect_set(partition)"
        )
        stored_counts = self._counts.read(
            in_node_ids("partition", batch_counts.metrics["partitions"])
        )
        token_order = self._counted(
            lookup_join(
                stored_counts, {("partition", "token"): batch_counts}, "left_semi"
            ),
            batch_counts.df,
        )
        count_updates = batch_counts.df.where("holders > 0").selectExpr(
            "*", "NULL AS frequency"
        )

        stale_partitions = token_order.metrics["stale"] if is_new_batch else []
        is_stale = in_node_ids("partition", stale_partitions)
        if stale_partitions:
            totals = (
                self._counted(stored_counts.where(is_stale), batch_counts.df)
                if self._counts.exists()
                else token_order
            )
            ranks = totals.df.where(f"{is_stale} AND holders > 1")
            ranks = ranks.selectExpr(
                "partition", "token", "0 AS holders", "holders AS frequency"
            )
            token_order = snapshot(
                token_order.df.where(f"NOT {is_stale}").unionByName(ranks)
            )
            count_updates = count_updates.unionByName(ranks)
        encoded = snapshot(
            _encode_sets(sets, token_order, self._zones_apart),
            partitions="collect_set(partition)",
        )
        if is_new_batch:
            sets_to_index = encoded.df.where(
                f"partition = {zone_to_partition('id.zone')}"
            )
            if stale_partitions and stored:
                sets_to_index = sets_to_index.where(f"NOT {is_stale}").unionByName(
                    _encode_sets(stored(is_stale), token_order, 0)
                )
            is_full_rebuild = (
                stale_partitions and self._keys.read(f"NOT {is_stale}").isEmpty()
            )
            # The token order is committed with the counts, so a failure between the two commits loses no keys.
            (self._keys.replace if is_full_rebuild else self._keys.add)(
                self._keys_of(sets_to_index), batch_id
            )
            self._counts.add(count_updates, batch_id)
        return encoded

    def candidates(self, encoded: Snapshot) -> DataFrame:
        """Return candidate pairs `(id_a, id_b)` between the sets just added and indexed sets in nearby zones."""
        zones_expr = f"explode(sequence(bigint(id_a.zone) - {self._zones_apart}, id_a.zone + {self._zones_apart})) AS zone"
        with_partition = encoded.df.withColumn(
            "id", col("id").withField("partition", col("partition"))
        )
        zone_keys = (
            self._blocking.keys_a(with_partition)
            .selectExpr("*", zones_expr)
            .where(f"{zone_to_partition('zone')} = id_a.partition")
        )
        probes = snapshot(
            zone_keys.selectExpr(
                "* EXCEPT (key, id_a)", "xxhash64(key, zone) AS key", "id_a.id AS id_a"
            )
        )
        matches = fan_out(
            probes,
            self._keys.read(in_node_ids("partition", encoded.metrics["partitions"])),
            "key",
        )
        return plausible_pairs(
            matches.where("id_a <> id_b"), jaccard_min_overlap_sql(self._threshold)
        )

    def _counted(self, stored_counts: DataFrame, batch_counts: DataFrame) -> Snapshot:
        """Merge counts into `(partition, token, holders, frequency)`. The `stale` metric lists partitions to rebuild."""
        grouped = stored_counts.unionByName(
            batch_counts, allowMissingColumns=True
        ).groupBy("partition", "token")
        needs_rebuild = f"holders >= greatest({COMMON_TOKEN_SETS(self._keys.spark)}, {_REBUILD_GROWTH_FACTOR} * frequency)"
        return snapshot(
            grouped.agg(
                expr("sum(holders) AS holders"), expr("max(frequency) AS frequency")
            ),
            stale=f"collect_set(IF({needs_rebuild}, partition, NULL))",
        )

    def _keys_of(self, encoded: DataFrame) -> DataFrame:
        return self._blocking.keys_b(encoded).selectExpr(
            "* EXCEPT (key, id_b)",
            "xxhash64(key, bigint(id_b.zone)) AS key",
            "id_b.id AS id_b",
            f"{zone_to_partition('id_b.zone')} AS partition",
        )

    @cached_property
    def _blocking(self) -> Blocking:
        """The blocking scheme. Its common-code predicate is persisted because the stored keys depend on it."""
        if not self._rule.exists():
            spark = self._rule.spark
            self._rule.replace(
                spark.sql("SELECT ? AS is_common", args=[is_common_code_sql(spark)])
            )
        return Blocking(
            self._rule.read().first().is_common, self._threshold, self._threshold
        )


def _explode_tokens(sets: DataFrame, zones_apart: int) -> DataFrame:
    """Return `(id, size, token, partition)` for each partition within `zones_apart` of a set. `id` includes the zone."""
    first_partition, last_partition = (
        zone_to_partition(f"(id.zone {sign} {zones_apart})") for sign in "-+"
    )
    token_rows = postings(
        sets.selectExpr("struct(id, bigint(zone) AS zone) AS id", "tokens")
    )
    return token_rows.selectExpr(
        "*", f"explode(sequence({first_partition}, {last_partition})) AS partition"
    )


def _encode_sets(sets: DataFrame, token_order: Snapshot, zones_apart: int) -> DataFrame:
    """Encode each set once per partition within `zones_apart`, using that partition's token order."""
    frequency_lookup = {
        ("partition", "token"): token_order.where("frequency > 1").select(
            "partition", "token", "frequency"
        )
    }
    return (
        lookup_join(_explode_tokens(sets, zones_apart), frequency_lookup, "left")
        .groupBy("id", "size", "partition")
        .agg(
            expr(
                f"sort_array(collect_list({hashed_code_sql('nvl(frequency, 1)')})) AS codes"
            )
        )
        .selectExpr("*", "1 AS copies", BITMAP)
    )
