"""The iterative join-and-aggregate message passing shared by all graph searches.

The search state has one row per reached node. In each hop, nodes whose values just changed send
messages to their neighbours, and every node aggregates its incoming messages with its current values.

Every node also has a self-loop that carries its values into the next hop. The state therefore
appears only once in a hop's query plan, so several hops chain into one Spark job with a single
shuffle each, and the edges are never shuffled again after the initial partitioning.

On a large graph, shuffling the state costs about as much as shuffling the messages. An *in-place*
search instead caches the state, co-partitioned with the edges, after each hop and shuffles only messages.

When only a small fraction of the nodes is active, shuffling all of them is wasteful. A sparse hop
broadcasts the active nodes, scans the edges and state without shuffling, and writes only affected rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from graphsets.functions.literals import in_node_ids
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.scratch import Snapshot, make_reusable, snapshot
from graphsets.plans.settings import (
    HOPS_PER_PASS,
    HOT_KEY_ROWS,
    IN_PLACE_LINKS,
    SPARSE_HOP_NODES,
    SPARSE_HOP_RATIO,
)

_FEWEST_LINKS_PER_TASK = 50_000
_MOST_LINKS_PER_TASK = 5_000_000
_SHARDS_PER_TASK = 8
_ONE_VALUE_STATE_BYTES = 40
_HUB_SAMPLE_HITS = 200

OWN_LINK = "node = neighbour"
"""SQL predicate that matches self-loops."""


class NotSettledError(RuntimeError):
    """Raised when a search does not converge within its hop limit."""


@dataclass(frozen=True)
class PropagationRule:
    """SQL expressions that define one hop of a search.

    `offer` builds a message from a node's values and one of its edges. `combine` aggregates a node's
    incoming messages into its new values, and `changed` is an aggregate that tests whether they changed.
    In-place searches also need `gather`, which pre-aggregates the messages from other nodes into one.
    """

    offer: str
    combine: str
    changed: str
    gather: str | None = None

    def __and__(self, other: PropagationRule) -> PropagationRule:
        """Combine two rules over disjoint columns so that they run in one search."""
        return PropagationRule(
            f"{self.offer}, {other.offer}",
            f"{self.combine}, {other.combine}",
            f"{self.changed} OR {other.changed}",
            self.gather and other.gather and f"{self.gather}, {other.gather}",
        )


def build_min_rule(*columns: str, step: str) -> PropagationRule:
    """Build a rule that keeps the minimum of each column, adding `step` for each edge traversed."""
    return PropagationRule(
        offer=", ".join(
            f"{c} + {step} AS {c}, IF({OWN_LINK}, {c}, NULL) AS own_{c}"
            for c in columns
        ),
        combine=", ".join(f"min({c}) AS {c}" for c in columns),
        changed=" OR ".join(f"min({c}) IS DISTINCT FROM min(own_{c})" for c in columns),
        gather=", ".join(f"min({c}), NULL" for c in columns),
    )


def build_per_column_min_rule(steps: Mapping[str, str]) -> PropagationRule:
    """Like `build_min_rule`, but with a step per column, and propagating only values that just decreased.

    Supports up to 31 columns, tracked in the state's `fallen` bitmask column. Initialize it to -1.
    """
    bits = {column: 1 << index for index, column in enumerate(steps)}
    message_exprs = (
        f"IF({OWN_LINK} OR (fallen & {bit}) <> 0, {c} + {steps[c]}, NULL) AS {c}, IF({OWN_LINK}, {c}, NULL) AS own_{c}"
        for c, bit in bits.items()
    )
    changed_mask = " | ".join(
        f"IF(min({c}) <=> min(own_{c}), 0, {bit})" for c, bit in bits.items()
    )
    return PropagationRule(
        offer=", ".join(message_exprs),
        combine=", ".join(
            [*(f"min({c}) AS {c}" for c in bits), f"{changed_mask} AS fallen"]
        ),
        changed=f"({changed_mask}) <> 0",
        gather=", ".join(f"min({c}), NULL" for c in bits),
    )


def saved_state(state: DataFrame, reader: SparkSession | None = None) -> Snapshot:
    """Snapshot the search state, with an `active` metric that counts the rows still to be propagated."""
    return snapshot(state, reader, active="count_if(active)")


class Network:
    """Edges `(node, neighbour, weights...)` prepared for iterative message passing. Use as a context manager.

    Values propagate from `node` to `neighbour`. A state has a `node` column, the rule's value columns and
    `active`, which flags the rows still to be propagated. `task_links` is the approximate maximum number of
    edges per task: lower values use less memory, and higher values allow more map-side aggregation.
    With `in_place`, large graphs are searched in place, which requires rules that define `gather`.
    """

    def __init__(
        self,
        links: DataFrame,
        task_links: int = _MOST_LINKS_PER_TASK,
        in_place: bool = False,
    ):
        self._links = links
        self._task_links = task_links
        self._in_place = in_place
        self._spark = links.sparkSession

    def __enter__(self) -> Network:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._is_laid_out:
            self._layout.release()

    @property
    def node_count(self) -> int:
        """The number of distinct nodes in the edges."""
        return self._layout.node_count

    def seed(self, *values: str, where: str = "true") -> DataFrame:
        """Build an initial state that assigns the SQL expressions `values` to the nodes matching `where`."""
        return self._layout.nodes(where).selectExpr("node", *values, "true AS active")

    def advance(
        self, state: DataFrame | Snapshot, rule: PropagationRule, hops: int
    ) -> Snapshot:
        """Run exactly `hops` hops and return a state snapshot, which can be passed back in to resume."""
        return self._layout.advance(state, rule, hops)

    def step(self, state: DataFrame | Snapshot, rule: PropagationRule) -> Snapshot:
        """Advance by one hop, using a sparse hop when that is cheaper."""
        if isinstance(state, Snapshot) and self._is_sparse(
            state.metrics["active"], state
        ):
            return self._advance_sparsely(state, rule, most_hops=1)[0]
        return self.advance(state, rule, hops=1)

    def settle(
        self,
        state: DataFrame | Snapshot,
        rule: PropagationRule,
        max_hops: int | None = None,
    ) -> Snapshot:
        """Iterate until convergence. Raise `NotSettledError` if values are still changing after `max_hops`."""
        remaining_hops = math.inf if max_hops is None else max_hops
        previous = None
        while isinstance(state, DataFrame) or state.metrics["active"]:
            if remaining_hops <= 0:
                raise NotSettledError(
                    f"the search was still making progress after {max_hops} hops"
                )
            if isinstance(state, Snapshot) and self._is_sparse(
                state.metrics["active"], state
            ):
                state, hops = self._advance_sparsely(state, rule, remaining_hops)
            else:
                hops = min(HOPS_PER_PASS(self._spark), remaining_hops)
                state = self.advance(state, rule, hops)
            if previous:
                previous.release()
            previous = state
            remaining_hops = remaining_hops - hops
        return state

    @cached_property
    def _layout(self) -> _ShuffleLayout | _InPlaceLayout:
        links = make_reusable(self._links)
        if self._in_place and (link_count := links.count()) >= max(
            1, IN_PLACE_LINKS(self._spark)
        ):
            return _InPlaceLayout(links, link_count, self._task_links)
        return _ShuffleLayout(links, self._task_links)

    @property
    def _is_laid_out(self) -> bool:
        return "_layout" in vars(self)

    def _is_sparse(self, active: int, state: Snapshot) -> bool:
        """Return whether to use a sparse hop.

        Its extra Spark jobs are only worthwhile if it avoids partitioning the edges or shuffling a large state.
        """
        is_worthwhile = (
            not self._is_laid_out
            or state.bytes >= _ONE_VALUE_STATE_BYTES * SPARSE_HOP_NODES(self._spark)
        )
        return (
            is_worthwhile and 0 < active * SPARSE_HOP_RATIO(self._spark) <= state.rows
        )

    def _advance_sparsely(
        self, state: Snapshot, rule: PropagationRule, most_hops: float
    ) -> tuple[Snapshot, int]:
        """Run sparse hops while few nodes are active, upsert the affected rows, and return `(state, hops)`."""
        links = self._layout.links if self._is_laid_out else self._links
        links = links.select(*self._links.columns).where(f"NOT {OWN_LINK}")

        def build_messages(rows: DataFrame) -> DataFrame:
            return rows.selectExpr(
                "neighbour AS receiver", f"inline(array(struct({rule.offer})))"
            )

        updates = saved_state(state.df.where("active"))
        hops = 0
        while hops < most_hops and self._is_sparse(updates.metrics["active"], state):
            messages = snapshot(
                build_messages(fan_out(updates.where("active"), links, "node"))
            )
            receivers = lookup_join(
                state, {"node": messages.keys("receiver AS node")}, "left_semi"
            )
            current = receivers.join(updates.df, "node", "left_anti").unionByName(
                updates.df
            )
            combined = (
                messages.df.union(
                    build_messages(
                        current.selectExpr("* EXCEPT (node)", *_self_loop_sql(links))
                    )
                )
                .groupBy("receiver")
                .agg(
                    expr(
                        f"struct({rule.combine}, {rule.changed} AS active) AS combined"
                    )
                )
            )
            previous = updates
            updates = saved_state(combined.selectExpr("receiver AS node", "combined.*"))
            previous.release()
            messages.release()
            hops += 1
        unchanged = lookup_join(state, {"node": updates.keys("node")}, "left_anti")
        return saved_state(unchanged.unionByName(updates.df)), hops


class _ShuffleLayout:
    """Edges cached in sorted partitions, for hops that shuffle the entire state.

    The edges are read twice, once to compute out-degrees and once to cache them; partitions lost with
    an executor are recomputed from the same source. To mitigate skew, a hub (high-degree node) has its
    edges salted across shards and its values replicated to each shard.
    """

    def __init__(self, links: DataFrame, task_links: int):
        self._spark = links.sparkSession
        self._nodes = self._count_links(links)
        self.node_count = self._nodes.rows
        row_count = self._nodes.metrics["total"] + self.node_count
        tasks = _choose_task_count(self._spark, row_count, task_links)
        self._session = create_fixed_plan_session(self._spark, tasks)
        self._hubs = self._find_hubs(
            most_links=max(HOT_KEY_ROWS(self._spark), row_count // tasks)
        )
        self.links = self._lay_out(links, tasks)
        self.links.createOrReplaceTempView("links")

    def release(self) -> None:
        self.links.unpersist()
        self._nodes.release()

    def nodes(self, where: str) -> DataFrame:
        return self.links.where(f"{OWN_LINK} AND ({where})")

    def advance(
        self, state: DataFrame | Snapshot, rule: PropagationRule, hops: int
    ) -> Snapshot:
        self._adopt(state).createOrReplaceTempView("state")
        query = "SELECT * FROM state"
        for _ in range(hops):
            query = self._hop(query, rule)
        return saved_state(self._session.sql(query), self._spark)

    def _hop(self, state: str, rule: PropagationRule) -> str:
        join_keys = "node"
        if self._hubs is not None:
            state = f"""
                SELECT /*+ BROADCAST(hubs) */ *, explode(sequence(0, nvl(shards, 1) - 1)) AS shard
                FROM ({state}) LEFT JOIN hubs USING (node)"""
            join_keys += ", shard"
        return f"""
            SELECT receiver AS node, {rule.combine}, {rule.changed} AS active
            FROM (SELECT /*+ MERGE(links) */ neighbour AS receiver, {rule.offer}
                  FROM links JOIN ({state}) USING ({join_keys})
                  WHERE active OR {OWN_LINK})
            GROUP BY receiver"""

    def _adopt(self, table: DataFrame | Snapshot) -> DataFrame:
        """Return `table` as a DataFrame bound to this layout's session."""
        if isinstance(table, DataFrame):
            return (
                table
                if table.sparkSession is self._session
                else snapshot(table, self._session).df
            )
        return self._session.read.schema(table.df.schema).parquet(table.path)

    def _count_links(self, links: DataFrame) -> Snapshot:
        endpoints = f"array(struct(node, NOT {OWN_LINK} AS sends), struct(neighbour AS node, false AS sends))"
        by_node = links.selectExpr(f"inline({endpoints})").groupBy("node")
        return snapshot(
            by_node.agg(expr("count_if(sends) AS links")),
            total="nvl(sum(links), 0)",
            most="nvl(max(links), 0)",
        )

    def _find_hubs(self, most_links: int) -> DataFrame | None:
        """Return the nodes with too many edges for one task, or None. There are fewer hubs than tasks."""
        if self._nodes.metrics["most"] <= most_links:
            return None
        shard_count_sql = (
            f"int(ceil({_SHARDS_PER_TASK} * links / {most_links})) AS shards"
        )
        hubs = (
            self._adopt(self._nodes)
            .where(f"links > {most_links}")
            .selectExpr("node", shard_count_sql)
        )
        hubs.createOrReplaceTempView("hubs")
        return hubs

    def _lay_out(self, links: DataFrame, tasks: int) -> DataFrame:
        self_loops = self._adopt(self._nodes).selectExpr(*_self_loop_sql(links))
        rows = self_loops.union(links.where(f"NOT {OWN_LINK}"))
        keys = ["node"]
        if self._hubs is not None:
            shard_sql = (
                "pmod(hash(neighbour, spark_partition_id()), nvl(shards, 1)) AS shard"
            )
            rows = rows.join(broadcast(self._hubs), keys, "left").selectExpr(
                *links.columns, shard_sql
            )
            keys = [*keys, "shard"]
        return (
            rows.repartition(tasks, *keys)
            .sortWithinPartitions(*keys)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )


class _InPlaceLayout:
    """Edges cached in sorted partitions, for hops that shuffle only messages.

    Self-loops are not needed. A hub's edges stay in their input partitions, and its values are
    broadcast to them. Hubs are detected by sampling, which affects only partitioning, not results.
    """

    def __init__(self, links: DataFrame, rows: int, task_links: int):
        self._spark = links.sparkSession
        self._tasks = _choose_task_count(self._spark, rows, task_links)
        self._session = create_fixed_plan_session(self._spark, self._tasks)
        hub_threshold = max(HOT_KEY_ROWS(self._spark), rows // self._tasks // 2)
        fraction = min(1.0, _HUB_SAMPLE_HITS / hub_threshold)
        sampled_degrees = (
            links.select("node").sample(fraction, seed=1).groupBy("node").count()
        )
        self._hubs = [
            row.node
            for row in sampled_degrees.where(
                f"count > {fraction * hub_threshold}"
            ).collect()
        ]
        links = bind_to_session(self._session, links)
        is_hub = in_node_ids("node", self._hubs)
        non_hub_links = (
            links.where(f"NOT ({is_hub})")
            .repartition(self._tasks, "node")
            .sortWithinPartitions("node")
        )
        self._ordinary_links = non_hub_links.persist()
        self._hub_links = links.where(is_hub).persist()
        self.links = self._ordinary_links.union(self._hub_links)
        self.links.count()

    def release(self) -> None:
        self._ordinary_links.unpersist()
        self._hub_links.unpersist()

    @cached_property
    def node_count(self) -> int:
        return self.nodes("true").count()

    def nodes(self, where: str) -> DataFrame:
        return (
            self.links.selectExpr("explode(array(node, neighbour)) AS node")
            .where(where)
            .distinct()
        )

    def advance(
        self, state: DataFrame | Snapshot, rule: PropagationRule, hops: int
    ) -> Snapshot:
        state_df = state.df if isinstance(state, Snapshot) else state
        state = bind_to_session(self._session, state_df).repartition(
            self._tasks, "node"
        )
        cached_states = []
        is_active_hub = f"active AND {in_node_ids('node', self._hubs)}"
        try:
            for _ in range(hops):
                cached_states.append(state.persist())
                current = _truncate_lineage(state)
                outgoing = self._ordinary_links.hint("merge").join(
                    current.where("active"), "node"
                )
                # The count materializes the cache, so the previous state is no longer needed.
                if current.selectExpr(f"count_if({is_active_hub})").first()[0]:
                    outgoing = outgoing.union(
                        self._hub_links.join(
                            broadcast(current.where(is_active_hub)), "node"
                        )
                    )
                if len(cached_states) > 1:
                    cached_states.pop(0).unpersist()
                state = self._hop(current, outgoing, rule)
            result = saved_state(state, self._spark)
        finally:
            for cached_df in cached_states:
                cached_df.unpersist()
        if cached_states:
            # Writing a snapshot does not clean up the shuffle files upstream of the caches it reads.
            current.rdd.cleanShuffleDependencies()
        return result

    def _hop(
        self, state: DataFrame, outgoing: DataFrame, rule: PropagationRule
    ) -> DataFrame:
        """Build the next state. The union's inputs are co-partitioned, so merging them needs no extra shuffle."""
        # Use unique view names: replacing a view would invalidate every cache derived from it.
        view_suffix = uuid4().hex
        state.selectExpr("* EXCEPT (node)", *_self_loop_sql(self.links)).createTempView(
            f"kept_{view_suffix}"
        )
        outgoing.where(f"NOT {OWN_LINK}").createTempView(f"sent_{view_suffix}")
        return self._session.sql(f"""
            SELECT receiver AS node, {rule.combine}, {rule.changed} AS active
            FROM (SELECT neighbour AS receiver, {rule.offer} FROM kept_{view_suffix}
                  UNION ALL
                  SELECT receiver, {rule.gather}
                  FROM (SELECT neighbour AS receiver, {rule.offer} FROM sent_{view_suffix})
                  GROUP BY receiver)
            GROUP BY receiver""")


def _truncate_lineage(cached_df: DataFrame) -> DataFrame:
    """Wrap a cached DataFrame in a leaf plan node so that query plans do not double in size with every hop.

    Equivalent to `localCheckpoint`, except that partitions lost with an executor can be recomputed.
    """
    spark = cached_df.sparkSession
    jdf = cached_df.select("*")._jdf
    jvm_sql = spark._jvm.org.apache.spark.sql
    logical_rdd = getattr(getattr(jvm_sql.execution, "LogicalRDD$"), "MODULE$")
    leaf_plan = logical_rdd.fromDataset(jdf.queryExecution().toRdd(), jdf, False)
    return DataFrame(
        jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, leaf_plan), spark
    )


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to a sibling session so that it is planned with that session's configuration."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return session.range(0).select(*null_columns).where("false").union(df)


def _self_loop_sql(links: DataFrame) -> list[str]:
    """Return SQL expressions for a self-loop on `node` with all weights set to 0."""
    return [
        f"{'node' if name in ('node', 'neighbour') else '0D'} AS {name}"
        for name in links.columns
    ]


def _choose_task_count(spark: SparkSession, links: int, task_links: int) -> int:
    """Return a task count that uses all cores given enough edges and keeps each task within memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(links / _FEWEST_LINKS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(links / task_links))


def create_fixed_plan_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Create a sibling session in which every shuffle matches the partitioning of the edges.

    A hop's plan is known in advance, so adaptive query execution would only add overhead.
    The caller's session is not modified.
    """
    session = spark.newSession()
    settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    settings |= {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    for key, value in settings.items():
        # Application-level configs cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
