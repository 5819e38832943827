"""Session configs that select physical execution strategies. None changes a result beyond its stated tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Setting:
    """An integer session config. Call it with a session to read its value."""

    key: str
    default: int

    def __call__(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.graphsets.broadcastBytes", 64 * 1024 * 1024)
"""Maximum measured, uncompressed size of a broadcast table."""

HOT_KEY_ROWS = Setting("spark.graphsets.hotKeyRows", 50_000)
"""Row count above which a join key is treated as skewed and split across several tasks."""

TILE_ROWS = Setting("spark.graphsets.tileRows", 2_000)
"""Rows per side in one tile of a many-to-many join."""

TASK_ROWS = Setting("spark.graphsets.taskRows", 500_000)
"""Target rows per task for sorts and aggregations whose input row count is known in advance."""

COMMON_TOKEN_SETS = Setting("spark.graphsets.commonTokenSets", 256)
"""A token in this many sets is too frequent to generate candidate pairs without a second shared token."""

ARRAY_ELEMENTS = Setting("spark.graphsets.arrayElements", 10_000)
"""Maximum size at which a set stored as one row per element is collected into an array."""

HOPS_PER_PASS = Setting("spark.graphsets.hopsPerPass", 6)
"""Number of hops that a graph search runs between state snapshots."""

IN_PLACE_LINKS = Setting("spark.graphsets.inPlaceLinks", 1_000_000)
"""Minimum edge count for an in-place search, which avoids shuffling the state but costs a Spark job per hop."""

SPARSE_HOP_RATIO = Setting("spark.graphsets.sparseHopRatio", 50)
"""Minimum ratio of reached nodes to active nodes for a search to use sparse hops."""

SPARSE_HOP_NODES = Setting("spark.graphsets.sparseHopNodes", 5_000_000)
"""Minimum number of reached nodes for using sparse hops once the edges are partitioned and cached.

This assumes one value per node. The check uses size in bytes, so a wider state qualifies with fewer nodes.
"""


@contextmanager
def configured(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config for the queries that run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage whose input size does not reflect its cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores given enough rows and keeps each task within `TASK_ROWS`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(row_count / TASK_ROWS(spark)))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return `BROADCAST_BYTES`, or 0 if the session has disabled broadcast joins."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return 0 if broadcast_disabled else BROADCAST_BYTES(spark)
