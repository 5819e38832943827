"""Materialization of intermediate results in the cluster's shared checkpoint folder.

A snapshot is a Parquet table under `spark.checkpoint.dir`. It truncates lineage and survives
executor loss. Size metrics are collected during the write, so later steps can choose a join
strategy from the actual size at no extra cost.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from graphsets.plans.settings import configured
from graphsets.sources import folders

_TINY_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 32 * 1024 * 1024
_SMALL_TASK_BYTES = 16 * 1024 * 1024
_NARROW_OPERATORS = frozenset({"Project", "Filter", "Generate", "Union", "Sample"})
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_APPLICATION_FOLDERS: dict[str, str] = {}
_CONF_OVERRIDE_LOCK = Lock()
_CONF_OVERRIDE_REFCOUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_OVERRIDE_RESETS: dict[tuple[SparkSession, str], ExitStack] = {}


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    df: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]
    path: str

    def select(self, *expressions: str) -> Snapshot:
        """Rename or drop columns; the measured size remains an upper bound."""
        return replace(self, df=self.df.selectExpr(*expressions))

    def keys(self, *expressions: str) -> Snapshot:
        """Select key columns. If all are numeric, recompute the size from the row count."""
        df = self.df.selectExpr(*expressions)
        all_numeric = all(
            isinstance(field.dataType, NumericType) for field in df.schema
        )
        return replace(
            self,
            df=df,
            bytes=self.rows * (16 + 8 * len(df.columns)) if all_numeric else self.bytes,
        )

    def where(self, condition: str) -> Snapshot:
        """Filter rows; the measured size remains an upper bound."""
        return replace(self, df=self.df.where(condition))

    def release(self) -> None:
        """Delete the snapshot's files. Call only once nothing will read them again."""
        folders.remove_if_owned(self.df.sparkSession, self.path)


def snapshot(
    df: DataFrame, reader: SparkSession | None = None, **metrics: str
) -> Snapshot:
    """Write `df` to Parquet and read it back in `reader`, which defaults to its own session.

    Each keyword argument is a SQL aggregate evaluated during the write. Upstream shuffle files are
    deleted afterwards, so an iterative job only needs disk space for one iteration at a time.
    """
    path = create_work_folder(df.sparkSession, "snapshot")
    observation = Observation()
    observed = df.observe(observation, *_build_metric_columns(df, metrics))
    with shuffles_released(df.sparkSession):
        # The columns are mostly IDs, which do not benefit from dictionary encoding.
        writer = observed.write.option("parquet.enable.dictionary", "false")
        writer.option("parquet.block.size", _SMALL_TASK_BYTES).parquet(path)
    metric_values = dict(observation.get)
    saved_df = (reader or df.sparkSession).read.schema(df.schema).parquet(path)
    return Snapshot(
        saved_df,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes") or 0,
        metric_values,
        path,
    )


def measure(df: DataFrame, **metrics: str) -> Snapshot:
    """Compute metrics for an already materialized DataFrame and wrap it as a snapshot without copying it."""
    metric_values = df.agg(*_build_metric_columns(df, metrics)).first().asDict()
    return Snapshot(
        df,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes") or 0,
        metric_values,
        path="",
    )


def _build_metric_columns(df: DataFrame, metrics: dict[str, str]) -> list[Column]:
    metrics = {
        "_rows": "count(*)",
        "_bytes": f"sum({_row_bytes_sql(df.schema)})",
        **metrics,
    }
    return [expr(f"{sql} AS {name}") for name, sql in metrics.items()]


def is_costly(df: DataFrame) -> bool:
    """Return whether the plan of `df` contains anything other than scans and narrow transformations."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        jvm_children = node.children()
        children = [jvm_children.apply(index) for index in range(jvm_children.size())]
        if children and node.nodeName() not in _NARROW_OPERATORS:
            return True
        stack += children
    return False


def make_reusable(df: DataFrame) -> DataFrame:
    """Materialize `df` if it is expensive to recompute, so that it is cheap to read repeatedly."""
    return snapshot(df).df if is_costly(df) else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has too few input splits for expensive per-row processing.

    Files can only be split at row group boundaries, so a table with few row groups would leave most
    cores idle. Tables that are tiny, or already large enough to use all cores, are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    has_few_splits = (
        _TINY_BYTES < size_bytes < parallelism * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if has_few_splits else df


def make_parallel_and_reusable(df: DataFrame) -> DataFrame:
    """Apply `ensure_parallelism`, then `make_reusable`."""
    return make_reusable(ensure_parallelism(df))


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared folder path, cleaned up when the scratch scope (or else the application) ends."""
    return folders.unique_folder_path(
        _SCRATCH_SCOPE.get() or _get_application_folder(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete every snapshot created inside the block on exit. Write results out before the block ends."""
    folder = create_work_folder(spark, "scope")
    token = _SCRATCH_SCOPE.set(folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        folders.remove_if_owned(spark, folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as that query finishes.

    Spark would otherwise keep them until garbage collection, although a saved result no longer needs them.
    Blocks in different threads may overlap; the last one to exit restores the session config.
    """
    with _shared_conf_override(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Reduce the input size per task within the block, for rows that are much larger in memory than on disk.

    `partitions` is the minimum number of shuffle partitions.
    """
    with (
        _shared_conf_override(
            spark,
            _SHUFFLE_PARTITIONS_KEY,
            max(partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
        ),
        _shared_conf_override(
            spark, "spark.sql.files.maxPartitionBytes", _SMALL_TASK_BYTES
        ),
        _shared_conf_override(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SMALL_TASK_BYTES
        ),
    ):
        yield


@contextmanager
def _shared_conf_override(
    spark: SparkSession, key: str, value: int | str
) -> Iterator[None]:
    """Reference-counted `configured`: the first block to enter sets the value, and the last to exit restores it."""
    override_key = spark, key
    with _CONF_OVERRIDE_LOCK:
        if not _CONF_OVERRIDE_REFCOUNTS[override_key]:
            _CONF_OVERRIDE_RESETS[override_key] = ExitStack()
            _CONF_OVERRIDE_RESETS[override_key].enter_context(
                configured(spark, key, value)
            )
        _CONF_OVERRIDE_REFCOUNTS[override_key] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            _CONF_OVERRIDE_REFCOUNTS[override_key] -= 1
            if not _CONF_OVERRIDE_REFCOUNTS[override_key]:
                del _CONF_OVERRIDE_REFCOUNTS[override_key]
                _CONF_OVERRIDE_RESETS.pop(override_key).close()


def keep_only_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> Snapshot:
    """Snapshot the result of `compute` and delete its intermediate snapshots."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(snapshot, compute(), spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads that inherit the caller's scratch scope and job group.

    The final hops of a graph search leave most of the cluster idle, so concurrent searches improve utilization.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[checkpoint_dir] = folders.create_temporary_folder(
            spark, checkpoint_dir, "graphsets"
        )
    return _APPLICATION_FOLDERS[checkpoint_dir]


def _row_bytes_sql(schema: StructType) -> str:
    return " + ".join(
        [
            "16L",
            *(_value_bytes_sql(f"`{field.name}`", field.dataType) for field in schema),
        ]
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size, in bytes, of one value in a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + nvl(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return (
            key_bytes
            + " + "
            + _value_bytes_sql(f"map_values({value})", ArrayType(data_type.valueType))
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_sql("item", data_type.elementType)
        if "item" in element_bytes:
            return f"24 + nvl(aggregate({value}, 0L, (total, item) -> total + {element_bytes}), 0)"
        return f"24 + ({element_bytes}) * bigint(nvl(array_size({value}), 0))"
    return "8"
