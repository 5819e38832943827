"""Test helpers for building small tables and comparing rows, ignoring row order and floating-point error."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphsets.sources.datasets import EDGES_SCHEMA, SCHEMAS

NAN, INF = math.nan, math.inf

IN_PLACE_CONF = {"spark.graphsets.inPlaceLinks": "1"}

_RECORDED_PLANS: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_edges_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Build an edge DataFrame from `(src, dst, weight)` tuples, assigning edge IDs from 0."""
    return make_df(
        spark, [(edge_id, *edge) for edge_id, edge in enumerate(edges)], EDGES_SCHEMA
    )


def make_sets_df(
    spark: SparkSession, records: Mapping[int, list | None], token_type: str = "BIGINT"
) -> DataFrame:
    return make_df(spark, records.items(), f"id BIGINT, tokens ARRAY<{token_type}>")


def timestamp_at_minute(count: float) -> datetime:
    """Return the time `count` minutes after midnight on 2025-03-09, the day US daylight saving time starts."""
    return datetime(2025, 3, 9) + timedelta(minutes=count)


def random_edges(seed: int, nodes: int = 30, count: int = 70) -> list[tuple]:
    """Generate a multigraph with a hub, self-loops, zero weights, near ties and a node ID above 2**53."""
    rng = random.Random(seed)
    ids = [*range(nodes - 2), -5, 2**53 + 1]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(count)]
    pairs += (
        [(node, 7) for node in rng.sample(ids, nodes // 2)]
        + [(7, node) for node in rng.sample(ids, 6)]
        + [(7, 0)]
    )
    return [
        (src, dst, rng.choice([0.0, 0.1, 0.2, 0.3, 1.0, 2.0, 20_000.5]))
        for src, dst in pairs
    ]


def random_records(seed: int, count: int = 70) -> dict[int, list | None]:
    """Generate records with frequent tokens, exact and near duplicates, nulls, repeated tokens and empty lists."""
    rng = random.Random(seed)
    token_lists: list[list | None] = [None, [], [None], [1], [1, 1], *[[2, 3, 4]] * 6]
    token_lists += [[30, 31, 32, 33, 1000 + i] for i in range(3)]
    while len(token_lists) < count:
        tokens = (
            rng.choice(token_lists[3:])
            if rng.random() < 0.5
            else rng.sample(range(40), rng.randint(1, 9))
        )
        token_lists.append(
            [token for token in tokens if rng.random() < 0.9]
            + rng.sample([0, 1, 2, None], rng.randint(0, 2))
        )
    return dict(zip(rng.sample(range(-10, 10 * count), len(token_lists)), token_lists))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_normalize_value(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_rows = sorted(
        (
            collect_rows(actual)
            if isinstance(actual, DataFrame)
            else map(_normalize_value, actual)
        ),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected; {mismatches[:3]}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


def read_table_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            data_dir / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def read_text_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block, including snapshots."""
    plans: list[str] = []
    token = _RECORDED_PLANS.set(plans)
    try:
        yield plans
    finally:
        _RECORDED_PLANS.reset(token)


@contextmanager
def work_done(spark: SparkSession, with_bytes: bool = False) -> Iterator[Counter]:
    """Collect metrics for the stages run inside the block.

    The counter is populated on exit with `shuffled` (shuffle write records), `written` (records written to files)
    and, if `with_bytes` is set, `shuffled_bytes`.
    """
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if sc.statusTracker().getStageInfo(stage_id).isDefined():
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )
            if with_bytes:
                metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def with_plan_recording(write_method: Callable) -> Callable:
    """Wrap a `DataFrameWriter` method so that `recorded_plans` captures the plan of each write."""

    def wrapper(writer: DataFrameWriter, *args, **kwargs):
        if (plans := _RECORDED_PLANS.get()) is not None:
            plans.append(get_executed_plan(writer._df))
        return write_method(writer, *args, **kwargs)

    return wrapper


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    return repr([v for v in row if not isinstance(v, float)]), [
        f"{v + 0:.6g}" for v in row if isinstance(v, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
