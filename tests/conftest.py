"""Shared Spark session and fixtures that force the large-scale execution strategies."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import with_plan_recording, settings

# Low thresholds, so a few dozen rows trigger salting, tiling, hub sharding and two-token keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.graphsets.hotKeyRows": "5",
    "spark.graphsets.tileRows": "4",
    "spark.graphsets.commonTokenSets": "4",
    "spark.graphsets.arrayElements": "5",
}

# The tests run thousands of tiny jobs, so use a small young generation and leave room for generated code.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:TieredStopAtLevel=1",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xmn400m",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("graphsets-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def plan_recording() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_recording(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}):
        yield
