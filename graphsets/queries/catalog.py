"""Registry of queries by name, for the CLI and other callers that select a query at runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphsets.queries import (
    edge_tables,
    files,
    learning,
    reach,
    routes,
    sets,
    similarity,
    streams,
    structure,
    updates,
)


@dataclass(frozen=True)
class Query:
    """A query function that takes `(spark, data_dir)`, and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return every `(spark, data_dir)` function defined in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in (
            files,
            edge_tables,
            routes,
            reach,
            structure,
            sets,
            similarity,
            updates,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and tuple(inspect.signature(function).parameters) == ("spark", "data_dir")
    }
