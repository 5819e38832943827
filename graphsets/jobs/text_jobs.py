"""Batch jobs that read text files and write text output.

Each job checks up front that its output does not exist, and cleans up its intermediate state on
exit. Invalid lines are quarantined with their file name and text in a Parquet table at
`rejects_path`, which defaults to `<output>_rejected`. With `strict`, any invalid line fails the
job before anything is written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.sets import validate_threshold
from graphsets.operators.edges import avg_in_weight, sort_by_avg_out_weight
from graphsets.operators.element_joins import element_similarity_join
from graphsets.operators.reach import count_reachable
from graphsets.operators.routes import shortest_paths_to
from graphsets.plans.scratch import scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.sources.results import write_node_values, write_pairs, write_paths
from graphsets.sources.text import parse_edge_lines, parse_set_lines, read_lines

_log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters invalid input lines."""


@dataclass(frozen=True)
class _InputFormat:
    """A job's line parser, SQL predicate for valid rows, and required columns."""

    parse: Callable[[DataFrame], DataFrame]
    usable: str
    columns: tuple[str, ...]


_WEIGHTED_EDGES_FORMAT = _InputFormat(
    parse_edge_lines, "status = 'weighted'", ("src", "dst", "weight")
)
_ROUTABLE_EDGES_FORMAT = _InputFormat(
    parse_edge_lines, "status = 'weighted' AND weight >= 0", ("src", "dst", "weight")
)
_ENDPOINTS_FORMAT = _InputFormat(
    parse_edge_lines, "status <> 'malformed'", ("src", "dst")
)
_SETS_FORMAT = _InputFormat(parse_set_lines, "status = 'good'", ("id", "tokens"))


def mean_in_weight(
    spark: SparkSession,
    input_path: str,
    output: str,
    strict: bool = False,
    rejects_path: str | None = None,
) -> None:
    """Write `node<TAB>mean weight of its incoming edges`, sorted by node."""
    with _open_text_input(
        spark, input_path, _WEIGHTED_EDGES_FORMAT, output, strict, rejects_path
    ) as edges:
        write_node_values(avg_in_weight(edges).orderBy("node"), output)


def mean_out_weight_ranking(
    spark: SparkSession,
    input_path: str,
    output: str,
    ascending: bool = False,
    strict: bool = False,
    rejects_path: str | None = None,
) -> None:
    """Write `node<TAB>mean weight of its outgoing edges`, highest first unless `ascending`."""
    with _open_text_input(
        spark, input_path, _WEIGHTED_EDGES_FORMAT, output, strict, rejects_path
    ) as edges:
        write_node_values(sort_by_avg_out_weight(edges, ascending), output)


def shortest_routes(
    spark: SparkSession,
    input_path: str,
    output: str,
    target: int,
    strict: bool = False,
    rejects_path: str | None = None,
) -> None:
    """Write `node<TAB>distance<TAB>path` to the target, sorted by node. Negative weights are also rejected."""
    with _open_text_input(
        spark, input_path, _ROUTABLE_EDGES_FORMAT, output, strict, rejects_path
    ) as edges:
        write_paths(shortest_paths_to(edges, target), output)


def reachable_count(
    spark: SparkSession,
    input_path: str,
    source: int,
    strict: bool = False,
    rejects_path: str | None = None,
) -> int:
    """Return the number of other nodes reachable from the source. Edge weights are optional.

    This job has no output directory to derive a default from, so `rejects_path` is required
    unless `strict` is set.
    """
    if not strict and not rejects_path:
        raise ValueError("give a rejects path for unusable lines, or run strictly")
    with _open_text_input(
        spark, input_path, _ENDPOINTS_FORMAT, None, strict, rejects_path
    ) as edges:
        num_reachable = count_reachable(edges, source).first().reachable
    _log.info("node %d reaches %d other nodes", source, num_reachable)
    return num_reachable


def set_similarity(
    spark: SparkSession,
    input_path: str,
    output: str,
    threshold: float,
    strict: bool = False,
    rejects_path: str | None = None,
) -> None:
    """Write `(id_a,id_b)<TAB>similarity` for every pair that meets the Jaccard threshold, sorted by pair."""
    validate_threshold(threshold)
    with _open_text_input(
        spark, input_path, _SETS_FORMAT, output, strict, rejects_path
    ) as lines:
        elements = lines.selectExpr("id", "explode(tokens) AS token")
        write_pairs(element_similarity_join(elements, threshold), output)


@contextmanager
def _open_text_input(
    spark: SparkSession,
    path: str,
    text_format: _InputFormat,
    output: str | None,
    strict: bool,
    rejects_path: str | None,
) -> Iterator[DataFrame]:
    """Parse the input once, yield the valid rows, and write the rejected rows after the job succeeds."""
    if output and not rejects_path:
        rejects_path = f"{str(output).rstrip('/')}_rejected"
    folders.require_absent(
        spark, *(str(folder) for folder in (output, rejects_path) if folder)
    )
    rejected_expr = (
        f"IF({text_format.usable}, NULL, struct(file_name, line_text)) AS rejected"
    )
    with scratch_scope(spark):
        lines = text_format.parse(read_lines(spark, path)).where("status <> 'blank'")
        parsed = snapshot(
            lines.selectExpr(*text_format.columns, rejected_expr),
            rejected="count(rejected)",
        )
        rejected_df = parsed.df.where("rejected IS NOT NULL").select("rejected.*")
        if num_rejected := parsed.metrics["rejected"]:
            if strict:
                example = rejected_df.first()
                raise MalformedInputError(
                    f"{num_rejected} unusable lines, such as {example.line_text[:200]!r} in {example.file_name}"
                )
            _log.warning("skipping %d unusable lines of %s", num_rejected, path)
        yield parsed.df.where("rejected IS NULL").select(*text_format.columns)
        if rejects_path:
            rejected_df.write.parquet(str(rejects_path))
