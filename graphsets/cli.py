"""Command-line interface for the batch jobs. Run with `python -m graphsets <job> ...` or spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from graphsets.jobs import text_jobs
from graphsets.jobs.publish import (
    publish_betweenness,
    publish_communities,
    publish_condensation,
    publish_core_numbers,
    publish_importance,
    publish_node_report,
    publish_routing_table,
)
from graphsets.jobs.resumable import ResumableRoutes
from graphsets.models.reports import read_report
from graphsets.operators.edges import routable
from graphsets.queries.catalog import discover_queries
from graphsets.sources import folders


def node_report(
    spark: SparkSession, edge_table: str, output: str, source: int, target: int
) -> None:
    """Publish each node's mean weights, distance to the target and hops from the source."""
    publish_node_report(spark.read.parquet(edge_table), source, target, output)


def routing_table(
    spark: SparkSession, edge_table: str, output: str, targets: list[int]
) -> None:
    """Publish each node's distance and next hop towards each of the targets."""
    publish_routing_table(routable(spark.read.parquet(edge_table)), targets, output)


def importance(spark: SparkSession, edge_table: str, output: str) -> None:
    """Publish each node's PageRank."""
    publish_importance(spark.read.parquet(edge_table), output)


def communities(spark: SparkSession, edge_table: str, output: str) -> float | None:
    """Publish each node's community, and print the modularity reached."""
    publish_communities(spark.read.parquet(edge_table), output)
    return read_report(spark, output)["modularity"]


def core_numbers(spark: SparkSession, edge_table: str, output: str) -> None:
    """Publish each node's k-core number."""
    publish_core_numbers(spark.read.parquet(edge_table), output)


def betweenness(spark: SparkSession, edge_table: str, output: str) -> None:
    """Publish each node's estimated betweenness centrality."""
    publish_betweenness(routable(spark.read.parquet(edge_table)), output)


def component_layers(spark: SparkSession, edge_table: str, output: str) -> None:
    """Publish the DAG of strongly connected components, ordered in topological layers."""
    publish_condensation(spark.read.parquet(edge_table), output)


def resumable_routes(
    spark: SparkSession,
    edge_table: str,
    state_folder: str,
    output: str,
    target: int,
    max_passes: int | None,
) -> str:
    """Start or resume a shortest-path job that checkpoints its state to a folder."""
    job = ResumableRoutes(spark, state_folder, output, target)
    return (
        "finished"
        if job.run(routable(spark.read.parquet(edge_table)), max_passes)
        else "stopped"
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run one of the built-in queries on a folder of tables and write its result as Parquet."""
    folders.require_absent(spark, output)
    discover_queries()[name].run(spark, data_dir).write.parquet(output)


_ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the tables"},
    "input_path": {"help": "a text file, or a folder of them"},
    "edge_table": {"help": "Parquet with the columns src, dst and weight"},
    "output": {"help": "the folder to write"},
    "state_folder": {"help": "where the run keeps its progress"},
    "source": {"type": int, "help": "the node to start from"},
    "target": {"type": int, "help": "the node to arrive at"},
    "targets": {"type": int, "nargs": "+", "help": "the nodes to arrive at"},
    "threshold": {"type": float, "help": "the least Jaccard similarity, 0 < t <= 1"},
    "--ascending": {"action": "store_true", "help": "put the lowest mean first"},
    "--max-passes": {"type": int, "help": "stop after this many passes"},
    "--strict": {
        "action": "store_true",
        "help": "fail on unusable lines instead of setting them aside",
    },
    "--rejects-path": {"help": "the folder for unusable lines"},
}
_TEXT_OPTIONS = ("--strict", "--rejects-path")

_JOB_ARGUMENTS: dict[Callable[..., object], tuple[str, ...]] = {
    text_jobs.mean_in_weight: ("input_path", "output", *_TEXT_OPTIONS),
    text_jobs.mean_out_weight_ranking: (
        "input_path",
        "output",
        "--ascending",
        *_TEXT_OPTIONS,
    ),
    text_jobs.shortest_routes: ("input_path", "output", "target", *_TEXT_OPTIONS),
    text_jobs.reachable_count: ("input_path", "source", *_TEXT_OPTIONS),
    text_jobs.set_similarity: ("input_path", "output", "threshold", *_TEXT_OPTIONS),
    node_report: ("edge_table", "output", "source", "target"),
    routing_table: ("edge_table", "output", "targets"),
    importance: ("edge_table", "output"),
    communities: ("edge_table", "output"),
    core_numbers: ("edge_table", "output"),
    betweenness: ("edge_table", "output"),
    component_layers: ("edge_table", "output"),
    resumable_routes: (
        "edge_table",
        "state_folder",
        "output",
        "target",
        "--max-passes",
    ),
    query: ("name", "data_dir", "output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job function's name and docstring."""
    parser = argparse.ArgumentParser(
        prog="graphsets", description="Graph and set-similarity jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in _JOB_ARGUMENTS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the Spark session configured by the environment, and print its result, if any."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("graphsets").getOrCreate()
    result = args.pop("job")(spark, **args)
    if result is not None:
        print(result)
