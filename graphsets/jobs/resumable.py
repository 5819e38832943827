"""A resumable shortest-path job that checkpoints its state after every hop."""

from __future__ import annotations

import logging
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

from graphsets.functions.literals import node_id
from graphsets.operators.distances import MIN_DISTANCE_RULE, build_backward_network
from graphsets.operators.routes import TOLLED_STEP, route_trees, unroll_paths
from graphsets.plans.network import build_min_rule
from graphsets.plans.scratch import Snapshot, scratch_scope, snapshot
from graphsets.sources import folders
from graphsets.sources.tables import Table

_STATE_SCHEMA = "node BIGINT, distance DOUBLE, tolled DOUBLE, active BOOLEAN"

_log = logging.getLogger(__name__)


class ResumableRoutes:
    """Compute shortest paths to a target, checkpointing the search state after every hop.

    Each hop is committed to its own directory under `state_folder`, so partial writes are ignored.
    The `routes` table `(node, distance, path)` is published to `output` only once the search has
    converged. The edges must not change between runs.
    """

    def __init__(
        self, spark: SparkSession, state_folder: str, output: str, target: int
    ):
        self.state = Table(
            spark, folders.join_path(state_folder, f"target-{target}"), _STATE_SCHEMA
        )
        self.routes = Table(
            spark, output, "node BIGINT, distance DOUBLE, path ARRAY<BIGINT>"
        )
        self._target = target

    def run(self, edges: DataFrame, max_hops: int | None = None) -> bool:
        """Start or resume the search for up to `max_hops` hops, and return whether the routes were published.

        An unfinished run keeps only its latest checkpoint, and a finished run keeps none. A process
        never deletes data written by another, so the checkpoint it resumed from is logged on
        completion for the owner of `state_folder` to clean up.
        """
        with scratch_scope(edges.sparkSession):
            if not self._search(edges, max_hops):
                self.state.trim()
                return False
            vectors = self.state.read().selectExpr(
                "node", "array(distance) AS distances", "array(tolled) AS tolled"
            )
            self.routes.replace(
                unroll_paths(route_trees(edges, snapshot(vectors), [self._target]))
            )
        self.state.discard()
        if stale_folders := folders.list_names(edges.sparkSession, self.state.path):
            _log.warning(
                "the routes are published; %s in %s can be deleted",
                ", ".join(stale_folders),
                self.state.path,
            )
        return True

    def _search(self, edges: DataFrame, max_hops: int | None) -> bool:
        rule = MIN_DISTANCE_RULE & build_min_rule("tolled", step=TOLLED_STEP)
        with build_backward_network(edges) as network:
            if self.state.exists():
                state = self.state.read()
            else:
                state = network.seed(
                    "0D AS distance",
                    "0D AS tolled",
                    where=f"node = {node_id(self._target)}",
                )
            for _ in islice(count(), max_hops):
                previous_state, state = state, network.step(state, rule)
                self.state.replace(state.df)
                if isinstance(previous_state, Snapshot):
                    previous_state.release()
                if not state.metrics["active"]:
                    return True
        return False
