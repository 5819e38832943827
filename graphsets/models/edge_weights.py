"""An edge weight model for imputing missing or invalid weights.

The log weight is modelled as a global intercept plus a source effect and a destination effect. The
effects are fitted alternately using grouped means (backfitting) and regularised towards 0, so a node
unseen in training falls back to the intercept. The model is stored as a regular table with one row
per node and role, so no part of it has to fit on a single machine.
"""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.functions.weights import HAS_ENDPOINTS, ROUTABLE_WEIGHT
from graphsets.models.reports import write_report
from graphsets.operators.edges import routable
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import collect_chunked_lists
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.sources import folders

_PRIOR_EDGES = 1
_OUTLIER_DEVIATIONS = 3.5
_PARTNERS_PER_ROW = 100


def impute_weights(
    edges: DataFrame, model_folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Train and save the model, then return `(edge_id, src, dst, predicted_weight)` using the saved model.

    Predictions cover edges without a valid weight and edges whose id is divisible by `hold_out_every`.
    The latter are held out from training and used to compute the metrics in the model's report.
    """
    folders.require_absent(edges.sparkSession, model_folder)
    train_condition = (
        f"nvl({ROUTABLE_WEIGHT} AND edge_id % {hold_out_every} <> 0, false)"
    )
    distinct_edges = snapshot(
        edges.where(HAS_ENDPOINTS).select("edge_id", "src", "dst", "weight").distinct()
    ).df
    train(distinct_edges.where(train_condition), model_folder)
    predictions_df = snapshot(
        predict(distinct_edges.where(f"NOT {train_condition}"), model_folder)
    ).df
    median_weight = _load_global_stats(edges, model_folder)["median_weight"]
    metrics_df = routable(predictions_df).selectExpr(
        "count(*) AS held_out_edges",
        "percentile_approx(abs(predicted_weight - weight), 0.5) AS model_median_error",
        f"percentile_approx(abs({double(median_weight)} - weight), 0.5) AS constant_median_error",
    )
    write_report(metrics_df, model_folder)
    return predictions_df.drop("weight").distinct()


def train(edges: DataFrame, model_folder: str, tolerance: float = 1e-3) -> None:
    """Fit the model on edges with valid weights and save it.

    Each iteration reduces the L2-regularised squared error, and training stops once the relative
    improvement is at most `tolerance`. Weights are aggregated per node once up front, so an iteration
    shuffles only effects and adjacency lists.
    """
    valid_edges = routable(edges)
    valid_edges.selectExpr(
        "nvl(avg(log1p(weight)), 0D) AS level",
        "nvl(stddev_pop(log1p(weight)), 0D) AS spread",
        "nvl(percentile_approx(weight, 0.5), 0D) AS median_weight",
    ).write.parquet(folders.join_path(model_folder, "overall"))
    global_stats = _load_global_stats(edges, model_folder)
    residual_expr = f"least(log1p(weight) - {double(global_stats['level'])}, {double(_OUTLIER_DEVIATIONS * global_stats['spread'])})"
    residuals_df = valid_edges.selectExpr("src", "dst", f"{residual_expr} AS excess")

    sum_of_squares = residuals_df.selectExpr("nvl(sum(excess * excess), 0D)").first()[0]
    opposite_roles = {"dst": "src", "src": "dst"}
    node_totals = {
        role: _aggregate_node_totals(residuals_df, role) for role in opposite_roles
    }
    adjacency_lists = {
        role: _build_adjacency_lists(residuals_df, role, other_role)
        for role, other_role in opposite_roles.items()
    }

    effects: dict[str, Snapshot] = {}
    loss = math.inf
    for role, other_role in cycle(opposite_roles.items()):
        contributions_df = node_totals[role].df.selectExpr("*", "0D AS taken")
        if other_role in effects:
            neighbour_effects_df = lookup_join(
                adjacency_lists[other_role], {other_role: effects[other_role]}
            )
            contributions_df = contributions_df.union(
                neighbour_effects_df.selectExpr(
                    "explode(partners)", "0L", "0D", "effect"
                )
            )
        sums_df = contributions_df.groupBy(role).agg(
            *(expr(f"sum({name}) AS {name}") for name in ("edges", "excess", "taken"))
        )
        # Regularised loss = sum of squares - `fitted` of the role just updated - `held` of the role held fixed.
        updated_effects = snapshot(
            sums_df.selectExpr(
                role,
                "edges",
                "excess",
                f"(excess - taken) / (edges + {_PRIOR_EDGES}) AS effect",
            ),
            fitted=f"nvl(sum((edges + {_PRIOR_EDGES}) * effect * effect), 0)",
            held=f"nvl(sum(2 * excess * effect - (edges + {_PRIOR_EDGES}) * effect * effect), 0)",
        )
        if role in effects:
            effects[role].release()
        effects[role] = updated_effects.keys(role, "effect")
        explained = updated_effects.metrics["fitted"] + (
            effects[other_role].metrics["held"] if other_role in effects else 0
        )
        prev_loss, loss = loss, sum_of_squares - explained
        if prev_loss - loss <= tolerance * abs(loss):
            break

    dst_effects_df, src_effects_df = (
        role_effects.df.selectExpr(f"'{role}' AS role", f"{role} AS node", "effect")
        for role, role_effects in effects.items()
    )
    dst_effects_df.union(src_effects_df).write.parquet(
        folders.join_path(model_folder, "effects")
    )


def predict(edges: DataFrame, model_folder: str) -> DataFrame:
    """Add a finite, non-negative `predicted_weight` column to rows with a `src` and a `dst`."""
    effects = snapshot(
        edges.sparkSession.read.parquet(folders.join_path(model_folder, "effects"))
    )
    effects_by_role = {
        role: effects.where(f"role = '{role}'").select(
            f"node AS {role}", f"effect AS {role}_effect"
        )
        for role in ("src", "dst")
    }
    log_weight_expr = f"{double(_load_global_stats(edges, model_folder)['level'])} + nvl(src_effect, 0) + nvl(dst_effect, 0)"
    return lookup_join(edges, effects_by_role, "left").selectExpr(
        *edges.columns,
        f"expm1(least(greatest({log_weight_expr}, 0), 709)) AS predicted_weight",
    )


def _aggregate_node_totals(residuals_df: DataFrame, role: str) -> Snapshot:
    return snapshot(
        residuals_df.groupBy(role).agg(
            expr("count(*) AS edges"), expr("sum(excess) AS excess")
        )
    )


def _build_adjacency_lists(
    residuals_df: DataFrame, role: str, other_role: str
) -> Snapshot:
    """Return `(<role>, partners)` with one neighbour per edge. High-degree nodes are split across several rows."""
    chunked_df = collect_chunked_lists(
        residuals_df.select(role, other_role), role, _PARTNERS_PER_ROW
    )
    return snapshot(chunked_df.selectExpr(role, f"entries.{other_role} AS partners"))


def _load_global_stats(edges: DataFrame, model_folder: str) -> dict[str, float]:
    return (
        edges.sparkSession.read.parquet(folders.join_path(model_folder, "overall"))
        .first()
        .asDict()
    )
