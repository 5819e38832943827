"""Push-based PageRank with a per-node error bound.

Redistributing the score of dangling nodes only scales the result. Each node therefore starts with
one unit of mass and pushes the damped share of what it receives along its out-edges, and the totals
are normalized once at the end. No iteration needs a global sum, and nodes with a negligible residual
become inactive.

Most iterations are spent propagating a residual common to all nodes. On large graphs, it is subtracted
from every node's initial mass a few times, which again only scales the result, and messages are sent
in single precision while the sender retains the rounding error. The error bound is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from graphsets.functions.literals import double
from graphsets.functions.weights import HAS_ENDPOINTS
from graphsets.plans.network import OWN_LINK, Network, PropagationRule, saved_state
from graphsets.plans.scratch import Snapshot, make_reusable
from graphsets.plans.settings import IN_PLACE_LINKS

_HOPS_BEFORE_RECENTERING = (3, 3, 5, 6)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `(node, score)`, normalized to a mean of 1, with a relative error of at most `tolerance` per score.

    Edge weights are ignored. Every duplicate row, parallel edge and self-loop is counted.

    The bound holds because scores are linear in the initial mass: if no node's residual exceeds a
    small fraction of a unit, no score is off by more than that fraction.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("need 0 <= damping < 1 and a tolerance above 0")
    links = make_reusable(
        edges.where(HAS_ENDPOINTS).selectExpr(
            "bigint(src) AS node", "bigint(dst) AS neighbour"
        )
    )
    state = saved_state(_start(links, damping))
    is_large = links.count() >= max(1, IN_PLACE_LINKS(edges.sparkSession))
    with Network(links, in_place=is_large) as network:
        if is_large:
            # Residuals can have either sign, so a score and the mean can move in opposite directions.
            totals = _converge_with_recentering(
                network, state, tolerance / (2 + tolerance)
            )
        else:
            totals = network.settle(
                state, _build_push_rule("unsent * share", tolerance / (1 + tolerance))
            )
    raw_scores = totals.df.selectExpr("node", "received * gain AS score")
    mean = raw_scores.agg(avg("score")).first()[0]
    return raw_scores.select("node", (col("score") / (mean or 1.0)).alias("score"))


def _start(links: DataFrame, damping: float) -> DataFrame:
    """Build the initial state: one unit of mass per node, and the `share` of received mass pushed per out-edge."""
    endpoints = links.selectExpr(
        f"stack(2, node, true, {OWN_LINK}, neighbour, false, false) AS (node, leaves, returns)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count_if(leaves) AS exits"), expr("count_if(returns) AS loops")
    )
    # The mass recirculating through a node's self-loops is a geometric series, whose sum is the node's `gain`.
    gain = f"1 / (1 - {double(damping)} * loops / greatest(exits, 1))"
    share = f"IF(exits > 0, {double(damping)} * ({gain}) / exits, 0)"
    return degrees.selectExpr(
        "node",
        "1D AS received",
        "1D AS unsent",
        f"{share} AS share",
        f"{gain} AS gain",
        "true AS active",
    )


def _build_push_rule(amount_sql: str, epsilon: float) -> PropagationRule:
    """Build the rule by which each active node pushes the value of `amount_sql` along every out-edge."""
    residual = f"CASE WHEN NOT active THEN unsent WHEN share > 0 THEN (unsent * share - {amount_sql}) / share ELSE 0 END"
    return PropagationRule(
        offer=f"""IF({OWN_LINK}, received, {amount_sql}) AS received, IF({OWN_LINK}, {residual}, {amount_sql}) AS unsent,
                  IF({OWN_LINK}, share, NULL) AS share, IF({OWN_LINK}, gain, NULL) AS gain""",
        combine="sum(received) AS received, sum(unsent) AS unsent, max(share) AS share, max(gain) AS gain",
        changed=f"abs(sum(unsent)) > {double(epsilon)}",
        gather="sum(received), sum(received), NULL, NULL",
    )


def _converge_with_recentering(
    network: Network, state: Snapshot, epsilon: float
) -> Snapshot:
    """Iterate to convergence. Between early passes, subtract the mean residual from the initial mass and rescale."""
    rule = _build_push_rule("double(float(unsent * share))", epsilon)
    state_df = state.df
    for hops in _HOPS_BEFORE_RECENTERING:
        previous_state = state
        state = network.advance(state_df, rule, hops)
        previous_state.release()
        if not state.metrics["active"]:
            return state
        # Any offset below 1 is valid, but one close to 1 would amplify the residuals.
        offset = double(min(state.df.agg(avg("unsent")).first()[0], 0.5))
        recentered = {
            name: expr(f"({name} - {offset}) / (1 - {offset})")
            for name in ("received", "unsent")
        }
        state_df = state.df.withColumns(recentered).withColumn(
            "active", F.abs("unsent") > epsilon
        )
    return network.settle(state_df, rule)
