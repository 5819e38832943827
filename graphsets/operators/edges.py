"""Single-pass aggregations over an edge table `(edge_id, src, dst, weight)`.

All of them use map-side partial aggregation, so a high-degree node shuffles only one row per
task. Duplicate rows, parallel edges and self-loops are included unless documented otherwise.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.weights import FINITE_WEIGHT, HAS_ENDPOINTS, ROUTABLE_WEIGHT
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import collect_chunked_lists
from graphsets.plans.scratch import Snapshot


def routable(edges: DataFrame) -> DataFrame:
    """Return the edges valid for routing: non-null endpoints and a finite, non-negative weight."""
    return edges.where(f"{HAS_ENDPOINTS} AND {ROUTABLE_WEIGHT}")


def get_unroutable_edges(edges: DataFrame) -> DataFrame:
    """Return the edges rejected by `routable`, each with the first `reason` that applies."""
    reason_sql = f"""CASE WHEN NOT ({HAS_ENDPOINTS}) THEN 'null_endpoint'
                      WHEN weight IS NULL THEN 'null_weight'
                      WHEN NOT ({FINITE_WEIGHT}) THEN 'non_finite_weight'
                      WHEN weight < 0 THEN 'negative_weight' END"""
    return edges.selectExpr("*", f"{reason_sql} AS reason").where("reason IS NOT NULL")


def validate_weights(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, weight)` without nulls. A negative or non-finite weight fails the query.

    Path searches call this first so that invalid weights are never dropped silently. To filter
    them out instead, pass the edges through `routable`.
    """
    error_message_sql = (
        "format_string('edge %d->%d has the unusable weight %s', src, dst, weight)"
    )
    return edges.where(f"{HAS_ENDPOINTS} AND weight IS NOT NULL").selectExpr(
        "bigint(src)",
        "bigint(dst)",
        f"IF({ROUTABLE_WEIGHT}, double(weight), raise_error({error_message_sql})) AS weight",
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    swap_exprs = {"src": "dst AS src", "dst": "src AS dst"}
    return edges.selectExpr(
        *(swap_exprs.get(name, f"`{name}`") for name in edges.columns)
    )


def join_endpoint_values(
    df: DataFrame, nodes: Snapshot, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add `src_<column>` and `dst_<column>` from a table with one row per `node`, handling skewed keys."""
    lookups = {
        endpoint: nodes.select(
            f"node AS {endpoint}",
            *(f"{column} AS {endpoint}_{column}" for column in columns),
        )
        for endpoint in ("src", "dst")
    }
    return lookup_join(df, lookups, how)


def vertices(edges: DataFrame) -> DataFrame:
    """Return `(node)`: the distinct endpoints of edges whose `src` and `dst` are both non-null."""
    return (
        edges.where(HAS_ENDPOINTS)
        .selectExpr("explode(array(src, dst)) AS node")
        .distinct()
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges `(src, dst)` with `src <= dst`. Self-loops are kept."""
    endpoint_exprs = (
        "bigint(least(src, dst)) AS src",
        "bigint(greatest(src, dst)) AS dst",
    )
    return edges.where(HAS_ENDPOINTS).selectExpr(*endpoint_exprs).distinct()


def count_neighbours(undirected_edges: DataFrame) -> DataFrame:
    """Return `(node, neighbours)`: each node's degree in the output of `to_undirected`, excluding self-loops."""
    endpoints = undirected_edges.selectExpr(
        "explode(array(src, dst)) AS node", "src <> dst AS is_link"
    )
    return endpoints.groupBy("node").agg(expr("count_if(is_link) AS neighbours"))


def build_simple_graph(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, weight, edge_count)`, dropping self-loops and merging parallel edges by minimum weight."""
    return (
        validate_weights(edges)
        .where("src <> dst")
        .groupBy("src", "dst")
        .agg(expr("min(weight) AS weight"), expr("count(*) AS edge_count"))
    )


def summarize_in_weights(edges: DataFrame) -> DataFrame:
    """Return `(node, in_count, avg_weight)` over each node's incoming edges with a finite weight.

    Supports both batch and streaming DataFrames.
    """
    return (
        edges.where(f"dst IS NOT NULL AND {FINITE_WEIGHT}")
        .selectExpr("dst AS node", "weight")
        .groupBy("node")
        .agg(expr("count(*) AS in_count"), expr("avg(weight) AS avg_weight"))
    )


def avg_in_weight(edges: DataFrame) -> DataFrame:
    """Return `(node, avg_weight)`: the mean finite weight of incoming edges, for nodes that have any."""
    return summarize_in_weights(edges).drop("in_count")


def avg_out_weight(edges: DataFrame) -> DataFrame:
    """Return `(node, avg_weight)`: the mean finite weight of outgoing edges, for nodes that have any."""
    return avg_in_weight(edges.selectExpr("src AS dst", "weight"))


def sort_by_avg_out_weight(edges: DataFrame, ascending: bool = False) -> DataFrame:
    """Return `avg_out_weight` globally sorted by the mean, descending by default, with ties broken by node."""
    return avg_out_weight(edges).orderBy(
        ["avg_weight", "node"], ascending=[ascending, True]
    )


def node_weight_profile(edges: DataFrame) -> DataFrame:
    """Return `(node, in_count, avg_in_weight, out_count, avg_out_weight)` over finite weights.

    An edge is counted at each of its non-null endpoints. A node with no finite-weight edges gets
    zero counts and null means.
    """
    cleaned_edges = edges.selectExpr(
        "src", "dst", f"IF({FINITE_WEIGHT}, weight, NULL) AS weight"
    )
    return (
        _explode_endpoints(cleaned_edges, "weight")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("count(weight) FILTER (WHERE incoming) AS in_count"),
            expr("avg(weight) FILTER (WHERE incoming) AS avg_in_weight"),
            expr("count(weight) FILTER (WHERE NOT incoming) AS out_count"),
            expr("avg(weight) FILTER (WHERE NOT incoming) AS avg_out_weight"),
        )
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return `(node, in_degree, out_degree)`, ignoring edges with a null endpoint."""
    return (
        _explode_endpoints(edges.where(HAS_ENDPOINTS))
        .groupBy("node")
        .agg(
            expr("count_if(incoming) AS in_degree"),
            expr("count_if(NOT incoming) AS out_degree"),
        )
    )


def get_top_hub_nodes(node_degrees: DataFrame, count: int) -> list[int]:
    """Return the top `count` nodes from `compute_degrees`, ranked by the number of two-hop paths through them."""
    ranked = node_degrees.orderBy(expr("-double(in_degree) * out_degree"), "node")
    return [row.node for row in ranked.take(count)]


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return `(direction, degree, node_count)`: the number of nodes with each in-degree and out-degree."""
    return (
        compute_degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(expr("count(*) AS node_count"))
    )


def profile_in_edges(edges: DataFrame) -> DataFrame:
    """Return `(node, in_count, median_weight, p95_weight, distinct_sources)` using fixed-size sketches.

    The count is exact. The percentiles are actual weights with a rank error of at most 0.2% of the
    count, and the distinct source count has a standard error of 1.6%.
    """
    return (
        edges.where(f"{HAS_ENDPOINTS} AND {FINITE_WEIGHT}")
        .groupBy("dst")
        .agg(
            expr("count(*) AS in_count"),
            expr("percentile_approx(weight, array(0.5D, 0.95D), 500) AS percentiles"),
            expr("hll_sketch_estimate(hll_sketch_agg(src, 12)) AS distinct_sources"),
        )
        .selectExpr(
            "dst AS node",
            "in_count",
            "percentiles[0] AS median_weight",
            "percentiles[1] AS p95_weight",
            "distinct_sources",
        )
    )


def in_adjacency(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return `(node, chunk, in_edges)`: each node's sorted incoming `(src, weight)` entries, split into chunks.

    Chunking bounds the row size for high-degree nodes. Edges without a finite weight are excluded.
    """
    entries = edges.where(f"{HAS_ENDPOINTS} AND {FINITE_WEIGHT}").selectExpr(
        "dst AS node", "src", "weight"
    )
    return collect_chunked_lists(entries, "node", chunk_size).withColumnRenamed(
        "entries", "in_edges"
    )


def audit_edge_quality(edges: DataFrame) -> DataFrame:
    """Return a single row counting data quality issues that would bias means or break path searches.

    `repeated_rows` counts exact duplicates, `reused_ids` distinct rows sharing an `edge_id`, and
    `parallel_edges` distinct rows sharing `(src, dst)`. All three exclude the first occurrence.
    """
    quality_checks = {
        "total_rows": "true",
        "null_endpoints": f"NOT ({HAS_ENDPOINTS})",
        "null_weights": "weight IS NULL",
        "non_finite_weights": f"NOT ({FINITE_WEIGHT})",
        "negative_weights": f"{FINITE_WEIGHT} AND weight < 0",
        "zero_weights": "weight = 0",
        "self_loops": "src = dst",
    }
    distinct_rows = edges.groupBy("edge_id", "src", "dst", "weight").agg(
        expr("count(*) AS copies")
    )
    # Multiple distinct counts in one aggregation would duplicate every row, with all counters, once per count.
    count_dfs = (
        distinct_rows.selectExpr(
            *(
                f"sum(IF({condition}, copies, 0)) AS {name}"
                for name, condition in quality_checks.items()
            ),
            "count(*) AS different",
            f"count_if({HAS_ENDPOINTS}) AS with_ends",
        ),
        edges.select("edge_id").distinct().selectExpr("count(edge_id) AS ids"),
        edges.where(HAS_ENDPOINTS)
        .select("src", "dst")
        .distinct()
        .selectExpr("count(*) AS pairs"),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    ).selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in quality_checks),
        "nvl(sum(total_rows) - sum(different), 0) AS repeated_rows",
        "nvl(sum(different) - sum(ids), 0) AS reused_ids",
        "nvl(sum(with_ends) - sum(pairs), 0) AS parallel_edges",
    )


def _explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints_sql = "array(struct(dst AS node, true AS incoming), struct(src AS node, false AS incoming))"
    return edges.selectExpr(f"inline({endpoints_sql})", *extra_cols)
