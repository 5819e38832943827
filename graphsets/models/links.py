"""Link prediction: suggest links that are likely missing from a graph.

Three kinds of rule are learned from the existing links, each with a confidence:

* overlap: the fraction of nodes linking to `via` that also link to its successor `dst`;
* reciprocity: the fraction of all links that have a reverse link;
* popularity: the fraction of all nodes that link to `dst`.

A pair's score is the highest confidence of any rule that applies to it. The top suggestions are
therefore exact without enumerating all two-hop paths, which would be quadratic at hubs: of a node's
rules ranked by confidence, a source needs at most the requested number of suggestions, plus the
rules whose destination it already links to.

A non-hub node's adjacency lists fit in one row, and its successors are shuffled once, as an array,
to its predecessors. Those arrays are used both to learn the rules and to apply them. Only hub links
are processed one per row. Hubs are detected by sampling, which affects how a link is processed but
never drops one.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.models.reports import write_report
from graphsets.operators.detours import find_detours
from graphsets.operators.edges import join_endpoint_values
from graphsets.plans.joins import lookup_join
from graphsets.plans.network import create_fixed_plan_session, bind_to_session
from graphsets.plans.numbering import top_n_per_group, with_offset
from graphsets.plans.scratch import (
    Snapshot,
    keep_only_result,
    measure,
    make_reusable,
    small_tasks,
    snapshot,
)
from graphsets.plans.settings import TILE_ROWS, get_task_count
from graphsets.sources import folders

# Pseudo-counts for additive smoothing of an overlap rule's confidence.
_PRIOR_HITS = 0.3
_PRIOR_TRIALS = 10

# Degree above which a node is a hub, and the corresponding number of occurrences in the sample.
_HUB_LINKS, _HUB_SAMPLE_HITS = 128, 12

_RULES_PER_BLOCK = 16

# Sentinel score for links that already exist.
_EXISTING_LINK_SCORE = "double('inf')"


def predict_links(
    edges: DataFrame, model_folder: str, count: int = 10, hold_out_every: int = 10
) -> DataFrame:
    """Run `suggest_links` on a training split and write a report of how many held-out links it recovers.

    A link is held out if its minimum `edge_id` is divisible by `hold_out_every`.
    """
    folders.require_absent(edges.sparkSession, model_folder)
    is_held_out = expr(f"min(edge_id) % {hold_out_every} = 0 AS held_out")
    links = snapshot(
        edges.where("src <> dst").groupBy("src", "dst").agg(is_held_out)
    ).df
    suggestions = suggest_links(links.where("NOT held_out"), count)
    held_out_links = snapshot(links.where("held_out").select("src", "dst"))
    recovered_links = lookup_join(
        suggestions.select("src", "dst"), {("src", "dst"): held_out_links}, "left_semi"
    )
    write_report(
        recovered_links.selectExpr(
            f"{held_out_links.rows}L AS held_out_links", "count(*) AS found_links"
        ),
        model_folder,
    )
    return suggestions


def suggest_links(edges: DataFrame, count: int = 10) -> DataFrame:
    """Return `(src, dst, score)` for each node's `count` highest-scoring links that are not in the graph."""
    spark = edges.sparkSession

    def build_suggestions() -> DataFrame:
        graph = _Graph(edges)
        cleanup.callback(graph.onward.persist().unpersist)
        return _select_top_candidates(
            graph,
            _get_overlap_candidates(graph, count)
            + _get_reciprocal_candidates(graph, count)
            + _get_popularity_candidates(graph, count),
            count,
        )

    with small_tasks(spark), ExitStack() as cleanup:
        return keep_only_result(spark, build_suggestions).df


class _Graph:
    """The deduplicated links of a graph, excluding self-loops, with hubs stored separately.

    `lists` holds each non-hub node's adjacency lists: its successors (`outs`), the hubs among them
    (`hub_outs`), and its non-hub and hub predecessors (`plain_ins`, `hub_ins`). `from_hubs` and
    `into_hubs` hold one row per link. `onward` is partitioned by non-hub `src` and holds the `outs`
    of every non-hub `via` that `src` links to, plus its own `outs` in the row where `via = src`.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        links = measure(make_reusable(edges.where("src <> dst").select("src", "dst")))
        self.tasks = get_task_count(spark, 2 * links.rows)
        flagged_links = join_endpoint_values(
            links.df, _hubs(links.df), "hub", how="left"
        ).fillna(False)
        self.from_hubs = snapshot(
            flagged_links.where("src_hub").select("src", "dst").distinct()
        )
        self.into_hubs = snapshot(
            flagged_links.where("dst_hub").select("src", "dst", "src_hub").distinct()
        )
        endpoints_sql = "stack(2, src, src_hub, dst, dst_hub, true, dst, dst_hub, src, src_hub, false)"
        neighbor_filters = {
            "outs": "leaves",
            "hub_outs": "leaves AND other_hub",
            "plain_ins": "NOT leaves AND NOT other_hub",
            "hub_ins": "NOT leaves AND other_hub",
        }
        self.lists = snapshot(
            flagged_links.selectExpr(
                f"{endpoints_sql} AS (node, hub, other, other_hub, leaves)"
            )
            .where("NOT hub")
            .repartition(self.tasks, "node")
            .groupBy("node")
            .agg(
                *(
                    expr(f"collect_set(IF({condition}, other, NULL)) AS {name}")
                    for name, condition in neighbor_filters.items()
                )
            )
            .selectExpr("*", "bigint(size(plain_ins) + size(hub_ins)) AS in_degree"),
            links="nvl(sum(size(outs)), 0)",
            answered="nvl(sum(size(array_intersect(outs, plain_ins || hub_ins))), 0)",
        )
        hub_endpoints = self.into_hubs.df.selectExpr(
            "dst AS node", "true AS enters"
        ).union(self.from_hubs.df.selectExpr("src", "false"))
        degree_aggs = expr("count_if(enters) AS in_degree"), expr(
            "count_if(NOT enters) AS out_degree"
        )
        self.hubs = snapshot(hub_endpoints.groupBy("node").agg(*degree_aggs))
        successor_lists = self.lists.df.where("size(outs) > 0").selectExpr(
            "explode(array_append(plain_ins, node)) AS src",
            "node AS via",
            "in_degree",
            "outs",
        )
        self.onward = bind_to_session(
            create_fixed_plan_session(spark, self.tasks), successor_lists
        ).repartition(self.tasks, "src")


def _hubs(links: DataFrame) -> Snapshot:
    degree_threshold = min(_HUB_LINKS, 2 * TILE_ROWS(links.sparkSession))
    fraction = min(1.0, _HUB_SAMPLE_HITS / degree_threshold)
    sampled_degrees = (
        links.sample(fraction, seed=1)
        .selectExpr("explode(array(src, dst)) AS node")
        .groupBy("node")
        .count()
    )
    return snapshot(
        sampled_degrees.where(f"count > {fraction * degree_threshold}").selectExpr(
            "node", "true AS hub"
        )
    )


def _select_top_candidates(
    graph: _Graph, candidate_dfs: list[DataFrame], count: int
) -> DataFrame:
    """Select each source's top links from the `(src, src_hub, offers)` DataFrames and the paths in `onward`.

    `onward` is already partitioned by `src` and is not shuffled again.
    """

    def select_top_per_source(scored_links: DataFrame) -> DataFrame:
        max_scores = (
            scored_links.where("src <> dst")
            .groupBy("src", "dst")
            .agg(expr("max(score) AS score"))
        )
        return top_n_per_group(
            max_scores.where(f"score < {_EXISTING_LINK_SCORE}"),
            "src",
            "score DESC, dst",
            count,
        ).drop("place")

    candidates = reduce(DataFrame.unionByName, candidate_dfs)
    default_score_sql = (
        f"IF(via = src, {_EXISTING_LINK_SCORE}, {_smoothed_hit_rate('0')}) AS score"
    )
    two_hop_candidates = graph.onward.selectExpr(
        "src", "explode(outs) AS dst", default_score_sql
    )
    non_hub_candidates = (
        candidates.where("NOT src_hub")
        .repartition(graph.tasks, "src")
        .selectExpr("src", "inline(offers)")
    )
    hub_candidates = candidates.where("src_hub").selectExpr("src", "inline(offers)")
    hub_suggestions = snapshot(
        select_top_per_source(
            hub_candidates.union(
                graph.from_hubs.df.selectExpr("src", "dst", _EXISTING_LINK_SCORE)
            )
        )
    )
    return select_top_per_source(two_hop_candidates.union(non_hub_candidates)).union(
        hub_suggestions.df
    )


def _smoothed_hit_rate(hits_sql: str) -> str:
    return f"({hits_sql} + {double(_PRIOR_HITS)}) / (in_degree + {_PRIOR_TRIALS})"


def _build_candidate_array(array_sql: str, dst_sql: str, score_sql: str) -> str:
    """Return SQL that maps each `item` of an array to a `(dst, score)` candidate, aliased as `offers`."""
    return f"transform({array_sql}, item -> struct({dst_sql} AS dst, {score_sql} AS score)) AS offers"


def _get_overlap_candidates(graph: _Graph, count: int) -> list[DataFrame]:
    """Return the candidates from overlap rules.

    A detour (`src -> via -> dst` where `src -> dst` also exists) counts as a hit for the rule
    `(via, dst)`, and shows that `src` already has the link that this rule would suggest.
    """
    return [
        *_get_candidates_via_non_hubs(graph),
        _get_candidates_via_hubs(graph, count),
    ]


def _get_candidates_via_non_hubs(graph: _Graph) -> list[DataFrame]:
    """Apply the rules of non-hub nodes: those with hits to all predecessors, and every rule to hub predecessors."""
    own_successors = graph.onward.where("via = src").selectExpr("src", "outs AS own")
    non_hub_paths = graph.onward.where("via <> src").join(
        own_successors.hint("merge"), "src"
    )
    hub_paths = graph.lists.df.selectExpr(
        "explode(hub_ins) AS src", "node AS via", "in_degree", "outs"
    )
    exploded_hub_paths = hub_paths.selectExpr("src", "via", "explode(outs) AS dst")
    supported_rules = snapshot(
        non_hub_paths.selectExpr("via", "explode(array_intersect(own, outs)) AS dst")
        .union(
            lookup_join(
                exploded_hub_paths, {("src", "dst"): graph.from_hubs}, "left_semi"
            ).select("via", "dst")
        )
        .repartition(graph.tasks, "via")
        .groupBy("via", "dst")
        .agg(expr("count(*) AS hits"))
        .groupBy("via")
        .agg(expr("collect_list(struct(dst, hits)) AS rules")),
        graph.lists.df.sparkSession,
    )
    predecessors = graph.lists.select(
        "node AS via", "in_degree", "plain_ins", "hub_ins"
    )
    supported_candidates = (
        lookup_join(predecessors, {"via": supported_rules})
        .selectExpr(
            "plain_ins",
            "hub_ins",
            _build_candidate_array(
                "rules", "item.dst", _smoothed_hit_rate("item.hits")
            ),
        )
        .selectExpr(
            "posexplode(hub_ins || plain_ins) AS (place, src)",
            "size(hub_ins) AS hubs",
            "offers",
        )
        .selectExpr("src", "place < hubs AS src_hub", "offers")
    )
    return [
        supported_candidates,
        hub_paths.selectExpr(
            "src",
            "true AS src_hub",
            _build_candidate_array("outs", "item", _smoothed_hit_rate("0")),
        ),
    ]


def _get_candidates_via_hubs(graph: _Graph, count: int) -> DataFrame:
    """Apply each hub's top-ranked rules to its predecessors, limited to as many as each predecessor can need."""
    second_hops = graph.from_hubs.select("src AS via", "dst")
    links_to_hubs = graph.lists.df.selectExpr(
        "node AS src", "explode(hub_outs) AS via", "outs"
    )
    detours = snapshot(
        lookup_join(
            links_to_hubs.selectExpr("src", "via", "explode(outs) AS dst"),
            {("via", "dst"): second_hops},
            "left_semi",
        )
        .select("src", "via", "dst")
        .union(
            find_detours(graph.from_hubs.keys("src", "dst", "1D AS weight")).select(
                "src", "via", "dst"
            )
        )
    ).df
    unranked_rules = (
        second_hops.df.selectExpr("via", "dst", "0 AS hits")
        .union(detours.selectExpr("via", "dst", "1"))
        .groupBy("via", "dst")
        .agg(expr("-sum(hits) AS rank"))
    )
    rule_blocks = _group_into_blocks(
        with_offset(snapshot(unranked_rules).df, order=["rank", "dst"], within=["via"]),
        "via",
    )
    first_hops = (
        graph.into_hubs.df.selectExpr("src", "dst AS via", "src_hub", "0 AS followed")
        .union(detours.selectExpr("src", "via", "false", "1"))
        .groupBy("src", "via")
        .agg(expr("max(src_hub) AS src_hub"), expr(f"{count} + sum(followed) AS last"))
    )
    blocks_with_degree = lookup_join(
        rule_blocks, {"via": graph.hubs.select("node AS via", "in_degree")}
    )
    candidate_blocks = snapshot(
        blocks_with_degree.selectExpr(
            "via",
            "block",
            _build_candidate_array(
                "rules", "item.dst", _smoothed_hit_rate("-item.rank")
            ),
        )
    )
    return lookup_join(
        _explode_required_blocks(first_hops), {("via", "block"): candidate_blocks}
    ).select("src", "src_hub", "offers")


def _get_reciprocal_candidates(graph: _Graph, count: int) -> list[DataFrame]:
    reversed_hub_links = graph.into_hubs.select("dst AS src", "src AS dst")
    reciprocated_count = (
        graph.lists.metrics["answered"]
        + lookup_join(
            reversed_hub_links, {("src", "dst"): graph.from_hubs}, "left_semi"
        ).count()
    )
    score_sql = double(
        reciprocated_count / max(graph.lists.metrics["links"] + graph.from_hubs.rows, 1)
    )
    unreciprocated_sql = f"slice(sort_array(array_except(plain_ins || hub_ins, outs)), 1, {max(count, 0)})"
    return [
        graph.lists.df.selectExpr(
            "node AS src",
            "false AS src_hub",
            _build_candidate_array(unreciprocated_sql, "item", score_sql),
        ),
        reversed_hub_links.df.selectExpr(
            "src",
            "true AS src_hub",
            f"array(struct(dst, {score_sql} AS score)) AS offers",
        ),
    ]


def _get_popularity_candidates(graph: _Graph, count: int) -> list[DataFrame]:
    non_hubs = graph.lists.df.selectExpr("node", "in_degree", "size(outs)", "false")
    nodes = measure(
        graph.hubs.df.selectExpr("*", "true AS src_hub").union(non_hubs),
        most="nvl(max(out_degree), 0)",
    )
    destinations = nodes.df.where("in_degree > 0").selectExpr(
        "node AS dst", "-in_degree AS rank"
    )
    rule_blocks = _group_into_blocks(
        with_offset(destinations, order=["rank", "dst"]).where(
            f"offset <= {count + nodes.metrics['most']}"
        )
    )
    candidate_blocks = snapshot(
        rule_blocks.selectExpr(
            "block",
            _build_candidate_array(
                "rules", "item.dst", f"-item.rank / {max(nodes.rows, 1)}"
            ),
        )
    )
    required_blocks = _explode_required_blocks(
        nodes.df.selectExpr("node AS src", "src_hub", f"{count} + out_degree AS last")
    )
    return [
        lookup_join(required_blocks, {"block": candidate_blocks}).select(
            "src", "src_hub", "offers"
        )
    ]


def _group_into_blocks(ranked_rules: DataFrame, *group_cols: str) -> DataFrame:
    """Collect rules with consecutive offsets into one `rules` array per numbered `block`."""
    grouped = ranked_rules.groupBy(
        *group_cols, expr(f"offset DIV {_RULES_PER_BLOCK} AS block")
    )
    return grouped.agg(expr("collect_list(struct(dst, rank)) AS rules"))


def _explode_required_blocks(df: DataFrame, stride: int = 10_000) -> DataFrame:
    """Replicate each row for every `block` up to the one containing its `last` offset.

    Explodes in two stages to keep the intermediate arrays small.
    """
    last_block_sql = f"greatest(last, 0) DIV {_RULES_PER_BLOCK}"
    range_starts = df.selectExpr(
        "*", f"explode(sequence(0L, {last_block_sql}, {stride}L)) AS start"
    )
    return range_starts.selectExpr(
        *df.columns,
        f"explode(sequence(start, least(start + {stride - 1}, {last_block_sql}))) AS block",
    )
