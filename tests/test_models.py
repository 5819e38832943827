"""Tests for model accuracy on held-out data and for leakage of that data into training."""

import math
import random
from collections import defaultdict
from itertools import permutations
from statistics import fmean

import numpy as np
import pytest

from graphsets.models import edge_weights, links, matching
from graphsets.sources.datasets import read_table
from tests.support import (
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    random_edges,
    collect_rows,
    make_sets_df,
)

REVIEWS_SCHEMA = "review_id BIGINT, id_a BIGINT, id_b BIGINT, is_match BOOLEAN"


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target_label]
        for target_label in (True, False)
    )
    return fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)


def test_classifier_ignores_held_out_labels_and_runs_without_training_labels(
    spark, tmp_path
):
    records_df = make_sets_df(spark, {5: [1, 2, 3], 6: [2, 3, None], 7: None})
    results = []
    for label in (True, False):
        reviews_df = make_df(
            spark,
            [
                (1, 5, 6, label),
                (2, 6, 5, None),
                (3, 7, 7, None),
                (4, 6, 99, True),
                (5, None, 6, True),
            ],
            REVIEWS_SCHEMA,
        )
        results.append(
            sorted(
                collect_rows(
                    matching.classify_matches(
                        reviews_df, records_df, str(tmp_path / str(label))
                    )
                )
            )
        )

    assert results[0] == results[1]
    review_ids, held_out, probabilities = zip(*results[0])
    assert (review_ids, held_out) == ((1, 2, 3), (True, True, False))
    assert 1 >= probabilities[0] == probabilities[1] > probabilities[2] >= 0


def test_weight_model_ignores_held_out_weights_and_handles_unseen_nodes(
    spark, tmp_path
):
    results = []
    for held_out_weight in (1.0, 500.0):
        edges_df = make_edges_df(
            spark,
            [
                (1, 2, held_out_weight),
                (1, 2, 3.0),
                (2, 3, 1e308),
                (8, 9, NAN),
                (None, 2, None),
            ],
        )
        results.append(
            collect_rows(
                edge_weights.impute_weights(
                    edges_df, str(tmp_path / str(held_out_weight))
                )
            )
        )
    assert_rows_equal(results[0], results[1])
    assert sorted(row[:3] for row in results[0]) == [(0, 1, 2), (3, 8, 9)]
    assert all(0 <= row[3] < math.inf for row in results[0])


def test_weight_model_converges_to_least_squares_effects(spark, tmp_path):
    # Each source links only to similar destinations, so their effects cannot be separated in a few iterations.
    edges = [
        (src, dst, math.expm1(0.4 * src + 0.1 * dst))
        for src in range(6)
        for dst in (src, src + 1)
    ] * 2
    edge_weights.train(make_edges_df(spark, edges), str(tmp_path), tolerance=1e-4)
    design_matrix = np.array(
        [np.eye(13)[src] + np.eye(13)[6 + dst] for src, dst, _ in edges]
    )
    log_weights = np.log1p([weight for *_, weight in edges])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(13),
        design_matrix.T @ (log_weights - log_weights.mean()),
    )
    effects_df = spark.read.parquet(str(tmp_path / "effects")).orderBy(
        ["role", "node"], ascending=[False, True]
    )
    assert [row.effect for row in effects_df.collect()] == pytest.approx(
        expected, abs=0.02
    )


def test_suggestions_match_brute_force_top_k(spark, as_if_large):
    edges = random_edges(1, nodes=25, count=130)
    arcs = {(src, dst) for src, dst, _ in edges if src != dst}
    nodes = {node for arc in arcs for node in arc}
    predecessors = {node: {src for src, dst in arcs if dst == node} for node in nodes}
    reciprocity = sum((dst, src) in arcs for src, dst in arcs) / len(arcs)
    scores = defaultdict(dict)
    for src, dst in set(permutations(nodes, 2)) - arcs:
        overlap_scores = [
            (len(predecessors[via] & predecessors[dst]) + 0.3)
            / (len(predecessors[via]) + 10)
            for via in predecessors[dst]
            if (src, via) in arcs
        ]
        scores[src][dst] = max(
            len(predecessors[dst]) / len(nodes),
            reciprocity * ((dst, src) in arcs),
            *overlap_scores
        )

    suggestions = collect_rows(
        links.suggest_links(make_edges_df(spark, [*edges, (None, 1, 1.0)]), count=3)
    )
    assert all(
        score == pytest.approx(scores[src][dst]) for src, dst, score in suggestions
    )
    assert_rows_equal(
        [(src, score) for src, _, score in suggestions],
        [(src, score) for src in nodes for score in sorted(scores[src].values())[-3:]],
    )
