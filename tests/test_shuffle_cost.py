"""Tests for operator shuffle volume when tables are too large to broadcast."""

import random
from itertools import combinations

import pytest
from graphsets.jobs.resumable import ResumableRoutes
from graphsets.models import edge_weights
from graphsets.operators import distances, encoding, neighbourhoods, similarity
from graphsets.operators.blocking import Blocking
from graphsets.operators.set_index import SetIndex
from graphsets.operators.sets import postings
from graphsets.plans import scratch
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.network import Network
from tests.support import assert_rows_equal, make_df, make_sets_df, settings, work_done


@pytest.fixture
def small_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.graphsets.broadcastBytes": "8000",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        },
    ):
        yield


def test_frequent_tokens_are_encoded_without_a_shuffle(spark, small_broadcasts):
    postings_df = postings(
        make_sets_df(spark, {key: [*range(50), 100 + key // 2] for key in range(1000)})
    )
    vocabulary = encoding.build_vocabulary(postings_df, min_frequency=2)
    # Streaming jobs reuse one vocabulary across the scratch scopes of many micro-batches.
    with scratch.scratch_scope(spark):
        encoding.encode(postings_df, vocabulary)
    with work_done(spark) as metrics:
        classes = encoding.encode(postings_df, vocabulary).classes
    assert_rows_equal(
        classes.df.selectExpr("id", "copies", "size(codes)"),
        [(key, 2, 51) for key in range(0, 1000, 2)],
    )
    assert metrics["shuffled"] < 10_000


@pytest.mark.parametrize("colliding", [False, True])
def test_class_assignment_shuffles_sets_only_on_hash_collision(
    spark, small_broadcasts, monkeypatch, colliding
):
    rows = [
        (key, 200, random.Random(key // 2).sample(range(2**60), 200))
        for key in range(400)
    ]
    collection = encoding.EncodedCollection(
        make_df(spark, rows, "id BIGINT, size BIGINT, codes ARRAY<BIGINT>")
    )
    if colliding:
        monkeypatch.setattr(encoding, "_digest", lambda columns: "codes[0] % 50")
    with work_done(spark, with_bytes=True) as metrics:
        members = collection.members
    assert_rows_equal(members.df, [(key // 2 * 2, key) for key in range(400)])
    assert (metrics["shuffled_bytes"] > 100_000) == colliding


def make_ring_graph(spark, nodes=200, reach=20):
    """Build a directed ring in which each node has edges to the next `reach` nodes."""
    return (
        spark.range(nodes)
        .selectExpr("id AS src", f"explode(sequence(1, {reach})) AS step")
        .selectExpr("src", f"(src + step) % {nodes} AS dst", "1D AS weight")
    )


def test_sketches_do_not_propagate_around_cycles_in_largest_component(
    spark, monkeypatch
):
    original_advance = Network.advance
    sketch_hops = []

    def advance_spy(network, state, rule, hops):
        sketch_hops.append(hops * ("word0" in rule.offer))
        return original_advance(network, state, rule, hops)

    monkeypatch.setattr(Network, "advance", advance_spy)
    counts = {
        row.reachable
        for row in neighbourhoods.approx_reach_counts(make_ring_graph(spark)).collect()
    }
    assert len(counts) == 1 and 180 < min(counts) < 200 and sum(sketch_hops) == 3


@pytest.mark.parametrize("semi", [False, True])
def test_join_with_many_probe_keys_prunes_table_before_shuffle(
    spark, small_broadcasts, semi
):
    table_df = spark.range(-50_000, 50_000).selectExpr(
        "nullif(id, 1) AS key", "id AS value"
    )
    probe_keys = scratch.snapshot(
        spark.range(-500, 501).selectExpr("int(nullif(id, 500) * 100) AS key")
    )
    with work_done(spark) as metrics:
        actual = (
            lookup_join(table_df, {"key": probe_keys}, "left_semi")
            if semi
            else fan_out(probe_keys, table_df, "key")
        ).collect()
    assert_rows_equal(actual, [(key, key) for key in range(-50_000, 50_000, 100)])
    assert metrics["shuffled"] < 10_000


def make_broom_graph(spark, num_leaves=5000, handle=5):
    """Build a graph in which `num_leaves` nodes point to node 0 and a chain of `handle` negative ids leads to it."""
    nodes = spark.range(-handle, num_leaves + 1).where("id <> 0")
    return nodes.selectExpr("id AS src", "IF(id < 0, id + 1, 0) AS dst", "1D AS weight")


def test_wide_state_is_not_shuffled_once_few_nodes_are_active(spark, monkeypatch):
    original_advance = Network.advance
    advance_calls = []
    monkeypatch.setattr(
        Network,
        "advance",
        lambda *args: advance_calls.append(1) or original_advance(*args),
    )
    with settings(
        spark,
        {"spark.graphsets.sparseHopNodes": "8000", "spark.graphsets.hopsPerPass": "2"},
    ):
        vectors = distances.compute_distance_vectors(make_broom_graph(spark), range(6))
    expected = [(node, float(-node if node <= 0 else 1)) for node in range(-5, 5001)]
    assert_rows_equal(vectors.df.selectExpr("node", "distances[0]"), expected)
    assert len(advance_calls) == 1


def test_weight_training_does_not_shuffle_all_edges_per_iteration(spark, tmp_path):
    edges_df = make_ring_graph(spark, nodes=400, reach=80).selectExpr(
        "src", "dst", "expm1(src % 7 / 5 + dst DIV 100) AS weight"
    )

    def measure_training_shuffle(model_name, tolerance):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
            spark
        ) as metrics:
            edge_weights.train(edges_df, str(tmp_path / model_name), tolerance)
        return metrics["shuffled"]

    assert (
        0
        < measure_training_shuffle("fitted", 0.02)
        - measure_training_shuffle("two_steps", 1e9)
        < 16_000
    )
    predictions_df = edge_weights.predict(edges_df, str(tmp_path / "fitted"))
    assert (
        predictions_df.selectExpr(
            "avg(abs(log1p(weight) - log1p(predicted_weight)))"
        ).first()[0]
        < 0.05
    )


def test_resumable_search_does_not_shuffle_state_in_later_hops(spark, tmp_path):
    job = ResumableRoutes(
        spark, str(tmp_path / "state"), str(tmp_path / "routes"), target=0
    )
    with settings(spark, {"spark.graphsets.sparseHopNodes": "1000"}), work_done(
        spark
    ) as metrics:
        assert not job.run(make_broom_graph(spark, handle=9), max_hops=6)
    expected = [(node, float(-node if node <= 0 else 1)) for node in range(-6, 5001)]
    assert_rows_equal(job.state.read().select("node", "distance"), expected)
    assert metrics["shuffled"] < 45_000


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_large_sets_with_incidental_overlap_are_pruned_before_scoring(spark, threshold):
    rng = random.Random(1)
    records = {
        key: rng.sample(range(6000), rng.randint(150, 220)) for key in range(150)
    }
    # These sets are right at the threshold and lack the rarest tokens, so matching pairs share as few blocking keys as possible.
    records |= {key: list(range(10_000 + key, 10_400)) for key in range(200, 310, 5)}
    vocabulary, collection = encoding.encode_for_self_join(
        postings(make_sets_df(spark, records)), threshold
    )
    blocking = Blocking.within_one_collection(vocabulary.is_common, threshold)
    assert (
        similarity.generate_self_join_candidates(collection.classes, blocking).count()
        < 1000
    )

    token_sets = {key: set(tokens) for key, tokens in records.items()}
    scores = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(token_sets, 2)
    ]
    actual_df = similarity.similarity_join(make_sets_df(spark, records), threshold)
    assert_rows_equal(actual_df, [row for row in scores if row[2] >= threshold])


def test_matching_large_batch_does_not_shuffle_index_keys(spark, request, tmp_path):
    sets_df = spark.range(5000).selectExpr(
        "id", "sequence(20 * id, 20 * id + 19) AS tokens"
    )
    SetIndex.build(sets_df, 0.5).save(str(tmp_path))
    index = SetIndex.load(spark, str(tmp_path))
    batch_df = sets_df.where("id < 12").selectExpr("id", "tokens", "-1L AS own_id")
    request.getfixturevalue("small_broadcasts")
    with work_done(spark) as metrics:
        assert_rows_equal(
            index.best_matches(batch_df), [(key, 1, key, 1.0) for key in range(12)]
        )
    # The vocabulary has 100,000 rows and the index has 55,000 keys.
    assert metrics["shuffled"] < 120_000


def test_saving_index_does_not_shuffle_sets(spark, tmp_path):
    sets_df = spark.range(3000).selectExpr(
        "id", "sequence(9 * (id DIV 3), 9 * (id DIV 3) + 8) AS tokens"
    )
    index = SetIndex.build(sets_df, 0.5)
    with work_done(spark) as metrics:
        index.save(str(tmp_path))
    assert metrics["shuffled"] < 100
    matches_df = SetIndex.load(spark, str(tmp_path)).best_matches(
        sets_df.where("id < 2").selectExpr("*", "id AS own_id")
    )
    assert_rows_equal(matches_df, [(0, 2, 1, 1.0), (1, 2, 0, 1.0)])
