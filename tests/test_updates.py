"""Tests for persisted tables: commits, merges, incremental refreshes and resumable runs."""

import random

import pytest

from graphsets.cli import main
from graphsets.jobs.edge_store import EdgeStore
from graphsets.jobs.merges import UpsertTable
from graphsets.jobs.refreshes import (
    MaterializedDistances,
    MaterializedMeans,
    MaterializedPairs,
)
from graphsets.jobs.resumable import ResumableRoutes
from graphsets.plans.scratch import snapshot
from graphsets.queries.common import read_routable_edges
from graphsets.sources import folders, tables
from graphsets.sources.datasets import EDGES_SCHEMA, SCHEMAS, SET_RECORDS_SCHEMA
from graphsets.sources.tables import Table
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    timestamp_at_minute,
    random_edges,
    settings,
    work_done,
)

VALUES_SCHEMA = "key BIGINT, value STRING"


def make_change_feed(spark, dataset_name, changes):
    """Build a change feed from `(change_id, minute, key, *values)` tuples; a tuple without values is a delete."""
    num_value_columns = len(SCHEMAS[dataset_name].split(",")) - 5
    rows = [
        (
            change_id,
            "upsert" if values else "delete",
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            key,
            *(values or [None] * num_value_columns),
        )
        for change_id, minute, key, *values in changes
    ]
    return make_df(spark, rows, SCHEMAS[dataset_name])


def test_failed_write_leaves_last_committed_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), VALUES_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.replace(make_df(spark, [(1, "kept")], VALUES_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr(
                "id AS key", "IF(id = 8, raise_error('stopped'), 'lost') AS value"
            )
        )
    make_df(spark, [(2, "no marker")], VALUES_SCHEMA).write.parquet(
        str(tmp_path / "0000000002-full-batches0-ffff")
    )

    assert_rows_equal(table.read(), [(1, "kept")])
    table.add(make_df(spark, [(3, "added")], VALUES_SCHEMA))
    assert_rows_equal(table.read(), [(1, "kept"), (3, "added")])


def test_upserts_are_compacted_and_idempotent_per_batch_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_PARTS", 2)
    table = Table(spark, str(tmp_path), VALUES_SCHEMA, keys=["key"])
    for batch_id in range(6):
        table.add(
            make_df(spark, [(-1, f"v{batch_id}"), (batch_id, "own")], VALUES_SCHEMA),
            batch_id,
        )
        table.add(make_df(spark, [(-1, "repeated")], VALUES_SCHEMA), batch_id)
    assert_rows_equal(table.read(), [(-1, "v5"), *((key, "own") for key in range(6))])
    assert len(list(tmp_path.iterdir())) < 6


def test_repeated_appends_keep_commit_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MOST_PARTS", 3)
    table = Table(spark, str(tmp_path), VALUES_SCHEMA)
    table.replace(make_df(spark, [(0, "row")], VALUES_SCHEMA))
    for key in range(1, 11):
        table.add(make_df(spark, [(key // 2, "row")], VALUES_SCHEMA))
    expected = [(key // 2, "row") for key in range(11)]
    assert_rows_equal(table.read(), expected)
    assert len(list(tmp_path.iterdir())) == 3
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(
    spark, tmp_path, as_if_large
):
    table = UpsertTable(spark, str(tmp_path), EDGES_SCHEMA, "edge_id")
    table.start(
        make_df(
            spark,
            [(1, 1, 2, 1.0)] * 8
            + [(1, 5, 6, 1.0), (2, 2, 3, 1.0)]
            + [(3, None, 4, NAN)] * 2,
            EDGES_SCHEMA,
        )
    )
    newer_changes = make_change_feed(
        spark,
        "edge_changes",
        [(10, 5, 1, 7, 8, None), (11, 5, 2), (12, 5, 9), (13, 5, 4)],
    )
    late_changes = make_change_feed(
        spark, "edge_changes", [(20, 4, 1), (9, 5, 2, 0, 0, 0.0), (21, 5, 4, 4, 4, 4.0)]
    )
    for batch in (newer_changes, late_changes, newer_changes):
        table.merge(batch)
    assert_rows_equal(
        table.read(),
        [(1, 7, 8, None), (3, None, 4, NAN), (3, None, 4, NAN), (4, 4, 4, 4.0)],
    )


def test_means_refresh_applies_edge_updates_and_deletes(spark, tmp_path):
    edges = make_edges_df(
        spark, [(0, 1, 2.0), (0, 1, 1e300), (0, 2, 5.0), (0, 3, 6.0), (None, 4, -1.0)]
    )
    changes = make_change_feed(
        spark,
        "edge_changes",
        [(1, 0, 1), (2, 0, 2, 0, 3, 2.0), (3, 0, 77, None, 5, 1.0)],
    )
    means = MaterializedMeans(spark, str(tmp_path))
    means.build(edges)
    for _ in range(2):
        means.refresh(changes)
        assert_rows_equal(
            means.read(), [(1, 1, 2.0), (3, 2, 4.0), (4, 1, -1.0), (5, 1, 1.0)]
        )
    newer_and_stale_changes = make_change_feed(
        spark, "edge_changes", [(4, 1, 2, 0, 4, 3.0), (0, 0, 1, 0, 9, 9.0)]
    )
    MaterializedMeans(spark, str(tmp_path)).refresh(newer_and_stale_changes)
    assert_rows_equal(
        means.read(), [(1, 1, 2.0), (3, 1, 6.0), (4, 2, 1.0), (5, 1, 1.0)]
    )


def test_refresh_reports_decreased_increased_added_and_removed_distances(
    spark, tmp_path
):
    edges = make_edges_df(spark, [(1, 0, 5.0), (2, 0, 1.0), (3, 0, 1.0), (2, 1, 1.0)])
    changes = make_change_feed(
        spark,
        "edge_changes",
        [(1, 0, 0, 1, 0, 2.0), (2, 0, 1), (3, 0, 2, 3, 0, -1.0), (4, 0, 9, 4, 2, 1.0)],
    )
    distances = MaterializedDistances(spark, str(tmp_path), target=0)
    distances.build(edges)
    expected_diff = [
        (0, 0.0, 0.0),
        (1, 5.0, 2.0),
        (2, 1.0, 3.0),
        (3, 1.0, None),
        (4, None, 4.0),
    ]
    assert_rows_equal(distances.refresh(changes), expected_diff)
    assert_rows_equal(
        distances.refresh(changes),
        [(node, new, new) for node, _, new in expected_diff if new is not None],
    )


def test_distances_match_brute_force_after_random_out_of_order_batches(spark, tmp_path):
    rng = random.Random(1)
    initial_edges = random_edges(2)
    # The first edge is stored twice with the same edge ID.
    edges_by_id = {
        key: [edge] * (1 + (key == 0)) for key, edge in enumerate(initial_edges)
    }
    latest_versions = {}
    distances = MaterializedDistances(spark, str(tmp_path), target=0)
    distances.build(
        make_df(
            spark,
            [(key, *edge) for key, copies in edges_by_id.items() for edge in copies],
            EDGES_SCHEMA,
        )
    )
    for batch_index, ratio in enumerate(["1", "1000", "1"]):
        keys = [0, *rng.sample(range(1, 24), 12)]
        changes = [
            (
                99 * batch_index + key,
                rng.randrange(9),
                key,
                *rng.choice([(), rng.choice(initial_edges)]),
            )
            for key in keys
        ]
        with settings(spark, {"spark.graphsets.sparseHopRatio": ratio}):
            distances.refresh(make_change_feed(spark, "edge_changes", changes))
        for change_id, minute, key, *edge in changes:
            if (minute, change_id) > latest_versions.get(key, (-1, 0)):
                edges_by_id[key], latest_versions[key] = [tuple(edge)] * bool(edge), (
                    minute,
                    change_id,
                )
        assert_rows_equal(
            distances.read(),
            brute_force.distances_to(sum(edges_by_id.values(), []), 0).items(),
        )


def test_refresh_after_compaction_updates_distances_and_ignores_stale_changes(
    spark, tmp_path
):
    distances = MaterializedDistances(spark, str(tmp_path), target=0)
    distances.build(
        make_edges_df(spark, [(1, 0, 5.0), (2, 1, 1.0), (3, 0, 1.0), (2, 0, 9.0)])
    )
    distances.refresh(
        make_change_feed(spark, "edge_changes", [(1, 5, 0, 1, 0, 2.0), (2, 5, 2)])
    )
    distances.compact()
    assert_rows_equal(distances.read(), [(0, 0.0), (1, 2.0), (2, 3.0)])
    with settings(spark, {"spark.graphsets.sparseHopRatio": "1"}):
        distances.refresh(
            make_change_feed(spark, "edge_changes", [(3, 1, 2, 3, 0, 1.0), (4, 6, 1)])
        )
    assert_rows_equal(distances.read(), [(0, 0.0), (1, 2.0), (2, 9.0)])


def test_edge_store_recovers_from_compaction_interrupted_between_layouts(
    spark, tmp_path
):
    store = EdgeStore(spark, str(tmp_path))
    duplicate_edge = (0, 1, 2, 1.0)
    unweighted_edge = (3, 2, None, None)
    store.start(
        make_df(
            spark,
            [
                duplicate_edge,
                duplicate_edge,
                (1, 2, 3, 1.0),
                (2, 3, 2, 1.0),
                unweighted_edge,
            ],
            EDGES_SCHEMA,
        )
    )
    with store.merging(
        make_change_feed(
            spark,
            "edge_changes",
            [(1, 0, 1, 2, 4, 7.0), (2, 0, 2), (3, 0, 4, 5, 2, 1.0)],
        )
    ):
        pass
    interrupted_store = EdgeStore(spark, str(tmp_path))
    del interrupted_store.layouts["dst"]
    interrupted_store.compact()
    assert store.unfolded("src").isEmpty() and not store.unfolded("dst").isEmpty()

    expected_edges = [duplicate_edge, duplicate_edge, (1, 2, 4, 7.0), unweighted_edge]
    node_df = snapshot(spark.range(2, 3))
    with store.merging(
        make_change_feed(spark, "edge_changes", [(4, 1, 4)])
    ) as revision:
        assert_rows_equal(revision.table, expected_edges)
        assert_rows_equal(revision.removed, [(4, 5, 2, 1.0)])
        assert_rows_equal(
            revision.rows_with("dst", node_df.select("id AS dst")),
            [(*duplicate_edge, 2)],
        )
        assert_rows_equal(
            revision.rows_with("src", node_df.select("id AS src")),
            [(1, 2, 4, 7.0, 1), (*unweighted_edge, 1)],
        )
    store.compact()
    for endpoint, layout in store.layouts.items():
        assert_rows_equal(layout.read(), expected_edges)
        assert store.unfolded(endpoint).isEmpty()


def test_small_refresh_avoids_full_rewrite_and_shuffle_with_auto_broadcast_disabled(
    spark, tmp_path
):
    distances = MaterializedDistances(spark, str(tmp_path), target=0)
    distances.build(
        spark.range(1, 30_000).selectExpr(
            "id AS edge_id", "id AS src", "id DIV 8 AS dst", "1D AS weight"
        )
    )
    changes = make_change_feed(
        spark, "edge_changes", [(key, 0, key, key, 0, 1.0) for key in range(3000, 3010)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        diff = distances.refresh(changes)
    expected = [(node, 4.0, 1.0) for node in range(3000, 3010)] + [
        (node, 5.0, 2.0) for node in range(24_000, 24_080)
    ]
    assert_rows_equal(
        diff.where("old_distance IS DISTINCT FROM new_distance"), expected
    )
    assert 0 < metrics["written"] < 3000 and 0 < metrics["shuffled"] < 6000


def test_pairs_are_added_removed_and_rescored(spark, tmp_path):
    initial_sets = {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [7], 5: [7], 6: [8], 7: [8]}
    changes = make_change_feed(
        spark,
        "set_changes",
        [(1, 0, 3, [1, 2, 3, 4]), (2, 0, 5), (3, 0, 8, [7, 9]), (4, 0, 7, [8, 8])],
    )
    records = make_df(spark, initial_sets.items(), SET_RECORDS_SCHEMA)
    pairs = MaterializedPairs(spark, str(tmp_path), 0.5)
    pairs.build(records)

    assert_rows_equal(
        pairs.refresh(changes),
        [
            (1, 3, "rescored", 2 / 3, 0.5),
            (2, 3, "rescored", 2 / 3, 0.5),
            (4, 5, "removed", 1.0, None),
            (4, 8, "added", None, 0.5),
        ],
    )
    assert_rows_equal(pairs.refresh(changes), [])
    assert_rows_equal(
        pairs.read(),
        brute_force.similar_pairs(
            initial_sets | {3: [1, 2, 3, 4], 5: None, 8: [7, 9]}, 0.5
        ),
    )

    MaterializedPairs(spark, str(tmp_path), 0.5).refresh(
        make_change_feed(
            spark, "set_changes", [(5, 1, 3, [9]), (6, 1, 9, [1, 2, 3, 4])]
        )
    )
    assert_rows_equal(
        pairs.read(),
        brute_force.similar_pairs(
            initial_sets | {3: [9], 5: None, 8: [7, 9], 9: [1, 2, 3, 4]}, 0.5
        ),
    )


def test_single_record_refresh_processes_few_rows(spark, tmp_path):
    pairs = MaterializedPairs(spark, str(tmp_path), 0.5)
    pairs.build(
        spark.range(20_000).selectExpr(
            "id AS record_id", "sequence(3 * id, 3 * id + 4) AS tokens"
        )
    )
    with work_done(spark) as metrics:
        diff = pairs.refresh(
            make_change_feed(spark, "set_changes", [(1, 0, -1, [30, 31, 32, 33])])
        )
    assert_rows_equal(diff, [(-1, 10, "added", None, 0.8)])
    assert 0 < metrics.total() < 200


def test_token_reordering_preserves_pairs_and_drops_stale_index_keys(spark, tmp_path):
    initial_sets = {key: [key, key + 1, key + 2] for key in range(30)}
    updated_sets = (
        initial_sets
        | {key: None for key in range(10)}
        | {key: [-1, key, key + 1, key + 2] for key in range(20, 40)}
    )
    changes = [
        (key, 0, key, *[tokens] * bool(tokens))
        for key, tokens in updated_sets.items()
        if tokens != initial_sets.get(key)
    ]
    with settings(spark, {"spark.graphsets.commonTokenSets": "8"}):
        pairs = MaterializedPairs(spark, str(tmp_path), 0.5)
        pairs.build(make_df(spark, initial_sets.items(), SET_RECORDS_SCHEMA))
        pairs.refresh(make_change_feed(spark, "set_changes", changes))
        pairs.refresh(
            make_change_feed(
                spark,
                "set_changes",
                [(99, 1, 99, [-1, 15, 16, 17]), (98, 1, 98, [-1, 30])],
            )
        )
    assert_rows_equal(
        pairs.read(),
        brute_force.similar_pairs(
            updated_sets | {99: [-1, 15, 16, 17], 98: [-1, 30]}, 0.5
        ),
    )
    assert_rows_equal(pairs._index._keys.read("id_b < 10"), [])


def test_interrupted_runs_resume_to_correct_routes(spark, tmp_path):
    edges = make_edges_df(
        spark, [edge for k in range(1, 5) for edge in ((k, k - 1, 1.0), (k, 0, 50.0))]
    )
    state_dir = tmp_path / "state"
    # Simulate an iteration that was interrupted before writing its commit marker.
    uncommitted_dir = state_dir / "target-0" / "0000000009-full-batches0-ffff"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("cut off")

    run_count = 1
    while not (
        job := ResumableRoutes(
            spark, str(state_dir), str(tmp_path / "routes"), target=0
        )
    ).run(edges, max_hops=2):
        assert not job.routes.exists()
        assert [marker.parent.name[:10] for marker in state_dir.rglob("_COMPLETE")] == [
            f"{2 * run_count:010d}"
        ]
        run_count += 1
        assert run_count <= 3

    assert run_count == 3
    assert_rows_equal(
        job.routes.read(), [(k, float(k), list(range(k, -1, -1))) for k in range(5)]
    )
    assert list(state_dir.glob("*/*")) == [uncommitted_dir]


def test_new_process_resumes_and_logs_unowned_checkpoint_without_deleting_it(
    spark, data_root, tmp_path, monkeypatch, caplog
):
    edges = read_routable_edges(spark, str(data_root / "sf0.001"))
    job = ResumableRoutes(
        spark, str(tmp_path / "state"), str(tmp_path / "routes"), target=1
    )
    assert not job.run(edges, max_hops=3)
    assert job.state.read("active").count() > 10
    (checkpoint_dir,) = (tmp_path / "state").glob("*/*")

    monkeypatch.setattr(folders, "_OWN_FOLDERS", set())
    assert job.run(edges)
    assert (
        list((tmp_path / "state").glob("*/*")) == [checkpoint_dir]
        and checkpoint_dir.name in caplog.text
    )
    assert_rows_equal(
        job.routes.read().drop("path"),
        brute_force.distances_to(
            edges.select("src", "dst", "weight").collect(), 1
        ).items(),
    )


def test_cli_writes_node_report(spark, tmp_path):
    make_edges_df(spark, [(0, 1, -1.0), (1, 2, 4.0), (2, None, 1.0)]).write.parquet(
        str(tmp_path / "edges")
    )
    main(["node-report", str(tmp_path / "edges"), str(tmp_path / "report"), "1", "0"])
    report = Table.open(spark, str(tmp_path / "report")).read()
    assert_rows_equal(
        report,
        [(0, None, -1.0, 0.0, None), (1, -1.0, 4.0, None, 0), (2, 4.0, None, None, 1)],
    )
