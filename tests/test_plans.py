"""Tests for shared execution utilities: snapshots, skew-aware joins, row numbering and iterative graph search."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from graphsets.operators.distances import MIN_DISTANCE_RULE, build_backward_network
from graphsets.plans import network as network_module
from graphsets.plans.joins import lookup_join, tiled_join
from graphsets.plans.numbering import top_n_per_group, with_offset
from graphsets.plans.scratch import (
    get_checkpoint_folder,
    run_concurrently,
    is_costly,
    keep_only_result,
    scratch_scope,
    snapshot,
)
from graphsets.sources import folders
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    get_executed_plan,
    random_edges,
    collect_rows,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def largest_task_share(df) -> float:
    counts = [
        count
        for _, count in collect_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(counts) / sum(counts)


def test_snapshots_are_stored_in_checkpoint_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        snapshots = run_concurrently(
            spark,
            lambda: snapshot(spark.range(5), total="sum(id)"),
            lambda: snapshot(spark.range(0)),
        )
        assert [(snap.rows, snap.metrics) for snap in snapshots] == [
            (5, {"total": 10}),
            (0, {}),
        ]
        assert all(
            snap.path.startswith(get_checkpoint_folder(spark))
            and folders.exists(spark, snap.path)
            for snap in snapshots
        )
    assert not any(folders.exists(spark, snap.path) for snap in snapshots)


def test_keep_only_result_deletes_intermediate_snapshots(spark):
    with scratch_scope(spark):
        result = keep_only_result(
            spark, lambda: snapshot(spark.range(3)).df.where("id > 0")
        )
        assert_rows_equal(result.df, [(1,), (2,)])
        assert list(Path(result.path).parent.iterdir()) == [Path(result.path)]


def test_checkpoint_folder_is_required_on_cluster():
    # Stub of a SparkSession running on a cluster.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_only_owned_folders_can_be_removed(spark, tmp_path):
    owned_path = folders.unique_folder_path(str(tmp_path), "mine")
    Path(owned_path).mkdir()
    assert not folders.remove_if_owned(spark, str(tmp_path))
    assert folders.remove_if_owned(spark, owned_path)
    assert list(tmp_path.iterdir()) == []


def test_broadcast_depends_on_measured_bytes_not_on_file_size(spark):
    compressible_snapshot = snapshot(
        spark.range(10).selectExpr(
            "id AS key", "array_repeat(repeat('x', 1000), 100) AS texts"
        )
    )
    df = spark.range(10).toDF("key")
    assert 1_000_000 < compressible_snapshot.bytes < 1_100_000
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, {"key": compressible_snapshot}, "left")
    )
    with settings(spark, {"spark.graphsets.broadcastBytes": "500000"}):
        assert "BroadcastHashJoin" not in get_executed_plan(
            lookup_join(df, {"key": compressible_snapshot}, "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_duplicate_rows(
    spark, as_if_large, how
):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(2000, numPartitions=32).selectExpr(key_expr)
    lookup = snapshot(spark.range(100).selectExpr("id AS key", "2 * id AS value"))
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = lookup_join(skewed_df, {"key": lookup}, how)
        assert_rows_equal(
            joined_df, collect_rows(skewed_df.join(lookup.df, "key", how))
        )
        assert largest_task_share(joined_df) < 0.3


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, as_if_large):
    left_df = spark.range(150).selectExpr("IF(id < 100, 0, id) AS key", "id AS a")
    right_df = left_df.toDF("key", "b")
    joined_df = tiled_join(left_df, right_df, "key")
    assert_rows_equal(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert largest_task_share(joined_df) < 0.3


def test_offsets_accumulate_across_range_partitions(spark):
    df = spark.range(300).selectExpr(
        "least(id DIV 20, 3) AS part", "id", "id % 3 + 1 AS length"
    )
    rows = collect_rows(df)
    expected = [
        (
            *row,
            sum(
                length for part, key, length in rows if part == row[0] and key < row[1]
            ),
        )
        for row in rows
    ]
    assert_rows_equal(
        with_offset(df, order=["id"], within=["part"], length="length"), expected
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(5000).selectExpr("id % 2 AS part", "id")
    assert_rows_equal(
        top_n_per_group(df, "part", "id", count),
        [(key % 2, key, key // 2 + 1) for key in range(2 * count)],
    )


def test_each_hop_shuffles_once_without_reshuffling_links(spark, monkeypatch):
    plans = []

    def snapshot_spy(df, *args, **metrics):
        plans.append(get_executed_plan(df))
        return snapshot(df, *args, **metrics)

    with build_backward_network(make_edges_df(spark, random_edges(1))) as network:
        monkeypatch.setattr(network_module, "snapshot", snapshot_spy)
        network.advance(
            network.seed("0D AS distance", where="node = 0"), MIN_DISTANCE_RULE, hops=3
        )
    assert plans[-1].count("ENSURE_REQUIREMENTS") == 3
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_search_recovers_from_cache_eviction(spark):
    edges = random_edges(2)
    with build_backward_network(make_edges_df(spark, edges)) as network:
        state = network.advance(
            network.seed("0D AS distance", where="node = 0"), MIN_DISTANCE_RULE, hops=1
        )
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        converged_state = network.settle(state, MIN_DISTANCE_RULE)
    assert_rows_equal(
        converged_state.df.drop("active"), brute_force.distances_to(edges, 0).items()
    )


def test_is_costly_inspects_plan_nodes_not_plan_text(spark):
    df = spark.range(9).selectExpr("id AS Exchange", "explode(array(1, 2))")
    assert not is_costly(df.union(df).where("Exchange > 1"))
    assert all(
        map(
            is_costly,
            [
                df.distinct(),
                df.repartition(2),
                df.join(df, "Exchange").select("Exchange"),
            ],
        )
    )


def test_search_retains_only_link_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def get_shuffle_ids() -> set[str]:
        paths = (
            path
            for local_dir in disk_block_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {path.name.split("_")[1] for path in paths}

    initial_shuffle_ids = get_shuffle_ids()
    with build_backward_network(make_edges_df(spark, random_edges(1))) as network:
        network.advance(
            network.seed("0D AS distance", where="node = 0"), MIN_DISTANCE_RULE, hops=6
        )
        deadline = time.monotonic() + 10
        while (
            len(get_shuffle_ids() - initial_shuffle_ids) > 1
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert len(get_shuffle_ids() - initial_shuffle_ids) == 1


def test_concurrent_snapshots_restore_session_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with settings(spark, {conf_key: "false"}):
        run_concurrently(spark, *[lambda: snapshot(spark.range(9).distinct())] * 6)
        assert spark.conf.get(conf_key) == "false"
