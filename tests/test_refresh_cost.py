"""Tests that applying a large batch of changes does not shuffle unchanged rows."""

from graphsets.operators.changes import TableRevision, apply_changes
from graphsets.operators.repair import find_changed_hops
from graphsets.plans.scratch import snapshot
from tests.support import IN_PLACE_CONF, assert_rows_equal, settings, work_done


def test_unchanged_rows_are_not_shuffled(spark):
    target_df = spark.range(50_000).selectExpr(
        "id AS value", "nullif(id DIV 2, 1) AS key"
    )
    latest_changes = snapshot(
        spark.range(500).selectExpr(
            "id * 50 AS key", "-1L AS value", "id % 2 = 0 AS deleted"
        )
    )
    small_broadcast_conf = {
        "spark.graphsets.broadcastBytes": "8000",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, small_broadcast_conf), work_done(spark) as metrics:
        merged_rows = apply_changes(target_df, latest_changes, "key").collect()
    unchanged_rows = [
        (value, None if value // 2 == 1 else value // 2)
        for value in range(50_000)
        if value // 2 % 50
    ]
    assert_rows_equal(
        merged_rows, unchanged_rows + [(-1, key) for key in range(50, 25_000, 100)]
    )
    assert metrics["shuffled"] < 5000


def test_full_recompute_does_not_reshuffle_hop_counts(spark):
    star_df = spark.range(1, 5001).selectExpr(
        "id AS edge_id", "0L AS src", "id AS dst", "1D AS weight"
    )
    stored_hops_df = spark.range(2501).selectExpr("id AS node", "least(id, 1) AS hops")
    revision = TableRevision(
        star_df.where("false"), star_df.where("dst > 2500"), star_df
    )
    with settings(spark, IN_PLACE_CONF), work_done(spark) as metrics:
        assert_rows_equal(
            find_changed_hops(revision, 0, stored_hops_df.where),
            [(node, 1) for node in range(2501, 5001)],
        )
    assert metrics["shuffled"] < 25_000
