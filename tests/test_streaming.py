"""Tests for the streaming jobs, including restarts between and during micro-batches."""

from datetime import datetime

import pytest

from graphsets.jobs.key_index import KeyIndex
from graphsets.sources.datasets import SCHEMAS
from graphsets.sources.text import stream_lines
from graphsets.streaming import edges, sets
from tests.support import (
    NAN,
    assert_rows_equal,
    make_edges_df,
    make_df,
    timestamp_at_minute,
    make_sets_df,
    settings,
)


def append_to_stream(spark, tmp_path, feed_name, rows):
    """Append rows to the feed's input directory and return a streaming DataFrame that reads it."""
    input_dir = str(tmp_path / "inbox")
    make_df(spark, rows, SCHEMAS[feed_name]).write.mode("append").parquet(input_dir)
    return spark.readStream.schema(SCHEMAS[feed_name]).parquet(input_dir)


def fail_before_checkpoint(job, stream_df):
    """Fail a micro-batch after its table updates but before the checkpoint commit, so Spark replays it."""
    original_update = job._update

    def update_then_fail(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(job, "_update", update_then_fail)
        job.catch_up(stream_df)


def make_upsert(change_id, changed_minute, received_minute, *values):
    return (
        change_id,
        "upsert",
        timestamp_at_minute(changed_minute),
        timestamp_at_minute(received_minute),
        *values,
    )


def test_counts_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    (input_dir / "a.txt").write_text("0 1 2 1.0\n0 1 2 1.0\nbroken\n\n")
    fail_before_checkpoint(
        edges.MeanInWeightStream(spark, str(tmp_path / "job")),
        stream_lines(spark, str(input_dir)),
    )
    (input_dir / "b.txt").write_text("1 5 2 -8\n2 5 3 0")
    job = edges.MeanInWeightStream(spark, str(tmp_path / "job"))
    job.catch_up(stream_lines(spark, str(input_dir)))

    assert_rows_equal(job.result(), [(2, 3, -2.0), (3, 1, 0.0)])
    assert_rows_equal(job.rejected.read().select("line_text"), [("broken",)])


def test_quarantines_only_changes_over_an_hour_late_regardless_of_time_zone(
    spark, tmp_path
):
    boundary_change = make_upsert(1, 90, 150, 1, 5, 6, 2.0)
    future_change = make_upsert(2, 20 * 1440, 151, 1, 5, 6, 7.0)
    late_change = make_upsert(3, 125, 185.001, 1, 5, 6, 100.0)
    job = edges.DailyOutWeightStream(spark, str(tmp_path / "job"))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        fail_before_checkpoint(
            job,
            append_to_stream(
                spark,
                tmp_path,
                "edge_changes",
                [boundary_change, future_change, late_change],
            ),
        )
        second_batch = [
            late_change,
            boundary_change,
            make_upsert(4, 200, 201, 2, 5, None, -1.0),
            make_upsert(5, 200, 202, 3, 5, 6, NAN),
        ]
        job.catch_up(append_to_stream(spark, tmp_path, "edge_changes", second_batch))

    assert_rows_equal(
        job.result(),
        [
            (timestamp_at_minute(0).date(), 5, 2, 0.5),
            (timestamp_at_minute(20 * 1440).date(), 5, 1, 7.0),
        ],
    )
    assert_rows_equal(job.late.read().select("change_id"), [(3,)])


def test_counts_each_change_exactly_once_regardless_of_arrival_time(spark, tmp_path):
    timestamps = [
        timestamp_at_minute(5 * 1440),
        datetime(2999, 1, 1),
        datetime(1970, 1, 1),
        timestamp_at_minute(0),
        datetime(1969, 12, 31),
        timestamp_at_minute(6 * 1440),
    ]
    changes = [
        (change_id, "upsert", ts, ts, 1, 5, 6, 2.0)
        for change_id, ts in enumerate(timestamps)
    ]
    job = edges.DailyOutWeightStream(spark, str(tmp_path / "job"))
    job.catch_up(append_to_stream(spark, tmp_path, "edge_changes", changes[:3] * 2))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        # Fail the micro-batch after its ids are persisted but before any other writes.
        patch.setattr(job, "_update", lambda *_: 1 / 0)
        job.catch_up(append_to_stream(spark, tmp_path, "edge_changes", changes[1:5]))
    job.catch_up(append_to_stream(spark, tmp_path, "edge_changes", changes))

    assert_rows_equal(job.result(), [(ts.date(), 5, 1, 2.0) for ts in timestamps])
    assert_rows_equal(job.late.read(), [])
    assert not list(tmp_path.glob("job/checkpoint/state"))


def test_running_query_keeps_latest_change_per_edge(spark, tmp_path):
    job = edges.EdgeUpsertStream(spark, str(tmp_path / "job"))
    delete_change = (
        2,
        "delete",
        timestamp_at_minute(9),
        timestamp_at_minute(9),
        1,
        None,
        None,
        None,
    )
    query = job.start(
        append_to_stream(spark, tmp_path, "edge_changes", [delete_change]),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_to_stream(
            spark,
            tmp_path,
            "edge_changes",
            [
                make_upsert(3, 8, 99, 1, 5, 6, 1.0),
                make_upsert(4, 0, 99, 2, None, 6, NAN),
            ],
        )
        # Wait twice: the first call may return after a directory listing that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result(), [(1, 2, True, None, None, None), (2, 4, False, None, 6, NAN)]
    )


def test_updates_hop_counts_after_each_batch(spark, tmp_path):
    job = edges.HopsFromSourceStream(spark, str(tmp_path / "job"), source=0)
    job.initialize(make_edges_df(spark, [(0, 1, None), (1, 2, 1.0), (2, 3, 1.0)]))
    assert_rows_equal(job.result(), [(0, 0), (1, 1), (2, 2), (3, 3)])
    fail_before_checkpoint(
        job,
        append_to_stream(
            spark, tmp_path, "edge_changes", [make_upsert(1, 5, 5, 9, 0, 3, NAN)]
        ),
    )
    assert_rows_equal(job.result(), [(0, 0), (1, 1), (2, 2), (3, 1)])
    job.catch_up(
        append_to_stream(
            spark,
            tmp_path,
            "edge_changes",
            [make_upsert(2, 6, 6, 1, 3, 4, 1.0), make_upsert(3, 4, 7, 9, 0, 2, 1.0)],
        )
    )
    assert_rows_equal(job.result(), [(0, 0), (1, 1), (3, 1), (4, 2)])


def test_route_demand_counts_each_request_once_regardless_of_lateness(spark, tmp_path):
    job = edges.RouteDemandStream(spark, str(tmp_path / "job"), targets=[0])
    job.initialize(make_edges_df(spark, [(1, 0, 3.0)]))
    first_batch = [
        (1, 1, 0, timestamp_at_minute(130)),
        (2, None, 0, timestamp_at_minute(9000)),
        (3, 0, 1, timestamp_at_minute(130)),
    ]
    fail_before_checkpoint(
        job, append_to_stream(spark, tmp_path, "route_requests", first_batch)
    )
    job.catch_up(
        append_to_stream(
            spark,
            tmp_path,
            "route_requests",
            [
                first_batch[0],
                (4, 0, 0, timestamp_at_minute(179)),
                (5, 8, 0, timestamp_at_minute(120)),
            ],
        )
    )
    assert_rows_equal(
        job.result(),
        [
            (0, timestamp_at_minute(0).date(), 2, 3, 2, 1.5),
            (0, timestamp_at_minute(9000).date(), 6, 1, 0, None),
        ],
    )


def test_best_match_deduplicates_changes_and_reloads_index_after_restart(
    spark, tmp_path
):
    job = sets.BestMatchStream(spark, str(tmp_path / "job"))
    job.initialize(make_sets_df(spark, {1: [1, 2], 2: [1, 2], 3: [1, 2, 3]}), 0.5)
    first_change = make_upsert(10, 0, 0, 1, [2, 1])
    fail_before_checkpoint(
        job,
        append_to_stream(spark, tmp_path, "set_changes", [first_change, first_change]),
    )
    job = sets.BestMatchStream(spark, str(tmp_path / "job"))
    job.catch_up(
        append_to_stream(
            spark,
            tmp_path,
            "set_changes",
            [first_change, make_upsert(11, 1, 1, 4, None)],
        )
    )
    assert_rows_equal(job.result(), [(10, 2, 2, 1.0), (11, 0, None, None)])


def test_recent_pairs_match_across_batch_hour_and_day_boundaries(spark, tmp_path):
    job = sets.RecentPairsStream(spark, str(tmp_path / "job"), threshold=0.5)
    first_batch = [
        make_upsert(5, 10, 10, 1, [1, 2]),
        make_upsert(6, 70.001, 71, 2, [1, 2]),
    ]
    fail_before_checkpoint(
        job, append_to_stream(spark, tmp_path, "set_changes", first_batch)
    )
    second_batch = [
        first_batch[0],
        make_upsert(4, -50, 9000, 3, [1]),
        make_upsert(7, 11, 9000, 1, [1, 2]),
        make_upsert(8, -55, 9000, 4, [1, None]),
    ]
    job.catch_up(append_to_stream(spark, tmp_path, "set_changes", second_batch))
    assert_rows_equal(job.result(), [(4, 5, 0.5), (6, 7, 1.0), (4, 8, 1.0)])


def test_newly_hot_token_does_not_generate_candidate_pairs(spark, tmp_path):
    def make_batch_df(start, stop, tokens_expr):
        return spark.range(start, stop).selectExpr(
            "id", "23L AS zone", f"{tokens_expr} AS tokens", "0L AS partition"
        )

    # Sharing four of ten tokens is below the threshold, but enough to share a blocking key if they are ranked as rare.
    batches = [make_batch_df(0, 300, "sequence(10 * id, 10 * id + 9)")]
    hot_tokens_expr = "array(-1, -2, -3, -4) || sequence(10 * id, 10 * id + 5)"
    batches += [
        make_batch_df(start, start + 200, hot_tokens_expr) for start in (300, 500)
    ]
    index = KeyIndex(spark, str(tmp_path), 0.7, zones_apart=1)
    stored_df = batches[0].limit(0)
    for batch_id, batch_df in enumerate(batches):
        stored_df = stored_df.union(batch_df)
        index.add(batch_df, stored_df.where, batch_id)
    assert index._keys.read().groupBy("key").count().where("count > 1").isEmpty()

    # A duplicate on the next day, which has its own token order, still matches the record indexed before the reordering.
    duplicate_df = (
        batches[1]
        .where("id = 333")
        .selectExpr("9999L AS id", "24L AS zone", "tokens", "1L AS partition")
    )
    for _ in range(2):
        assert_rows_equal(
            index.candidates(
                index.add(duplicate_df, stored_df.union(duplicate_df).where, 3)
            ),
            [(9999, 333)],
        )
