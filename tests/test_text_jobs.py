"""Tests for the text formats and the jobs and loaders that read them. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from graphsets import read_edges, read_sets
from graphsets.cli import main
from graphsets.jobs import text_jobs
from graphsets.jobs.loads import EdgeListLoader, SetRecordsLoader
from graphsets.plans.scratch import scratch_scope, create_work_folder
from graphsets.queries import files as queries
from graphsets.queries.common import EDGE_LINE_CTES
from graphsets.sources import results
from graphsets.sources.datasets import LINES_SCHEMA
from graphsets.sources.replay import restore_text_files
from graphsets.sources.text import parse_edge_lines, parse_set_lines
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_df,
    collect_rows,
    settings,
    read_text_lines,
)

EDGE_TEXT = "0 10 9 1.5\r\n\r\n1  9\t0 2 \n2 10 0 9\n3 2 10 1E-3\nedge from to length\n4 0 5\n5 2 0 -1"
SET_TEXT = "10 1 2 3 \r\n9 3 2\n\n2 7\n9 +04\n5\n6 1 2 x"


@pytest.fixture
def edge_file(tmp_path):
    (tmp_path / "edges.txt").write_bytes(EDGE_TEXT.encode())
    return str(tmp_path / "edges.txt")


@pytest.fixture
def set_file(tmp_path):
    (tmp_path / "sets.txt").write_bytes(SET_TEXT.encode())
    return str(tmp_path / "sets.txt")


def read_rejected_lines(spark, rejects_dir) -> list[str]:
    return sorted(
        row.line_text for row in spark.read.parquet(str(rejects_dir)).collect()
    )


def test_edge_lines_are_parsed_strictly(spark):
    malformed_lines = [
        "1 2",
        "1 2.0 3 4",
        "1 \uff14\uff12 3 4",
        "1 2\u00a03 4.5",
        "1,2,3,4",
        f"1 {2**63} 3 4",
        "1 2 3\u2028 4",
        "1 + 3 4",
    ]
    invalid_weights = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "4,5",
        "5km",
        "1.5d",
        "0x1p3",
        ".",
        "1e",
        "4 1 3 2 4",
        "4\x0b",
    ]
    expected = [
        (
            f"e1 {-(2**63)} +0000000000000000000007 .5e1\r",
            "weighted",
            None,
            -(2**63),
            7,
            5.0,
        ),
        (f"\t1  {2**53 + 1} 3 -4. ", "weighted", 1, 2**53 + 1, 3, -4.0),
        *((line, "blank", None, None, None, None) for line in (None, "", " \t\r")),
        *((line, "malformed", None, None, None, None) for line in malformed_lines),
        *(
            (f"1 2 3 {weight}", "unweighted", 1, 2, 3, None)
            for weight in invalid_weights
        ),
    ]
    assert_rows_equal(
        parse_edge_lines(
            make_df(spark, [row[:1] for row in expected], "line_text STRING")
        ),
        expected,
    )


def test_set_line_with_any_invalid_field_is_malformed(spark):
    expected = [
        ("7", "good", 7, []),
        (" -1 3\t+03 2 \r", "good", -1, [3, 3, 2]),
        (None, "blank", None, None),
        *(
            (line, "malformed", None, None)
            for line in ("1 2 x", "r1 2", "1 2.0", f"1 {2**63}", "1 2-3")
        ),
    ]
    assert_rows_equal(
        parse_set_lines(
            make_df(spark, [row[:1] for row in expected], "line_text STRING")
        ),
        expected,
    )


def test_readers_skip_or_raise_on_malformed_lines(spark, edge_file, set_file):
    weighted_edges = [
        (0, 10, 9, 1.5),
        (1, 9, 0, 2.0),
        (2, 10, 0, 9.0),
        (3, 2, 10, 0.001),
        (5, 2, 0, -1.0),
    ]
    assert_rows_equal(read_edges(spark, edge_file, strict=False), weighted_edges)
    assert_rows_equal(
        read_edges(spark, edge_file, weighted=False, strict=False),
        [(0, 5), *(row[1:3] for row in weighted_edges)],
    )
    assert_rows_equal(
        read_sets(spark, set_file, strict=False),
        [(10, [1, 2, 3]), (9, [2, 3, 4]), (2, [7]), (5, [])],
    )
    with pytest.raises(
        Exception, match="malformed line in .*edges.txt: edge from to length"
    ):
        read_edges(spark, edge_file, weighted=False).collect()
    with pytest.raises(Exception, match="malformed line in .*sets.txt: 6 1 2 x"):
        read_sets(spark, set_file).collect()


def test_strict_reader_accepts_irregular_whitespace(spark, tmp_path):
    (tmp_path / "untidy.txt").write_bytes(b"0 1 2 3.0 \r\n\r\n1  2\t1 4")
    assert_rows_equal(
        read_edges(spark, str(tmp_path)), [(0, 1, 2, 3.0), (1, 2, 1, 4.0)]
    )


def test_restored_files_parse_like_their_archived_lines(spark, tmp_path):
    lines = [
        (1, "_hidden", "1 2"),
        (2, "a/b*.gz", "3 4\r"),
        (3, "", None),
        (4, "marked", "\ufeff5 6"),
    ]
    restore_text_files(make_df(spark, lines, LINES_SCHEMA), str(tmp_path))
    assert_rows_equal(
        read_sets(spark, str(tmp_path), strict=False), [(1, [2]), (3, [4])]
    )


def test_mean_job_sorts_output_by_node_and_writes_rejects(spark, edge_file, tmp_path):
    main(["mean-in-weight", edge_file, str(tmp_path / "out")])
    assert read_text_lines(tmp_path / "out") == [f"0\t{10 / 3}", "9\t1.5", "10\t0.001"]
    assert read_rejected_lines(spark, tmp_path / "out_rejected") == [
        "4 0 5",
        "edge from to length",
    ]
    with pytest.raises(FileExistsError):
        text_jobs.mean_in_weight(spark, edge_file, str(tmp_path / "out"))


def test_strict_job_writes_no_output_on_malformed_input(spark, edge_file, tmp_path):
    with pytest.raises(text_jobs.MalformedInputError, match="2 unusable lines"):
        main(["mean-in-weight", edge_file, str(tmp_path / "out"), "--strict"])
    assert [path.name for path in tmp_path.iterdir()] == ["edges.txt"]


@pytest.mark.parametrize(
    ("options", "order"), [([], ["10", "9", "2"]), (["--ascending"], ["2", "9", "10"])]
)
def test_ranking_job_sorts_descending_or_ascending(
    spark, edge_file, tmp_path, options, order
):
    main(["mean-out-weight-ranking", edge_file, str(tmp_path / "out"), *options])
    assert [line.split("\t")[0] for line in read_text_lines(tmp_path / "out")] == order


def test_route_job_rejects_negative_weights_and_cleans_up_state(
    spark, edge_file, tmp_path
):
    with scratch_scope(spark):
        main(["shortest-routes", edge_file, str(tmp_path / "out"), "0"])
        assert not list(Path(create_work_folder(spark, "probe")).parent.glob("*"))
    assert read_text_lines(tmp_path / "out") == [
        "0\t0.0\t0",
        "2\t3.501\t2->10->9->0",
        "9\t2.0\t9->0",
        "10\t3.5\t10->9->0",
    ]
    assert read_rejected_lines(spark, tmp_path / "out_rejected") == [
        "4 0 5",
        "5 2 0 -1",
        "edge from to length",
    ]


def test_count_job_prints_result_and_accepts_unweighted_edges(
    spark, edge_file, tmp_path, capsys
):
    main(["reachable-count", edge_file, "9", "--rejects-path", str(tmp_path / "bad")])
    assert capsys.readouterr().out == "2\n"
    assert read_rejected_lines(spark, tmp_path / "bad") == ["edge from to length"]


def test_similarity_job_merges_lines_with_same_record_id(spark, set_file, tmp_path):
    with pytest.raises(ValueError, match="threshold"):
        main(["set-similarity", set_file, str(tmp_path / "out"), "1.5"])
    main(["set-similarity", set_file, str(tmp_path / "out"), "0.5"])
    assert read_text_lines(tmp_path / "out") == ["(9,10)\t0.5"]


def test_round_trip_preserves_order_and_doubles_across_files_and_splits(
    spark, tmp_path
):
    small_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    values = spark.range(-500, 500).selectExpr(
        "id AS node", "pow(1.7D, id) AS avg_weight"
    )
    pairs = values.selectExpr(
        "node % 30 AS id_a", "node AS id_b", "avg_weight AS similarity"
    )
    with settings(spark, small_partitions_conf):
        results.write_node_values(
            values.repartition(5).orderBy("node"), str(tmp_path / "values")
        )
        results.write_pairs(pairs, str(tmp_path / "pairs"))
        numbered_rows = collect_rows(
            results.read_node_values(spark, str(tmp_path / "values"), numbered=True)
        )

    assert len(list((tmp_path / "values").glob("part-*"))) > 1
    assert sorted(numbered_rows) == [
        (node, value, node + 501) for node, value in collect_rows(values)
    ]
    assert [line.split("\t")[0] for line in read_text_lines(tmp_path / "pairs")] == [
        f"({a},{b})" for a, b, _ in sorted(collect_rows(pairs))
    ]
    assert sorted(
        collect_rows(results.read_pairs(spark, str(tmp_path / "pairs")))
    ) == sorted(collect_rows(pairs))


def test_ranking_matches_duckdb_on_sample_files(spark, data_root):
    data_dir = data_root / "sf0.001"
    ranking = collect_rows(
        queries.mean_out_weight_ranking_job(spark, str(data_dir)).orderBy("line_no")
    )
    expected_means = connect_duckdb(data_dir).execute(
        f"WITH {EDGE_LINE_CTES} SELECT src, avg(weight) FROM good_edges GROUP BY src"
    )

    assert_rows_equal([row[:2] for row in ranking], expected_means.fetchall())
    assert [row[2] for row in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(ranking, key=lambda row: -row[1])


def test_reloading_edges_appends_only_new_lines(spark, tmp_path):
    lines = [
        (1, "a.txt", "0 1 2 3.5"),
        (2, "a.txt", "oops"),
        (3, "a.txt", None),
        (4, "b.txt", "0 1 2"),
    ]
    loader = EdgeListLoader(spark, str(tmp_path))
    for batch in (lines[:3], lines, lines):
        loader.load(make_df(spark, batch, LINES_SCHEMA))
    assert_rows_equal(
        loader.edges.read(),
        [(1, "weighted", 0, 1, 2, 3.5), (4, "unweighted", 0, 1, 2, None)],
    )
    assert_rows_equal(loader.quarantine.read(), [(2, "a.txt", "oops")])


def test_incremental_load_merges_tokens_into_existing_record(spark, tmp_path):
    lines = [
        (1, "a.txt", "5 2 1"),
        (2, "a.txt", "5 x"),
        (3, "a.txt", "6"),
        (4, "b.txt", "05 3 1"),
    ]
    loader = SetRecordsLoader(spark, str(tmp_path))
    for batch in (lines[:3], lines):
        loader.load(make_df(spark, batch, LINES_SCHEMA))
    assert_rows_equal(loader.records.read(), [(5, [1, 2, 3], 2), (6, [], 1)])
    assert_rows_equal(loader.quarantine.read(), [(2, "a.txt", "5 x")])


def test_reachable_count_requires_rejects_path(spark, tmp_path):
    with pytest.raises(ValueError, match="rejects path"):
        text_jobs.reachable_count(spark, str(tmp_path), 0)
