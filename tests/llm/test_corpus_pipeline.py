"""Test the corpus pipeline stage by stage and end to end."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, replace_random_words, generate_text
from tests.support import make_arrow_table, assert_rows_equal

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 9)
ARTICLE = generate_text("article", 300)


def wrap_lines(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


@pytest.fixture
def tables(tmp_path):
    pq.write_table(
        make_arrow_table([(0, ITEM)], "item_id BIGINT, text STRING"),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_drops_expected_documents(spark, tables):
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["ee", "cc", "bb"] * 4)
    ]
    rows += [
        (20, None, "ee"),
        (21, "", "ee"),
        (22, "123 456"),
        (None, generate_text("no id", 20_000)),
        rows[1],
    ]
    rows += [
        (30, f"{generate_text(30, 50)}\n{FOOTER}"),
        (31, f"{FOOTER.upper()}\n{generate_text(31, 50)}"),
        (32, rows[0][1]),
    ]
    rows += [
        (40, wrap_lines(ARTICLE, 30)),
        (41, wrap_lines(replace_random_words(ARTICLE, 0), 100)),
        (50, f"{generate_text(50, 40)} {ITEM}"),
    ]
    rows += [
        (42, f"{wrap_lines(ARTICLE, 30)}\n{generate_text('one new line', 12)}"),
        (60, generate_text(60, 80, "bb"), "cc"),
    ]
    docs_df = make_documents(spark, rows)
    expected_dtypes = docs_df.dtypes
    remaining_ids = [row[0] for row in rows]

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21, 22], [32, 42], [41, 1], [50]]
    ):
        stage(spark, docs_df, str(tables)).write.parquet(str(tables / name))
        docs_df = spark.read.parquet(str(tables / name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "row", "doc"),
            [(doc_id, "row", "doc") for doc_id in remaining_ids],
        )

    assert_rows_equal(
        docs_df.where("doc_id = 31").select("text", "n_chars"),
        [(generate_text(31, 50), len(generate_text(31, 50)))],
    )
    assert_rows_equal(
        docs_df.where("doc_id IN (30, 60)").select("doc_id", "lang"),
        [(30, "ee"), (60, "bb")],
    )
    mixed_df = corpus_pipeline.STAGES[-1][1](
        spark, docs_df.selectExpr("*", "'clash' AS copy"), str(tables)
    )
    assert_rows_equal(
        mixed_df.where("source IS NOT NULL").select("doc_id", "copy"),
        [(doc_id, copy) for doc_id in range(12) for copy in (1, 2)],
    )


def test_empty_table_passes_through_all_stages(spark, tables):
    make_documents(spark, []).write.parquet(str(tables / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tables)), [])
