"""Test the built-in text queries on the sample tables."""

import re
import zlib
from statistics import fmean

import pytest

from graphsets.llm import queries
from tests.support import assert_rows_equal, connect_duckdb, read_table_rows


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


def test_near_duplicates_match_reference_sql(spark, data_dir):
    expected = (
        connect_duckdb(data_dir)
        .execute(queries.NEAR_DUPLICATE_DOCUMENTS_SQL)
        .fetchall()
    )
    assert any(size > 1 for *_, size in expected)
    assert_rows_equal(queries.near_duplicate_documents(spark, str(data_dir)), expected)


def test_unigram_scores_match_reference_sql_and_model_beats_baseline_on_training_set(
    spark, data_dir
):
    held_out = [
        doc_id
        for (doc_id,) in read_table_rows(data_dir, "documents", "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    scored = queries.language_model_scores(spark, str(data_dir)).collect()
    expected = (
        connect_duckdb(data_dir)
        .execute(queries.UNIGRAM_SCORES_SQL, {"held_out": held_out})
        .fetchall()
    )
    assert_rows_equal(
        [row[:6] for row in scored],
        [(doc_id, doc_id in held_out, *rest) for doc_id, *rest in expected],
    )
    assert all(row.base_score < row.score < 0 for row in scored if not row.held_out)


def test_language_detection_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, str(data_dir)).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        >= 0.97
    )


def test_contamination_flags_exactly_the_documents_with_benchmark_ngram_overlap(
    spark, data_dir
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(data_dir, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, str(data_dir)).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
