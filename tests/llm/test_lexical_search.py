"""Test BM25 search against brute-force scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from graphsets.llm import lexical_search, queries
from graphsets.llm.lexical_search import BM25Config, search
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal, connect_duckdb, make_df, settings

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(docs, items, config):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def compute_bm25(term_freqs, text):
        length_norm = (
            100
            - config.b
            + config.b * term_freqs.total() * len(doc_terms) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + config.k * length_norm)
            )
            for term in extract_terms(text)
            if term in term_freqs
        )

    for item_id, text in items:
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := compute_bm25(term_freqs, text)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[: config.top], 1)
        )


@pytest.mark.parametrize(
    ("ranking", "shard_bytes"),
    [(BM25Config(), 10**6), (BM25Config(top=3, k=20, b=100), 2500)],
)
def test_rankings_match_brute_force_scoring(spark, ranking, shard_bytes):
    rng = random.Random(1)
    texts = [generate_text(i, rng.randrange(60)) for i in range(150)]
    # Equivalence classes with interleaved, tied members: same term counts, different order or non-query terms.
    texts += [
        f"{rng.choice(['red fox', 'FOX, red', 'red hen'])} own{i}" for i in range(70)
    ]
    texts += [
        None,
        "",
        "?!",
        "Élan élan_vital x\xa0y 日本語",
        generate_text("long", 60_000),
    ]
    docs = [
        *zip(rng.sample(range(-50, 999), len(texts)), texts),
        (None, "red fox cub"),
        *[(2**63 - 1, "cub fox")] * 2,
    ]
    items = [(item_id, generate_text(("item", item_id), 12)) for item_id in range(12)]
    items += [
        (20, "red"),
        (20, "fox hen red red"),
        (None, "cub"),
        (21, "ÉLAN élan 日本語 x\xa0y"),
        items[0],
    ]
    items += [(22, None), (23, ""), (24, "unheard")]
    with settings(spark, {"spark.graphsets.searchBytes": str(shard_bytes)}):
        results_df = search(
            make_documents(spark, docs),
            make_df(spark, items, ITEMS_SCHEMA).selectExpr("*", "1 AS terms"),
            ranking,
        )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(results_df, reference_search(docs, items, ranking))


def test_large_equivalence_class_is_scored_once(spark, as_if_large, monkeypatch):
    docs = [(900 - i, f"red fox own{i}") for i in range(600)] + [
        (0, "a hen"),
        (1000, "a red hen"),
    ]
    class_counts = []
    original_first_members = lexical_search._first_members

    def spy_first_members(members, classes, *args):
        class_counts.append(classes.rows)
        return original_first_members(members, classes, *args)

    monkeypatch.setattr(lexical_search, "_first_members", spy_first_members)
    items = [(1, "fox hen")]
    assert_rows_equal(
        search(make_documents(spark, docs), make_df(spark, items, ITEMS_SCHEMA)),
        reference_search(docs, items, BM25Config()),
    )
    assert class_counts == [3]


def test_empty_tables_and_zero_idf_terms_return_no_rows(spark):
    items_df = make_df(spark, [(1, "the")], ITEMS_SCHEMA)
    assert_rows_equal(search(make_documents(spark, []), items_df), [])
    assert_rows_equal(
        search(make_documents(spark, [(1, "the")]), items_df.limit(0)), []
    )
    assert_rows_equal(
        search(
            make_documents(spark, [(doc_id, "the") for doc_id in range(600)]), items_df
        ),
        [],
    )


def test_sample_benchmark_matches_reference_sql(spark, data_root):
    conn = connect_duckdb(data_root / "sf0.001")
    conn.read_parquet(str(data_root / "sf0.001" / "benchmark.parquet")).create_view(
        "benchmark"
    )
    expected = conn.execute(queries.BENCHMARK_SEARCH_RESULTS_SQL).fetchall()
    assert len(expected) == 20 * len(conn.view("benchmark"))
    assert_rows_equal(
        queries.benchmark_search_results(spark, str(data_root / "sf0.001")), expected
    )
