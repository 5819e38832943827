"""Test the shingle similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from graphsets.llm.groups import find_connected_components, add_edges_to_components
from graphsets.llm.ngram_join import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
    find_similar_text_pairs,
    dedup_documents,
)
from graphsets.plans.scratch import snapshot
from tests.llm.corpus import (
    components,
    make_documents,
    replace_random_words,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support import assert_rows_equal, make_df, settings

SMALL_TILE_CONF = {"spark.graphsets.tileRows": "4", "spark.graphsets.hotKeyRows": "25"}


def shingles(text):
    words = tokenize_on_whitespace(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def similarity(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b) if a and 100 * len(a & b) >= 80 * len(a | b) else 0


def make_corpus():
    base = generate_text("base", 90)
    chain_words = generate_text("chain", 130).split()
    long_text = generate_text("long", 30_000)
    numbered_words = [f"w{i}" for i in range(14)]
    texts = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É a",
        "é a",
        long_text,
        replace_random_words(long_text, 0, 20),
    ]
    texts += [" ".join(numbered_words[:size]) for size in (14, 12, 10)]
    texts += [replace_random_words(base, seed, 1 + seed % 3) for seed in range(30)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 48, 8)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(seed, 9)}" for seed in range(6)
    ]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[20],
        rows[0],
        (None, "one  two"),
        (None, "no id at all"),
        (96, "a reused id"),
    ]


@pytest.mark.parametrize(
    "overrides", [{}, SMALL_TILE_CONF], ids=["one tile", "many tiles"]
)
def test_groups_match_brute_force(spark, overrides):
    rows = make_corpus()
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    labels = components(
        len(rows),
        [
            (a, b)
            for a, b in pairs
            if shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    expected = []
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        expected.append(
            (
                doc_id,
                len(doc_shingles),
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    with settings(spark, overrides):
        assert_rows_equal(
            find_near_duplicate_groups(make_documents(spark, rows)), expected
        )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_corpus()[11:49]
    expected = [
        (b[0], a[0], score)
        for a, b in combinations(rows, 2)
        if (score := similarity(a[1], b[1]))
    ]
    assert 0.8 in [score for *_, score in expected]
    with settings(spark, SMALL_TILE_CONF):
        assert_rows_equal(
            find_similar_text_pairs(make_documents(spark, [*rows, (999, rows[0][1])])),
            expected,
        )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = make_documents(
        spark,
        [
            (7, text),
            (3, replace_random_words(text, 1)),
            (3, replace_random_words(text, 1)),
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    deduped = dedup_documents(docs)
    assert deduped.dtypes == docs.dtypes
    assert_rows_equal(deduped, docs.where("doc_id < 7").distinct().collect())


def test_empty_table_has_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents(spark, [])), [])
    with pytest.raises(ValueError):
        NearDuplicateConfig(percent=0)


def test_long_chain_merges_into_one_component(spark):
    edges = make_df(
        spark,
        [(node, node + 1) for node in range(60) if node != 40],
        "src BIGINT, dst BIGINT",
    )
    with settings(spark, {"spark.graphsets.lastLinks": "20"}):
        groups = add_edges_to_components(
            find_connected_components(snapshot(edges.where("src % 7 > 1"))),
            snapshot(edges.where("src % 7 < 2")),
        ).df
    assert_rows_equal(
        groups.groupBy("component").count().selectExpr("component <= 40", "count"),
        [(True, 41), (False, 20)],
    )
