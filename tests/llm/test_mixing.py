"""Test per-source targets and the document sampling that meets them."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from graphsets.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import make_documents, tokenize_on_whitespace
from tests.support import assert_rows_equal

MIX = MixConfig(weights=(3, 1, 2), budget=1.5)


def make_corpus():
    """Return rows for five sources with 100, 4000, 1000, 900 and 0 words (in code point order, null last)."""
    rng = random.Random(1)
    rows = [
        (0, None, None, "B"),
        (None, " \n", None, None),
        *[(1, "x " * 50, None, "a")] * 20,
    ]
    for source, remaining_words in (("B", 100), ("a", 3000), ("b", 1000), ("é", 900)):
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 60))
            rows.append(
                (
                    len(rows) if size > 3 else None,
                    "\t".join(["w w"] * size),
                    None,
                    source,
                )
            )
            remaining_words -= size
    return rows


def test_redistributes_capped_excess_and_meets_targets(spark, either_size):
    rows = make_corpus()
    plan = plan_mix(make_documents(spark, rows), MIX).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(tokenize_on_whitespace(row[1]))) for row in rows
    )
    targets = {(row.source, row.source_size, row.target) for row in plan}
    assert_rows_equal(
        targets,
        [
            ("B", 100, 200.0),
            ("a", 4000, 5000.0),
            ("b", 1000, 2000.0),
            ("é", 900, 1800.0),
            (None, 0, 0.0),
        ],
    )
    for source, _, target in targets:
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 30
        )
    assert (
        {row.copies for row in plan if row.source == "a"}
        == {row.copies for row in plan if row.doc_id == 1}
        == {1, 2}
    )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)


def test_mix_matches_plan_regardless_of_row_order(spark):
    docs = make_documents(spark, make_corpus())
    mixed = mix_sources(
        make_documents(spark, reversed(make_corpus())).repartition(5), MIX
    )
    assert mixed.columns == [*docs.columns, "copy"]
    expected = [
        (row.doc_id, row.size, row.source, "size")
        for row in plan_mix(docs, MIX).collect()
        for _ in range(row.copies)
    ]
    assert_rows_equal(
        [
            (row.doc_id, len(tokenize_on_whitespace(row.text)), row.source, row.size)
            for row in mixed.collect()
        ],
        expected,
    )


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 3) + 1) AS text",
        "IF(id < 6000, 's', 't') AS source",
    )
    plan = plan_mix(docs, MixConfig(weights={"s": 1}, budget=7 / 18, priority="size"))
    rates = {
        (source, size): rate
        for source, size, rate in plan.groupBy("source", "size").avg("copies").collect()
    }
    assert [rates["s", size] for size in (1, 2, 3)] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.03
    )
    assert [rates["t", size] for size in (1, 2, 3)] == [0, 0, 0]


def test_budget_above_all_caps_selects_max_copies(spark):
    plan = plan_mix(
        make_documents(spark, [(1, "a b"), (2, "c", None, "s")]),
        MixConfig(weights={None: 1, "s": 9}, budget=50, max_copies=3),
    )
    assert_rows_equal(plan, [(1, 2, 2, 6.0, 6, 3, None), (2, 1, 1, 3.0, 3, 3, "s")])


def test_empty_table_and_invalid_weights(spark):
    assert_rows_equal(mix_sources(make_documents(spark, []), MIX), [])
    with pytest.raises(ValueError):
        MixConfig(weights=(1, -1))


@pytest.mark.parametrize(
    "priority", ["log1p(size)", "IF(size > 55, 1000, 0)"], ids=["drawn", "tied"]
)
def test_sample_matches_reference_pareto_sampling(spark, priority):
    rows = [(doc_id, "w " * (1 + doc_id * 37 % 60), None, "s") for doc_id in range(200)]
    hash_and_weight_sql = (
        f"xxhash64(0L, struct(doc_id, xxhash64(text), source), 1L), double({priority})"
    )
    docs = make_documents(spark, rows).withColumn("size", length("text") / 2)
    doc_stats = docs.selectExpr(
        f"inline(array(struct(doc_id, size, {hash_and_weight_sql})))"
    ).collect()
    remainder = 0.4 * sum(size for _, size, *_ in doc_stats)
    weighted_size = sum(size * weight for _, size, _, weight in doc_stats)

    def pareto_sort_key(row):
        doc_id, _, doc_hash, weight = row
        u = ((doc_hash % 2**64 >> 12) + 0.5) / 2**52
        p = min(remainder * weight / weighted_size, 1)
        return u * (1 - p) / ((1 - u) * p) if p else math.inf, doc_id

    expected, cumulative_size = [], 0
    for doc_id, size, *_ in sorted(doc_stats, key=pareto_sort_key):
        expected.append((doc_id, 1 + (cumulative_size + size / 2 <= remainder)))
        cumulative_size += size
    assert_rows_equal(
        plan_mix(docs, MixConfig(weights=(1,), budget=1.4, priority=priority)).select(
            "doc_id", "copies"
        ),
        expected,
    )
