"""Test SpotSigs signature extraction and matching against a pure-Python reference."""

import random
import re
from itertools import combinations

import pytest

from graphsets.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigsConfig,
    hash_anchor_words,
    format_fingerprint,
    fingerprint_documents,
    find_similar_fingerprint_pairs,
    learn_anchors,
    signature_similarity,
    match_fingerprints,
    extract_signatures,
)
from graphsets.llm.successors import with_next_text
from tests.llm.corpus import (
    components,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, settings, work_done


def spot_signatures(text, chain_length=2, distance=1):
    words = re.findall(r"\w+", (text or "").lower())
    anchors = set(COMMON_WORDS.split())
    positions = [
        position
        for position, word in enumerate(words)
        if word in anchors
        or anchors.isdisjoint(words[max(position - 12, 0) : position + 13])
    ]
    return {
        (
            words[position],
            *[word for word in words[position + 1 :] if word not in anchors][
                distance - 1 :: distance
            ][:chain_length],
        )
        for position in positions
    }


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def make_article(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "The", "is", "für"]) if rng.random() < 0.3 else word
        for word in generate_text(seed, n_words).split()
    )


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signature_similarity_matches_reference_jaccard(spark, chain, distance):
    pairs = [
        (
            make_article(seed, 60),
            replace_random_words(make_article(seed, 60), seed, seed),
        )
        for seed in range(12)
    ]
    pairs += [
        (None, ""),
        (None, "the"),
        ("no anchor here", "no anchor there"),
        ("the end", "THE, end!"),
        (
            f"{generate_text(1, 40, 'dd')} the {generate_text(2, 13, 'dd')}",
            f"{generate_text(1, 40, 'dd')} {generate_text(2, 13, 'dd')}",
        ),
        (make_article(1, 3000), make_article(1, 2000)),
    ]
    config = SpotSigsConfig(chain=chain, distance=distance)
    signatures_df = make_df(spark, pairs, "a STRING, b STRING").select(
        extract_signatures("a", config).alias("a"),
        extract_signatures("b", config).alias("b"),
    )
    signature_sets = [
        (spot_signatures(a, chain, distance), spot_signatures(b, chain, distance))
        for a, b in pairs
    ]
    actual = signatures_df.selectExpr("*", "size(a) AS size").select(
        "size",
        format_fingerprint("a") == format_fingerprint("b"),
        signature_similarity("a", "b"),
    )
    assert_rows_equal(
        actual, [(len(a), a == b, jaccard(a, b)) for a, b in signature_sets]
    )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    text = make_article(1, 200_000) + " last two"
    docs = make_documents(
        spark, [(1, text), (2, f"Home | News | Contact\n{text}\nImprint | Login")]
    )
    assert fingerprint_documents(docs).select("signatures").distinct().count() == 1


def test_footer_with_anchor_does_not_dominate_similarity_in_other_languages(spark):
    text_a = generate_text(1, 300, "dd")
    text_b = generate_text(2, 300, "dd")
    footer = "\nRead the privacy policy"
    pairs = make_df(
        spark,
        [(text_a + footer, text_b + footer), (text_a, text_a + footer)],
        "a STRING, b STRING",
    )
    (unrelated_score,), (duplicate_score,) = pairs.select(
        signature_similarity(extract_signatures("a"), extract_signatures("b"))
    ).collect()
    assert unrelated_score < 0.05 and duplicate_score > 0.9


def test_learn_anchors_selects_most_frequent_words(spark):
    docs = make_documents(
        spark,
        [
            (
                doc_id,
                f"и {doc_id}a И {doc_id}b на {doc_id}c, {doc_id}d {doc_id}e да{doc_id % 2}",
            )
            for doc_id in range(30)
        ],
    )
    assert learn_anchors(docs, coverage=0.35).anchors == hash_anchor_words("и на")
    assert learn_anchors(docs, most=1, coverage=1).anchors == hash_anchor_words("и")
    assert (
        learn_anchors(make_documents(spark, [(1, None)])).anchors
        == learn_anchors(make_documents(spark, [])).anchors
        == ()
    )


@pytest.mark.parametrize(("threshold", "crowd"), [(0.5, "5"), (0.8, "1000")])
def test_pruning_keeps_all_similar_pairs(spark, threshold, crowd):
    texts = [
        " ".join(make_article(seed, 120).split()[:size])
        for seed in range(3)
        for size in (5, 9, 20, 24, 40, 50, 60, 100, 120)
    ]
    texts += [
        replace_random_words(make_article(0, 120), seed, seed) for seed in range(9)
    ]
    signature_sets = [frozenset(spot_signatures(text)) for text in texts]
    pairs = [
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(range(len(signature_sets)), 2)
    ]
    labels = components(
        len(signature_sets), [(a, b) for a, b, score in pairs if score >= threshold]
    )
    expected = [
        (doc_id, label, labels.count(label) + (label == 0))
        for doc_id, label in enumerate(labels)
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (90, None), (91, ""), (None, "alone")]
    )
    expected_edge_cases = [expected[0], (90, 90, 1), (91, 91, 1), (None, None, 1)]
    expected_pairs = [
        (a, b, score)
        for a, b, score in pairs
        if score >= threshold
        and {a, b} <= set(map(signature_sets.index, signature_sets))
    ]
    with settings(
        spark, {"spark.graphsets.tileRows": crowd, "spark.graphsets.hotKeyRows": crowd}
    ):
        assert_rows_equal(
            match_fingerprints(fingerprint_documents(docs), threshold),
            expected + expected_edge_cases,
        )
        assert_rows_equal(
            find_similar_fingerprint_pairs(fingerprint_documents(docs), threshold),
            expected_pairs,
        )


def test_near_duplicate_cluster_avoids_all_pairs_shuffle(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, replace_random_words(make_article(0, 400), doc_id, 3))
            for doc_id in range(1500)
        ],
    )
    with work_done(spark) as metrics:
        assert_rows_equal(
            match_fingerprints(fingerprint_documents(docs)),
            [(doc_id, 0, 1500) for doc_id in range(1500)],
        )
    assert metrics["shuffled"] < 1500 * 1499 / 4


def test_empty_table_has_no_matches(spark):
    assert_rows_equal(
        match_fingerprints(fingerprint_documents(make_documents(spark, [])), 1.0), []
    )


def test_with_next_text_pairs_each_row_with_its_successor(spark):
    rows = [
        (7 * (i - 100) ** 3, None if i % 17 == 5 else generate_text(i, i % 40))
        for i in range(200)
    ]
    rows += [
        (10**8, generate_text("long", 30_000)),
        *[(10**9, "again")] * 3,
        (None, "no id"),
    ]
    texts = [text or "" for _, text in rows]
    expected = zip([doc_id for doc_id, _ in rows], texts, texts[1:] + texts[:1])
    assert_rows_equal(with_next_text(make_documents(spark, reversed(rows))), expected)
    assert_rows_equal(
        with_next_text(make_documents(spark, [(1, "alone")])), [(1, "alone", "alone")]
    )
