"""Test the executor-side array helpers against pure Python reference implementations."""

import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphsets.llm import packed, signature_tree, words
from graphsets.llm.wand import BlockMaxIndex
from tests.llm.corpus import components, tokenize_on_whitespace

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)
longs = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


def factorize(values):
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("abA \t\n\x0b\x1c\x00É. 😀", max_size=30), min_size=2)
)
def test_tokenize_whitespace_splits_on_ascii_whitespace_only(texts):
    actual = words.tokenize_whitespace(pa.array(texts, pa.string())[1:])
    expected = [tokenize_on_whitespace(text) for text in texts[1:]]
    assert actual.sizes().tolist() == list(map(len, expected))
    assert factorize(actual.hashes.tolist()) == factorize(sum(expected, []))


@hypothesis_settings
@given(st.lists(st.none() | st.text("abA1 \n,ЖéÉe😀—ж ", max_size=30), min_size=2))
def test_tokenize_normalised_ignores_case_accents_and_punctuation(texts):
    actual = words.tokenize_normalised(pa.array(texts, pa.string())[1:])
    expected = [
        re.findall(r"\w+", (text or "").lower().replace("é", "e")) for text in texts[1:]
    ]
    assert actual.sizes().tolist() == list(map(len, expected))
    assert factorize(actual.hashes.tolist()) == factorize(sum(expected, []))


def test_long_token_hash_depends_on_every_byte():
    texts = [
        f"{'a' * before}b{'a' * after}" for before in range(30) for after in range(30)
    ] + ["a", "a\x00"]
    assert len(set(words.tokenize_whitespace(pa.array(texts * 2)).hashes)) == len(texts)


@hypothesis_settings
@given(st.lists(st.tuples(longs, longs, st.integers(-9, 9))))
def test_packed_records_round_trip_and_sum_by_key(rows):
    records = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(packed.unpack(packed.pack(records)), records)
    sums = [
        row
        for _, _, chunk in packed.unpack_batches(
            [packed.partition_records(records, 2, 3)]
        )
        for row in packed.sum_by_key([chunk, chunk], 2).T.tolist()
    ]
    expected = Counter()
    for *key, value in rows:
        expected[tuple(key)] += 2 * value
    assert sorted(sums) == sorted([*key, value] for key, value in expected.items())


@pytest.mark.parametrize("shards", [513, 100_000, 10_000_000])
def test_partition_records_limits_fan_out_for_any_shard_count(shards):
    batch = packed.partition_records(np.arange(100_000)[None], 1, shards)
    assert len(batch) <= packed.FAN_OUT and max(batch["shard"].to_pylist()) < shards
    assert (
        sum(records.size for _, _, records in packed.unpack_batches([batch])) == 100_000
    )


@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5, 99.0])
def test_wand_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(1)
    impacts = rng.random((60, 45)) * (rng.random((60, 45)) < 0.2)
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex(terms * 7, entries, impacts[terms, entries])
    queries = rng.random((200, 60)) < rng.random((200, 1)) * 0.5
    queries[[0, -1]] = False

    hits = sorted(
        index.search(
            queries.sum(axis=1),
            index.term_numbers(np.nonzero(queries)[1] * 7),
            threshold,
        )
    )
    scores = queries @ impacts
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores >= threshold
    ).tolist()
    assert [score for *_, score in hits] == pytest.approx(scores[scores >= threshold])


def make_tile(token_sets):
    sizes = np.array(list(map(len, token_sets)))
    tokens = np.array([token for token_set in token_sets for token in token_set])
    return signature_tree.SetCollection(
        sizes,
        sizes,
        np.arange(len(token_sets)),
        tokens,
        np.ones_like(tokens),
        words.sizes_to_offsets(sizes),
    )


@pytest.mark.parametrize(("percent", "bits"), list(product([40, 80], [8, 2**16])))
def test_signature_tree_finds_all_similar_pairs_despite_bitmap_collisions(
    monkeypatch, percent, bits
):
    monkeypatch.setattr(signature_tree, "_MOST_BITS", bits)
    rng = np.random.default_rng(2)
    token_sets = [
        {start, *(token for token in range(start, start + 12) if rng.random() < 0.85)}
        for start in rng.integers(0, 40, 70)
    ]
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(70), 2)
        if 100 * len(token_sets[a] & token_sets[b])
        >= percent * len(token_sets[a] | token_sets[b])
    }

    def find_pairs(left, right, spanning):
        return sorted(
            tuple(sorted(pair))
            for *pair, _ in signature_tree.find_similar_pairs(
                make_tile(token_sets), left, right, percent, spanning
            )
        )

    assert expected_pairs and find_pairs(np.arange(70), None, False) == sorted(
        expected_pairs
    )
    assert find_pairs(np.arange(30), np.arange(30, 70), False) == sorted(
        (a, b) for a, b in expected_pairs if a < 30 <= b
    )
    assert components(70, find_pairs(np.arange(70), None, True)) == components(
        70, expected_pairs
    )


def test_comparison_count_is_linear_for_near_duplicates_and_dissimilar_sets(
    monkeypatch,
):
    calls = Counter()
    original_may_be_similar = signature_tree.may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "may_be_similar",
        lambda *args: calls.update("n") or original_may_be_similar(*args),
    )
    near_duplicates = [set(range(100)) - {i % 100} | {1000 + i} for i in range(1000)]
    dissimilar_sets = [{0, *range(100 * i, 100 * i + 99)} for i in range(100, 1100)]
    assert (
        len(
            list(
                signature_tree.find_similar_pairs(
                    make_tile(near_duplicates + dissimilar_sets),
                    np.arange(2000),
                    None,
                    80,
                    True,
                )
            )
        )
        == 999
    )
    assert calls["n"] < 10 * 2000
