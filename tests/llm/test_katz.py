"""Test the Katz backoff model against the textbook recursive definition."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from graphsets.llm import katz, packed
from graphsets.llm.katz import good_turing_discounts, score_documents, train_katz
from tests.llm.corpus import make_documents, tokenize_on_whitespace
from tests.support import assert_rows_equal, settings

START, END = " start", " end"


def build_reference_model(texts, order, max_discounted_count=5):
    """Return a conditional probability function and n-gram counts, summing backoff weights over the full vocabulary."""
    counts = Counter(
        ngram[skip:]
        for text in texts
        for ngram in ngrams(text, order)
        for skip in range(order)
    )
    vocabulary = [ngram for ngram in counts if len(ngram) == 1]
    outcomes = [*vocabulary, (" unknown",)]

    @cache
    def discount_count(count, n):
        count_of_counts = Counter(
            value for ngram, value in counts.items() if len(ngram) == n
        )
        if count > max_discounted_count:
            return count
        correction = (
            (max_discounted_count + 1)
            * count_of_counts[max_discounted_count + 1]
            / count_of_counts[1]
        )
        discount = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - correction
        ) / (1 - correction)
        # The model quantises the amount subtracted from a count to multiples of 2^-24.
        return (
            count - math.ceil((1 - discount) * count * 2**24) / 2**24
            if 0 < discount < 1
            else count - 0.5
        )

    @cache
    def get_observed_probs(context):
        next_word_counts = {
            word: counts[context + word]
            for word in vocabulary
            if context + word in counts
        }
        total = sum(next_word_counts.values()) + all(
            count > max_discounted_count for count in next_word_counts.values()
        )
        return {
            word: discount_count(count, len(context) + 1) / total
            for word, count in next_word_counts.items()
        }

    @cache
    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (
                sum(counts[word] for word in vocabulary) + len(outcomes)
            )
        observed_probs = get_observed_probs(ngram[:-1])
        if ngram[-1:] in observed_probs:
            return observed_probs[ngram[-1:]]
        unseen_mass = sum(
            probability(ngram[1:-1] + word)
            for word in outcomes
            if word not in observed_probs
        )
        return (1 - sum(observed_probs.values())) / unseen_mass * probability(ngram[1:])

    return probability, counts


def ngrams(text, order):
    padded = (*[START] * (order - 1), *tokenize_on_whitespace(text), END)
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def generate_zipf_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.7))}" for _ in range(num_words)
    )


@pytest.mark.parametrize(("order", "broadcast"), [(2, 100_000), (3, 8)])
def test_scores_match_reference_model(spark, order, broadcast):
    train_rows = [(doc_id, generate_zipf_text(doc_id, 40)) for doc_id in range(25)] + [
        (50, None),
        (51, "É\tÉ\n"),
        *[(52, "only ever thus")] * 7,
    ]
    rows = [
        *train_rows,
        (60, generate_zipf_text(60, 20_000)),
        (61, "only new é"),
        (61, " "),
        (None, "w1 w2"),
        (None, None),
        (-1, ""),
    ]
    with settings(spark, {"spark.graphsets.broadcastNgrams": str(broadcast)}):
        model = train_katz(make_documents(spark, train_rows), order)
        scored_df = score_documents(make_documents(spark, rows), model).drop(
            "perplexity"
        )

    probability, counts = build_reference_model([text for _, text in train_rows], order)
    expected = []
    for doc_id, text in rows:
        doc_ngrams = ngrams(text, order)
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        )
        expected.append(
            (
                doc_id,
                len(doc_ngrams),
                sum(ngram[-1:] in counts for ngram in doc_ngrams),
                *scores,
            )
        )
    assert_rows_equal(scored_df, expected)
    assert model.tokens == sum(len(ngrams(text, 1)) for _, text in train_rows)


def test_keys_hot_only_at_scoring_time_are_resolved_locally(spark, monkeypatch):
    train_texts = [*(generate_zipf_text(seed, 40) for seed in range(25)), "seen once"]
    skewed_text = "never seen once " * 300
    lookup_shapes = []
    original_with_answers = katz.with_answers
    monkeypatch.setattr(
        katz,
        "with_answers",
        lambda *args: lookup_shapes.append(args[1].shape)
        or original_with_answers(*args),
    )
    # The low fan-out routes the remaining keys to their shards through an intermediate shuffle.
    monkeypatch.setattr(packed, "FAN_OUT", 3)
    with settings(
        spark,
        {"spark.graphsets.broadcastNgrams": "1", "spark.graphsets.hotKeyRows": "50"},
    ):
        model = train_katz(make_documents(spark, enumerate(train_texts)))
        scored_df = score_documents(
            make_documents(spark, enumerate([skewed_text, *train_texts[:3]])), model
        )
    probability, _ = build_reference_model(train_texts, 2)
    scores = (
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, 2))
        for text in [skewed_text, *train_texts[:3]]
    )
    assert_rows_equal(scored_df.select("doc_id", "score"), enumerate(scores))
    assert sorted(lookup_shapes) == [(1, 3), (1, 3), (2, 3)]


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_katz(make_documents(spark, []))
    assert_rows_equal(
        score_documents(make_documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert_rows_equal(score_documents(make_documents(spark, []), model), [])


def test_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 130, 70, 44, 30])
    discounts = good_turing_discounts(count_of_counts)
    assert ((1 - discounts) * np.arange(7) * count_of_counts).sum() == pytest.approx(
        count_of_counts[1]
    )
    assert good_turing_discounts(np.zeros(4)).tolist() == [1, 0.5, 0.75, 1]
