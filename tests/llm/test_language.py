"""Test language identification accuracy on held-out texts."""

import math
from dataclasses import replace
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from graphsets.llm.language import (
    codewords,
    train_language_classifier,
    identify_languages,
    drop_ambiguous_language,
)
from tests.llm.corpus import SYLLABLES, make_documents, generate_text
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_text((lang, i), 40, lang), lang)
        for lang in SYLLABLES
        for i in range(300 if lang == "ee" else 15)
    ]
    rows += [
        (1, generate_text("wrong label", 40, "aa"), "bb"),
        (2, None, "aa"),
        (3, "123", "zz"),
        (None, generate_text(0, 9), None),
    ]
    return train_language_classifier(make_documents(spark, rows), rows_per_language=50)


def make_held_out_documents(spark):
    return make_documents(
        spark,
        [
            (lang_index, generate_text(seed, 12, lang), "misleading")
            for lang_index, lang in enumerate(SYLLABLES)
            for seed in range(25)
        ],
    )


def compute_accuracy(predictions_df):
    return np.mean(
        [
            row.lang_pred == list(SYLLABLES)[row.doc_id]
            and not row.ambiguous
            and 0 < row.score <= 1
            for row in predictions_df.collect()
        ]
    )


def test_classifies_held_out_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    assert (
        compute_accuracy(identify_languages(make_held_out_documents(spark), model))
        >= 0.99
    )


def test_mislabelled_duplicates_do_not_bias_classifier(spark):
    rows = [
        (0, generate_text((lang, i), 40, lang), lang)
        for lang in SYLLABLES
        for i in range(15)
    ]
    mislabelled_duplicates = [(1, generate_text("wrong label", 40, "aa"), "bb")] * 600
    model = train_language_classifier(
        make_documents(spark, rows + mislabelled_duplicates), rows_per_language=400
    )
    assert (
        compute_accuracy(identify_languages(make_held_out_documents(spark), model))
        >= 0.99
    )


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [
        (0, generate_text((lang, i), 20, lang), lang)
        for lang in ("aa", "bb")
        for i in range(40)
    ]
    baseline_model, model_with_duplicates = (
        train_language_classifier(
            make_documents(spark, rows + rows[:1] * num_duplicates),
            rows_per_language=30,
        )
        for num_duplicates in (0, 3000)
    )
    assert np.array_equal(model_with_duplicates.weights, baseline_model.weights)


def test_decoding_corrects_flipped_bits(spark, model):
    weights = model.weights.copy()
    weights[:3] *= -1
    assert (
        compute_accuracy(
            identify_languages(
                make_held_out_documents(spark), replace(model, weights=weights)
            )
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    code_matrix = codewords(languages)
    assert (code_matrix[:, None] != code_matrix).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= least_distance
    assert (np.abs(code_matrix.sum(axis=0)) < languages).all()


def test_uses_full_text_and_marks_letterless_texts_undetermined(spark, model):
    long_text = f"{generate_text(1, 2000, 'aa')} {generate_text(1, 150_000, 'dd')}"
    predictions_df = identify_languages(
        make_documents(
            spark, [(1, long_text), (2, None), (2, None), (None, ""), (3, "12 + ½ 😀")]
        ),
        model,
    )
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"),
        [(1, "dd", True), *((doc_id, "und", False) for doc_id in (2, 2, None, 3))],
    )


def test_drops_ambiguous_and_letterless_texts(spark, model):
    docs_df = make_documents(
        spark,
        [
            (1, generate_text(1, 30, "bb")),
            (2, "中文 字符 没有 见过"),
            (3, None),
            (4, "42"),
            (5, generate_text(1, 30, "cc").upper()),
        ],
    )
    assert_rows_equal(
        drop_ambiguous_language(docs_df, model),
        docs_df.where("doc_id IN (1, 5)").collect(),
    )
    midpoint_confidences = model.confidences(
        (model.codewords[0] + model.codewords[1])[None] / 2
    )[0]
    assert abs(midpoint_confidences[0] - midpoint_confidences[1]) < 0.1


def test_single_language_and_empty_models(spark):
    docs_df = make_documents(spark, [(1, "some text", "aa"), (2, "", "bb")])
    assert_rows_equal(
        identify_languages(docs_df, train_language_classifier(docs_df)),
        [(1, "aa", 1.0, False), (2, "und", 0.0, False)],
    )
    empty_model = train_language_classifier(make_documents(spark, []))
    assert_rows_equal(
        identify_languages(docs_df, empty_model),
        [(1, "und", 0.0, False), (2, "und", 0.0, False)],
    )
    assert_rows_equal(identify_languages(make_documents(spark, []), empty_model), [])


def test_predictions_match_reference_decoder(spark, model):
    def reference_decode(text):
        normalised = bytes(
            byte if byte > 127 or chr(byte).isalpha() else 32
            for byte in f"    {text.lower()} ".encode()
        )
        ngrams = [
            normalised[end - size : end]
            for end in range(4, len(normalised) + 1)
            for size in (2, 4)
        ]
        features = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16
            for ngram in ngrams
            if ngram[-2:] != b"  "
        ]
        margins = [
            min(max(fmean(weights[features]), -2), 2) for weights in model.weights
        ]
        losses = [
            sum(
                bit_weight * math.exp(-bit * margin)
                for bit_weight, bit, margin in zip(bit_weights, codeword, margins)
            )
            for bit_weights, codeword in zip(model.trust, model.codewords)
        ]
        *_, second_best, best = sorted(
            loss**-4 / sum(other**-4 for other in losses) for loss in losses
        )
        return (
            model.languages[losses.index(min(losses))],
            float(best),
            bool(best - second_best < 0.1),
        )

    texts = [
        f"{generate_text(a, 3, a).title()}, {generate_text(b, 3, b)}!"
        for a, b in product(SYLLABLES, repeat=2)
    ]
    predictions_df = identify_languages(make_documents(spark, enumerate(texts)), model)
    assert_rows_equal(
        predictions_df,
        [(doc_id, *reference_decode(text)) for doc_id, text in enumerate(texts)],
    )
