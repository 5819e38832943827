"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword of +1 and -1 bits. Each bit has its own binary naive Bayes classifier
over hashed byte n-grams, which separates the languages with +1 from those with -1. A text is
assigned the codeword with the lowest exponential loss against the classifiers' margins, where each
bit is weighted by its accuracy for that language (Escalera, Pujol and Radeva, 2008).

Training uses a bounded sample. Prediction is a single pass over the full texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from graphsets.llm.words import (
    sizes_to_segment_ids,
    split_batches,
    texts_to_bytes,
    slice_texts,
)
from graphsets.plans.numbering import top_n_per_group
from graphsets.plans.scratch import scratch_scope, snapshot
from graphsets.plans.settings import get_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_BYTES = (2, 4)
_SLICE_BYTES = 512 * 1024
_HAS_LETTER = r"nvl(text RLIKE '\\p{L}', false)"
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)

# Fraction of each language's n-gram probability mass that is spread uniformly over all features.
_SMOOTHING = 0.01

# Confidence is inversely proportional to a codeword's loss raised to this power.
_CONFIDENCE_SCALE = 4


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier.

    `codewords` and `trust` (normalized bit accuracies) have one row per language and one column per
    bit. `weights` has one row per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text: near +1 or -1 for typical text, 0 with no known features."""
        features, offsets = _extract_features(texts)
        ngram_counts = sum(
            np.add.reduceat(feature_ids != 0, offsets[:-1], dtype=np.int64)
            for feature_ids in features
        )
        totals = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            totals[:, bit] = np.add.reduceat(
                sum(weights[feature_ids] for feature_ids in features), offsets[:-1]
            )
        return totals / np.maximum(ngram_counts, 1)[:, None]

    def confidences(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to per-language confidences by loss-weighted decoding.

        Each text's confidences sum to 1, and the language with the lowest loss gets the highest.
        """
        margins = np.clip(margins, -2, 2)
        losses = np.exp(-margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.exp(margins) @ (self.trust * (self.codewords < 0)).T
        scores = np.maximum(losses, 1e-9) ** -_CONFIDENCE_SCALE
        return scores / scores.sum(axis=1, keepdims=True)


def codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one row per language.

    Uses the exhaustive code for up to six languages, and otherwise the random candidate with the
    largest minimum Hamming distance.
    """
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.repeat(
        np.resize([1, -1], num_languages)[:, None],
        int(10 * np.log2(num_languages)) + 1,
        axis=1,
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def train_language_classifier(
    labelled: DataFrame, rows_per_language: int = 2000
) -> LanguageIdModel:
    """Train on `text` and `lang`, sampling at most `rows_per_language` rows per language by text hash.

    Rows with a null label or no letters are ignored, and texts are deduplicated within each
    language. Raises `ValueError` for more than `MAX_LANGUAGES` labels, which bounds the model size.
    """
    spark = labelled.sparkSession
    valid_rows = labelled.select("lang", "text").where(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    distinct_counts = valid_rows.groupBy("lang").agg(count_distinct(xxhash64("text")))
    counts_by_lang = dict(distinct_counts.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    code_matrix = codewords(len(counts_by_lang))
    model = LanguageIdModel(
        tuple(counts_by_lang),
        code_matrix,
        np.zeros((code_matrix.shape[1], _NUM_FEATURES)),
        np.ones(code_matrix.shape),
    )
    if len(counts_by_lang) < 2:
        return model
    label = (array_position(lit(list(counts_by_lang)), col("lang")) - 1).cast("int")
    sample_fractions = lit(
        [2 * rows_per_language / num_texts for num_texts in counts_by_lang.values()]
    )
    hashed_rows = valid_rows.select(
        label.alias("label"),
        "text",
        (pmod(xxhash64("text"), lit(2**52)) / 2**52).alias("lot"),
    )
    # Duplicate texts share a sampling hash (`lot`), so a large group would skew one task and fill the whole sample.
    candidates = hashed_rows.where(
        col("lot") < get(sample_fractions, "label")
    ).distinct()
    sample = top_n_per_group(candidates, "label", "lot", rows_per_language)
    with scratch_scope(spark):
        sample = snapshot(
            sample.repartition(get_parallelism(spark), "label", "place").select(
                "label", "text"
            )
        ).df
        model = replace(
            model,
            weights=_train_bit_classifiers(
                _count_ngrams(sample, len(counts_by_lang)), code_matrix
            ),
        )
        return replace(model, trust=_compute_bit_accuracies(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_confidence_gap: float = 0.1
) -> DataFrame:
    """Return `(doc_id, lang_pred, score, ambiguous)` for each row, predicted from `text` alone.

    `score` is the top language's confidence from 0 to 1, and `ambiguous` is true if it exceeds the
    second-highest by less than `min_confidence_gap`. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model has no languages. Ties are broken by language
    label in code point order. Texts are never truncated, duplicate rows are preserved, and empty
    input produces an empty result.
    """
    return docs.select(
        "doc_id", _build_prediction_column(model, min_confidence_gap).alias("found")
    ).select("doc_id", "found.*")


def drop_ambiguous_language(
    docs: DataFrame, model: LanguageIdModel, min_confidence_gap: float = 0.1
) -> DataFrame:
    """Drop rows whose text has no letters or whose predicted language is ambiguous."""
    return docs.where(_HAS_LETTER).where(
        ~_build_prediction_column(model, min_confidence_gap)["ambiguous"]
    )


def with_predicted_language(
    docs: DataFrame, model: LanguageIdModel, min_confidence_gap: float = 0.1
) -> DataFrame:
    """Filter rows as `drop_ambiguous_language` does and set `lang` to the prediction, overwriting any existing value."""
    # Wrap the UDF in a generator so it is evaluated once for both the filter and the output column.
    prediction = explode(
        array(_build_prediction_column(model, min_confidence_gap))
    ).alias("found")
    unambiguous = (
        docs.where(_HAS_LETTER)
        .select(struct("*").alias("row"), prediction)
        .where("NOT found.ambiguous")
    )
    return unambiguous.select(
        col("row").withField("lang", col("found.lang_pred")).alias("row")
    ).select("row.*")


def _build_prediction_column(
    model: LanguageIdModel, min_confidence_gap: float
) -> Column:
    labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)

    @arrow_udf("lang_pred STRING, score DOUBLE, ambiguous BOOLEAN")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        margins = np.concatenate(
            [model.margins(texts[chunk]) for chunk in slice_texts(texts, _SLICE_BYTES)]
        )
        confidences = (
            model.confidences(margins)
            * has_letter.to_numpy(zero_copy_only=False)[:, None]
        )
        # Prepend two zero columns as defaults for when there is no best or second-best language.
        confidences = np.pad(confidences, ((0, 0), (2, 0)))
        second_best, best = np.sort(confidences, axis=1)[:, -2:].T
        columns = [
            pa.array(labels[confidences.argmax(axis=1)], pa.string()),
            best,
            (best > 0) & (best - second_best < min_confidence_gap),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    return predict("text", expr(_HAS_LETTER))


def _extract_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashed n-gram feature ending at each byte, per n-gram length, and the byte offsets of the texts.

    Case, ASCII digits and ASCII punctuation are ignored. Feature id 0 means no n-gram.
    """
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(
            "   ", pc.utf8_lower(texts).cast(pa.string()).fill_null(""), " ", ""
        )
    )
    letters = np.concatenate([np.full(3, 32, np.uint8), _LETTER_BYTE_TABLE[data]])
    byte_windows = np.ndarray(len(data), "<u4", letters, strides=(1,)).copy()
    in_word = (letters[3:] != 32) | (letters[2:-1] != 32)
    features = []
    for length in _NGRAM_BYTES:
        hashed = (byte_windows >> np.uint32(32 - 8 * length)) * np.uint32(
            0x9E3779B1
        ) >> np.uint32(32 - _FEATURE_BITS)
        features.append((hashed * in_word).astype(np.intp))
    return features, offsets


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Count the occurrences of each feature in each language."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_languages * _NUM_FEATURES, np.int64)
        for batch in split_batches(batches, _SLICE_BYTES):
            features, offsets = _extract_features(batch["text"])
            row_offsets = (
                batch["label"]
                .to_numpy()
                .astype(np.intp)[sizes_to_segment_ids(np.diff(offsets))]
                * _NUM_FEATURES
            )
            for feature_ids in features:
                np.add.at(counts, (row_offsets + feature_ids)[feature_ids != 0], 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    totals = (
        sample.mapInArrow(count_features, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(num_languages * _NUM_FEATURES)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(num_languages, _NUM_FEATURES)


def _train_bit_classifiers(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Compute each bit's weights as the log ratio of n-gram frequencies in its positive and negative classes.

    The ratios are shifted and scaled so that the languages closest to the decision boundary on
    either side have mean margins of +1 and -1.
    """
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_FEATURES
    seen = counts.any(axis=0)
    classifiers = []
    for is_positive in code_matrix.T > 0:
        log_ratios = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        mean_margins = frequencies @ log_ratios
        min_positive = mean_margins[is_positive].min()
        max_negative = mean_margins[~is_positive].max()
        classifiers.append(
            seen
            * (log_ratios - (min_positive + max_negative) / 2)
            / max((min_positive - max_negative) / 2, 0.05)
        )
    return np.array(classifiers)


def _compute_bit_accuracies(sample: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalized to sum to 1 per language."""

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        correct_counts = np.zeros(model.codewords.shape, np.int64)
        for batch in split_batches(batches, _SLICE_BYTES):
            labels = batch["label"].to_numpy()
            np.add.at(
                correct_counts,
                labels,
                model.margins(batch["text"]) * model.codewords[labels] > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(correct_counts.size), "n": correct_counts.ravel()}
        )

    totals = (
        sample.mapInArrow(count_correct, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    correct_counts = np.ones(model.codewords.shape)
    correct_counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
