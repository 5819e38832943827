"""An n-gram language model with Katz backoff (Katz, 1987), trained and applied on partitioned tables.

For a word `w` after the context `h`, where `h'` is `h` without its first word:

    P(w | h) = discount(c(h w)) * c(h w) / c(h)     if `h w` was seen
    P(w | h) = backoff(h) * P(w | h')               otherwise

Discounts are Good-Turing estimates, and each backoff weight normalizes its context's probabilities
to sum to 1. The recursion ends at unigrams with add-one smoothing over the vocabulary and one
unknown word. Every n-gram of the training texts is kept; there are no count cut-offs.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from graphsets.llm import packed
from graphsets.llm.ngram_tables import (
    RESULT_KIND,
    NgramTable,
    Requests,
    build_table,
    count_records,
    read_table_entries,
    resolve_lookups,
    with_answers,
)
from graphsets.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
    tokenize_whitespace,
)
from graphsets.plans.joins import MAX_SKEWED_KEYS, lookup_join
from graphsets.plans.scratch import Snapshot, shuffles_released, snapshot
from graphsets.plans.settings import HOT_KEY_ROWS, get_parallelism

_TOKENS_PER_SHARD = 2_000_000
_TOKENS_FOR_CODES = 20_000_000
_SAMPLE_HITS = 50
_START, _END, _FIRST_WORD = 0, 1, 2

# Discounts and costs (negative log probabilities) are summed as fixed-point integers in these units,
# so that results do not depend on summation order.
_DISCOUNT_UNIT = 2.0**-24
_COST_UNIT = 2.0**-33


@dataclass(frozen=True)
class KatzModel:
    """A trained model's tables, keyed by n-gram order and valid until the training scratch scope exits.

    `ngrams[n]` holds `(words..., count)`. `contexts[n]` holds `(words..., count, backoff cost)` for
    the contexts of the n-grams. `losses[n][c]` is the amount that discounting subtracts from a count
    `c`; the last entry applies to all higher counts. `codes` dictionary-encodes frequent words as
    small integers, which pack more compactly than their hashes.
    """

    tokens: int
    vocabulary: int
    codes: np.ndarray = field(repr=False)
    ngrams: dict[int, NgramTable]
    losses: dict[int, np.ndarray]
    contexts: dict[int, NgramTable] = field(default_factory=dict)

    @property
    def order(self) -> int:
        return len(self.ngrams)

    @property
    def unigram_total(self) -> int:
        """The add-one smoothing denominator: token count plus vocabulary size plus one for the unknown word."""
        return self.tokens + self.vocabulary + 1


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz discount ratios from the number of n-grams seen 0, 1, ..., k + 1 times.

    Counts above k are not discounted. If the input is too irregular to give a ratio between 0 and 1,
    as in a tiny or heavily duplicated corpus, that count falls back to an absolute discount of 0.5.
    """
    counts = np.arange(len(count_of_counts))
    mass = counts * count_of_counts.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        discounts = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate(
        [
            [1],
            np.where(
                (discounts > 0) & (discounts < 1), discounts, 1 - 0.5 / counts[1:-1]
            ),
            [1],
        ]
    )


def train_katz(docs: DataFrame, order: int = 2, discount_up_to: int = 5) -> KatzModel:
    """Train a Katz backoff model on the full `text` of every row, including duplicate rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null text is
    treated as empty. If all n-grams of a context are too frequent to be discounted, its count is
    incremented by one to reserve probability mass for unseen words. A model trained on an empty
    DataFrame assigns probability 1 to every token.
    """
    if order < 2 or discount_up_to < 1:
        raise ValueError("need an order of at least 2 and discount_up_to of at least 1")
    texts = docs.select("text")
    spark = docs.sparkSession
    estimated_tokens = (
        texts.agg(expr("sum(nvl(octet_length(text), 0) / 6 + 1)")).first()[0] or 0
    )
    shards = max(get_parallelism(spark), int(estimated_tokens // _TOKENS_PER_SHARD))
    with shuffles_released(spark):
        codes = _build_word_codes(
            texts.sample(min(1.0, _TOKENS_FOR_CODES / max(estimated_tokens, 1)), seed=1)
        )
        ngrams = {order: _count_ngrams(texts, codes, order, shards)}
        for n in range(order - 1, 0, -1):
            ngrams[n] = count_records(
                read_table_entries(ngrams[n + 1]), _extract_suffixes, n, shards
            )
        losses = {1: np.array([-1 / _DISCOUNT_UNIT], np.int64)}
        for n in range(2, order + 1):
            discounts = good_turing_discounts(
                ngrams[n].histogram(discount_up_to + 1)[0][:-1]
            )
            losses[n] = np.ceil(
                (1 - discounts) * np.arange(len(discounts)) / _DISCOUNT_UNIT
            ).astype(np.int64)
        unigram_histogram, num_tokens = ngrams[1].histogram(0)
        model = KatzModel(
            num_tokens, int(unigram_histogram.sum()), codes, ngrams, losses
        )
        for n in range(2, order + 1):
            model.contexts[n] = _build_context_table(model, n)
    return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score, perplexity)` for each row.

    `score` is the log10 probability of the full text including its end token, and `base_score` is
    the same under the unigram model. `n_known` counts the tokens seen in training. Null text is
    treated as empty. Rows with a null or duplicate id are each scored on their own text. Empty
    input produces an empty result.
    """
    keyed_docs = _with_doc_key(docs)
    texts = (
        keyed_docs.where("NOT reused")
        .union(keyed_docs.where("reused").distinct())
        .select("id", "variant", "text")
    )
    columns = ["id", "variant", "n_tokens", "n_known", "base_cost", "cost"]

    def sum_by_document(
        _: int, chunks: packed.RecordChunks
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(packed.sum_by_key((records for _, records in chunks), 2)), columns
        )

    with shuffles_released(docs.sparkSession):
        score_terms = _compute_score_terms(texts, model)
        schema = ", ".join(f"{name} BIGINT" for name in columns)
        totals = snapshot(
            packed.map_shards(
                score_terms.df, model.ngrams[1].shards, sum_by_document, schema
            )
        )
    score_terms.release()
    return lookup_join(
        snapshot(keyed_docs.select("doc_id", "id", "variant")),
        {("id", "variant"): totals},
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (-col("base_cost") * _COST_UNIT).alias("base_score"),
        (-col("cost") * _COST_UNIT).alias("score"),
        F.pow(10.0, col("cost") * _COST_UNIT / col("n_tokens")).alias("perplexity"),
    )


def _compute_score_terms(texts: DataFrame, model: KatzModel) -> Snapshot:
    """Run the Katz backoff recursion for every token and return the additive terms of each document's score.

    A lookup request is `(words..., id, variant, flag)`. For a unigram, the flag marks a base score
    request. For a context, it indicates whether the token was seen after that context in training.
    """
    order = model.order
    codes = model.codes
    losses = model.losses
    unigram_total = model.unigram_total
    # N-grams of order n are at index 2n - 2, and their contexts are at the preceding index.
    tables = [
        model.ngrams[1],
        *(
            table
            for n in range(2, order + 1)
            for table in (model.contexts[n], model.ngrams[n])
        ),
    ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Requests:
        code_index = packed.RecordIndex(codes, 1)
        for batch in split_batches(batches):
            words, token_counts = _encode_ngrams(batch["text"], code_index, order)
            doc_key = [
                np.repeat(batch[name].to_numpy(), token_counts)
                for name in ("id", "variant")
            ]
            yield 0, np.stack([words[-1], *doc_key, np.ones_like(words[0])])
            yield 2 * order - 2, np.stack([*words, *doc_key, np.zeros_like(words[0])])

    def handle_lookup(
        table_id: int, tokens: np.ndarray, found: np.ndarray, values: np.ndarray
    ) -> Requests:
        flag, counts = tokens[-1], values[0]
        if table_id == 0:
            cost = _quantize_log_probs((counts + 1) / unigram_total)
            yield RESULT_KIND, _terms(
                tokens, flag, flag * found, flag * cost, (1 - flag) * cost
            )
        elif table_id % 2:
            yield RESULT_KIND, _terms(
                tokens,
                np.where(flag, -_quantize_log_probs(np.maximum(counts, 1)), values[1]),
            )
        else:
            discounted_counts = (
                counts
                - losses[table_id // 2 + 1].take(counts, mode="clip") * _DISCOUNT_UNIT
            )
            yield RESULT_KIND, _terms(
                tokens, _quantize_log_probs(np.where(found, discounted_counts, 1))
            )
            yield table_id - 1, np.vstack([tokens[:-4], tokens[-3:-1], found])
            yield table_id - 2, tokens[1:].compress(~found, 1)

    for table_id, keys in _find_hot_keys(texts, tables, codes, order).items():
        tables[table_id] = with_answers(tables[table_id], np.array(keys, np.int64).T)
    return resolve_lookups(
        texts,
        build_requests,
        tables,
        handle_lookup,
        depth=range(len(tables), 0, -1),
        result_width=2,
    )


def _find_hot_keys(
    texts: DataFrame, tables: list[NgramTable], codes: np.ndarray, order: int
) -> dict[int, list[list[int]]]:
    """Sample the texts to find, for each table, the hot keys that are not yet broadcast and would skew a shard."""
    hot_key_threshold = HOT_KEY_ROWS(texts.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS / hot_key_threshold)
    broadcast_keys = [table.frequent[: table.width] for table in tables]

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_broadcast_index = cache(
            lambda table_id: packed.RecordIndex(
                broadcast_keys[table_id], len(broadcast_keys[table_id])
            )
        )
        get_code_index = cache(lambda: packed.RecordIndex(codes, 1))
        for batch in split_batches(batches):
            words, _ = _encode_ngrams(batch["text"], get_code_index(), order)
            for table_id, width in enumerate(map(len, broadcast_keys)):
                keys = words[: order - table_id % 2][-width:]
                key_counts = packed.sum_by_key(
                    [np.stack([*keys, np.ones_like(keys[0])])], width
                )
                key_counts = key_counts.compress(
                    ~get_broadcast_index(table_id).find(key_counts[:width])[0], 1
                )
                key_lists = pa.ListArray.from_arrays(
                    np.arange(0, key_counts[:width].size + 1, width),
                    key_counts[:width].T.ravel(),
                )
                yield pa.record_batch(
                    {
                        "table": np.full(len(key_lists), table_id),
                        "key": key_lists,
                        "n": key_counts[width],
                    }
                )

    sample = texts.select("text").sample(fraction, seed=1)
    counts = sample.mapInArrow(count_keys, "table BIGINT, key ARRAY<BIGINT>, n BIGINT")
    hot_key_counts = (
        counts.groupBy("table", "key")
        .agg(expr("sum(n) AS n"))
        .where(col("n") > fraction * hot_key_threshold)
    )
    hot_keys = defaultdict(list)
    for table_id, key, _ in hot_key_counts.orderBy(desc("n")).take(MAX_SKEWED_KEYS):
        hot_keys[table_id].append(key)
    return hot_keys


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the composite key `(id, variant)`, where `variant` is 0 for a unique id and a text hash otherwise."""
    rows = docs.selectExpr("doc_id", "bigint(nvl(doc_id, 0)) AS id", "text")
    duplicate_ids = snapshot(rows.groupBy("id").count().where("count > 1"))
    return lookup_join(rows, {"id": duplicate_ids}, "left").selectExpr(
        "doc_id",
        "id",
        "IF(count IS NULL, 0L, xxhash64(text)) AS variant",
        "text",
        "count IS NOT NULL AS reused",
    )


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / -_COST_UNIT).astype(np.int64)


def _terms(tokens: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Sum `values` over each run of consecutive tokens from the same document.

    Returns `(id, variant, count, known, base_cost, cost)` records. `values` fill the trailing
    fields, and any omitted ones are zero.
    """
    run_starts = find_run_starts(tokens[-3], tokens[-2])
    padding = np.zeros((4 - len(values), len(run_starts)), np.int64)
    return np.vstack(
        [
            tokens[-3:-1, run_starts],
            padding,
            *(np.add.reduceat(value, run_starts) for value in values),
        ]
    )


def _encode_ngrams(
    texts: pa.Array, code_index: packed.RecordIndex, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the encoded words of the n-gram ending at each token, and the token count of each text."""
    words = tokenize_whitespace(texts)
    found, (codes,) = code_index.find(words.hashes[None])
    word_counts = words.sizes()
    offsets = sizes_to_offsets(word_counts + order)
    padded = np.full(offsets[-1], _START)
    padded[concat_ranges(offsets[:-1] + order - 1, word_counts)] = np.where(
        found, codes, words.hashes
    )
    padded[offsets[1:] - 1] = _END
    ngram_starts = concat_ranges(offsets[:-1], word_counts + 1)
    return [padded[ngram_starts + shift] for shift in range(order)], word_counts + 1


def _count_ngrams(
    texts: DataFrame, codes: np.ndarray, order: int, shards: int
) -> NgramTable:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        code_index = packed.RecordIndex(codes, 1)
        for batch in split_batches(batches, packed.SLICE_BYTES):
            words, _ = _encode_ngrams(batch["text"], code_index, order)
            yield np.stack([*words, np.ones_like(words[0])])

    return count_records(texts, extract_ngrams, order, shards)


def _build_word_codes(sample: DataFrame) -> np.ndarray:
    """Return `(hash, code)` for the most frequent words in a sample. The choice of words does not affect counts."""
    unigrams = _count_ngrams(
        sample, np.zeros((2, 0), np.int64), 1, _TOKENS_FOR_CODES // _TOKENS_PER_SHARD
    )
    unigrams.saved.release()
    hashes, counts = unigrams.frequent.compress(unigrams.frequent[0] != _END, 1)
    return np.stack([hashes[np.argsort(-counts)], _FIRST_WORD + np.arange(len(hashes))])


def _extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (entries[1:] for _, _, entries in packed.unpack_batches(batches))


def _build_context_table(model: KatzModel, order: int) -> NgramTable:
    """Compute the count and backoff weight of every context of the n-grams of the given order.

    The weight is the probability mass freed by discounting, divided by the lower-order mass of the
    words not seen after the context. Both are derived from the summed counts and discount losses of
    the context's n-grams and their suffixes, and from the count of the lower-order context.
    """
    width = order - 1
    table = model.ngrams[order]
    losses = model.losses
    unigram_total = model.unigram_total

    def build_suffix_requests(batches: Iterator[pa.RecordBatch]) -> Requests:
        return (
            (0, np.roll(entries, -1, axis=0))
            for _, _, entries in packed.unpack_batches(batches)
        )

    def handle_suffix_lookup(
        _: int, ngrams: np.ndarray, found: np.ndarray, values: np.ndarray
    ) -> Requests:
        counts, suffix_counts = ngrams[-2], values[0]
        stats = (
            counts,
            losses[order].take(counts, mode="clip"),
            suffix_counts,
            losses[width].take(suffix_counts, mode="clip"),
        )
        yield RESULT_KIND, np.vstack([ngrams[-1], ngrams[: width - 1], *stats])

    def compute_backoff_weights(
        sums: np.ndarray, lower_total: np.ndarray | int = unigram_total
    ) -> np.ndarray:
        count, loss, lower_count, lower_loss = sums[width:]
        total = count + (loss == 0)
        freed_mass = (total - count + loss * _DISCOUNT_UNIT) / total
        unseen_mass = (
            lower_total - lower_count + lower_loss * _DISCOUNT_UNIT
        ) / lower_total
        return np.vstack(
            [sums[:width], total, _quantize_log_probs(freed_mass / unseen_mass)]
        )

    def handle_context_lookup(
        _: int, sums: np.ndarray, found: np.ndarray, values: np.ndarray
    ) -> Requests:
        yield RESULT_KIND, compute_backoff_weights(np.roll(sums, 1, axis=0), values[0])

    ngram_stats = resolve_lookups(
        read_table_entries(table),
        build_suffix_requests,
        [model.ngrams[width]],
        handle_suffix_lookup,
        depth=[1],
        result_width=width,
    )
    if order == 2:
        contexts = build_table(
            ngram_stats.df, width, 2, table.shards, compute_backoff_weights
        )
    else:
        sums = build_table(ngram_stats.df, width, 4, table.shards)
        backoff_weights = resolve_lookups(
            read_table_entries(sums),
            build_suffix_requests,
            [model.contexts[width]],
            handle_context_lookup,
            [1],
            width,
        )
        contexts = build_table(backoff_weights.df, width, 2, table.shards)
        sums.saved.release()
        backoff_weights.release()
    ngram_stats.release()
    return contexts
