"""BM25 lexical search that scores each distinct bag of words once.

Text is split into terms on ASCII punctuation, whitespace and control characters, and A-Z is
lowercased. With N documents that have at least one term and L terms in total, BM25 is computed
with integer values:

    w     = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))          for a term in df documents
    m     = 100 - b + (b * n * N) div L                           for a document of n terms
    score = sum of w * ((10^9 * tf) div (1000 * tf + k * m))      over the item's terms, repeats included

A document's score therefore depends only on `m` and on its frequencies of the terms that occur in
some item (query). Documents that agree on both form an equivalence class. Classes are matched by
hash and verified against the actual frequencies. Each class is scored once, and only the top-ranked
classes are expanded into their member documents.

Items are broadcast in shards sized in bytes, with one pass over the documents per shard. Document
texts are never shuffled, and each task emits only its top classes for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from graphsets.llm.words import (
    slice_by_size,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    split_batches,
    bytes_to_texts,
    texts_to_bytes,
)
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import top_n_per_group, with_offset
from graphsets.plans.scratch import Snapshot, keep_only_result, snapshot
from graphsets.plans.settings import Setting

SEARCH_BYTES = Setting("spark.graphsets.searchBytes", 16 * 1024 * 1024)
"""Target size in bytes of the item terms and postings in one broadcast shard."""

_SLICE_BYTES = 4 * 1024 * 1024
_POSTING_BYTES = 24
_PRODUCTS_AT_ONCE = 1_000_000
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_TERMS = rf"""regexp_extract_all(translate(nvl(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                 '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+', 0)"""
_BEST_FIRST = "score DESC, doc_id NULLS LAST"


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters: `top` is the maximum results per item, `k` is k1 in tenths, and `b` is b in percent."""

    top: int = 20
    k: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        if self.top < 1 or self.k < 0 or not 0 <= self.b <= 100:
            raise ValueError("need a positive top, k of at least 0 and b from 0 to 100")


def search(
    docs: DataFrame, items: DataFrame, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return `(item_id, rank, doc_id, score)` for the top documents with a positive score for each item.

    `items` holds the queries, with columns `item_id` and `text`. Ranks start at 1, and ties are
    broken by ascending `doc_id`, nulls last. Rows in both inputs are treated individually, even if
    their id is null or duplicated, and other columns are ignored. Texts are never truncated; a null
    or empty text has no terms and never matches. If either input is empty, the result is empty.
    """
    catalog = _build_item_catalog(items)

    def rank_shard(shard: int) -> DataFrame:
        shard_items = catalog.df.where(col("shard") == shard)
        return keep_only_result(
            docs.sparkSession, lambda: _rank_documents(docs, shard_items, config)
        ).df

    results = reduce(
        DataFrame.union, map(rank_shard, sorted(catalog.metrics["shards"] or [0]))
    )
    results_with_ids = lookup_join(results, {"item": catalog.select("item", "item_id")})
    return results_with_ids.selectExpr(
        "item_id", "int(place) AS rank", "doc_id", "score"
    )


def _build_item_catalog(items: DataFrame) -> Snapshot:
    """Return `(item, item_id, terms, shard)` for each row with terms; `item` is its cumulative byte offset."""
    tokenized = items.selectExpr(
        "item_id", f"{_TERMS} AS terms", "monotonically_increasing_id() AS serial"
    )
    size_sql = (
        f"(octet_length(array_join(terms, '')) + {_POSTING_BYTES}L * size(terms))"
    )
    items_with_offsets = with_offset(
        snapshot(tokenized).df.where("size(terms) > 0"), ["serial"], length=size_sql
    )
    shard_sql = f"offset DIV {SEARCH_BYTES(items.sparkSession)} AS shard"
    return snapshot(
        items_with_offsets.selectExpr("offset AS item", "item_id", "terms", shard_sql),
        shards="collect_set(shard)",
    )


def _rank_documents(docs: DataFrame, items: DataFrame, config: BM25Config) -> DataFrame:
    """Return `(item, doc_id, score, place)` for the top documents of each item in one shard."""
    postings = (
        items.selectExpr("item", "explode(terms) AS term")
        .groupBy("term", "item")
        .count()
        .toArrow()
    )
    terms = (
        postings["term"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    )
    bags = snapshot(
        _build_bags_of_words(docs, terms.dictionary),
        documents="count_if(n > 0)",
        terms="sum(n)",
    )
    num_docs = bags.metrics["documents"]
    total_terms = bags.metrics["terms"] or 1

    length_norm_sql = f"{100 - config.b} + (CAST(n AS DECIMAL(19)) * {config.b * num_docs}BD) DIV {total_terms} AS m"
    members = (
        bags.df.where("length(bag) > 0")
        .selectExpr("doc_id", "bag", length_norm_sql)
        .withColumn("hash", xxhash64("m", "bag"))
    )
    classes = snapshot(
        members.groupBy("hash", "m", "bag")
        .agg(expr("min(doc_id) AS doc_id"))
        .selectExpr("*", "monotonically_increasing_id() AS class")
    )
    term_ids = terms.indices.to_numpy()
    weights = (
        _compute_term_weights(bags.df, len(terms.dictionary), num_docs)[term_ids]
        * postings["count"].to_numpy()
    )
    scorer = _BM25Scorer(term_ids, postings["item"].to_numpy(), weights, config)
    scored = classes.df.drop("hash").mapInArrow(
        scorer.best, "item BIGINT, score BIGINT, doc_id BIGINT, class BIGINT"
    )
    # Classes are ranked by score and smallest doc_id, so one outranked by `top` others has no member in the results.
    top_classes = snapshot(
        top_n_per_group(scored, "item", _BEST_FIRST, config.top).select(
            "item", "score", "class"
        )
    )
    expanded = lookup_join(
        top_classes,
        {"class": _first_members(members, classes, top_classes, config.top)},
    )
    candidates = expanded.selectExpr("item", "score", "inline(members)")
    return top_n_per_group(candidates, "item", _BEST_FIRST, config.top)


def _build_bags_of_words(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return `(doc_id, n, bag)` for each document.

    `n` is the total term count, and `bag` packs a 32-bit `(term id, tf)` pair for each of the
    document's terms that is in `vocabulary`.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            terms, doc_lengths = _terms(batch["text"])
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            doc_term_keys, counts = np.unique(
                (sizes_to_segment_ids(doc_lengths) << 32 | term_ids)[term_ids >= 0],
                return_counts=True,
            )
            entries = (
                np.column_stack([doc_term_keys & (2**32 - 1), counts])
                .astype("<u4")
                .ravel()
            )
            offsets = 8 * np.searchsorted(
                doc_term_keys >> 32, np.arange(len(batch) + 1)
            ).astype(np.int32)
            bags = pa.Array.from_buffers(
                pa.binary(), len(batch), [None, *map(pa.py_buffer, (offsets, entries))]
            )
            yield pa.record_batch(
                [batch["doc_id"], doc_lengths, bags], ["doc_id", "n", "bag"]
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        count_terms, "doc_id BIGINT, n BIGINT, bag BINARY"
    )


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat array of terms and the term count of each text."""
    data, offsets = texts_to_bytes(pc.ascii_lower(texts))
    is_term_byte = _IS_TERM_BYTE[data]
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = data[is_term_byte]
    terms = bytes_to_texts(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the bags into flat arrays of term ids and term frequencies, and the entry count of each bag."""
    data, offsets = texts_to_bytes(bags.cast(pa.large_binary()).view(pa.large_string()))
    term_ids, term_freqs = np.frombuffer(data, "<u4").reshape(-1, 2).T.astype(np.int64)
    return term_ids, term_freqs, np.diff(offsets) // 8


def _compute_term_weights(bags: DataFrame, terms: int, documents: int) -> np.ndarray:
    """Compute the IDF weight `w` for each term id in a shard."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(terms, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(_entries(batch["bag"])[0], minlength=terms)
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "df"]
        )

    idf = expr(f"floor(1000 * ln({2 * documents + 2}D / (2 * sum(df) + 1))) AS w")
    idf_table = (
        bags.select("bag")
        .mapInArrow(count_doc_freqs, "term BIGINT, df BIGINT")
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    weights = np.zeros(terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["w"].to_numpy()
    return weights


class _BM25Scorer:
    """Scores document classes against an inverted index of one shard of items.

    The index is built from parallel arrays of term ids, items and summed weights.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        config: BM25Config,
    ) -> None:
        sort_order = np.argsort(terms)
        self._items, self._columns = np.unique(items[sort_order], return_inverse=True)
        self._weights = weights[sort_order]
        self._starts = sizes_to_offsets(np.bincount(terms))
        self._ranking = config

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `top` classes for each item within one partition."""
        min_scores = np.ones(len(self._items), np.int64)
        # Each candidate is a column of (item index, negated score, doc_id is null, doc_id, class).
        candidates = [np.zeros((5, 0), np.int64)]
        num_pending = 0
        for batch in batches:
            key_fields = (
                batch["doc_id"].is_null(),
                batch["doc_id"].fill_null(0),
                batch["class"],
            )
            class_keys = np.stack(
                [field.to_numpy(zero_copy_only=False) for field in key_fields]
            )
            for row_offset, scores in self._scores(batch):
                rows, item_indices = np.nonzero(scores >= min_scores)
                candidates.append(
                    np.vstack(
                        [
                            item_indices,
                            -scores[rows, item_indices],
                            class_keys[:, row_offset + rows],
                        ]
                    )
                )
                num_pending += len(rows)
                if num_pending > self._ranking.top * len(min_scores):
                    candidates = [self._leading(np.hstack(candidates), min_scores)]
                    num_pending = 0
        item_indices, negated_scores, is_null, doc_ids, classes = self._leading(
            np.hstack(candidates), min_scores
        )
        output_columns = [
            self._items[item_indices],
            -negated_scores,
            pa.array(doc_ids, mask=is_null > 0),
            classes,
        ]
        yield pa.record_batch(output_columns, ["item", "score", "doc_id", "class"])

    def _scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Score the classes in chunks, yielding each chunk's row offset and its class-by-item score matrix."""
        term_ids, term_freqs, bag_sizes = _entries(batch["bag"])
        rows = sizes_to_segment_ids(bag_sizes)
        offsets = sizes_to_offsets(bag_sizes)
        posting_counts = np.diff(self._starts)[term_ids]
        impacts = (
            10**9
            * term_freqs
            // (1000 * term_freqs + self._ranking.k * batch["m"].to_numpy()[rows])
        )
        num_items = len(self._items)
        for chunk in slice_by_size(
            np.diff(sizes_to_offsets(posting_counts)[offsets]) + num_items,
            _PRODUCTS_AT_ONCE,
        ):
            entry_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            postings = concat_ranges(
                self._starts[term_ids[entry_slice]], posting_counts[entry_slice]
            )
            flat_indices = (
                np.repeat(
                    (rows[entry_slice] - chunk.start) * num_items,
                    posting_counts[entry_slice],
                )
                + self._columns[postings]
            )
            scores = np.zeros((chunk.stop - chunk.start) * num_items, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(impacts[entry_slice], posting_counts[entry_slice])
                * self._weights[postings],
            )
            yield chunk.start, scores.reshape(-1, num_items)

    def _leading(self, candidates: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the `top` candidates for each item.

        For each item with a full list, updates `min_scores` in place to its lowest retained score.
        """
        sorted_candidates = candidates[:, np.lexsort(candidates[::-1])]
        run_starts = find_run_starts(sorted_candidates[0])
        ranks = concat_ranges(
            np.zeros_like(run_starts),
            np.diff(run_starts, append=sorted_candidates.shape[1]),
        )
        cutoff_candidates = sorted_candidates[:, ranks == self._ranking.top - 1]
        min_scores[cutoff_candidates[0]] = -cutoff_candidates[1]
        return np.ascontiguousarray(sorted_candidates[:, ranks < self._ranking.top])


def _first_members(
    members: DataFrame, classes: Snapshot, winners: Snapshot, count: int
) -> Snapshot:
    """Return `(class, members)` with the `count` smallest doc ids of each class in `winners`.

    Members of a class tie on score, so no others can appear in the results.
    """
    top_classes = lookup_join(
        classes, {"class": snapshot(winners.df.select("class").distinct())}, "left_semi"
    )
    top_classes = snapshot(
        top_classes.selectExpr("hash", "class", "m AS class_m", "bag AS class_bag")
    )
    verified = (
        lookup_join(members, {"hash": top_classes})
        .where("m = class_m AND bag = class_bag")
        .select("class", "doc_id")
    )
    top_members = top_n_per_group(verified, "class", "doc_id NULLS LAST", count)
    return snapshot(
        top_members.groupBy("class").agg(
            expr("collect_list(struct(doc_id)) AS members")
        )
    )
