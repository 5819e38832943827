"""Benchmark decontamination: retrieve test items with BM25, then verify question and answer overlap.

Test items are indexed in chunks (`pieces`). Each document is split into passages two chunks long
with 50% overlap, so a copied chunk always falls entirely within one passage. Each passage is a query.
Block-max WAND retrieves every chunk for which the passage reaches a given fraction of the chunk's
BM25 self-score. A short quote from a long item scores below that threshold, so all quote-length
n-grams are looked up as well. Each candidate item is then compared word by word with the text around
the passage. Items too short for partial overlap to be meaningful are matched exactly.

The search never shuffles the documents. The index is broadcast in shards of bounded size, with one
scan of the documents per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from graphsets.llm.documents import DOC_KEY_EXPR, wrap_rows
from graphsets.llm.wand import BlockMaxIndex
from graphsets.llm.words import (
    HashedWords,
    ngrams,
    sizes_to_offsets,
    sizes_to_segment_ids,
    tokenize_normalised,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import Setting

MAX_INDEX_WORDS = Setting("spark.graphsets.indexWords", 2_000_000)
"""Number of test item words per broadcast index shard, at about 56 bytes each."""

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_HITS_SCHEMA = """doc STRUCT<doc_id: BIGINT, text_hash: BIGINT>, item BIGINT,
           score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds that determine whether a test item has leaked into a document.

    Matching ignores case, accents and punctuation; in scripts without spaces, each character is a
    word. A chunk has at most `piece_words` words and is retrieved when a passage reaches `min_score`
    of its BM25 self-score. An item is retrieved regardless of score if the text quotes `quote_words`
    consecutive words from it.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    `run_words` that also occur in the text; a shorter answer must occur in full. A retrieved item has
    leaked if both overlaps reach `min_overlap`, if the question overlap alone reaches
    `min_question_overlap`, or if the text quotes `quote_words` consecutive words from it.

    A question shorter than `min_item_words` also requires its answer to match. An item that short has
    leaked if it occurs as an exact phrase. An item shorter than `run_words` could occur in any text
    by chance, so it must match the entire document.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    run_words: int = 3
    quote_words: int = 13
    piece_words: int = 64
    min_item_words: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_score < 1
            or min(
                self.run_words, self.quote_words, self.piece_words, self.min_item_words
            )
            < 1
        ):
            raise ValueError("need 0 < min_score < 1 and positive numbers of words")

    @property
    def whole_words(self) -> int:
        """The word count below which items require an exact match."""
        return min(self.min_item_words, self.quote_words)


def find_leaked_items(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `(doc_id, item_id, score, question_overlap, answer_overlap)` for each item found in a document.

    `items` has an `item_id` and either a `question` and an `answer`, or a `text` whose last quarter
    is treated as the answer. Items with identical words are deduplicated, keeping the smallest id, and
    duplicate rows of `docs` are reported once. Every item with a letter or digit is searched for, and
    texts are never truncated. Null texts never match, and extra columns are ignored. If either input
    is empty, the result is empty.
    """
    return _find_matches(docs, items, config).selectExpr("doc.doc_id", "* EXCEPT (doc)")


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Summarise `find_leaked_items` as `(doc_id, contaminated, n_items, item_ids, best_score)` per row of `docs`."""
    return lookup_join(
        docs.selectExpr(DOC_KEY_EXPR),
        {"doc": _find_contaminated_docs(docs, items, config)},
        "left",
    ).selectExpr(
        "doc.doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "bigint(nvl(array_size(item_ids), 0)) AS n_items",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(best_score, 0) AS best_score",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that contain no test item."""
    return lookup_join(
        wrap_rows(docs),
        {"doc": _find_contaminated_docs(docs, items, config).select("doc")},
        "left_anti",
    ).select("row.*")


def _find_contaminated_docs(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> Snapshot:
    matches_by_doc = _find_matches(docs, items, config).groupBy("doc")
    return snapshot(
        matches_by_doc.agg(
            expr("sort_array(collect_list(item_id)) AS item_ids"),
            expr("max(score) AS best_score"),
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    catalog = _build_item_catalog(items, config)
    postings = snapshot(_build_postings(catalog, config)).df
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").selectExpr(
        DOC_KEY_EXPR, "text"
    )
    hits = docs.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    for shard in sorted(catalog.metrics["shards"]):
        in_shard = col("shard") == shard
        hits = hits.union(
            snapshot(
                _search(
                    texts, catalog.df.where(in_shard), postings.where(in_shard), config
                )
            ).df
        )
    best_hit = expr("max(struct(question_overlap, answer_overlap, score)) AS best")
    matches = lookup_join(
        hits.groupBy("doc", "item").agg(best_hit),
        {"item": catalog.select("item", "item_id")},
    )
    return matches.select(
        "doc", "item_id", "best.score", "best.question_overlap", "best.answer_overlap"
    )


def _hash_words(col_name: str) -> Column:
    @arrow_udf("array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = tokenize_normalised(texts)
        return pa.ListArray.from_arrays(words.offsets.astype(np.int32), words.hashes)

    return tokenize(col_name)


def _build_item_catalog(items: DataFrame, config: ContaminationConfig) -> Snapshot:
    """Return `(item, item_id, words, asked, pieces, shard)` per distinct item; `asked` is the question's word count.

    `item` is the cumulative word offset with items sorted by length, which keeps block-max bounds
    tight. Exact-match items have no chunks.
    """
    if {"question", "answer"} <= set(items.columns):
        qa_words = items.select(
            "item_id",
            _hash_words("question").alias("question"),
            _hash_words("answer").alias("answer"),
        )
        tokenized = qa_words.selectExpr(
            "item_id", "concat(question, answer) AS words", "size(question) AS asked"
        )
    else:
        tokenized = items.select(
            "item_id", _hash_words("text").alias("words")
        ).selectExpr("*", "size(words) - size(words) DIV 4 AS asked")
    distinct_items = (
        tokenized.groupBy("words", "asked")
        .agg(expr("min(item_id) AS item_id"))
        .selectExpr("*", "size(words) AS length", "xxhash64(words, asked) AS digest")
    )
    items_with_offsets = with_offset(
        snapshot(distinct_items).df.where("length > 0"),
        ["length", "digest"],
        length="length",
    )
    return snapshot(
        items_with_offsets.selectExpr(
            "offset AS item",
            "item_id",
            "words",
            "asked",
            f"IF(length < {config.whole_words}, 0, int(ceil(length / {config.piece_words}))) AS pieces",
            f"offset DIV {MAX_INDEX_WORDS(items.sparkSession)} AS shard",
        ),
        shards="collect_set(shard)",
        all_pieces="greatest(sum(pieces), 1)",
        all_words="greatest(sum(IF(pieces > 0, size(words), 0)), 1)",
    )


def _build_postings(catalog: Snapshot, config: ContaminationConfig) -> DataFrame:
    """Return `(shard, item, piece, term, impact)` with benchmark-wide BM25 weights that sum to 1 per chunk."""
    num_chunks = catalog.metrics["all_pieces"]
    mean_length = catalog.metrics["all_words"] / num_chunks
    term_freqs = snapshot(
        catalog.df.where("pieces > 0")
        .selectExpr(
            "shard",
            "item",
            "pieces",
            "size(words) AS length",
            "posexplode(words) AS (position, term)",
        )
        .groupBy(
            "shard",
            "item",
            expr("bigint(position) * pieces DIV length AS piece"),
            "term",
        )
        .agg(expr("count(*) AS tf"))
    )
    idf = snapshot(
        term_freqs.df.groupBy("term").agg(
            expr(f"ln(1 + ({num_chunks} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf")
        )
    )
    chunk_window = "OVER (PARTITION BY item, piece)"
    weight = f"idf * tf * {_K1 + 1}D / (tf + {_K1}D * ({1 - _B}D + {_B}D * sum(tf) {chunk_window} / {mean_length}D))"
    weighted = lookup_join(term_freqs, {"term": idf}).selectExpr(
        "shard", "item", "piece", "term", f"{weight} AS weight"
    )
    return weighted.selectExpr(
        "* EXCEPT (weight)", f"weight / sum(weight) {chunk_window} AS impact"
    )


class _NgramIndex:
    """An inverted index from each item n-gram of `length` words to the chunks containing its middle word."""

    def __init__(
        self, items: HashedWords, chunk_counts: np.ndarray, length: int
    ) -> None:
        self._length = length
        hashes, rows, midpoints = self._runs(items)
        order = np.argsort(hashes)
        group_starts = find_run_starts(hashes[order])
        self._known = pd.Index(hashes[order[group_starts]])
        self._offsets = np.append(group_starts, len(hashes))
        self._entries = (
            sizes_to_offsets(chunk_counts)[rows]
            + midpoints * chunk_counts[rows] // items.sizes()[rows]
        )[order]

    def search(
        self, texts: HashedWords, passage_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(passage, chunk)` for each n-gram match, given the word offset at which each passage starts."""
        hashes, rows, midpoints = self._runs(texts)
        ngram_ids = self._known.get_indexer(hashes)
        matches = np.flatnonzero(ngram_ids >= 0)
        passages = (
            np.searchsorted(
                passage_starts,
                texts.offsets[rows[matches]] + midpoints[matches],
                "right",
            )
            - 1
        )
        group_starts = find_run_starts(passages)
        for passage, matched_ids in zip(
            passages[group_starts].tolist(),
            np.split(ngram_ids[matches], group_starts[1:]),
        ):
            chunks = self._entries[
                concat_ranges(
                    self._offsets[matched_ids],
                    self._offsets[matched_ids + 1] - self._offsets[matched_ids],
                )
            ]
            yield from ((passage, chunk) for chunk in np.unique(chunks).tolist())

    def _runs(self, texts: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's hash, the index of its text, and the position of its middle word in that text."""
        counts = np.maximum(texts.sizes() - self._length + 1, 0)
        rows = sizes_to_segment_ids(counts)
        positions = concat_ranges(texts.offsets[:-1], counts)
        return (
            ngrams(texts.hashes, self._length)[positions],
            rows,
            positions - texts.offsets[rows] + self._length // 2,
        )


class _ExactMatchIndex:
    """An index of the items too short to be chunked, keyed by the hash of their full word sequence."""

    def __init__(
        self, items: HashedWords, chunk_counts: np.ndarray, ngram_size: int
    ) -> None:
        self._run_words, self._by_length = ngram_size, {}
        for length in np.unique(items.sizes()[chunk_counts == 0]).tolist():
            item_indices = np.flatnonzero(items.sizes() == length)
            hashes = ngrams(items.hashes, length)[items.offsets[item_indices]]
            self._by_length[length] = pd.DataFrame(
                {"place": item_indices}, index=hashes
            )

    def search(self, texts: HashedWords) -> Iterator[tuple[int, int]]:
        """Yield `(text index, item index)` for each item found in a text."""
        sizes = texts.sizes()
        for length, items_by_hash in self._by_length.items():
            counts = np.maximum(sizes - length + 1, 0) * (
                (sizes == length) | (length >= self._run_words)
            )
            hashes = ngrams(texts.hashes, length)[
                concat_ranges(texts.offsets[:-1], counts)
            ]
            matches = (
                pd.DataFrame({"run": hashes, "text": sizes_to_segment_ids(counts)})
                .join(items_by_hash, "run", "inner")
                .drop_duplicates()
            )
            yield from zip(matches["text"].tolist(), matches["place"].tolist())


def _search(
    texts: DataFrame,
    catalog: DataFrame,
    postings: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Search all passages against one index shard and return the verified hits."""
    items = (
        catalog.select("item", "asked", "pieces", "words")
        .toArrow()
        .sort_by("item")
        .combine_chunks()
        .to_batches()[0]
    )
    item_keys = items["item"].to_numpy()
    chunk_counts = items["pieces"].to_numpy()
    item, piece, term, impact = (
        column.to_numpy() for column in postings.drop("shard").toArrow().columns
    )
    bm25_index = BlockMaxIndex(
        term,
        sizes_to_offsets(chunk_counts)[np.searchsorted(item_keys, item)] + piece,
        impact,
    )
    item_words = HashedWords(
        items["words"].flatten().to_numpy(),
        sizes_to_offsets(items["words"].value_lengths().to_numpy()),
    )
    ngram_index = _NgramIndex(item_words, chunk_counts, config.quote_words)
    exact_index = _ExactMatchIndex(item_words, chunk_counts, config.run_words)
    chunk_to_item = sizes_to_segment_ids(chunk_counts)
    stride = config.piece_words

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalised(batch["text"])
            hashes = words.hashes
            terms = bm25_index.term_numbers(words.hashes)
            passage_counts = np.maximum((words.sizes() - 1) // stride, 1)
            rows = sizes_to_segment_ids(passage_counts)
            starts = words.offsets[rows] + stride * concat_ranges(
                np.zeros_like(passage_counts), passage_counts
            )
            stops = np.minimum(starts + 2 * stride, words.offsets[rows + 1])
            query_sizes, query_terms = _get_distinct_terms(terms, starts, stops)
            scores = {
                (passage, chunk): score
                for passage, chunk, score in bm25_index.search(
                    query_sizes, query_terms, config.min_score
                )
            }
            query_offsets = sizes_to_offsets(query_sizes)
            for passage, chunk in ngram_index.search(words, starts):
                if (passage, chunk) not in scores:
                    scores[passage, chunk] = bm25_index.score(
                        query_terms[
                            query_offsets[passage] : query_offsets[passage + 1]
                        ],
                        chunk,
                    )
            hits = [
                (row, item_keys[item_index], 1.0, 1.0, 1.0)
                for row, item_index in exact_index.search(words)
            ]
            for (passage, chunk), score in scores.items():
                row, item_index = rows[passage], chunk_to_item[chunk]
                candidate_words = items["words"][item_index].values.to_numpy()
                context_start = max(
                    starts[passage] - len(candidate_words), words.offsets[row]
                )
                context = hashes[
                    context_start : min(
                        stops[passage] + len(candidate_words), words.offsets[row + 1]
                    )
                ]
                if overlaps := _verify_overlap(
                    candidate_words, items["asked"][item_index].as_py(), context, config
                ):
                    hits.append(
                        (
                            row,
                            item_keys[item_index],
                            min(round(score, 9), 1.0),
                            *overlaps,
                        )
                    )
            if hits:
                hit_rows, *fields = map(np.array, zip(*hits))
                yield pa.record_batch(
                    [batch["doc"].take(hit_rows), *fields],
                    ["doc", "item", "score", "question_overlap", "answer_overlap"],
                )

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)


def _get_distinct_terms(
    terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct indexed terms per passage, and those terms as a flat array."""
    indexed_offsets = sizes_to_offsets(terms >= 0)
    sizes = indexed_offsets[stops] - indexed_offsets[starts]
    pairs = np.sort(
        sizes_to_segment_ids(sizes) << 32
        | terms[terms >= 0][concat_ranges(indexed_offsets[starts], sizes)]
    )
    pairs = pairs[find_run_starts(pairs)]
    return np.bincount(pairs >> 32, minlength=len(starts)), pairs & (2**32 - 1)


def _verify_overlap(
    item: np.ndarray,
    question_length: int,
    text: np.ndarray,
    config: ContaminationConfig,
) -> tuple[float, float] | None:
    """Return the question and answer overlaps if they indicate a leak, else None. An empty part has full overlap."""
    ngram_matches = _match_ngrams(item, text, config.run_words)
    if not ngram_matches.any():
        return None
    covered = (
        np.convolve(ngram_matches, np.ones(len(item) - len(ngram_matches) + 1)) > 0
    )

    def compute_overlap(span: slice) -> float:
        words = item[span]
        if len(words) >= config.run_words:
            return float(covered[span].mean())
        return float(not len(words) or _match_ngrams(words, text, config.run_words)[0])

    question_overlap = compute_overlap(slice(question_length))
    answer_overlap = compute_overlap(slice(question_length, None))
    is_question_match = (
        question_overlap >= config.min_question_overlap
        and question_length >= config.min_item_words
    )
    is_quoted = (
        covered.sum() >= config.quote_words
        and _match_ngrams(item, text, config.quote_words).any()
    )
    return (
        (question_overlap, answer_overlap)
        if is_question_match
        or is_quoted
        or min(question_overlap, answer_overlap) >= config.min_overlap
        else None
    )


def _match_ngrams(words: np.ndarray, text: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the n-grams of `words` that occur in `text`. A shorter input is treated as one n-gram."""
    ngram_size = min(ngram_size, len(words))
    text_ngrams = set(ngrams(text, ngram_size).tolist())
    return np.array(
        [ngram in text_ngrams for ngram in ngrams(words, ngram_size).tolist()]
    )
