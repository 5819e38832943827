"""Exact token counts for byte-level BPE, with a shortcut for whole tokens.

Being in the vocabulary does not make a string one token: the merges may never assemble it. Each
vocabulary string is therefore encoded once beforehand, and those that come out whole are recorded.
A pre-token among them counts as one without any merging, and only the others go through the merges.

Counting is a single pass without a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from tokenizers import Tokenizer

from graphsets.llm.words import (
    sizes_to_offsets,
    bytes_to_texts,
    texts_to_bytes,
    slice_texts,
)

_SLICE_BYTES = 4 * 1024 * 1024
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 40

# The first bytes, in UTF-8, of the white space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, with the strings that are proven to encode as one token."""

    definition: str
    whole_tokens: frozenset[str]
    added_tokens: tuple[str, ...]


def load_vocabulary(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Vocabulary:
    """Read a `tokenizers` file from `folder`, by default `$TOKENIZER_DIR`, and prove its whole tokens."""
    return verify_whole_tokens(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def verify_whole_tokens(definition: str) -> Vocabulary:
    """Run the merges on every vocabulary string. Raises `ValueError` unless the tokenizer is plain byte-level BPE."""
    spec = json.loads(definition)
    splitter = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    if (
        spec["model"].get("type") != "BPE"
        or spec["model"].get("dropout")
        or spec.get("normalizer")
        or (
            splitter.get("type"),
            splitter.get("use_regex", True),
            splitter.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in added
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space or space-sensitive added tokens is supported"
        )
    model = Tokenizer.from_str(definition).model
    whole = frozenset(
        string for string in spec["model"]["vocab"] if len(model.tokenize(string)) == 1
    )
    return Vocabulary(definition, whole, tuple(token["content"] for token in added))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """`(doc_id, n_bytes, n_tokens, over_limit)` for each row, repeated rows and null ids included.

    Null text counts as empty. Nothing is added, padded or cut off, and the string of a special
    token inside a text counts as that token. Other columns are ignored; an empty table gives no rows.
    """
    counted = docs.select(
        "doc_id",
        expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The number of tokens in a string column; 0 for null."""

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count_texts(texts[cut])
                        for cut in slice_texts(texts, _SLICE_BYTES)
                    ]
                )
            )

    return count(text)


class _TokenCounter:
    """Counts within one task.

    A space before a visible character always begins a pre-token, so texts can be cut there into
    chunks that are counted on their own, each distinct chunk once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = vocabulary.whole_tokens
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._between_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._remembered = lru_cache(_MAX_CACHED_CHUNKS)(self._count_chunk)
        self._begins_chunk = np.arange(256) > ord(" ")
        self._begins_chunk[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in longest_first),
            ]
        ] = False

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = texts_to_bytes(texts)
        is_edge = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_edge[spaces[self._begins_chunk[data[spaces + 1]]]] = is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        chunks = bytes_to_texts(data, edges).dictionary_encode()
        counts = [
            (
                self._remembered(chunk)
                if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
                else self._count_chunk(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        running = sizes_to_offsets(
            np.array(counts, np.int64)[chunks.indices.to_numpy()]
        )
        return np.diff(running[np.searchsorted(edges, offsets)])

    def _count_chunk(self, chunk: str) -> int:
        pieces = self._between_added(chunk)
        count = len(pieces) - 1
        for piece in pieces:
            for pre_token, _ in self._pre_tokenize(piece):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count
