"""Encode batches of texts to token ids that exactly match the `tokenizers` library. Runs on executors.

Byte-level BPE never merges across word boundaries, so texts are split into chunks at those boundaries
and each distinct chunk is encoded only once. With any other tokenizer, texts are encoded whole.
"""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from graphsets.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    bytes_to_texts,
    texts_to_bytes,
)

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 40
_CHUNKS_PER_CALL = 200


def load_tokenizer_definition(
    file_name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Read a `tokenizers` JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def get_max_token_id(tokenizer_json: str) -> int:
    """Return the highest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values())


class Encoder:
    """Batch encoder that applies no special tokens, padding or truncation. Null text is treated as empty."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has a single core, and each extra tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_chunks = _is_plain_byte_level(config)
        self._known: dict[str, bytes] = {}
        if self._by_chunks:
            # Disable the library's cache: it would never be hit, and it outlives the tokenizer.
            self._tokenizer.model._resize_cache(0)

        vocabulary = self._tokenizer.get_vocab()
        added_tokens = config.get("added_tokens") or []
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[[token["id"] for token in added_tokens]] = [
            len(token["content"].encode()) for token in added_tokens
        ]
        not_in_added_tokens = ~_build_byte_mask(
            "".join(token["content"] for token in added_tokens)
        )
        self._is_space = _build_byte_mask(string.whitespace) & not_in_added_tokens
        self._is_mark = _build_byte_mask(string.punctuation) & not_in_added_tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_chunks:
            return self._by_library(texts.fill_null("").to_pylist())
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(self._is_space[data])
        punct_idx = np.flatnonzero(self._is_mark[data])
        is_boundary[space_idx[_follows_non_whitespace(data, space_idx)]] = True
        is_boundary[
            punct_idx[
                _build_byte_mask(string.ascii_letters + string.digits)[
                    data[punct_idx - 1]
                ]
            ]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = bytes_to_texts(data, boundaries).dictionary_encode()
        packed = self._packed_ids(chunks.dictionary)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        indices = chunks.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), np.uint32)[
            concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        ]
        return (
            ids,
            sizes_to_offsets(sizes[indices])[np.searchsorted(boundaries, offsets)],
        )

    def _packed_ids(self, chunks: pa.Array) -> list[bytes]:
        """Return the token ids of each distinct chunk as packed bytes, using the cache where possible."""
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, texts))
        cache_misses = np.array(
            [idx for idx, ids in enumerate(packed) if ids is None], np.int64
        )
        data, offsets = texts_to_bytes(chunks.take(cache_misses))
        can_concat = self._is_space[data[offsets[:-1]]] & _follows_non_whitespace(
            data, offsets[1:]
        )
        for indices, (ids, token_offsets) in (
            (
                cache_misses[can_concat],
                self._joined(chunks.take(cache_misses[can_concat])),
            ),
            (
                cache_misses[~can_concat],
                self._by_library(chunks.take(cache_misses[~can_concat]).to_pylist()),
            ),
        ):
            id_bytes = ids.tobytes()
            byte_offsets = (4 * token_offsets).tolist()
            for idx, start, stop in zip(
                indices.tolist(), byte_offsets, byte_offsets[1:]
            ):
                packed[idx] = id_bytes[start:stop]
                if len(texts[idx]) <= _MAX_CACHED_CHUNK_LENGTH:
                    self._known[texts[idx]] = packed[idx]
        return packed

    def _joined(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate and encode chunks that cannot merge with each other, then split the ids by byte length."""
        data, offsets = texts_to_bytes(chunks)
        group_offsets = np.append(offsets[:-1:_CHUNKS_PER_CALL], offsets[-1])
        ids, _ = self._by_library(bytes_to_texts(data, group_offsets).to_pylist())
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens map losslessly to the input bytes and each word is tokenized independently."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config.get("added_tokens") or []
        )
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 and E3.
    """
    last, second_last, third_last = (
        data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3)
    )
    return np.where(
        last < 0x80,
        last > 0x20,
        (second_last > 0xC2) | ((second_last < 0xC0) & (third_last > 0xE3)),
    )
