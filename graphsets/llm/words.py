"""Tokenize batches of texts into arrays of 64-bit word and n-gram hashes. Runs on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1024 * 1024

_ASCII_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"

# Unicode character name prefixes of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `max_bytes`, to bound the size of intermediate arrays."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `max_bytes` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], max_bytes)
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace, lowercase A-Z, and hash the words."""
    data, offsets = _append_trailing_space(texts)
    return _hash_words(np.frombuffer(data.lower(), np.uint8), offsets)


def tokenize_normalised(texts: pa.Array) -> HashedWords:
    """Hash alphanumeric runs, lowercased and stripped of accents. Scripts without spaces are split per character."""
    data, offsets = _append_trailing_space(texts)
    data = np.frombuffer(data.translate(_ASCII_NORMALISATION_TABLE), np.uint8).copy()
    # Normalise each distinct non-ASCII character once, then overwrite all its occurrences in place.
    starts = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[starts] >= 0xE0).astype(np.int64) + (data[starts] >= 0xF0)
    codes, characters = pd.factorize(
        _sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS[lengths]
    )
    characters = characters.astype("<u4").view("S4").tolist()
    normalised = np.frombuffer(b"".join(map(_normalise_char, characters)), np.uint8)
    data[concat_ranges(starts, lengths)] = normalised[concat_ranges(4 * codes, lengths)]
    unicode_names = (
        unicodedata.name(character.decode(), "") for character in characters
    )
    is_unspaced = np.fromiter(
        (name.startswith(_UNSPACED_SCRIPTS) for name in unicode_names), bool
    )[codes]
    if is_unspaced.any():
        space_positions = np.column_stack([starts, starts + lengths])[
            is_unspaced
        ].ravel()
        data = np.insert(data, space_positions, ord(" "))
        offsets = offsets + np.searchsorted(space_positions, offsets)
    is_padding = data == ord(_PAD_BYTE)
    return _hash_words(
        data[~is_padding],
        offsets - np.searchsorted(np.flatnonzero(is_padding), offsets),
    )


def _normalise_char(encoded: bytes) -> bytes:
    """Return a character's normalised form, or the original if that form takes more bytes, padded to four bytes."""
    base_chars = (
        char
        for char in unicodedata.normalize("NFKD", encoded.decode()).casefold()
        if not unicodedata.combining(char)
    )
    cleaned = "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in base_chars
    )
    normalised = unicodedata.normalize("NFC", cleaned).encode()
    return (normalised if len(normalised) <= len(encoded) else encoded).ljust(
        4, _PAD_BYTE
    )


def _append_trailing_space(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    return data.tobytes(), offsets


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Hash each word by summing the hashes of its eight-byte chunks, each combined with the remaining length."""
    is_space = np.append(True, (data == 32) | (data - np.uint8(9) < 5))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2]
    stops = boundaries[1::2]
    chunks = _sliding_uint64_view(data)

    def hash_chunks(chunk_starts: np.ndarray, word_stops: np.ndarray) -> np.ndarray:
        remaining = word_stops - chunk_starts
        return combine_hashes(
            [
                remaining,
                chunks[chunk_starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            ]
        )

    hashes = hash_chunks(starts, stops)
    long_words = np.flatnonzero(stops - starts > 8)
    num_extra_chunks = (stops[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx]
            + 8 * concat_ranges(np.ones_like(long_words), num_extra_chunks),
            stops[word_idx],
        ),
    )
    return HashedWords(hashes, np.searchsorted(boundaries, offsets) // 2)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length `int64` arrays element-wise into 64-bit hashes. The result depends on column order."""
    state = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        # Constants from the SplitMix64 finaliser.
        state = state + column.view(np.uint64)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state.view(np.int64)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each sliding window of `n` words."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    return combine_hashes(hashes[shift : shift + num_ngrams] for shift in range(n))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each `(start, size)` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
