"""Write and read token ids as Arrow stream files of fixed-length training sequences.

Documents are tokenized in ascending `doc_id` order, each followed by an end-of-document id, and the
ids are packed into fixed-length sequences. Each row of a file is one sequence:

| Column | Type | Description |
| --- | --- | --- |
| `input_ids` | fixed-size list of uint16, or uint32 for larger vocabularies | token ids |
| `attention_mask` | fixed-size list of bool | false for the padding at the end of a file |
| `document_mask` | fixed-size list of bool | true at the first token of a document |
| `doc_ids` | list of int64 | ids of the documents that start in the sequence |

The end id may also occur inside a text, so only `document_mask` reliably marks document boundaries.

Texts are shuffled once, range-partitioned by id, and each task streams its partition into files of
whole documents. A Parquet `manifest` lists the files in order with the byte offset of every batch,
so any sequence can be read with a single seek. Task retries are safe: each attempt writes to unique
file names, and only files listed in the manifest are considered committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from graphsets.llm.documents import limit_arrow_batch_size
from graphsets.llm.token_ids import Encoder, get_max_token_id
from graphsets.llm.words import split_batches
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import scratch_scope, shuffles_released, snapshot
from graphsets.plans.settings import get_parallelism
from graphsets.sources import folders

_SLICE_BYTES = 2 * 1024 * 1024
_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = """task BIGINT, part BIGINT, file STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT,
            batch_sequences BIGINT, batch_positions ARRAY<BIGINT>"""


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout options. Files roll over at the first document boundary at or after `file_tokens` tokens."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 2**27

    def __post_init__(self) -> None:
        if not all(0 <= value < 2**32 for value in (self.end_id, self.pad_id)):
            raise ValueError("end_id and pad_id must fit in 32 unsigned bits")
        if min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1:
            raise ValueError(
                "sequence_length, batch_sequences and file_tokens must be positive"
            )


class TokenSequence(NamedTuple):
    """One row of a token file. The first three fields are zero-copy views of the file's buffers."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    document_mask: pa.BooleanArray
    doc_ids: list[int | None]


class _DocumentBatch(NamedTuple):
    """A batch of tokenized documents. The tokens of document `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def part(self, start: int, stop: int) -> _DocumentBatch:
        offsets = self.offsets[start : stop + 1]
        return _DocumentBatch(
            self.doc_ids[start:stop],
            self.ids[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, layout: TokenFileLayout
) -> DataFrame:
    """Tokenize each row's full `text` with a `tokenizers` definition and write it to the new directory `path`.

    Returns the manifest (see `read_manifest`). `path` must be accessible to pyarrow on every executor.
    A null or empty text produces only the end id, and a long text spans multiple sequences. Null ids
    sort last, rows with the same id are ordered by text hash, and duplicate rows are preserved. Other
    columns are ignored. Empty input produces an empty manifest and no token files. Token order is
    deterministic, but file boundaries, and therefore padding, may differ between runs.
    """
    spark = docs.sparkSession
    folders.require_absent(spark, path)
    folder = folders.qualify_path(spark, path)
    id_dtype = np.dtype(
        "<u2"
        if max(get_max_token_id(tokenizer_json), layout.end_id, layout.pad_id) < 2**16
        else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            doc_batches = _encode_batches(
                chain([first_batch], batches), Encoder(tokenizer_json), layout.end_id
            )
            yield from _write_files(
                doc_batches, folder, first_batch["task"][0].as_py(), id_dtype, layout
            )

    # The last key is only a salt, so a large group of duplicate rows can span several range partitions.
    sort_cols = ["no_id", "doc_id", "text_hash", "origin"]
    key_exprs = [
        "doc_id IS NULL AS no_id",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS origin",
    ]
    partitioned_df = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", *key_exprs)
        .repartitionByRange(get_parallelism(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr("doc_id", "text", "spark_partition_id() AS task")
    )
    with scratch_scope(spark):
        with shuffles_released(spark), limit_arrow_batch_size(spark):
            manifest_df = snapshot(
                partitioned_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
            ).df
        for count_col, offset_col in (
            ("n_tokens", "first_token"),
            ("n_sequences", "first_sequence"),
        ):
            manifest_df = with_offset(
                manifest_df, ["task", "part"], length=count_col
            ).withColumnRenamed("offset", offset_col)
        manifest_df.drop("task", "part").hint("rebalance").write.parquet(
            folders.join_path(path, _MANIFEST_DIR)
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its counts, batch offsets, and global `first_token` and `first_sequence`."""
    return spark.read.parquet(folders.join_path(path, _MANIFEST_DIR))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids, sequence)` for each document in the token files.

    `ids` holds little-endian uint32 values, including the end id. `start` is the document's global
    token offset, excluding padding, and `sequence` is the index of the sequence in which it starts.
    """
    folder = folders.qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _opened(folder, entry["file"]) as source:
                stream, tokens_read = pa.ipc.open_stream(source), 0
                sequence_length = stream.schema.field("input_ids").type.list_size
                for doc_ids, ids, offsets in _read_document_batches(stream):
                    starts, tokens_read = tokens_read + offsets[:-1], tokens_read + len(
                        ids
                    )
                    buffers = [
                        None,
                        pa.py_buffer((4 * offsets).astype(np.int32)),
                        pa.py_buffer(ids.astype("<u4")),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["first_token"] + starts,
                            "n_tokens": np.diff(offsets),
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(doc_ids), buffers
                            ),
                            "sequence": entry["first_sequence"]
                            + starts // sequence_length,
                        }
                    )

    manifest_df = read_manifest(spark, path).select(
        "file", "first_token", "first_sequence"
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY, sequence BIGINT"
    return manifest_df.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, schema
    )


class TokenSequenceDataset:
    """Random-access dataset over a directory of token files, for data loaders outside Spark.

    Local files are memory-mapped. On other file systems, each access fetches one record batch.
    """

    def __init__(self, path: str, max_open_files: int = 64) -> None:
        file_system, folder = fs.FileSystem.from_uri(path)
        self._files = pq.read_table(
            f"{folder}/{_MANIFEST_DIR}", filesystem=file_system
        ).sort_by("first_sequence")
        self._ends = self._files["n_sequences"].to_numpy().cumsum()
        self._path = path
        self._open = lru_cache(max_open_files)(self._open_file)

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, number: int) -> TokenSequence:
        if not 0 <= number < len(self):
            raise IndexError(f"no sequence {number} among {len(self)}")
        file_idx = int(np.searchsorted(self._ends, number, "right"))
        first_sequence, batch_size = (
            self._files[name][file_idx].as_py()
            for name in ("first_sequence", "batch_sequences")
        )
        batch_idx, row_idx = divmod(number - first_sequence, batch_size)
        source, schema = self._open(file_idx)
        source.seek(self._files["batch_positions"][file_idx][batch_idx].as_py())
        columns = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema).columns
        input_ids, attention_mask, document_mask, doc_ids = (
            column[row_idx].values for column in columns
        )
        return TokenSequence(
            input_ids.to_numpy(), attention_mask, document_mask, doc_ids.to_pylist()
        )

    def _open_file(self, file_idx: int) -> tuple[pa.NativeFile, pa.Schema]:
        source = _opened(self._path, self._files["file"][file_idx].as_py())
        return source, pa.ipc.open_stream(source).schema


def _opened(folder: str, file_name: str) -> pa.NativeFile:
    file_system, folder = fs.FileSystem.from_uri(folder)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return (pa.memory_map if is_local else file_system.open_input_file)(
        f"{folder}/{file_name}"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_DocumentBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        yield _DocumentBatch(
            batch["doc_id"],
            np.insert(ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )


def _write_files(
    doc_batches: Iterable[_DocumentBatch],
    folder: str,
    task: int,
    id_dtype: np.dtype,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    """Write the documents to rolling files and yield a manifest row for each file."""
    writer, part = None, 0
    for documents in doc_batches:
        while num_docs := len(documents.doc_ids):
            writer = writer or _FileWriter(folder, task, part, id_dtype, layout)
            split_idx = int(
                np.searchsorted(
                    documents.offsets[:-1], layout.file_tokens - writer.tokens
                )
            )
            writer.add(documents.part(0, split_idx))
            documents = documents.part(split_idx, num_docs)
            if writer.tokens >= layout.file_tokens:
                yield writer.close()
                writer, part = None, part + 1
    if writer:
        yield writer.close()


class _FileWriter:
    """Token file writer that flushes full batches, so it buffers at most one batch plus the last documents added."""

    def __init__(
        self,
        folder: str,
        task: int,
        part: int,
        id_dtype: np.dtype,
        layout: TokenFileLayout,
    ) -> None:
        self.tokens = 0
        self._entry = {
            "task": task,
            "part": part,
            "file": f"{task:06}-{part:04}-{uuid.uuid4().hex[:12]}.arrows",
        }
        self._layout = layout
        self._documents = 0
        self._positions = []
        self._ids = np.zeros(0, id_dtype)
        self._begins = np.zeros(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        file_system, folder = fs.FileSystem.from_uri(folder)
        file_system.create_dir(folder)
        self._sink = file_system.open_output_stream(f"{folder}/{self._entry['file']}")
        schema = self._take_batch(0).schema
        self._stream = pa.ipc.new_stream(self._sink, schema)
        self._position = schema.serialize().size

    def add(self, documents: _DocumentBatch) -> None:
        is_doc_start = np.zeros(len(documents.ids), bool)
        is_doc_start[documents.offsets[:-1]] = True
        self._ids = np.concatenate([self._ids, documents.ids.astype(self._ids.dtype)])
        self._begins = np.concatenate([self._begins, is_doc_start])
        self._doc_ids = pa.concat_arrays([self._doc_ids, documents.doc_ids])
        self.tokens += len(is_doc_start)
        self._documents += len(documents.doc_ids)
        tokens_per_batch = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def close(self) -> pa.RecordBatch:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()
        self._sink.close()
        file_stats = {
            "n_documents": self._documents,
            "n_tokens": self.tokens,
            "n_sequences": -(-self.tokens // self._layout.sequence_length),
            "batch_sequences": self._layout.batch_sequences,
            "batch_positions": self._positions,
        }
        return pa.RecordBatch.from_pylist([self._entry | file_stats])

    def _write(self, num_tokens: int) -> None:
        self._positions.append(self._position)
        self._stream.write_batch(self._take_batch(num_tokens))
        self._position = self._sink.tell()

    def _take_batch(self, num_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length

        def pack_sequences(values: np.ndarray, pad_value: int) -> pa.Array:
            padded = np.pad(
                values[:num_tokens],
                (0, -num_tokens % seq_len),
                constant_values=pad_value,
            )
            return pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len)

        doc_offsets = np.searchsorted(
            np.flatnonzero(self._begins[:num_tokens]),
            np.arange(0, num_tokens + seq_len, seq_len),
        )
        batch = pa.record_batch(
            {
                "input_ids": pack_sequences(self._ids, self._layout.pad_id),
                "attention_mask": pack_sequences(np.ones(num_tokens, bool), False),
                "document_mask": pack_sequences(self._begins, False),
                "doc_ids": pa.ListArray.from_arrays(
                    doc_offsets.astype(np.int32), self._doc_ids[: doc_offsets[-1]]
                ),
            }
        )
        self._ids, self._begins, self._doc_ids = (
            self._ids[num_tokens:],
            self._begins[num_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )
        return batch


def _read_document_batches(
    stream: Iterable[pa.RecordBatch],
) -> Iterator[_DocumentBatch]:
    """Yield the documents in one file, buffering each batch's last document until the next document starts."""
    pending_ids = []
    doc_ids = pa.array([], pa.int64())
    for batch in stream:
        ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        doc_starts = np.flatnonzero(
            batch["document_mask"].flatten().to_numpy(zero_copy_only=False)
        )
        if not len(doc_starts):
            pending_ids.append(ids)
            continue
        offsets = np.append(
            np.zeros(len(doc_ids), np.int64), sum(map(len, pending_ids)) + doc_starts
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield _DocumentBatch(
            doc_ids[:-1], np.concatenate([*pending_ids, ids[: doc_starts[-1]]]), offsets
        )
        pending_ids = [ids[doc_starts[-1] :]]
        doc_ids = doc_ids[-1:]
    ids = np.concatenate(pending_ids)
    yield _DocumentBatch(doc_ids, ids, np.array([0, len(ids)]))
