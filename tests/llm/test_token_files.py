"""Test that token files contain exactly the ids produced by the `tokenizers` library, in order."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from graphsets.llm import queries
from graphsets.llm.token_files import (
    TokenFileLayout,
    TokenSequenceDataset,
    read_documents,
    write_token_files,
)
from graphsets.llm.token_ids import Encoder, load_tokenizer_definition
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal, read_table_rows

SMALL_LAYOUT = TokenFileLayout(
    end_id=2, pad_id=7, sequence_length=16, batch_sequences=3, file_tokens=300
)
TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r\x1c.,'#<|>é\x85\xa0 　日😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "endoftext",
]


@pytest.fixture(scope="module")
def definition():
    return load_tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_token_rows(spark, path):
    rows = read_documents(spark, path).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


def expected_token_rows(doc_ids, token_lists):
    return list(
        zip(
            doc_ids,
            accumulate(map(len, token_lists), initial=0),
            map(len, token_lists),
            token_lists,
        )
    )


def test_chunked_encoding_matches_whole_text_encoding(definition, library):
    encoder = Encoder(definition)

    @settings(max_examples=1500, deadline=None)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=14).map(
                "".join
            ),
            max_size=4,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array([*texts, None], pa.string()))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            *map(library, texts),
            [],
        ]

    check()


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    definition = load_tokenizer_definition("word_bpe_49k.json")
    texts = ["It's  LATE, isn't it?", "", generate_text(1, 50, "bb")]
    ids, offsets = Encoder(definition).encode(pa.array(texts))
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_rows_round_trip(spark, tmp_path, definition, library):
    # "#" has the same id as the end-of-document token.
    rows = [
        (-(2**63), "# ##"),
        (-1, None),
        (0, ""),
        (3, generate_text("long", 20_000, "dd")),
        (4, "a<|endoftext|> b"),
    ]
    rows += [
        *[(5, "again")] * 40,
        *((doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(10, 150)),
        (None, "no id"),
    ]
    path = str(tmp_path / "token files")
    manifest = write_token_files(
        make_documents(spark, random.Random(1).sample(rows, len(rows))),
        path,
        definition,
        SMALL_LAYOUT,
    )
    token_lists = [[*library(text), 2] for _, text in rows]
    assert read_token_rows(spark, path) == expected_token_rows(
        [doc_id for doc_id, _ in rows], token_lists
    )
    assert manifest.count() > 10
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, rows), path, definition, SMALL_LAYOUT)


def test_sequences_are_zero_copy_views_of_standard_arrow_streams(
    spark, tmp_path, definition, library
):
    rows = [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(40)]
    path = tmp_path / "tokens"
    files = (
        write_token_files(
            make_documents(spark, rows), str(path), definition, SMALL_LAYOUT
        )
        .orderBy("first_token")
        .collect()
    )
    # Simulate output left by a lost executor: a truncated file that is not listed in the manifest.
    (path / "000000-0000-lost.arrows").write_bytes(
        (path / files[0].file).read_bytes()[:99]
    )
    arrow_table = pa.concat_tables(
        pa.ipc.open_stream(path / file.file).read_all() for file in files
    )
    assert arrow_table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)

    sequences = TokenSequenceDataset(str(path))
    shuffled_indices = random.Random(2).sample(range(len(sequences)), len(sequences))
    allocated_before = pa.total_allocated_bytes()
    fetched = {index: sequences[index] for index in shuffled_indices}
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not fetched[0].input_ids.flags.owndata
    )
    assert [
        (ids.tolist(), attention_mask.to_pylist(), doc_starts.to_pylist(), doc_ids)
        for ids, attention_mask, doc_starts, doc_ids in map(
            fetched.get, sorted(shuffled_indices)
        )
    ] == [tuple(row.values()) for row in arrow_table.to_pylist()]

    ids, attention_mask = (
        np.concatenate(arrow_table[name].to_pylist())
        for name in ("input_ids", "attention_mask")
    )
    assert ids[attention_mask].tolist() == [
        token for _, text in rows for token in (*library(text), 2)
    ]
    assert set(ids[~attention_mask]) == {7}
    assert all(
        row.doc_id in sequences[row.sequence].doc_ids
        for row in read_documents(spark, str(path)).collect()
    )
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_uint32_token_ids_and_empty_table(spark, tmp_path, definition, library):
    uint32_path = str(tmp_path / "wide")
    empty_path = str(tmp_path / "empty")
    write_token_files(
        make_documents(spark, [(1, "one"), (2, "two")]),
        uint32_path,
        definition,
        TokenFileLayout(end_id=2**32 - 1),
    )
    assert read_token_rows(spark, uint32_path) == expected_token_rows(
        [1, 2], [[*library(text), 2**32 - 1] for text in ("one", "two")]
    )
    write_token_files(make_documents(spark, []), empty_path, definition, SMALL_LAYOUT)
    assert (
        read_token_rows(spark, empty_path) == []
        and len(TokenSequenceDataset(empty_path)) == 0
    )


def test_sample_document_checksums_match_reference_token_ids(spark, data_root, library):
    rows = sorted(read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text"))
    expected = expected_token_rows(
        [doc_id for doc_id, _ in rows], [[*library(text), 2] for _, text in rows]
    )
    assert_rows_equal(
        queries.encoded_documents(spark, str(data_root / "sf0.001")),
        [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected],
    )
