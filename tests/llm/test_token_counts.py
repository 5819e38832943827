"""Test token counts against the `tokenizers` library."""

import json
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from graphsets.llm import queries
from graphsets.llm.token_counts import (
    count_tokens,
    load_vocabulary,
    verify_whole_tokens,
)
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal, read_table_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "the",
    "É",
    "ж",
    "中",
    "😀",
    "42",
    "<",
    "<|endoftext|>",
    "!?",
]


def test_counts_match_reference_tokenizer(spark):
    rng = random.Random(1)
    vocabulary = load_vocabulary()
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(2000)
    ]
    texts += [
        None,
        "",
        " a" * 512,
        " a" * 513,
        "z" * 20_000,
        generate_text(1, 100_000, "cc"),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_rows_equal(count_tokens(make_documents(spark, rows), vocabulary), expected)
    assert_rows_equal(
        count_tokens(make_documents(spark, [(1, None)]), vocabulary), [(1, 0, 0, False)]
    )
    assert_rows_equal(count_tokens(make_documents(spark, []), vocabulary), [])


def test_vocabulary_entry_unreachable_by_merges_is_not_a_whole_token(spark):
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = verify_whole_tokens(tokenizer.to_str())
    assert vocabulary.whole_tokens == set(token_ids) - {"abc"}
    assert_rows_equal(
        count_tokens(
            make_documents(spark, [(1, "abc"), (2, "ab")]), vocabulary, limit=1
        ),
        [(1, 3, 2, True), (2, 2, 1, False)],
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        verify_whole_tokens(json.dumps({"model": {"type": "Unigram"}}))


def test_sample_document_counts_match_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    rows = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    counts = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    actual = queries.document_token_counts(spark, str(data_root / "sf0.001"))
    assert_rows_equal(actual, [(*row, row[2] > 512) for row in counts])
