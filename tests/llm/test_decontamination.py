"""Test that decontamination detects injected benchmark items and leaves clean documents unchanged."""

import math
from collections import Counter

import pytest

from graphsets.llm.decontamination import (
    ContaminationConfig,
    flag_contamination,
    find_leaked_items,
    drop_contaminated,
)
from tests.llm.corpus import make_documents, replace_random_words, generate_text
from tests.support import assert_rows_equal, make_df, settings

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTIONS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def pad_with_random_text(text, seed, words_before=100, words_after=100):
    return f"{generate_text((seed, 'before'), words_before)} {text} {generate_text((seed, 'after'), words_after)}"


@pytest.mark.parametrize(
    "index_words", [1_000_000, 500], ids=["one shard", "several shards"]
)
def test_detects_items_at_any_offset(spark, index_words):
    texts = [
        generate_text(("item", i), size)
        for i, size in enumerate([6, 64, 65, 300, *range(20, 40)])
    ]
    items_df = make_df(
        spark,
        [*enumerate(texts), (99, texts[4].upper()), (50, None), (51, ""), (52, "th")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (
            100 + offset,
            pad_with_random_text(texts[offset % 4], offset, offset),
            [offset % 4],
        )
        for offset in range(0, 140, 3)
    ]
    contaminated_rows += [
        (1, texts[4].title().replace(" ", ",\n"), [4]),
        (2, pad_with_random_text(replace_random_words(texts[20], 0, 3), 0), [20]),
        (3, pad_with_random_text(texts[5], 1, 60_000, 0) + " " + texts[6], [5, 6]),
        (4, pad_with_random_text(" ".join(texts[14].split()[3:16]), 3), [14]),
        *[(None, texts[7], [7])] * 2,
    ]
    clean_rows = [
        (1, generate_text(1, 500)),
        (5, None),
        (6, ""),
        (7, " ".join(reversed(texts[20].split()))),
        (8, pad_with_random_text(texts[1][:60], 2)),
    ]
    with settings(spark, {"spark.graphsets.indexWords": str(index_words)}):
        flagged_df = flag_contamination(
            make_documents(spark, [row[:2] for row in contaminated_rows] + clean_rows),
            items_df,
        )
    expected = [
        (doc_id, True, len(item_ids), item_ids)
        for doc_id, _, item_ids in contaminated_rows
    ] + [(doc_id, False, 0, []) for doc_id, _ in clean_rows]
    assert_rows_equal(flagged_df.drop("best_score"), expected)


def test_short_quotes_of_long_items_match_brute_force_ngram_overlap(spark):
    def extract_ngrams(text):
        words = text.split()
        return {" ".join(words[start : start + 13]) for start in range(len(words) - 12)}

    texts = [generate_text(("long", size), size) for size in (13, 50, 64, 65, 200)]
    texts.append(f"{generate_text('other', 40)} {' '.join(texts[1].split()[:20])}")
    quotes = sorted(set().union(*map(extract_ngrams, texts)))
    docs = [
        pad_with_random_text(quote, i, i % 140, i % 3 * 40)
        for i, quote in enumerate(quotes)
    ]
    # Negative cases: a quote that is one word too short, and a quote split across two documents.
    words = texts[4].split()
    docs += [
        pad_with_random_text(" ".join(words[30:42]), "short"),
        " ".join(words[:7]),
        " ".join(words[7:14]),
    ]

    matches = find_leaked_items(
        make_documents(spark, enumerate(docs)),
        make_df(spark, list(enumerate(texts)), ITEMS_SCHEMA),
    ).collect()
    assert_rows_equal(
        [row[:2] for row in matches],
        [
            (doc_id, item_id)
            for doc_id, doc in enumerate(docs)
            for item_id, text in enumerate(texts)
            if extract_ngrams(doc) & extract_ngrams(text)
        ],
    )
    assert all(0 < row.score <= 1 for row in matches)


def test_quote_below_threshold_reports_bm25_score(spark):
    texts = [generate_text(("long", i), 60) for i in range(20)]
    items_df = make_df(spark, list(enumerate(texts)), ITEMS_SCHEMA)
    docs_df = make_documents(
        spark,
        [
            (doc_id, " ".join(text.split()[doc_id : doc_id + 13]))
            for doc_id, text in enumerate(texts)
        ],
    )
    quote_scores, retrieval_scores = (
        {
            row[:2]: row.score
            for row in find_leaked_items(docs_df, items_df, config).collect()
        }
        for config in (ContaminationConfig(), ContaminationConfig(min_score=0.01))
    )
    assert len(quote_scores) == 20 and quote_scores == pytest.approx(retrieval_scores)


def test_verifies_question_and_answer_separately_and_scores_with_bm25(spark):
    # Synthetic benchmark items.
    qa_pairs = [
        ("which of the seven moons of the planet zorb has rings", "The third"),
        ("who of them won", "nobody at all did"),
    ]
    items_df = make_df(
        spark,
        [(f"q{i}", *qa_pair) for i, qa_pair in enumerate(qa_pairs)],
        "item_id STRING, question STRING, answer STRING",
    )
    texts = [
        "which of the seven moons of a star? It is the third",
        "which of the seven moons of a star or planet zorb",
        qa_pairs[0][0],
        "who of them won did all",
    ]

    term_freqs = [Counter(" ".join(qa_pair).lower().split()) for qa_pair in qa_pairs]
    weights = {}
    for term, count in term_freqs[0].items():
        doc_freq = sum(term in item_terms for item_terms in term_freqs)
        weights[term] = (
            math.log(1 + (2.5 - doc_freq) / (doc_freq + 0.5))
            * count
            * 2.2
            / (count + 1.2 * (0.25 + 0.75 * 13 / 10.5))
        )
    scores = [
        sum(weights.get(term, 0) for term in set(text.split())) / sum(weights.values())
        for text in texts
    ]
    matches = (
        find_leaked_items(
            make_documents(spark, enumerate(texts)),
            items_df,
            ContaminationConfig(min_score=0.3),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(*row[:2], *row[3:]) for row in matches] == [
        (0, "q0", 6 / 11, 1.0),
        (2, "q0", 1.0, 0.0),
    ]
    assert [row.score for row in matches] == pytest.approx([scores[0], scores[2]])


@pytest.mark.parametrize("count", [4, 7], ids=["only short items", "all"])
def test_detects_short_and_unsegmented_items_without_common_word_false_positives(
    spark, count
):
    # Synthetic benchmark items.
    qa_pairs = [
        ("Who wrote Hamlet?", "William Shakespeare"),
        ("Who wrote", "Hamlet William Shakespeare"),
        ("The", None),
    ]
    qa_pairs += [
        ("2 + 2?", "4"),
        ("中国最长的河流叫什么名字？", "长江"),
        ("ภูเขาที่สูงที่สุดชื่ออะไร", "ดอยอินทนนท์"),
        ("?", "!"),
    ]
    items_df = make_df(
        spark,
        [(item_id, *qa_pair) for item_id, qa_pair in enumerate(qa_pairs[:count])],
        QUESTIONS_SCHEMA,
    )
    cases = [
        ("Who wrote Hamlet? William Shakespeare", [0, 1]),
        (
            pad_with_random_text("WHO wrote 'Hamlet' - William Shakespeare.", 1, 63),
            [0, 1],
        ),
        ("the!", [2]),
        ("so 2+2=4, 2+2=4 in the end", [3]),
        ("今天我们来学习地理中国最长的河流叫什么名字长江它发源于青藏高原", [4]),
        ("คำถามภูเขาที่สูงที่สุดชื่ออะไรดอยอินทนนท์ครับ", [5]),
    ]
    cases += [
        (text, [])
        for text in (
            "the play, the thing",
            "Who wrote Hamlet?",
            "William Shakespeare",
            "长江在中国",
        )
    ]
    flagged_df = flag_contamination(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        ),
        items_df,
    )
    expected = [
        (doc_id, [item_id for item_id in item_ids if item_id < count])
        for doc_id, (_, item_ids) in enumerate(cases)
    ]
    assert_rows_equal(flagged_df.select("doc_id", "item_ids"), expected)


def test_preserves_clean_rows_and_handles_empty_tables(spark):
    items_df = make_df(spark, [(None, generate_text("item", 20))], ITEMS_SCHEMA)
    docs_df = make_documents(
        spark,
        [
            (1, pad_with_random_text(generate_text("item", 20), 0)),
            (1, generate_text(2, 50)),
            (2, None),
            (2, None),
        ],
    )
    assert_rows_equal(drop_contaminated(docs_df, items_df), docs_df.collect()[1:])
    assert_rows_equal(drop_contaminated(docs_df, items_df.limit(0)), docs_df.collect())
    assert_rows_equal(flag_contamination(make_documents(spark, []), items_df), [])
