"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from graphsets.llm import queries
from graphsets.llm.edit_similarity import is_similar, edit_distance_upper_bound
from graphsets.llm.line_dedup import (
    dedup_lines,
    compute_line_fingerprints,
    drop_duplicate_lines,
)
from graphsets.llm.simhash import SimHashConfig, assign_candidate_buckets
from graphsets.plans.scratch import snapshot
from tests.llm.corpus import (
    components,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    recorded_plans,
    settings,
    read_table_rows,
    work_done,
)


def normalised(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def simhash(line, hash_index):
    def hash64(data):
        return xxhash.xxh64_intdigest(
            data if isinstance(data, bytes) else data.to_bytes(8, "little"), seed=42
        )

    hashes = [
        hash64(hash64(word.encode()) ^ 42 ^ hash_index) ^ hash64(hash_index)
        for word in set(line.split())
    ]
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    """Return the Levenshtein distance, using the bit-parallel algorithm of Myers (1999)."""
    char_masks = defaultdict(int)
    full_mask = (1 << len(a)) - 1
    for position, char in enumerate(a):
        char_masks[char] |= 1 << position
    vert_pos, vert_neg = full_mask, 0
    for char in b:
        diag_zero = (
            ((char_masks[char] & vert_pos) + vert_pos ^ vert_pos)
            | char_masks[char]
            | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def is_near_duplicate(a, b):
    return 100 * distance(a, b) <= 15 * max(len(a), len(b))


def expected_texts(
    rows, candidate_pairs=lambda lines: combinations(range(len(lines)), 2)
):
    """Return the expected output of `dedup_lines`. Rows must have unique ids and be sorted by id."""
    lines = list(
        dict.fromkeys(normalised(line) for _, text in rows for line in text.split("\n"))
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs(lines)
        if is_near_duplicate(lines[a], lines[b])
    ]
    groups = dict(zip(lines, components(len(lines), edges)))
    assert len(set(groups.values())) < len(lines) - 10
    seen, results = set(), []
    for doc_id, text in rows:
        kept_lines = []
        for line in text.split("\n"):
            if not normalised(line) or groups[normalised(line)] not in seen:
                kept_lines.append(line)
            seen.add(groups[normalised(line)])
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(kept_lines),
            )
        )
    return results


def test_dedup_lines_matches_brute_force(spark):
    rng = random.Random(3)
    base = generate_text("base", 21)
    reversed_base = " ".join(reversed(base.split()))
    # The most frequent line has the same fingerprint as both near-duplicate clusters but is similar to neither.
    lines = [" ".join(sorted(base.split()))] * 9 + [
        base,
        base.upper() + "!",
        reversed_base,
        "",
        "---",
        "Ünï code",
        "üNÏ, code\r",
    ]
    lines += [
        replace_random_words(line, seed)
        for seed in range(20)
        for line in (base, reversed_base)
    ] + [generate_text(seed, 8) for seed in range(9)]
    lines = rng.sample(lines * 2, 2 * len(lines))
    rows = [(doc_id, "\n".join(lines[doc_id::20])) for doc_id in range(20)]
    with recorded_plans() as plans:
        assert_rows_equal(
            dedup_lines(make_documents(spark, reversed(rows))), expected_texts(rows)
        )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_sample_documents_reach_90_percent_recall_without_false_positives(
    spark, data_root
):
    def find_pairs_sharing_trigrams(lines):
        inverted_index = defaultdict(set)
        for line_id, words in enumerate(map(str.split, lines)):
            for trigram in zip(words, words[1:], words[2:]):
                inverted_index[trigram].add(line_id)
        overlaps = Counter(
            pair
            for line_ids in inverted_index.values()
            for pair in combinations(sorted(line_ids), 2)
        )
        return [
            (a, b)
            for (a, b), count in overlaps.items()
            if 10 * count >= lines[a].count(" ")
        ]

    rows = sorted(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    lines = [
        line for _, text in rows for line in map(normalised, text.split("\n")) if line
    ]
    n_exact_duplicates = len(lines) - len(set(lines))
    expected = expected_texts(rows, find_pairs_sharing_trigrams)
    actual = sorted(
        queries.deduplicated_lines(spark, str(data_root / "sf0.01")).collect()
    )
    assert all(
        set(expected_row[1].splitlines()) <= set(row.text.splitlines())
        for expected_row, row in zip(expected, actual)
    )
    n_near_duplicates = sum(row[3] for row in expected) - n_exact_duplicates
    assert (
        n_near_duplicates > 200
        and sum(row.n_removed for row in actual) - n_exact_duplicates
        >= 0.9 * n_near_duplicates
    )


def test_removes_edited_lines_of_any_length_with_or_without_spaces(spark):
    # Synthetic edits: replace one word in 20, or one character in 60 for lines of random CJK ideographs.
    rng, pairs = random.Random(1), []
    for seed, size in enumerate([20, 40, 100, 300] * 20):
        spaced, unspaced = generate_text(seed, size, "bb"), [
            chr(0x4E00 + rng.randrange(900)) for _ in range(3 * size)
        ]
        mistyped = [
            "口" if position % 60 == 30 else char
            for position, char in enumerate(unspaced)
        ]
        pairs += [
            f"{spaced}\n{replace_random_words(spaced, seed, size // 20)}",
            "".join([*unspaced, "\n", *mistyped]),
        ]
    actual = dedup_lines(make_documents(spark, enumerate(pairs))).collect()
    assert all(
        sum(row.n_removed for row in actual if row.doc_id % 2 == parity) >= 0.9 * 80
        for parity in (0, 1)
    )


def test_shuffle_scales_linearly_with_cluster_size(spark):
    def measure_shuffle(count):
        docs = make_documents(
            spark,
            [
                (doc_id, replace_random_words(generate_text("base", 80), doc_id))
                for doc_id in range(count)
            ],
        )
        with settings(spark, {"spark.graphsets.tileRows": "20"}), work_done(
            spark
        ) as metrics:
            assert (
                sum(row.n_removed for row in dedup_lines(docs).collect()) == count - 1
            )
        return metrics["shuffled"]

    assert measure_shuffle(900) < 4.5 * measure_shuffle(300)


def test_edge_case_rows_without_broadcast_joins(spark, as_if_large):
    # More distinct words (one ideograph each) than a single fingerprint can cover.
    long_line = " ".join(chr(0x20000 + offset) for offset in range(35_001))
    rows = [
        (1, None),
        (2, ""),
        (3, "b\n\nb\n\na"),
        (3, "b\n\nb\n\na"),
        (None, "A."),
        (4, "a\nb"),
        (5, long_line),
        (6, long_line + "x"),
    ]
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        *[(3, "b\n\n", 5, 2)] * 2,
        (None, "A.", 1, 0),
        (4, "", 2, 2),
        (5, long_line, 1, 0),
        (6, "", 1, 1),
    ]
    assert_rows_equal(dedup_lines(make_documents(spark, rows)), expected)


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    docs = make_documents(
        spark,
        [(1, "a b\nc", "x", "s"), (2, "A, b\n \nc"), (3, "c\nd"), (4, None), (5, "")],
    )
    deduped = drop_duplicate_lines(docs)
    assert deduped.dtypes == docs.dtypes
    assert_rows_equal(
        deduped.select("doc_id", "text", "lines"),
        [
            (1, "a b\nc", "lines"),
            (3, "d", "lines"),
            (4, None, "lines"),
            (5, "", "lines"),
        ],
    )
    assert_rows_equal(dedup_lines(make_documents(spark, [])), [])


def test_drops_near_duplicate_documents_but_keeps_short_text_with_boilerplate(spark):
    article = "\n".join(generate_text(seed, 30) for seed in range(6))
    footer = generate_text("footer", 90)
    rows = [
        (1, f"{generate_text('first', 99)}\n{footer}"),
        (2, f"{article}\n{footer}"),
        *[(3, f"New line\n{article}")] * 2,
    ]
    rows += [
        (4, f"A short note\n{footer}"),
        (5, f"{article}\n{generate_text('sequel', 90)}"),
    ]
    deduped = drop_duplicate_lines(make_documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        deduped,
        [rows[0], (2, article), (4, "A short note"), (5, generate_text("sequel", 90))],
    )


def test_fingerprints_match_reference_simhash_at_any_length(spark):
    lines = [
        " ".join(f"w{i}" for i in range(size))
        for size in (1, 2, 6, 7, 8, 15, 300, 3001)
    ]
    actual = compute_line_fingerprints(
        make_documents(spark, [(0, "\n".join(lines))] * 2)
    ).select("position", *SimHashConfig().columns)
    # The longest line is split into six segments, each with its own fingerprint.
    segments = defaultdict(list)
    for position, words in enumerate(map(str.split, lines)):
        for word_index, word in enumerate(words):
            segments[
                position,
                word_index // 7 * 7 * (6 if len(words) > 500 else 1) // len(words),
            ].append(word)
    expected = [
        (key[0], *(simhash(" ".join(segment), i) for i in range(4)))
        for key, segment in segments.items()
    ]
    assert_rows_equal(actual, 2 * expected)


@pytest.mark.parametrize(
    "hashing", [SimHashConfig(), SimHashConfig(hashes=2, agreeing=3)]
)
def test_finds_neighbours_within_hamming_radius_regardless_of_bucket_splits(
    spark, hashing
):
    rng, n_bits, fingerprints = random.Random(1), 63 * hashing.hashes, []
    for _ in range(40):
        centre = rng.getrandbits(n_bits)
        flip_counts = [0, *[hashing.blocks - hashing.agreeing] * 3, *[n_bits // 8] * 3]
        fingerprints += [
            centre ^ sum(1 << bit for bit in rng.sample(range(n_bits), count))
            for count in flip_counts
        ]
    offsets = range(0, n_bits, 63)
    rows = [
        (node, 50, *((value >> offset) % 2**63 for offset in offsets))
        for node, value in enumerate(fingerprints)
    ]
    rows = snapshot(
        make_df(
            spark,
            rows,
            ", ".join(
                f"{name} BIGINT" for name in ("node", "length", *hashing.columns)
            ),
        )
    )

    def find_neighbours(tile_rows):
        with settings(spark, {"spark.graphsets.tileRows": tile_rows}):
            members = assign_candidate_buckets(rows, hashing)
        others = members.selectExpr(
            "bucket",
            *(f"{name} AS other_{name}" for name in ("node", *hashing.columns)),
        )
        pairs = members.join(others, "bucket").where(
            f"node < other_node AND {hashing.are_neighbours()}"
        )
        return set(map(tuple, pairs.select("node", "other_node").collect()))

    unsplit_pairs = find_neighbours("1000")
    assert (
        {(centre, centre + shift) for centre in range(0, 280, 7) for shift in (1, 2, 3)}
        < unsplit_pairs
        == find_neighbours("2")
    )


def test_edit_similarity_is_exact(spark):
    rng = random.Random(2)
    long_text = generate_text("long", 150_000, "dd")
    texts = [generate_text(seed, rng.randint(1, 40), "cc") for seed in range(150)]
    pairs = [
        (text, replace_random_words(text, 0, min(rng.randint(1, 6), len(text.split()))))
        for text in texts
    ]
    pairs += [
        (text, f"{text[split_at:]} {text[:split_at]}")
        for text in texts
        for split_at in [len(text) // 14]
    ]
    pairs += [
        ("a" * 100, "a" * 85),
        ("a" * 100, "a" * 84),
        ("é", "é"),
        ("ab" * 40, "ba" * 40),
    ]
    pairs_df = make_df(
        spark,
        [*pairs, (long_text, replace_random_words(long_text, 1, 3000))],
        "a STRING, b STRING",
    )
    expected = [is_near_duplicate(*pair) for pair in pairs]
    assert 80 < sum(expected) < 250
    assert [
        row[0] for row in pairs_df.selectExpr(is_similar("a", "b", 0.85)).collect()
    ] == [*expected, True]


def test_edit_distance_upper_bound_holds_and_is_tight_for_similar_pairs(spark):
    similar_pairs = [
        (
            generate_text(seed, 30, "cc"),
            replace_random_words(generate_text(seed, 30, "cc"), seed, 2),
        )
        for seed in range(10)
    ]
    dissimilar_pairs = [
        (generate_text(seed, 20), generate_text(-seed, 5 * seed))
        for seed in range(1, 9)
    ] + [("a" * 99, "a" * 70), ("ab" * 60, "b")]
    bounds = (
        make_df(spark, similar_pairs + dissimilar_pairs, "a STRING, b STRING")
        .selectExpr(edit_distance_upper_bound("a", "b"), "levenshtein(a, b)")
        .collect()
    )
    assert all(bound >= exact for bound, exact in bounds)
    assert all(bound == exact for bound, exact in bounds[: len(similar_pairs)])


def test_finds_rows_with_neighbours_without_bucket_self_join(spark):
    rng, hashing, fingerprints = random.Random(2), SimHashConfig(), []
    for bucket, cluster_sizes in enumerate(
        [[9], [1, 1, 2, 1, 3, 1, 1], [12, 2, 1], [1], [1, 1]]
    ):
        for size in cluster_sizes:
            centre = rng.getrandbits(239)
            fingerprints += [
                (centre ^ 1 << rng.randrange(239)) << 13 | bucket for _ in range(size)
            ]
    rows = [
        (node, 50, *((value >> offset) % 2**63 for offset in range(0, 252, 63)))
        for node, value in enumerate(fingerprints)
    ]
    rows = snapshot(
        make_df(
            spark,
            rows,
            ", ".join(
                f"{name} BIGINT" for name in ("node", "length", *hashing.columns)
            ),
        )
    )
    with recorded_plans() as plans:
        first_block = assign_candidate_buckets(rows, hashing).where("bucket % 64 = 0")
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (node,)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 47
        for node in (a, b)
    }
    assert_rows_equal(first_block.select("node"), expected)
    assert not any("Join" in plan for plan in plans)


def test_bucket_compares_only_rows_matching_on_another_block(spark):
    rng, hashing = random.Random(3), SimHashConfig()
    block_offsets = [
        63 * (block // 5) + 63 * (block % 5) // 5 for block in range(hashing.blocks)
    ]
    fingerprints = [rng.getrandbits(227) << 25 for _ in range(300)]
    # These rows all match on the first two blocks. The variants of rows 0 and 150 differ in every remaining block,
    # which puts them far from their originals.
    fingerprints += [
        fingerprints[row] ^ sum(1 << offset for offset in block_offsets[2:])
        for row in (0, 150)
    ]
    fingerprints += [fingerprints[1] ^ sum(1 << offset for offset in block_offsets[1:])]
    rows = [
        (node, 50, *((value >> offset) % 2**63 for offset in range(0, 252, 63)))
        for node, value in enumerate(fingerprints)
    ]
    rows = snapshot(
        make_df(
            spark,
            rows,
            ", ".join(
                f"{name} BIGINT" for name in ("node", "length", *hashing.columns)
            ),
        )
    )
    assert_rows_equal(
        assign_candidate_buckets(rows, hashing).where("bucket % 64 = 0").select("node"),
        [(0,), (150,), (300,), (301,)],
    )
