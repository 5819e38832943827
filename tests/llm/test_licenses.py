"""Test that license scans detect exact and edited notices without false positives."""

import re

import pytest

from graphsets.llm import queries
from graphsets.llm.license_notices import NOTICES
from graphsets.llm.licenses import (
    LicenseScanConfig,
    find_license_matches,
    scan_licenses,
    load_standard_templates,
)
from tests.llm.corpus import make_documents, replace_random_words, generate_text
from tests.support import (
    assert_rows_equal,
    make_df,
    recorded_plans,
    settings,
    read_table_rows,
)

TEMPLATES_SCHEMA = "license STRING, text STRING"


def shingles(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_each_standard_notice_matches_only_its_own_license(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 7)}\n{text.upper()}\n{generate_text(-doc_id, doc_id % 3)}",
        )
        for doc_id, (_, text, _) in enumerate(NOTICES)
    ]
    with recorded_plans() as plans:
        matches_df = find_license_matches(
            make_documents(spark, rows), load_standard_templates(spark)
        )
    assert_rows_equal(
        matches_df,
        [
            (doc_id, name, 1.0, doc_id % 7, True)
            for doc_id, (name, *_) in enumerate(NOTICES)
        ],
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_edited_notices_match_brute_force_template_comparison(spark):
    # Synthetic licenses.
    templates = [
        (f"L{size}", generate_text(size, size, "aa")) for size in (7, 12, 20, 40, 150)
    ]
    rows = [
        (
            seed,
            f"{generate_text(seed, seed)} {replace_random_words(templates[seed % 5][1], seed, seed % 4)} {generate_text(-seed, 30)}",
        )
        for seed in range(200)
    ]
    containment_scores = [
        (
            doc_id,
            name,
            len(shingles(template_text) & shingles(text))
            / len(shingles(template_text)),
        )
        for doc_id, text in rows
        for name, template_text in templates
    ]
    expected = [(*row, row[2] == 1) for row in containment_scores if row[2] >= 0.8]
    assert 50 < sum(containment < 1 for *_, containment, _ in expected) < 150
    with settings(spark, {"spark.graphsets.templateShingles": "100"}):
        matches_df = find_license_matches(
            make_documents(spark, rows),
            make_df(
                spark,
                [*templates, templates[0], (None, "a b c"), ("x", None), ("y", "th")],
                TEMPLATES_SCHEMA,
            ),
        )
    assert_rows_equal(matches_df.drop("first_word"), expected)


def test_distinguishes_related_licenses_and_marks_unknown_ones_inexact(spark):
    def make_header(name, version, verb="modify"):
        return (
            f"This program is free software: you can redistribute it and/or {verb} it under the terms of the GNU {name}"
            f" Public License as published by the Free Software Foundation, either version {version} of the License,"
            " or (at your option) any later version."
        )

    # The inexact cases are fictional licenses, or real ones that have no template.
    cases = [
        (make_header("Affero General", "3"), "AGPL-3.0", True),
        (make_header("Lesser General", "3"), "LGPL-3.0", True),
        (make_header("Lesser General", "2.1", "change"), "LGPL-2.1", True),
        (make_header("General", "2", "change"), "GPL-2.0", True),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1",
            "LGPL-2.1",
            True,
        ),
        ("SPDX-License-Identifier: MIT-0", "MIT-0", True),
        ("SPDX-License-Identifier: MIT. More text", "MIT", True),
        ("Licensed under the BSD 3 Clause License", "BSD-3-Clause", True),
        ("SPDX-License-Identifier: MIT-CMU", "MIT", False),
        (
            "Licensed under the GNU Affero General Public License, version 3.5",
            "AGPL-3.0",
            False,
        ),
        (make_header("Affero General", "1"), "AGPL-3.0", False),
        (make_header("Greater General", "2"), "GPL-2.0", False),
    ]
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 50)}\n{text}")
            for doc_id, (text, *_) in enumerate(cases)
        ],
    )
    licenses_df = scan_licenses(docs_df, load_standard_templates(spark)).select(
        "doc_id", "licenses", "exact", "inexact"
    )
    assert_rows_equal(
        licenses_df,
        [
            (doc_id, [name], is_exact, [] if is_exact else [name])
            for doc_id, (_, name, is_exact) in enumerate(cases)
        ],
    )


def test_sample_document_licenses_match_quoted_notices(spark, data_root):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    rows = [
        (doc_id, normalise(text))
        for doc_id, text in read_table_rows(
            data_root / "sf0.001", "documents", "doc_id", "text"
        )
    ]
    expected = [
        (
            doc_id,
            sorted({name for name, notice, _ in NOTICES if normalise(notice) in text}),
        )
        for doc_id, text in rows
    ]
    assert any(names for _, names in expected)
    assert_rows_equal(
        queries.document_licenses(spark, str(data_root / "sf0.001")).select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    multi_license_text = f"Released under the MIT License. {generate_text(1, 100_000)} Released under the MIT License. All rights reserved"
    fragmented_notice = f"licensed under the apache {generate_text(2, 200)} the apache license version 2.0"
    rows = [
        (1, multi_license_text),
        (1, None),
        (2, ""),
        (3, fragmented_notice),
        *[(None, "Licensed under CC BY-NC 4.0.")] * 2,
    ]
    expected = [
        (1, "MIT", 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"], 2, True, []),
        *[(None, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"], 1, True, [])] * 2,
    ]
    expected += [(doc_id, None, 0.0, [], 0, False, []) for doc_id in (1, 2, 3)]
    assert_rows_equal(
        scan_licenses(make_documents(spark, rows), load_standard_templates(spark)),
        expected,
    )


def test_handles_empty_tables(spark):
    assert_rows_equal(
        scan_licenses(make_documents(spark, []), load_standard_templates(spark)), []
    )
    assert_rows_equal(
        scan_licenses(
            make_documents(spark, [(1, "All rights reserved")]),
            make_df(spark, [], TEMPLATES_SCHEMA),
        ),
        [(1, None, 0.0, [], 0, False, [])],
    )


@pytest.mark.parametrize(
    "scan",
    [
        LicenseScanConfig(),
        LicenseScanConfig(
            window_similarity=0.33, collision_probability=0.999, rows_per_band=3
        ),
    ],
)
def test_uses_fewest_lsh_bands_that_meet_collision_probability(scan):
    band_miss_probability = 1 - scan.window_similarity**scan.rows_per_band
    assert (
        1 - band_miss_probability ** (scan.bands - 1)
        < scan.collision_probability
        <= 1 - band_miss_probability**scan.bands
    )
