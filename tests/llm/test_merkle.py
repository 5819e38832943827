"""Test bitmap ranks against sorted order, and manifests against a recursive reference Merkle tree."""

import hashlib
import random
import re
from bisect import bisect_left

import pytest

from graphsets.llm.bitmap_rank import build_index, with_rank
from graphsets.llm.merkle import (
    Manifest,
    MerkleTreeConfig,
    build_manifest,
    concat_sibling_digests,
    verify_rows,
)
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal, make_df, recorded_plans


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    values = (row[name] for name in MerkleTreeConfig().fields)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and, for each input node, its proof as concatenated sibling digests."""
    if len(nodes) == 1:
        return nodes[0], [""]
    chunks = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = reference_merkle_tree(
        [sha256_hex(*chunk) for chunk in chunks], arity
    )
    return root, [
        "".join(chunk[:i] + chunk[i + 1 :]) + proof
        for chunk, proof in zip(chunks, parent_proofs)
        for i in range(len(chunk))
    ]


def reference_proofs(rows, arity=8):
    """Return the expected `(doc_id, leaf, subroot, root, siblings)` for each row."""
    groups = []
    for lang in sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        leaves = [
            (row["doc_id"], leaf_hash(row)) for row in rows if row["lang"] == lang
        ]
        leaves.sort(key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))
        groups.append(
            (leaves, *reference_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in groups], arity
    )
    return [
        (*leaf, subroot, root, proof + subroot_proof)
        for (leaves, subroot, proofs), subroot_proof in zip(groups, subroot_proofs)
        for leaf, proof in zip(leaves, proofs)
    ]


def compute_proofs(docs, manifest):
    return verify_rows(docs, manifest).select(
        "doc_id", "leaf", "subroot", "root", concat_sibling_digests("proof"), "verified"
    )


def test_ranks_match_sorted_positions(spark):
    rng = random.Random(1)
    boundary_ids = [-(2**63), -4097, -4096, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]
    groups = {
        "dense": [*range(-70, 9000, 3), 62, 63],
        "sparse": [*boundary_ids, *(rng.getrandbits(60) for _ in range(50))],
    }
    groups["repeated"] = sorted(rng.choices(boundary_ids, k=60))
    index = build_index(
        make_df(
            spark,
            [(name, id) for name in groups for id in groups[name]],
            "group STRING, id BIGINT",
        )
    )
    lookups = [
        (name, id)
        for name in (*groups, "unknown")
        for id in {*boundary_ids, *groups["sparse"], *range(4000, 4200)}
    ]
    sorted_ids = {name: sorted(groups.get(name, [])) for name, _ in lookups}
    assert_rows_equal(
        with_rank(make_df(spark, lookups, "group STRING, id BIGINT"), index),
        [
            (
                name,
                id,
                *(
                    (bisect_left(ids, id), ids.count(id))
                    if id in (ids := sorted_ids[name])
                    else (None, None)
                ),
            )
            for name, id in lookups
        ],
    )


@pytest.mark.parametrize("arity", [8, 23])
def test_proofs_match_reference_tree(spark, arity):
    # The sizes make the last sibling group full, partial or a single node. The keys sort differently in UTF-16.
    sizes = {
        None: 9,
        "": 1,
        "a": 2,
        "B": 8,
        "é": 64,
        "￿": 65,
        "😀": 512,
        "x": 513,
        "y": 1100,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = random.Random(2).sample(range(-3000, 9000), len(langs))
    docs = make_documents(
        spark, [(id, f"text é{id}", lang, "web") for id, lang in zip(ids, langs)]
    )
    with recorded_plans() as plans:
        actual = compute_proofs(
            docs, build_manifest(docs, MerkleTreeConfig(arity=arity))
        )
    assert_rows_equal(
        actual, [(*row, True) for row in reference_proofs(docs.collect(), arity)]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_null_and_duplicate_ids_each_get_a_leaf(spark, as_if_large):
    rows = [
        (None, None),
        (None, ""),
        *[(5, "same")] * 12,
        (5, "other"),
        (4, generate_text(1, 50_000)),
        (6, "last"),
    ]
    docs = make_documents(spark, rows)
    assert_rows_equal(
        compute_proofs(docs, build_manifest(docs)),
        [(*row, True) for row in reference_proofs(docs.collect())],
    )


def test_saved_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [
        (id, generate_text(id, 9), "en" if id % 2 else "de", "web") for id in range(30)
    ]
    original_manifest = build_manifest(make_documents(spark, rows))
    original_manifest.save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    # Simulate tampering with a changed text, a changed source, a changed group and a new id.
    rows_to_verify = [
        *rows[:3],
        (3, "forged", "en", "web"),
        (*rows[4][:3], None),
        (*rows[5][:2], "de", "web"),
        (99, "new"),
    ]
    actual = verify_rows(make_documents(spark, rows_to_verify), manifest).selectExpr(
        "doc_id", "position", "verified", "root"
    )
    expected = [
        (0, 0, True),
        (1, 0, True),
        (2, 1, True),
        (3, 1, False),
        (4, 2, False),
        (5, None, False),
    ]
    assert_rows_equal(
        actual,
        [(*row, original_manifest.root) for row in [*expected, (99, None, False)]],
    )


def test_root_is_leaf_hash_for_single_row_and_empty_digest_for_no_rows(spark):
    docs = make_documents(spark, [(1, "alone")])
    leaf = leaf_hash(docs.first())
    assert_rows_equal(
        compute_proofs(docs, build_manifest(docs)), [(1, leaf, leaf, leaf, "", True)]
    )
    empty_manifest = build_manifest(make_documents(spark, []))
    assert_rows_equal(
        compute_proofs(docs, empty_manifest),
        [(1, None, None, sha256_hex(), None, False)],
    )
