"""Merkle manifests against a tree built level by level."""

from __future__ import annotations

import hashlib

import pytest

from cohortspark.llm import merkle_manifest as manifest
from cohortspark.llm.queries import DOCUMENT_COLUMNS, manifest_digests

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    values = [None if value is None else str(value) for value in row[:5]]
    return sha("".join("-" if value is None else f"{len(value.encode())}:{value}" for value in values))


def tree(level: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's siblings from below to above."""
    proofs, members = [""] * len(level), [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for i, leaves in enumerate(members):
            for one in leaves:
                proofs[one] += "".join(digest for k, digest in enumerate(runs[i // 3]) if k != i % 3)
        level, members = [sha("".join(run)) for run in runs], [sum(members[i:i + 3], []) for i in range(0, len(members), 3)]
    return level[0], proofs


def expected(rows: list[tuple]) -> dict[str, tuple]:
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree(groups[name]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return {digest: (subroot, root, sha(proof + rest)) for name, (subroot, proofs), rest in zip(names, trees, above)
            for digest, proof in zip(groups[name], proofs)}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, ["a", "é", None, "", "b"][i % 5] if i % 2 else "big", "en", i, f"text {i}\n", "x") for i in range(60)]
    rows += [(100, "one", None, None, None, "x"), (101, "a", "de", 0, "", None), (None, "a", None, None, "no id", None)]
    found = manifest_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.leaf: (row.subroot, row.root, row.proof_sha256) for row in found} == expected(rows)
    assert len(found) == len(rows)
    changed = {row.doc_id for row in found if not row.verified}
    assert changed and changed < set(range(60))


def test_repeated_rows_and_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x", None)] * 4 + [(1, "a", "en", 1, "y", None)]
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), DOCUMENT_COLUMNS).collect()
    assert sorted(row.leaf for row in found) == sorted(map(leaf, rows))
    root, _ = tree(sorted(map(leaf, rows)))
    assert {row.root for row in found} == {row.subroot for row in found} == {root}


def test_empty_table(spark):
    assert manifest_digests(spark.createDataFrame([], SCHEMA)).count() == 0
