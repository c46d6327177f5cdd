"""Roots and proofs of small datasets, worked out level by level."""

from __future__ import annotations

import hashlib

import pytest

from marginlane.llm.merkle_manifest import dataset_manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree int, place string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(level: list[str], fan_out: int) -> str:
    while len(level) > 1:
        level = [h(*level[i : i + fan_out]) for i in range(0, len(level), fan_out)]
    return level[0]


@pytest.mark.parametrize("fan_out", [2, 3, 5])
@pytest.mark.parametrize("rows", [1, 2, 5, 17, 28])
def test_every_proof_leads_to_the_root(spark, fan_out, rows):
    docs = spark.createDataFrame([(i, None, "en" if i % 3 else None, i, f"t{i}", 7, "x") for i in range(rows)], SCHEMA)
    found = dataset_manifest(docs, received={"text": "text"}, fan_out=fan_out).collect()
    leaves = {i: h("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, None, "en" if i % 3 else None, i, f"t{i}"))) for i in range(rows)}
    subroots = [root_of([leaves[i] for i in range(rows) if (i % 3 != 0) == english], fan_out) for english in (False, True) if any((i % 3 != 0) == english for i in range(rows))]
    assert {r.doc_id: r.leaf for r in found} == leaves
    assert {r.subroot for r in found} == set(subroots)
    assert {r.root for r in found} == {root_of(subroots, fan_out)}
    assert all(r.verified for r in found)


def test_changed_repeated_and_missing_rows(spark):
    rows = [(1, "a", "en", 3, "one", 0, "one"), (1, "a", "en", 3, "one", 0, "One"), (None, None, None, None, None, 0, None), (2, "b", "en", None, "", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dataset_manifest(docs, received={"text": "place"}).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (1, False), (1, True), (2, False)]
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert dataset_manifest(docs.limit(0)).collect() == []
