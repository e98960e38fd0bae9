"""Near copies by MinHash against a comparison of all pairs, and the signatures by themselves."""

from __future__ import annotations

import numpy as np
import pytest

from cellar.llm import similar
from cellar.llm.minhash import link_near_copies, signature
from test_similar import brute_force, made_up_texts


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1024), (5, 80, 3)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(similar, "BLOCK", block)  # so that tiles of several blocks occur
    rows = [*made_up_texts(), (900, "long " * 50_000), (901, "long " * 50_001)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int").repartition(4)
    want = {i: (*found, i == found[1]) for i, found in brute_force(rows, size, percent).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_copies(docs, size, percent).collect()}
    assert got == want


def test_texts_around_a_common_passage(spark):
    # Near a third of each text is its own, so that buckets hold many texts that aren't similar.
    shared = " ".join(f"s{i}" for i in range(70))
    rows = [(i, shared + " " + " ".join(f"own{i // 2}-{j}" for j in range(30)) + " end" * (i % 2)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_near_copies(docs, 3, 85).collect()}
    assert got == {i: i // 2 * 2 for i in range(120)}


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (4, "A b c d e f"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in link_near_copies(docs).collect()), key=str)
    assert got == [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (5, 0, 5, True), (None, 2, None, True)]
    assert link_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 5, 40, 400])
def test_bins_agree_as_often_as_sets_do(size):
    rng = np.random.default_rng(size)
    agreed = []
    for _ in range(200):
        both, one, two = (rng.integers(-(2**63), 2**63 - 1, n) for n in (2 * size, size, size))
        a, b = (signature(np.concatenate([both, own]), 256) for own in (one, two))
        agreed.append((a == b).mean())
    assert abs(np.mean(agreed) - 0.5) < 0.07  # half of each pair's union is in both
