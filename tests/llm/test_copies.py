"""Exact duplicates against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

from cellar.llm.copies import drop_copies, group_copies

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_equal_brute_force(spark):
    texts = ["The Cat", "the cat", "the cat ", "É", "é", "", None, "x" * 100_000, "X" * 100_000, "a\nb"]
    rows = [(i, texts[(i * i) % 10], "kept column") for i in range(500)]
    rows += [(1000 + i, "hot TEXT" if i % 2 else "hot text", "") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(5)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[(text or "").translate(FOLD)].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in group_copies(docs).collect()} == want
    left = drop_copies(docs)
    assert left.columns == docs.columns
    by_id = {r[0]: r for r in rows}
    assert sorted(map(tuple, left.collect())) == sorted(by_id[max(ids)] for ids in groups.values())


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in group_copies(docs).collect()}
    assert got == {(1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)}
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [(1, "a"), (1, "b"), (None, "c")]
    assert group_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0
