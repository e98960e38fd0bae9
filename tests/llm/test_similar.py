"""The similarity join against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from cellar.llm import similar
from cellar.llm.similar import _pairs_of, drop_similar, link_similar, open_pairs

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_texts() -> list[tuple]:
    """Chains of edited copies, so that links run near the threshold, and odd texts."""
    rng = random.Random(3)

    def word() -> str:
        return rng.choice(["the", "of", "a", *(f"w{i}" for i in range(400))])

    line = " ".join(word() for _ in range(14))
    texts = [None, "", " \n", "One", "one", "one two", "One TWO", "one two three four", "É a b c d", "é a b c d"]
    for length in (6, 12, 30, 30, 80, 80, 300):
        text = [word() for _ in range(length)]
        for _ in range(22):
            texts.append(" ".join(text) + (" " + line if rng.random() < 0.5 else ""))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(text))
                text[at : at + rng.choice([0, 1])] = [word()]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 1024), (5, 80, 4), (2, 60, 3)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(similar, "BLOCK", block)  # so that tiles of several blocks occur
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int").repartition(4)
    want = brute_force(rows, size, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs, size, percent).collect()}
    assert got == want
    left = drop_similar(docs, size, percent)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, c in want.values()})


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (4, "A b c d e f"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in link_similar(docs).collect()), key=str)
    assert got == [(3, 2, 3), (3, 2, 3), (4, 2, 3), (5, 0, 5), (None, 2, None)]
    assert link_similar(docs.limit(0)).count() == 0


def test_pairs_of_a_small_group(spark):
    """Each pair once, of different components and fitting sizes; rows of one side don't meet."""
    schema = "sets array<struct<doc_id:long,size:int,component:long,side:int>>"
    rows = [(1, 10, 1, 0), (2, 10, 2, 0), (3, 10, 1, 0), (4, 20, 4, 0)], [(5, 10, 5, 1), (6, 10, 6, 1), (7, 11, 7, 2)]
    found = spark.createDataFrame([(r,) for r in rows], schema)
    pairs = found.select(F.explode(_pairs_of("sets", 80)).alias("pair")).select("pair.*").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (2, 3), (5, 7), (6, 7)]


def test_pairs_under_keys_take_a_small_plan(spark, capsys):
    """The driver holds each plan with all its stages, so what is used twice is stored between."""
    rows = [(k, i, 10, i) for k in range(3) for i in range(5)]
    filed = spark.createDataFrame(rows, "key long, doc_id long, size int, component long")
    bitmaps = spark.createDataFrame([(i, 10, bytes(16)) for i in range(5)], "doc_id long, size int, bitmap binary")
    pairs = open_pairs(filed, bitmaps, 80, nearest=False)
    pairs.explain()
    assert capsys.readouterr().out.count("Exchange ") <= 12
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(5) for b in range(a + 1, 5)]
