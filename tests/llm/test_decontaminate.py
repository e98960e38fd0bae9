"""Benchmark items in texts: planted passages are found, other texts left alone."""

from __future__ import annotations

import random

import numpy as np

from cellar.llm.decontaminate import (
    Items,
    drop_contaminated,
    find_benchmark_items,
    fingerprints,
    words_of,
)
from cellar.llm.shingles import shingled


def test_fingerprints_and_index_equal_brute_force():
    rng = random.Random(1)
    word = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(word, k=rng.randint(1, 40))) for _ in range(60)]
    items = Items(list(range(60)), texts, 5)
    stream = texts[3] + " " + " ".join(rng.choices(word, k=300)) + " " + texts[7][:-2] + "x " + texts[9]
    words, _ = words_of([stream])
    found = {(int(w), int(i)) for ws, js in items.near(words) for w, i in zip(ws, js)}
    want = set()
    for size, (own, prints, _) in zip(items.sizes, items.index):
        windows = next(fingerprints(words, [size]))
        apart = np.bitwise_count(windows[:, None] ^ prints[None])
        want |= {(int(w), int(own[i])) for w, i in zip(*np.nonzero(apart <= 7))}
    assert found == want
    assert {i for _, i in found} >= {3, 7, 9}


def test_planted_passages(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "a"]

    def words(n: int) -> list[str]:
        return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(n)]

    items = [(i, " ".join(words(rng.randint(12, 70)))) for i in range(150)]
    rows, planted = [], set()
    for i in range(600):
        text = words(rng.randint(0, 400))
        if i % 3 == 0:
            item = rng.randrange(150)
            passage = items[item][1].split()
            if i % 2 and len(passage) > 55:
                passage[20] = "edited"
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," if i % 4 == 0 else w for w in passage]
            planted.add((i, item))
        rows.append((i, "\n".join(text), "x"))
    rows += [(1000, None, ""), (1001, "", ""), (1002, "w1 " * 50_000 + items[5][1], "")]
    planted.add((1002, 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, similarity string").repartition(3)
    benchmark = spark.createDataFrame([*items, (900, None), (901, "?!")], "item_id long, text string")
    for at_once in (20_000, 60):
        found = find_benchmark_items(docs, benchmark, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted
        assert all(0.8 <= r.similarity <= 1 for r in found)
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in planted}
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_edited_passages_equal_brute_force(spark):
    rng = random.Random(7)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    phrase = words(9)  # shared by many items, so its shingles weigh less
    texts = [" ".join(words(rng.randint(12, 140)) + phrase * (i % 3 == 0)) for i in range(40)]
    items = Items(list(range(40)), texts, 5)
    rows, want = [], {}
    for i in range(160):
        passage = texts[i % 40].split()
        n = len(passage)
        # Made-up edits: a run in the middle, the first words, or single words far apart.
        edited = (range(n // 2, n // 2 + n // 16), range(n // 12), range(n // 4, n, n // 2), range(n - n // 12, n))[i // 40]
        for at in edited:
            passage[at] = f"edit{rng.randrange(10**6)}"
        text = " ".join(words(rng.randint(0, 60)) + passage + words(rng.randint(0, 60)))
        rows.append((i, text))
        stream, _ = words_of([text])
        held = set(shingled(stream, 5).tolist())
        for item, own in enumerate(items.words):
            if held.isdisjoint(items.shingles[item]):
                continue
            places = [(items.similarity(stream[at : at + len(own)], item), -at) for at in range(len(stream))]
            if max(places)[0] >= 0.8:
                want[i, item] = max(places)
    assert sum(value < 0.9 for value, _ in want.values()) > 40
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    in_passes = find_benchmark_items(docs, benchmark, items_at_once=9).collect()
    assert sorted(in_passes) == sorted(found)
    assert {(r.doc_id, r.item_id) for r in found} == set(want)
    assert all(abs(r.similarity - want[r.doc_id, r.item_id][0]) < 1e-9 for r in found)
