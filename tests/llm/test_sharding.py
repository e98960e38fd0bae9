"""Jump consistent hashing against a plain Python version, and the laws of the shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellar.llm.sharding import assign_shards, jump_hash


def jump(key: int, shards: int) -> int:
    key, shard, landed = key % 2**64, -1, 0
    while landed < shards:
        shard = landed
        key = (key * 2862933555777941757 + 1) % 2**64
        landed = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 64, 65, 1000])
def test_jump_hash_equals_the_published_function(spark, shards):
    keys = [0, 1, -1, 42, 2**63 - 1, -(2**63), *(7919 * i**5 for i in range(100, 400))]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = df.select("k", jump_hash(F.col("k"), shards).alias("s")).collect()
    assert {r.k: r.s for r in got} == {k: jump(k, shards) for k in keys}


def test_shards_slots_and_growth(spark):
    texts = [None, "", "é", "same", "same", "x" * 70_000]
    rows = [(i, texts[i % 6], i) for i in range(3000)] + [(5, "é", 0)] * 500 + [(None, "a", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    got = assign_shards(docs, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {(r.doc_id, r.size, r.text_crc32) for r in got}
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    assert sizes == {(i, len(b) + 1, zlib.crc32(b)) for i, b in data}
    assert len({r.shard for r in got if r.doc_id == 5}) == 1


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
