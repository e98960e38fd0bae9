"""Clusters of vectors against plain rounds that compare everything with everything."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cellar.llm.clusters import cluster_vectors, drift_of, reassigned

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def brute_force(rows: list[tuple], k: int, rounds: int, width: int, scale: int) -> list[tuple]:
    kept = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 1000 for x in v)
    ]
    vectors = np.array([v for _, v in kept], np.int64)
    draw = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = np.array([v for _, v in draw[:k]], np.int64)
    for last in [False] * rounds + [True]:
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = away.argmin(1)
        if not last:
            for c in set(nearest.tolist()):
                own = vectors[nearest == c]
                centroids[c] = own.sum(0) // len(own)
    squares = away.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [
        (i, int(c), int(d), int(squares[nearest == c].sum()), int(squares.sum()), digests[c])
        for (i, _), c, d in zip(kept, nearest, squares)
    ]


@pytest.mark.parametrize(("k", "rounds", "copies"), [(7, 5, 3), (40, 3, 300), (1, 2, 1), (500, 1, 1)])
def test_clusters_equal_brute_force(spark, k, rounds, copies):
    rng = random.Random(k)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(400)]
    rows += [rows[0]] * copies  # one vector that is very frequent
    odd = [None, [], [0.5] * 3, [0.5] * 5, [0.5, None, 0.5, 0.5], [math.nan] * 4, [math.inf] * 4, [1e30] * 4, [0.0] * 4, [-0.001] * 4]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [0.1] * 4)]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    got = cluster_vectors(table, k, rounds, dimensions=4).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(rows, k, rounds, 4, 256), key=str)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 0


def test_vectors_stay_in_their_heap_until_drift_reaches_them():
    vectors = np.array([[0, 0], [1, 0], [100, 0], [49, 0]])
    centroids = np.array([[0, 0], [100, 0]])
    clusters, expiries = np.full(4, -1, np.int32), np.zeros(4)
    reassigned(vectors, clusters, expiries, centroids, np.zeros(2))
    assert clusters.tolist() == [0, 0, 1, 0] and expiries.tolist() == [100, 98, 100, 2]
    moved = np.array([[0, 0], [96, 0]])
    drift = drift_of(centroids, moved)
    change = reassigned(vectors, clusters, expiries, moved, drift)
    assert clusters.tolist() == [0, 0, 1, 1] and change.tolist() == [[-1, -49, 0], [1, 49, 0]]
    assert expiries[:3].tolist() == [100, 98, 100]  # not looked at again
