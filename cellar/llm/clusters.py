"""K-means over integer vectors, exact in every round, that rescans only what may have moved.

Each vector is kept with the gap between its distances to the nearest and to the second nearest
centroid. Until the centroids have moved further than that gap, it can't change its cluster.
Every block of vectors has one heap for each cluster, ordered by gap plus the drift that the
cluster had gathered when the vector was filed. A round adds to each cluster's drift, pops the
vectors whose gap that has used up, and compares only these with all centroids. Their sums move
with them, so new centroids follow from the sums of the moved vectors alone.

A heap is kept as a sorted list (which is a heap), and blocks are rows of a stored table, so a
lost executor costs only the tasks that it was running.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import shared_table, slices

# Components beyond this can't be summed up exactly in 64 bits.
LARGEST = 1 << 24
BLOCK_BYTES = 4 << 20
STATE = "vec_id long, vector array<int>, cluster int, expiry double, moved array<long>"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors (rows) to all centroids, exact in 64 bits."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for i, c in enumerate(centroids):
        apart = vectors - c
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def drift_of(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer the other centroids may have come to its vectors than
    its own one has: its own step and the largest step of any other."""
    steps = np.sqrt(((after - before).astype(np.float64) ** 2).sum(1))
    if len(steps) == 1:
        return steps
    far = np.argsort(steps)
    others = np.full(len(steps), steps[far[-1]])
    others[far[-1]] = steps[far[-2]]
    # A little more than computed, so that rounding never keeps a vector that has to go.
    return (steps + others) * (1 + 1e-9) + 1e-6


class ClusterHeaps:
    """One heap of ``(expiry, row)`` for each cluster, over the rows of a block."""

    def __init__(self, clusters: np.ndarray, expiries: np.ndarray, k: int) -> None:
        order = np.lexsort((expiries, clusters))
        bounds = np.searchsorted(clusters[order], np.arange(k + 1))
        self.heaps = [list(zip(expiries[rows].tolist(), rows.tolist())) for rows in (order[a:b] for a, b in zip(bounds, bounds[1:]))]

    def pop_expired(self, drift: np.ndarray) -> np.ndarray:
        """Take out all rows whose gap their cluster's drift has used up."""
        rows = []
        for heap, moved in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= moved:
                rows.append(heapq.heappop(heap)[1])
        return np.array(rows, np.int64)


def reassigned(
    vectors: np.ndarray, clusters: np.ndarray, expiries: np.ndarray, centroids: np.ndarray, drift: np.ndarray
) -> np.ndarray:
    """Bring a block up to date with the centroids, in place. Returns what its moves add to each
    cluster: the number of vectors and their sum."""
    k = len(centroids)
    new = np.flatnonzero(clusters < 0)
    rows = np.concatenate([new, ClusterHeaps(clusters, expiries, k).pop_expired(drift)])
    change = np.zeros((k, 1 + vectors.shape[1]), np.int64)
    if not len(rows):
        return change
    away = distances(vectors[rows], centroids)
    nearest = away.argmin(1)  # the first of several
    if k > 1:
        two = np.sqrt(np.partition(away, 1, axis=1)[:, :2].astype(np.float64))
        gap = two[:, 1] - two[:, 0]
    else:
        gap = np.full(len(rows), np.inf)
    counted = np.column_stack([np.ones(len(rows), np.int64), vectors[rows]])
    left = clusters[rows] != nearest
    np.add.at(change, nearest[left], counted[left])
    left &= clusters[rows] >= 0
    np.subtract.at(change, clusters[rows][left], counted[left])
    clusters[rows] = nearest
    expiries[rows] = gap + drift[nearest]
    return change


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _round(state: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The stored state after one assignment. Rows with ``moved`` are not vectors: each tells what
    a task's moves add to cluster ``cluster``."""
    k, width = centroids.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, 1 + width), np.int64)
        names = ["vec_id", "vector", "cluster", "expiry", "moved"]
        for batch in slices(batches, BLOCK_BYTES):
            vectors = _matrix(batch.column(1), width)
            clusters, expiries = (batch.column(i).to_numpy(zero_copy_only=False).copy() for i in (2, 3))
            change += reassigned(vectors, clusters, expiries, centroids, drift)
            none = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(clusters), pa.array(expiries), none], names)
        at = np.flatnonzero(change.any(1))
        if len(at):
            empty = [pa.nulls(len(at), t) for t in (pa.int64(), pa.list_(pa.int32()))]
            moved = pa.array(list(change[at]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*empty, pa.array(at.astype(np.int32)), pa.nulls(len(at), pa.float64()), moved], names
            )

    vectors = state.where("moved is null").select("vec_id", "vector", "cluster", "expiry")
    return shared_table(vectors.mapInArrow(assign, STATE), "clusters")


def _sums_moved(state: DataFrame, k: int, width: int) -> np.ndarray:
    """All tasks' changes of each cluster's count and sum; a row for each cluster."""
    change = np.zeros((k, 1 + width), np.int64)
    totals = [F.sum(F.col("moved")[i]) for i in range(1 + width)]
    for cluster, *sums in state.where("moved is not null").groupBy("cluster").agg(*totals).collect():
        change[cluster] = sums
    return change


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector``: vectors of the right length, each component times ``scale`` rounded
    down to an integer. Vectors with a null, non-finite or huge component (2^24 or more after
    scaling) are left out."""
    scaled = F.transform(vector_column, lambda x: F.lit(float(scale)) * x.cast("double"))
    # Comparisons with NaN and null are false or null here, which leaves the row out.
    fits = F.forall("scaled", lambda x: (x >= -LARGEST) & (x < LARGEST))
    kept = rows.where(F.size(vector_column) == dimensions).select(F.col(id_column).cast("long").alias("vec_id"), scaled.alias("scaled"))
    return kept.where(fits).select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def cluster_vectors(
    rows: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: str = "2",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors around ``k`` centroids in ``rounds`` rounds.

    Components count in units of 1/``scale``, rounded down. The first centroids are the vectors
    whose ids have the smallest SHA-256 digests together with ``seed``. Each round assigns every
    vector to its nearest centroid (squared Euclidean distance, the first of equal ones) and then
    moves each centroid to the mean of its vectors, rounded down; one without vectors stays. A last
    assignment follows.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each
    vector that :func:`whole_vectors` keeps. Repeated vectors count as often as they occur. Rows
    without an id are clustered but start no centroid, unless no row has one. With fewer vectors
    than ``k`` there are as many centroids as vectors; an empty table has no rows.
    """
    whole = whole_vectors(rows, id_column, vector_column, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    state = whole.select("*", F.lit(-1).alias("cluster"), F.lit(0.0).alias("expiry"), F.lit(None).cast("array<long>").alias("moved"))
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dimensions)
    drift = np.zeros(len(first))
    totals = np.zeros((len(first), 1 + dimensions), np.int64)
    for _ in range(rounds if first else 0):
        state = _round(state, centroids, drift)
        totals += _sums_moved(state, *centroids.shape)
        counts = totals[:, :1]
        after = np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), centroids)
        drift = drift + drift_of(centroids, after)
        centroids = after
    return _measured(_round(state, centroids, drift) if first else state, centroids)


def _measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's distance to its centroid, and their sums."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_BYTES):
            apart = _matrix(batch.column(1), centroids.shape[1]) - centroids[batch.column(2).to_numpy()]
            squares = pa.array(np.einsum("ij,ij->i", apart, apart))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), squares], ["vec_id", "cluster", "distance"])

    spark = state.sparkSession
    vectors = state.where("moved is null").select("vec_id", "vector", "cluster")
    measured = shared_table(vectors.mapInArrow(measure, "vec_id long, cluster int, distance long"), "distances")
    inertia = {r.cluster: r.total for r in measured.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return measured.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
