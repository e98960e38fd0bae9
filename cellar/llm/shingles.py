"""Hashed words and word shingles of many texts at once, and linked rows as components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import shared_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Whether a byte belongs to a word: all but ASCII white space, or letters and digits alone.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = np.cumprod(np.full(1 << 20, _STEP, np.uint64))
_INVERSE = np.cumprod(np.full(1 << 20, pow(_STEP, -1, 2**64), np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_POWERS):
        return _POWERS[:n], _INVERSE[:n]
    return tuple(np.cumprod(np.full(n, p[0], np.uint64)) for p in (_POWERS, _INVERSE))


def word_hashes(texts: list[bytes], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and for each text where its words
    begin and end among them (``len(texts) + 1`` bounds)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def shingled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of all words if there are fewer; none of none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = words[: len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        runs = runs * np.uint64(_STEP) + words[i : len(words) - size + 1 + i]
    return mixed(runs)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; words are cut at ASCII white space and
    compared with A-Z in lower case."""
    data = [(t or "").encode("utf-8", "replace").translate(LOWER) for t in texts]
    words, bounds = word_hashes(data, NOT_SPACE)
    return [
        np.unique(shingled(words[a:b], size).view(np.int64)) for a, b in zip(bounds[:-1], bounds[1:])
    ]


def components(links: DataFrame) -> DataFrame:
    """``node, component``: for every node in ``links`` (``a, b``) the smallest node that it
    is connected with.

    Each pass hangs all neighbours of a node under the smallest of them, first those above
    the node and then those below, until every node hangs under its component's smallest one,
    which takes a few passes even for long chains. Only minima are gathered by node, so a node
    with many links stays light.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = shared_table(links.where("a != b").select(*ordered).distinct(), "links")
    while not _flat(edges):
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = edges.select(F.explode(ends).alias("edge")).select("edge.*")
        least = both.groupBy(F.col("a").alias("b")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = edges.join(least, "b").select("a", F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        below = edges.join(least, "a").select(F.explode(ends).alias("edge")).select("edge.*")
        edges = shared_table(below.where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _flat(edges: DataFrame) -> bool:
    """Whether each upper end ``a`` of the distinct edges has one lower end ``b``, which has none itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("end")).select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or up = 1 and least = 0").isEmpty()
