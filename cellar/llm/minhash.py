"""Near copies by one-permutation MinHash, confirmed on the full shingle sets.

1. One hash of every shingle fills all bins of a text's signature: a bin keeps the least hash
   that falls into it. An empty bin borrows from a filled one, which bin it tries first, second
   and so on being set by a hash of its own number, the same in all texts. Borrowed bins therefore
   agree as often as filled ones do: with the similarity of the two sets.
2. Bins are grouped into bands. Texts that agree in a whole band share a bucket, which two
   similar enough texts miss in all bands about once in ten thousand times.
3. Each bucket gives star-shaped edges: from its first text to all others, never between these.
   A text is compared with the centre that it shares most buckets with, and then with those
   centres that it hasn't been linked with so far.
4. Two texts around a centre may be similar to each other and not to it. Buckets that still hold
   different components are therefore compared in tiles, which bitmaps keep short.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.shingles import components, mixed, shingle_sets
from cellar.llm.similar import bitmap, linked_under_keys, plausible, proved
from cellar.llm.support import broadcast_if_small, shared_table, slices

BANDS = 32
MISSED = 1e-4  # share of pairs at the least similarity that may share no bucket
SIGNATURES = "doc_id long, size int, print1 long, print2 long, keys array<long>, bitmap binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def band_rows(percent: int, bands: int = BANDS) -> int:
    """The most bins a band may have for :data:`MISSED` to hold."""
    return max(1, int(math.log(1 - MISSED ** (1 / bands)) / math.log(percent / 100))) if percent < 100 else 8


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The least hash in each bin, for one or more distinct 64-bit hashes; empty bins borrow."""
    spread = np.sort(mixed(hashes.view(np.uint64) ^ _STEP))
    into = ((spread >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(into, prepend=-1))
    out = np.zeros(bins, np.uint64)
    filled = np.zeros(bins, bool)
    out[into[first]] = spread[first]
    filled[into[first]] = True
    empty = np.flatnonzero(~filled)
    attempt = 0
    while len(empty):
        # 64 attempts at once for every bin that is still empty.
        tries = np.arange(attempt, attempt + 64, dtype=np.uint64)[:, None] * _STEP
        lenders = (mixed(tries + empty.astype(np.uint64) + np.uint64(1)) % np.uint64(bins)).astype(np.int64)
        found = filled[lenders]
        lent = found.any(0)
        out[empty[lent]] = out[lenders[found.argmax(0)[lent], np.flatnonzero(lent)]]
        empty = empty[~lent]
        attempt += 64
    return out


def band_keys(signed: np.ndarray, rows: int) -> np.ndarray:
    """One hash of each band's number and bins."""
    keys = np.arange(1, len(signed) // rows + 1, dtype=np.uint64)
    for column in signed.reshape(-1, rows).T:
        keys = mixed(keys * _STEP + column)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    rows = band_rows(percent)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            sizes, prints, keys, bits = [], [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist(), shingle):
                spread = mixed(hashes.view(np.uint64))
                sizes.append(len(hashes))
                prints.append((spread.sum(), mixed(spread + np.uint64(len(hashes))).sum()))
                keys.append(band_keys(signature(hashes, BANDS * rows), rows) if len(hashes) else [])
                bits.append(bitmap(hashes) if len(hashes) else b"")
            pairs = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int32()),
                    pa.array(pairs[:, 0]),
                    pa.array(pairs[:, 1]),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(bits, pa.binary()),
                ],
                ["doc_id", "size", "print1", "print2", "keys", "bitmap"],
            )

    return docs.mapInArrow(sign, SIGNATURES)


def _placed(rows: DataFrame, parts: DataFrame, node: str, component: str) -> DataFrame:
    """``rows`` with the component of the text in column ``node``."""
    found = parts.select(F.col("node").alias(node), F.col("component").alias("_found"))
    return rows.join(found, node, "left").withColumn(component, F.coalesce("_found", node)).drop("_found")


def link_near_copies(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label each text with its component of near copies, and say which one stays.

    Two texts are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of
    ``percent`` or more. Returns ``doc_id, n_shingles, component_id, kept`` for every row: the
    component's smallest id, which is the one kept.

    Texts with fewer words are one shingle. Texts without words, and null ones, have no shingles
    and are linked with nothing. Ids are integers. Rows that repeat an id count as linked; rows
    without an id have no component and are kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = shared_table(_signatures(texts, shingle, percent), "signatures")
    same = ["size", "print1", "print2"]
    sets = shared_table(signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "sets")
    # Of equal sets one text goes into the buckets.
    copies = signed.select("doc_id", *same).join(sets, same).where("doc_id > first").select("doc_id", "print1")
    copies = broadcast_if_small(shared_table(copies, "copies"))
    alone = signed.where("doc_id is not null and size > 0").join(copies, ["doc_id", "print1"], "left_anti")
    buckets = alone.select(F.explode("keys").alias("key"), "doc_id", "size")
    centres = buckets.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    stars = shared_table(buckets.join(centres.where("centre < last").drop("last"), "key"), "stars")

    edges = stars.where("centre < doc_id").groupBy("doc_id", "centre").agg(F.count("*").alias("n"))
    edges = shared_table(edges, "edges")
    most = F.max_by("centre", F.struct("n", -F.col("centre"))).alias("a")
    pairs = plausible(edges.groupBy(F.col("doc_id").alias("b")).agg(most).select("a", "b"), alone, percent)
    parts = shared_table(components(proved(shared_table(pairs, "pairs"), texts, shingle, percent)), "components")

    apart = _placed(_placed(edges, parts, "doc_id", "x"), parts, "centre", "y").where("x != y")
    pairs = plausible(apart.select(F.col("centre").alias("a"), F.col("doc_id").alias("b")), alone, percent)
    known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = proved(shared_table(pairs, "pairs"), texts, shingle, percent)
    parts = shared_table(components(known.union(links)), "components")

    parts = linked_under_keys(stars.select("key", "doc_id", "size"), parts, alone, texts, shingle, percent)

    groups = sets.join(parts.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select(*same, F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"),
    )
