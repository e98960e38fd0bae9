"""Texts whose word shingles overlap: an exact Jaccard join that ends in components.

1. Texts with equal shingle sets become one representative.
2. Two sets that are similar enough share one of their rarest shingles, so each set is filed
   under just so many of these (the prefix). Only keys that two or more sets share matter.
3. The first set under a key leads it. Each set is compared with the leader that it shares
   most keys with, so there is at most one such pair a set, however large a cluster of near
   copies is. That already links most of the cluster.
4. What one key still holds of different components is laid out in tiles: blocks of sets of
   one band of sizes. Within a tile, bitmaps (one bit for the parity of the shingles hashed
   to it) bound how much two sets can overlap, and only pairs that may be similar enough go
   on to the exact intersection of sorted arrays. At first each set brings only its nearest
   partner, which joins large groups of near copies by few pairs, and then all that are left.

Links inside one component need no proof, as they would not change the result. All others
are found: no list of candidates is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.shingles import components, mixed, shingle_sets
from cellar.llm.support import broadcast_if_small, shared_table, slices

BLOCK = 1024  # sets in a block of a tile
SIGNATURES = "doc_id long, size int, print1 long, print2 long, keys array<long>, bitmap binary"


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted arrays is ``percent`` or more."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return len(a) > 0 < len(b) and 100 * shared >= percent * (len(a) + len(b) - shared)


def bitmap(hashes: np.ndarray) -> bytes:
    """Parities of the hashes in each of 128 to 32768 bins, more than there are hashes up to that
    limit: with few hashes a bin, little of the difference between two sets is lost."""
    bins = 1 << min(15, max(7, len(hashes).bit_length()))
    counts = np.bincount(mixed(hashes.view(np.uint64)) % np.uint64(bins), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def folded_to(bits: np.ndarray, size: int) -> np.ndarray:
    """Bitmaps (a row each) as they would be with fewer bins, which is again a parity."""
    while bits.shape[1] > size:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def frequent_shingles(docs: DataFrame, shingle: int, most: int = 100_000) -> np.ndarray:
    """Hashes of up to ``most`` shingles that many texts share, the most frequent last.

    They only set the order in which shingles are taken into prefixes. Any order gives right
    results; this one keeps lines that a large part of the texts repeat out of them.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            sets = [s for part in slices([batch], 1 << 20) for s in shingle_sets(part.column(0).to_pylist(), shingle)]
            least, hashes = max(3, len(sets) // 500), np.concatenate(sets)
            del sets
            hashes.sort()
            often = np.unique(hashes[least:][hashes[least:] == hashes[: max(len(hashes) - least, 0)]])
            n = np.searchsorted(hashes, often, "right") - np.searchsorted(hashes, often)
            yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(n)], ["hash", "n"])

    counts = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "hash").limit(most).toArrow()
    return rows.column("hash").to_numpy()[::-1].copy()


def _signatures(docs: DataFrame, shingle: int, percent: int, frequent: np.ndarray) -> DataFrame:
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = shared.value
        for batch in slices(batches, 1 << 20):
            sizes, prints, keys, bits = [], [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist(), shingle):
                n = len(hashes)
                filed = n - -(-percent * n // 100) + 1 if n else 0
                first = hashes
                if len(common) and n:
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    known = common[at] == hashes
                    if known.any():
                        late = np.argsort(rank[at[known]])
                        first = np.concatenate([hashes[~known], hashes[known][late]])
                spread = mixed(hashes.view(np.uint64))
                sizes.append(n)
                prints.append((spread.sum(), mixed(spread + np.uint64(n)).sum()))
                keys.append(first[:filed])
                bits.append(bitmap(hashes) if n else b"")
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            pairs = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int32()),
                    pa.array(pairs[:, 0]),
                    pa.array(pairs[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                    pa.array(bits, pa.binary()),
                ],
                ["doc_id", "size", "print1", "print2", "keys", "bitmap"],
            )

    return docs.mapInArrow(sign, SIGNATURES)


def proved(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the stored pairs ``a, b`` whose sets are similar enough."""
    involved = shared_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    texts = docs.join(broadcast_if_small(involved), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = shared_table(texts, "texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            one, two = (shingle_sets(batch.column(i).to_pylist(), shingle) for i in (2, 3))
            right = [similar(a, b, percent) for a, b in zip(one, two)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(right, pa.bool_()))

    # Short rows go to the texts, so that these are moved once less.
    joined = first.join(broadcast_if_small(pairs), "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(prove, "a long, b long")


def plausible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that their bitmaps don't rule out."""

    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            close = []
            for size_a, size_b, a, b in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                a, b = (np.frombuffer(x, np.uint8)[None] for x in (a, b))
                width = min(a.shape[1], b.shape[1])
                apart = int(np.bitwise_count(folded_to(a, width) ^ folded_to(b, width)).sum())
                shared = min((size_a + size_b - apart) // 2, size_a, size_b)
                close.append(100 * shared >= percent * (size_a + size_b - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    for end in "a", "b":
        one = bitmaps.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("bitmap").alias(f"map_{end}"))
        pairs = pairs.join(one, end)
    pairs = pairs.select("a", "b", "size_a", "size_b", "map_a", "map_b")
    return pairs.mapInArrow(bound, "a long, b long").distinct()


def _tile_pairs(rows: Iterable[tuple], percent: int, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a tile's rows ``doc_id, size, component, side, bitmap`` that may be similar; with
    ``nearest``, only the closest one of each row."""
    ids, sizes, parts, sides, maps = zip(*rows)
    ids, sizes, parts, sides = map(np.array, (ids, sizes, parts, sides))
    width = min(map(len, maps))
    bits = np.concatenate([folded_to(np.frombuffer(m, np.uint8)[None], width) for m in maps])
    for i in np.flatnonzero(sides != 2):
        # Side 0 meets itself (each pair once), sides 1 and 2 meet each other.
        others = np.flatnonzero((parts != parts[i]) & ((sides == 2) if sides[i] else (np.arange(len(ids)) > i)))
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        shared = np.minimum((total - apart) // 2, np.minimum(sizes[others], sizes[i]))
        fits = 100 * shared >= percent * (total - shared)
        close = others[fits]
        if nearest and len(close):
            close = close[[np.argmax(shared[fits] / total[fits])]]
        if len(close):
            yield np.full(len(close), ids[i]), ids[close]


def _has_new_pair(rows: list[tuple], met: set[tuple[int, int]], percent: int, most: int = 500_000) -> bool:
    """Whether a small tile has two rows of different components and fitting sizes that the
    task hasn't met together before. Similar sets share many keys, so most have met."""
    new = False
    if len(met) > most:
        met.clear()
    for i, (a, size_a, part_a, side_a, _) in enumerate(rows):
        for b, size_b, part_b, side_b, _ in rows[i + 1 :]:
            if part_a == part_b or (side_a == side_b != 0):
                continue
            if 100 * min(size_a, size_b) >= percent * max(size_a, size_b) and (a, b) not in met:
                met.add((a, b))
                new = True
    return new


def _pairs_of(sets: str, percent: int) -> Column:
    """The pairs ``a, b`` of different components and fitting sizes in a small tile's array of rows."""

    def partners(x: Column) -> Column:
        def meets(y: Column) -> Column:
            sides = (x["side"] != y["side"]) | (x["side"] == 0)
            sizes = F.least(x["size"], y["size"]) * 100 >= F.greatest(x["size"], y["size"]) * percent
            return (x["doc_id"] < y["doc_id"]) & (x["component"] != y["component"]) & sides & sizes

        return F.transform(F.filter(sets, meets), lambda y: F.struct(x["doc_id"].alias("a"), y["doc_id"].alias("b")))

    return F.flatten(F.transform(sets, partners))


def _tiles_of_row() -> Column:
    """The tiles ``band, i, j`` that a row of a block goes to, each with the side it stands on: one
    for every block of its own band, and one for every block of the bands above and below."""
    band, block = F.col("band"), F.col("block")

    def tiles(blocks: str, tile: Callable[[Column], tuple[Column, ...]]) -> Column:
        def named(other: Column) -> Column:
            return F.struct(*(c.cast("int").alias(name) for name, c in zip(("band", "i", "j", "side"), tile(other))))

        return F.when(F.col(blocks) > 0, F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), named))

    def within(other: Column) -> tuple[Column, ...]:
        side = F.when(block == other, 0).when(block < other, 1).otherwise(2)
        return band, F.least(block, other), F.greatest(block, other), side

    own = F.when(F.col("n") > 1, tiles("blocks", within))
    # Tiles of two bands are told from those of one by a negative number.
    above = tiles("above", lambda other: (-1 - band, block, other, F.lit(1)))
    below = tiles("below", lambda other: (-band, other, block, F.lit(2)))
    return F.flatten(F.array_compact(F.array(own, above, below)))


def open_pairs(filed: DataFrame, bitmaps: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs under one key in different components that their bitmaps don't rule out, or with
    ``nearest`` only the closest one of each row in a tile.

    ``filed`` is a stored table of ``key, doc_id, size, component``, and ``bitmaps`` has ``doc_id, bitmap``, which
    only rows that meet another component in their tile are joined with. A set of band n may be similar to
    sets of the bands n and n + 1, so it goes to both; a key's band with many sets is cut
    into blocks, and each two blocks are a tile of their own.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    rows = filed.withColumn("band", band)
    counts = rows.groupBy("key", "band").agg(F.count("*").alias("n"))
    counts = counts.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    bands = Window.partitionBy("key").orderBy("band")
    next_to = {"above": bands.rangeBetween(1, 1), "below": bands.rangeBetween(-1, -1)}
    counts = counts.withColumns({name: F.max("blocks").over(one) for name, one in next_to.items()})
    own = rows.join(counts, ["key", "band"])
    own = own.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    tile, fields = ["key", "band", "i", "j"], ["doc_id", "size", "component", "side"]
    tiles = own.select("key", "doc_id", "size", "component", F.explode(_tiles_of_row()).alias("tile"))
    tiles = tiles.select("key", "tile.*", "doc_id", "size", "component")
    whole = Window.partitionBy(*tile)
    ends = {"first": F.min("component"), "last": F.max("component"), "rows": F.count("*")}
    met = tiles.withColumns({name: end.over(whole) for name, end in ends.items()}).where("first < last")
    met = shared_table(met.select(*tile, *fields, "rows"), "tiles")
    # Similar sets share many keys, so most tiles are small and hold the same few pairs. These are
    # listed without bitmaps, and only different ones are joined with them.
    few = met.where("rows <= 3").groupBy(*tile).agg(F.collect_list(F.struct(*fields)).alias("sets"))
    few = few.select(F.explode(_pairs_of("sets", percent)).alias("pair")).select("pair.*").distinct()
    few = shared_table(few, "small-tiles")
    open_tiles = met.where("rows > 3").select(*tile, *fields).join(bitmaps.select("doc_id", "bitmap"), "doc_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name = [], None
        met: set[tuple[int, int]] = set()

        def pairs(rows: list) -> Iterator[pa.RecordBatch]:
            if len(rows) < 12 and not _has_new_pair(rows, met, percent):
                return
            for a, b in _tile_pairs(rows, percent, nearest):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        for batch in slices(batches):
            columns = [batch.column(c).to_pylist() for c in (*tile, *fields, "bitmap")]
            for key, *row in zip(zip(*columns[:4]), *columns[4:]):
                if key != name:
                    yield from pairs(held)
                    held, name = [], key
                held.append(row)
        yield from pairs(held)

    many = open_tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(compare, "a long, b long")
    return many.union(plausible(few, bitmaps, percent)).distinct()


def linked_under_keys(
    filed: DataFrame, parts: DataFrame, bitmaps: DataFrame, texts: DataFrame, shingle: int, percent: int
) -> DataFrame:
    """The components ``parts`` with all links added that two texts under one key have.

    ``filed`` has ``key, doc_id, size``. The first pass compares each text with its nearest partner
    under the key that most texts share with it, so that a group of near copies brings no more
    pairs than it has texts. The second compares all that the first has left apart.
    """
    for nearest in (True, False):
        placed = filed.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.select("key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
        ends = F.min("component").alias("x"), F.max("component").alias("y")
        several = placed.groupBy("key").agg(*ends, F.count("*").alias("n")).where("x < y")
        apart = placed.join(several.select("key", "n"), "key")
        if nearest:
            fullest = F.max_by("key", F.struct("n", "key")).alias("key")
            apart = apart.groupBy("doc_id").agg(fullest, *(F.first(c).alias(c) for c in ("size", "component")))
        apart = shared_table(apart.select("key", "doc_id", "size", "component"), "open-keys")
        pairs = shared_table(open_pairs(apart, bitmaps, percent, nearest), "pairs")
        known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
        parts = shared_table(components(known.union(proved(pairs, texts, shingle, percent))), "components")
    return parts


def link_similar(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link texts whose sets of ``shingle``-word shingles have a Jaccard similarity of
    ``percent`` or more, and label each with its component.

    Returns ``doc_id, n_shingles, component_id``, the component's smallest id, for every row.
    Texts with fewer words are one shingle. Texts without words, and null ones, have no
    shingles and are linked with nothing. Ids are integers. Rows that repeat an id count as
    linked; rows without an id have no component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = shared_table(_signatures(texts, shingle, percent, frequent_shingles(texts, shingle)), "signatures")
    same = ["size", "print1", "print2"]
    sets = shared_table(signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "sets")
    # One row of each set stands for it; its copies have its links.
    copies = signed.select("doc_id", *same).join(sets, same).where("doc_id > first").select("doc_id", "print1")
    copies = broadcast_if_small(shared_table(copies, "copies"))
    alone = signed.where("doc_id is not null and size > 0").join(copies, ["doc_id", "print1"], "left_anti")
    filed = alone.select(F.explode("keys").alias("key"), "doc_id", "size")
    lead = F.min("doc_id").alias("lead"), F.min_by("size", "doc_id").alias("lead_size")
    shared = filed.groupBy("key").agg(*lead, F.max("doc_id").alias("last")).where("lead < last")
    filed = shared_table(filed.join(shared.drop("last"), "key"), "filed")

    # Sizes alone rule out most pairs that share but a passage.
    fits = F.least("size", "lead_size") * 100 >= F.greatest("size", "lead_size") * percent
    met = filed.where(fits & (F.col("lead") < F.col("doc_id"))).groupBy("doc_id", "lead").agg(F.count("*").alias("n"))
    most = F.max_by("lead", F.struct("n", -F.col("lead"))).alias("a")
    pairs = met.groupBy(F.col("doc_id").alias("b")).agg(most).select("a", "b")
    pairs = shared_table(plausible(pairs, alone, percent), "pairs")
    parts = shared_table(components(proved(pairs, texts, shingle, percent)), "components")

    parts = linked_under_keys(filed.select("key", "doc_id", "size"), parts, alone, texts, shingle, percent)

    groups = sets.join(parts.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select(*same, F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def drop_similar(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each component of similar texts: that with the smallest id."""
    linked = link_similar(docs, shingle, percent, id_column)
    others = linked.where("component_id < doc_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, docs[id_column] == others["_other"], "left_anti")
