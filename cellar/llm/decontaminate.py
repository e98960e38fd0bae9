"""Benchmark items that occur in texts, found by fingerprints of item-sized windows.

A SimHash fingerprint is taken of every window of the texts that has as many words as an
item, or as the item's beginning, and compared with those of the items. Fingerprints up to 7
of 64 bits apart agree in one of four blocks but for one bit at most, so an index of the
items by block, with each bit flipped in turn, finds all of them. What it finds is compared
exactly: by the Jaccard similarity of word shingles, in which shingles that few items share
weigh more.

A few edits can move a fingerprint further than that. So each item is also filed under so
many of its rarest shingles that no passage can be similar enough without one of them, and
where a text has one, the most similar passage around it is sought.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.shingles import ALPHANUMERIC, shingled, word_hashes
from cellar.llm.support import row_key, shared_table, slices

RADIUS, BLOCKS = 7, 4
WORDS_AT_ONCE = 1 << 14
# Window sizes grow by about a sixth; an item is looked for by the largest that it fills.
LADDER = sorted({*range(1, 9), *(round(8 * 1.17**i) for i in range(60))})


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (letters and digits, in lower case) and each text's bounds."""
    return word_hashes([(t or "").lower().encode("utf-8", "replace") for t in texts], ALPHANUMERIC)


def fingerprints(words: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each size the SimHash of every window of so many words: a bit is set where most of
    the window's words have it in their hashes."""
    # A counter for each bit, several of them in one number. Running sums may overflow from a
    # counter into the next, but their differences are right: no window fills a counter.
    counter = np.uint8 if max(sizes, default=0) < 256 else np.uint32
    bits = np.unpackbits(words.view(np.uint8)).astype(counter, copy=False).view(np.uint64)
    bits = bits.reshape(len(words), -1)
    sums = np.zeros((len(words) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    for size in sizes:
        counts = (sums[size:] - sums[: len(sums) - size]).view(counter)
        yield np.packbits((counts > size // 2).ravel()).view(np.uint64)


class Items:
    """Benchmark items, their shingles' weights, and indexes of fingerprints by size and of
    rare shingles, one of which every passage as similar as ``least`` has."""

    def __init__(
        self,
        ids: list,
        texts: list[str],
        shingle: int,
        least: float = 0.8,
        holders: dict[int, int] | None = None,
        all_items: int | None = None,
    ) -> None:
        """Where these are not all items, ``all_items`` is how many there are, and ``holders``
        how many of them have each shingle; shingles of one item alone may be left out."""
        words, bounds = words_of(texts)
        self.shingle = shingle
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.ids = ids
        shingles = [set(shingled(w, shingle).tolist()) for w in self.words]
        if holders is None:
            holders = Counter(s for own in shingles for s in own)
        all_items = all_items or len(ids)
        self.new = float(np.log1p(all_items))
        self.weights = {s: float(np.log1p(all_items / holders.get(s, 1))) for own in shingles for s in own}
        self.shingles = shingles
        self.totals = np.array([sum(map(self.weights.get, sorted(own))) for own in shingles])
        self.known = np.array(sorted(self.weights), np.uint64)
        self.known_weights = np.array([self.weights[s] for s in self.known.tolist()])
        self.lengths = np.array([len(own) for own in self.words])
        by_size: dict[int, list[int]] = {}
        for i, own in enumerate(self.words):
            if len(own):
                by_size.setdefault(max(s for s in LADDER if s <= len(own)), []).append(i)
        self.sizes = sorted(by_size)
        self.index = [self._index(size, np.array(by_size[size])) for size in self.sizes]
        rare = sorted((s, i) for i in range(len(ids)) for s in self._rarest(i, least))
        self.rare = np.array([s for s, _ in rare], np.uint64)
        self.rare_items = np.array([i for _, i in rare], np.int64)

    def _rarest(self, item: int, least: float) -> Iterator[int]:
        """The item's rarest shingles, until the others weigh less than a similar passage shares.
        Items of fewer words than a shingle have none; their fingerprints find them."""
        left = self.totals[item] if self.lengths[item] >= self.shingle else 0.0
        for s in sorted(self.shingles[item], key=lambda s: (-self.weights[s], s)):
            if left < least * self.totals[item] - 1e-6:
                break
            yield s
            left -= self.weights[s]

    def _index(self, size: int, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        prints = np.concatenate([next(fingerprints(self.words[i][:size], [size])) for i in items])
        flips = np.array([0, *(1 << i for i in range(16))], np.uint16)
        blocks = []
        for b in range(BLOCKS):
            values = (prints.view(np.uint16).reshape(-1, BLOCKS)[:, b, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange(65537))
            blocks.append((np.diff(starts) > 0, starts, order // len(flips)))
        return items, prints, blocks

    def near(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window starts, and items whose fingerprints lie within the radius of the window's."""
        sizes = [s for s in self.sizes if s <= len(words)]
        for prints, (items, own, blocks) in zip(fingerprints(words, sizes), self.index):
            for b, (filled, starts, order) in enumerate(blocks):
                values = prints.view(np.uint16).reshape(-1, BLOCKS)[:, b]
                hit = np.flatnonzero(filled.take(values, mode="clip"))
                values = values[hit].astype(np.int32)
                n = starts[values + 1] - starts[values]
                at = np.repeat(starts[values] - np.cumsum(n) + n, n) + np.arange(n.sum())
                window, item = np.repeat(hit, n), order[at]
                close = np.bitwise_count(prints[window] ^ own[item]) <= RADIUS
                yield window[close], items[item[close]]

    def candidates(self, words: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Each window start and item that :meth:`near` finds, but for windows that hold too
        little weight in shingles of items to be as similar as ``least``."""
        found = list(self.near(words))
        if not sum(len(starts) for starts, _ in found):
            return
        starts, items = map(np.concatenate, zip(*found))
        starts, items = np.divmod(np.unique(starts * len(self.ids) + items), len(self.ids))
        runs = shingled(words, self.shingle)
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        held = np.cumsum([0.0, *np.where(self.known[at] == runs, self.known_weights[at], 0.0)])
        ends = np.minimum(starts + np.maximum(self.lengths[items] - self.shingle + 1, 0), len(runs))
        most = held[ends] - held[np.minimum(starts, len(runs))]
        # Items of fewer words than a shingle have one of their own kind, which isn't summed.
        fits = (most >= least * self.totals[items] - 1e-6) | (self.lengths[items] < self.shingle)
        yield from zip(starts[fits].tolist(), items[fits].tolist())

    def around_rare(self, words: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Start and item of the most similar passages around rare shingles of items, if any is
        as similar as ``least``. ``bounds`` are those of the texts among the words."""
        if len(words) < self.shingle or not len(self.rare):
            return
        runs = shingled(words, self.shingle)
        at = np.searchsorted(self.rare, runs)
        hit = np.flatnonzero(self.rare[np.minimum(at, len(self.rare) - 1)] == runs)
        text = np.searchsorted(bounds, hit, "right") - 1
        inside = hit + self.shingle <= bounds[text + 1]
        hit, text = hit[inside], text[inside]
        if not len(hit):
            return
        n = np.searchsorted(self.rare, runs[hit], "right") - at[hit]
        item = self.rare_items[np.repeat(at[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        hit, text = np.repeat(hit, n), np.repeat(text, n)
        # Most hits are chance: too few shingles of any item lie around them.
        near = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        held = np.cumsum([0.0, *np.where(self.known[near] == runs, self.known_weights[near], 0.0)])
        size = self.lengths[item] - self.shingle + 1
        around = held[np.minimum(hit + size, len(runs))] - held[np.maximum(hit - size + 1, 0)]
        fits = around >= least * self.totals[item] - 1e-6
        hit, text, item, size = hit[fits], text[fits], item[fits], size[fits]
        order = np.lexsort((hit, item, text))
        hit, text, item, size = hit[order], text[order], item[order], size[order]
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(hit) >= size[1:])
        firsts = np.flatnonzero(np.concatenate([[True], apart])[: len(hit)])
        lasts = np.append(firsts[1:], len(hit)) - 1
        for a, b in zip(firsts.tolist(), lasts.tolist()):
            begin, end = bounds[text[a]], bounds[text[a] + 1]
            first = max(int(begin), int(hit[a] - size[a]) + 1)
            start = self._most_similar(words[first:end], int(hit[b]) - first, int(item[a]), least)
            if start is not None:
                yield first + start, int(item[a])

    def _most_similar(self, words: np.ndarray, last: int, item: int, least: float) -> int | None:
        """Where the passage most similar to the item starts, from 0 to ``last``."""
        theirs, length, total = self.shingles[item], int(self.lengths[item]), self.totals[item]
        runs = shingled(words[: last + length], self.shingle).tolist()
        held = np.cumsum([0.0, *(self.weights[s] if s in theirs else 0.0 for s in runs)])
        starts = np.arange(last + 1)
        ends = np.minimum(starts + length - self.shingle + 1, len(runs))
        # No passage is more similar than the share of the item's weight that it holds.
        most = np.round(np.minimum((held[ends] - held[starts]) / total, 1.0), 9)
        best, place = least - 1e-9, None
        for start in np.argsort(-most, kind="stable").tolist():
            if most[start] < best - 1e-9 or (place is not None and most[start] <= best + 1e-9 and start > place):
                break
            value = self.similarity(words[start : start + length], item)
            if value > best or (value == best and place is not None and start < place):
                best, place = value, start
        return place

    def similarity(self, passage: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of the passage's and the item's shingles. Those that the
        item doesn't have weigh as much as the rarest, whatever other items have them."""
        ours, theirs = set(shingled(passage, self.shingle).tolist()), self.shingles[item]
        both = sum(self.weights[s] for s in sorted(ours & theirs))
        return both / (self.totals[item] + self.new * len(ours - theirs)) if ours else 0.0


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    least_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    items_at_once: int = 20_000,
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: each item that a text has, at the
    place where it is most similar. Texts without any have no row.

    ``benchmark`` has ``item_id, text``. Items go through the texts in passes of about
    ``items_at_once``, so what a task holds stays small however many there are; shingles are
    weighed by all items, so the passes don't change what is found. Items and
    texts that are null or have no words match nothing. Repeated rows each have their own.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_column), (benchmark, "item_id")))
    result = f"doc_id {kind}, item_id {item_kind}, similarity double, first_word long, n_words long"
    benchmark = benchmark.where("text is not null").select("item_id", "text").distinct()
    all_items = benchmark.count()
    passes = max(1, -(-all_items // items_at_once))
    benchmark = benchmark.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    if passes > 1:
        held = shared_table(_item_shingles(benchmark, shingle), "item-shingles")
        common = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
        common = shared_table(common, "common-shingles")
    found = docs.sparkSession.createDataFrame([], result)
    for number in range(passes):
        rows = benchmark.where(F.col("pass") == number).orderBy("item_id", "text").collect()
        if rows:
            holders = None
            if passes > 1:
                own = held.where(F.col("pass") == number).select("shingle").distinct().join(common, "shingle")
                holders = {r.shingle % 2**64: r.n for r in own.collect()}
            ids, texts = [r.item_id for r in rows], [r.text for r in rows]
            items = Items(ids, texts, shingle, least_similarity, holders, all_items)
            hits = docs.select(id_column, text_column).mapInArrow(_search(docs, items, least_similarity), result)
            found = hits if passes == 1 else found.union(hits)
    return found


def _item_shingles(benchmark: DataFrame, size: int) -> DataFrame:
    """``pass, shingle``: the distinct shingles of each item."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            words, bounds = words_of(batch.column(1).to_pylist())
            sets = [np.unique(shingled(words[a:b], size)) for a, b in zip(bounds[:-1], bounds[1:])]
            number = np.repeat(batch.column(0).to_numpy(), [len(own) for own in sets])
            columns = [pa.array(number), pa.array(np.concatenate(sets).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["pass", "shingle"])

    return benchmark.select("pass", "text").mapInArrow(cut, "pass long, shingle long")


def _search(docs: DataFrame, items: Items, least: float):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        reach = int(max(items.lengths, default=1)) or 1
        for batch in slices(batches, 1 << 20):
            words, bounds = words_of(batch.column(1).to_pylist())
            best: dict[tuple[int, int], tuple[float, int]] = {}
            places = set(items.around_rare(words, bounds, least))
            for begin in range(0, len(words), WORDS_AT_ONCE):
                chunk = words[begin : begin + WORDS_AT_ONCE + reach - 1]
                places.update((begin + start, item) for start, item in items.candidates(chunk, least))
            for start, item in places:
                text = int(np.searchsorted(bounds, start, "right")) - 1
                passage = words[start : min(start + len(items.words[item]), bounds[text + 1])]
                value = items.similarity(passage, item), -start
                if value[0] >= least and value > best.get((text, item), (0.0, 0)):
                    best[text, item] = value
            rows = [(t, items.ids[i], s, int(-at - bounds[t]), len(items.words[i])) for (t, i), (s, at) in sorted(best.items())]
            if rows:
                text, *columns = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), *map(pa.array, columns)],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least_similarity: float = 0.8) -> DataFrame:
    """``docs`` without the texts that have a benchmark item. Each row is judged by its own
    text, also where ids are null or repeated."""
    rows = docs.withColumn("_row", row_key("text", "doc_id"))
    found = find_benchmark_items(rows, benchmark, shingle, least_similarity, id_column="_row")
    found = found.select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(found, "_row", "left_anti").select(docs.columns)
