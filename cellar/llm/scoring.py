"""Language-model scoring with a hierarchical Pitman-Yor model.

Each word is drawn in the restaurant of the word before it, whose new tables get their words
from a restaurant that holds every word of the training texts. Its new tables in turn
get their words from a speller: byte by byte, from restaurants of the preceding bytes, where
each context shares the restaurant of the next shorter one as its parent. Seating is sampled by Gibbs sweeps: each sweep seats
the customers of every word anew, given the speller and the tables of the sweep before, and
then the speller's restaurants, given the words' tables. A word's probability is the mean
of the predictive probabilities of the sweeps kept. What the known words leave of 1 is the
probability that a word comes that the training texts don't have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import shared_table, slices

END = b"\n"  # the token after a text's last word; no word can be equal to it
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.75, 2.0  # of the restaurants that follow a word
ORDER = 4  # bytes that the speller looks at: three of context and the one it predicts


def tokens(text: str | None) -> list[bytes]:
    """The text's words, cut at ASCII white space, A-Z in lower case, and one end token."""
    return [*(text or "").encode("utf-8", "replace").translate(LOWER).split(), END]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take when they sit down one after another.

    A customer opens a table with probability ``pull / (n - discount * tables + pull)``, n
    being those already seated. They are drawn in blocks of up to an eighth of ``n``, within
    which that probability hardly changes.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    pull, seated = np.broadcast_to(pull, tables.shape), 1
    waiting = np.flatnonzero(customers > seated)
    while len(waiting):
        block = max(1, seated // 8)
        here = np.minimum(customers[waiting] - seated, block)
        middle = seated + (here - 1) / 2 - discount * tables[waiting]
        chance = pull[waiting] / (middle + pull[waiting])
        tables[waiting] += rng.binomial(here.astype(np.int64), chance)
        seated += block
        waiting = waiting[customers[waiting] > seated]
    return tables


@dataclass
class Speller:
    """One sample of the byte restaurants, by length of context from none upwards.

    ``codes[k]`` are sorted keys of k context bytes and the byte that follows; ``own[k]`` is
    the share the restaurant gives that byte itself, and ``share[k]`` the share that each
    context (sorted keys ``contexts[k]``) leaves to its parent.
    """

    codes: list[np.ndarray]
    own: list[np.ndarray]
    contexts: list[np.ndarray]
    share: list[np.ndarray]

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each spelling, its end included."""
        grams, owner = spellings(words)
        chance = np.full(len(grams), 1 / 256)
        for k in range(len(self.codes)):
            keys = grams & ((1 << 8 * (k + 1)) - 1)
            left = _at(self.contexts[k], self.share[k], keys >> 8, 1.0)
            chance = _at(self.codes[k], self.own[k], keys, 0.0) + left * chance
        return np.bincount(owner, np.log10(chance), len(words))


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def spellings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and its end: the last ``ORDER`` bytes as one number, and
    the word's position."""
    pad = bytes(ORDER - 1)
    # Byte 0 fills the context at the start and ends a spelling; within words it becomes 1.
    data = b"".join(pad + w.replace(b"\0", b"\1") + b"\0" for w in words)
    data = np.frombuffer(data, np.uint8).astype(np.int64)
    lengths = np.array([len(w) + ORDER for w in words], np.int64)
    code = np.zeros(len(data), np.int64)
    for back in range(ORDER):
        code[back:] |= data[: len(data) - back] << (8 * back)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    real = place >= ORDER - 1
    return code[real], np.repeat(np.arange(len(words)), lengths)[real]


def sample_speller(
    customers_by_length: dict[int, tuple[np.ndarray, np.ndarray]],
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> Speller:
    """Seat the customers of the longest contexts; their tables are customers of the parents.

    ``customers_by_length[n]`` are keys of n bytes and the customers who sit down at that
    length at once, besides those sent up from longer contexts.
    """
    keys, counts, levels = np.zeros(0, np.int64), np.zeros(0), []
    for k in range(ORDER - 1, -1, -1):
        own_keys, own_counts = customers_by_length.get(k + 1, (keys[:0], counts[:0]))
        both = np.concatenate([keys & ((1 << 8 * (k + 1)) - 1), own_keys])
        keys, at = np.unique(both, return_inverse=True)
        customers = np.bincount(at, np.concatenate([counts, own_counts]), len(keys))
        contexts, context = np.unique(keys >> 8, return_inverse=True)
        # Before the parent is seated, its view of a byte is the share of its customers.
        parents, up = np.unique(keys & ((1 << 8 * max(k, 1)) - 1), return_inverse=True)
        shares = np.bincount(up, customers, len(parents))
        within = np.unique(parents >> 8, return_inverse=True)[1]
        shares /= np.bincount(within, shares)[within]
        tables = seat(customers, strength * shares[up], discount, rng)
        total = np.bincount(context, customers, len(contexts))
        opened = np.bincount(context, tables, len(contexts))
        own = (customers - discount * tables) / (strength + total)[context]
        levels.append((keys, own, contexts, (strength + discount * opened) / (strength + total)))
        counts = tables
    return Speller(*(list(part) for part in zip(*reversed(levels))))


@dataclass
class Sample:
    """One sweep: the speller, and all tables of the word restaurant."""

    speller: Speller
    tables: float


@dataclass
class PitmanYor:
    """The word restaurant's parameters, its customers, and the sweeps kept."""

    customers: float
    discount: float = 0.6
    strength: float = 10.0
    samples: tuple[Sample, ...] = ()

    def seating(self, words: list[bytes], counts: np.ndarray, sample: Sample, seed: int = 0):
        """Tables drawn for each word, and the mass that new tables give it by its spelling.
        The seed lets a task that runs again draw the same tables."""
        new = (self.strength + self.discount * sample.tables) * 10.0 ** sample.speller.log_probability(words)
        return seat(counts, new, self.discount, np.random.default_rng(seed)), new

    def log_probability(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """log10 of each word's predictive probability, averaged over the samples."""
        total = np.zeros(len(words))
        for sample in self.samples:
            tables, new = self.seating(words, counts, sample)
            total += (counts - self.discount * tables + new) / (self.strength + self.customers)
        return np.log10(total / len(self.samples))


def count_words(docs: DataFrame, training: Column, text_column: str = "text") -> DataFrame:
    """``word, n``: every token of all texts with its count in the training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32 << 20):
            counts: Counter = Counter()
            others: set = set()
            for text, learns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (counts if learns else others).update(tokens(text))
            others -= counts.keys()
            words = pa.array([*counts, *others], pa.binary())
            n = pa.array([*counts.values(), *([0] * len(others))], pa.int64())
            yield pa.RecordBatch.from_arrays([words, n], ["word", "n"])

    parts = docs.select(text_column, training.alias("learns")).mapInArrow(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """A 64-bit code for each word, remembered for up to a million of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        code = self[word] = int.from_bytes(md5(word).digest()[:8], "big", signed=True)
        return code

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all tokens, and how many each text has."""
        parts = [tokens(text) for text in texts]
        lengths = np.array([len(part) for part in parts])
        return np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64, lengths.sum()), lengths


def word_code(word: str) -> Column:
    """The code that :class:`Codes` gives the words of a column."""
    return F.conv(F.substring(F.md5(word), 1, 16), 16, -10).cast("long")


def pair_codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for each word together with the one before it."""
    return context ^ ((word << 1) | (word < 0))


def pair_code(context: str, word: str) -> Column:
    """:func:`pair_codes` for columns."""
    turned = F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63))
    return F.col(context).bitwiseXOR(turned)


def count_pairs(docs: DataFrame, training: Column, text_column: str = "text") -> DataFrame:
    """``context, word, n``: how often each word follows each other in the training texts, by their
    codes. A text's first word follows the end token."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in slices(batches, 16 << 20):
            words, _ = codes.of(batch.column(0).to_pylist())
            contexts = np.roll(words, 1)  # every text ends with the end token
            _, at, n = np.unique(pair_codes(contexts, words), return_index=True, return_counts=True)
            order = np.argsort(contexts[at])  # equal neighbours take less room in the shuffle
            at, n = at[order], n[order]
            for start in range(0, len(at), 200_000):
                part = slice(start, start + 200_000)
                columns = [contexts[at[part]], words[at[part]], n[part]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n"])

    parts = docs.where(training).select(text_column).mapInArrow(count, "context long, word long, n long")
    return parts.groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat_pairs(pairs: DataFrame, values: DataFrame, opened: DataFrame, seed: int) -> DataFrame:
    """``pairs`` with ``tables`` drawn anew, given the words' probabilities and the tables that each
    context had. A word that followed once has one table."""

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, pull = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            tables = seat(n, pull, CONTEXT_DISCOUNT, np.random.default_rng(seed)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], ["context", "word", "n", "tables"])

    repeated = with_pull(pairs.where("n > 1").select("context", "word", "n"), values, opened)
    drawn = repeated.mapInArrow(draw, "context long, word long, n long, tables long")
    return drawn.unionByName(pairs.where("n = 1").select("context", "word", "n", F.lit(1).cast("long").alias("tables")))


def with_pull(pairs: DataFrame, values: DataFrame, opened: DataFrame) -> DataFrame:
    """``pairs`` with ``pull``, the mass that new tables of the context give the word."""
    chance = values.where("n > 0").select(word_code("word").alias("word"), F.pow(F.lit(10.0), "score").alias("chance"))
    new = F.col("opened") * CONTEXT_DISCOUNT + CONTEXT_STRENGTH
    return pairs.join(chance, "word").join(opened, "context").select(*pairs.columns, (new * F.col("chance")).alias("pull"))


def _spell_tables(known: DataFrame, model: PitmanYor | None, seed: int) -> DataFrame:
    """``code, n``: the speller's customers, one spelling for each table of each word. Before
    there is a model every word has one table."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, 1 << 20):
            words = batch.column(0).to_pylist()
            tables = np.ones(len(words))
            if model:
                counts = batch.column(1).to_numpy()
                tables, _ = model.seating(words, counts, model.samples[-1], seed)
            grams, owner = spellings(words)
            codes, at = np.unique(grams, return_inverse=True)
            n = np.bincount(at, tables[owner]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    return known.mapInArrow(spell, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _seat_speller(customers: DataFrame, least_share: float, seed: int) -> Sample:
    """Bring the speller's customers to the driver and seat them.

    A key of four or three bytes with less than ``least_share`` of all customers sits down in
    its parent's restaurant at once. So there are at most ``2 / least_share + 65536`` keys,
    however large the corpus.
    """
    customers = shared_table(customers, "spellings")
    total, tables = customers.agg(
        F.sum("n"), F.sum(F.when(F.col("code").bitwiseAND(255) == 0, F.col("n")))
    ).first()
    kept = []
    for length in range(ORDER, 2, -1):
        often = F.col("n") >= total * least_share
        kept.append(customers.where(often).withColumn("length", F.lit(length)))
        shorter = F.col("code").bitwiseAND((1 << 8 * (length - 1)) - 1)
        customers = customers.where(~often).groupBy(shorter.alias("code")).agg(F.sum("n").alias("n"))
    kept.append(customers.withColumn("length", F.lit(2)))
    rows = kept[0].unionByName(kept[1]).unionByName(kept[2]).orderBy("length", "code").toPandas()
    by_length = {
        int(n): (part["code"].to_numpy(np.int64), part["n"].to_numpy(np.float64))
        for n, part in rows.groupby("length")
    }
    return Sample(sample_speller(by_length, 0.5, 1.0, np.random.default_rng(seed)), float(tables))


def fit(words: DataFrame, sweeps: int = 3, kept: int = 2, least_share: float = 2e-6) -> PitmanYor:
    """Sample the seating of the words' restaurant and the speller's; ``words`` are counts as
    :func:`count_words` gives them, with at least one known word."""
    known = words.where("n > 0").select("word", "n")
    model = PitmanYor(float(known.agg(F.sum("n")).first()[0]))
    samples = [_seat_speller(_spell_tables(known, None, 0), least_share, 0)]
    for seed in range(1, sweeps):
        model.samples = tuple(samples[-1:])
        samples.append(_seat_speller(_spell_tables(known, model, seed), least_share, seed))
    model.samples = tuple(samples[-kept:])
    return model


def word_values(words: DataFrame, model: PitmanYor, train_tokens: int, vocabulary: int) -> DataFrame:
    """``word, n, base, score``: each word's log10 probability by smoothed counts (half a
    count added to each) and by the model. Where ``words`` has ``customers``, those sat down in
    the model's restaurant, otherwise all ``n`` did."""
    customers = "customers" if "customers" in words.columns else "n"
    shared = words.sparkSession.sparkContext.broadcast(model)

    def value(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            counts = batch.column(1).to_numpy()
            base = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
            score = shared.value.log_probability(batch.column(0).to_pylist(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(base), pa.array(score)], ["word", "n", "base", "score"]
            )

    return words.select("word", "n", F.col(customers).alias("customers")).mapInArrow(value, "word binary, n long, base double, score double")


def fit_contexts(words: DataFrame, pairs: DataFrame, train_tokens: int, vocabulary: int, sweeps: int = 1) -> DataFrame:
    """``key, known, n, base, score``: what each word and each pair of words adds to a text's scores.

    The tables of all contexts are the customers of the words' restaurant. At first every pair has
    one; each sweep draws them anew, given the words' probabilities, and then fits these again.

    A word ``w`` after ``u`` has the probability ``own(u, w) + rest(u) * chance(w)``. Every token is
    once a word and once a context, so words add the logarithms of ``chance`` and ``rest``, and pairs
    that were learned add what ``own`` makes of it.
    """
    tables = pairs.withColumn("tables", F.lit(1).cast("long"))
    for seed in range(sweeps + 1):
        if seed:
            tables = shared_table(seat_pairs(pairs, values, opened, seed), "context-tables")
        sent = tables.groupBy("word").agg(F.sum("tables").alias("customers")).withColumnRenamed("word", "code")
        seated = words.withColumn("code", word_code("word")).join(sent, "code", "left")
        seated = shared_table(seated.select("word", "n", F.coalesce("customers", F.lit(0)).alias("customers")), "customers")
        model = fit(seated.select("word", F.col("customers").alias("n")))
        values = shared_table(word_values(seated, model, train_tokens, vocabulary), "word-values")
        opened = tables.groupBy("context").agg(F.sum("tables").alias("opened"))
        opened = shared_table(opened, "contexts")

    known = values.where("n > 0").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    unknown = F.lit(float(np.log10(max(1 - known, 1 / (train_tokens + 1)))))
    new = F.col("opened") * CONTEXT_DISCOUNT + CONTEXT_STRENGTH
    rest = F.log10(new / (F.col("n") + CONTEXT_STRENGTH))
    by_word = values.withColumn("key", word_code("word")).join(opened.withColumnRenamed("context", "key"), "key", "left")
    by_word = by_word.select(
        "key", (F.col("n") > 0).cast("int").alias("known"), "n", "base",
        F.when(F.col("n") > 0, F.col("score") + rest).otherwise(unknown).alias("score"),
    )
    own = F.col("n") - F.col("tables") * CONTEXT_DISCOUNT
    by_pair = with_pull(tables, values, opened).select(
        pair_code("context", "word").alias("key"), F.lit(0).alias("known"), "n", F.lit(0.0).alias("base"),
        F.log10(own / F.col("pull") + 1).alias("score"),
    )
    return by_word.unionByName(by_pair)


def score_documents(
    docs: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_words: int = 1_000_000,
) -> DataFrame:
    """Learn from the texts where ``training`` holds and score all whole texts.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, a row for each
    input row. Null texts are empty and have the end token alone. In both scores a word that
    the training texts don't have counts as "some unknown word", so the two can be compared.
    Without training texts there is nothing to score by, and both scores are null.

    Up to ``frequent_words`` of the most frequent words and pairs of words are looked up where the
    texts are read; a join finds the values of all others, none of which is frequent.
    """
    words = shared_table(count_words(docs, training, text_column), "words")
    train_tokens, vocabulary = words.where("n > 0").agg(F.sum("n"), F.count("*")).first()
    if train_tokens:
        pairs = shared_table(count_pairs(docs, training, text_column), "word-pairs")
        values = shared_table(fit_contexts(words, pairs, train_tokens, vocabulary), "values")
    else:
        values = words.select(word_code("word").alias("key"), F.lit(0).alias("known"), "n", F.lit(0.0).alias("base"), F.lit(0.0).alias("score"))
    sizes = values.groupBy("n").count().toArrow().to_pandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= frequent_words]
    often = F.col("n") >= (int(fits.min()) if len(fits) else (1 << 62))
    top = values.where(often).toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("key", "known", "base", "score")])
    kind = docs.schema[id_column].dataType.simpleString()
    columns = ["row", "key", "doc_id", "n_tokens", "n_known", "base", "score"]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        keys, *known = shared.value
        for batch in slices(batches, 1 << 20):
            words, lengths = codes.of(batch.column(2).to_pylist())
            wanted = np.concatenate([words, pair_codes(np.roll(words, 1), words)])
            owner = np.tile(np.repeat(np.arange(len(lengths)), lengths), 2)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            found = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            sums = [np.bincount(owner[found], column[at[found]], len(lengths)) for column in known]
            others = np.flatnonzero(~found)
            # A text's own sums come first, then a row for each word and pair still to be found.
            rows = batch.column(0).to_numpy()
            own = [batch.column(1), pa.array(lengths), pa.array(sums[0].astype(np.int64)), *(pa.array(s.astype(np.float64)) for s in sums[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([rows, rows[owner[others]]])),
                    pa.array(np.concatenate([rows, wanted[others]])),
                    *(pa.concat_arrays([column, pa.nulls(len(others), column.type)]) for column in own),
                ],
                columns,
            )

    parts = docs.select(F.monotonically_increasing_id().alias("row"), id_column, text_column).mapInArrow(
        look_up, f"row long, key long, doc_id {kind}, n_tokens long, n_known long, base double, score double"
    )
    rare = values.where(~often).select("key", *(F.col(c).alias(f"{c}1") for c in ("known", "base", "score")))

    def total(own: str, one: str) -> Column:
        value = F.when(F.col("n_tokens").isNull(), F.col(one)).otherwise(F.col(own))
        return F.sum(F.coalesce(value, F.lit(0)))

    result = (
        parts.join(rare, "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            total("n_known", "known1").alias("n_known"),
            F.lit(train_tokens or 0).cast("long").alias("train_tokens"),
            total("base", "base1").alias("base_score"),
            total("score", "score1").alias("score"),
        )
        .drop("row")
    )
    if train_tokens:
        return result
    nothing = F.lit(None).cast("double")
    return result.withColumns({"base_score": nothing, "score": nothing})
