"""Language identification that weighs several kinds of evidence by Bayes' rule.

The text speaks through frequencies of three-byte sequences in each language. A declared
language, the suffix of the host's name and the host itself speak through how often they go
with each language in the whole input. Hosts with few rows lean on their parent domain, and
that on all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellar.llm.support import shared_table, slices

BINS = 1 << 15
# Neighbouring sequences overlap, so each counts for a third of an independent sign.
WEIGHT = 1 / 3
EVIDENCE = "doc_id {}, declared string, host string, text string, text_scores array<double>, signs long"


def language_code(declared: Column) -> Column:
    """The language of a tag such as ``en``, ``EN-us`` or ``pt_BR``; null for anything else."""
    code = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(code != "", code)


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all three-byte sequences that have a letter, and the text each belongs to."""
    data = [b" " + (t or "").lower().encode("utf-8", "replace") + b" " for t in texts]
    owner = np.repeat(np.arange(len(data)), [len(d) for d in data])
    b = np.frombuffer(b"".join(data), np.uint8)
    letter = (b >= 128) | ((b >= 97) & (b <= 122))
    b = np.where(letter, b, 32).astype(np.uint32)  # whatever is no letter parts words
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    bins = (codes * np.uint32(2654435761)) >> np.uint32(32 - 15)
    real = (letter[:-2] | letter[1:-1] | letter[2:]) & (owner[:-2] == owner[2:])
    return bins[real], owner[:-2][real]


def sequence_model(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """For each of the languages the log-probability of every bin, from ``text, declared``.

    Up to ``BINS`` sums for each language come to the driver. Some texts are declared wrongly;
    they are few among those of any language and hardly move its frequencies.
    """
    place = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32 << 20):
            counts = np.zeros(len(languages) * BINS, np.int64)
            for part in slices([batch], 1 << 20):
                bins, owner = sequences(part.column(0).to_pylist())
                of = np.array([place.get(name, -1) for name in part.column(1).to_pylist()])[owner]
                counts += np.bincount((of * BINS + bins)[of >= 0], minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    named = texts.where(F.col("declared").isin(languages)).select("text", "declared")
    parts = named.mapInArrow(count, "at long, n long")
    rows = parts.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(languages) * BINS, 0.1)
    counts[rows.column("at").to_numpy()] += rows.column("n").to_numpy()
    counts = counts.reshape(len(languages), BINS)
    return np.log(counts / counts.sum(1, keepdims=True, initial=1e-300))


def _add_scores(rows: DataFrame, model: np.ndarray, before: int, last: bool) -> DataFrame:
    """The ``EVIDENCE`` rows with the texts' scores in the model's languages after those in
    ``before`` others. The last time the texts, which nothing needs any more, become null."""
    shared = rows.sparkSession.sparkContext.broadcast(model.astype(np.float32))
    names = rows.columns
    # Texts become null even if the input's never are.
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            n = batch.num_rows
            bins, owner = sequences(batch.column(3).to_pylist())
            own = [np.bincount(owner, m[bins], n) for m in shared.value]
            known = batch.column(4).flatten().to_numpy().reshape(n, before)
            scores = np.column_stack([known, *own])
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * scores.shape[1])
            columns = [
                *batch.columns[:3],
                pa.nulls(n, pa.string()) if last else batch.column(3),
                pa.ListArray.from_arrays(ends, pa.array(scores.ravel().astype(np.float64))),
                pa.array(np.bincount(owner, minlength=n).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(read, schema)


def identify_languages(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared_column: str | None = None,
    host_column: str | None = None,
    least_probability: float = 0.5,
    languages_at_once: int = 200,
) -> DataFrame:
    """``doc_id, language, probability, text_language, accepted`` for every row.

    All languages that any row declares are learned, so some row must declare one. The texts are
    read once for every ``languages_at_once`` of them, which bounds the model that a task holds
    and changes no result. ``text_language`` is what the text alone says. A row is accepted when one language has ``least_probability`` and
    its text reads more like that language than like letters drawn evenly. Texts without
    letters, null ones included, are not accepted; neither is any row if none declares a
    language. A missing declaration or host says nothing. Repeated rows come out as often as
    they went in.
    """
    nothing = F.lit(None).cast("string")
    kind = rows.schema[id_column].dataType.simpleString()
    texts = rows.select(
        F.col(id_column).alias("doc_id"),
        (language_code(F.col(declared_column)) if declared_column else nothing).alias("declared"),
        (F.lower(F.col(host_column)) if host_column else nothing).alias("host"),
        F.col(text_column).alias("text"),
    )
    # Codes have two or three letters, so there are at most 18252.
    languages = sorted(r.declared for r in texts.select("declared").distinct().collect() if r.declared)
    if not languages:
        empty = [F.lit(None).cast(t).alias(n) for n, t in (("language", "string"), ("probability", "double"), ("text_language", "string"))]
        return texts.select("doc_id", *empty, F.lit(False).alias("accepted"))
    evidence = texts.select("*", F.array().cast("array<double>"), F.lit(0).cast("long")).to(
        StructType.fromDDL(EVIDENCE.format(kind))
    )
    for before in range(0, len(languages), languages_at_once):
        model = sequence_model(texts, languages[before : before + languages_at_once])
        last = before + languages_at_once >= len(languages)
        evidence = _add_scores(evidence, model, before, last)
        if not last:
            evidence = shared_table(evidence, "language-scores")

    names = F.array(*map(F.lit, languages))
    best = F.array_position("text_scores", F.array_max("text_scores")).cast("int")
    suffix = F.regexp_extract("host", r"\.([a-z]+)$", 1)
    read_rows = shared_table(
        evidence.drop("text")
        .withColumn("place", F.when(F.col("signs") > 0, best))
        .withColumn("suffix", F.when(suffix != "", suffix))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^([^.]+)$", 0)),
        "languages",
    )

    def shares(key: str, smoothing: float) -> DataFrame:
        """By value of ``key``, how many rows of each language it has, as an array."""
        counts = read_rows.where(F.col(key).isNotNull() & F.col("place").isNotNull()).groupBy(key, "place").count()
        by_place = F.map_from_entries(F.collect_list(F.struct("place", "count")))
        every = F.sequence(F.lit(1), F.lit(len(languages)))
        return counts.groupBy(key).agg(by_place.alias("n")).select(
            key,
            F.transform(every, lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0)) + F.lit(smoothing)).alias(f"{key}_n"),
        )

    total = read_rows.where("place is not null").groupBy("place").count().collect()
    overall = np.full(len(languages), 1.0)
    for r in total:
        overall[r.place - 1] += r["count"]
    prior = F.array(*(F.lit(float(x)) for x in overall / overall.sum()))
    sizes = F.array(*(F.lit(float(x)) for x in overall))

    def leaning(counts: Column, parent: Column, weight: float) -> Column:
        """Shares by counts, to which the parent's shares add ``weight`` rows."""
        all_ = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x) + weight
        return F.coalesce(F.zip_with(counts, parent, lambda n, p: (n + p * weight) / all_), parent)

    def given(key: str) -> Column:
        """How likely the row's declaration or suffix is in a text of each language."""
        likely = F.zip_with(F.col(f"{key}_n"), sizes, lambda n, s: F.log(n / (s + 1)))
        return F.coalesce(likely, F.transform(prior, lambda _: F.lit(0.0)))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    joined = read_rows
    for key, smoothing in (("declared", 0.01), ("suffix", 0.5), ("domain", 0.0), ("host", 0.0)):
        joined = joined.join(shares(key, smoothing), key, "left")
    host = leaning(F.col("host_n"), leaning(F.col("domain_n"), prior, 10.0), 10.0)
    beside_text = add(F.transform(host, lambda p: F.log(p)), add(given("declared"), given("suffix")))
    text_scores = F.transform("text_scores", lambda s: s * WEIGHT)
    fused = joined.withColumn("scores", add(beside_text, text_scores))
    most = F.array_max("scores")
    sum_ = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("scores")))
    fused = fused.select(
        "doc_id",
        F.col("place"),
        F.array_position("scores", most).cast("int").alias("winner"),
        (F.lit(1.0) / sum_).alias("probability"),
        "text_scores",
        "signs",
    )
    evenly = F.col("signs") * float(-np.log(27**3))
    reads = F.element_at("text_scores", F.col("winner")) > evenly
    return fused.select(
        "doc_id",
        F.element_at(names, F.col("winner")).alias("language"),
        "probability",
        F.element_at(names, F.col("place")).alias("text_language"),
        ((F.col("signs") > 0) & (F.col("probability") >= least_probability) & reads).alias("accepted"),
    )
