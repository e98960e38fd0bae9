"""Language-model scoring: counts and base scores by brute force, and held-out perplexity."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm.scoring import END, Codes, count_pairs, count_words, fit, fit_contexts, pair_codes, score_documents, seat, word_values

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD)), "<end>"]


@pytest.mark.parametrize("frequent", [5, 100_000])
def test_counts_and_base_scores(spark, small_dir, frequent):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "A a É x\0 " * 5000)], docs.schema)
    docs = docs.union(odd)
    rows = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(t for i, text in rows.items() if i % 5 for t in split(text))
    total, distinct = counts.total(), len(counts)
    got = score_documents(docs, F.pmod("doc_id", F.lit(5)) != 0, frequent_words=frequent).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    held, base = 0.0, 0.0
    for r in got:
        words = split(rows[r.doc_id])
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(want, rel=1e-9)
        if r.doc_id >= 0 and r.doc_id % 5 == 0:
            held, base = held + r.score, base + r.base_score
    assert held > base  # the lower perplexity on texts it hasn't seen


def test_probabilities_of_known_words_leave_room_for_new_ones(spark):
    rows = [(b"a", 500), (b"b", 30), (b"ab", 1), (b"\n", 40), (b"zz", 0)]
    words = spark.createDataFrame(rows, "word binary, n long")
    values = {bytes(r.word): 10**r.score for r in word_values(words, fit(words), 571, 4).collect()}
    assert 0.9 < sum(values.values()) < 1
    assert values[b"a"] > values[b"b"] > values[b"ab"] > values[b"zz"] > 0


def test_seating_follows_the_restaurant(spark):
    rng, n, pull, discount = np.random.default_rng(1), 400, 3.0, 0.5
    quick = seat(np.full(4000, n), np.full(4000, pull), discount, rng).mean()
    one_by_one = []
    for _ in range(2000):
        tables = 1
        for seated in range(1, n):
            tables += rng.random() < pull / (seated - discount * tables + pull)
        one_by_one.append(tables)
    assert quick == pytest.approx(np.mean(one_by_one), rel=0.03)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_documents(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, None, None)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_words_are_scored_by_the_word_before(spark):
    rows = [(i, "the cat sat on a mat") for i in range(30)] + [(i, "a dog ran to the door") for i in range(30, 60)]
    rows += [(100, "the cat sat on a mat"), (101, "mat a on sat cat the"), (102, "The CAT xyzzy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (0, 3, 100_000):
        got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") < 100, frequent_words=frequent).collect()}
        assert got[100].base_score == pytest.approx(got[101].base_score)
        assert got[100].score > got[101].score + 5
        assert got[100].score == pytest.approx(got[0].score)
        assert got[102].score < got[102].n_known * -0.1


def test_probabilities_after_each_word_add_up(spark):
    docs = spark.createDataFrame([(i, "a b a c b b a d"[: 3 + 2 * (i % 7)]) for i in range(40)] + [(-1, "new")], "doc_id long, text string")
    learns = F.col("doc_id") >= 0
    words = count_words(docs, learns)
    n = words.agg(F.sum("n")).first()[0]
    values = {r.key: r.score for r in fit_contexts(words, count_pairs(docs, learns), n, 5).collect()}
    codes = [Codes()[w] for w in (b"a", b"b", b"c", b"d", END, b"new")]
    # What a word adds holds a factor of its own as context. It changes no eigenvalue, and the
    # largest one is 1 if after each word the probabilities of all words add up to 1.
    after = [[10 ** (values[w] + values.get(int(pair_codes(np.int64(u), np.int64(w))), 0.0)) for w in codes] for u in codes]
    assert max(abs(np.linalg.eigvals(after))) == pytest.approx(1, abs=1e-9)
