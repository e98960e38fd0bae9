"""Language identification: held-out accuracy, and evidence beside the text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellar.llm.language import identify_languages
from cellar.llm.queries import page_languages

TEXTS = {
    "en": "the cat and the dog are sleeping in the house with all of their friends",
    "de": "der hund und die katze schlafen im haus mit allen ihren freunden",
    "fr": "le chat et le chien dorment dans la maison avec tous leurs amis",
}


def test_texts_without_a_declaration(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    hidden = F.when(F.col("doc_id") % 4 != 0, F.col("lang"))
    found = identify_languages(docs.withColumn("declared", hidden), declared_column="declared")
    rows = found.where("doc_id % 4 = 0").join(docs, "doc_id").select("lang", "language", "accepted").collect()
    assert len(rows) == 250
    assert sum(r.lang == r.language and r.accepted for r in rows) >= 247


def test_declaration_suffix_and_host_decide_what_the_text_does_not(spark):
    rows = []
    for i in range(600):
        code = ["en", "de", "fr"][i % 3]
        host = {"en": "a.example.com", "de": "b.example.de", "fr": "c.example.fr"}[code]
        rows.append((i, TEXTS[code], code if i % 10 else "en-US", host))
    rows += [
        (1000, "ok", None, "www.other.de"),
        (1001, "ok", "fr", None),
        (1002, "ok", None, "c.example.fr"),
        (1003, TEXTS["de"], "en", "a.example.com"),
        (1004, None, "en", "a.example.com"),
        (1005, "", None, None),
        (1006, "1234 !!! 5678", "de", None),
        (1007, "zq9xj#kq8vz7wq5xz" * 300, None, "b.example.de"),
        (1000, "ok", None, "www.other.de"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, text string, lang string, host string")
    got = identify_languages(pages, "page_id", declared_column="lang", host_column="host").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].language for i in range(1000, 1004)] == ["de", "fr", "fr", "de"]
    assert not any(by_id[i].accepted for i in range(1004, 1008))
    assert all(by_id[i].language == ["en", "de", "fr"][i % 3] and by_id[i].accepted for i in range(600))


def test_every_declared_language_is_told_apart(spark):
    """More languages than one reading of the texts holds; their words are made up."""
    rng = random.Random(3)
    codes = [a + b for a in "abcdefghijklmnop" for b in "uvwxyz"[:5]]
    words = {c: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(30)] for c in codes}
    rows = [(i, " ".join(rng.choices(words[codes[i % 80]], k=40)), codes[i % 80] if i < 800 else None) for i in range(960)]
    docs = spark.createDataFrame([*rows, (1000, "x y " * 100_000, None)], "doc_id long, text string, lang string")
    at_once = identify_languages(docs, declared_column="lang").collect()
    in_passes = identify_languages(docs, declared_column="lang", languages_at_once=33).collect()
    assert sorted(r[:2] + r[3:] for r in at_once) == sorted(r[:2] + r[3:] for r in in_passes)
    found = {r.doc_id: r.language for r in in_passes if r.accepted}
    assert all(found.get(i) == codes[i % 80] for i in range(960))


def test_nothing_declared_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert [(r.language, r.accepted) for r in identify_languages(docs).collect()] == [(None, False)] * 2
    assert identify_languages(docs.limit(0)).count() == 0


def test_columns_that_are_never_null(spark):
    rows = [(i, text, code) for i, (code, text) in enumerate(TEXTS.items())]
    docs = spark.createDataFrame(rows, "doc_id long not null, text string not null, lang string not null")
    for at_once in (1, 200):
        found = identify_languages(docs, declared_column="lang", languages_at_once=at_once)
        assert {r.doc_id: r.language for r in found.collect()} == {i: code for i, _, code in rows}


def test_pages_with_and_without_markup(spark, scratch):
    page = '<html lang="{}"><script>var the = 1</script><p>{}</p></html>'
    rows = [(i, f"https://example.com/{i}", page.format(*row)) for i, row in enumerate(TEXTS.items())]
    rows += [(3, None, None), (4, "https://example.com/4", TEXTS["de"])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.language, r.accepted) for r in page_languages(spark, scratch).collect()}
    assert got.pop(3)[1] is False
    assert got == {0: ("en", True), 1: ("de", True), 2: ("fr", True), 4: ("de", True)}
