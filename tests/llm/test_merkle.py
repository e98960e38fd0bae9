"""The manifest of a table against trees that are built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cellar.llm.merkle import prove_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, slot int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def levels(nodes: list[str], fanout: int) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + fanout])) for i in range(0, len(out[-1]), fanout)])
    return out


def climb(tree: list[list[str]], at: int, folded: str, fanout: int) -> tuple[str, str]:
    siblings = ""
    for level in tree[:-1]:
        run = level[at // fanout * fanout :][:fanout]
        before, after = "".join(run[: at % fanout]), "".join(run[at % fanout + 1 :])
        siblings += before + after
        folded = digest(before + folded + after)
        at //= fanout
    return siblings, folded


def brute_force(rows: list[dict], now: list[dict], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row, present in zip(rows, now):
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"], leaf(row), leaf(present)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in sorted(groups[n])], fanout) for n in names]
    top = levels([t[-1][0] for t in trees], fanout)
    out = []
    for i, (name, tree) in enumerate(zip(names, trees)):
        for at, (_, doc_id, own, present) in enumerate(sorted(groups[name])):
            siblings, folded = climb(tree, at, present, fanout)
            more, folded = climb(top, i, folded, fanout)
            root = top[-1][0]
            out.append((doc_id, own, tree[-1][0], root, digest(siblings + more), folded, folded == root))
    return out


def made_up_rows(n: int, sources: int) -> list[dict]:
    rows = [
        {"doc_id": i * 7 % n, "source": f"s{i % sources}", "lang": None if i % 5 == 0 else "en", "n_chars": i, "text": f"Text {i}"}
        for i in range(n)
    ]
    for i, source in enumerate([None, "", "É", "z"]):
        rows.append({"doc_id": n + i, "source": source, "lang": "", "n_chars": None, "text": None})
    rows += [{**rows[0], "text": "x" * 100_000}, dict(rows[1]), dict(rows[1]), {**rows[2], "doc_id": None}]
    return rows


@pytest.mark.parametrize(("n", "sources", "fanout"), [(300, 2, 16), (60, 20, 2), (0, 1, 16)])
def test_proofs_equal_brute_force(spark, n, sources, fanout):
    rows = made_up_rows(n, sources) if n else [{c: None for c in FIELDS}]
    docs = spark.createDataFrame([(*(r[c] for c in FIELDS), "clash", 0) for r in rows], SCHEMA).repartition(5)
    altered = F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    now = [{**r, "text": r["text"].lower()} if r["text"] and (r["n_chars"] or 1) % 3 == 0 or r["n_chars"] == 0 else r for r in rows]
    got = [tuple(r) for r in prove_rows(docs, altered={"text": altered}, fanout=fanout).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, now, fanout), key=str)


def test_no_rows_and_the_recursion_limit(spark):
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    assert prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == limit
