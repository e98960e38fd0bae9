"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Patterns find assignments to password-like names, access key ids and long hex runs. Beyond
them, every long run of key-like characters is tested against the hypothesis that it was
drawn at random from its encoding's alphabet, which is what keys and tokens are. A key may
follow a path or a worded prefix, so a run is also tested without the words it begins with,
and by its parts between separators; if any of these looks random, the whole run is reported,
as separators may belong to the key. Three tests are combined: uniform use of the alphabet (chi-squared), runs above and below its middle,
and correlation of neighbours. Ordinary words, paths and numbers fail them. Long strings
fail more easily than short ones, so rejections are controlled within classes of length: of
the strings discarded as ordinary, at most the share ``false_discoveries`` are random ones.

All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import shared_table

# Kind, pattern, and the group that must have so many characters. The order of kinds is the
# order of spans that begin at the same place.
PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
PART = r"[A-Za-z0-9+]{20,}"
# Words and numbers, each with a separator behind it, at the beginning of a run. The possessive
# quantifier keeps very long paths from filling the stack.
WORDED = r"^(?:(?:[A-Za-z]?[a-z]*|[A-Z]+|[a-z]?[0-9]+)[/_-])++"
ALPHABETS = {
    "hex": ("[0-9a-f]+|[0-9A-F]+", "0123456789abcdef"),
    "base32": ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base36": ("[a-z0-9]+|[A-Z0-9]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base64": (".+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
STEPS = 20  # steps of the p-values' table for each power of ten
SPAN = "struct<start:int,place:int,end:int,kind:string>"


def matches(text: Column, pattern: str, group: int, make: Callable[[Column, Column, Column], Column], kind: str) -> Column:
    """All leftmost matches that do not overlap, each made by ``make(start, end, group)``
    into an array of ``kind`` with one entry, or none to leave it out.

    Spark gives the matched strings but not their places; these follow from the lengths of
    the strings and of the gaps that splitting at the same pattern leaves.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = (start + F.coalesce(F.length(x["whole"]), F.lit(0))).cast("int")
        # The last gap has no match after it.
        new = F.when(x["whole"].isNotNull(), make(start.cast("int"), end, x["part"]))
        found = F.concat(s["found"], F.coalesce(new, F.array().cast(f"array<{kind}>")))
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    none = F.array().cast(f"array<{kind}>")
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known patterns, in order of place and kind."""

    def found(place: int) -> Column:
        name, pattern, group, least = PATTERNS[place]

        def make(start: Column, end: Column, part: Column) -> Column:
            span = F.struct(
                start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(name).alias("kind")
            )
            none = F.array().cast(f"array<{SPAN}>")
            return F.when(F.length(part) >= least, F.array(span.cast(SPAN))).otherwise(none)

        return matches(text, pattern, group, make, SPAN)

    return F.array_sort(F.concat(*map(found, range(len(PATTERNS)))))


def upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, to within 1e-7."""
    x = F.abs(z)
    t = F.lit(1.0) / (x * 0.2316419 + 1)
    # Coefficients of the Abramowitz-Stegun approximation 26.2.17, highest power first.
    series = reduce(
        lambda sum_, c: sum_ * t + c, (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530), F.lit(0.0)
    )
    tail = F.exp(-x * x / 2) * 0.3989422804014327 * series * t
    return F.when(z >= 0, tail).otherwise(F.lit(1.0) - tail)


def randomness(string: Column) -> Column:
    """The p-value of the hypothesis that the string was drawn at random from the smallest of
    ``ALPHABETS`` that holds it: the least p-value of the three tests, times three.

    Meant for strings of 20 characters or more; a string of one repeated character gets 0.
    """

    def battery(alphabet: str, same: Column) -> Column:
        k = len(alphabet)
        n = F.length(same).cast("double")
        chars = F.filter(F.split(same, ""), lambda c: c != "")
        codes = F.transform(chars, lambda c: F.position(c, F.lit(alphabet)).cast("double") - 1)
        # The array is bound once, so that later steps don't build it again.
        return F.transform(
            F.array(F.struct(codes.alias("x"), F.array_distinct(chars).alias("used"))),
            lambda v: _least_p(v["x"], v["used"], same, n, k),
        )[0]

    def _least_p(x: Column, used: Column, same: Column, n: Column, k: int) -> Column:
        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

        counts = F.transform(used, lambda c: n - F.length(F.replace(same, c, F.lit(""))))
        chi = total(F.transform(counts, lambda c: c * c)) * k / n - n
        free = k - 1.0
        # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
        uniform = upper_tail((F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)

        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        high = total(F.transform(x, lambda v: (v >= k / 2).cast("double")))
        low = n - high
        runs = total(F.transform(pairs, lambda p: ((p["a"] >= k / 2) != (p["b"] >= k / 2)).cast("double"))) + 1
        mean = high * low * 2 / n + 1
        spread = F.sqrt((mean - 1) * (mean - 2) / (n - 1))
        runs_p = F.when(spread > 0, upper_tail(F.abs(runs - mean) / spread) * 2).otherwise(F.lit(0.0))

        middle = (k - 1) / 2
        product = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
        correlation = product / (F.sqrt(n - 1) * ((k * k - 1) / 12))
        return F.least(uniform, runs_p, upper_tail(F.abs(correlation)) * 2, F.lit(1 / 3)) * 3

    result = None
    for name, (pattern, alphabet) in reversed(ALPHABETS.items()):
        same = F.lower(string) if name in ("hex", "base36") else F.translate(string, "-_", "+/")
        p = battery(alphabet, same)
        result = p if result is None else F.when(string.rlike(f"^({pattern})$"), p).otherwise(result)
    return result


TEST = "struct<p:double,size:int>"
LONG = f"struct<start:int,end:int,tests:array<{TEST}>>"


def _long_strings(text: Column) -> Column:
    """Runs of key-like characters: their place, and p-value and class of length of each string
    in them that may be a key. These are the run, the run without its worded beginning, and its
    long parts, as far as they have letters and digits."""

    def tested(string: Column) -> Column:
        # Classes are half powers of two: 20-22, 23-31, 32-45, and so on.
        size = F.floor(F.log2(F.length(string).cast("double")) * 2)
        return F.struct(randomness(string).alias("p"), size.alias("size")).cast(TEST)

    def make(start: Column, end: Column, run: Column) -> Column:
        rest = F.regexp_replace(run, WORDED, "")
        strings = F.array_distinct(F.concat(F.array(run, rest), F.regexp_extract_all(run, F.lit(PART), F.lit(0))))
        worth = F.filter(strings, lambda x: (F.length(x) >= 20) & x.rlike("[0-9]") & x.rlike("[A-Za-z]"))
        tests = F.transform(worth, tested)
        return F.array(F.struct(start.alias("start"), end.alias("end"), tests.alias("tests")).cast(LONG))

    return matches(text, CANDIDATE, 0, make, LONG)


def ordinary_below(rows: DataFrame, false_discoveries: float) -> dict[int, float]:
    """For each class of length the p-value up to which strings are ordinary, by the
    procedure of Benjamini and Hochberg on a table of p-values in fine steps.

    The table has at most 16 steps times ``STEPS`` for each of some 60 classes.
    """
    step = F.floor(-F.log10(F.greatest("p", F.lit(1e-16))) * STEPS)
    table = rows.groupBy("size", step.alias("step")).agg(F.count("*").alias("n")).collect()
    limits = {}
    for size in {r["size"] for r in table}:
        steps = sorted(((r.step, r.n) for r in table if r["size"] == size), reverse=True)
        total, up_to, limit = sum(n for _, n in steps), 0, 0.0
        for at, n in steps:
            up_to += n
            if 10 ** (-at / STEPS) <= false_discoveries * up_to / total:
                limit = 10 ** (-at / STEPS)
        limits[size] = limit
    return limits


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    false_discoveries: float = 0.05,
) -> DataFrame:
    """``doc_id, spans``: for every document an array of ``start, end, kind`` in characters
    from 0, ``end`` exclusive, ordered by start.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings that none of these covers,
    ``random``. Null and empty texts have no spans; repeated rows each have their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = shared_table(
        docs.select(
            F.col(id_column).alias("doc_id"),
            known_secrets(text).alias("known"),
            _long_strings(text).alias("long"),
        ),
        "secrets",
    )
    free = F.filter("long", lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    rows = rows.select("doc_id", "known", free.alias("long"))
    limits = ordinary_below(rows.select(F.inline(F.flatten("long.tests"))), false_discoveries)
    limit = F.lit(0.0)
    added = F.array().cast(f"array<{SPAN}>")
    if limits:
        limit = F.create_map(*(F.lit(v) for pair in limits.items() for v in pair))
        random = F.filter("long", lambda x: F.exists(x["tests"], lambda t: t["p"] > F.element_at(limit, t["size"])))
        added = F.transform(
            random,
            lambda x: F.struct(
                x["start"].alias("start"), F.lit(len(PATTERNS)).alias("place"), x["end"].alias("end"), F.lit("random").alias("kind")
            ).cast(SPAN),
        )
    spans = F.array_sort(F.concat("known", added))
    return rows.select(
        "doc_id",
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"),
    )
