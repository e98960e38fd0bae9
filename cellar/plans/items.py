"""Item recipes: sparse item features and dated item profiles.

Item features, by name: ``a`` category, ``b`` brand, ``c`` price, ``d`` market price,
``e`` length, ``f`` width, ``g`` height, ``h`` weight, ``i`` shop categories, ``j`` org
code. A text attribute is present unless null, ``''`` or ``'NULL'``; a number unless
null or ``-1`` (``0`` is real). Shop categories lose their brackets. Values are text.

A profile for run day D uses the item versions valid on D. Profiles for a range of
days are computed in one pass: each version is expanded to the run days it is valid
on (bounded by the range), then features are resolved per day, item and name.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import unwrap_list
from cellar.functions.time import date_to_epoch, day_text
from cellar.functions.values import number_present, text_present
from cellar.operators.filters import snapshot_as_of, valid_ids
from cellar.plans.purchases import canonical_day, run_day_list

# (feature name, item column, kind of value) in name order.
ITEM_FEATURES = (
    ("a", "categoryid", "text"),
    ("b", "brandid", "text"),
    ("c", "skuprice", "number"),
    ("d", "skumarketprice", "number"),
    ("e", "length", "number"),
    ("f", "wide", "number"),
    ("g", "high", "number"),
    ("h", "weight", "number"),
    ("i", "shopcategories", "list"),
    ("j", "orgcode", "number"),
)


def _feature_value(column: str, kind: str) -> Column:
    c = F.col(column)
    if kind == "number":
        return F.when(number_present(c), c.cast("string"))
    if kind == "list":
        return F.when(text_present(c), unwrap_list(c))
    return F.when(text_present(c), c)


def candidate_features(spec: Sequence[tuple[str, str, str]] = ITEM_FEATURES) -> Column:
    """Features of a row as ``array<struct<name, value>>``; absent ones hold null.

    ``spec`` lists (name, column, kind) with kind ``text`` (absent when null, ``''`` or
    ``'NULL'``), ``number`` (absent when null or -1) or ``list`` (a bracketed list,
    unwrapped). Callers explode the array and keep non-null values, which stays inside
    generated code (a lambda ``filter`` over the array would not).
    """
    entries = [
        F.struct(F.lit(name).alias("name"), _feature_value(col, kind).alias("value"))
        for name, col, kind in spec
    ]
    return F.array(*entries)


def sparse_features(
    df: DataFrame, spec: Sequence[tuple[str, str, str]], keys: Sequence[str]
) -> DataFrame:
    """One row per input row and present feature: ``keys``, ``name``, ``value``."""
    return _present(df.select(*keys, F.inline(candidate_features(spec))))


def _present(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull())


def sparse_item_features(items: DataFrame) -> DataFrame:
    """One row per valid item version and present feature: ``id, start_date, name, value``."""
    return sparse_features(valid_ids(items), ITEM_FEATURES, ["id", "start_date"])


def item_profiles(items: DataFrame, date: _dt.date | str, zone: str) -> DataFrame:
    """Item cells for run day D from the versions valid on D, keyed at local midnight of D.

    ``item_id`` is the id as a number (``'0123'`` is item 123); a version whose id is
    not a number cannot key an item cell and is left out. When several valid versions
    give an item the same name, the greater value wins.
    """
    snap = valid_ids(snapshot_as_of(items, date))
    keyed = snap.select(F.col("id").try_cast("long").alias("item_id"), F.inline(candidate_features()))
    cells = _present(keyed.where(F.col("item_id").isNotNull()))
    resolved = cells.groupBy("item_id", "name").agg(F.max("value").alias("value"))
    return resolved.select(
        "item_id", date_to_epoch(F.lit(day_text(date)), zone).alias("feature_ts"), "name", "value"
    )


def _valid_days(sd: Column, ed: Column, first: str, last: str) -> tuple[Column, Column]:
    """Candidate run days (dates) of a version valid from date ``sd`` to date ``ed``
    (null when the text was not a canonical date), and whether both were canonical.

    For canonical dates the candidates are exactly the run days in ``[first, last]`` with
    ``start <= day < end``; otherwise every run day of the range, which
    ``_valid_on`` filters by text.
    """
    canonical = sd.isNotNull() & ed.isNotNull()
    lo = F.greatest(sd, F.lit(first).cast("date"))
    hi = F.least(F.date_sub(ed, 1), F.lit(last).cast("date"))
    fast = F.coalesce(F.when(lo <= hi, F.sequence(lo, hi)), F.array().cast("array<date>"))
    return F.when(canonical, fast).otherwise(run_day_list(first, last)), canonical


def _valid_on(canonical: Column, day: Column, start: Column, end: Column) -> Column:
    d_text = F.date_format(day, "yyyy-MM-dd")
    return canonical | F.coalesce((start <= d_text) & (d_text < end), F.lit(False))


def item_profiles_by_day(
    items: DataFrame, first_day: _dt.date | str, last_day: _dt.date | str, zone: str
) -> DataFrame:
    """Item profiles for every run day of ``[first_day, last_day]``, in one pass.

    Exact copies of a version are collapsed and the versions are hash-partitioned by
    item before they are expanded to days and features, so the expanded rows (items
    x days x names) are resolved where they are produced and never shuffled.
    """
    first, last = day_text(first_day), day_text(last_day)
    ranged = valid_ids(items).where(
        (F.col("start_date") <= F.lit(last)) & (F.col("end_date") > F.lit(first)) & F.col("id").try_cast("long").isNotNull()
    )
    versions = (
        ranged.select(
            F.col("id").try_cast("long").alias("item_id"),
            "start_date",
            "end_date",
            *[c for _, c, _ in ITEM_FEATURES],
        )
        .dropDuplicates()
    )
    # The rows fan out after this exchange (days x names), so its own size says nothing
    # about the work downstream: keep the session's partition count rather than letting
    # adaptive execution coalesce it.
    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    versions = versions.repartition(parts, "item_id")
    # Parse the validity texts once in a projection; a generator would re-evaluate them.
    parsed = versions.select(
        "*", canonical_day(F.col("start_date")).alias("_sd"), canonical_day(F.col("end_date")).alias("_ed")
    )
    days, canonical = _valid_days(F.col("_sd"), F.col("_ed"), first, last)
    dated = parsed.select(
        "item_id",
        "start_date",
        "end_date",
        canonical.alias("_canon"),
        F.explode(days).alias("_day"),
        candidate_features().alias("_f"),
    ).where(_valid_on(F.col("_canon"), F.col("_day"), F.col("start_date"), F.col("end_date")))
    cells = _present(dated.select("item_id", "_day", F.inline("_f")))
    resolved = cells.groupBy("item_id", "_day", "name").agg(F.max("value").alias("value"))
    return resolved.select(
        "item_id", date_to_epoch(F.col("_day"), zone).alias("feature_ts"), "name", "value"
    )
