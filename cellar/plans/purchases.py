"""Purchase recipes: trailing purchase counts and the features built from them.

``purchase_counts`` is the day's ``action='buy'`` partition of a user-by-item count
table: for each buyer and current complete item, the number of live order lines in
the last 3 and 7 days. Brand affinity (cross features ``A``/``B``), user-by-item
affinity (``ub3b``/``ub7b``) and per-user totals (``u3b``/``u7b``) are rollups of it.

Plan: headers and lines are filtered at the scan (status flags and a text range on the
raw time column), joined on the order id, and aggregated per (day, buyer, item text)
before the item attributes are attached, so the join with items sees one row per buyer
and item instead of one per order line. Items are first collapsed to one row per
distinct attribute set with its multiplicity, which keeps "every joined row counts"
exact without a second aggregation. A date range is computed in the same single pass:
each order line is expanded to the (at most seven) run days whose window contains it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import is_digits
from cellar.functions.time import as_date, date_prefix, day_text
from cellar.operators.aggregates import user_brand_counts, user_item_counts
from cellar.operators.filters import complete_items, known_users
from cellar.operators.joins import live_headers, live_lines
from cellar.operators.mapping import run_day_ts

PURCHASE_COUNT_COLUMNS = (
    "user_id",
    "sku_id",
    "category_id",
    "brand_id",
    "shop_categories",
    "org_code",
    "three_days",
    "seven_days",
)
PURCHASE_COUNTS_SCHEMA = (
    "user_id string, sku_id string, category_id string, brand_id string, "
    "shop_categories string, org_code bigint, three_days bigint, seven_days bigint"
)
WINDOW_DAYS = 7  # the long horizon: a line counts for the run days D..D+6 after its day
SHORT_DAYS = 3  # the short horizon


_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def canonical_day(text: Column) -> Column:
    """The date of a canonical ``yyyy-MM-dd`` text, else null.

    For such texts, comparing the texts and comparing the dates agree, so date
    arithmetic can stand in for text comparisons.
    """
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def run_day_list(first: str, last: str) -> Column:
    """The run days ``[first, last]`` as a literal ``array<date>``."""
    n = (as_date(last) - as_date(first)).days
    return F.array(*[F.lit(as_date(first) + _dt.timedelta(days=i)) for i in range(n + 1)])


def _run_days(hd: Column, ld: Column, first: str, last: str) -> Column:
    """Candidate run days (dates) for a header day and a line day.

    When both days are canonical dates this is exactly the run days in ``[first, last]``
    whose 7-day window holds both; otherwise it is every run day of the range, and
    ``_in_window`` filters them by text.
    """
    start = F.greatest(hd, ld, F.lit(first).cast("date"))
    stop = F.least(
        F.date_add(hd, WINDOW_DAYS - 1), F.date_add(ld, WINDOW_DAYS - 1), F.lit(last).cast("date")
    )
    fast = F.coalesce(F.when(start <= stop, F.sequence(start, stop)), F.array().cast("array<date>"))
    return F.when(hd.isNotNull() & ld.isNotNull(), fast).otherwise(run_day_list(first, last))


def _in_window(canonical: Column, day: Column, hday: Column, lday: Column) -> Column:
    """Run day ``day`` has both day texts in its 7-day window (text comparison)."""
    d_text = F.date_format(day, "yyyy-MM-dd")
    lo_text = F.date_format(F.date_sub(day, WINDOW_DAYS - 1), "yyyy-MM-dd")
    by_text = (lo_text <= hday) & (hday <= d_text) & (lo_text <= lday) & (lday <= d_text)
    return canonical | F.coalesce(by_text, F.lit(False))


def purchase_counts_by_day(
    header: DataFrame,
    line: DataFrame,
    items: DataFrame,
    first_day: _dt.date | str,
    last_day: _dt.date | str,
) -> DataFrame:
    """The buy partitions for every run day in ``[first_day, last_day]``, with a ``dt`` column.

    For a run day D: headers and lines are live (``dp='ACTIVE'``, ``yn=0``) with day texts
    in ``[D-6, D]``; items are current and complete. ``seven_days`` counts joined rows,
    ``three_days`` those whose header day is in ``[D-2, D]``. A null buyer is one group.
    """
    first, last = day_text(first_day), day_text(last_day)
    lo = day_text(first, -(WINDOW_DAYS - 1))
    h = live_headers(header, lo, last).select(
        "order_id", "buyer_pin", date_prefix("order_start_time").alias("_hday")
    )
    ln = live_lines(line, lo, last).select(
        F.col("order_id").cast("string").alias("_order_text"),
        F.col("sku_id").cast("string").alias("_sku_text"),
        date_prefix("create_time").alias("_lday"),
    )
    pairs = h.join(ln, h["order_id"] == ln["_order_text"])
    if first == last:
        dated = pairs.withColumn("_d", F.lit(as_date(first)))
        in_short = F.col("_hday") >= F.lit(day_text(first, -(SHORT_DAYS - 1)))
    else:
        # Parse the day texts once in a projection; a generator would re-evaluate them.
        parsed = pairs.select(
            "*", canonical_day(F.col("_hday")).alias("_hd"), canonical_day(F.col("_lday")).alias("_ld")
        )
        hd, ld = F.col("_hd"), F.col("_ld")
        days = parsed.select(
            "*",
            (hd.isNotNull() & ld.isNotNull()).alias("_canon"),
            F.explode(_run_days(hd, ld, first, last)).alias("_d"),
        )
        dated = days.where(_in_window(F.col("_canon"), F.col("_d"), F.col("_hday"), F.col("_lday")))
        short_text = F.col("_hday") >= F.date_format(F.date_sub(F.col("_d"), SHORT_DAYS - 1), "yyyy-MM-dd")
        in_short = F.when(F.col("_canon"), F.col("_hd") >= F.date_sub(F.col("_d"), SHORT_DAYS - 1)).otherwise(short_text)
    per_item = dated.groupBy("_d", "buyer_pin", "_sku_text").agg(
        F.sum(F.when(in_short, 1).otherwise(0)).cast("long").alias("_c3"),
        F.count(F.lit(1)).alias("_c7"),
    ).withColumn("dt", F.date_format("_d", "yyyy-MM-dd"))
    attrs = complete_items(items).groupBy(
        "id", "categoryid", "brandid", "shopcategories", "orgcode"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_item.join(attrs, per_item["_sku_text"] == attrs["id"])
    return joined.select(
        F.col("buyer_pin").alias("user_id"),
        F.col("id").alias("sku_id"),
        F.col("categoryid").alias("category_id"),
        F.col("brandid").alias("brand_id"),
        F.col("shopcategories").alias("shop_categories"),
        F.col("orgcode").alias("org_code"),
        (F.col("_c3") * F.col("_copies")).alias("three_days"),
        (F.col("_c7") * F.col("_copies")).alias("seven_days"),
        "dt",
    )


def purchase_counts(header: DataFrame, line: DataFrame, items: DataFrame, date: _dt.date | str) -> DataFrame:
    """The day's buy partition (without partition columns)."""
    return purchase_counts_by_day(header, line, items, date, date).drop("dt")


def _named_cells(df: DataFrame, keys: list[Column], features: dict[str, str]) -> DataFrame:
    """One cell row per input row and feature name; values as decimal text."""
    entries = [
        F.struct(F.lit(n).alias("name"), F.col(c).cast("string").alias("value"))
        for n, c in features.items()
    ]
    return df.select(*keys, F.inline(F.array(*entries)))


def brand_affinity(purchase_counts: DataFrame, date: _dt.date | str, zone: str) -> DataFrame:
    """Cross cells of category 1 per user and brand: ``A`` the 3-day and ``B`` the 7-day sum.

    Users null or ``''`` and brands that are not all ASCII digits are left out.
    """
    sums = user_brand_counts(purchase_counts)
    sums = known_users(sums, "user_id").where(is_digits("brand_id"))
    keys = [
        F.col("user_id"),
        F.lit(1).alias("attr_cate"),
        F.col("brand_id").try_cast("long").alias("attr_id"),
        run_day_ts(date, zone).alias("feature_ts"),
    ]
    return _named_cells(sums, keys, {"A": "three_days", "B": "seven_days"})


def user_item_affinity(purchase_counts: DataFrame, date: _dt.date | str, zone: str, attr_cate: int = 1) -> DataFrame:
    """Cross cells per user and item: ``ub3b`` the 3-day and ``ub7b`` the 7-day sum.

    The category defaults to 1, as the documented produce mapping stores it.
    """
    sums = known_users(user_item_counts(purchase_counts), "user_id")
    keys = [
        F.col("user_id"),
        F.lit(int(attr_cate)).alias("attr_cate"),
        F.col("sku_id").try_cast("long").alias("attr_id"),
        run_day_ts(date, zone).alias("feature_ts"),
    ]
    return _named_cells(sums, keys, {"ub3b": "three_days", "ub7b": "seven_days"})


def user_purchase_features(purchase_counts: DataFrame, date: _dt.date | str, zone: str) -> DataFrame:
    """User cells: ``u3b`` the 3-day and ``u7b`` the 7-day purchase total of a user."""
    sums = known_users(purchase_counts, "user_id").groupBy("user_id").agg(
        F.sum("three_days").cast("long").alias("three_days"),
        F.sum("seven_days").cast("long").alias("seven_days"),
    )
    keys = [F.col("user_id"), run_day_ts(date, zone).alias("feature_ts")]
    return _named_cells(sums, keys, {"u3b": "three_days", "u7b": "seven_days"})


def brand_sums(purchase_counts: DataFrame) -> DataFrame:
    """Per user and all-digit brand the sums, users null or ``''`` left out."""
    sums = known_users(user_brand_counts(purchase_counts), "user_id")
    return sums.where(is_digits("brand_id"))
