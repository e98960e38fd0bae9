"""Row filters of the recipes: versions, validity, time windows and click labels.

Every filter compares raw columns with constants, so Catalyst pushes it to the
Parquet scan; none needs a shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import day_text, in_day_window
from cellar.functions.values import MISSING_TEXT

DETAIL_PAGES = ("detail", "GoodsInfo")  # current pages that show one item
HOME_PAGES = ("home", "Home")  # referring pages counted as the home page


def snapshot_as_of(
    df: DataFrame, date: _dt.date | str, start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Versions valid on ``date``: ``start <= date < end``, compared as ``yyyy-MM-dd`` text.

    A version ending on the date is excluded, one starting on it included.
    """
    d = F.lit(day_text(date))
    return df.where((F.col(start) <= d) & (F.col(end) > d))


def valid_ids(df: DataFrame, cols: Sequence[str] = ("id",), bad: Sequence[str] = MISSING_TEXT) -> DataFrame:
    """Drop rows whose id columns are null or a placeholder (``''``, ``'NULL'``, exact text)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(*bad)
    return df.where(cond)


def active_rows(df: DataFrame, status: str = "dp", deleted: str | None = "yn") -> DataFrame:
    """Current versions (``status = 'ACTIVE'``) that are not deleted (``deleted = 0``)."""
    cond = F.col(status) == F.lit("ACTIVE")
    if deleted is not None:
        cond = cond & (F.col(deleted) == F.lit(0))
    return df.where(cond)


def trailing_days(df: DataFrame, time: str, date: _dt.date | str, n: int) -> DataFrame:
    """Rows whose time text falls on the ``n`` days ending with ``date``, both ends included."""
    return df.where(in_day_window(time, day_text(date, -(n - 1)), day_text(date)))


def complete_items(df: DataFrame) -> DataFrame:
    """Current item versions with category, brand, shop list and org code present.

    Category and brand must be non-empty, the shop list non-empty and not ``'[]'``, the
    org code non-null. The text ``'NULL'`` and the number ``-1`` pass.
    """
    return df.where(
        (F.col("dp") == F.lit("ACTIVE"))
        & F.col("categoryid").isNotNull()
        & (F.col("categoryid") != F.lit(""))
        & F.col("brandid").isNotNull()
        & (F.col("brandid") != F.lit(""))
        & F.col("shopcategories").isNotNull()
        & ~F.col("shopcategories").isin("", "[]")
        & F.col("orgcode").isNotNull()
    )


def click_labels(
    page_view: DataFrame,
    date: _dt.date | str,
    pages: Sequence[str] = DETAIL_PAGES,
    referrers: Sequence[str] = HOME_PAGES,
) -> DataFrame:
    """The day's item-page views reached from the home page, as positive labels.

    The log day ``dt`` decides the day, not the request time. Page names match exactly.
    Views without an item are skipped; the user is not checked. Repeats are kept.
    """
    return page_view.where(
        (F.col("dt") == F.lit(day_text(date)))
        & F.col("ct_page").isin(*pages)
        & F.col("refer_page").isin(*referrers)
        & F.col("sku_id").isNotNull()
    ).select("user_log_acct", "sku_id", "request_time_sec", F.lit(1).alias("label"))


def known_users(df: DataFrame, user: str = "user_log_acct") -> DataFrame:
    """Rows with a user id: not null and not ``''``."""
    return df.where(F.col(user).isNotNull() & (F.col(user) != F.lit("")))


def guard_labels(
    df: DataFrame,
    item: str = "sku_id",
    timestamp: str = "request_time_sec",
    user: str = "user_log_acct",
) -> DataFrame:
    """Clean labels before lookup: a null user becomes ``''``; labels without item or time go.

    A missing item or time is null or ``-1``.
    """
    kept = df.where(
        F.col(item).isNotNull()
        & (F.col(item) != F.lit(-1))
        & F.col(timestamp).isNotNull()
        & (F.col(timestamp) != F.lit(-1))
    )
    return kept.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c == user else F.col(c)
            for c in kept.columns
        ]
    )
