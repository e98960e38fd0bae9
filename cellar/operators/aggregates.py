"""Aggregations: trailing-horizon counts and purchase-count rollups.

All of them are plain ``groupBy().agg(sum/count)``, so Spark aggregates partially on
the map side before the shuffle: a hot buyer or item is combined locally first and
never ships more than one partial row per task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import date_prefix, day_text, horizon_flag
from cellar.operators.joins import live_headers, live_lines


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    date: _dt.date | str,
    horizons: Sequence[int] = (3, 7),
    prefix: str = "c",
) -> DataFrame:
    """Row counts per key over several trailing horizons in one pass.

    Horizon ``n`` covers the days ``[date-(n-1), date]`` of the ``yyyy-MM-dd`` text
    column ``day``; rows later than ``date`` count in none. Output columns are
    ``<prefix><n>``.
    """
    flags = [F.sum(horizon_flag(day, date, n)).cast("long").alias(f"{prefix}{n}") for n in horizons]
    return df.groupBy(*keys).agg(*flags)


def order_line_counts(
    header: DataFrame,
    line: DataFrame,
    date: _dt.date | str,
    horizons: Sequence[int] = (1, 3, 7, 14),
) -> DataFrame:
    """A buyer's purchased order lines per item over several trailing horizons.

    Live headers and lines must both fall in the longest horizon; headers join lines on
    the order id written as text. The header's day decides the horizon.
    """
    longest = max(horizons)
    lo, hi = day_text(date, -(longest - 1)), day_text(date)
    h = live_headers(header, lo, hi).select(
        "order_id", "buyer_pin", date_prefix("order_start_time").alias("_hday")
    )
    ln = live_lines(line, lo, hi).select(
        F.col("order_id").cast("string").alias("_order_text"), "sku_id"
    )
    pairs = h.join(ln, h["order_id"] == ln["_order_text"])
    return trailing_counts(pairs, ["buyer_pin", "sku_id"], "_hday", date, horizons)


def user_brand_counts(purchase_counts: DataFrame) -> DataFrame:
    """Sum a day's user-by-item purchase counts to user-by-brand totals."""
    return purchase_counts.groupBy("user_id", "brand_id").agg(
        F.sum("three_days").cast("long").alias("three_days"),
        F.sum("seven_days").cast("long").alias("seven_days"),
    )


def user_item_counts(purchase_counts: DataFrame) -> DataFrame:
    """Sum a day's purchase counts by user and item."""
    return purchase_counts.groupBy("user_id", "sku_id").agg(
        F.sum("three_days").cast("long").alias("three_days"),
        F.sum("seven_days").cast("long").alias("seven_days"),
    )
