"""Equi-joins of the purchase recipe: order headers to lines, lines to items.

Ids are matched as text, exactly as the order tables store them: a line's numeric
order id and item id are written as decimal text before comparing, so ``'0123'``
never matches ``123``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import date_prefix, day_text, horizon_flag, in_day_window
from cellar.operators.filters import active_rows, complete_items


def live_headers(header: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Active, undeleted order headers started within ``[first_day, last_day]``."""
    return active_rows(header).where(in_day_window("order_start_time", first_day, last_day))


def live_lines(line: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Active, undeleted order lines created within ``[first_day, last_day]``."""
    return active_rows(line).where(in_day_window("create_time", first_day, last_day))


def join_order_lines(header: DataFrame, line: DataFrame, date: _dt.date | str, days: int = 7) -> DataFrame:
    """Live orders of the ``days`` days ending on ``date`` paired with their live lines.

    One row per matching pair; repeated rows multiply.
    """
    lo, hi = day_text(date, -(days - 1)), day_text(date)
    h = live_headers(header, lo, hi).select("order_id", "buyer_pin", "order_start_time")
    ln = live_lines(line, lo, hi).select(
        F.col("order_id").cast("string").alias("_order_text"), "sku_id", "create_time"
    )
    return h.join(ln, h["order_id"] == ln["_order_text"]).select(
        "order_id", "buyer_pin", "order_start_time", "sku_id", "create_time"
    )


def join_item_attributes(line: DataFrame, items: DataFrame, date: _dt.date | str, days: int = 7) -> DataFrame:
    """The week's live order lines with the attributes of their current complete item."""
    lo, hi = day_text(date, -(days - 1)), day_text(date)
    ln = live_lines(line, lo, hi).select(
        "order_id", "sku_id", "create_time", F.col("sku_id").cast("string").alias("_sku_text")
    )
    it = complete_items(items).select("id", "categoryid", "brandid", "shopcategories", "orgcode")
    return ln.join(it, ln["_sku_text"] == it["id"]).select(
        "order_id", "sku_id", "create_time", "id", "categoryid", "brandid", "shopcategories", "orgcode"
    )


def horizon_flags(header: DataFrame, date: _dt.date | str) -> DataFrame:
    """The week's live orders with 0/1 flags for the 3-day and 7-day horizons."""
    lo, hi = day_text(date, -6), day_text(date)
    day = date_prefix("order_start_time")
    return live_headers(header, lo, hi).select(
        "order_id",
        "buyer_pin",
        day.alias("order_day"),
        horizon_flag(day, date, 3).alias("in_3"),
        horizon_flag(day, date, 7).alias("in_7"),
    )
