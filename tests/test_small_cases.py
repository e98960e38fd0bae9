"""Hand-built cases of single steps, each with the rows that have to come out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellar.functions.time import horizon_flag
from cellar.operators.custom import custom_features, custom_labels
from cellar.operators.filters import click_labels, guard_labels, valid_ids
from cellar.operators.joins import join_item_attributes, join_order_lines
from cellar.operators.lookups import item_brands
from cellar.plans.purchases import PURCHASE_COUNTS_SCHEMA, brand_affinity
from cellar.sources.store import FeatureStore
from cellar.sources.tables import (
    FEATURE_CELLS,
    ITEM_HISTORY,
    ORDER_HEADER,
    ORDER_LINE,
    PAGE_VIEW,
    partition_scan,
    sql_source,
)

DAY = 1710950400  # 2024-03-21 in Asia/Shanghai
D = "2024-03-21"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _items(spark, *versions):
    """Complete current item versions: ``(id, brand)`` with more fields by name."""
    names = [f.split()[0] for f in ITEM_HISTORY.split(", ")]
    whole = {"categoryid": "5", "shopcategories": "[1]", "orgcode": 3, "start_date": "2024-01-01", "end_date": "9999-12-31", "dp": "ACTIVE"}
    rows = [{**whole, "id": i, "brandid": brand, **more} for i, brand, more in versions]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ITEM_HISTORY)


def test_valid_ids(spark):
    ids = spark.createDataFrame([("1",), ("",), ("NULL",), ("null",), (None,), (" ",)], "id string")
    assert _rows(valid_ids(ids)) == [(" ",), ("1",), ("null",)]


def test_click_labels_take_exact_page_names(spark):
    pages = [("detail", "home"), ("GoodsInfo", "Home"), ("Detail", "home"), (" detail", "home"), ("detail", "HOME"), ("detail", "home "), ("detail", None), ("home", "detail")]
    views = [("u", i, DAY, D, page, referrer) for i, (page, referrer) in enumerate(pages)]
    views += [(None, 90, None, D, "detail", "home"), ("u", None, DAY, D, "detail", "home"), ("u", 91, DAY, "2024-03-20", "detail", "home")]
    assert _rows(click_labels(spark.createDataFrame(views, PAGE_VIEW), D)) == [("u", 0, DAY, 1), ("u", 1, DAY, 1), (None, 90, None, 1)]


def test_guard_labels(spark):
    labels = [("u", 1, 5), (None, 2, 5), ("u", -1, 5), ("u", None, 5), ("u", 3, -1), ("u", 4, None), ("", 5, 0)]
    got = guard_labels(spark.createDataFrame(labels, "user_log_acct string, sku_id long, request_time_sec int"))
    assert _rows(got) == [("", 2, 5), ("", 5, 0), ("u", 1, 5)]


def test_horizons_include_both_ends(spark):
    days = spark.createDataFrame([(f"2024-03-{d}",) for d in (14, 15, 18, 19, 21, 22)] + [(None,)], "day string")
    got = days.select("day", horizon_flag("day", D, 3), horizon_flag("day", D, 7)).collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0), (0, 1), (0, 1), (1, 1), (1, 1), (0, 0), (0, 0)]


def test_orders_meet_their_lines_and_items_as_text(spark):
    def header(order_id, time=f"{D} 10:00:00", dp="ACTIVE", yn=0):
        return (order_id, "u", time, dp, yn)

    def line(order_id, sku_id, time=f"{D} 10:00:00.0", dp="ACTIVE", yn=0):
        return (order_id, sku_id, 1, time, dp, yn)

    headers = [header("7"), header("07"), header("8", yn=1), header("9", "2024-03-14 23:59:59"), header("10", "2024-03-15"), header(None)]
    lines = [line(7, 1), line(7, 1), line(8, 1), line(9, 1), line(10, 2), line(10, 3, dp="HISTORY"), line(None, 1)]
    lines = spark.createDataFrame(lines, ORDER_LINE)
    pairs = join_order_lines(spark.createDataFrame(headers, ORDER_HEADER), lines, D)
    assert _rows(pairs.select("order_id", "sku_id")) == [("10", 2), ("7", 1), ("7", 1)]
    items = _items(spark, ("1", "4", {}), ("01", "5", {}), ("2", "", {}), ("2", "6", {"shopcategories": "[]"}), ("2", "7", {"dp": "HISTORY"}), ("2", "NULL", {}))
    found = join_item_attributes(lines, items, D).select("order_id", "sku_id", "brandid")
    assert _rows(found) == [(10, 2, "NULL"), (7, 1, "4"), (7, 1, "4"), (8, 1, "4"), (9, 1, "4"), (None, 1, "4")]


def test_an_item_has_a_brand_if_its_versions_agree(spark):
    ended = {"end_date": D}
    items = _items(
        spark, ("1", "4", {}), ("1", "4", {}), ("2", "4", {}), ("2", "5", {}), ("3", "4", {}), ("3", "5", ended), ("4", "NULL", {}), ("5", "x", {}), ("5", "8", {}),
        ("6", "04", {}), ("6", "4", {}),
    )
    assert _rows(item_brands(items, D)) == [("1", 4), ("3", 4), ("5", 8)]


def test_brand_affinity_sums_items_and_leaves_out_unknown_users_and_brands(spark):
    counts = [("u", "1", "5", "4", "[1]", 3, 1, 2), ("u", "2", "5", "4", "[1]", 3, 0, 3), ("u", "3", "5", "NULL", "[1]", 3, 1, 1), ("", "1", "5", "4", "[1]", 3, 1, 1), (None, "1", "5", "4", "[1]", 3, 1, 1)]
    cells = brand_affinity(spark.createDataFrame(counts, PURCHASE_COUNTS_SCHEMA), D, "Asia/Shanghai")
    assert _rows(cells) == [("u", 1, 4, DAY, "A", "1"), ("u", 1, 4, DAY, "B", "5")]


def test_a_user_function_makes_features(spark, scratch):
    def lengths(df):
        return df.select(F.col("w").alias("user_id"), F.lit(DAY).alias("feature_ts"), F.lit("n").alias("name"), F.length("w").alias("value"))

    store = FeatureStore(spark, f"{scratch}/store")
    store.append(custom_features(spark.createDataFrame([("ab",), ("abc",)], "w string"), lengths, kind="user"))
    assert _rows(store.latest().select("kind", "user_id", "name", "value")) == [("user", "ab", "n", "2"), ("user", "abc", "n", "3")]


def test_labels_without_keys_have_no_groups_and_meet_no_cell(spark):
    cells = spark.createDataFrame([("item", None, 1, None, None, DAY, "a", "x", dt.datetime(2024, 3, 1))], FEATURE_CELLS)

    def keys_of(df):
        key = F.expr(f"named_struct('kind', 'item', 'user_id', null, 'item_id', id, 'attr_cate', null, 'attr_id', null, 'feature_ts', {DAY}L)")
        keys = F.when(F.col("id") == 0, F.array()).when(F.col("id") < 3, F.array(key, key))
        return df.select(F.col("id").alias("row_id"), F.lit(1).alias("label"), keys.alias("keys"))

    got = {r["row_id"]: r["vw"] for r in custom_labels(spark.range(4), keys_of, cells).collect()}
    assert got == {0: "1 ", 1: "1 | a x  | a x ", 2: "1  ", 3: "1 "}


def test_sql_takes_arguments_and_partitions_are_picked_by_value(spark):
    rows = sql_source(spark, "SELECT * FROM VALUES ('a', 1), ('b', 2) AS t(day, n) WHERE day = :day", {"day": "b' OR 'a' = 'a"})
    assert _rows(rows) == []
    table = spark.createDataFrame([(D, "buy", 1), (D, "view", 2), ("2024-03-20", "buy", 3)], "dt string, action string, n int")
    assert _rows(partition_scan(table, dt=D, action="buy")) == [(D, "buy", 1)]
