"""Purchase and item recipes on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from cellar.plans.items import item_profiles, item_profiles_by_day, sparse_item_features
from cellar.plans.purchases import PURCHASE_COUNTS_SCHEMA, purchase_counts, purchase_counts_by_day
from cellar.sources.sinks import overwrite_partition, read_partitioned

from duck_sql import multiset

HEADER = "order_id string, buyer_pin string, order_start_time string, dp string, yn int"
LINE = "order_id bigint, sku_id bigint, sku_num int, create_time string, dp string, yn int"
ITEMS = (
    "id string, categoryid string, brandid string, skuprice bigint, skumarketprice bigint, "
    "length bigint, wide bigint, high bigint, weight bigint, shopcategories string, "
    "stocknum bigint, orgcode bigint, start_date string, end_date string, dp string"
)
D = dt.date(2024, 3, 21)


def _day(offset: int) -> str:
    return (D + dt.timedelta(days=offset)).isoformat()


def _item(id_, start="2020-01-01", end="9999-12-31", dp="ACTIVE", **kw):
    base = dict(categoryid="1", brandid="20", skuprice=100, skumarketprice=120, length=1, wide=2,
                high=3, weight=4, shopcategories="[5 6]", stocknum=0, orgcode=9)
    base.update(kw)
    return (id_, base["categoryid"], base["brandid"], base["skuprice"], base["skumarketprice"], base["length"],
            base["wide"], base["high"], base["weight"], base["shopcategories"], base["stocknum"], base["orgcode"],
            start, end, dp)


def test_trailing_windows_count_lines(spark):
    offsets = [-7, -6, -3, -2, 0, 1]
    headers = [(str(i), "buyer", f"{_day(o)} 10:00:00", "ACTIVE", 0) for i, o in enumerate(offsets)]
    lines = [(i, 7, 1, f"{_day(o)} 10:05:00.0", "ACTIVE", 0) for i, o in enumerate(offsets)]
    # A header on D whose line is created the next day is not counted.
    headers.append(("99", "buyer", f"{_day(0)} 23:00:00", "ACTIVE", 0))
    lines.append((99, 7, 1, f"{_day(1)} 01:00:00", "ACTIVE", 0))
    h = spark.createDataFrame(headers, HEADER)
    ln = spark.createDataFrame(lines, LINE)
    items = spark.createDataFrame([_item("7")], ITEMS)
    (row,) = purchase_counts(h, ln, items, D).collect()
    assert (row["three_days"], row["seven_days"]) == (2, 4)


def test_ids_match_as_text(spark):
    h = spark.createDataFrame([("1", "b", f"{_day(0)} 10:00:00", "ACTIVE", 0)], HEADER)
    ln = spark.createDataFrame([(1, 7, 1, f"{_day(0)} 10:00:00", "ACTIVE", 0)], LINE)
    items = spark.createDataFrame([_item("007")], ITEMS)
    assert purchase_counts(h, ln, items, D).count() == 0


def test_repeated_rows_multiply_and_null_buyers_group(spark):
    h = spark.createDataFrame([("1", None, f"{_day(0)} 10:00:00", "ACTIVE", 0)] * 2, HEADER)
    ln = spark.createDataFrame([(1, 7, 1, f"{_day(-1)} 10:00:00", "ACTIVE", 0)], LINE)
    items = spark.createDataFrame([_item("7")] * 3, ITEMS)
    (row,) = purchase_counts(h, ln, items, D).collect()
    assert row["user_id"] is None and (row["three_days"], row["seven_days"]) == (6, 6)


def test_range_equals_day_by_day(spark, small_dir):
    from cellar.jobs.common import Tables

    t = Tables(spark, small_dir)
    first, last = "2024-03-18", "2024-03-22"
    ranged = purchase_counts_by_day(t.order_header, t.order_line, t.item_history, first, last)
    days = [(dt.date(2024, 3, 18) + dt.timedelta(days=i)).isoformat() for i in range(5)]
    union = None
    for d in days:
        one = purchase_counts(t.order_header, t.order_line, t.item_history, d).withColumn("dt", F.lit(d))
        union = one if union is None else union.unionByName(one)
    assert multiset(ranged.collect()) == multiset(union.collect())


def test_static_overwrite_clears_a_partition(spark, scratch):
    schema = StructType.fromDDL(PURCHASE_COUNTS_SCHEMA)
    rows = [("u", "7", "1", "20", "[5]", 9, 1, 2)]
    table = f"{scratch}/counts"
    overwrite_partition(spark.createDataFrame(rows, schema), table, dt="2024-03-20", action="buy")
    overwrite_partition(spark.createDataFrame(rows, schema), table, dt="2024-03-21", action="buy")
    overwrite_partition(spark.createDataFrame([], schema), table, dt="2024-03-21", action="buy")
    got = read_partitioned(spark, table, schema, ["dt", "action"]).collect()
    assert [(r["dt"], r["action"]) for r in got] == [("2024-03-20", "buy")]


def test_item_features_skip_missing_values(spark):
    items = spark.createDataFrame(
        [_item("11", categoryid="NULL", brandid=None, skuprice=-1, skumarketprice=None, length=None,
               wide=None, high=None, weight=0, shopcategories="[]", orgcode=None)],
        ITEMS,
    )
    got = {(r["name"], r["value"]) for r in sparse_item_features(items).collect()}
    assert got == {("h", "0"), ("i", "")}


def test_versions_ending_on_the_day_are_excluded(spark):
    items = spark.createDataFrame(
        [_item("0123", end=_day(0), skuprice=1), _item("0123", start=_day(0), skuprice=2)], ITEMS
    )
    prices = {(r["item_id"], r["value"]) for r in item_profiles(items, D, "Asia/Shanghai").where("name = 'c'").collect()}
    assert prices == {(123, "2")}


def test_profile_range_equals_day_by_day(spark, small_dir):
    from cellar.jobs.common import Tables

    items = Tables(spark, small_dir).item_history
    ranged = item_profiles_by_day(items, "2024-03-10", "2024-03-14", "Asia/Shanghai")
    union = None
    for i in range(5):
        one = item_profiles(items, dt.date(2024, 3, 10) + dt.timedelta(days=i), "Asia/Shanghai")
        union = one if union is None else union.unionByName(one)
    assert multiset(ranged.collect()) == multiset(union.collect())


def test_range_handles_day_texts_that_are_not_dates(spark):
    # Made-up dirty time texts: wrong padding, a non-digit, a leading space.
    times = ["2024-03-20 10:00:00", "2024-03-2 10:00:00", "2024-03-1:", " 2024-03-19", "2024-03-19", "2024-02-30 01:00"]
    headers = [(str(i), f"b{i % 2}", t, "ACTIVE", 0) for i, t in enumerate(times)]
    lines = [(i, 7, 1, t, "ACTIVE", 0) for i, t in enumerate(reversed(times))]
    h = spark.createDataFrame(headers, HEADER)
    ln = spark.createDataFrame(lines, LINE)
    items = spark.createDataFrame([_item("7")], ITEMS)
    ranged = purchase_counts_by_day(h, ln, items, "2024-03-18", "2024-03-26")
    union = None
    for i in range(9):
        d = (dt.date(2024, 3, 18) + dt.timedelta(days=i)).isoformat()
        one = purchase_counts(h, ln, items, d).withColumn("dt", F.lit(d))
        union = one if union is None else union.unionByName(one)
    assert multiset(ranged.collect()) == multiset(union.collect())


def test_profile_range_handles_validity_texts_that_are_not_dates(spark):
    # Made-up validity texts: unpadded, out of range and open-ended spellings.
    items = spark.createDataFrame(
        [_item("1", start="2024-3-05", end="2024-03-20"), _item("2", start="2024-03-10", end="2024-03-3"),
         _item("3", start="2024-02-30", end="9999-12-31"), _item("4", start="2024-03-12", end="2024-03-14")],
        ITEMS,
    )
    ranged = item_profiles_by_day(items, "2024-03-01", "2024-03-28", "Asia/Shanghai")
    union = None
    for i in range(28):
        one = item_profiles(items, dt.date(2024, 3, 1) + dt.timedelta(days=i), "Asia/Shanghai")
        union = one if union is None else union.unionByName(one)
    assert multiset(ranged.collect()) == multiset(union.collect())


def test_ids_that_are_not_numbers_cannot_key_items(spark):
    from cellar.functions.values import cast_ids_and_values

    items = spark.createDataFrame([_item("abc"), _item("0042")], ITEMS)
    ids = {r["item_id"] for r in item_profiles(items, D, "Asia/Shanghai").collect()}
    assert ids == {42}
    ranged = {r["item_id"] for r in item_profiles_by_day(items, _day(0), _day(1), "Asia/Shanghai").collect()}
    assert ranged == {42}
    cast = cast_ids_and_values(items, {"item_id": "id"}, {"price_text": "skuprice"}).collect()
    assert sorted((r["item_id"] is None, r["price_text"]) for r in cast) == [(False, "100"), (True, "100")]


def test_backfill_clears_empty_days_and_keeps_other_partitions(spark, scratch):
    from cellar.sources.sinks import overwrite_partitions

    schema = StructType.fromDDL(PURCHASE_COUNTS_SCHEMA)
    table = f"{scratch}/counts"
    # Made-up earlier contents: a stale row inside the range and one outside it.
    stale = [("old", "1", "c", "b", "[1]", 5, 9, 9)]
    overwrite_partition(spark.createDataFrame(stale, schema), table, dt="2024-03-09", action="buy")
    overwrite_partition(spark.createDataFrame(stale, schema), table, dt="2024-03-20", action="buy")
    h = spark.createDataFrame([("1", "b", "2024-03-10 10:00:00", "ACTIVE", 0)], HEADER)
    ln = spark.createDataFrame([(1, 7, 1, "2024-03-10 10:05:00", "ACTIVE", 0)], LINE)
    items = spark.createDataFrame([_item("7")], ITEMS)
    counts = purchase_counts_by_day(h, ln, items, "2024-03-09", "2024-03-11").withColumn("action", F.lit("buy"))
    expected = [{"dt": d, "action": "buy"} for d in ("2024-03-09", "2024-03-10", "2024-03-11")]
    overwrite_partitions(counts, table, ["dt", "action"], expected)
    got = read_partitioned(spark, table, schema, ["dt", "action"]).collect()
    assert sorted((r["dt"], r["user_id"], r["seven_days"]) for r in got) == [
        ("2024-03-10", "b", 1), ("2024-03-11", "b", 1), ("2024-03-20", "old", 9),
    ]
