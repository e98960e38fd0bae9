"""Lookups and examples on hand-built labels and cells, checked against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators.custom import custom_labels
from cellar.operators.lookups import attach_groups, cross_lookup, item_lookup, user_lookup
from cellar.plans.examples import homepage_examples
from cellar.sources.sinks import export_lines, read_lines

CELLS = (
    "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
    "name string, value string, written_at timestamp"
)
PAGE_VIEW = "user_log_acct string, sku_id bigint, request_time_sec int, dt string, ct_page string, refer_page string"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = 1710950400  # 2024-03-21 00:00 in Asia/Shanghai


def test_features_of_another_day_do_not_match(spark):
    cells = spark.createDataFrame([("item", None, 7, None, None, DAY - 86400, "a", "1", T0)], CELLS)
    views = spark.createDataFrame([("u", 7, DAY + 60, "2024-03-21", "detail", "home")] * 2, PAGE_VIEW)
    out = homepage_examples(views, cells, "2024-03-21", "Asia/Shanghai").collect()
    assert [r["vw"] for r in out] == ["1 ", "1 "]
    lagged = homepage_examples(views, cells, "2024-03-21", "Asia/Shanghai", lag_days=1).collect()
    assert [r["vw"] for r in lagged] == ["1 | a 1 ", "1 | a 1 "]


def test_exact_second_keys(spark):
    cells = spark.createDataFrame([("item", None, 7, None, None, 1000, "a", "1", T0)], CELLS)
    labels = spark.createDataFrame([(7, 1000), (7, 1001), (None, 1000)], "sku_id bigint, ts bigint")
    out = attach_groups(labels, cells, [item_lookup("sku_id", "g")], F.col("ts")).collect()
    assert sorted((r["ts"], len(r["g"])) for r in out if r["sku_id"] is not None) == [(1000, 1), (1001, 0)]
    assert [len(r["g"]) for r in out if r["sku_id"] is None] == [0]


def test_cross_lookup_uses_the_category(spark):
    cells = spark.createDataFrame(
        [("cross", "u", None, 1, 5, DAY, "A", "1", T0), ("cross", "u", None, 2, 5, DAY, "ub3b", "2", T0),
         ("user", "u", None, None, None, DAY, "u3b", "3", T0)],
        CELLS,
    )
    labels = spark.createDataFrame([("u", 5, DAY)], "user string, item bigint, ts bigint")
    lookups = [cross_lookup("user", "item", 1, "c1"), cross_lookup("user", "item", 2, "c2"), user_lookup("user", "us")]
    (row,) = attach_groups(labels, cells, lookups, F.col("ts")).collect()
    assert [tuple(f) for f in row["c1"]] == [("A", "1")]
    assert [tuple(f) for f in row["c2"]] == [("ub3b", "2")]
    assert [tuple(f) for f in row["us"]] == [("u3b", "3")]


def test_custom_labels_match_brute_force(spark):
    cells_rows = [
        ("item", None, 1, None, None, DAY, "a", "x", T0),
        ("item", None, 1, None, None, DAY, "b", "y", T0),
        ("user", "u", None, None, None, DAY, "u3b", "2", T0),
        ("cross", "u", None, 2, 1, DAY, "ub3b", "1", T0),
        ("item", None, 2, None, None, DAY, "a", "z", T0),
    ]
    cells = spark.createDataFrame(cells_rows, CELLS)
    labels = spark.createDataFrame(
        [("r1", 1, [1, 2], "u"), ("r2", 0, [], ""), ("r3", 1, [3, 1], "u")], "row_id string, label int, items array<bigint>, user string"
    )

    def keys_of(df):
        def key(kind, user, item, cate, attr):
            return F.struct(
                F.lit(kind).alias("kind"), user.alias("user_id"), item.alias("item_id"),
                cate.alias("attr_cate"), attr.alias("attr_id"), F.lit(DAY).cast("long").alias("feature_ts"))

        nul_s, nul_l, nul_i = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("int")
        item_keys = F.transform("items", lambda i: key("item", nul_s, i, nul_i, nul_l))
        user_key = F.array(key("user", F.col("user"), nul_l, nul_i, nul_l))
        return df.select("row_id", "label", F.when(F.col("user") != "", F.concat(item_keys, user_key)).otherwise(item_keys).alias("keys"))

    got = {r["row_id"]: r["vw"] for r in custom_labels(labels, keys_of, cells).collect()}
    groups = {("item", 1): "| a x  | b y ", ("item", 2): "| a z ", ("item", 3): "", ("user", "u"): "| u3b 2 "}
    want = {
        "r1": "1 " + " ".join([groups[("item", 1)], groups[("item", 2)], groups[("user", "u")]]),
        "r2": "0 ",
        "r3": "1 " + " ".join([groups[("item", 3)], groups[("item", 1)], groups[("user", "u")]]),
    }
    assert got == want


def test_export_refuses_an_existing_folder_and_leaves_it(spark, scratch):
    lines = spark.createDataFrame([("1 | a x ",), ("0 ",), ("1 | 名 值 ",)], "vw string")
    folder = f"{scratch}/examples/dt=2024-03-21"
    export_lines("vw", lines, folder)
    before = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert before == sorted(["1 | a x ", "0 ", "1 | 名 值 "])
    with pytest.raises(Exception):
        export_lines("vw", lines.limit(1), folder)
    assert sorted(r["line"] for r in read_lines(spark, folder).collect()) == before
