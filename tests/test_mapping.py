"""Position mappings for producers and label queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellar.operators.mapping import cross_features, features_from_mapping, item_features, label_keys, user_features
from cellar.plans.examples import make_examples
from cellar.sources.tables import FEATURE_CELLS

DAY = 1710950400  # 2024-03-21 00:00 in Asia/Shanghai
CELLS = (
    "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
    "name string, value string, written_at timestamp"
)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _groups(row):
    return [tuple(f) for f in row["features"]]


def test_positions_and_names_give_the_same_groups(spark):
    df = spark.createDataFrame([("0123", 5, None, 2.5)], "id string, b bigint, c bigint, a double")
    by_pos = item_features(df, "2024-03-21", 0, {"b": 1, "c": 2, "a": 3}, "Asia/Shanghai").first()
    by_name = features_from_mapping(df, "item", "2024-03-21", {"id": "id", "fIndex": {"b": "b", "c": "c", "a": "a"}}, "Asia/Shanghai").first()
    assert by_pos == by_name
    assert (by_pos["item_id"], by_pos["feature_ts"]) == (123, DAY)
    assert _groups(by_pos) == [("a", "2.5"), ("b", "5")]


def test_user_and_cross_mappings(spark):
    df = spark.createDataFrame([("用户1", 42, 3, 7)], "u string, brand bigint, s3 bigint, s7 bigint")
    user = user_features(df, "2024-03-21", 0, {"u3b": 2}, "Asia/Shanghai").first()
    assert (user["user_id"], _groups(user)) == ("用户1", [("u3b", "3")])
    cross = cross_features(df, "2024-03-21", 0, 1, 1, {"A": 2, "B": 3}, "Asia/Shanghai").first()
    assert (cross["attr_cate"], cross["attr_id"], _groups(cross)) == (1, 42, [("A", "3"), ("B", "7")])


def test_label_keys_with_several_categories(spark):
    df = spark.createDataFrame([("u", 9, 77, DAY + 5, 1)], "user string, item bigint, brand bigint, ts int, y int")
    mapping = {"user": 0, "item": 1, "timestamp": 3, "label": 4, "attrmap": {"1": 2, "2": 1}}
    row = label_keys(df, mapping, "Asia/Shanghai").first()
    assert (row["feature_ts"], row["item_id"], row["user_id"], row["label"]) == (DAY, 9, "u", 1)
    assert (row["attr_cate_0"], row["attr_id_0"], row["attr_cate_1"], row["attr_id_1"]) == (1, 77, 2, 9)


def test_make_examples_orders_groups_and_selects_names(spark):
    cells = spark.createDataFrame(
        [("cross", "u", None, 1, 77, DAY, "A", "1", T0), ("cross", "u", None, 2, 9, DAY, "ub7b", "4", T0),
         ("item", None, 9, None, None, DAY, "a", "x", T0), ("item", None, 9, None, None, DAY, "c", "y", T0),
         ("user", "u", None, None, None, DAY, "u3b", "2", T0)],
        CELLS,
    )
    labels = spark.createDataFrame([("u", 9, 77, DAY + 5, 1), ("u", 9, 77, None, 0)], "user string, item bigint, brand bigint, ts int, y int")
    mapping = {"user": 0, "item": 1, "timestamp": 3, "label": 4, "attrmap": {"1": 2, "2": 1}}
    rows = {r["y"]: r["vw"] for r in make_examples(labels, mapping, cells, "Asia/Shanghai").collect()}
    assert rows[1] == "1 | A 1  | ub7b 4  | a x  | c y  | u3b 2 "
    assert rows[0] == "0    "
    picked = make_examples(labels, mapping, cells, "Asia/Shanghai", names=["a", "u3b", "zzz"]).where(F.col("y") == 1).first()
    assert picked["vw"] == "1   | a x  | u3b 2 "


def test_make_examples_passes_columns_through_as_they_were(spark):
    labels = spark.sql("SELECT 'u' item_id, 1 x, 2 x, '007' ITEM, 1711000000 feature_ts, 'kept' vw, 1 clicked")
    mapping = {"user": 0, "item": "item", "timestamp": 4, "label": "clicked"}
    cells = spark.createDataFrame([("item", None, 7, None, None, 1710950400, "a", "v", None)], FEATURE_CELLS)
    out = make_examples(labels, mapping, cells, "Asia/Shanghai")
    assert out.columns == [*labels.columns, "label", "vw"]
    assert tuple(out.first()) == ("u", 1, 2, "007", 1711000000, "kept", 1, 1, "1 | a v  ")
