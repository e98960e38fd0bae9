"""Column functions: text format, day arithmetic, value cleaning."""

from __future__ import annotations

from cellar.functions import (
    date_prefix,
    date_to_epoch,
    day_bucket,
    example_text,
    fill_defaults,
    in_day_window,
    is_digits,
    local_date,
    shift_days,
    unwrap_list,
)

GROUPS = "array<array<struct<name:string,value:string>>>"


def _vw(spark, label, groups):
    df = spark.createDataFrame([(label, groups)], f"label int, groups {GROUPS}")
    return df.select(example_text("label", "groups").alias("vw")).first()["vw"]


def test_example_text_keeps_every_space(spark):
    ub = [("ub3b", "2"), ("ub7b", "5")]
    assert _vw(spark, 1, [ub, [("a", "10")], []]) == "1 | ub3b 2  | ub7b 5  | a 10  "
    assert _vw(spark, 1, [[], [], []]) == "1   "
    assert _vw(spark, 1, [[], [("i", "7 8")], []]) == "1  | i 7 8  "
    assert _vw(spark, 1, [[], []]) == "1  "
    assert _vw(spark, 1, [[("i", "")]]) == "1 | i  "
    assert _vw(spark, 0, []) == "0 "


def test_day_bucket_is_local_midnight(spark):
    df = spark.createDataFrame([(1442937599,), (1442937600,), (None,)], "ts long")
    got = [r[0] for r in df.select(day_bucket("ts", "Asia/Shanghai")).collect()]
    assert got == [1442851200, 1442937600, None]


def test_day_bucket_uses_true_midnight_across_daylight_saving(spark):
    # 2024-03-10 is the spring-forward day in New York; midnight is still 05:00 UTC.
    df = spark.createDataFrame([(1710086400,)], "ts long")
    assert df.select(day_bucket("ts", "America/New_York")).first()[0] == 1710046800


def test_day_functions_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1710086400,), (1709251199,)], "ts long")
    exprs = [day_bucket("ts", "Asia/Shanghai"), local_date("ts", "Asia/Shanghai"), shift_days("ts", -1, "Asia/Shanghai")]
    before = df.select(*exprs).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_date_to_epoch(spark):
    df = spark.createDataFrame([("2024-03-01",), ("not a day",)], "d string")
    got = [r[0] for r in df.select(date_to_epoch("d", "Asia/Shanghai")).collect()]
    assert got == [1709222400, None]


def test_shift_days_moves_local_days(spark):
    df = spark.createDataFrame([(1710086400,)], "ts long")
    # After the clocks move forward on 2024-03-10, the next local day starts at 04:00 UTC.
    assert df.select(shift_days(day_bucket("ts", "America/New_York"), 1, "America/New_York")).first()[0] == 1710129600


def test_unwrap_list(spark):
    df = spark.createDataFrame([("[7 8]",), ("[]",), ("[",), ("",), (None,), ("[丁丙]",)], "s string")
    got = [r[0] for r in df.select(unwrap_list("s")).collect()]
    assert got == ["7 8", "", "", "", None, "丁丙"]


def test_date_prefix_and_window(spark):
    rows = [("2024-03-05 10:11:12.0",), ("2024-03-15",), ("2024-03-21 23:59:59",), ("2024-03-22 00:00:00",),
            ("2024-03-1",), (None,), ("2024-03-2:",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(date_prefix("t").alias("p"), in_day_window("t", "2024-03-15", "2024-03-21").alias("w")).collect()
    assert [r["p"] for r in out][0] == "2024-03-05"
    assert [r["w"] for r in out] == [False, True, True, False, False, None, False]


def test_is_digits(spark):
    df = spark.createDataFrame([("123",), ("12a",), ("",), (None,), ("０１",)], "s string")
    assert [r[0] for r in df.select(is_digits("s")).collect()] == [True, False, False, False, False]


def test_fill_defaults_only_fills_nulls(spark):
    df = spark.createDataFrame([(None, None, "NULL", -1)], "a string, b bigint, c string, d bigint")
    assert fill_defaults(df).first() == ("", -1, "NULL", -1)
