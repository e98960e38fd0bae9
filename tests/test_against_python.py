"""Column functions against plain Python implementations on random inputs."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from cellar.functions import day_bucket, example_text, local_date

GROUPS = "array<array<struct<name:string,value:string>>>"
ALPHABET = ["a", "B", "z", " ", "7", "é", "用", "|", ""]


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 4)))


def _group_text(group) -> str:
    return " ".join(f"| {n} {v} " for n, v in group)


def _render(label: int, groups) -> str:
    return f"{label} " + " ".join(_group_text(g) for g in groups)


def test_example_text_matches_python(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        groups = [[(_word(rng), _word(rng)) for _ in range(rng.randrange(0, 4))] for _ in range(rng.randrange(0, 5))]
        rows.append((i, rng.choice([0, 1, -1, 12]), groups))
    df = spark.createDataFrame(rows, f"id int, label int, groups {GROUPS}")
    got = {r["id"]: r["vw"] for r in df.select("id", example_text("label", "groups").alias("vw")).collect()}
    assert got == {i: _render(label, groups) for i, label, groups in rows}


def test_day_bucket_matches_zoneinfo(spark):
    rng = random.Random(5)
    stamps = [rng.randrange(946684800, 1893456000) for _ in range(2000)]  # 2000..2030
    zones = ["Asia/Shanghai", "America/New_York", "Europe/London", "Australia/Sydney"]
    df = spark.createDataFrame([(s,) for s in stamps], "ts long")
    for zone in zones:
        got = df.select("ts", day_bucket("ts", zone).alias("b"), local_date("ts", zone).alias("d")).collect()
        tz = ZoneInfo(zone)
        for r in got:
            day = dt.datetime.fromtimestamp(r["ts"], tz).date()
            midnight = int(dt.datetime.combine(day, dt.time(), tz).timestamp())
            assert (r["d"], r["b"]) == (day, midnight), (zone, r["ts"])
