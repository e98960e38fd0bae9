"""Purchase counts against a direct Python reading of the rules, on random dirty tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from cellar.plans.purchases import purchase_counts, purchase_counts_by_day

HEADER = "order_id string, buyer_pin string, order_start_time string, dp string, yn int"
LINE = "order_id bigint, sku_id bigint, sku_num int, create_time string, dp string, yn int"
ITEMS = (
    "id string, categoryid string, brandid string, skuprice bigint, skumarketprice bigint, "
    "length bigint, wide bigint, high bigint, weight bigint, shopcategories string, "
    "stocknum bigint, orgcode bigint, start_date string, end_date string, dp string"
)


def _time(rng: random.Random) -> str | None:
    day = dt.date(2024, 3, 10) + dt.timedelta(days=rng.randrange(0, 16))
    return rng.choice([
        f"{day} 10:00:00", f"{day} 23:59:59.0", day.isoformat(), f"{day} 08:00:00", f"{day} 12:30:00",
        f"{day} 18:00:00.0", None, f"{day.isoformat()[:9]}", "2024-03-2:",
    ])


def _tables(rng: random.Random):
    headers, lines, items = [], [], []
    for o in range(500):
        row = (str(o), rng.choice(["u1", "u2", None, "用户", "x@y"]), _time(rng), rng.choice(["ACTIVE", "ACTIVE", "HISTORY"]),
               rng.choice([0, 0, 1]))
        headers += [row] * rng.choice([1, 1, 2])
        for _ in range(rng.randrange(1, 4)):
            lines.append((rng.choice([o, o, o, None, 999]), rng.choice([1, 2, 7, 7, None]), 1, _time(rng),
                          rng.choice(["ACTIVE", "ACTIVE", "HISTORY"]), rng.choice([0, 0, 1])))
    for sku in ["1", "2", "7", "007", ""]:
        items.append((sku, "c", "b", 1, 1, 1, 1, 1, 1, "[1 2]", 0, 5, "2020-01-01", "9999-12-31", "ACTIVE"))
        for _ in range(rng.choice([1, 2])):
            items.append((sku, rng.choice(["c", "c", "c", "", None, "NULL"]), rng.choice(["b", "b", "b", "", None]),
                          1, 1, 1, 1, 1, 1, rng.choice(["[1 2]", "[1 2]", "[3]", "[]", "", None]), 0,
                          rng.choice([5, 5, -1, None]), "2020-01-01", "9999-12-31",
                          rng.choice(["ACTIVE", "ACTIVE", "ACTIVE", "HISTORY"])))
    return headers, lines, items


def _brute_force(headers, lines, items, day: dt.date):
    lo, hi, lo3 = (day - dt.timedelta(days=6)).isoformat(), day.isoformat(), (day - dt.timedelta(days=2)).isoformat()

    def in_window(t, a=lo):
        return t is not None and a <= t[:10] <= hi

    live_h = [h for h in headers if h[3] == "ACTIVE" and h[4] == 0 and in_window(h[2])]
    live_l = [ln for ln in lines if ln[4] == "ACTIVE" and ln[5] == 0 and in_window(ln[3])]
    good_i = [i for i in items if i[14] == "ACTIVE" and i[1] not in (None, "") and i[2] not in (None, "")
              and i[9] not in (None, "", "[]") and i[11] is not None]
    out = Counter()
    three = Counter()
    for h in live_h:
        for ln in live_l:
            if ln[0] is None or h[0] != str(ln[0]):
                continue
            for i in good_i:
                if ln[1] is None or str(ln[1]) != i[0]:
                    continue
                key = (h[1], i[0], i[1], i[2], i[9], i[11])
                out[key] += 1
                three[key] += 1 if in_window(h[2], lo3) else 0
    return Counter({k + (three[k], n): 1 for k, n in out.items()})


def test_purchase_counts_follow_the_rules(spark):
    rng = random.Random(3)
    headers, lines, items = _tables(rng)
    h = spark.createDataFrame(headers, HEADER)
    ln = spark.createDataFrame(lines, LINE)
    it = spark.createDataFrame(items, ITEMS)
    days = [dt.date(2024, 3, 12) + dt.timedelta(days=i) for i in range(10)]
    assert sum(len(_brute_force(headers, lines, items, d)) for d in days) > 20
    ranged = Counter()
    for r in purchase_counts_by_day(h, ln, it, days[0], days[-1]).collect():
        ranged[(r["dt"],) + tuple(r[:8])] += 1
    for day in days:
        want = _brute_force(headers, lines, items, day)
        got = Counter(tuple(r) for r in purchase_counts(h, ln, it, day).collect())
        assert got == want, day
        assert Counter({k[1:]: v for k, v in ranged.items() if k[0] == day.isoformat()}) == want, day
