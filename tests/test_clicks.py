"""Click counts from a stream that is cut in several ways, stopped, and delivers messages again."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np

from cellar.sources.store import FeatureStore
from cellar.sources.tables import MESSAGES
from cellar.streaming.clicks import add_offsets, start_click_features
from cellar.streaming.messages import message_stream

MIDNIGHT = 1710950400  # 2024-03-21 in Asia/Shanghai


def _made_up_clicks(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = []
    for i in range(n):
        body = {"uid": rng.choice(["a", "A", "用户", "", None]), "sku": rng.choice([1, 2**60 + 1, None, "1"]), "ts": MIDNIGHT + rng.randrange(-2, 2) * 43200}
        text = "h@" + json.dumps(body) if i % 9 else "h@{broken"
        rows.append(("rec_click", i % 2, i // 2, None, text))
    return rows


def _expected(rows: list[tuple]) -> dict:
    counts: Counter = Counter()
    for _, _, _, _, text in set(rows):
        if text.endswith("}"):
            body = json.loads(text[2:])
            day = MIDNIGHT if body["ts"] >= MIDNIGHT else MIDNIGHT - 86400
            if body["uid"]:
                counts["user", body["uid"], None, day] += 1
            if isinstance(body["sku"], int):
                counts["item", None, body["sku"], day] += 1
    return {k: str(n) for k, n in counts.items()}


def test_counts_dont_depend_on_cuts_restarts_or_copies(spark, scratch):
    rows = _made_up_clicks(80)
    # Landed files for each run of the stream; the last one brings copies of the first messages.
    runs = [[rows[:30], rows[20:50]], [rows[40:] + rows[:10], rows[5:15]]]
    for cut in ("1", "100"):
        store = FeatureStore(spark, f"{scratch}/store-{cut}", zone="Asia/Shanghai")
        landed = f"{scratch}/landed-{cut}"
        for files in runs:
            for part in files:
                spark.createDataFrame(part, MESSAGES).coalesce(1).write.mode("append").parquet(landed)
            stream = message_stream(spark, source="parquet", path=landed, options={"maxFilesPerTrigger": cut})
            start_click_features(stream, store, f"{scratch}/work-{cut}", available_now=True)
        got = {(r["kind"], r["user_id"], r["item_id"], r["feature_ts"]): r["value"] for r in store.latest().collect()}
        assert got == _expected(rows)


def test_offsets_merge_into_ranges():
    rng = np.random.default_rng(3)
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for _ in range(60):
        offsets = rng.permutation(200)[: rng.integers(0, 12)]
        ranges, new = add_offsets(ranges, offsets)
        assert new.tolist() == [o not in seen for o in offsets.tolist()]
        seen |= set(offsets.tolist())
        assert [o for a, b in ranges.tolist() for o in range(a, b + 1)] == sorted(seen)
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()
