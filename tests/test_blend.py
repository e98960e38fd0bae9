"""Request blending: arms, blend arithmetic and per-request ranks against brute force."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cellar.streaming.blend import assign_arm, blend_requests, start_blend, store_affinity_predictor
from cellar.streaming.messages import decode_messages

MESSAGES = "topic string, topic_partition int, msg_offset bigint, msg_time timestamp, value string"
CELLS = (
    "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
    "name string, value string, written_at timestamp"
)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = 1710950400  # 2024-03-21 00:00 in Asia/Shanghai


def _requests(spark):
    # Made-up recommendation requests for the test.
    reqs = [
        {"uid": "u1", "ts": DAY + 100, "slot": "home_feed", "ab": "B", "cands": [11, 12, 13], "scores": [0.9, 0.5, 0.1]},
        {"uid": "u1", "ts": DAY + 200, "slot": "home_feed", "ab": "A", "cands": [13, 11], "scores": [0.2, 0.8]},
        {"uid": "u2", "ts": DAY + 300, "slot": "cart", "ab": "B", "cands": [11, 14], "scores": [0.3]},
    ]
    rows = [("rec_request", 0, i, None, "p|rec_request@" + json.dumps(r)) for i, r in enumerate(reqs)]
    rows.append(("rec_click", 0, 9, None, 'p@{"uid":"u1","sku":11,"ts":1,"slot":"x"}'))
    return spark.createDataFrame(rows, MESSAGES), reqs


def _cells(spark):
    return spark.createDataFrame(
        [("cross", "u1", None, 2, 13, DAY, "ub7b", "3", T0), ("cross", "u1", None, 2, 12, DAY, "ub7b", "1", T0),
         ("cross", "u1", None, 2, 11, DAY - 86400, "ub7b", "9", T0), ("cross", "u2", None, 1, 14, DAY, "ub7b", "5", T0)],
        CELLS,
    )


def _brute_force(reqs, weight):
    affinity = {("u1", 13): 3.0, ("u1", 12): 1.0}
    out = {}
    for i, r in enumerate(reqs):
        scores = r["scores"] + [None] * (len(r["cands"]) - len(r["scores"]))
        rows = []
        for pos, (cand, score) in enumerate(zip(r["cands"], scores)):
            count = affinity.get((r["uid"], cand), 0.0)
            pred = count / (1 + count)
            blended = (1 - weight) * (score or 0.0) + weight * pred if r["ab"] == "B" else score
            rows.append((pos, cand, blended))
        order = sorted(rows, key=lambda x: (-x[2], x[0])) if r["ab"] == "B" else rows
        for rank, (pos, cand, blended) in enumerate(order, 1):
            out[(i, cand)] = (rank, None if blended is None else round(blended, 9))
    return out


def test_blend_matches_brute_force(spark):
    messages, reqs = _requests(spark)
    predictor = store_affinity_predictor(_cells(spark), "Asia/Shanghai")
    got = blend_requests(decode_messages(messages), predictor, weight=0.5).collect()
    assert {(r["msg_offset"], r["cand"]): (r["rank"], None if r["blended"] is None else round(r["blended"], 9)) for r in got} == _brute_force(reqs, 0.5)
    assert {r["arm"] for r in got if r["msg_offset"] == 1} == {"A"}
    assert all(r["predicted"] is None for r in got if r["arm"] == "A")


def test_hash_split_sends_the_ratio_to_b(spark):
    users = spark.range(20000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("uid"))
    share = users.select(assign_arm(F.col("uid"), F.lit(None).cast("string"), 0.2).alias("arm")).where("arm = 'B'").count() / 20000
    assert 0.18 < share < 0.22


def test_streamed_blend_equals_batch(spark, scratch):
    messages, _ = _requests(spark)
    messages.write.parquet(f"{scratch}/landed")
    predictor = store_affinity_predictor(_cells(spark), "Asia/Shanghai")
    stream = spark.readStream.schema(MESSAGES).parquet(f"{scratch}/landed")
    q = start_blend(stream, predictor, f"{scratch}/sink", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/sink").drop("batch_id")
    batch = blend_requests(decode_messages(messages), predictor)
    assert sorted(map(tuple, streamed.select(*batch.columns).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_redelivered_requests_are_blended_once(spark):
    messages, reqs = _requests(spark)
    twice = messages.unionByName(messages)
    predictor = store_affinity_predictor(_cells(spark), "Asia/Shanghai")
    once = blend_requests(decode_messages(messages), predictor).collect()
    again = blend_requests(decode_messages(twice), predictor).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, once), key=repr)
