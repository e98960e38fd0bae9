"""The name registry and message decoding, in batch and as a restartable stream."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cellar.sources.registry import FeatureRegistry, NameClashError, name_clashes
from cellar.streaming.messages import decode_messages, message_stream, quarantine_reason, start_sink

from duck_sql import multiset

DESCRIPTORS = "vwName string, description string, user string, date string"
MESSAGES = "topic string, topic_partition int, msg_offset bigint, msg_time timestamp, value string"


def test_register_rejects_used_and_empty_names(spark, scratch):
    reg = FeatureRegistry(spark, f"{scratch}/registry")
    first = spark.createDataFrame([("a", "x", "o", "2024-01-01"), ("A", "y", "o", None)], DESCRIPTORS)
    assert reg.register(first).count() == 0
    again = spark.createDataFrame([("a", "z", "o", "2024-02-01"), ("", "e", "o", None), (None, "n", None, None)], DESCRIPTORS)
    rejected = {(r["vwName"], r["reason"]) for r in reg.register(again).collect()}
    assert rejected == {("a", "already registered"), ("", "missing name"), (None, "missing name")}
    entries = {r["vwName"]: r["description"] for r in reg.entries().collect()}
    assert entries == {"a": "x", "A": "y"}
    with pytest.raises(NameClashError):
        reg.register(spark.createDataFrame([("A", "again", "o", None)], DESCRIPTORS), strict=True)


def test_one_of_several_rows_with_a_name_is_kept(spark, scratch):
    reg = FeatureRegistry(spark, f"{scratch}/registry")
    sub = spark.createDataFrame([("b", "2", "o", "d"), ("b", "1", "o", "d"), ("b ", "3", None, None)], DESCRIPTORS)
    rejected = reg.register(sub).collect()
    assert [(r["vwName"], r["reason"]) for r in rejected] == [("b", "duplicate in submission")]
    assert sorted(r["vwName"] for r in reg.entries().collect()) == ["b", "b "]


def test_list_features_shows_nulls_in_json(spark, scratch):
    reg = FeatureRegistry(spark, f"{scratch}/registry")
    reg.register(spark.createDataFrame([("ü", "d", None, "2024/01/02")], DESCRIPTORS))
    (row,) = reg.list_features().collect()
    assert json.loads(row["json"]) == {"vwName": "ü", "description": "d", "user": None, "date": "2024/01/02"}


def test_name_clashes_counts_rows(spark):
    df = spark.createDataFrame([("a", "1", None, None)] * 2 + [(None, None, None, None), ("", "", "", ""), ("b", "", "", "")], DESCRIPTORS)
    got = {(r["vwName"], r["rows"]) for r in name_clashes(df).collect()}
    assert got == {("a", 2), (None, 1), ("", 1)}


def _messages(spark, values):
    rows = [("rec_click", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_decode_splits_at_the_first_at_sign(spark):
    values = ['h@{"m":"a@b"}', '{"k":1}', '{"m":"a@b"}', "h@{bad", None, "p@ ", 'x@{"uid":"\\u7528\\u62371","sku":"7","ts":5,"slot":3}']
    out = decode_messages(_messages(spark, values)).orderBy("msg_offset").collect()
    assert [r["valid"] for r in out] == [True, True, False, False, False, False, True]
    assert (out[0]["prefix"], out[0]["body"]) == ("h", '{"m":"a@b"}')
    assert (out[1]["prefix"], out[1]["body"]) == (None, '{"k":1}')
    assert (out[4]["prefix"], out[4]["body"]) == (None, None)
    last = out[6]
    assert (last["uid"], last["sku"], last["ts"], last["slot"]) == ("用户1", None, 5, None)


def test_quarantine_reasons(spark):
    bad = quarantine_reason(_messages(spark, [None, "p@", "p@  ", "p@{bad", '{"ok":1}']))
    assert sorted((r["msg_offset"], r["reason"]) for r in bad.collect()) == [(0, "null"), (1, "empty"), (2, "empty"), (3, "malformed")]


def test_stream_restart_is_exactly_once(spark, scratch):
    src = f"{scratch}/landed"
    values = ['t@{"uid":"u%d","sku":%d,"ts":1,"slot":"s"}' % (i, i) for i in range(30)] + ["t@{bad"]
    batch = _messages(spark, values).withColumn("topic_partition", (F.col("msg_offset") % 3).cast("int"))
    batch.repartition(3, "topic_partition").write.parquet(f"{src}/part1")
    stream = message_stream(spark, source="parquet", path=f"{src}/*", options={"maxFilesPerTrigger": "1"})
    sink, ckpt = f"{scratch}/sink", f"{scratch}/checkpoint"
    first = start_sink(decode_messages(stream), sink, ckpt, available_now=True)
    first.awaitTermination()
    batch.write.parquet(f"{src}/part2")
    second = start_sink(decode_messages(message_stream(spark, source="parquet", path=f"{src}/*")), sink, ckpt, available_now=True)
    second.awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == 2 * len(values)
    expected = decode_messages(batch.unionByName(batch)).drop("msg_time")
    assert multiset(got.drop("msg_time").collect()) == multiset(expected.collect())


def test_only_whole_objects_are_valid_messages(spark):
    # Made-up payloads that come close to being one object.
    values = ['{"a":1,"uid":"x","uid":"y"}', '{"a":1},"end of message"] junk', '{"a":1}{"b":2}', ' {"a":[1]}\n', "[1]", '{"a":1},', '"{}"']
    out = decode_messages(_messages(spark, values)).orderBy("msg_offset").collect()
    assert [r["valid"] for r in out] == [True, False, False, True, False, False, False]
    assert out[0]["uid"] == "y"


def test_descriptor_files_are_judged_one_by_one(spark, scratch):
    files = {
        "a": '{\n  "vwName": "a",\n  "description": " as given ",\n  "date": "2024/02/09"\n}\n',
        "same": '{"vwName": "a",\n "description": " as given ", "user": "later"}',
        "broken": '{\n  "vwName": "b",\n  "descr',
        "two": '{"vwName": "c"}\n{"vwName": "d"}',
        "empty": " ",
        "unnamed": '{"vwName": "", "user": "x"}',
        "number": '{"vwName": 5}',
    }
    os.makedirs(f"{scratch}/in/more")
    for name, text in files.items():
        with open(f"{scratch}/in/more/{name}.json", "w", encoding="utf-8") as f:
            f.write(text)
    reg = FeatureRegistry(spark, f"{scratch}/registry")
    rejected = {r["file"].split("/")[-1][:-5]: r["reason"] for r in reg.register_files(f"{scratch}/in").collect()}
    unread = "not a JSON object"
    assert rejected.pop("same", None) or rejected.pop("a") == "duplicate in submission"
    assert rejected == {"broken": unread, "two": unread, "empty": unread, "unnamed": "missing name", "number": "missing name"}
    (entry,) = reg.entries().collect()
    assert (entry["vwName"], entry["description"]) == ("a", " as given ")
    assert len(reg.register_files(f"{scratch}/in").collect()) == len(files)
    assert reg.entries().count() == 1
