"""Inputs at the edges: repeated column names, many rejections, late write times, odd messages."""

from __future__ import annotations

import datetime as dt

import pytest

from cellar.operators.mapping import label_keys, user_features
from cellar.sources.registry import DESCRIPTORS, FeatureRegistry, NameClashError
from cellar.sources.store import FeatureStore
from cellar.streaming.messages import decode_messages


def test_positions_name_columns_whatever_their_names(spark):
    labels = spark.sql("SELECT 'u1' user_id, '7' item_id, 1711000000 ts, 7 label, 1 clicked")
    mapping = {"user": 0, "item": 1, "timestamp": 2, "label": 4, "attrmap": {"1": 1}}
    row = label_keys(labels, mapping, "UTC").select("user_id", "item_id", "label", "attr_id").first()
    assert tuple(row) == ("u1", 7, 1, 7)
    twice = spark.sql("SELECT 'u1' a, 5 n, 6 n")
    row = user_features(twice, "2024-03-21", 0, {"first": 1, "second": 2}, "UTC").first()
    assert [(f.name, f.value) for f in row.features] == [("first", "5"), ("second", "6")]


def test_every_rejection_is_reported(spark, scratch):
    registry = FeatureRegistry(spark, f"{scratch}/registry")
    rows = [(f"name{i}", "d", "o", None) for i in range(60)]
    registry.register(spark.createDataFrame(rows, DESCRIPTORS))
    with pytest.raises(NameClashError, match="60 descriptors"):
        registry.register(spark.createDataFrame(rows, DESCRIPTORS), strict=True)
    assert {r.vwName for r in registry.rejections().collect()} == {r[0] for r in rows}


def test_a_write_wins_over_cells_dated_ahead_of_the_clock(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store")
    cell = spark.sql("SELECT 1L item_id, 1711000000L feature_ts, 'a' name, 'old' value")
    store.append(cell, dt.datetime(2090, 1, 1, tzinfo=dt.timezone.utc), kind="item")
    store.append(cell.selectExpr("item_id", "feature_ts", "name", "'new' value"), kind="item")
    assert [r.value for r in store.latest().collect()] == ["new"]


def test_a_message_body_is_one_object(spark):
    # Bodies made up for the test.
    good = ['{"uid":"u"}', ' {"uid":"u"} ', "{}"]
    bad = ['{"a":1}}', '{"a":1} junk }', '{"a":1},{"b":2}', '{"a":1}{"b":2}', "[1]", '"x"', "", " ", "1", '{"a":']
    bad += ['{"a":1},"end of message"', '{"a":1}]', "null"]
    rows = spark.createDataFrame([(f"t host rec_click@{b}",) for b in good + bad], "value string")
    valid = {r.value.partition("@")[2]: r.valid for r in decode_messages(rows).collect()}
    assert valid == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}
