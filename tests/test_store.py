"""The cell store: per-cell upsert, selection, write-time scans and compaction.

Store contents are checked against a plain Python model of the upsert rule.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellar.operators.cells import changed_since, kind_groups, latest_cells, ordered_feature_groups
from cellar.operators.lookups import attach_groups, item_lookup
from cellar.sources.store import FeatureStore

from duck_sql import multiset

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = 1710950400  # 2024-03-21 00:00 in Asia/Shanghai


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, feature_ts bigint, name string, value string")


def _current(store, kind="item"):
    return {
        (r["item_id"], r["feature_ts"], r["name"]): r["value"]
        for r in store.latest(kinds=[kind]).collect()
    }


def test_upsert_is_per_cell(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
    store.append(_items(spark, [(7, DAY, "a", "1"), (7, DAY, "b", "2")]), T0, kind="item")
    store.append(_items(spark, [(7, DAY, "b", "3"), (7, DAY, "c", "4")]), T0 + dt.timedelta(seconds=1), kind="item")
    assert _current(store) == {(7, DAY, "a"): "1", (7, DAY, "b"): "3", (7, DAY, "c"): "4"}


def test_repeated_upsert_changes_nothing(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    batch = _items(spark, [(1, DAY, "a", "x"), (2, DAY, "b", "y")])
    store.append(batch, T0, kind="item")
    once = _current(store)
    store.append(batch, T0 + dt.timedelta(seconds=5), kind="item")
    assert _current(store) == once


def test_ties_in_one_instant_go_to_the_greater_value(spark):
    cells = spark.createDataFrame(
        [("item", None, 1, None, None, DAY, "a", "10", T0), ("item", None, 1, None, None, DAY, "a", "9", T0),
         ("item", None, 1, None, None, DAY, "a", None, T0 + dt.timedelta(days=1))],
        "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
        "name string, value string, written_at timestamp",
    )
    (row,) = latest_cells(cells).collect()
    assert row["value"] == "9" and row["written_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_latest_cells_matches_a_python_model(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        kind = rng.choice(["item", "user", "cross"])
        rows.append((
            kind,
            rng.choice(["u1", "u2", "用户3", None]) if kind != "item" else rng.choice([None, "stray"]),
            rng.choice([1, 2, None]) if kind == "item" else None,
            rng.choice([1, 2]) if kind == "cross" else None,
            rng.choice([10, 11]) if kind == "cross" else None,
            rng.choice([DAY, DAY + 86400]),
            rng.choice(["a", "A", "b"]),
            rng.choice(["1", "2", "3", None]),
            T0 + dt.timedelta(seconds=rng.randrange(5)),
        ))
    df = spark.createDataFrame(
        rows,
        "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
        "name string, value string, written_at timestamp",
    )
    model = {}
    for kind, user, item, cate, attr, ts, name, value, at in rows:
        key_cols = {"item": (item,), "user": (user,), "cross": (user, cate, attr)}[kind]
        if value is None or any(c is None for c in key_cols):
            continue
        key = (kind, user if kind != "item" else None, item if kind == "item" else None,
               cate if kind == "cross" else None, attr if kind == "cross" else None, ts, name)
        best = model.get(key)
        if best is None or (at, value) > best:
            model[key] = (at, value)
    got = {tuple(r[:7]): (r["written_at"], r["value"]) for r in latest_cells(df).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in model.items()}


def test_selected_names_and_empty_groups(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
    store.append(_items(spark, [(7, DAY, "a", "1"), (7, DAY, "b", "2"), (7, DAY, "c", "3")]), T0, kind="item")
    keys = spark.createDataFrame([(7, DAY), (8, DAY), (7, DAY - 86400)], "item_id bigint, feature_ts bigint")
    lookup = [item_lookup("item_id", "features")]

    def read(names):
        out = attach_groups(keys, store.cells(), lookup, F.col("feature_ts"), names)
        return {(r["item_id"], r["feature_ts"]): [tuple(f) for f in r["features"]] for r in out.collect()}

    assert read(["a", "zzz"]) == {(7, DAY): [("a", "1")], (8, DAY): [], (7, DAY - 86400): []}
    assert read([]) == read(None)
    assert read(None)[(7, DAY)] == [("a", "1"), ("b", "2"), ("c", "3")]


def test_changed_since_uses_write_time_not_key_time(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    store.append(_items(spark, [(7, DAY, "a", "1"), (7, DAY, "b", "2")]), T0, kind="item")
    store.append(_items(spark, [(7, DAY - 10 * 86400, "b", "3"), (7, DAY, "c", "4")]), T0 + dt.timedelta(minutes=2), kind="item")
    names = {r["name"] for r in changed_since(store.cells(), T0 + dt.timedelta(minutes=1)).collect()}
    assert names == {"b", "c"}


def test_compaction_keeps_every_read(spark, scratch):
    base = spark.createDataFrame(
        [("item", None, 1, None, None, DAY, "a", "old", T0), ("item", None, 1, None, None, DAY, "a", "new", T0 + dt.timedelta(hours=1)),
         ("user", "u", None, None, None, DAY, "B", "1", T0), ("cross", "u", None, 2, 1, DAY, "A", "2", T0)],
        "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
        "name string, value string, written_at timestamp",
    )
    store = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai", base=base)
    store.append(_items(spark, [(1, DAY, "b", "x")]), T0 + dt.timedelta(hours=2), kind="item")
    before = multiset(ordered_feature_groups(store.cells()).collect())
    store.compact()
    assert store.base is None
    assert store.cells().count() == 4
    assert multiset(ordered_feature_groups(store.cells()).collect()) == before


def test_a_write_with_a_missing_key_fails(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    with pytest.raises(Exception):
        store.append(_items(spark, [(None, DAY, "a", "1")]), T0, kind="item")


def test_unicode_user_ids_round_trip(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    users = spark.createDataFrame([("用户1", DAY, "u3b", "2")], "user_id string, feature_ts bigint, name string, value string")
    store.append(users, T0, kind="user")
    groups = kind_groups(store.cells(), "user").collect()
    assert groups[0]["user_id"] == "用户1" and [tuple(f) for f in groups[0]["features"]] == [("u3b", "2")]


def test_groups_sort_names_by_code_point(spark):
    cells = spark.createDataFrame(
        [("item", None, 1, None, None, DAY, n, "v", T0) for n in ["a", "B", "ub3b", "A"]],
        "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, feature_ts bigint, "
        "name string, value string, written_at timestamp",
    )
    (row,) = ordered_feature_groups(cells).collect()
    assert [f["name"] for f in row["features"]] == ["A", "B", "a", "ub3b"]


def _days(spark, counts):
    """Cells of several days: as many items as ``counts`` says for each."""
    parts = [spark.range(n).select(F.col("id").alias("item_id"), F.lit(DAY + 86400 * i).alias("feature_ts")) for i, n in enumerate(counts)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.select("*", F.lit("a").alias("name"), F.sha2(F.col("item_id").cast("string"), 256).alias("value"))


def _files(store, day):
    cells = store.cells(kinds=["item"], first_day=day, last_day=day)
    return cells.select(F.input_file_name()).distinct().count()


def test_files_are_sized_by_their_data(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
        store.append(_days(spark, [200_000] + [5] * 20).repartition(20), kind="item")
        assert _files(store, "2024-03-21") > 8
        # Each of the 20 tasks has cells of all days; small days may share a task with the large one.
        assert sum(_files(store, f"2024-03-{d}") for d in range(22, 32)) <= 30
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_a_compaction_that_fails_leaves_the_store_as_it_was(spark, scratch, monkeypatch):
    store = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
    for value in "123":
        store.append(_items(spark, [(7, DAY, "a", value), (8, DAY + 86400, "b", value)]), kind="item")
    write = FeatureStore._write

    def broken(self, cells, folder):
        write(self, cells.limit(1), folder)
        write(self, cells.select(*[F.raise_error(F.lit("disk full")).alias(c) if c == "value" else c for c in cells.columns]), folder)

    monkeypatch.setattr(FeatureStore, "_write", broken)
    with pytest.raises(Exception, match="disk full"):
        store.compact()
    monkeypatch.undo()
    current = {(7, DAY, "a"): "3", (8, DAY + 86400, "b"): "3"}
    assert _current(store) == current and store.cells().count() == 6
    earlier = store.cells()
    store.compact()
    # Another reader finds the new folder; reads that began before go on with the old one.
    other = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
    assert _current(other) == current and other.cells().count() == 2 and earlier.count() == 6
    other.append(_items(spark, [(7, DAY, "a", "4")]), kind="item")
    assert _current(store)[7, DAY, "a"] == "4"


def test_a_write_finds_the_latest_time_without_reading_cells(spark, scratch, monkeypatch):
    store = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    ahead = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    store.append(_items(spark, [(1, DAY, "a", "x")]), ahead, kind="item")
    with monkeypatch.context() as patched:
        patched.setattr(FeatureStore, "cells", None)
        assert store.append(_items(spark, [(1, DAY, "a", "b")]), kind="item") > ahead
    assert _current(store) == {(1, DAY, "a"): "b"}
