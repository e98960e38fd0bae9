"""Catalog partitions and the produce runs that read them by name."""

from __future__ import annotations

import uuid
from cellar.plans.daily import produce_features
from cellar.sources.catalog import publish_partition
from cellar.sources.store import FeatureStore

ROWS = "user_id string, n long"


def _content(spark, table):
    return sorted(map(tuple, spark.sql(f"SELECT dt, user_id, n FROM {table}").collect()))


def test_a_published_partition_replaces_only_itself(spark, scratch):
    table = f"counts_{uuid.uuid4().hex}"

    def publish(day, rows):
        publish_partition(spark.createDataFrame(rows, ROWS), table, f"{scratch}/{table}", dt=day, action="it's")

    publish("2024-03-20", [("a", 1)])
    publish("2024-03-21", [("a", 2), ("b", 3)])
    assert _content(spark, table) == [("2024-03-20", "a", 1), ("2024-03-21", "a", 2), ("2024-03-21", "b", 3)]
    publish("2024-03-21", [("c", 4)])
    assert _content(spark, table) == [("2024-03-20", "a", 1), ("2024-03-21", "c", 4)]
    publish("2024-03-21", [])
    assert _content(spark, table) == [("2024-03-20", "a", 1)]
    # Also where the session overwrites dynamically, and with columns in another order.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish_partition(spark.createDataFrame([(5, "d")], "n long, user_id string").limit(0), table, dt="2024-03-20", action="it's")
        publish_partition(spark.createDataFrame([(5, "d")], "n long, user_id string"), table, dt="2024-03-22", action="it's")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert _content(spark, table) == [("2024-03-22", "d", 5)]


def test_repeated_column_names_keep_their_own_values(spark, scratch):
    target = FeatureStore(spark, f"{scratch}/store", zone="UTC")
    sql = "SELECT 7 AS x, 'first' AS x, 'second' AS X"
    produce_features(spark, target, "2024-03-21", sql, "item", '{"id": 0, "fIndex": {"a": 1, "b": 2}}')
    assert {(r["item_id"], r["name"], r["value"]) for r in target.latest().collect()} == {(7, "a", "first"), (7, "b", "second")}
