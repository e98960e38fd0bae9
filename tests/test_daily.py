"""The daily flow writes every table it promises, in order, and returns the day's examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellar.jobs import examples
from cellar.jobs.orders import read_purchase_counts
from cellar.sources.sinks import read_lines
from cellar.sources.store import FeatureStore


def test_daily_flow_outputs(spark, small_dir, scratch):
    root = f"{scratch}/daily"
    out = examples.daily_training_set(spark, small_dir, run_date="2024-03-21", out_dir=root)
    n = out.count()
    counts = read_purchase_counts(spark, f"{root}/purchase_counts")
    assert {(r["dt"], r["action"]) for r in counts.select("dt", "action").distinct().collect()} == {("2024-03-21", "buy")}
    written = FeatureStore(spark, f"{root}/store", zone="Asia/Shanghai").cells()
    names = {(r["kind"], r["name"]) for r in written.select("kind", "name").distinct().collect()}
    assert names <= {("cross", "A"), ("cross", "B")} | {("item", c) for c in "abcdefghij"}
    assert ("cross", "A") in names and ("item", "a") in names
    times = {r["kind"]: r["t"] for r in written.groupBy("kind").agg(F.max("written_at").alias("t")).collect()}
    assert times["cross"] < times["item"]
    lines = read_lines(spark, f"{root}/examples/dt=2024-03-21")
    assert lines.count() == n
    assert sorted(r["line"] for r in lines.collect()) == sorted(r["vw"] for r in out.collect())
