"""Plan checks: filters reach the scans, store folders are pruned, no Python or
cartesian products in the plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from cellar.jobs import examples
from cellar.jobs.common import Tables
from cellar.plans.examples import homepage_examples
from cellar.sources.store import FeatureStore

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _assert_jvm_only(text: str) -> None:
    for op in FORBIDDEN:
        assert op not in text, op


def test_lookup_pushes_kind_and_key_time_range_to_the_store_scan(spark, small_dir):
    text = plan_text(examples.attach_item_features(spark, small_dir))
    _assert_jvm_only(text)
    store_scan = [b for b in text.split("\n\n") if "feature_cells" in b and "Scan parquet" in b][0]
    assert "EqualTo(kind,item)" in store_scan
    assert "GreaterThanOrEqual(feature_ts," in store_scan and "LessThanOrEqual(feature_ts," in store_scan
    assert "user_id" not in store_scan.split("ReadSchema")[1]


def test_label_filters_reach_the_click_log_scan(spark, small_dir):
    text = plan_text(examples.click_labels(spark, small_dir))
    assert "EqualTo(dt,2024-03-21)" in text and "In(ct_page, [GoodsInfo,detail])" in text


def test_purchase_counts_push_status_and_time_range(spark, small_dir):
    t = Tables(spark, small_dir)
    from cellar.plans.purchases import purchase_counts

    text = plan_text(purchase_counts(t.order_header, t.order_line, t.item_history, "2024-03-21"))
    _assert_jvm_only(text)
    assert "EqualTo(dp,ACTIVE)" in text and "EqualTo(yn,0)" in text
    assert "GreaterThanOrEqual(order_start_time,2024-03-15)" in text
    assert "LessThan(create_time,2024-03-22)" in text


def test_store_reads_prune_kind_and_day_folders(spark, scratch):
    fs = FeatureStore(spark, f"{scratch}/store", zone="Asia/Shanghai")
    cells = spark.createDataFrame(
        [(1, 1710950400 + d * 86400, "a", "x") for d in range(3)], "item_id bigint, feature_ts bigint, name string, value string"
    )
    fs.append(cells, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), kind="item")
    views = spark.createDataFrame(
        [("u", 1, 1710950400 + 3600, "2024-03-21", "detail", "home")],
        "user_log_acct string, sku_id bigint, request_time_sec int, dt string, ct_page string, refer_page string",
    )
    out = homepage_examples(views, fs, "2024-03-21", "Asia/Shanghai")
    text = plan_text(out)
    assert "PartitionFilters: [isnotnull(kind" in text and "(dt#" in text
    assert [r["vw"] for r in out.collect()] == ["1 | a x "]


def test_adaptive_execution_splits_a_hot_item(spark):
    from pyspark.sql import functions as F

    from cellar.operators.lookups import attach_groups, item_lookup

    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        day = 1710950400
        # A third of the labels name one item.
        labels = spark.range(60000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("sku"),
            (F.lit(day) + (F.col("id") % 2) * 86400).alias("ts"),
        )
        cells = spark.range(500).select(
            F.lit("item").alias("kind"), F.lit(None).cast("string").alias("user_id"), F.col("id").alias("item_id"),
            F.lit(None).cast("int").alias("attr_cate"), F.lit(None).cast("long").alias("attr_id"),
            F.lit(day).cast("long").alias("feature_ts"), F.lit("a").alias("name"),
            F.col("id").cast("string").alias("value"), F.current_timestamp().alias("written_at"),
        )
        out = attach_groups(labels, cells, [item_lookup("sku", "g")], F.col("ts"))
        rows = out.collect()
        assert len(rows) == 60000
        assert "SortMergeJoin(skew=true)" in plan_text(out)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_store_scan_can_take_a_runtime_filter_from_the_labels(spark, small_dir):
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    old = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        t = Tables(spark, small_dir)
        text = plan_text(homepage_examples(t.page_view, t.feature_cells, "2024-03-21", "Asia/Shanghai"))
        assert "might_contain" in text
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
