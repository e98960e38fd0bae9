"""Laws that hold on any input: counts, rollup totals and horizon nesting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellar.jobs import examples, orders
from cellar.jobs.common import Tables
from cellar.operators.aggregates import user_brand_counts, user_item_counts
from cellar.operators.filters import click_labels, known_users
from cellar.plans.purchases import brand_sums, purchase_counts, user_item_affinity


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_one_example_per_label(spark, data_dir):
    t = Tables(spark, data_dir)
    labels = known_users(click_labels(t.page_view, "2024-03-21")).count()
    assert examples.homepage_examples_all_kinds(spark, data_dir).count() == labels
    assert examples.homepage_examples(spark, data_dir).count() == click_labels(t.page_view, "2024-03-21").count()


def test_purchase_horizons_nest(spark, data_dir):
    t = Tables(spark, data_dir)
    pc = purchase_counts(t.order_header, t.order_line, t.item_history, "2024-03-21")
    assert pc.where(F.col("three_days") > F.col("seven_days")).count() == 0
    tc = orders.trailing_counts(spark, data_dir)
    assert tc.where((F.col("c1") > F.col("c3")) | (F.col("c3") > F.col("c7")) | (F.col("c7") > F.col("c14"))).count() == 0


def test_rollups_keep_totals(spark, data_dir):
    t = Tables(spark, data_dir)
    pc = purchase_counts(t.order_header, t.order_line, t.item_history, "2024-03-21")
    def totals(df):
        return tuple(df.agg(F.sum("three_days"), F.sum("seven_days")).first())

    assert totals(user_brand_counts(pc)) == totals(user_item_counts(pc)) == totals(pc)
    known = pc.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    affinity = user_item_affinity(pc, "2024-03-21", "Asia/Shanghai")
    three = affinity.where("name = 'ub3b'").agg(F.sum(F.col("value").cast("long"))).first()[0] or 0
    assert three == (known.agg(F.sum("three_days")).first()[0] or 0)
    assert brand_sums(pc).where(F.col("three_days") > F.col("seven_days")).count() == 0
