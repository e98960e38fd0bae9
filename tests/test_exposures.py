"""Exposures, what was known when they happened, and the predictor that learns from them."""

from __future__ import annotations

import datetime as dt
import json
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cellar.operators.asof import attach_known_groups
from cellar.plans.click_model import fit_click_model, predict_clicks
from cellar.plans.exposures import exposures, label_exposures
from cellar.sources.tables import FEATURE_CELLS, MESSAGES

T0 = 1710950400


def _time(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _message(topic, offset, **body):
    return (topic, 0, offset, None, "h@" + json.dumps(body))


def test_exposures_and_their_clicks(spark):
    week = 604800
    rows = [
        _message("rec_expose", 1, uid="a", skus=[7, "x", 7, 8.5, 9], ts=T0),
        _message("rec_expose", 2, uid="a", skus=7, ts=T0),
        _message("rec_expose", 3, uid=5, skus=[7], ts=T0),
        _message("rec_expose", 4, uid="b", skus=[7], ts=T0),
        _message("rec_expose", 5, uid="c", skus=[7], ts=T0),
        _message("rec_click", 1, uid="a", sku=7, ts=T0 + week),
        _message("rec_click", 2, uid="a", sku=9, ts=T0 - 1),
        _message("rec_click", 3, uid="b", sku=7, ts=T0 + week + 1),
        _message("rec_click", 4, uid="c", sku=7, ts=T0),
        _message("rec_click", 5, uid="c", sku=7, ts=T0 - 5),
    ]
    messages = spark.createDataFrame(rows + rows[:1], MESSAGES)
    got = label_exposures(exposures(messages), messages).collect()
    assert sorted((r["msg_offset"], r["pos"], r["sku"], r["label"]) for r in got) == [
        (1, 0, 7, 1), (1, 2, 7, 1), (1, 4, 9, 0), (4, 0, 7, 0), (5, 0, 7, 1),
    ]


def _made_up_cells(rng, n, latest):
    return [
        ("item", None, rng.choice([1, 2]), None, None, T0 + rng.randrange(-3, 3) * 40000, rng.choice("abA"), rng.choice(["1", "2", None]),
         _time(T0 + rng.randrange(-150000, latest) + rng.choice([0, 0.5])))
        for _ in range(n)
    ]


def test_known_groups_equal_a_search_through_all_cells(spark):
    rng = random.Random(5)
    cells = _made_up_cells(rng, 120, 150000)
    labels = [(i, rng.choice([1, 2, 3, None]), rng.choice([T0 + rng.randrange(-200000, 200000), None])) for i in range(200)]

    def known(item, ts):
        best = {}
        for _, _, own, _, _, feature_ts, name, value, written in cells:
            if own == item and value is not None and ts is not None and feature_ts <= ts and written <= _time(ts):
                best[name] = max(best.get(name, ()), (feature_ts, written, value))
        return [(name, best[name][2]) for name in sorted(best)]

    def found(cells):
        table = spark.createDataFrame(labels, "id int, item long, ts long")
        out = attach_known_groups(table, spark.createDataFrame(cells, FEATURE_CELLS), "item", "item", "ts", "known")
        return {r["id"]: [tuple(f) for f in r["known"]] for r in out.collect()}

    before = found(cells)
    assert before == {i: known(item, ts) for i, item, ts in labels}
    # Cells that are written after all labels change none of them.
    later = [(*c[:8], _time(T0 + 300000)) for c in _made_up_cells(rng, 60, 1)]
    assert found(cells + later) == before


def _examples(spark, rows):
    feature = "struct<name:string,value:string>"
    return spark.createDataFrame([(i, y, [item, user]) for i, (y, item, user) in enumerate(rows)], f"id int, label int, groups array<array<{feature}>>")


def test_the_predictor_equals_newtons_method(spark, scratch):
    rng = random.Random(2)
    rows = []
    for _ in range(150):
        a, b = rng.choice("123"), rng.choice(["1", "x"])
        rows.append((int(rng.random() < 0.2 + 0.5 * (a == "1")), [("a", a)] if rng.random() < 0.9 else [], [("a", b), ("b", b)]))
    names = sorted({(k, *f) for _, *groups in rows for k, g in enumerate(groups) for f in g})
    x = np.array([[1.0] + [(k, n, v) in {(i, *f) for i, g in enumerate(groups) for f in g} for k, n, v in names] for _, *groups in rows])
    y = np.array([r[0] for r in rows])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [0.01] * len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    examples = _examples(spark, rows)
    fit_click_model(examples, f"{scratch}/model")
    scored = predict_clicks(examples, PipelineModel.load(f"{scratch}/model")).orderBy("id").collect()
    assert np.allclose([r["probability"] for r in scored], 1 / (1 + np.exp(-x @ w)), atol=1e-5)
    assert np.mean([r["probability"] for r in scored]) == pytest.approx(y.mean(), abs=1e-6)


@pytest.mark.parametrize("label", [0, 1])
def test_equal_labels_are_certain(spark, scratch, label):
    spark.range(1).observe(Observation(), F.count("*")).collect()  # a session in use holds more than a new one
    examples = _examples(spark, [(label, [], []), (label, [("a", "1")], [])])
    assert {r["probability"] for r in predict_clicks(examples, fit_click_model(examples, f"{scratch}/model")).collect()} == {float(label)}


MANY_INPUTS = """
import sys
from pyspark.sql import functions as F
from cellar.plans.click_model import fit_click_model, predict_clicks
from cellar.session import build_session

spark = build_session("local[2]", **{
    "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.driver.maxResultSize": "300k"})
value = F.struct(F.lit("a").alias("name"), F.col("id").cast("string").alias("value"))
rows = spark.range(0, 40000, 1, 2).select(
    (F.col("id") % 4 == 0).cast("int").alias("label"), F.array(F.array(value), F.array(value)).alias("groups"))
scored = predict_clicks(rows, fit_click_model(rows, sys.argv[1]))
print("mean", scored.agg(F.avg("probability")).first()[0])
"""


def test_weights_stay_off_the_driver(scratch):
    """40000 inputs are more than the driver takes here."""
    run = subprocess.run(
        [sys.executable, "-c", MANY_INPUTS, f"{scratch}/model"],
        cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert float(run.stdout.split("mean")[1]) == pytest.approx(0.25, abs=1e-6)
