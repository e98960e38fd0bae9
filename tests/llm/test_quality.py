"""The compression classifier: accuracy on held-out labelled texts, and odd rows."""

from __future__ import annotations

from cellar.llm.quality import fit_classifier, score_quality
from cellar.llm.queries import document_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    scored = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    right = scored.predicted == scored.quality
    assert right[scored.quality == 1].mean() > 0.9
    assert right[scored.quality == 0].mean() > 0.8
    assert abs(scored.score.mean() - scored.quality.mean()) < 0.03


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 9), (2, "", 9), (3, "a b" * 50_000, 9), (3, "a b" * 50_000, 9), (None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    texts = spark.createDataFrame(
        [(1, "good"), (2, "good too"), (3, "!!! $$$"), (4, "### !!!"), (5, None)], "doc_id long, text string"
    )
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (1, None)], "doc_id long, label int")
    scored = score_quality(docs, fit_classifier(texts, labels.where("label = 1"))).collect()
    assert sorted(str(r.doc_id) for r in scored) == ["1", "2", "3", "3", "None"]
    assert {r.score for r in scored} == {0.5}
    scored = score_quality(docs, fit_classifier(texts, labels)).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
