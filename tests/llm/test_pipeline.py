"""The whole pipeline on a small folder: each stage's decisions take effect."""

from __future__ import annotations

from corpus_pipeline import STAGES, run

from cellar.llm.bpe import decode_documents, rank_file


def test_stages_keep_columns_and_decide(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    some = {r.doc_id: r for r in docs.where("doc_id < 20").collect()}
    text = some[1].text
    extra = [(1001, text.upper()), (1002, text + " and one more line of words"), (1003, "?!"), (1004, None)]
    added = spark.createDataFrame([(i, t, "en", "src1", 0) for i, t in extra], docs.schema)
    rows = docs.where("doc_id < 20").union(added)
    kept = [{r.doc_id for r in rows.collect()}]
    for _, stage in STAGES[:-1]:
        after = stage(spark, rows, small_dir)
        assert after.columns == docs.columns
        rows = after
        kept.append({r.doc_id for r in rows.collect()})
    assert kept[0] - kept[1] == {1003, 1004}
    assert 1 in kept[1] - kept[2] and 1001 in kept[2]  # the copy with the largest id stays
    assert {1001, 1002} & kept[3] == {1001}


def test_rejected_rows_leave_others_with_their_id(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    texts = [r.text for r in docs.where("doc_id < 2").orderBy("doc_id").collect()]
    languages, items = STAGES[0][1], STAGES[3][1]
    # Made-up rows without an id or with the same one; the first of each pair is rejected.
    for stage, bad in ((languages, None), (items, item)):
        rows = [(None, bad), (None, texts[0]), (5000, bad), (5000, texts[1])]
        added = spark.createDataFrame([(i, t, "en", "src1", 0) for i, t in rows], docs.schema)
        left = stage(spark, docs.where("doc_id between 2 and 30").union(added), small_dir)
        assert {(r.doc_id, r.text) for r in left.where("doc_id is null or doc_id = 5000").collect()} == {rows[1], rows[3]}


def test_run(spark, small_dir):
    ranks = rank_file()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    result = decode_documents(run(spark, small_dir), ranks).collect()
    assert 0.5 * len(docs) < len(result) < len(docs)
    assert all(r.text == docs[r.doc_id] for r in result)
