"""Exact duplicates: rows whose whole texts are equal but for the case of A-Z.

Equal texts are combined in three steps, each of which compares whole texts and not only
their digests: every task first merges what it has read, the merged rows then meet in
groups of (digest, salt), so that a text held by a large part of all rows is spread over
many tasks, and the few winners of the salts meet at last by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import broadcast_if_small, shared_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def group_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16
) -> DataFrame:
    """Label every document with its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the largest id of a group
    stays. ``group_size`` counts rows. Rows that repeat both id and text come out once;
    null ids lose against all others; a null text equals an empty one.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), folded(F.col(text_column)).alias("content")
    ).withColumn("text_sha256", F.sha2("content", 256))
    merged = (
        rows.groupBy("text_sha256", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("text_sha256", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    # Documents find their group by digest; two texts under one digest would mislabel
    # them, so that case, never yet seen for SHA-256, stops the job.
    groups = (
        merged.groupBy("text_sha256")
        .agg(
            F.count("*").alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        .select(
            "text_sha256",
            "keep_id",
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")))
            .alias("group_size"),
        )
    )
    return (
        rows.select("doc_id", "text_sha256")
        .distinct()
        .join(groups, "text_sha256")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns as they were.

    A text whose digest occurs once has no copy, so its row stays where it is. Only rows with a
    repeated digest are compared by :func:`group_copies`.
    """
    rows = docs.withColumn("_digest", F.sha2(folded(docs[text_column]), 256))
    repeated = rows.groupBy("_digest").count().where("count > 1").select("_digest")
    repeated = broadcast_if_small(shared_table(repeated, "repeated"))
    alone, copied = (rows.join(repeated, "_digest", how) for how in ("left_anti", "left_semi"))
    copied = shared_table(copied, "copied")
    kept = group_copies(copied, id_column, text_column).where("kept")
    kept = kept.select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_digest"))
    same = copied[id_column].eqNullSafe(kept["_keep_id"]) & (copied["_digest"] == kept["_keep_digest"])
    left = copied.join(kept, same, "left_semi").dropDuplicates([id_column, "_digest"])
    return alone.unionByName(left).select(docs.columns)
