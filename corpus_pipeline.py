"""The steps from raw documents to token ids, each a stage of its own.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the
columns they came with; the last returns their token ids. :func:`run` writes what a stage
keeps to the cluster's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe
from cellar.llm.copies import drop_copies
from cellar.llm.decontaminate import drop_contaminated
from cellar.llm.language import identify_languages
from cellar.llm.similar import drop_similar
from cellar.llm.support import row_key, shared_table
from cellar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose text isn't in any known language, empty ones included. Each
    row is judged by its own values, also where ids are null or repeated."""
    rows = docs.withColumn("_row", row_key("text", "doc_id", "lang", "source"))
    found = identify_languages(rows, "_row", declared_column="lang", host_column="source")
    rejected = found.where(~F.col("accepted")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that have a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every document, for training."""
    return bpe.encode_documents(docs, bpe.rank_file())


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("benchmark items", keep_uncontaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
