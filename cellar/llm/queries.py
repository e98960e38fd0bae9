"""The text operators applied to whole tables of a data folder.

Every query takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``. Texts,
spans and token ids are reduced to digests and counts here, so that results stay small and
two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import (
    bpe,
    clusters,
    copies,
    decontaminate,
    language,
    merkle,
    minhash,
    quality,
    scoring,
    secrets,
    sharding,
    similar,
    warc,
)
from cellar.session import new_work_dir
from cellar.sources.tables import read_table


def fold(column: str, folds: int) -> Column:
    """The fold, from 0 to ``folds - 1``, that a row's id puts it into."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    ranks = bpe.rank_file()
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Place all documents in shards by their id."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards)
    return placed.withColumn("law", F.lit("key"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, by text, declared language and source."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_languages(docs, declared_column="lang", host_column="source")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all pages, by text, declared markup language, address suffix and host."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z_-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"(?i)^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"),
        F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ").alias("text"),
    )
    found = language.identify_languages(
        pages, "page_id", declared_column="declared", host_column="host"
    )
    return found.withColumnRenamed("doc_id", "page_id")


def page_archives(spark: SparkSession, data_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, date)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(\d+)>", 1).cast("long")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "problem",
    )


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that documents have."""
    docs = read_table(spark, data_dir, "documents")
    return decontaminate.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts, and spans as ``kind:start:end``."""
    known = [name for name, *_ in secrets.PATTERNS]

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(listed(of(*known)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar.link_similar(read_table(spark, data_dir, "documents"), shingle=4, percent=85)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a language model that has learned from four folds of five."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 1
    scored = scoring.score_documents(docs, ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all documents with their group of equal texts."""
    return copies.group_copies(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a classifier that has learned from two folds of three."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.fit_classifier(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all vectors of 64 components around 40 centroids."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return minhash.link_near_copies(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove all documents against the manifest, one fold of five in a lower-cased version that
    the manifest has to tell from the original."""
    lowered = F.translate("text", copies.UPPER, copies.UPPER.lower())
    altered = F.when(fold("doc_id", 5) == 0, lowered).otherwise(F.col("text"))
    return merkle.prove_rows(read_table(spark, data_dir, "documents"), altered={"text": altered})
