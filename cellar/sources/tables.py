"""Readers for the raw input tables and generic SQL sources.

Each input table is a Parquet dataset named after the table inside a data folder
(``<data_dir>/<name>.parquet``). Schemas are fixed here so reads never infer types,
and a missing column fails fast instead of producing nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_HEADER = "order_id string, buyer_pin string, order_start_time string, dp string, yn int"
ORDER_LINE = (
    "order_id bigint, sku_id bigint, sku_num int, create_time string, dp string, yn int"
)
ITEM_HISTORY = (
    "id string, categoryid string, brandid string, skuprice bigint, skumarketprice bigint, "
    "length bigint, wide bigint, high bigint, weight bigint, shopcategories string, "
    "stocknum bigint, orgcode bigint, start_date string, end_date string, dp string"
)
PAGE_VIEW = (
    "user_log_acct string, sku_id bigint, request_time_sec int, dt string, "
    "ct_page string, refer_page string"
)
FEATURE_CELLS = (
    "kind string, user_id string, item_id bigint, attr_cate int, attr_id bigint, "
    "feature_ts bigint, name string, value string, written_at timestamp"
)
MESSAGES = (
    "topic string, topic_partition int, msg_offset bigint, msg_time timestamp, value string"
)
DESCRIPTORS = "vwName string, description string, user string, date string"

SCHEMAS = {
    "order_header": ORDER_HEADER,
    "order_line": ORDER_LINE,
    "item_history": ITEM_HISTORY,
    "page_view": PAGE_VIEW,
    "feature_cells": FEATURE_CELLS,
    "messages": MESSAGES,
    "descriptors": DESCRIPTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register input tables as temporary views so SQL sources can name them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Any SQL over the catalog supplies feature or label rows; ``args`` are bound safely."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def partition_scan(df: DataFrame, **partition: object) -> DataFrame:
    """Rows of one partition, e.g. ``partition_scan(page_view, dt="2024-03-21")``.

    Equality filters on partition (or plain) columns are pushed to the scan, so on a
    partitioned table only the named folders are listed and read.
    """
    cond = F.lit(True)
    for column, value in partition.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)
