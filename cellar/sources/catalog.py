"""Catalog tables that SQL reads by name, published one partition at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def publish_partition(df: DataFrame, table: str, location: str | None = None, **partition: str) -> None:
    """Make ``df`` the content of one partition of the catalog table ``table``.

    All other partitions stay as they are, and an empty ``df`` clears this one. A table that doesn't
    exist is created as Parquet, partitioned by the names in ``partition`` and stored at
    ``location`` (by default in the warehouse). Columns go by name. The partition's files are sized
    by their data: small ones are merged, and a large partition is written by many tasks.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        empty = df.limit(0).withColumns({c: F.lit(v) for c, v in partition.items()})
        writer = empty.write.format("parquet").partitionBy(*partition)
        (writer.option("path", location) if location else writer).saveAsTable(table)
    columns = [c for c in spark.table(table).columns if c not in partition]
    spec = ", ".join(f"`{c}` = {_text(v)}" for c, v in partition.items())
    rows = df.select(*columns).hint("rebalance")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {{rows}}", rows=rows)
