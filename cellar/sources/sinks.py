"""File sinks: static partition overwrite and text export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def partition_path(table_path: str, partition: dict[str, str]) -> str:
    """Folder of one static partition, e.g. ``<table>/dt=2024-03-21/action=buy``."""
    parts = "/".join(f"{k}={v}" for k, v in partition.items())
    return f"{table_path.rstrip('/')}/{parts}"


def overwrite_partition(df: DataFrame, table_path: str, **partition: str) -> None:
    """Replace one static partition of a partitioned Parquet table.

    Only the named partition folder is rewritten; other partitions stay untouched. An
    empty ``df`` still clears the partition (dynamic partition overwrite would leave
    the old rows in place when no row names the partition).
    """
    df.write.mode("overwrite").parquet(partition_path(table_path, partition))


def overwrite_partitions(
    df: DataFrame,
    table_path: str,
    partition_columns: Iterable[str],
    expected: Iterable[dict[str, str]],
) -> None:
    """Replace several partitions in one write, clearing those that get no rows.

    ``df`` carries the partition columns. Every partition listed in ``expected`` ends up
    holding exactly the rows of ``df`` that name it, also when there are none. The
    partitions that receive rows are observed during the write itself (a set bounded by
    the number of partitions), so the data is computed once.

    Rows are gathered by partition before writing, and Spark then sizes the tasks by their data:
    many tasks write a large partition, and one task writes several small ones.
    """
    cols = list(partition_columns)
    seen = Observation("written_partitions")
    observed = df.hint("rebalance", *cols).observe(seen, F.collect_set(F.struct(*cols)).alias("parts"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(table_path)
    )
    written = {tuple(r) for r in (seen.get.get("parts") or [])}
    empty = df.drop(*cols).limit(0)
    for spec in expected:
        if tuple(spec[c] for c in cols) not in written:
            overwrite_partition(empty, table_path, **spec)


def read_partitioned(
    spark: SparkSession,
    table_path: str,
    data_schema: StructType,
    partition_columns: Iterable[str],
) -> DataFrame:
    """Read a table written by the functions above; partition columns come back as text."""
    schema = StructType(
        list(data_schema.fields) + [StructField(c, StringType()) for c in partition_columns]
    )
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


def export_lines(lines: Column | str, df: DataFrame, path: str) -> None:
    """Write one UTF-8 text line per row into a new folder; fails if the folder exists.

    Lines are separated by ``\\n`` only and written as they are, trailing spaces kept.
    """
    col = F.col(lines) if isinstance(lines, str) else lines
    df.select(col.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text export, one row per line, in a ``line`` column."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
