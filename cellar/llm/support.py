"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import new_work_dir


def shared_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later branches then read the same rows instead of computing them again, and losing an
    executor costs nothing that was finished.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table of short rows, marked for a broadcast join if it has at most ``rows``;
    a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def row_key(text: str, *others: str) -> Column:
    """The columns' values as one string that is never null, the text by its digest. Where ids
    are missing or repeated, it still tells rows with different values apart."""
    return F.to_json(F.struct(F.sha2(F.col(text).cast("binary"), 256).alias("digest"), *others))


def slices(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes, so that what a task builds
    from one slice stays small."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(size * batch.num_rows / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)
