"""Shared plumbing of the jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.session import new_work_dir
from cellar.sources.store import FeatureStore
from cellar.sources.tables import read_table


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """The caller's folder, or a fresh one under the shared checkpoint folder.

    A session without a checkpoint folder gets one inside the caller's folder.
    """
    if not out_dir:
        return new_work_dir(spark, purpose)
    root = out_dir.rstrip("/")
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(f"{root}/_checkpoints")
    return root


def layered_store(spark: SparkSession, data_dir: str, zone: str, out_dir: str | None = None) -> FeatureStore:
    """A store whose own writes go to a new folder, over the existing ``feature_cells``."""
    path = output_dir(spark, out_dir, "store")
    return FeatureStore(spark, path, zone=zone, base=Tables(spark, data_dir).feature_cells)
