"""Session helpers: a recommended configuration and the shared work folder.

Jobs that write (stores, partitions, text exports, stream sinks) need a folder every
executor can reach. Unless the caller names one, they create a fresh sub-folder of the
cluster's checkpoint folder (``spark.checkpoint.dir``), which is shared storage by
definition. Only in local mode, where driver and executors share one machine, does a
fresh temporary folder stand in when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions and
    # turn shuffle joins into broadcast joins when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keys are compared and bucketed in explicit zones; pin the session zone anyway.
    "spark.sql.session.timeZone": "UTC",
    # Jobs checkpoint into the shared folder; remove those files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cellar", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and (sc.master == "local" or sc.master.startswith("local[")):
        # In local mode driver and executors share one machine and one file system.
        root = tempfile.mkdtemp(prefix="cellar-")
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an explicit output folder"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cellar-{purpose}-{uuid.uuid4().hex}"
