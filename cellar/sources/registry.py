"""The feature-name registry: who owns a feature name and what it means.

A descriptor has four text fields: ``vwName`` (the feature name), ``description``,
``user`` (the owner) and ``date``. Names compare exactly, with case, spaces and
Unicode as given, so ``'A'``, ``'A '`` and ``'a'`` are three names.

Registering a submission accepts one row per new, non-empty name and rejects the
rest with a reason: the name is missing, it was already registered, or the same
submission gives it more than once. The registry is a Parquet table that only grows.

Descriptors may also come as JSON files, one object each (see :func:`read_descriptor_files`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.json import json_field, with_json_object
from cellar.session import checkpoint_root
from cellar.sources.tables import DESCRIPTORS

FIELDS = ("vwName", "description", "user", "date")


class NameClashError(ValueError):
    """Raised by ``register(..., strict=True)`` when a submission has rejected rows."""


def name_clashes(descriptors: DataFrame) -> DataFrame:
    """Names that cannot all be registered: null, ``''``, or given by several rows.

    One row per such name with ``rows``, the number of rows carrying it (exact repeats
    count); a null name is one row with ``vwName`` null.
    """
    counts = descriptors.groupBy("vwName").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(
        F.col("vwName").isNull() | (F.col("vwName") == F.lit("")) | (F.col("rows") > 1)
    )


def descriptor_json() -> Column:
    """A descriptor as a JSON object with its four keys; null fields become JSON null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in FIELDS]), {"ignoreNullFields": "false"}
    )


def read_descriptor_files(spark: SparkSession, path: str) -> DataFrame:
    """The descriptor in each JSON file under ``path``: ``file``, the four fields, and ``readable``.

    A file holds one JSON object, over any number of lines. A field that is missing or isn't text
    is null. A file that holds anything else, or breaks off, has ``readable`` false and no fields;
    it doesn't keep the others from being read. Spark passes over files without any bytes.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.select(F.col("path").alias("file"), F.col("content").cast("string").alias("value"))
    parsed = with_json_object(files, "value", "_object")
    fields = [json_field(F.col("_object"), f"$.{c}", "STRING", "string").alias(c) for c in FIELDS]
    return parsed.select("file", *fields, F.col("_object").isNotNull().alias("readable"))


class FeatureRegistry:
    """A name registry stored as a Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> DataFrame:
        """Every registered descriptor."""
        try:
            return self.spark.read.schema(DESCRIPTORS).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], DESCRIPTORS)
            raise

    def review(self, descriptors: DataFrame) -> DataFrame:
        """Each submitted row with ``accepted`` and, when rejected, a ``reason``. Further columns
        of the submission are kept.

        Of several rows with one name the first in (description, user, date) order is
        kept, filled-in fields before missing ones, so the choice does not depend on file
        or partition order.

        The winner of each name is found with a ``min`` aggregation (combined map-side, so
        a name given by very many rows is not gathered in one task) over the ordering
        fields and a row id, and marked by an equi-join on that unique id. The numbered rows
        are checkpointed first, so both sides of that join see the same ids.
        """
        checkpoint_root(self.spark)
        numbered = descriptors.withColumn("_rid", F.monotonically_increasing_id())
        sub = numbered.checkpoint(eager=True)
        known = self.entries().select(F.col("vwName").alias("_known")).distinct()
        marked = sub.join(known, sub["vwName"] == known["_known"], "left")
        missing = F.col("vwName").isNull() | (F.col("vwName") == F.lit(""))

        def filled_first(c: str) -> Column:
            return F.struct(F.col(c).isNull().alias("absent"), F.col(c).alias("v"))

        order = F.struct(
            *[filled_first(c).alias(c) for c in ("description", "user", "date")], F.col("_rid").alias("rid")
        )
        winners = (
            marked.where(~missing & F.col("_known").isNull())
            .groupBy("vwName")
            .agg(F.min(order).alias("_w"))
            .select(F.col("_w.rid").alias("_win"))
        )
        flagged = marked.join(winners, marked["_rid"] == winners["_win"], "left")
        reason = (
            F.when(missing, F.lit("missing name"))
            .when(F.col("_known").isNotNull(), F.lit("already registered"))
            .when(F.col("_win").isNull(), F.lit("duplicate in submission"))
        )
        return flagged.select(*descriptors.columns, reason.isNull().alias("accepted"), reason.alias("reason"))

    def register(self, descriptors: DataFrame, strict: bool = False) -> DataFrame:
        """Add the acceptable descriptors and return the rejected rows with their reasons.

        The review is checkpointed before the append, so the returned rejections
        describe this submission against the registry as it was before it. They are also
        added to the table of rejections beside the registry (see :meth:`rejections`). With
        ``strict`` a submission with any rejection raises after all this is stored; the
        error tells how many there are and where.
        """
        checkpoint_root(self.spark)
        reviewed = self.review(descriptors.select(*FIELDS)).checkpoint(eager=True)
        reviewed.where("accepted").select(*FIELDS).write.mode("append").parquet(self.path)
        rejected = reviewed.where(~F.col("accepted")).select(*FIELDS, "reason")
        rejected.write.mode("append").parquet(self.rejections_path)
        if strict and (count := rejected.count()):
            raise NameClashError(f"{count} descriptors rejected; {self.rejections_path} lists them all")
        return rejected

    def register_files(self, path: str) -> DataFrame:
        """Add the descriptors in the JSON files under ``path`` (see :func:`read_descriptor_files`).

        Every file is judged by itself. Returns ``file, vwName, reason`` for each rejected one; the
        reason of one that can't be read is ``not a JSON object``. The same report is added to the
        table at :attr:`rejected_files_path`.
        """
        checkpoint_root(self.spark)
        files = read_descriptor_files(self.spark, path).checkpoint(eager=True)
        reviewed = self.review(files.where("readable").drop("readable")).checkpoint(eager=True)
        reviewed.where("accepted").select(*FIELDS).write.mode("append").parquet(self.path)
        unread = files.where("NOT readable").select("file", "vwName", F.lit("not a JSON object").alias("reason"))
        rejected = reviewed.where("NOT accepted").select("file", "vwName", "reason").union(unread)
        rejected.write.mode("append").parquet(self.rejected_files_path)
        return rejected

    @property
    def rejected_files_path(self) -> str:
        return f"{self.path}-rejected-files"

    @property
    def rejections_path(self) -> str:
        return f"{self.path}-rejected"

    def rejections(self) -> DataFrame:
        """Every descriptor rejected so far with its reason."""
        return self.spark.read.schema(f"{DESCRIPTORS}, reason string").parquet(self.rejections_path)

    def list_features(self) -> DataFrame:
        """Every registered descriptor with its JSON form."""
        return self.entries().select(*FIELDS, descriptor_json().alias("json"))

    def features_exist(self, names: DataFrame, column: str = "name") -> DataFrame:
        """For each distinct requested name, whether the registry holds it exactly."""
        req = names.select(F.col(column).alias("name")).distinct()
        known = self.entries().select(F.col("vwName").alias("_n")).distinct()
        return req.join(known, req["name"] == known["_n"], "left").select(
            "name", F.col("_n").isNotNull().alias("exists")
        )

    def missing_names(self, cells: DataFrame) -> DataFrame:
        """Feature names used by ``cells`` that the registry lacks, with their cell counts."""
        counts = cells.groupBy("name").agg(F.count(F.lit(1)).alias("cells"))
        known = self.entries().select(F.col("vwName").alias("name")).distinct()
        return counts.join(known, "name", "left_anti")
