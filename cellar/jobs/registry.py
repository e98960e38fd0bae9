"""Jobs over the feature-name registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.common import Tables, output_dir
from cellar.sources.registry import FeatureRegistry, name_clashes


def _registry(spark: SparkSession, data_dir: str, out_dir: str | None) -> FeatureRegistry:
    """A new registry holding the descriptors table as one submission."""
    reg = FeatureRegistry(spark, output_dir(spark, out_dir, "registry"))
    reg.register(Tables(spark, data_dir).descriptors)
    return reg


def register_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the submitted descriptors in an empty registry and return the registry."""
    return _registry(spark, data_dir, out_dir).entries()


def register_json_descriptors(
    spark: SparkSession, files: str, out_dir: str | None = None
) -> DataFrame:
    """Register the descriptors in the JSON files under the folder ``files`` and return the registry.

    The registry in ``out_dir`` grows by the new names; by default it is a new one. The rejected
    files are listed with their reasons beside it.
    """
    reg = FeatureRegistry(spark, output_dir(spark, out_dir, "registry"))
    reg.register_files(files)
    return reg.entries()


_ACCEPTED = """
SELECT vwName, description, "user", date FROM (
  SELECT *, row_number() OVER (PARTITION BY vwName ORDER BY description NULLS LAST, "user" NULLS LAST, date NULLS LAST) AS rn
  FROM descriptors WHERE vwName IS NOT NULL AND vwName <> '')
WHERE rn = 1
"""
REGISTER_FEATURES_SQL = _ACCEPTED


def list_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registered descriptor with its JSON form."""
    return _registry(spark, data_dir, out_dir).list_features()


LIST_FEATURES_SQL = f"""
SELECT vwName, description, "user", date,
       CAST(json_object('vwName', vwName, 'description', description, 'user', "user", 'date', date) AS VARCHAR) AS json
FROM ({_ACCEPTED})
"""


def features_exist(
    spark: SparkSession, data_dir: str, extra_names: tuple[str, ...] = (), out_dir: str | None = None
) -> DataFrame:
    """Whether the registry holds each feature name used in the store (and any
    ``extra_names``), compared exactly."""
    reg = _registry(spark, data_dir, out_dir)
    used = Tables(spark, data_dir).feature_cells.select("name")
    if extra_names:
        used = used.unionByName(spark.createDataFrame([(n,) for n in extra_names], "name string"))
    return reg.features_exist(used)


def features_exist_sql(extra_names: tuple[str, ...] = ()) -> str:
    """DuckDB SQL of ``features_exist`` for the given extra names."""
    extra = "".join(f" UNION ALL SELECT '{n}'" for n in extra_names)
    return f"""
SELECT n.name, r.vwName IS NOT NULL AS "exists"
FROM (SELECT DISTINCT name FROM (SELECT name FROM feature_cells{extra})) n
LEFT JOIN ({_ACCEPTED}) r ON n.name = r.vwName
"""


FEATURES_EXIST_SQL = features_exist_sql()


def descriptor_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor names that cannot be registered: missing, empty or given more than once."""
    return name_clashes(Tables(spark, data_dir).descriptors)


DESCRIPTOR_NAME_CLASHES_SQL = """
SELECT vwName, CAST(count(*) AS BIGINT) AS "rows" FROM descriptors GROUP BY vwName
HAVING vwName IS NULL OR vwName = '' OR count(*) > 1
"""


def produce_features_registry_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature names the store's cells use that the registry lacks, with their cell counts."""
    reg = _registry(spark, data_dir, out_dir)
    return reg.missing_names(Tables(spark, data_dir).feature_cells)


PRODUCE_FEATURES_REGISTRY_CHECK_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS cells FROM feature_cells
WHERE name NOT IN (SELECT vwName FROM ({_ACCEPTED}))
GROUP BY name
"""


def rejected_descriptors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submit the descriptors twice; return every rejected row of both submissions with its reason."""
    reg = FeatureRegistry(spark, output_dir(spark, out_dir, "registry"))
    first = reg.register(Tables(spark, data_dir).descriptors).withColumn("submission", F.lit(1))
    second = reg.register(Tables(spark, data_dir).descriptors).withColumn("submission", F.lit(2))
    return first.unionByName(second)


REJECTED_DESCRIPTORS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY vwName ORDER BY description NULLS LAST, "user" NULLS LAST, date NULLS LAST) AS rn
  FROM descriptors)
SELECT vwName, description, "user", date,
       CASE WHEN vwName IS NULL OR vwName = '' THEN 'missing name' ELSE 'duplicate in submission' END AS reason,
       1 AS submission
FROM r WHERE vwName IS NULL OR vwName = '' OR rn > 1
UNION ALL
SELECT vwName, description, "user", date,
       CASE WHEN vwName IS NULL OR vwName = '' THEN 'missing name' ELSE 'already registered' END, 2
FROM descriptors
"""
