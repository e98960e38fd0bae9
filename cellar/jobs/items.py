"""Jobs over the item dimension: snapshots, cleaning and item profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import is_digits, unwrap_list
from cellar.functions.values import cast_ids_and_values as cast_columns
from cellar.functions.values import fill_defaults as fill_columns
from cellar.jobs import DEFAULT_RUN_DATE, DEFAULT_ZONE
from cellar.jobs.common import Tables, output_dir
from cellar.operators import filters
from cellar.operators.mapping import item_features as map_item_features
from cellar.plans import items as item_plans
from cellar.sources.store import FeatureStore

ITEM_COLUMNS = (
    "id", "categoryid", "brandid", "skuprice", "skumarketprice", "length", "wide", "high",
    "weight", "shopcategories", "orgcode", "start_date", "end_date", "dp",
)
_ITEM_COLUMNS_SQL = ", ".join(ITEM_COLUMNS)
_DAY_TS = "CAST(epoch(timezone('Asia/Shanghai', TIMESTAMP '2024-03-21 00:00:00')) AS BIGINT)"


def snapshot_as_of(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Item versions valid on the run date."""
    return filters.snapshot_as_of(Tables(spark, data_dir).item_history, run_date).select(*ITEM_COLUMNS)


SNAPSHOT_AS_OF_SQL = f"""
SELECT {_ITEM_COLUMNS_SQL} FROM item_history
WHERE start_date <= '2024-03-21' AND end_date > '2024-03-21'
"""


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose id is set and not a placeholder."""
    return filters.valid_ids(Tables(spark, data_dir).item_history).select(*ITEM_COLUMNS)


VALID_IDS_SQL = f"""
SELECT {_ITEM_COLUMNS_SQL} FROM item_history WHERE id IS NOT NULL AND id NOT IN ('', 'NULL')
"""

_ATTRIBUTES = (
    "id", "categoryid", "brandid", "skuprice", "skumarketprice", "length", "wide", "high",
    "weight", "shopcategories", "orgcode",
)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attributes with missing values replaced by ``''`` or ``-1``; ids untouched."""
    items = Tables(spark, data_dir).item_history.select(*_ATTRIBUTES)
    return fill_columns(items, [c for c in _ATTRIBUTES if c != "id"])


FILL_DEFAULTS_SQL = """
SELECT id, coalesce(categoryid, '') AS categoryid, coalesce(brandid, '') AS brandid,
       coalesce(skuprice, -1) AS skuprice, coalesce(skumarketprice, -1) AS skumarketprice,
       coalesce(length, -1) AS length, coalesce(wide, -1) AS wide, coalesce(high, -1) AS high,
       coalesce(weight, -1) AS weight, coalesce(shopcategories, '') AS shopcategories,
       coalesce(orgcode, -1) AS orgcode
FROM item_history
"""


def cast_ids_and_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric item ids and text prices and org codes, for the store."""
    items = filters.valid_ids(Tables(spark, data_dir).item_history)
    return cast_columns(items, {"item_id": "id"}, {"price_text": "skuprice", "org_text": "orgcode"})


CAST_IDS_AND_VALUES_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS item_id, CAST(skuprice AS VARCHAR) AS price_text,
       CAST(orgcode AS VARCHAR) AS org_text
FROM item_history WHERE id IS NOT NULL AND id NOT IN ('', 'NULL')
"""


def unwrap_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop category lists without their brackets."""
    items = Tables(spark, data_dir).item_history
    return items.select("id", "shopcategories", unwrap_list("shopcategories").alias("shop_list"))


UNWRAP_LIST_SQL = """
SELECT id, shopcategories,
       CASE WHEN length(shopcategories) >= 2 THEN substring(shopcategories, 2, length(shopcategories) - 2)
            WHEN shopcategories IS NOT NULL THEN '' END AS shop_list
FROM item_history
"""


def sparse_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item features a..j of every valid item version, only where present."""
    return item_plans.sparse_item_features(Tables(spark, data_dir).item_history)


_FEATURE_ROWS = """
SELECT id, start_date, end_date, 'a' AS name, categoryid AS value FROM item_history
  WHERE categoryid IS NOT NULL AND categoryid NOT IN ('', 'NULL')
UNION ALL SELECT id, start_date, end_date, 'b', brandid FROM item_history
  WHERE brandid IS NOT NULL AND brandid NOT IN ('', 'NULL')
UNION ALL SELECT id, start_date, end_date, 'c', CAST(skuprice AS VARCHAR) FROM item_history
  WHERE skuprice IS NOT NULL AND skuprice <> -1
UNION ALL SELECT id, start_date, end_date, 'd', CAST(skumarketprice AS VARCHAR) FROM item_history
  WHERE skumarketprice IS NOT NULL AND skumarketprice <> -1
UNION ALL SELECT id, start_date, end_date, 'e', CAST(length AS VARCHAR) FROM item_history
  WHERE length IS NOT NULL AND length <> -1
UNION ALL SELECT id, start_date, end_date, 'f', CAST(wide AS VARCHAR) FROM item_history
  WHERE wide IS NOT NULL AND wide <> -1
UNION ALL SELECT id, start_date, end_date, 'g', CAST(high AS VARCHAR) FROM item_history
  WHERE high IS NOT NULL AND high <> -1
UNION ALL SELECT id, start_date, end_date, 'h', CAST(weight AS VARCHAR) FROM item_history
  WHERE weight IS NOT NULL AND weight <> -1
UNION ALL SELECT id, start_date, end_date, 'i',
    CASE WHEN length(shopcategories) >= 2 THEN substring(shopcategories, 2, length(shopcategories) - 2)
         ELSE '' END FROM item_history
  WHERE shopcategories IS NOT NULL AND shopcategories NOT IN ('', 'NULL')
UNION ALL SELECT id, start_date, end_date, 'j', CAST(orgcode AS VARCHAR) FROM item_history
  WHERE orgcode IS NOT NULL AND orgcode <> -1
"""
SPARSE_ITEM_FEATURES_SQL = f"""
SELECT id, start_date, name, value FROM ({_FEATURE_ROWS}) WHERE id IS NOT NULL AND id NOT IN ('', 'NULL')
"""


def item_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Price and org code of the run day's items as item groups, through a position mapping."""
    snap = filters.snapshot_as_of(Tables(spark, data_dir).item_history, run_date).where(is_digits("id"))
    mapping = {"id": "id", "fIndex": {"c": "skuprice", "j": "orgcode"}}
    return map_item_features(snap, run_date, mapping["id"], mapping["fIndex"], zone)


ITEM_FEATURES_SQL = f"""
SELECT CAST(id AS BIGINT) AS item_id, {_DAY_TS} AS feature_ts,
       list_filter([{{'name': 'c', 'value': CAST(skuprice AS VARCHAR)}},
                    {{'name': 'j', 'value': CAST(orgcode AS VARCHAR)}}], lambda f: f.value IS NOT NULL) AS features
FROM item_history
WHERE start_date <= '2024-03-21' AND end_date > '2024-03-21' AND regexp_full_match(id, '[0-9]+')
"""


def item_profiles(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store up to ten features per item from the versions valid on the run date.

    Appends the cells to the item store at ``out_dir`` (a new folder by default) and
    returns the cells of that write.
    """
    t = Tables(spark, data_dir)
    store = FeatureStore(spark, output_dir(spark, out_dir, "item-store"), zone=zone)
    written_at = store.append(item_plans.item_profiles(t.item_history, run_date, zone), kind="item")
    return (
        store.cells(kinds=["item"])
        .where(F.col("written_at") == F.lit(written_at))
        .select("item_id", "feature_ts", "name", "value")
    )


def _profiles_sql(days: str) -> str:
    return f"""
WITH days AS ({days})
SELECT TRY_CAST(r.id AS BIGINT) AS item_id,
       CAST(epoch(timezone('Asia/Shanghai', CAST(CAST(days.x AS DATE) AS TIMESTAMP))) AS BIGINT) AS feature_ts,
       r.name, max(r.value) AS value
FROM ({_FEATURE_ROWS}) r
JOIN days ON r.start_date <= strftime(CAST(days.x AS DATE), '%Y-%m-%d')
         AND r.end_date > strftime(CAST(days.x AS DATE), '%Y-%m-%d')
WHERE r.id IS NOT NULL AND r.id NOT IN ('', 'NULL') AND TRY_CAST(r.id AS BIGINT) IS NOT NULL
GROUP BY ALL
"""


ITEM_PROFILES_SQL = _profiles_sql("SELECT DATE '2024-03-21' AS x")
ITEM_PROFILES_BACKFILL_SQL = _profiles_sql(
    "SELECT * FROM generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY) t(x)"
)


def item_profiles_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-01",
    last_day: str = "2024-03-28",
    zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store item profiles for every day of a range, each from the versions valid that day.

    All days are computed in one pass and appended as one write.
    """
    t = Tables(spark, data_dir)
    store = FeatureStore(spark, output_dir(spark, out_dir, "item-store"), zone=zone)
    cells = item_plans.item_profiles_by_day(t.item_history, first_day, last_day, zone)
    written_at = store.append(cells, kind="item")
    return (
        store.cells(kinds=["item"], first_day=first_day, last_day=last_day)
        .where(F.col("written_at") == F.lit(written_at))
        .select("item_id", "feature_ts", "name", "value")
    )
