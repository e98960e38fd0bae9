"""Jobs over the order tables: windows, joins, trailing counts and purchase counts.

DuckDB SQL constants (input tables as views under their names)
state what the jobs return for the default run date and zone; the tests compare the
two.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.functions.time import date_prefix, day_text
from cellar.jobs import DEFAULT_RUN_DATE, DEFAULT_ZONE
from cellar.jobs.common import Tables, output_dir
from cellar.operators import aggregates, filters, joins
from cellar.operators.mapping import cross_features as map_cross_features
from cellar.operators.mapping import user_features as map_user_features
from cellar.plans import purchases
from cellar.plans.daily import produce_features
from cellar.sources.catalog import publish_partition
from cellar.sources.sinks import overwrite_partition as write_partition
from cellar.sources.sinks import overwrite_partitions, read_partitioned
from cellar.sources.store import FeatureStore

# ----------------------------------------------------------------- filters


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, undeleted order lines."""
    return filters.active_rows(Tables(spark, data_dir).order_line)


ACTIVE_ROWS_SQL = """
SELECT order_id, sku_id, sku_num, create_time, dp, yn
FROM order_line WHERE dp = 'ACTIVE' AND yn = 0
"""


def trailing_days(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Order headers started in the seven days ending on the run date."""
    return filters.trailing_days(Tables(spark, data_dir).order_header, "order_start_time", run_date, 7)


TRAILING_DAYS_SQL = """
SELECT order_id, buyer_pin, order_start_time, dp, yn FROM order_header
WHERE substring(order_start_time, 1, 10) BETWEEN '2024-03-15' AND '2024-03-21'
"""


def date_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date part of every order start time."""
    h = Tables(spark, data_dir).order_header
    return h.select("order_id", "order_start_time", date_prefix("order_start_time").alias("order_day"))


DATE_PREFIX_SQL = """
SELECT order_id, order_start_time, substring(order_start_time, 1, 10) AS order_day FROM order_header
"""


def horizon_flags(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The week's live orders flagged for the 3-day and 7-day horizons."""
    return joins.horizon_flags(Tables(spark, data_dir).order_header, run_date)


HORIZON_FLAGS_SQL = """
SELECT order_id, buyer_pin, substring(order_start_time, 1, 10) AS order_day,
       CASE WHEN substring(order_start_time, 1, 10) >= '2024-03-19' THEN 1 ELSE 0 END AS in_3,
       1 AS in_7
FROM order_header
WHERE dp = 'ACTIVE' AND yn = 0
  AND substring(order_start_time, 1, 10) BETWEEN '2024-03-15' AND '2024-03-21'
"""


def complete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current item versions with every attribute the purchase counts group by."""
    return filters.complete_items(Tables(spark, data_dir).item_history).select(
        "id", "categoryid", "brandid", "shopcategories", "orgcode", "start_date", "end_date"
    )


_COMPLETE_ITEMS = """
SELECT * FROM item_history
WHERE dp = 'ACTIVE' AND categoryid IS NOT NULL AND categoryid <> ''
  AND brandid IS NOT NULL AND brandid <> ''
  AND shopcategories IS NOT NULL AND shopcategories NOT IN ('', '[]')
  AND orgcode IS NOT NULL
"""
COMPLETE_ITEMS_SQL = f"""
SELECT id, categoryid, brandid, shopcategories, orgcode, start_date, end_date FROM ({_COMPLETE_ITEMS})
"""

# ------------------------------------------------------------------- joins


def join_order_lines(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The week's live orders paired with their live lines."""
    t = Tables(spark, data_dir)
    return joins.join_order_lines(t.order_header, t.order_line, run_date)


_LIVE_HEADERS = """
SELECT * FROM order_header WHERE dp = 'ACTIVE' AND yn = 0
  AND substring(order_start_time, 1, 10) BETWEEN '{lo}' AND '{hi}'
"""
_LIVE_LINES = """
SELECT * FROM order_line WHERE dp = 'ACTIVE' AND yn = 0
  AND substring(create_time, 1, 10) BETWEEN '{lo}' AND '{hi}'
"""
JOIN_ORDER_LINES_SQL = f"""
SELECT h.order_id, h.buyer_pin, h.order_start_time, l.sku_id, l.create_time
FROM ({_LIVE_HEADERS.format(lo='2024-03-15', hi='2024-03-21')}) h
JOIN ({_LIVE_LINES.format(lo='2024-03-15', hi='2024-03-21')}) l
  ON h.order_id = CAST(l.order_id AS VARCHAR)
"""


def join_item_attributes(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The week's live lines with their current complete item's attributes."""
    t = Tables(spark, data_dir)
    return joins.join_item_attributes(t.order_line, t.item_history, run_date)


JOIN_ITEM_ATTRIBUTES_SQL = f"""
SELECT l.order_id, l.sku_id, l.create_time, i.id, i.categoryid, i.brandid, i.shopcategories, i.orgcode
FROM ({_LIVE_LINES.format(lo='2024-03-15', hi='2024-03-21')}) l
JOIN ({_COMPLETE_ITEMS}) i ON CAST(l.sku_id AS VARCHAR) = i.id
"""

# -------------------------------------------------------------- aggregates


def trailing_counts(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Purchased order lines per buyer and item over 1, 3, 7 and 14 trailing days."""
    t = Tables(spark, data_dir)
    return aggregates.order_line_counts(t.order_header, t.order_line, run_date, (1, 3, 7, 14))


TRAILING_COUNTS_SQL = f"""
SELECT h.buyer_pin, l.sku_id,
  CAST(sum(CASE WHEN substring(h.order_start_time, 1, 10) >= '2024-03-21' THEN 1 ELSE 0 END) AS BIGINT) AS c1,
  CAST(sum(CASE WHEN substring(h.order_start_time, 1, 10) >= '2024-03-19' THEN 1 ELSE 0 END) AS BIGINT) AS c3,
  CAST(sum(CASE WHEN substring(h.order_start_time, 1, 10) >= '2024-03-15' THEN 1 ELSE 0 END) AS BIGINT) AS c7,
  CAST(count(*) AS BIGINT) AS c14
FROM ({_LIVE_HEADERS.format(lo='2024-03-08', hi='2024-03-21')}) h
JOIN ({_LIVE_LINES.format(lo='2024-03-08', hi='2024-03-21')}) l
  ON h.order_id = CAST(l.order_id AS VARCHAR)
GROUP BY h.buyer_pin, l.sku_id
"""


def _purchase_counts(t: Tables, run_date: str) -> DataFrame:
    return purchases.purchase_counts(t.order_header, t.order_line, t.item_history, run_date)


def purchase_counts(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Build the run day's buy partition of a purchase-count table and read it back.

    The partition ``dt=<run_date>/action=buy`` of the table at ``out_dir`` (a new
    folder by default) is overwritten statically; other partitions stay.
    """
    t = Tables(spark, data_dir)
    table = output_dir(spark, out_dir, "purchase-counts")
    write_partition(_purchase_counts(t, run_date), table, dt=day_text(run_date), action="buy")
    return read_purchase_counts(spark, table).where(
        (F.col("dt") == F.lit(day_text(run_date))) & (F.col("action") == F.lit("buy"))
    ).drop("dt", "action")


def read_purchase_counts(spark: SparkSession, table: str) -> DataFrame:
    """A purchase-count table with its ``dt`` and ``action`` partition columns."""
    return read_partitioned(spark, table, StructType.fromDDL(purchases.PURCHASE_COUNTS_SCHEMA), ["dt", "action"])


_PURCHASE_PAIRS = """
SELECT h.buyer_pin, CAST(l.sku_id AS VARCHAR) AS sku_text,
       substring(h.order_start_time, 1, 10) AS hday, substring(l.create_time, 1, 10) AS lday
FROM (SELECT * FROM order_header WHERE dp = 'ACTIVE' AND yn = 0) h
JOIN (SELECT * FROM order_line WHERE dp = 'ACTIVE' AND yn = 0) l
  ON h.order_id = CAST(l.order_id AS VARCHAR)
"""


def _purchase_counts_sql(days: str) -> str:
    return f"""
WITH days AS ({days}),
d AS (
  SELECT strftime(CAST(x AS DATE), '%Y-%m-%d') AS dt,
         strftime(CAST(x AS DATE) - INTERVAL 6 DAY, '%Y-%m-%d') AS lo7,
         strftime(CAST(x AS DATE) - INTERVAL 2 DAY, '%Y-%m-%d') AS lo3
  FROM days)
SELECT p.buyer_pin AS user_id, i.id AS sku_id, i.categoryid AS category_id, i.brandid AS brand_id,
       i.shopcategories AS shop_categories, i.orgcode AS org_code,
       CAST(sum(CASE WHEN p.hday >= d.lo3 THEN 1 ELSE 0 END) AS BIGINT) AS three_days,
       CAST(count(*) AS BIGINT) AS seven_days, d.dt AS dt, 'buy' AS action
FROM ({_PURCHASE_PAIRS}) p
JOIN d ON p.hday BETWEEN d.lo7 AND d.dt AND p.lday BETWEEN d.lo7 AND d.dt
JOIN ({_COMPLETE_ITEMS}) i ON p.sku_text = i.id
GROUP BY ALL
"""


_ONE_DAY = "SELECT DATE '2024-03-21' AS x"
PURCHASE_COUNTS_SQL = f"""
SELECT user_id, sku_id, category_id, brand_id, shop_categories, org_code, three_days, seven_days
FROM ({_purchase_counts_sql(_ONE_DAY)})
"""
OVERWRITE_PARTITION_SQL = _purchase_counts_sql(
    "SELECT DATE '2024-03-20' AS x UNION ALL SELECT DATE '2024-03-21'"
)
PURCHASE_COUNTS_BACKFILL_SQL = _purchase_counts_sql(
    "SELECT * FROM generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY) t(x)"
)


def overwrite_partition(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Write the buy partitions of the day before and of the run day, then the run day
    again, and return the whole table: each partition holds its day's rows exactly once.
    """
    t = Tables(spark, data_dir)
    table = output_dir(spark, out_dir, "purchase-counts")
    before = day_text(run_date, -1)
    for day in (before, day_text(run_date), day_text(run_date)):
        write_partition(_purchase_counts(t, day), table, dt=day, action="buy")
    return read_purchase_counts(spark, table)


def purchase_counts_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-01",
    last_day: str = "2024-03-28",
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the buy partitions of every day in a range, in a single pass over the data.

    Each day's partition is overwritten; a day without rows ends up empty; partitions
    outside the range are untouched.
    """
    t = Tables(spark, data_dir)
    table = output_dir(spark, out_dir, "purchase-counts")
    counts = purchases.purchase_counts_by_day(t.order_header, t.order_line, t.item_history, first_day, last_day)
    n = (_dt.date.fromisoformat(day_text(last_day)) - _dt.date.fromisoformat(day_text(first_day))).days
    expected = [{"dt": day_text(first_day, i), "action": "buy"} for i in range(n + 1)]
    overwrite_partitions(counts.withColumn("action", F.lit("buy")), table, ["dt", "action"], expected)
    return read_purchase_counts(spark, table).where(
        (F.col("dt") >= F.lit(day_text(first_day))) & (F.col("dt") <= F.lit(day_text(last_day)))
    )


def user_brand_counts(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run day's purchase counts summed by user and brand."""
    return aggregates.user_brand_counts(_purchase_counts(Tables(spark, data_dir), run_date))


USER_BRAND_COUNTS_SQL = f"""
SELECT user_id, brand_id, CAST(sum(three_days) AS BIGINT) AS three_days,
       CAST(sum(seven_days) AS BIGINT) AS seven_days
FROM ({PURCHASE_COUNTS_SQL}) GROUP BY user_id, brand_id
"""


def user_item_counts(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run day's purchase counts summed by user and item."""
    return aggregates.user_item_counts(_purchase_counts(Tables(spark, data_dir), run_date))


USER_ITEM_COUNTS_SQL = f"""
SELECT user_id, sku_id, CAST(sum(three_days) AS BIGINT) AS three_days,
       CAST(sum(seven_days) AS BIGINT) AS seven_days
FROM ({PURCHASE_COUNTS_SQL}) GROUP BY user_id, sku_id
"""

_DAY_TS = "CAST(epoch(timezone('Asia/Shanghai', TIMESTAMP '2024-03-21 00:00:00')) AS BIGINT)"

# ------------------------------------------------------- features from counts


def _append_and_read(store, cells: DataFrame, kind: str) -> DataFrame:
    """Append cells to a store and return the cells of exactly that write."""
    written_at = store.append(cells, kind=kind)
    return store.cells(kinds=[kind]).where(F.col("written_at") == F.lit(written_at))


def brand_affinity(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store user-by-brand purchase counts as cross features ``A`` and ``B`` of category 1.

    Builds the run day's purchase-count partition, reads it back, appends the cells to
    a new store and returns the appended cells.
    """
    root = output_dir(spark, out_dir, "brand-affinity")
    counts = purchase_counts(spark, data_dir, run_date, f"{root}/purchase_counts")
    store = FeatureStore(spark, f"{root}/store", zone=zone)
    cells = _append_and_read(store, purchases.brand_affinity(counts, run_date, zone), "cross")
    return cells.select("user_id", "attr_cate", "attr_id", "feature_ts", "name", "value")


_BRAND_SUMS = f"""
SELECT user_id, brand_id, CAST(sum(three_days) AS BIGINT) AS s3, CAST(sum(seven_days) AS BIGINT) AS s7
FROM ({PURCHASE_COUNTS_SQL})
WHERE user_id IS NOT NULL AND user_id <> '' AND regexp_full_match(brand_id, '[0-9]+')
GROUP BY user_id, brand_id
"""
BRAND_AFFINITY_SQL = f"""
SELECT user_id, 1 AS attr_cate, CAST(brand_id AS BIGINT) AS attr_id, {_DAY_TS} AS feature_ts,
       'A' AS name, CAST(s3 AS VARCHAR) AS value FROM ({_BRAND_SUMS})
UNION ALL
SELECT user_id, 1, CAST(brand_id AS BIGINT), {_DAY_TS}, 'B', CAST(s7 AS VARCHAR) FROM ({_BRAND_SUMS})
"""


def user_item_affinity(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store user-by-item purchase counts as cross features ``ub3b`` and ``ub7b``."""
    root = output_dir(spark, out_dir, "user-item-affinity")
    counts = purchase_counts(spark, data_dir, run_date, f"{root}/purchase_counts")
    store = FeatureStore(spark, f"{root}/store", zone=zone)
    cells = _append_and_read(store, purchases.user_item_affinity(counts, run_date, zone), "cross")
    return cells.select("user_id", "attr_cate", "attr_id", "feature_ts", "name", "value")


_ITEM_SUMS = f"""
SELECT user_id, sku_id, CAST(sum(three_days) AS BIGINT) AS s3, CAST(sum(seven_days) AS BIGINT) AS s7
FROM ({PURCHASE_COUNTS_SQL}) WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id, sku_id
"""
USER_ITEM_AFFINITY_SQL = f"""
SELECT user_id, 1 AS attr_cate, CAST(sku_id AS BIGINT) AS attr_id, {_DAY_TS} AS feature_ts,
       'ub3b' AS name, CAST(s3 AS VARCHAR) AS value FROM ({_ITEM_SUMS})
UNION ALL
SELECT user_id, 1, CAST(sku_id AS BIGINT), {_DAY_TS}, 'ub7b', CAST(s7 AS VARCHAR) FROM ({_ITEM_SUMS})
"""


def user_purchase_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store per-user 3- and 7-day purchase totals as user features ``u3b`` and ``u7b``."""
    root = output_dir(spark, out_dir, "user-purchases")
    counts = purchase_counts(spark, data_dir, run_date, f"{root}/purchase_counts")
    store = FeatureStore(spark, f"{root}/store", zone=zone)
    cells = _append_and_read(store, purchases.user_purchase_features(counts, run_date, zone), "user")
    return cells.select("user_id", "feature_ts", "name", "value")


_USER_SUMS = f"""
SELECT user_id, CAST(sum(three_days) AS BIGINT) AS s3, CAST(sum(seven_days) AS BIGINT) AS s7
FROM ({PURCHASE_COUNTS_SQL}) WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id
"""
USER_PURCHASE_FEATURES_SQL = f"""
SELECT user_id, {_DAY_TS} AS feature_ts, 'u3b' AS name, CAST(s3 AS VARCHAR) AS value FROM ({_USER_SUMS})
UNION ALL
SELECT user_id, {_DAY_TS}, 'u7b', CAST(s7 AS VARCHAR) FROM ({_USER_SUMS})
"""


def cross_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """User-by-brand groups through a position mapping with a constant category."""
    sums = purchases.brand_sums(_purchase_counts(Tables(spark, data_dir), run_date))
    rows = sums.select("user_id", "brand_id", "three_days", "seven_days")
    mapping = {"user": 0, "attrid": 1, "attrCate": 1, "fIndex": {"A": 2, "B": 3}}
    return map_cross_features(rows, run_date, mapping["user"], mapping["attrid"], mapping["attrCate"], mapping["fIndex"], zone)


CROSS_FEATURES_SQL = f"""
SELECT user_id, 1 AS attr_cate, CAST(brand_id AS BIGINT) AS attr_id, {_DAY_TS} AS feature_ts,
       [{{'name': 'A', 'value': CAST(s3 AS VARCHAR)}}, {{'name': 'B', 'value': CAST(s7 AS VARCHAR)}}] AS features
FROM ({_BRAND_SUMS})
"""


def user_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Per-user click counts of the run day as user groups through a position mapping."""
    pv = filters.known_users(Tables(spark, data_dir).page_view.where(F.col("dt") == F.lit(day_text(run_date))))
    rows = pv.groupBy("user_log_acct").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("sku_id").alias("items")
    )
    return map_user_features(rows, run_date, "user_log_acct", {"uclk": "clicks", "uitm": "items"}, zone)


USER_FEATURES_SQL = f"""
SELECT user_log_acct AS user_id, {_DAY_TS} AS feature_ts,
       [{{'name': 'uclk', 'value': CAST(count(*) AS VARCHAR)}},
        {{'name': 'uitm', 'value': CAST(count(DISTINCT sku_id) AS VARCHAR)}}] AS features
FROM page_view WHERE dt = '2024-03-21' AND user_log_acct IS NOT NULL AND user_log_acct <> ''
GROUP BY user_log_acct
"""

# ------------------------------------------------- features from a catalog table

CATALOG_TABLE = "daily_purchase_counts"


@dataclass(frozen=True)
class ProduceRun:
    """One run of the produce step: a query over catalog tables, the kind of its features, and the
    JSON mapping from positions in its result to key and features. The query may use ``:day``."""

    sql: str
    kind: str
    mapping: str


def purchase_runs(table: str = CATALOG_TABLE) -> list[ProduceRun]:
    """The day's purchases per user and item, per user and per item."""
    known = "user_id IS NOT NULL AND user_id <> ''"
    day = f"FROM {table} WHERE dt = :day AND action = 'buy'"
    return [
        ProduceRun(
            "SELECT user_id, CAST(sku_id AS BIGINT), sum(three_days), sum(seven_days) "
            f"{day} AND {known} GROUP BY user_id, sku_id",
            "cross",
            '{"attrCate": 1, "user": 0, "attrid": 1, "fIndex": {"ub3b": 2, "ub7b": 3}}',
        ),
        ProduceRun(
            f"SELECT user_id, sum(three_days), sum(seven_days) {day} AND {known} GROUP BY user_id",
            "user",
            '{"id": 0, "fIndex": {"u3b": 1, "u7b": 2}}',
        ),
        ProduceRun(
            f"SELECT CAST(sku_id AS BIGINT), sum(three_days), sum(seven_days) {day} GROUP BY sku_id",
            "item",
            '{"id": 0, "fIndex": {"i3b": 1, "i7b": 2}}',
        ),
    ]


def produce_from_catalog(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
    table: str = CATALOG_TABLE,
    runs: Sequence[ProduceRun] | None = None,
) -> DataFrame:
    """Publish the day's purchase counts in the catalog, then store features from SQL on them.

    The counts become the partition ``dt=<run_date>, action='buy'`` of ``table``, which is created
    if it doesn't exist; its other partitions stay. Each of ``runs`` (by default
    :func:`purchase_runs`) then appends its features, dated the run date, to the store in
    ``out_dir``. Returns the current cells of the store.
    """
    root = output_dir(spark, out_dir, "from-catalog")
    day = day_text(run_date)
    publish_partition(_purchase_counts(Tables(spark, data_dir), run_date), table, f"{root}/{table}", dt=day, action="buy")
    store = FeatureStore(spark, f"{root}/store", zone=zone)
    for run in purchase_runs(table) if runs is None else runs:
        args = {"day": day} if ":day" in run.sql else None
        produce_features(spark, store, day, run.sql, run.kind, run.mapping, args=args)
    return store.latest().drop("written_at")


def _stored_sums_sql(kind: str, key: str, names: tuple[str, str], sums: str) -> str:
    pairs = zip(names, ("s3", "s7"))
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, {key}, {_DAY_TS} AS feature_ts, '{name}' AS name, CAST({column} AS VARCHAR) AS value FROM ({sums})"
        for name, column in pairs
    )


PRODUCE_FROM_CATALOG_SQL = " UNION ALL ".join(
    [
        _stored_sums_sql(
            "cross",
            "user_id, CAST(NULL AS BIGINT) AS item_id, 1 AS attr_cate, CAST(sku_id AS BIGINT) AS attr_id",
            ("ub3b", "ub7b"),
            _ITEM_SUMS,
        ),
        _stored_sums_sql("user", "user_id, NULL, NULL, NULL", ("u3b", "u7b"), _USER_SUMS),
        _stored_sums_sql(
            "item",
            "NULL, CAST(sku_id AS BIGINT), NULL, NULL",
            ("i3b", "i7b"),
            f"SELECT sku_id, sum(three_days) AS s3, sum(seven_days) AS s7 FROM ({PURCHASE_COUNTS_SQL}) GROUP BY sku_id",
        ),
    ]
)


def purchase_counts_by_day(
    spark: SparkSession, data_dir: str, first_day: str = "2024-03-01", last_day: str = "2024-03-28"
) -> DataFrame:
    """The purchase counts of every day in a range, with the day in ``dt``; nothing is written."""
    t = Tables(spark, data_dir)
    counts = purchases.purchase_counts_by_day(t.order_header, t.order_line, t.item_history, first_day, last_day)
    return counts.select("dt", *purchases.PURCHASE_COUNT_COLUMNS)


PURCHASE_COUNTS_BY_DAY_SQL = f"""
SELECT dt, user_id, sku_id, category_id, brand_id, shop_categories, org_code, three_days, seven_days
FROM ({PURCHASE_COUNTS_BACKFILL_SQL})
"""
