"""Jobs over the click log and the store: labels, lookups and training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import date_to_epoch as epoch_of_day
from cellar.functions.time import day_bucket as bucket
from cellar.functions.time import day_text, local_date
from cellar.jobs import DEFAULT_RUN_DATE, DEFAULT_ZONE
from cellar.jobs.common import Tables, layered_store, output_dir
from cellar.operators import filters
from cellar.operators.lookups import (
    attach_groups,
    attach_item_brands,
    cross_lookup,
    hit_counts,
    item_lookup,
    user_lookup,
)
from cellar.operators.mapping import label_keys as map_label_keys
from cellar.plans import daily, examples
from cellar.sources.sinks import export_lines, read_lines
from cellar.sources.tables import register_views, sql_source

LABEL_COLUMNS = list(examples.LABEL_COLUMNS)
_D = "'2024-03-21'"
_LABELS = f"""
SELECT user_log_acct, sku_id, request_time_sec, 1 AS label FROM page_view
WHERE dt = {_D} AND ct_page IN ('detail', 'GoodsInfo') AND refer_page IN ('home', 'Home')
  AND sku_id IS NOT NULL
"""
_USER_LABELS = f"SELECT * FROM ({_LABELS}) WHERE user_log_acct IS NOT NULL AND user_log_acct <> ''"


def _day_of(ts: str, lag: int = 0) -> str:
    local = f"CAST(timezone('Asia/Shanghai', to_timestamp({ts})) AS DATE)"
    if lag:
        local = f"CAST({local} - INTERVAL {lag} DAY AS DATE)"
    return f"CAST(epoch(timezone('Asia/Shanghai', CAST({local} AS TIMESTAMP))) AS BIGINT)"


def _latest() -> str:
    from cellar.jobs.store import _latest_sql

    return _latest_sql()


def _groups_sql(kind: str, keys: str, where: str = "", cells: str | None = None) -> str:
    from cellar.jobs.store import _latest_sql

    src = _latest_sql(cells) if cells else _latest()
    return f"""
SELECT {keys}, feature_ts, list({{'name': name, 'value': value}} ORDER BY name) AS features,
       string_agg('| ' || name || ' ' || value || ' ', ' ' ORDER BY name) AS txt
FROM ({src}) WHERE kind = '{kind}' {where} GROUP BY {keys}, feature_ts
"""


_BRANDS = f"""
SELECT id, CAST(min(brandid) AS BIGINT) AS brand FROM item_history
WHERE start_date <= {_D} AND end_date > {_D} AND id IS NOT NULL AND regexp_full_match(brandid, '[0-9]+')
GROUP BY id HAVING min(brandid) = max(brandid)
"""

# ----------------------------------------------------------------- labels


def partition_scan(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One log day of the click log, every column as stored."""
    from cellar.sources.tables import partition_scan as scan

    return scan(Tables(spark, data_dir).page_view, dt=day_text(run_date))


PARTITION_SCAN_SQL = f"SELECT * FROM page_view WHERE dt = {_D}"


def click_labels(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run day's home-page item clicks as positive labels."""
    return filters.click_labels(Tables(spark, data_dir).page_view, run_date)


CLICK_LABELS_SQL = _LABELS


def guard_labels(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Click labels cleaned for lookup: empty text for a missing user, no missing item or time."""
    return filters.guard_labels(click_labels(spark, data_dir, run_date))


GUARD_LABELS_SQL = f"""
SELECT coalesce(user_log_acct, '') AS user_log_acct, sku_id, request_time_sec, label FROM ({_LABELS})
WHERE sku_id <> -1 AND request_time_sec IS NOT NULL AND request_time_sec <> -1
"""

LABEL_MAPPING = {"user": 0, "item": 1, "timestamp": 2, "label": 3, "attrmap": {"1": 1}}


def label_keys(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Each click label of a known user with its item, user and cross lookup keys."""
    labels = filters.known_users(click_labels(spark, data_dir, run_date))
    return map_label_keys(labels, LABEL_MAPPING, zone).select(
        *LABEL_COLUMNS, "feature_ts", "item_id", "user_id", "attr_cate", "attr_id"
    )


LABEL_KEYS_SQL = f"""
SELECT user_log_acct, sku_id, request_time_sec, label, {_day_of('request_time_sec')} AS feature_ts,
       sku_id AS item_id, user_log_acct AS user_id, 1 AS attr_cate, sku_id AS attr_id
FROM ({_USER_LABELS})
"""


def day_bucket(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every request time floored to the epoch second of its local midnight, and its day."""
    pv = Tables(spark, data_dir).page_view
    return pv.select(
        "request_time_sec",
        bucket("request_time_sec", zone).alias("day_ts"),
        local_date("request_time_sec", zone).alias("day"),
    )


DAY_BUCKET_SQL = f"""
SELECT request_time_sec, {_day_of('request_time_sec')} AS day_ts,
       CAST(timezone('Asia/Shanghai', to_timestamp(request_time_sec)) AS DATE) AS day
FROM page_view
"""


def date_to_epoch(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each distinct log day with the epoch second of its local midnight."""
    days = Tables(spark, data_dir).page_view.select("dt").distinct()
    return days.select("dt", epoch_of_day("dt", zone).alias("epoch_sec"))


DATE_TO_EPOCH_SQL = """
SELECT dt, CAST(epoch(timezone('Asia/Shanghai', CAST(CAST(dt AS DATE) AS TIMESTAMP))) AS BIGINT) AS epoch_sec
FROM (SELECT DISTINCT dt FROM page_view)
"""

# ---------------------------------------------------------------- lookups


def _label_day(zone: str, lag: int = 0):
    return examples.label_day("request_time_sec", zone, lag)


def attach_item_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Each click label with its item's current features of the label's day."""
    t = Tables(spark, data_dir)
    labels = filters.click_labels(t.page_view, run_date)
    out = attach_groups(labels, t.feature_cells, [item_lookup("sku_id", "item_features")], _label_day(zone))
    return out.select(*LABEL_COLUMNS, "item_features")


ATTACH_ITEM_FEATURES_SQL = f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label, coalesce(g.features, []) AS item_features
FROM (SELECT *, {_day_of('request_time_sec')} AS d FROM ({_LABELS})) l
LEFT JOIN ({_groups_sql('item', 'item_id')}) g ON g.item_id = l.sku_id AND g.feature_ts = l.d
"""


def attach_user_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Each click label of a known user with the user's current features of the label's day."""
    t = Tables(spark, data_dir)
    labels = filters.known_users(filters.click_labels(t.page_view, run_date))
    out = attach_groups(labels, t.feature_cells, [user_lookup("user_log_acct", "user_features")], _label_day(zone))
    return out.select(*LABEL_COLUMNS, "user_features")


ATTACH_USER_FEATURES_SQL = f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label, coalesce(g.features, []) AS user_features
FROM (SELECT *, {_day_of('request_time_sec')} AS d FROM ({_USER_LABELS})) l
LEFT JOIN ({_groups_sql('user', 'user_id')}) g ON g.user_id = l.user_log_acct AND g.feature_ts = l.d
"""


def attach_cross_features(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Each click label of a known user with the user-by-brand features of the label's day."""
    t = Tables(spark, data_dir)
    labels = filters.known_users(filters.click_labels(t.page_view, run_date))
    branded = attach_item_brands(labels, t.item_history, run_date)
    lookups = [cross_lookup("user_log_acct", "brand_id", examples.BRAND_CATEGORY, "cross_features")]
    out = attach_groups(branded, t.feature_cells, lookups, _label_day(zone))
    return out.select(*LABEL_COLUMNS, "cross_features")


_BRANDED_LABELS = f"""
SELECT l.*, {_day_of('l.request_time_sec')} AS d, b.brand
FROM ({_USER_LABELS}) l LEFT JOIN ({_BRANDS}) b ON CAST(l.sku_id AS VARCHAR) = b.id
"""
ATTACH_CROSS_FEATURES_SQL = f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label, coalesce(g.features, []) AS cross_features
FROM ({_BRANDED_LABELS}) l
LEFT JOIN ({_groups_sql('cross', 'user_id, attr_id', 'AND attr_cate = 1')}) g
  ON g.user_id = l.user_log_acct AND g.attr_id = l.brand AND g.feature_ts = l.d
"""


def assemble_examples(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Examples with four groups per label: cross by brand, cross by item, item, user."""
    t = Tables(spark, data_dir)
    return examples.homepage_examples_all_kinds(
        t.page_view, t.feature_cells, t.item_history, run_date, zone, keep_groups=True
    )


_ALL_KINDS = f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label,
       coalesce(cb.features, []) AS f_cb, coalesce(ci.features, []) AS f_ci,
       coalesce(it.features, []) AS f_it, coalesce(us.features, []) AS f_us,
       coalesce(cb.txt, '') AS t_cb, coalesce(ci.txt, '') AS t_ci,
       coalesce(it.txt, '') AS t_it, coalesce(us.txt, '') AS t_us
FROM ({_BRANDED_LABELS}) l
LEFT JOIN ({_groups_sql('cross', 'user_id, attr_id', 'AND attr_cate = 1')}) cb
  ON cb.user_id = l.user_log_acct AND cb.attr_id = l.brand AND cb.feature_ts = l.d
LEFT JOIN ({_groups_sql('cross', 'user_id, attr_id', 'AND attr_cate = 2')}) ci
  ON ci.user_id = l.user_log_acct AND ci.attr_id = l.sku_id AND ci.feature_ts = l.d
LEFT JOIN ({_groups_sql('item', 'item_id')}) it ON it.item_id = l.sku_id AND it.feature_ts = l.d
LEFT JOIN ({_groups_sql('user', 'user_id')}) us ON us.user_id = l.user_log_acct AND us.feature_ts = l.d
"""
ASSEMBLE_EXAMPLES_SQL = f"""
SELECT user_log_acct, sku_id, request_time_sec, label, [f_cb, f_ci, f_it, f_us] AS groups FROM ({_ALL_KINDS})
"""


def homepage_examples_all_kinds(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Home-page click examples with four groups as training text, written to a new
    folder for the run day and returned."""
    t = Tables(spark, data_dir)
    root = output_dir(spark, out_dir, "examples")
    ex = examples.homepage_examples_all_kinds(t.page_view, t.feature_cells, t.item_history, run_date, zone)
    ex = ex.checkpoint(eager=True)
    export_lines("vw", ex, f"{root}/dt={day_text(run_date)}")
    return ex


HOMEPAGE_EXAMPLES_ALL_KINDS_SQL = f"""
SELECT user_log_acct, sku_id, request_time_sec, label,
       CAST(label AS VARCHAR) || ' ' || t_cb || ' ' || t_ci || ' ' || t_it || ' ' || t_us AS vw
FROM ({_ALL_KINDS})
"""


def lookup_hit_rates(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """How many of the run day's labels find stored features, per lookup."""
    ex = assemble_examples(spark, data_dir, run_date, zone)
    named = ex.select(*[F.col("groups")[i].alias(n) for i, n in enumerate(examples.ALL_KIND_GROUPS)])
    return hit_counts(named, list(examples.ALL_KIND_GROUPS))


LOOKUP_HIT_RATES_SQL = f"""
WITH e AS ({_ALL_KINDS}),
s AS (SELECT count(*) AS n, sum(CASE WHEN len(f_cb) > 0 THEN 1 ELSE 0 END) AS h_cb,
             sum(CASE WHEN len(f_ci) > 0 THEN 1 ELSE 0 END) AS h_ci,
             sum(CASE WHEN len(f_it) > 0 THEN 1 ELSE 0 END) AS h_it,
             sum(CASE WHEN len(f_us) > 0 THEN 1 ELSE 0 END) AS h_us FROM e)
SELECT lookup, CAST(n AS BIGINT) AS labels, CAST(coalesce(h, 0) AS BIGINT) AS hits,
       CASE WHEN n > 0 THEN coalesce(h, 0) / n END AS hit_rate
FROM (SELECT 'cross_brand' AS lookup, n, h_cb AS h FROM s UNION ALL SELECT 'cross_item', n, h_ci FROM s
      UNION ALL SELECT 'item', n, h_it FROM s UNION ALL SELECT 'user', n, h_us FROM s)
"""

# ------------------------------------------------------------ text output


def _homepage(spark: SparkSession, data_dir: str, run_date: str, zone: str, lag: int = 0) -> DataFrame:
    t = Tables(spark, data_dir)
    return examples.homepage_examples(t.page_view, t.feature_cells, run_date, zone, lag)


def homepage_examples(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Home-page click examples with the item's features, written as text for the run day."""
    root = output_dir(spark, out_dir, "examples")
    ex = _homepage(spark, data_dir, run_date, zone).checkpoint(eager=True)
    export_lines("vw", ex, f"{root}/dt={day_text(run_date)}")
    return ex


def _item_examples_sql(lag: int = 0, cells: str | None = None) -> str:
    return f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label,
       CAST(l.label AS VARCHAR) || ' ' || coalesce(g.txt, '') AS vw
FROM (SELECT *, {_day_of('request_time_sec', lag)} AS d FROM ({_LABELS})) l
LEFT JOIN ({_groups_sql('item', 'item_id', cells=cells)}) g ON g.item_id = l.sku_id AND g.feature_ts = l.d
"""


HOMEPAGE_EXAMPLES_SQL = _item_examples_sql()
LAGGED_FEATURE_LOOKUP_SQL = _item_examples_sql(lag=1)
EXPORT_EXAMPLES_SQL = f"SELECT vw AS line FROM ({HOMEPAGE_EXAMPLES_SQL})"


def lagged_feature_lookup(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    lag_days: int = 1,
) -> DataFrame:
    """Home-page click examples whose item features come from ``lag_days`` local days earlier."""
    return _homepage(spark, data_dir, run_date, zone, lag_days)


def export_examples(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the home-page examples as text lines into a new folder and read them back."""
    folder = f"{output_dir(spark, out_dir, 'examples')}/dt={day_text(run_date)}"
    export_lines("vw", _homepage(spark, data_dir, run_date, zone), folder)
    return read_lines(spark, folder)


MAKE_EXAMPLES_LABEL_SQL = """
SELECT user_log_acct, sku_id, request_time_sec, 1 AS label FROM page_view
WHERE dt = :day AND ct_page IN ('detail', 'GoodsInfo') AND refer_page IN ('home', 'Home')
  AND sku_id IS NOT NULL AND user_log_acct IS NOT NULL AND user_log_acct <> ''
"""


def make_examples(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    zone: str = DEFAULT_ZONE,
    label_sql: str = MAKE_EXAMPLES_LABEL_SQL,
    mapping: dict | None = None,
    names: list[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The consume run: label SQL rows and a position mapping to training text.

    Groups per label: one cross group per ``attrmap`` entry, then item, then user, each
    on the label's own day. The lines are written into a new folder and returned with
    the label columns.
    """
    register_views(spark, data_dir, ["page_view"])
    labels = sql_source(spark, label_sql, {"day": day_text(run_date)})
    cells = Tables(spark, data_dir).feature_cells
    root = output_dir(spark, out_dir, "examples")
    ex = examples.make_examples(labels, mapping or LABEL_MAPPING, cells, zone, names).checkpoint(eager=True)
    export_lines("vw", ex, f"{root}/make_examples")
    return ex


MAKE_EXAMPLES_SQL = f"""
SELECT l.user_log_acct, l.sku_id, l.request_time_sec, l.label,
       CAST(l.label AS VARCHAR) || ' ' || coalesce(c.txt, '') || ' ' || coalesce(it.txt, '') || ' '
       || coalesce(us.txt, '') AS vw
FROM (SELECT *, {_day_of('request_time_sec')} AS d FROM ({_USER_LABELS})) l
LEFT JOIN ({_groups_sql('cross', 'user_id, attr_id', 'AND attr_cate = 1')}) c
  ON c.user_id = l.user_log_acct AND c.attr_id = l.sku_id AND c.feature_ts = l.d
LEFT JOIN ({_groups_sql('item', 'item_id')}) it ON it.item_id = l.sku_id AND it.feature_ts = l.d
LEFT JOIN ({_groups_sql('user', 'user_id')}) us ON us.user_id = l.user_log_acct AND us.feature_ts = l.d
"""


def attach_exact_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view with an item and a time, with the item features keyed on that exact second."""
    t = Tables(spark, data_dir)
    views = t.page_view.where(F.col("sku_id").isNotNull() & F.col("request_time_sec").isNotNull()).select(
        "user_log_acct", "sku_id", "request_time_sec"
    )
    out = attach_groups(
        views, t.feature_cells, [item_lookup("sku_id", "features")], F.col("request_time_sec"),
        bound_key_times=False,
    )
    return out.select("user_log_acct", "sku_id", "request_time_sec", "features")


ATTACH_EXACT_TIME_FEATURES_SQL = f"""
SELECT v.user_log_acct, v.sku_id, v.request_time_sec, coalesce(g.features, []) AS features
FROM (SELECT * FROM page_view WHERE sku_id IS NOT NULL AND request_time_sec IS NOT NULL) v
LEFT JOIN ({_groups_sql('item', 'item_id')}) g ON g.item_id = v.sku_id AND g.feature_ts = v.request_time_sec
"""

# -------------------------------------------------------------- daily flow


def daily_training_set(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, zone: str = DEFAULT_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """One day's flow over a store layered on ``feature_cells``; returns the day's examples."""
    t = Tables(spark, data_dir)
    root = output_dir(spark, out_dir, "daily")
    store = layered_store(spark, data_dir, zone, f"{root}/store")
    tables = daily.DailyTables(t.order_header, t.order_line, t.item_history, t.page_view)
    return daily.daily_training_set(
        spark, tables, store, f"{root}/purchase_counts", f"{root}/examples", run_date
    )


def _daily_sql() -> str:
    from cellar.jobs.items import ITEM_PROFILES_SQL

    cells = f"""
SELECT kind, user_id, item_id, attr_cate, attr_id, feature_ts, name, value, written_at FROM feature_cells
UNION ALL
SELECT 'item', NULL, item_id, NULL, NULL, feature_ts, name, value, TIMESTAMPTZ '2100-01-01 00:00:00+00'
FROM ({ITEM_PROFILES_SQL})
"""
    return _item_examples_sql(cells=cells)


DAILY_TRAINING_SET_SQL = _daily_sql()
