"""One day's flow and the generic produce step.

``daily_training_set`` runs, for one run date: the purchase-count partition, brand
cross features, item profiles, and finally the home-page examples, which read the
store as refreshed by the earlier steps. Steps share data only through tables.

``produce_features`` is the generic producer: any SQL result plus a position mapping
becomes dated user, item or cross cells appended to a store.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.functions.time import day_text
from cellar.operators.cells import explode_groups
from cellar.operators.mapping import features_from_mapping
from cellar.plans.examples import homepage_examples
from cellar.plans.items import item_profiles
from cellar.plans.purchases import PURCHASE_COUNTS_SCHEMA, brand_affinity, purchase_counts
from cellar.session import checkpoint_root
from cellar.sources.sinks import export_lines, overwrite_partition, read_partitioned
from cellar.sources.store import FeatureStore
from cellar.sources.tables import sql_source


@dataclass(frozen=True)
class DailyTables:
    """Inputs of the daily flow."""

    order_header: DataFrame
    order_line: DataFrame
    item_history: DataFrame
    page_view: DataFrame


def read_purchase_partition(spark: SparkSession, table: str, date: _dt.date | str, action: str = "buy") -> DataFrame:
    """One (dt, action) partition of a purchase-count table, partition columns dropped."""
    df = read_partitioned(spark, table, StructType.fromDDL(PURCHASE_COUNTS_SCHEMA), ["dt", "action"])
    return df.where((F.col("dt") == F.lit(day_text(date))) & (F.col("action") == F.lit(action))).drop(
        "dt", "action"
    )


def daily_training_set(
    spark: SparkSession,
    tables: DailyTables,
    store: FeatureStore,
    counts_table: str,
    examples_root: str,
    date: _dt.date | str,
) -> DataFrame:
    """Run the day's steps in order and return the day's examples.

    Writes: the ``(dt=D, action='buy')`` partition of ``counts_table``; brand cross
    cells ``A``/``B`` and item cells ``a``..``j`` appended to ``store``; the example
    lines into the new folder ``<examples_root>/dt=D``. The date is an argument, never
    taken from the clock. The examples are checkpointed once, so the text export and
    the returned rows come from the same computation.
    """
    d = day_text(date)
    counts = purchase_counts(tables.order_header, tables.order_line, tables.item_history, d)
    overwrite_partition(counts, counts_table, dt=d, action="buy")
    day_counts = read_purchase_partition(spark, counts_table, d)
    store.append(brand_affinity(day_counts, d, store.zone), kind="cross")
    store.append(item_profiles(tables.item_history, d, store.zone), kind="item")
    examples = homepage_examples(tables.page_view, store, d, store.zone)
    checkpoint_root(spark)
    examples = examples.checkpoint(eager=True)
    export_lines("vw", examples, f"{examples_root.rstrip('/')}/dt={d}")
    return examples


def produce_features(
    spark: SparkSession,
    store: FeatureStore,
    date: _dt.date | str,
    sql: str,
    kind: str,
    mapping: Mapping | str,
    args: dict | None = None,
    written_at: _dt.datetime | None = None,
) -> _dt.datetime:
    """Run ``sql``, map its rows to ``kind`` groups dated ``date`` and append them.

    ``mapping`` is a mapping or its JSON text; its numbers are positions in the result, so column
    names don't matter, even repeated ones. Returns the write time. The query, the mapping and the append form one Spark plan;
    no row passes through Python.
    """
    mapping = json.loads(mapping) if isinstance(mapping, str) else mapping
    rows = sql_source(spark, sql, args)
    groups = features_from_mapping(rows, kind, date, mapping, store.zone)
    return store.append(explode_groups(groups), written_at=written_at, kind=kind)
