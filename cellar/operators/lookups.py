"""Feature lookups: attach stored feature groups to labelled events.

A lookup names a store kind and the label-side expressions that form its key; the
key time is shared by all lookups of a call (usually local midnight of the label's
own timestamp). Each lookup is a left outer equi-join of the labels with the current
groups of that kind, so every label survives and a missing key, a null key column or
a null time gives an empty group. Duplicate labels give duplicate rows.

Plan shape per lookup: the store side is narrowed (kind, category, names, days) at
the scan, hash-partitioned once by the lookup key, resolved and grouped without a
further exchange, and joined to the labels on that same key. The store side is unique
per key, so the join never multiplies labels. Adaptive execution broadcasts a side
that proves small at runtime and splits label partitions skewed by a popular item.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import example_text, is_digits
from cellar.functions.time import local_date
from cellar.operators.cells import KIND_KEYS, empty_group, kind_groups
from cellar.operators.filters import snapshot_as_of
from cellar.sources.store import FeatureStore

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Lookup:
    """One feature group to fetch per label.

    ``keys`` are label-side expressions for the kind's key columns other than the key
    time: ``(item,)`` for items, ``(user,)`` for users and ``(user, attr_id)`` for
    cross features of category ``attr_cate``.
    """

    kind: str
    keys: tuple
    output: str
    attr_cate: int | None = None


def item_lookup(item: ColumnOrName, output: str = "item_features") -> Lookup:
    return Lookup("item", (_col(item),), output)


def user_lookup(user: ColumnOrName, output: str = "user_features") -> Lookup:
    return Lookup("user", (_col(user),), output)


def cross_lookup(
    user: ColumnOrName, attr_id: ColumnOrName, attr_cate: int, output: str = "cross_features"
) -> Lookup:
    return Lookup("cross", (_col(user), _col(attr_id)), output, int(attr_cate))


def _store_keys(lk: Lookup) -> tuple[str, ...]:
    keys = KIND_KEYS[lk.kind]
    if lk.kind == "cross":
        keys = tuple(k for k in keys if k != "attr_cate")
    return keys


@dataclass(frozen=True)
class KeyTimeBounds:
    """Range of the labels' key times, as epoch seconds and as local days of the store."""

    first_ts: int | None
    last_ts: int | None
    first_day: _dt.date | None = None
    last_day: _dt.date | None = None


def key_time_bounds(keyed: DataFrame, key_ts: str, zone: str | None) -> KeyTimeBounds:
    """The smallest and largest key time of the labels (one small aggregate)."""
    aggs = [F.min(key_ts), F.max(key_ts)]
    if zone is not None:
        aggs += [F.min(local_date(key_ts, zone)), F.max(local_date(key_ts, zone))]
    row = keyed.agg(*aggs).first()
    return KeyTimeBounds(*row) if zone is not None else KeyTimeBounds(row[0], row[1])


def _store_cells(cells: DataFrame | FeatureStore, kind: str, bounds: KeyTimeBounds | None) -> DataFrame:
    """The cells a lookup of ``kind`` can match, narrowed to the labels' key-time range."""
    if isinstance(cells, FeatureStore):
        if bounds is not None and bounds.first_day is not None:
            df = cells.cells(kinds=[kind], first_day=bounds.first_day, last_day=bounds.last_day)
        else:
            df = cells.cells(kinds=[kind])
    else:
        df = cells
    if bounds is None:
        return df
    if bounds.first_ts is None:
        return df.where(F.lit(False))
    return df.where(F.col("feature_ts").between(F.lit(bounds.first_ts), F.lit(bounds.last_ts)))


def attach_groups(
    labels: DataFrame,
    cells: DataFrame | FeatureStore,
    lookups: Sequence[Lookup],
    key_ts: ColumnOrName,
    names: Sequence[str] | None = None,
    bound_key_times: bool = True,
) -> DataFrame:
    """Add one feature-group column per lookup to every label.

    ``cells`` is a DataFrame of store cells or a ``FeatureStore``. ``key_ts`` is the
    label-side key time expression (for daily features, local midnight of the label's
    timestamp). ``names`` keeps only the listed feature names in every group; unknown
    names are ignored, an empty list keeps all.

    With ``bound_key_times`` (the default, for batch labels) one small aggregate finds
    the labels' key-time range first, and the store is read only for that range: whole
    day folders are pruned in a ``FeatureStore`` and a ``feature_ts`` range is pushed to
    the Parquet reader, so a day of labels does not scan the store's whole history.
    """
    types = {"item_id": "long", "user_id": "string", "attr_id": "long"}
    key_columns = []
    for i, lk in enumerate(lookups):
        store_keys = _store_keys(lk)
        if len(lk.keys) != len(store_keys):
            raise ValueError(f"{lk.kind} lookup needs keys for {store_keys}")
        # A key that does not convert is null and finds an empty group.
        key_columns += [expr.try_cast(types[k]).alias(f"_l{i}_{k}") for expr, k in zip(lk.keys, store_keys)]
    # All label-side keys in one projection, one join per lookup, one final projection:
    # few DataFrame steps keep planning cheap however many lookups there are.
    out = labels.select(
        [F.col(f"`{c}`") for c in labels.columns] + [_col(key_ts).try_cast("long").alias("_key_ts")] + key_columns
    )
    bounds = None
    if bound_key_times:
        zone = cells.zone if isinstance(cells, FeatureStore) else None
        bounds = key_time_bounds(out, "_key_ts", zone)
    for i, lk in enumerate(lookups):
        store_keys = _store_keys(lk)
        groups = kind_groups(_store_cells(cells, lk.kind, bounds), lk.kind, lk.attr_cate, names)
        right = groups.select(
            *[F.col(k).alias(f"_r{i}_{k}") for k in store_keys],
            F.col("feature_ts").alias(f"_r{i}_ts"),
            F.col("features").alias(f"_r{i}_features"),
        )
        cond = F.col("_key_ts") == F.col(f"_r{i}_ts")
        for k in store_keys:
            cond = cond & (F.col(f"_l{i}_{k}") == F.col(f"_r{i}_{k}"))
        out = out.join(right, cond, "left")
    return out.select(
        [F.col(f"`{c}`") for c in labels.columns]
        + [F.coalesce(F.col(f"_r{i}_features"), empty_group()).alias(lk.output) for i, lk in enumerate(lookups)]
    )


def assemble_examples(
    labels: DataFrame,
    cells: DataFrame | FeatureStore,
    lookups: Sequence[Lookup],
    key_ts: ColumnOrName,
    names: Sequence[str] | None = None,
    groups: str = "groups",
    bound_key_times: bool = True,
) -> DataFrame:
    """One example per label: its columns plus ``groups``, one group per lookup in order."""
    attached = attach_groups(labels, cells, lookups, key_ts, names, bound_key_times)
    outputs = [lk.output for lk in lookups]
    return attached.select(
        *[c for c in labels.columns], F.array(*[F.col(o) for o in outputs]).alias(groups)
    )


def render_examples(examples: DataFrame, label: str = "label", groups: str = "groups", output: str = "vw") -> DataFrame:
    """Replace the groups by the example's training-text line."""
    return examples.select(
        *[c for c in examples.columns if c != groups], example_text(label, groups).alias(output)
    )


def item_brands(items: DataFrame, date: _dt.date | str) -> DataFrame:
    """Each item's brand on ``date``, when its versions valid that day agree on one.

    Among the versions valid on the date, the distinct all-digit brand texts of an id
    must be exactly one; that brand, as a number, is the id's brand. Other ids get none.
    """
    snap = snapshot_as_of(items, date).where(F.col("id").isNotNull() & is_digits("brandid"))
    agreed = snap.groupBy("id").agg(
        F.min("brandid").alias("_lo"), F.max("brandid").alias("_hi")
    )
    return agreed.where(F.col("_lo") == F.col("_hi")).select(
        "id", F.col("_lo").try_cast("long").alias("brand_id")
    )


def attach_item_brands(labels: DataFrame, items: DataFrame, date: _dt.date | str, item: str = "sku_id", output: str = "brand_id") -> DataFrame:
    """Add each label's item brand from the item snapshot (null when none)."""
    brands = item_brands(items, date)
    keyed = labels.withColumn("_item_text", F.col(item).cast("string"))
    return (
        keyed.join(brands, keyed["_item_text"] == brands["id"], "left")
        .drop("_item_text", "id")
        .withColumnRenamed("brand_id", output)
    )


def hit_counts(examples: DataFrame, outputs: Sequence[str]) -> DataFrame:
    """Per group column: how many rows there are and how many have a non-empty group."""
    aggs = []
    for o in outputs:
        hits = F.sum(F.when(F.size(o) > 0, 1).otherwise(0))
        aggs.append(F.coalesce(hits, F.lit(0)).cast("long").alias(f"_h_{o}"))
    totals = examples.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(o).alias("lookup"), F.col("_n").alias("labels"), F.col(f"_h_{o}").alias("hits"))
                for o in outputs
            ]
        )
    )
    return totals.select(stacked.alias("s")).select(
        "s.lookup",
        "s.labels",
        "s.hits",
        F.when(F.col("s.labels") > 0, F.col("s.hits") / F.col("s.labels")).alias("hit_rate"),
    )
