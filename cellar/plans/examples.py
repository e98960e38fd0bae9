"""Training examples: labelled events joined to the stored features of their day.

Labels are dated by their own timestamp: the key time of every lookup is the epoch
second of local midnight of the label's day (optionally moved back by ``lag_days`` to
avoid reading features that already contain the labelled day's own activity).
Examples render as one training-text line each (see ``cellar.functions.text``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import example_text
from cellar.functions.time import day_bucket, shift_days
from cellar.operators.filters import click_labels, known_users
from cellar.operators.lookups import (
    Lookup,
    assemble_examples,
    attach_item_brands,
    cross_lookup,
    item_lookup,
    render_examples,
    user_lookup,
)
from cellar.operators.mapping import label_keys
from cellar.sources.store import FeatureStore

LABEL_COLUMNS = ("user_log_acct", "sku_id", "request_time_sec", "label")
ALL_KIND_GROUPS = ("cross_brand", "cross_item", "item", "user")
BRAND_CATEGORY = 1  # cross category whose attribute id is a brand
ITEM_CATEGORY = 2  # cross category whose attribute id is an item


def label_day(timestamp: str, zone: str, lag_days: int = 0):
    """Key time of a label: local midnight of its day, ``lag_days`` local days earlier."""
    ts = day_bucket(timestamp, zone)
    return ts if lag_days == 0 else shift_days(ts, -lag_days, zone)


def homepage_examples(
    page_view: DataFrame,
    cells: DataFrame | FeatureStore,
    date: _dt.date | str,
    zone: str,
    lag_days: int = 0,
) -> DataFrame:
    """The day's home-page item clicks as positive examples with the item's features.

    One row per click (repeats kept): the label columns and ``vw``, a line with one
    group, the clicked item's current features of the click's day.
    """
    labels = click_labels(page_view, date)
    ex = assemble_examples(
        labels, cells, [item_lookup("sku_id")], label_day("request_time_sec", zone, lag_days)
    )
    return render_examples(ex)


def all_kind_lookups() -> list[Lookup]:
    """Cross by brand, cross by item, item, user: the group order of home-page examples."""
    return [
        cross_lookup("user_log_acct", "brand_id", BRAND_CATEGORY, "cross_brand"),
        cross_lookup("user_log_acct", "sku_id", ITEM_CATEGORY, "cross_item"),
        item_lookup("sku_id", "item"),
        user_lookup("user_log_acct", "user"),
    ]


def homepage_examples_all_kinds(
    page_view: DataFrame,
    cells: DataFrame | FeatureStore,
    items: DataFrame,
    date: _dt.date | str,
    zone: str,
    keep_groups: bool = False,
) -> DataFrame:
    """Home-page clicks of known users with four groups: cross by brand, cross by item,
    item, user. The brand comes from the item snapshot of the run day.

    Returns the label columns with ``groups`` when ``keep_groups``, else with ``vw``.
    """
    labels = known_users(click_labels(page_view, date))
    branded = attach_item_brands(labels, items, date)
    ex = assemble_examples(branded, cells, all_kind_lookups(), label_day("request_time_sec", zone))
    ex = ex.select(*LABEL_COLUMNS, "groups")
    return ex if keep_groups else render_examples(ex)


def make_examples(
    labels: DataFrame,
    mapping: Mapping,
    cells: DataFrame | FeatureStore,
    zone: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Label query rows to examples, through a position mapping.

    ``mapping`` names the user, item, timestamp and label columns (by position or name)
    and an ``attrmap`` of cross category to attribute-id column. Groups come in the
    order: one cross group per ``attrmap`` entry, then item, then user. ``names``
    restricts every group to those feature names. The label query's columns pass
    through with the values they had, also where names are repeated or equal those of keys,
    and ``vw`` is added. A column ``label`` holds the integer label.
    """
    # Private names keep the input's columns apart from the derived keys, and from each other.
    numbered = labels.toDF(*(f"_{i}" for i in range(len(labels.columns))))
    keyed = label_keys(numbered, _numbered_refs(mapping, labels.columns), zone)
    attrs = list((mapping.get("attrmap") or {}).keys())
    lookups = []
    for i, cate in enumerate(attrs):
        suffix = "" if len(attrs) == 1 else f"_{i}"
        lookups.append(cross_lookup("user_id", f"attr_id{suffix}", int(cate), f"_cross{i}"))
    lookups.append(item_lookup("item_id", "_item"))
    lookups.append(user_lookup("user_id", "_user"))
    ex = assemble_examples(keyed, cells, lookups, F.col("feature_ts"), names)
    columns = {f"_{i}": name for i, name in enumerate(labels.columns)}
    if "label" not in labels.columns:
        columns["label"] = "label"
    passed = [F.col("label").alias(c) if name == "label" else F.col(c) for c, name in columns.items()]
    rendered = ex.select(*passed, example_text("label", "groups"))
    return rendered.toDF(*columns.values(), "vw")


def _numbered_refs(mapping: Mapping, columns: Sequence[str]) -> dict:
    """A label mapping with every column named ``_<position>``."""

    def numbered(ref: int | str) -> str:
        at = ref if isinstance(ref, int) else [c.lower() for c in columns].index(ref.lower())
        return f"_{range(len(columns))[at]}"

    refs = {key: numbered(ref) for key, ref in mapping.items() if key != "attrmap"}
    return refs | {"attrmap": {cate: numbered(ref) for cate, ref in (mapping.get("attrmap") or {}).items()}}
