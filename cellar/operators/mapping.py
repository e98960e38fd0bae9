"""Position mappings: turn query rows into dated feature groups or label keys.

Producers describe a query's columns with a small mapping, by zero-based position or
by name, as the command-line tools of a feature store usually accept them::

    user or item features   {"id": 0, "fIndex": {"a": 1, "b": 2}}
    cross features          {"user": 0, "attrid": 1, "attrCate": 1, "fIndex": {"ub3b": 2}}
    labels                  {"user": 0, "item": 1, "timestamp": 2, "label": 3,
                             "attrmap": {"1": 1}}

In a cross mapping ``attrCate`` is a constant category, not a position. Producers date
every row by the run date; labels are dated by their own timestamp.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import date_to_epoch, day_bucket, day_text

ColumnRef = int | str


def column_ref(df: DataFrame, ref: ColumnRef) -> Column:
    """A column by zero-based position or by name."""
    if isinstance(ref, bool):
        raise TypeError("a column reference is a position or a name")
    if isinstance(ref, int):
        return F.col(f"`{df.columns[ref]}`")
    return F.col(ref)


def distinct_names(df: DataFrame) -> DataFrame:
    """``df`` with every column name that repeats an earlier one made unique, so that each
    position names one column. Names differ only if they do in lower case."""
    seen: set[str] = set()
    names = []
    for i, name in enumerate(df.columns):
        while name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        names.append(name)
    return df.toDF(*names) if names != df.columns else df


def feature_array(df: DataFrame, features: Mapping[str, ColumnRef]) -> Column:
    """The mapped columns as a name-ordered ``array<struct<name, value>>``.

    Values are written as text; a null value leaves its feature out.
    """
    entries = [
        F.struct(F.lit(name).alias("name"), column_ref(df, ref).cast("string").alias("value"))
        for name, ref in sorted(features.items())
    ]
    if not entries:
        return F.array().cast("array<struct<name:string,value:string>>")
    return F.filter(F.array(*entries), lambda f: f["value"].isNotNull())


def run_day_ts(date: _dt.date | str, zone: str) -> Column:
    """Epoch second of local midnight of the run date."""
    return date_to_epoch(F.lit(day_text(date)), zone)


def user_features(
    df: DataFrame, date: _dt.date | str, id: ColumnRef, features: Mapping[str, ColumnRef], zone: str
) -> DataFrame:
    """Each row becomes a user group dated by the run date."""
    df = distinct_names(df)
    return df.select(
        column_ref(df, id).cast("string").alias("user_id"),
        run_day_ts(date, zone).alias("feature_ts"),
        feature_array(df, features).alias("features"),
    )


def item_features(
    df: DataFrame, date: _dt.date | str, id: ColumnRef, features: Mapping[str, ColumnRef], zone: str
) -> DataFrame:
    """Each row becomes an item group dated by the run date; text ids become numbers.

    An id that is not a number gives a null key, which a store write rejects.
    """
    df = distinct_names(df)
    return df.select(
        column_ref(df, id).try_cast("long").alias("item_id"),
        run_day_ts(date, zone).alias("feature_ts"),
        feature_array(df, features).alias("features"),
    )


def cross_features(
    df: DataFrame,
    date: _dt.date | str,
    user: ColumnRef,
    attr_id: ColumnRef,
    attr_cate: int,
    features: Mapping[str, ColumnRef],
    zone: str,
) -> DataFrame:
    """Each row becomes a user-by-attribute group; the category is a constant."""
    df = distinct_names(df)
    return df.select(
        column_ref(df, user).cast("string").alias("user_id"),
        F.lit(int(attr_cate)).alias("attr_cate"),
        column_ref(df, attr_id).try_cast("long").alias("attr_id"),
        run_day_ts(date, zone).alias("feature_ts"),
        feature_array(df, features).alias("features"),
    )


def features_from_mapping(
    df: DataFrame, kind: str, date: _dt.date | str, mapping: Mapping, zone: str
) -> DataFrame:
    """Dispatch a JSON-style mapping to the producer of its kind."""
    if kind == "user":
        return user_features(df, date, mapping["id"], mapping["fIndex"], zone)
    if kind == "item":
        return item_features(df, date, mapping["id"], mapping["fIndex"], zone)
    if kind == "cross":
        return cross_features(
            df, date, mapping["user"], mapping["attrid"], mapping["attrCate"], mapping["fIndex"], zone
        )
    raise ValueError(f"unknown feature kind {kind!r}; expected user, item or cross")


def label_keys(df: DataFrame, mapping: Mapping, zone: str) -> DataFrame:
    """Derive each label's lookup keys, dated by the label's own timestamp.

    Adds ``feature_ts`` (local midnight of the timestamp, null when it is null),
    ``item_id``, ``user_id`` and, per ``attrmap`` entry in declared order, a cross key:
    ``attr_cate``/``attr_id`` for a single entry, ``attr_cate_<i>``/``attr_id_<i>`` for
    several. ``label`` is the integer label that the mapping names, or else the input's own.
    The input columns pass through, except those whose names the added ones take.
    """
    df = distinct_names(df)
    added = {
        "feature_ts": day_bucket(column_ref(df, mapping["timestamp"]), zone),
        "item_id": column_ref(df, mapping["item"]).try_cast("long"),
        "user_id": column_ref(df, mapping["user"]).cast("string"),
    }
    attrs = list((mapping.get("attrmap") or {}).items())
    for i, (cate, ref) in enumerate(attrs):
        suffix = "" if len(attrs) == 1 else f"_{i}"
        added[f"attr_cate{suffix}"] = F.lit(int(cate))
        added[f"attr_id{suffix}"] = column_ref(df, ref).try_cast("long")
    if "label" in mapping:
        added["label"] = column_ref(df, mapping["label"]).cast("int")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in added]
    return df.select(*kept, *(column.alias(name) for name, column in added.items()))
