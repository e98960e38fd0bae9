"""Cell resolution: from every write ever made to one current value per cell.

A store row is one written cell: ``kind``, the key columns of that kind, ``feature_ts``,
``name``, ``value`` and ``written_at``. The key of a cell is

    item   item_id                          + feature_ts
    user   user_id                          + feature_ts
    cross  user_id, attr_cate, attr_id      + feature_ts

The current value of a (key, name) is the non-null value with the greatest
``written_at``; a tie in the same instant goes to the greater value. Writes never
delete, so a name a later write omits keeps its earlier value (per-cell upsert).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("item", "user", "cross")
KIND_KEYS = {
    "item": ("item_id",),
    "user": ("user_id",),
    "cross": ("user_id", "attr_cate", "attr_id"),
}
ENTITY_COLUMNS = ("user_id", "item_id", "attr_cate", "attr_id")
KEY_COLUMNS = ("kind", *ENTITY_COLUMNS, "feature_ts")
FEATURE_TYPE = "struct<name:string,value:string>"
GROUP_TYPE = f"array<{FEATURE_TYPE}>"


def empty_group() -> Column:
    """An empty feature group with the group type."""
    return F.array().cast(GROUP_TYPE)


def normalize_keys(cells: DataFrame) -> DataFrame:
    """Keep cells whose kind is known and whose key columns are set.

    Key columns that do not apply to a cell's kind are set to null, so two writes of
    the same cell always carry the same key.
    """
    applies = {
        c: F.col("kind").isin(*[k for k, keys in KIND_KEYS.items() if c in keys])
        for c in ENTITY_COLUMNS
    }
    complete = F.lit(False)
    for kind, keys in KIND_KEYS.items():
        cond = F.col("kind") == F.lit(kind)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        complete = complete | cond
    complete = complete & F.col("feature_ts").isNotNull()
    cols = [
        F.when(applies[c], F.col(c)).alias(c) if c in applies else F.col(c)
        for c in cells.columns
    ]
    return cells.where(complete).select(*cols)


def _winner(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` + name, the newest non-null value; ties go to the greater value."""
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy(*keys, "name")
        .agg(F.max(F.struct("written_at", "value")).alias("_w"))
        .select(*keys, "name", F.col("_w.value").alias("value"), F.col("_w.written_at").alias("written_at"))
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with at least one non-null write: its current value and write time."""
    return _winner(normalize_keys(cells), KEY_COLUMNS).select(
        *KEY_COLUMNS, "name", "value", "written_at"
    )


def feature_groups(latest: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Gather current cells into one ``array<struct<name, value>>`` per key, by name.

    Names sort in code-point order (``'A' < 'B' < 'a'``), Spark's binary string order.
    """
    return latest.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("name", "value"))).alias("features")
    )


def ordered_feature_groups(cells: DataFrame) -> DataFrame:
    """Each key's current features as one name-ordered group.

    Cells are resolved per (key, name) with a map-side partial aggregation first, so
    repeated writes and exact copies of a busy cell collapse before any shuffle; the
    resolved cells, at most one per feature name, are then gathered per key.
    """
    return feature_groups(_winner(normalize_keys(cells), KEY_COLUMNS), KEY_COLUMNS)


def kind_groups(
    cells: DataFrame,
    kind: str,
    attr_cate: int | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Current groups of one kind, keyed by that kind's key columns plus ``feature_ts``.

    ``attr_cate`` narrows cross cells to one category; ``names`` keeps only the listed
    feature names (an empty or missing list keeps all). Both filters run before any
    shuffle and reach the Parquet scan. Resolution combines map-side first (copies of a
    busy cell collapse before the shuffle); the groups come out hash-partitioned by
    their key, ready for an equi-join on it.
    """
    keys = (*KIND_KEYS[kind], "feature_ts")
    cond = F.col("kind") == F.lit(kind)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if attr_cate is not None:
        cond = cond & (F.col("attr_cate") == F.lit(attr_cate))
    if names:
        cond = cond & F.col("name").isin(*names)
    sel = cells.where(cond).select(*keys, "name", "value", "written_at")
    return feature_groups(_winner(sel, keys), keys)


def changed_since(cells: DataFrame, since: object) -> DataFrame:
    """Cells written at or after ``since`` (a timestamp), whatever their key time.

    One row per key and name with such a write; null values count as writes.
    ``last_written`` is the newest write time of that key and name.
    """
    return (
        normalize_keys(cells)
        .where(F.col("written_at") >= F.lit(since))
        .groupBy(*KEY_COLUMNS, "name")
        .agg(F.max("written_at").alias("last_written"))
    )


def explode_groups(groups: DataFrame, features: str = "features") -> DataFrame:
    """Feature groups back to one row per (key, name, value), e.g. to append them to a store."""
    others = [c for c in groups.columns if c != features]
    return groups.select(*others, F.inline(F.col(features)))
