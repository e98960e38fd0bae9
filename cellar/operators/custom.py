"""Extension points: user functions that decide keys, names and values.

Both take a DataFrame-to-DataFrame function, so user code stays inside the Spark plan
(built-in expressions, or ``mapInArrow``/``mapInPandas`` when it must run Python) and
the library checks only the shape of what comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import example_text
from cellar.operators.cells import GROUP_TYPE, KEY_COLUMNS, empty_group, feature_groups, latest_cells
from cellar.sources.store import as_cells

KEY_STRUCT = (
    "struct<kind:string,user_id:string,item_id:bigint,attr_cate:int,attr_id:bigint,feature_ts:bigint>"
)


def custom_features(df: DataFrame, fn: Callable[[DataFrame], DataFrame], kind: str | None = None) -> DataFrame:
    """Cells produced by ``fn``, ready to append to a store.

    ``fn`` maps ``df`` to rows with ``name``, ``value``, ``feature_ts``, the key columns
    of their kind and ``kind`` (or pass ``kind`` here). Missing required columns raise
    before anything runs.
    """
    out = fn(df)
    need = {"name", "value", "feature_ts"} | ({"kind"} if kind is None else set())
    missing = need - set(out.columns)
    if missing:
        raise ValueError(f"custom feature function must return columns {sorted(missing)}")
    return as_cells(out, kind)


def custom_labels(
    df: DataFrame,
    fn: Callable[[DataFrame], DataFrame],
    cells: DataFrame,
    row_id: str = "row_id",
    label: str = "label",
    keys: str = "keys",
) -> DataFrame:
    """Examples from labels whose lookup keys a user function lists, any number per row.

    ``fn`` maps ``df`` to rows with a unique ``row_id``, an integer ``label`` and
    ``keys``: an ``array<struct<kind, user_id, item_id, attr_cate, attr_id,
    feature_ts>>`` in the order the groups should appear. Each key is looked up in the
    current cells (missing keys give empty groups) and the groups come back in key
    order. Output: ``row_id``, ``label``, ``groups`` and the rendered ``vw`` line.

    The key list is exploded, joined once to the current groups of the key times it
    names and regrouped by the row id; a row's groups are bounded by its own key list.
    """
    lab = fn(df).select(row_id, label, F.col(keys).cast(f"array<{KEY_STRUCT}>").alias(keys))
    # Labels without keys have nothing to look up, so they stay out of the join.
    keyless = lab.where(F.coalesce(F.size(keys), F.lit(0)) <= 0)
    exploded = lab.select(row_id, label, F.posexplode(keys).alias("_pos", "_key"))
    key_cols = [F.col(f"_key.{c}").alias(f"_k_{c}") for c in KEY_COLUMNS]
    flat = exploded.select(row_id, label, "_pos", *key_cols)
    # Read the store only for the key times the labels name (one small aggregate).
    first, last = flat.agg(F.min("_k_feature_ts"), F.max("_k_feature_ts")).first()
    if first is None:
        cells = cells.where(F.lit(False))
    else:
        cells = cells.where(F.col("feature_ts").between(F.lit(first), F.lit(last)))
    groups = feature_groups(latest_cells(cells))
    right = groups.select(*[F.col(c).alias(f"_g_{c}") for c in KEY_COLUMNS], "features")
    cond = None
    for c in KEY_COLUMNS:
        eq = F.col(f"_k_{c}").eqNullSafe(F.col(f"_g_{c}"))
        cond = eq if cond is None else cond & eq
    # A null entry of a key list must not match the all-null key.
    cond = cond & F.col("_k_kind").isNotNull()
    joined = flat.join(right, cond, "left").select(
        row_id,
        label,
        "_pos",
        F.coalesce("features", empty_group()).alias("features"),
    )
    regrouped = joined.groupBy(row_id, label).agg(
        F.sort_array(F.collect_list(F.struct("_pos", "features"))).alias("_g")
    )
    out = regrouped.select(row_id, label, F.col("_g.features").alias("groups"))
    out = out.union(keyless.select(row_id, label, F.array().cast(f"array<{GROUP_TYPE}>")))
    return out.withColumn("vw", example_text(label, "groups"))


def keys_array(entries: Sequence[Column]) -> Column:
    """Build a key list column from key structs (see ``KEY_STRUCT``); nulls are dropped."""
    return F.filter(F.array(*entries), lambda k: k.isNotNull())
