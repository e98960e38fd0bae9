"""As-of lookups: the features that were known at a moment.

A cell has two times, that of its key and that of its write. It is known from the later of the
two on. At any moment the group of a user or item has one value for each name: among the cells
known by then, that with the greatest key time, then the latest write, then the greater value.
Later writes therefore never change what an earlier label sees.

Each name's values follow each other as periods. Labels meet them by key and day: all periods
that touch a day are gathered into one row, so the join never multiplies labels, and a popular
key is spread over its days. Within that row, each label picks the periods that hold its moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.cells import GROUP_TYPE, KIND_KEYS, empty_group

DAY_SECONDS = 86400


def known_periods(cells: DataFrame, kind: str) -> DataFrame:
    """``key, name, value, since, until``: each value of ``kind``'s features and the seconds from
    which to before which it is the known one (``until`` null: up to now)."""
    (key,) = KIND_KEYS[kind]
    written = F.ceil(F.unix_micros("written_at") / F.lit(1_000_000)).cast("long")
    own = cells.where((F.col("kind") == kind) & F.col(key).isNotNull() & F.col("value").isNotNull())
    best = F.struct("feature_ts", "written_at", "value")
    steps = own.groupBy(
        F.col(key).alias("key"), "name", F.greatest("feature_ts", written).alias("since")
    ).agg(F.max(best).alias("best"))
    in_time = Window.partitionBy("key", "name").orderBy("since")
    steps = steps.withColumn("best", F.max("best").over(in_time))
    # A late write for an old key time changes nothing.
    before = F.lag("best").over(in_time)
    steps = steps.withColumn("before", before).where("before IS NULL OR before != best")
    return steps.select("key", "name", "best.value", "since", F.lead("since").over(in_time).alias("until"))


def attach_known_groups(
    labels: DataFrame, cells: DataFrame, kind: str, key: str, ts: str, output: str
) -> DataFrame:
    """Add ``output``: the feature group of ``kind`` (``item`` or ``user``) that was known of each
    label's ``key`` at its second ``ts``, ordered by name.

    Every label stays, once. One without a key or time, or with nothing known, has an empty group.
    """
    day = F.floor(F.col(ts) / DAY_SECONDS)
    dated = labels.withColumn("_day", day)
    wanted = dated.select(F.col(key).alias("key"), F.col("_day").alias("day")).dropna().distinct()
    begin = F.col("day") * DAY_SECONDS
    touching = (F.col("since") < begin + DAY_SECONDS) & (F.col("until").isNull() | (F.col("until") > begin))
    periods = wanted.join(known_periods(cells, kind), "key").where(touching)
    known = periods.groupBy(F.col("key").alias("_key"), F.col("day").alias("_known_day")).agg(
        F.sort_array(F.collect_list(F.struct("name", "value", "since", "until"))).alias("_periods")
    )

    def holds(p: Column) -> Column:
        return (p["since"] <= F.col(ts)) & (p["until"].isNull() | (p["until"] > F.col(ts)))

    same = (dated[key] == known["_key"]) & (dated["_day"] == known["_known_day"])
    group = F.transform(F.filter("_periods", holds), lambda p: F.struct(p["name"].alias("name"), p["value"].alias("value")))
    joined = dated.join(known, same, "left")
    return joined.select(*labels.columns, F.coalesce(group.cast(GROUP_TYPE), empty_group()).alias(output))
