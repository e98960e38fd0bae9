"""Daily click counts of users and items, kept current from the click messages as they arrive.

Two streaming queries follow each other, each with a checkpoint of its own:

1. The first lets every message through once. For each topic partition its state holds the
   offsets seen so far as ranges. As offsets rise with arrival, these merge into a few, so that a
   copy is recognised however late it comes, and the state stays small.
2. The second counts the clicks of each user and item by local day, and upserts a count that has
   changed into the feature store. It writes whole counts, never increments, so repeating a
   micro-batch after a failure changes nothing.

The counts therefore don't depend on how the stream is cut into micro-batches, or on restarts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellar.functions.time import day_bucket
from cellar.sources.store import FeatureStore
from cellar.streaming.messages import DEFAULT_TRIGGER, decode_messages, start_sink

FEATURE = "rclk"
CLICKS = "uid string, sku long, ts long"


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add distinct offsets to ``ranges``, rows of first and last offset in order.

    Returns the new ranges and, for each offset, whether it was in none of the old ones.
    """
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    new = np.ones(len(offsets), bool)
    new[at >= 0] = offsets[at >= 0] > ranges[at[at >= 0], 1]
    parts = np.concatenate([ranges, np.column_stack([offsets[new]] * 2)])
    parts = parts[np.argsort(parts[:, 0])]
    opens = np.flatnonzero(np.append(True, parts[1:, 0] > parts[:-1, 1] + 1)) if len(parts) else np.array([], int)
    closes = np.append(opens[1:], len(parts)) - 1 if len(parts) else opens
    return np.column_stack([parts[opens, 0], parts[closes, 1]]), new


def _first_deliveries(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.array(json.loads(state.get[0]) if state.exists else [], np.int64).reshape(-1, 2)
    for frame in frames:
        frame = frame.drop_duplicates("msg_offset")
        ranges, new = add_offsets(ranges, frame["msg_offset"].to_numpy(np.int64))
        yield frame.loc[new, ["click"]]
    state.update((json.dumps(ranges.tolist()),))


def new_clicks(messages: DataFrame) -> DataFrame:
    """``uid, sku, ts`` of every valid click in a stream of messages, without redelivered copies."""
    decoded = decode_messages(messages.where("topic = 'rec_click'"))
    # One text for each click, as pandas would turn whole numbers with gaps into inexact ones.
    rows = decoded.select("topic_partition", "msg_offset", F.to_json(F.struct("uid", "sku", "ts")).alias("click"))
    once = rows.groupBy("topic_partition").applyInPandasWithState(
        _first_deliveries, "click string", "ranges string", "append", GroupStateTimeout.NoTimeout
    )
    return once.select(F.from_json("click", CLICKS).alias("c")).select("c.*").where("ts IS NOT NULL")


def daily_clicks(clicks: DataFrame, zone: str) -> DataFrame:
    """The clicks of each user and each item by local day, as cells of the feature ``rclk``."""
    user = F.when(F.col("uid") != "", F.struct(F.lit("user").alias("kind"), F.col("uid").alias("user_id"), F.lit(None).cast("long").alias("item_id")))
    item = F.when(F.col("sku").isNotNull(), F.struct(F.lit("item").alias("kind"), F.lit(None).cast("string").alias("user_id"), F.col("sku").alias("item_id")))
    keys = F.filter(F.array(user, item), lambda k: k.isNotNull())
    dated = clicks.select(day_bucket("ts", zone).alias("feature_ts"), F.inline(keys))
    counts = dated.groupBy("kind", "user_id", "item_id", "feature_ts").count()
    return counts.select(
        "kind", "user_id", "item_id", "feature_ts", F.lit(FEATURE).alias("name"), F.col("count").cast("string").alias("value")
    )


def start_click_features(
    messages: DataFrame,
    store: FeatureStore,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start both queries over a stream of messages. ``work_dir`` keeps the clicks that were let
    through and the checkpoints; starting again with the same folder goes on where it ended.

    With ``available_now`` the queries handle what is there and end.
    """
    clicks = f"{work_dir.rstrip('/')}/clicks"
    first = start_sink(new_clicks(messages), clicks, f"{clicks}-checkpoint", trigger, available_now)
    if available_now:
        first.awaitTermination()
    counted = daily_clicks(store.spark.readStream.schema(CLICKS).parquet(clicks), store.zone)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        store.append(changed)

    writer = counted.writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", f"{work_dir.rstrip('/')}/counts-checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    second = writer.start()
    if available_now:
        second.awaitTermination()
    return [first, second]
