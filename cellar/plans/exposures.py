"""Training examples from shown and clicked recommendations.

Every item that a recommendation showed is an example. It is positive if the same user clicked
the item within a week, and it carries only features that were known when it was shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.json import json_field
from cellar.operators.asof import attach_known_groups
from cellar.streaming.messages import decode_messages

CLICK_SECONDS = 7 * 86400  # how long after an exposure a click counts for it
EXPOSURE_KEY = ("topic_partition", "msg_offset", "pos")


def exposures(messages: DataFrame) -> DataFrame:
    """``topic_partition, msg_offset, pos, uid, sku, ts``: one row for each item shown, at its
    place in the message's list. Redelivered messages count once."""
    shown = decode_messages(messages.where("topic = 'rec_expose'"), keep_payload=True)
    items = F.when(F.schema_of_variant(F.variant_get("payload", "$.skus", "variant")).startswith("ARRAY"), F.variant_get("payload", "$.skus", "array<variant>"))
    whole = shown.where("uid IS NOT NULL AND ts IS NOT NULL").select(
        "topic_partition", "msg_offset", "uid", "ts", F.transform(items, lambda v: json_field(v, "$", "BIGINT", "bigint")).alias("skus")
    )
    once = whole.dropDuplicates(["topic_partition", "msg_offset"])
    listed = once.select("topic_partition", "msg_offset", "uid", "ts", F.posexplode("skus").alias("pos", "sku"))
    return listed.where("sku IS NOT NULL").select(*EXPOSURE_KEY, "uid", "sku", "ts")


def label_exposures(shown: DataFrame, messages: DataFrame, within: int = CLICK_SECONDS) -> DataFrame:
    """Add ``label``: 1 if the user clicked the item from the exposure's second to ``within`` seconds
    later, else 0.

    Time is cut into spans of ``within`` seconds. Such a click is either the last one in the
    exposure's own span or the first one in the next, so each user, item and span needs but these
    two, and an exposure meets at most one row however often the item was clicked.
    """
    clicks = decode_messages(messages.where("topic = 'rec_click'")).where(
        "uid IS NOT NULL AND sku IS NOT NULL AND ts IS NOT NULL"
    )
    span = F.floor(F.col("ts") / within)
    no_click = F.lit(None).cast("long")
    ends = F.array(
        F.struct(span.alias("span"), F.col("ts").alias("last"), no_click.alias("next")),
        F.struct((span - 1).alias("span"), no_click.alias("last"), F.col("ts").alias("next")),
    )
    near = clicks.select("uid", "sku", F.inline(ends)).groupBy("uid", "sku", "span")
    near = near.agg(F.max("last").alias("last"), F.min("next").alias("next"))
    clicked = (F.col("last") >= F.col("ts")) | (F.col("next") - within <= F.col("ts"))
    labelled = shown.withColumn("span", span).join(near, ["uid", "sku", "span"], "left")
    return labelled.select(*shown.columns, F.coalesce(clicked, F.lit(False)).cast("int").alias("label"))


def exposure_examples(messages: DataFrame, cells: DataFrame) -> DataFrame:
    """All exposures with ``label`` and ``groups``: what was known of the item and of the user."""
    labelled = label_exposures(exposures(messages), messages)
    with_item = attach_known_groups(labelled, cells, "item", "sku", "ts", "_item")
    both = attach_known_groups(with_item, cells, "user", "uid", "ts", "_user")
    return both.select(*labelled.columns, F.array("_item", "_user").alias("groups"))
