"""Personalised blending of recommendation requests under an A/B split.

A recommendation request carries a user (``uid``), a time (``ts``), a slot, an A/B arm
(``ab``) and the candidate items (``cands``) with the upstream ranker's ``scores``.
Blending re-ranks the candidates of treatment requests:

    blended = (1 - weight) * score + weight * predicted        (arm B)
    blended = score                                            (arm A)

``predicted`` comes from a predictor: a DataFrame-to-DataFrame function that receives
one row per (request, candidate) and adds a ``predicted`` column. A remote model service
is called from such a function with ``mapInPandas`` in Arrow batches; a store-backed
predictor (``store_affinity_predictor``) scores candidates by the user's stored
affinity to the item. A request's arm is its ``ab`` field when that is ``A`` or ``B``;
otherwise a stable hash of the user sends ``ratio`` of users to B.

In a stream the blend runs once per micro-batch (``foreachBatch``): each batch is an
ordinary DataFrame, so the predictor may join static tables, and the batch's output is
written to a folder named after the batch id, which makes a replayed batch overwrite
its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.time import day_bucket
from cellar.operators.cells import kind_groups
from cellar.streaming.messages import decode_messages

Predictor = Callable[[DataFrame], DataFrame]
DEFAULT_RATIO = 0.2  # share of users sent to the blended arm when a request names none
DEFAULT_WEIGHT = 0.5  # weight of the predictor's score in the blend
_HASH_BUCKETS = 10_000
REQUEST_KEY = ("topic", "topic_partition", "msg_offset")


def request_fields(decoded: DataFrame) -> DataFrame:
    """Valid request messages with their arm field and aligned candidate and score lists.

    Uses the ``payload`` column of ``decode_messages(..., keep_payload=True)`` when
    present, else parses the body.
    """
    v = F.col("payload") if "payload" in decoded.columns else F.try_parse_json(F.col("body"))
    return decoded.where(F.col("valid") & (F.col("topic") == F.lit("rec_request"))).select(
        *REQUEST_KEY,
        "uid",
        "ts",
        "slot",
        F.try_variant_get(v, "$.ab", "string").alias("ab"),
        F.try_variant_get(v, "$.cands", "array<bigint>").alias("cands"),
        F.try_variant_get(v, "$.scores", "array<double>").alias("scores"),
    )


def assign_arm(uid: Column, ab: Column, ratio: float) -> Column:
    """The request's own arm when it names one, else B for ``ratio`` of users by a stable hash."""
    bucket = F.pmod(F.xxhash64(F.coalesce(uid, F.lit(""))), F.lit(_HASH_BUCKETS))
    hashed = F.when(bucket < F.lit(int(ratio * _HASH_BUCKETS)), F.lit("B")).otherwise(F.lit("A"))
    return F.when(ab.isin("A", "B"), ab).otherwise(hashed)


def candidate_rows(requests: DataFrame, ratio: float) -> DataFrame:
    """One row per request and candidate, with its position, upstream score and arm."""
    with_arm = requests.withColumn("arm", assign_arm(F.col("uid"), F.col("ab"), ratio))
    pairs = with_arm.select(
        *REQUEST_KEY, "uid", "ts", "slot", "arm",
        F.posexplode(F.arrays_zip(F.col("cands").alias("cand"), F.col("scores").alias("score"))).alias("position", "_c"),
    )
    return pairs.select(
        *REQUEST_KEY, "uid", "ts", "slot", "arm", "position", F.col("_c.cand").alias("cand"), F.col("_c.score").alias("score")
    ).where(F.col("cand").isNotNull())


def blend_requests(
    decoded: DataFrame,
    predictor: Predictor,
    ratio: float = DEFAULT_RATIO,
    weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Blend and re-rank the candidates of decoded request messages (a batch DataFrame).

    Output: one row per request and candidate with ``arm``, ``position`` (upstream
    order), ``score``, ``predicted`` (null in arm A), ``blended`` and ``rank`` (1 is
    first). Arm B ranks by ``blended``, ties keeping the upstream order; arm A keeps the
    upstream order. Redelivered copies of a request (same topic, partition and offset)
    are blended once; the copies collapse in a map-side-combined aggregation, so a window
    holds exactly one request's candidates.
    """
    requests = request_fields(decoded).dropDuplicates(list(REQUEST_KEY))
    rows = candidate_rows(requests, ratio)
    treat = F.col("arm") == F.lit("B")
    # The predictor sees only the arm that uses its scores.
    control = rows.where(~treat).withColumn("predicted", F.lit(None).cast("double"))
    scored = predictor(rows.where(treat)).unionByName(control, allowMissingColumns=True)
    blended = F.when(
        treat, (1 - weight) * F.coalesce(F.col("score"), F.lit(0.0)) + weight * F.coalesce(F.col("predicted"), F.lit(0.0))
    ).otherwise(F.col("score"))
    out = scored.select(
        *REQUEST_KEY, "uid", "ts", "slot", "arm", "position", "cand", "score",
        F.when(treat, F.col("predicted")).alias("predicted"), blended.alias("blended"),
    )
    # Arm B ranks by the blend; arm A keeps the upstream order.
    first_key = F.when(F.col("arm") == F.lit("B"), F.col("blended"))
    order = Window.partitionBy(*REQUEST_KEY).orderBy(first_key.desc_nulls_last(), F.col("position"))
    return out.withColumn("rank", F.row_number().over(order))


def store_affinity_predictor(cells: DataFrame, zone: str, name: str = "ub7b", attr_cate: int = 2) -> Predictor:
    """Score candidates by the user's stored affinity to the item on the request's day.

    The affinity is the current user-by-item cross feature ``name`` (a purchase count),
    squashed to ``count / (1 + count)``; a candidate without one scores 0. Each call
    reads the store only for the days its requests fall on.
    """

    def predict(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_day", day_bucket("ts", zone))
        first, last = keyed.agg(F.min("_day"), F.max("_day")).first()
        source = cells.where(
            (F.col("name") == F.lit(name)) & F.col("feature_ts").between(F.lit(first), F.lit(last))
        )
        affinity = kind_groups(source, "cross", attr_cate).select(
            F.col("user_id").alias("_u"),
            F.col("attr_id").alias("_a"),
            F.col("feature_ts").alias("_t"),
            F.col("features")[0]["value"].try_cast("double").alias("_count"),
        )
        joined = keyed.join(
            affinity,
            (keyed["uid"] == affinity["_u"]) & (keyed["cand"] == affinity["_a"]) & (keyed["_day"] == affinity["_t"]),
            "left",
        )
        count = F.greatest(F.coalesce(F.col("_count"), F.lit(0.0)), F.lit(0.0))
        return joined.withColumn("predicted", count / (F.lit(1.0) + count)).drop("_day", "_u", "_a", "_t", "_count")

    return predict


def start_blend(
    messages: DataFrame,
    predictor: Predictor,
    sink_path: str,
    checkpoint: str,
    ratio: float = DEFAULT_RATIO,
    weight: float = DEFAULT_WEIGHT,
    trigger: str | None = "100 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Blend a stream of raw message lines micro-batch by micro-batch into ``sink_path``.

    Each batch's result goes to ``<sink_path>/batch_id=<n>``, overwritten if the batch
    is replayed after a failure, so the sink holds every batch exactly once.
    """
    decoded = decode_messages(messages, keep_payload=True)

    def blend_batch(batch: DataFrame, batch_id: int) -> None:
        result = blend_requests(batch, predictor, ratio, weight)
        result.write.mode("overwrite").parquet(f"{sink_path.rstrip('/')}/batch_id={batch_id}")

    writer = decoded.writeStream.foreachBatch(blend_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
