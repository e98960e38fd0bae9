"""Jobs over the message topics: streaming receive and decode, batch decode, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.jobs import DEFAULT_ZONE
from cellar.jobs.common import Tables, output_dir
from cellar.sources.store import FeatureStore
from cellar.sources.tables import MESSAGES, table_path
from cellar.streaming.blend import (
    DEFAULT_RATIO,
    DEFAULT_WEIGHT,
    blend_requests,
    start_blend,
    store_affinity_predictor,
)
from cellar.streaming.clicks import FEATURE, start_click_features
from cellar.streaming.messages import (
    TOPICS,
    decode_messages as decode,
    message_stream as open_stream,
    quarantine_reason,
    start_sink,
)


def _landed_messages(data_dir: str) -> str:
    """Glob naming the landed message files, whether a single file or a folder."""
    return table_path(data_dir, "messages") + "*"


def _run_to_sink(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    query = start_sink(stream, f"{root}/sink", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/sink")


def message_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receive the landed topic messages as a stream into a sink table and read it back.

    The stream subscribes to the three recommendation topics; progress is kept in a
    checkpoint next to the sink, so a restart resumes without loss or repeats. Here the
    query runs until everything landed so far is processed.
    """
    root = output_dir(spark, out_dir, "message-stream")
    stream = open_stream(spark, TOPICS, source="parquet", path=_landed_messages(data_dir))
    return _run_to_sink(spark, stream, root)


MESSAGE_STREAM_SQL = """
SELECT topic, topic_partition, msg_offset, CAST(msg_time AS TIMESTAMP) AS msg_time, value FROM messages
WHERE topic IN ('rec_request', 'rec_click', 'rec_expose')
"""


def decode_message_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously decode message lines into a sink table, keeping undecodable lines."""
    root = output_dir(spark, out_dir, "decoded-messages")
    stream = spark.readStream.schema(MESSAGES).parquet(_landed_messages(data_dir))
    return _run_to_sink(spark, decode(stream), root)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode message lines in batch into prefix, body and a validity flag."""
    decoded = decode(Tables(spark, data_dir).messages)
    return decoded.select("topic", "topic_partition", "msg_offset", "value", "prefix", "body", "valid")


_DECODED = """
SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid FROM (
  SELECT *, CASE WHEN instr(value, '@') > 0 THEN substr(value, instr(value, '@') + 1) ELSE value END AS body,
         CASE WHEN instr(value, '@') > 0 THEN substr(value, 1, instr(value, '@') - 1) END AS prefix
  FROM messages)
"""
DECODE_MESSAGES_SQL = f"SELECT topic, topic_partition, msg_offset, value, prefix, body, valid FROM ({_DECODED})"
DECODE_MESSAGE_STREAM_SQL = f"""
SELECT topic, topic_partition, msg_offset, CAST(msg_time AS TIMESTAMP) AS msg_time, value, prefix, body, valid,
  CASE WHEN valid AND json_type(body, '$.uid') = 'VARCHAR' THEN json_extract_string(body, '$.uid') END AS uid,
  CASE WHEN valid AND json_type(body, '$.sku') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.sku') AS BIGINT) END AS sku,
  CASE WHEN valid AND json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.ts') AS BIGINT) END AS ts,
  CASE WHEN valid AND json_type(body, '$.slot') = 'VARCHAR' THEN json_extract_string(body, '$.slot') END AS slot
FROM ({_DECODED})
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside undecodable messages with their raw line and a reason, in their own table."""
    root = output_dir(spark, out_dir, "quarantine")
    bad = quarantine_reason(Tables(spark, data_dir).messages).select(
        "topic", "topic_partition", "msg_offset", "value", "reason"
    )
    bad.write.mode("errorifexists").parquet(root)
    return spark.read.schema(bad.schema).parquet(root)


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, topic_partition, msg_offset, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(body, '[ \\t\\n\\r]*') THEN 'empty'
            ELSE 'malformed' END AS reason
FROM ({_DECODED}) WHERE NOT valid
"""


def blend_requests_stream(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    ratio: float = DEFAULT_RATIO,
    weight: float = DEFAULT_WEIGHT,
    out_dir: str | None = None,
) -> DataFrame:
    """Blend the recommendation requests of the message stream with a predictor.

    The stream of landed request messages is decoded and, micro-batch by micro-batch,
    each request's candidates are scored by the users' stored affinity to the items
    (user-by-item purchase counts ``ub7b`` of the request's day), blended with the
    upstream scores in arm B and re-ranked. Returns the sink read back: one row per
    request and candidate.
    """
    root = output_dir(spark, out_dir, "blend")
    predictor = store_affinity_predictor(Tables(spark, data_dir).feature_cells, zone)
    stream = open_stream(spark, ("rec_request",), source="parquet", path=_landed_messages(data_dir))
    query = start_blend(stream, predictor, f"{root}/sink", f"{root}/checkpoint", ratio, weight, available_now=True)
    query.awaitTermination()
    empty = blend_requests(decode(spark.createDataFrame([], MESSAGES)), predictor, ratio, weight)
    schema = empty.schema.add("batch_id", "long")
    try:
        return spark.read.schema(schema).parquet(f"{root}/sink")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stream_click_features(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, out_dir: str | None = None
) -> DataFrame:
    """Keep each user's and item's daily click count current in a feature store, from the stream of
    landed click messages. Runs until all that has landed is counted and returns the current cells.

    Running it again with the same ``out_dir`` counts only what has landed since.
    """
    root = output_dir(spark, out_dir, "click-features")
    store = FeatureStore(spark, f"{root}/store", zone=zone)
    stream = open_stream(spark, ("rec_click",), source="parquet", path=_landed_messages(data_dir))
    start_click_features(stream, store, root, available_now=True)
    return store.latest(names=[FEATURE]).select("kind", "user_id", "item_id", "feature_ts", "name", "value")


_CLICK_DAY = (
    "CAST(epoch(timezone('Asia/Shanghai', CAST(CAST(timezone('Asia/Shanghai', to_timestamp(ts)) AS DATE) AS TIMESTAMP))) AS BIGINT)"
)
STREAM_CLICK_FEATURES_SQL = f"""
WITH clicks AS (
  SELECT DISTINCT topic_partition, msg_offset, uid, sku, {_CLICK_DAY} AS feature_ts
  FROM ({DECODE_MESSAGE_STREAM_SQL}) WHERE topic = 'rec_click' AND ts IS NOT NULL)
SELECT 'user' AS kind, uid AS user_id, CAST(NULL AS BIGINT) AS item_id, feature_ts, 'rclk' AS name, CAST(count(*) AS VARCHAR) AS value
FROM clicks WHERE uid <> '' GROUP BY uid, feature_ts
UNION ALL
SELECT 'item', NULL, sku, feature_ts, 'rclk', CAST(count(*) AS VARCHAR) FROM clicks WHERE sku IS NOT NULL GROUP BY sku, feature_ts
"""
