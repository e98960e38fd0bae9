"""Message topics: receive, decode and quarantine recommendation messages.

A message line is ``<prefix>@<json>``: the prefix carries a time, a host and the topic,
and everything after the first ``@`` is the JSON payload. Lines without ``@`` are all
payload. Payload fields used downstream: ``uid`` (text), ``sku`` and ``ts`` (integers)
and ``slot`` (text); a field that is missing or of another JSON type is null.

Decoding is a pure column expression, so the same function serves a batch DataFrame
and a Structured Streaming one, and the two give identical rows. Undecodable lines are
kept with their raw value and ``valid = false``.

A line is valid if its payload is exactly one JSON object, with nothing but white space around
it. Of a repeated key the last value counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.json import json_field, with_json_object
from cellar.sources.tables import MESSAGES

TOPICS = ("rec_request", "rec_click", "rec_expose")  # recommendation requests, clicks and exposures
DEFAULT_TRIGGER = "100 seconds"  # micro-batch interval of the topic readers
_JSON_SPACE = "[ \\t\\n\\r]"


def split_line(value: Column) -> tuple[Column, Column]:
    """``(prefix, body)`` of a message line: text before and after its first ``@``."""
    at = F.instr(value, "@")
    prefix = F.when(at > 0, value.substr(F.lit(1), at - 1))
    body = F.when(at > 0, value.substr(at + 1, F.length(value))).otherwise(value)
    return prefix, body


def decode_messages(df: DataFrame, value: str = "value", keep_payload: bool = False) -> DataFrame:
    """Add ``prefix``, ``body``, ``valid`` and the payload fields ``uid``, ``sku``, ``ts``, ``slot``.

    Input columns pass through unchanged; one output row per input row. With
    ``keep_payload`` the parsed payload is kept as a ``payload`` variant column (null
    when not valid), so later steps read more fields without parsing again.
    """
    prefix, body = split_line(F.col(value))
    split = df.select("*", prefix.alias("prefix"), body.alias("body"))
    parsed = with_json_object(split, "body", "_v")
    v = F.col("_v")
    return parsed.select(
        *[c for c in df.columns],
        "prefix",
        "body",
        v.isNotNull().alias("valid"),
        json_field(v, "$.uid", "STRING", "string").alias("uid"),
        json_field(v, "$.sku", "BIGINT", "bigint").alias("sku"),
        json_field(v, "$.ts", "BIGINT", "bigint").alias("ts"),
        json_field(v, "$.slot", "STRING", "string").alias("slot"),
        *([v.alias("payload")] if keep_payload else []),
    )


def quarantine_reason(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose payload does not decode, with a ``reason``.

    ``'null'`` for a null line, ``'empty'`` when the payload is empty or only white
    space, ``'malformed'`` otherwise.
    """
    decoded = decode_messages(df, value)
    reason = (
        F.when(F.col(value).isNull(), F.lit("null"))
        .when(F.col("body").rlike(f"^{_JSON_SPACE}*$"), F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )
    return decoded.where(~F.col("valid")).select(*df.columns, reason.alias("reason"))


def message_stream(
    spark: SparkSession,
    topics: Sequence[str] = TOPICS,
    source: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Message lines of ``topics`` as a streaming DataFrame.

    ``source="kafka"`` subscribes to the comma-separated topic list (the Kafka
    connector must be on the classpath; pass servers and so on in ``options``). Any
    other source is a file format whose files under ``path`` hold landed messages with
    the columns ``topic, topic_partition, msg_offset, msg_time, value``; only the
    listed topics are kept. Columns are the same in both cases.
    """
    opts = dict(options or {})
    if source == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(topics))
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("a file source needs a path")
    raw = spark.readStream.schema(MESSAGES).format(source).options(**opts).load(path)
    return raw.where(F.col("topic").isin(*topics))


def start_sink(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Write a stream to a Parquet sink table with a checkpoint.

    The file sink and the checkpoint together give exactly-once output: after a stop
    or a failure, restarting with the same checkpoint resumes where the last committed
    micro-batch ended, with no row lost or written twice. ``available_now`` processes
    what is there in micro-batches and stops.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(sink_path)
