"""Message topics in batch and Structured Streaming."""

from cellar.streaming.blend import blend_requests, start_blend, store_affinity_predictor
from cellar.streaming.messages import (
    TOPICS,
    decode_messages,
    message_stream,
    quarantine_reason,
    split_line,
    start_sink,
)

__all__ = [
    "TOPICS",
    "blend_requests",
    "decode_messages",
    "message_stream",
    "quarantine_reason",
    "split_line",
    "start_blend",
    "start_sink",
    "store_affinity_predictor",
]
