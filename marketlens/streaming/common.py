"""Shared pieces of the stateful streams: event-time buffers and query plumbing."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "state string"


def load_state(state: GroupState, fresh: dict) -> dict:
    return json.loads(state.get[0]) if state.exists else fresh


def take_ready(st: dict, watermark_ms: int) -> list[list]:
    """Remove and return buffered events older than the watermark, in (time, id) order.

    Event times are buffered in microseconds; the watermark is in milliseconds.
    """
    limit = watermark_ms * 1000
    pending = st["pending"]
    ready = sorted((p for p in pending if p[0] < limit), key=lambda p: (p[0], p[1]))
    st["pending"] = [p for p in pending if p[0] >= limit]
    seen: set = set()
    unique = []
    for p in ready:
        if p[1] not in seen:
            seen.add(p[1])
            unique.append(p)
    return unique


def save_state(state: GroupState, st: dict, watermark_ms: int) -> None:
    state.update((json.dumps(st),))
    if st["pending"]:
        earliest_ms = min(p[0] for p in st["pending"]) // 1000
        state.setTimeoutTimestamp(max(earliest_ms, watermark_ms + 1))


def read_feed(spark: SparkSession, feed: str, schema: T.StructType, time_col: str, delay: str,
              max_files_per_trigger: int | None) -> DataFrame:
    """The feed as a stream with an event-time watermark on ``time_col``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed)
    return stream.withColumn("_event_time", F.col(time_col).cast("timestamp")).withWatermark(
        "_event_time", delay
    ).withColumn("_ts_us", F.unix_micros("_event_time"))


def start_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
               name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)
