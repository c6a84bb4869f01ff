"""Three strikes as a stream: emit each user once, at the warning that blocks them.

Counts per user never expire.  Product warnings count but never trigger a
block; a user warning that finds three or more warnings so far does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens import schema
from marketlens.operators.reports import WARNING, integer_field, json_field, parsed
from marketlens.streaming.common import STATE_SCHEMA, load_state, read_feed, save_state, start_sink, take_ready

STRIKES = 3
OUT_SCHEMA = "user_id long, blocked_report_id long, blocked_us long, warnings long"


def _strike_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    st = load_state(state, {"count": 0, "blocked": False, "pending": []})
    for pdf in batches:
        for ts, rid, product in zip(pdf["_ts_us"], pdf["system_report_id"], pdf["is_product_warning"]):
            st["pending"].append([int(ts), int(rid), bool(product)])
    watermark = state.getCurrentWatermarkMs()
    rows = []
    for ts, rid, product in take_ready(st, watermark):
        st["count"] += 1
        if not product and not st["blocked"] and st["count"] >= STRIKES:
            st["blocked"] = True
            rows.append((key[0], rid, ts, st["count"]))
    save_state(state, st, watermark)
    if rows:
        yield pd.DataFrame(rows, columns=["user_id", "blocked_report_id", "blocked_us", "warnings"])


def strike_stream(spark: SparkSession, feed: str, delay: str,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """Users blocked by the rule; a warning may arrive up to ``delay`` after later ones and still count in order."""
    reports = read_feed(spark, feed, schema.SAVED_REPORTS, "report_date", delay, max_files_per_trigger)
    reports = reports.dropDuplicatesWithinWatermark(["system_report_id"])
    v = parsed()
    warnings = reports.where(F.col("report_name") == WARNING).select(
        "system_report_id", "_ts_us", "_event_time", integer_field(v, "user_id").alias("user_id"),
        json_field(v, "product_id", "variant").isNotNull().alias("is_product_warning"),
    ).where(F.col("user_id").isNotNull())
    out = warnings.groupBy("user_id").applyInPandasWithState(
        _strike_state, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return out.select(
        "user_id", "blocked_report_id",
        F.timestamp_micros("blocked_us").cast("timestamp_ntz").alias("blocked_at"), "warnings",
    )


def stream_strikes(spark: SparkSession, feed: str, sink: str, checkpoint: str, delay: str,
                   max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    return start_sink(strike_stream(spark, feed, delay, max_files_per_trigger), sink, checkpoint, available_now)
