"""Order actions as a stream: each event's outcome and the transitions to settle.

The status of each order and the stock of each product are stored between
micro-batches.  Within one, stock is allocated as in the batch job, so a busy
product is split over many tasks and no state grows with its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schema
from marketlens.operators.fulfilment import run_order_actions
from marketlens.sources.tables import Marketplace
from marketlens.streaming.ordered import StoredState, ordered_events, read_outcomes, start_ordered

OUTCOMES = ("event_id long, order_id long, accepted boolean, status_after string, product_id long, action string, "
            "from_status string, ts timestamp_ntz")
STATE = {"statuses": "order_id long, order_status string", "stock": "product_id long, product_stock int"}


def _known_lines(m: Marketplace, events: DataFrame, statuses: DataFrame) -> DataFrame:
    """The order lines that ``events`` name, with their present statuses."""
    first, last = events.agg(F.min("order_id"), F.max("order_id")).first()
    lines = m.order_lines.where(F.col("order_id").between(first, last))  # lets the scan skip files and row groups
    lines = lines.join(events.select("order_id").distinct(), "order_id", "left_semi")
    now = statuses.select("order_id", F.col("order_status").alias("_now"))
    return lines.join(now, "order_id", "left").withColumn("order_status", F.coalesce("_now", "order_status")).drop("_now")


def stream_order_actions(spark: SparkSession, feed: str, m: Marketplace, sink: str, checkpoint: str, delay: str = "3 days",
                         max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the order action stream against the static order lines and listings of ``m``.

    Outcomes go under ``sink``; read them with :func:`order_outcomes`.
    """
    def fold(events: DataFrame, stored: StoredState) -> tuple[DataFrame, dict[str, DataFrame]]:
        left = stored.read("stock", STATE["stock"]).withColumnRenamed("product_stock", "_now")
        listings = m.listings.join(left, "product_id", "left").withColumn("product_stock", F.coalesce("_now", "product_stock"))
        lines = _known_lines(m, events, stored.read("statuses", STATE["statuses"])).checkpoint()
        listings = listings.join(lines.select("product_id").distinct(), "product_id", "left_semi").drop("_now").checkpoint()
        detail = run_order_actions(m.with_tables(order_lines=lines, listings=listings), events).checkpoint()
        accepted = detail.where("accepted")
        statuses = accepted.groupBy("order_id").agg(F.max_by("status_after", F.struct("ts", "event_id")).alias("order_status"))
        used = accepted.where("shipped_amount > 0").groupBy("product_id").agg(F.sum("shipped_amount").alias("_used"))
        stock = listings.join(used, "product_id").select("product_id", (F.col("product_stock") - F.col("_used")).cast("int").alias("product_stock"))
        return detail.select("event_id", "order_id", "accepted", "status_after", "product_id", "action",
                             F.col("status_before").alias("from_status"), "ts"), {"statuses": statuses, "stock": stock}

    events = ordered_events(spark, feed, schema.ORDER_ACTIONS, delay, max_files_per_trigger)
    return start_ordered(events, fold, STATE, sink, checkpoint, available_now)


def order_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """Every event that the stream has decided so far."""
    return read_outcomes(spark, sink, OUTCOMES)


def transitions(outcomes: DataFrame) -> DataFrame:
    """Accepted events, shaped for :func:`marketlens.operators.fulfilment.settle_orders`."""
    return outcomes.where("accepted").select(
        "event_id", "ts", "order_id", "product_id", "action", "from_status",
        F.col("status_after").alias("to_status"),
    )
