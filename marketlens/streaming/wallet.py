"""Wallet requests as a stream: one outcome and the balance after it, per event.

Balances are stored between micro-batches.  Within one, requests are folded as
in the batch job, which splits a busy account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schema
from marketlens.operators.wallet import BALANCE_AFTER, apply_wallet_events
from marketlens.sources.tables import Marketplace
from marketlens.streaming.ordered import StoredState, ordered_events, read_outcomes, start_ordered

OUTCOMES = f"event_id long, user_id long, accepted boolean, balance_after {BALANCE_AFTER}"
STATE = {"balances": f"user_id long, balance {schema.BALANCE.simpleString()}"}


def stream_wallet_events(spark: SparkSession, feed: str, m: Marketplace, sink: str, checkpoint: str, delay: str = "3 days",
                         max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the wallet stream from the balances in ``m.accounts``; with ``available_now`` it stops at the feed's end.

    Outcomes go under ``sink``; read them with :func:`wallet_outcomes`.
    """
    def fold(events: DataFrame, stored: StoredState) -> tuple[DataFrame, dict[str, DataFrame]]:
        now = stored.read("balances", STATE["balances"]).withColumnRenamed("balance", "_now")
        accounts = m.accounts.join(events.select("user_id").distinct(), "user_id", "left_semi").join(now, "user_id", "left")
        accounts = accounts.withColumn("balance", F.coalesce("_now", "balance")).drop("_now").checkpoint()
        outcome, tables = apply_wallet_events(m.with_tables(accounts=accounts), events)
        return outcome, {"balances": tables["accounts"].select("user_id", "balance")}

    events = ordered_events(spark, feed, schema.WALLET_EVENTS, delay, max_files_per_trigger)
    return start_ordered(events, fold, STATE, sink, checkpoint, available_now)


def wallet_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """Every request that the stream has decided so far."""
    return read_outcomes(spark, sink, OUTCOMES)
