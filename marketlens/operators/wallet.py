"""Wallet requests: deposits and withdrawals applied per user in time order.

A withdrawal goes through only if it is at most the balance at that moment,
and a refused one changes nothing, so later withdrawals see the same balance.
Money is carried through the fold as integer cents.  A busy account is split
into slices that run in parallel once the balance each one opens with is known.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.folds import chain_slices
from marketlens.schema import BALANCE
from marketlens.sources.tables import Marketplace

KINDS = ("deposit", "withdraw")
BALANCE_AFTER = "decimal(18,2)"

WALLET_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("delta_cents", T.LongType()), T.StructField("balance_cents", T.LongType()),
])


def wallet_rule(balance: int, kind: str, amount) -> tuple[bool, int]:
    """One request against a balance in cents: (accepted, new balance)."""
    if kind not in KINDS or amount is None or amount <= 0:
        return False, balance
    if kind == "deposit":
        return True, balance + amount
    if amount <= balance:
        return True, balance - amount
    return False, balance


def _wallet_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Requests sorted by (slice, user, ts, event_id); each slice starts from ``_start`` cents."""
    current, balance, last_event = None, 0, None
    for pdf in batches:
        n = len(pdf)
        parts = pdf["_part"].to_numpy()
        users = pdf["user_id"].to_numpy()
        events = pdf["event_id"].to_numpy()
        kinds = pdf["kind"].tolist()
        amounts = pdf["amount_cents"].tolist()
        start = pdf["_start"].to_numpy()
        keep = np.ones(n, dtype=bool)
        accepted = np.zeros(n, dtype=bool)
        delta = np.zeros(n, dtype=np.int64)
        after = np.zeros(n, dtype=np.int64)
        for i in range(n):
            if events[i] == last_event:
                keep[i] = False
                continue
            last_event = events[i]
            if (parts[i], users[i]) != current:
                current, balance = (parts[i], users[i]), int(start[i])
            a = amounts[i]
            a = None if a is None or pd.isna(a) else int(a)
            ok, new = wallet_rule(balance, kinds[i], a)
            accepted[i], delta[i], balance = ok, new - balance, new
            after[i] = balance
        yield pd.DataFrame({
            "event_id": events[keep], "ts": pdf["ts"].to_numpy()[keep], "user_id": users[keep],
            "accepted": accepted[keep], "delta_cents": delta[keep], "balance_cents": after[keep],
        })


SUMMARY_SCHEMA = "user_id long, _part int, _from array<long>, _change array<long>"
# A summary with more steps than this is not kept; its slice is folded once more instead.
MOST_STEPS = 1000


def balance_steps(kinds: Sequence[str], cents: Sequence[int]) -> tuple[np.ndarray, np.ndarray] | None:
    """What a run of requests does to any opening balance: from each balance on, the change it makes.

    Only a withdrawal tells balances apart, by whether they cover it.  Most
    balances take the same way, so there are few steps; None if there are more
    than ``MOST_STEPS``.
    """
    start, change = np.array([-2**62]), np.zeros(1, np.int64)  # balances may be negative
    for kind, amount in zip(kinds, cents, strict=True):
        if kind == "deposit":
            change = change + amount
            continue
        least = amount - change  # the opening balance that just covers it, on each step
        split = (least > start) & (least < np.append(start[1:], np.iinfo(np.int64).max))
        paid = np.where(start >= least, change - amount, change)
        start, change = np.concatenate([start, least[split]]), np.concatenate([paid, change[split] - amount])
        order = np.argsort(start)
        start, change = start[order], change[order]
        new = np.append(True, change[1:] != change[:-1])
        start, change = start[new], change[new]
        if len(start) > MOST_STEPS:
            return None
    return start, change


def _slice_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """:func:`balance_steps` of one slice of one account."""
    user, part = pdf["user_id"].iloc[0], pdf["_part"].iloc[0]
    pdf = pdf.sort_values(["ts", "event_id"]).drop_duplicates("event_id")
    pdf = pdf[pdf["amount_cents"].notna() & (pdf["amount_cents"] > 0) & pdf["kind"].isin(KINDS)]
    start, change = balance_steps(pdf["kind"].tolist(), pdf["amount_cents"].astype("int64").tolist()) or (None, None)
    return pd.DataFrame({"user_id": [user], "_part": [part], "_from": [start], "_change": [change]})


def _balance_after(balance: int, part: Row) -> int | None:
    """The balance after a slice that opens with ``balance``; None if its summary was not kept."""
    if part["_from"] is None:
        return None
    return balance + part["_change"][bisect_right(part["_from"], balance) - 1]


def _fold_wallets(known: DataFrame) -> DataFrame:
    """Fold every account's requests in order, splitting busy accounts into parallel slices.

    Requests are range-partitioned on (user, ts, event_id).  An account that
    spans slices gets a summary per slice: what it makes of any opening
    balance, also where some withdrawals fail.  All summaries are worked out in
    parallel.  The spanning accounts are at most one per slice boundary, so
    their summaries are a bounded set, chained on the driver and broadcast
    back.  The rare slice with too long a summary is folded once more to see
    what it leaves.
    """
    spark = known.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = known.repartitionByRange(n, "user_id", "ts", "event_id").withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint(eager=True)

    def fold(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("_part", "user_id", "ts", "event_id").select(
            "_part", "event_id", "ts", "user_id", "kind", "amount_cents", "_start"
        ).mapInPandas(_wallet_step, WALLET_SCHEMA)

    def started(starts: list) -> DataFrame:
        return F.broadcast(spark.createDataFrame(starts, "user_id long, _part int, _chained long"))

    def left_by(starts: list) -> dict[int, int]:
        rows = ranged.join(started(starts), ["user_id", "_part"]).withColumn("_start", F.col("_chained"))
        moved = {r[0]: r[1] for r in fold(rows).groupBy("user_id").agg(F.sum("delta_cents")).collect()}
        return {user: balance + moved[user] for user, _, balance in starts}

    ends = ranged.groupBy("_part").agg(
        F.min(F.struct("user_id", "opening_cents")).alias("lo"),
        F.max(F.struct("user_id", "opening_cents")).alias("hi"),
    ).collect()
    seen: dict[int, list] = {}
    for r in ends:
        for end in {tuple(r["lo"]), tuple(r["hi"])}:
            seen.setdefault(end[0], [end[1], set()])[1].add(r["_part"])
    spanning = {uid: opening for uid, (opening, parts) in seen.items() if len(parts) > 1}
    if not spanning:
        return fold(ranged.withColumn("_start", F.col("opening_cents")))
    ids = spark.createDataFrame([(u,) for u in spanning], "user_id long")
    summaries = ranged.join(F.broadcast(ids), "user_id", "left_semi").select(
        "user_id", "_part", "ts", "event_id", "kind", "amount_cents"
    ).groupBy("user_id", "_part").applyInPandas(_slice_summary, SUMMARY_SCHEMA).collect()
    starts = chain_slices(summaries, "user_id", spanning, _balance_after, left_by)
    return fold(ranged.join(started(starts), ["user_id", "_part"], "left").withColumn(
        "_start", F.coalesce("_chained", "opening_cents")))


def _cents_to_money(c) -> F.Column:
    return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast(BALANCE_AFTER)


def apply_wallet_events(m: Marketplace, events: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply wallet requests per user in (ts, event_id) order; a repeated event counts once.

    Returns one outcome per distinct event and the new ``accounts`` table.
    """
    events = m.wallet_events if events is None else events
    opening = m.accounts.select("user_id", (F.col("balance") * 100).cast("long").alias("opening_cents"))
    prepared = events.select(
        "event_id", "ts", "user_id", "kind", (F.col("amount") * 100).cast("long").alias("amount_cents")
    )
    known = prepared.join(opening, "user_id")
    # Materialised once: the outcome and the new balances are read from it.
    folded = _fold_wallets(known).checkpoint(eager=True)
    strangers = prepared.join(opening, "user_id", "left_anti").dropDuplicates(["event_id"]).select(
        "event_id", "user_id", F.lit(False).alias("accepted"),
        F.lit(None).cast(BALANCE_AFTER).alias("balance_after"),
    )
    outcome = folded.select(
        "event_id", "user_id", "accepted", _cents_to_money("balance_cents").alias("balance_after")
    ).unionByName(strangers)
    moved = folded.groupBy("user_id").agg(F.sum("delta_cents").alias("_delta"))
    accounts = m.accounts.join(moved, "user_id", "left").withColumn(
        "balance",
        (F.col("balance") + (F.coalesce("_delta", F.lit(0)).cast("decimal(20,0)") / 100)).cast(BALANCE),
    ).drop("_delta").select(*m.accounts.columns)
    return outcome, {"accounts": accounts}
