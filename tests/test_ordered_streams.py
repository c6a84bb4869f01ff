"""The order and wallet streams on small made-up feeds, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlens.operators.fulfilment import apply_order_actions
from marketlens.operators.wallet import apply_wallet_events
from marketlens.session import new_run_dir
from marketlens.streaming import ordered, orders, wallet
from tests.builders import T0, account, frame, line, listing, market, shop

END = dt.datetime(2100, 1, 1)  # of the heartbeat row that closes a feed


def _feed(spark, table, rows, pieces):
    """Write rows in arrival order as one file for each micro-batch, then a heartbeat."""
    folder = new_run_dir(spark, "test-feed")
    for k in range(pieces):
        part = rows[k * len(rows) // pieces:(k + 1) * len(rows) // pieces]
        frame(spark, table, part).coalesce(1).write.parquet(f"{folder}/part-{k:03d}")
    frame(spark, table, [{"ts": END}]).coalesce(1).write.parquet(f"{folder}/part-999")
    return f"{folder}/*"


def _arrivals(rng, rows):
    """Some rows late by less than a day, some twice."""
    rows = [r for row in rows for r in [row] * rng.choice([1, 1, 1, 2])]
    return sorted(rows, key=lambda r: r["ts"] + dt.timedelta(hours=rng.choice([0, 0, 20])))


@pytest.mark.parametrize("merge_every", [2, 16])
def test_orders_of_a_busy_product(spark, monkeypatch, merge_every):
    """Stock and statuses pass from one micro-batch to the next, also where the whole state is stored again."""
    monkeypatch.setattr(ordered, "MERGE_EVERY", merge_every)
    rng = random.Random(merge_every)
    lines = [line(k, 7 + k % 2, 1 + (k % 5 == 0), rng.randint(1, 4), "ORDERED") for k in range(1, 60)]
    m = market(spark, listings=[listing(1, 100, stock=40), listing(2, 100, stock=3)], shops=[shop(100)], order_lines=lines)
    actions = [("ship", 100), ("ship", 100), ("cancel", None), ("finalize", None), ("return", None), ("accept_return", 100)]
    rows = []
    for k in range(240):
        order = rng.randint(1, 61)
        action, actor = rng.choice(actions)
        rows.append({"event_id": k, "ts": T0 + dt.timedelta(hours=k), "order_id": order, "action": action, "actor_id": actor or 7 + order % 2})
    feed = _feed(spark, "order_actions", _arrivals(rng, rows), 4)
    run = new_run_dir(spark, "test-orders")
    for files in (1, 2):  # the second start goes on from the checkpoint and finds nothing new
        orders.stream_order_actions(spark, feed, m, f"{run}/sink", f"{run}/checkpoint", "1 day", files).awaitTermination()
    found = orders.order_outcomes(spark, f"{run}/sink")
    wanted, tables = apply_order_actions(m, frame(spark, "order_actions", rows))
    assert sorted(found.select(wanted.columns).collect()) == sorted(wanted.collect())
    moves = orders.transitions(found)
    assert sorted(moves.collect()) == sorted(tables["transitions"].select(moves.columns).collect())


def test_wallets(spark):
    rng = random.Random(3)
    m = market(spark, accounts=[account(1, "5.00"), account(2)])
    rows = [{"event_id": k, "ts": T0 + dt.timedelta(hours=k), "user_id": rng.choice([1, 1, 2, 3]), "amount": rng.choice([None, Decimal(0), Decimal(3), Decimal(9)]),
             "kind": rng.choice(["deposit", "withdraw", "withdraw", "Deposit"])} for k in range(150)]
    feed = _feed(spark, "wallet_events", _arrivals(rng, rows), 3)
    run = new_run_dir(spark, "test-wallets")
    wallet.stream_wallet_events(spark, feed, m, f"{run}/sink", f"{run}/checkpoint", "1 day").awaitTermination()
    wanted, _ = apply_wallet_events(m, frame(spark, "wallet_events", rows))
    assert sorted(map(str, wallet.wallet_outcomes(spark, f"{run}/sink").collect())) == sorted(map(str, wanted.collect()))
    assert wallet.wallet_outcomes(spark, f"{run}/none").count() == 0
