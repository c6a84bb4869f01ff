"""Order actions on random feeds over a busy product equal a plain sequential model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.operators import fulfilment
from tests.builders import T0, line, listing, market
from tests.test_order_actions_model import MOVES

# Actions accepted from any status under the loose rules.
LOOSE = {"cancel", "finalize", "return", "accept_return"}

ACTIONS = ["ship", "ship", "ship", "reject", "cancel", "finalize", "return", "accept_return", "reject_return",
           "Ship", "refund"]
STATUSES = ["ORDERED", "ORDERED", "ORDERED", "SHIPPED", "RETURNED", "SELECTED", "FINALIZED"]


def sequential(lines, stock, sellers, events, strict=True):
    status = {o: s for o, (_, _, _, s) in lines.items()}
    left = dict(stock)
    out = {}
    seen = set()
    for eid, ts, oid, actor, action in sorted(events, key=lambda e: (e[1], e[0])):
        if eid in seen:
            continue
        seen.add(eid)
        if oid not in lines:
            out[eid] = (False, None)
            continue
        buyer, pid, amount, _ = lines[oid]
        rule = MOVES.get(action)
        ok = rule is not None and (status[oid] == rule[0] or (not strict and action in LOOSE))
        if ok and rule[2] == "seller":
            ok = pid in sellers and (not strict or actor == sellers[pid])
        elif ok:
            ok = actor == buyer
        if ok and action == "ship":
            ok = pid in left and 1 <= amount <= left[pid]
            if ok:
                left[pid] -= amount
        if ok:
            status[oid] = rule[1]
        out[eid] = (ok, status[oid])
    return out, left


@pytest.mark.parametrize("seed,strict", [(11, True), (12, True), (13, True), (14, False), (15, False)])
def test_random_actions_match_sequential(spark, seed, strict):
    rng = random.Random(seed)
    sellers = {1: 100, 2: 200}
    stock = {1: rng.choice([15, 60, 300]), 2: 10}
    lines = {}
    for oid in range(1, 301):
        pid = 1 if rng.random() < 0.85 else rng.choice([2, 3])
        lines[oid] = (1000 + oid % 7, pid, rng.choice([0, 1, 1, 2, 3, 5, 9]), rng.choice(STATUSES))
    events = []
    for eid in range(1, 1501):
        oid = rng.randint(1, 310)
        buyer = lines.get(oid, (1000, 1, 0, ""))[0]
        pid = lines.get(oid, (0, 1, 0, ""))[1]
        actor = rng.choice([buyer, sellers.get(pid, 100), 5])
        events.append((eid, T0 + dt.timedelta(minutes=rng.randint(0, 400)), oid, actor, rng.choice(ACTIONS)))
    events += [events[i] for i in range(0, 1500, 97)]  # repeated deliveries of some events
    m = market(spark,
               listings=[listing(p, s, stock=stock[p]) for p, s in sellers.items()],
               order_lines=[line(o, b, p, a, st) for o, (b, p, a, st) in lines.items()],
               order_actions=[{"event_id": e, "ts": t, "order_id": o, "actor_id": a, "action": x}
                              for e, t, o, a, x in events])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out, tables = fulfilment.apply_order_actions(m, strict=strict)
        got = {r["event_id"]: (r["accepted"], r["status_after"]) for r in out.collect()}
        final_stock = {r["product_id"]: r["product_stock"] for r in tables["listings"].collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, left = sequential(lines, stock, sellers, events, strict)
    assert got == want
    assert final_stock == left


@pytest.mark.parametrize("seed,strict", [(21, True), (22, False)])
def test_busy_order_split_over_slices_matches_sequential(spark, seed, strict):
    rng = random.Random(seed)
    sellers = {1: 100}
    stock = {1: 40}
    lines = {1: (1001, 1, 3, "ORDERED"), 2: (1002, 1, 2, "ORDERED"), 3: (1003, 1, 1, "SHIPPED")}
    events = []
    for eid in range(1, 1201):
        oid = 1 if rng.random() < 0.9 else rng.choice([2, 3])
        actor = rng.choice([lines[oid][0], 100, 5])
        events.append((eid, T0 + dt.timedelta(seconds=rng.randint(0, 5000)), oid, actor, rng.choice(ACTIONS)))
    events += [events[i] for i in range(0, 1200, 53)]  # repeated deliveries of some events
    m = market(spark,
               listings=[listing(1, 100, stock=40)],
               order_lines=[line(o, b, p, a, st) for o, (b, p, a, st) in lines.items()],
               order_actions=[{"event_id": e, "ts": t, "order_id": o, "actor_id": a, "action": x}
                              for e, t, o, a, x in events])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out, tables = fulfilment.apply_order_actions(m, strict=strict)
        got = {r["event_id"]: (r["accepted"], r["status_after"]) for r in out.collect()}
        final_stock = {r["product_id"]: r["product_stock"] for r in tables["listings"].collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, left = sequential(lines, stock, sellers, events, strict)
    assert got == want
    assert final_stock == left


@pytest.mark.parametrize("strict", [True, False])
def test_busy_order_without_status_matches_sequential(spark, strict):
    rng = random.Random(31)
    sellers = {1: 100}
    stock = {1: 10}
    lines = {1: (1001, 1, 2, None), 2: (1002, 1, 1, "ORDERED")}
    events = []
    for eid in range(1, 601):
        oid = 1 if rng.random() < 0.9 else 2
        actor = rng.choice([lines[oid][0], 100, 5])
        events.append((eid, T0 + dt.timedelta(seconds=rng.randint(0, 3000)), oid, actor, rng.choice(ACTIONS)))
    m = market(spark,
               listings=[listing(1, 100, stock=10)],
               order_lines=[line(o, b, p, a, st) for o, (b, p, a, st) in lines.items()],
               order_actions=[{"event_id": e, "ts": t, "order_id": o, "actor_id": a, "action": x}
                              for e, t, o, a, x in events])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out, _ = fulfilment.apply_order_actions(m, strict=strict)
        got = {r["event_id"]: (r["accepted"], r["status_after"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, _ = sequential(lines, stock, sellers, events, strict)
    assert got == want
