"""Shipping a hot product split over many slices equals shipping it line by line."""

from __future__ import annotations

import random

import pytest

from marketlens.operators import fulfilment
from tests.builders import line, listing, market


def sequential(lines, stocks):
    left = dict(stocks)
    out = {}
    for oid, pid, amount in sorted(lines, key=lambda x: (x[1], x[0])):
        ok = 1 <= amount <= left[pid]
        if ok:
            left[pid] -= amount
        out[oid] = (ok, left[pid])
    return out


@pytest.mark.parametrize("seed,hot_stock,huge_amount", [
    (1, 500, 150), (2, 37, 150), (3, 100_000, 150), (4, -3, 150), (5, 30_000, 150),
    # Large amounts against a large stock: refusals leave much stock for later requests.
    (6, 10_000_000, 70_000), (7, 200_000, 70_000),
])
def test_sliced_shipping_matches_sequential(spark, seed, hot_stock, huge_amount):
    rng = random.Random(seed)
    stocks = {1: hot_stock, 2: 40, 3: 0}
    lines = []
    for oid in range(1, 1201):
        pid = 1 if rng.random() < 0.8 else rng.choice([2, 3])
        amount = rng.choice([0, 1, 1, 2, 3, 5, 8, 20, 150, -1, huge_amount, 60])
        lines.append((oid, pid, amount))
    m = market(spark, listings=[listing(p, 100, stock=s) for p, s in stocks.items()],
               order_lines=[line(o, 7, p, a, "ORDERED") for o, p, a in lines])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out, tables = fulfilment.ship_orders(m)
        got = {r["order_id"]: (r["shipped"], r["stock_after"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sequential(lines, stocks)
    final = {r["product_id"]: r["product_stock"] for r in tables["listings"].collect()}
    want = sequential(lines, stocks)
    for pid, s in stocks.items():
        last = [want[o][1] for o, p, _ in sorted(lines) if p == pid]
        assert final[pid] == (last[-1] if last else s)
