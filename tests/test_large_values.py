"""Ids beyond the exact range of a float, and balances beyond that of a price, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import fulfilment, wallet
from tests.builders import T0, account, line, listing, market

BIG = 1 << 60
RICH = "150000000.00"


def test_large_ids_beside_a_listing_without_seller(spark):
    later = T0 + dt.timedelta(hours=1)
    m = market(
        spark, listings=[listing(BIG + 1, BIG + 3, stock=5), listing(2, None, stock=5)],
        order_lines=[line(BIG + 5, BIG + 7, BIG + 1, 2, "ORDERED"), line(6, 7, 2, 2, "ORDERED"), line(8, 7, None, 1, "ORDERED")],
        order_actions=[{"event_id": BIG + e, "ts": later, "order_id": o, "actor_id": a, "action": "ship"}
                       for e, o, a in [(1, BIG + 5, BIG + 2), (3, BIG + 5, BIG + 3), (5, 6, BIG + 3), (7, 8, BIG + 3)]])
    out, tables = fulfilment.apply_order_actions(m)
    assert {r["event_id"] - BIG: r["accepted"] for r in out.collect()} == {1: False, 3: True, 5: False, 7: False}
    assert [r["product_id"] for r in tables["transitions"].collect()] == [BIG + 1]
    got = {r["product_id"]: (r["product_stock"], r["last_update_date"]) for r in tables["listings"].collect()}
    assert got == {BIG + 1: (3, later), 2: (5, T0)}


def test_bulk_shipping_dates_the_listings_it_changes(spark):
    m = market(spark, listings=[listing(1, 3, stock=5), listing(2, 3, stock=0)],
               order_lines=[line(1, 7, 1, 2, "ORDERED"), line(2, 7, 2, 2, "ORDERED")])
    dates = {r["product_id"]: r["last_update_date"] for r in fulfilment.ship_orders(m)[1]["listings"].collect()}
    assert dates[1] > T0 and dates[2] == T0


def test_large_balances_pass_settlement_and_wallet(spark):
    m = market(spark, accounts=[account(3, RICH)], listings=[listing(1, 3, price="10.00")],
               order_lines=[line(1, 7, 1, 2, "FINALIZED")],
               wallet_events=[{"event_id": 1, "ts": T0, "user_id": 3, "kind": "deposit", "amount": Decimal("5.00")}])
    moves = spark.createDataFrame([(1, 1, 1, "FINALIZED")], "event_id long, order_id long, product_id long, to_status string")
    settled = fulfilment.settle_orders(m, moves)[1]["accounts"].first()
    assert settled["balance"] == Decimal(RICH) + 20
    assert wallet.apply_wallet_events(m)[1]["accounts"].first()["balance"] == Decimal(RICH) + 5
