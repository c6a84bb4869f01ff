"""Edge cases of shipping, checkout, order actions, settlement and wallets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import carts, fulfilment, wallet
from tests.builders import T0, account, line, listing, market, shop


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_refused_line_uses_no_stock(spark):
    m = market(spark, listings=[listing(1, 100, stock=10)], shops=[shop(100)],
               order_lines=[line(1, 7, 1, 7, "ORDERED"), line(2, 7, 1, 5, "ORDERED"), line(3, 7, 1, 3, "ORDERED")])
    out, tables = fulfilment.ship_orders(m)
    assert _rows(out, "order_id", "shipped", "stock_after") == [(1, True, 3), (2, False, 3), (3, True, 0)]
    assert tables["listings"].collect()[0]["product_stock"] == 0
    statuses = dict(_rows(tables["order_lines"], "order_id", "order_status"))
    assert statuses == {1: "SHIPPED", 2: "ORDERED", 3: "SHIPPED"}


def test_line_without_listing_is_refused(spark):
    m = market(spark, order_lines=[line(1, 7, 99, 1, "ORDERED")])
    out, _ = fulfilment.ship_orders(m)
    assert _rows(out, "order_id", "shipped", "stock_after") == [(1, False, None)]


def test_withdrawals_from_one_hundred(spark):
    ev = [{"event_id": i, "ts": T0 + dt.timedelta(minutes=i), "user_id": 1, "kind": "withdraw",
           "amount": Decimal(a)} for i, a in enumerate(["70", "50", "30"])]
    ev.append(dict(ev[1]))  # an exact repeat of an event
    m = market(spark, accounts=[account(1, "100.00")], wallet_events=ev)
    out, tables = wallet.apply_wallet_events(m)
    assert _rows(out, "event_id", "accepted", "balance_after") == [
        (0, True, Decimal("30.00")), (1, False, Decimal("30.00")), (2, True, Decimal("0.00"))]
    assert tables["accounts"].collect()[0]["balance"] == Decimal("0.00")


def test_bad_wallet_requests_are_refused(spark):
    ev = [{"event_id": 1, "ts": T0, "user_id": 1, "kind": "Deposit", "amount": Decimal("5")},
          {"event_id": 2, "ts": T0, "user_id": 1, "kind": "deposit", "amount": None},
          {"event_id": 3, "ts": T0, "user_id": 1, "kind": "deposit", "amount": Decimal("-5")},
          {"event_id": 4, "ts": T0, "user_id": 2, "kind": "deposit", "amount": Decimal("5")}]
    m = market(spark, accounts=[account(1, "10.00")], wallet_events=ev)
    out, _ = wallet.apply_wallet_events(m)
    assert _rows(out, "event_id", "accepted", "balance_after") == [
        (1, False, Decimal("10.00")), (2, False, Decimal("10.00")), (3, False, Decimal("10.00")),
        (4, False, None)]


def test_checkout_is_all_or_nothing(spark):
    m = market(spark, accounts=[account(1, "100.00"), account(2, "100.00"), account(3, "100.00")],
               listings=[listing(1, 100, price="10.00", stock=5), listing(2, 100, price="50.00", stock=50)],
               order_lines=[
                   line(1, 1, 2, 1, "SELECTED"), line(2, 1, 1, 5, "SELECTED"),  # 50 + 50: fits exactly
                   line(3, 2, 1, 6, "SELECTED"), line(4, 2, 2, 1, "SELECTED"),  # 60 then 50: over balance
                   line(5, 3, 1, 4, "SELECTED"), line(6, 3, 1, 4, "SELECTED", method="CARD"),
               ])
    out, tables = carts.checkout_carts(m)
    got = {r["buyer_id"]: (r["accepted"], r["reason"], r["failed_order_id"], r["charged"], r["new_balance"])
           for r in out.collect()}
    assert got[1] == (True, None, None, Decimal("100.00"), Decimal("0.00"))
    assert got[2] == (False, "stock", 3, Decimal("0.00"), Decimal("100.00"))
    # stock is checked per line and not reserved: two lines of 4 against stock 5 both pass
    assert got[3] == (True, None, None, Decimal("40.00"), Decimal("60.00"))
    statuses = dict(_rows(tables["order_lines"], "order_id", "order_status"))
    assert statuses == {1: "ORDERED", 2: "ORDERED", 3: "SELECTED", 4: "SELECTED", 5: "ORDERED", 6: "ORDERED"}


def test_checkout_balance_failure(spark):
    m = market(spark, accounts=[account(1, "100.00")],
               listings=[listing(1, 100, price="60.00", stock=9), listing(2, 100, price="50.00", stock=9)],
               order_lines=[line(1, 1, 1, 1, "SELECTED"), line(2, 1, 2, 1, "SELECTED")])
    out, tables = carts.checkout_carts(m)
    r = out.collect()[0]
    assert (r["accepted"], r["reason"], r["failed_order_id"], r["new_balance"]) == (False, "balance", 2, Decimal("100.00"))
    assert tables["accounts"].collect()[0]["balance"] == Decimal("100.00")


def _action(eid, oid, actor, action, minutes=0):
    return {"event_id": eid, "ts": T0 + dt.timedelta(minutes=minutes or eid), "order_id": oid,
            "actor_id": actor, "action": action}


def test_cancel_twice_refunds_once_unless_loose(spark):
    base = dict(accounts=[account(7, "0.00"), account(100, "0.00")], shops=[shop(100)],
                listings=[listing(1, 100, price="10.00")], order_lines=[line(1, 7, 1, 2, "ORDERED")],
                order_actions=[_action(1, 1, 7, "cancel"), _action(2, 1, 7, "cancel")])
    m = market(spark, **base)
    out, tables = fulfilment.apply_order_actions(m)
    assert _rows(out, "event_id", "accepted", "status_after") == [(1, True, "REJECTED"), (2, False, "REJECTED")]
    ledger, _ = fulfilment.settle_orders(m, tables["transitions"])
    assert _rows(ledger, "payee_id", "kind", "amount") == [(7, "refund", Decimal("20.00"))]
    _, loose = fulfilment.apply_order_actions(m, strict=False)
    ledger, settled = fulfilment.settle_orders(m, loose["transitions"])
    assert len(ledger.collect()) == 2
    assert dict(_rows(settled["accounts"], "user_id", "balance"))[7] == Decimal("40.00")


def test_action_rules(spark):
    m = market(spark, accounts=[account(7), account(8), account(100)], shops=[shop(100)],
               listings=[listing(1, 100, price="5.00", stock=3)],
               order_lines=[line(1, 7, 1, 2, "ORDERED"), line(2, 8, 1, 2, "ORDERED"), line(3, 7, 99, 1, "SHIPPED")],
               order_actions=[
                   _action(1, 1, 8, "ship"),       # wrong actor: the buyer cannot ship
                   _action(2, 1, 100, "Ship"),     # unknown spelling
                   _action(3, 1, 100, "ship"),     # ships, stock 3 -> 1
                   _action(4, 2, 100, "ship"),     # 2 > 1 left: refused
                   _action(5, 1, 7, "finalize"),   # buyer finalizes: seller is paid
                   _action(6, 2, 8, "cancel"),     # buyer cancels: refund
                   _action(7, 3, 7, "return"),     # order without listing: buyer actions still run
                   _action(8, 3, 100, "accept_return"),  # seller actions need a listing
                   _action(9, 42, 7, "cancel"),    # unknown order
               ])
    out, tables = fulfilment.apply_order_actions(m)
    assert _rows(out, "event_id", "accepted", "status_after") == [
        (1, False, "ORDERED"), (2, False, "ORDERED"), (3, True, "SHIPPED"), (4, False, "ORDERED"),
        (5, True, "FINALIZED"), (6, True, "REJECTED"), (7, True, "RETURNED"), (8, False, "RETURNED"),
        (9, False, None)]
    assert tables["listings"].collect()[0]["product_stock"] == 1
    ledger, settled = fulfilment.settle_orders(m, tables["transitions"])
    assert _rows(ledger, "event_id", "payee_id", "kind", "amount") == [
        (5, 100, "payout", Decimal("10.00")), (6, 8, "refund", Decimal("10.00"))]
