"""The order action job equals a plain sequential model over the whole feed."""

from __future__ import annotations

import pandas as pd

from marketlens import jobs

MOVES = {
    "ship": ("ORDERED", "SHIPPED", "seller"), "reject": ("ORDERED", "REJECTED", "seller"),
    "cancel": ("ORDERED", "REJECTED", "buyer"), "finalize": ("SHIPPED", "FINALIZED", "buyer"),
    "return": ("SHIPPED", "RETURNED", "buyer"), "accept_return": ("RETURNED", "RETURN_FINALIZED", "seller"),
    "reject_return": ("RETURNED", "RETURN_REJECTED", "seller"),
}


def sequential_model(folder: str) -> dict[int, tuple]:
    lines = pd.read_parquet(f"{folder}/order_lines.parquet").set_index("order_id")
    listings = pd.read_parquet(f"{folder}/listings.parquet").set_index("product_id")
    events = pd.read_parquet(f"{folder}/order_actions.parquet").drop_duplicates("event_id")
    events = events.sort_values(["ts", "event_id"])
    status = lines["order_status"].to_dict()
    stock = listings["product_stock"].to_dict()
    out = {}
    for e in events.itertuples():
        if e.order_id not in status:
            out[e.event_id] = (e.order_id, False, None)
            continue
        line = lines.loc[e.order_id]
        pid = line["product_id"]
        rule = MOVES.get(e.action)
        ok = rule is not None and status[e.order_id] == rule[0]
        if ok and rule[2] == "seller":
            ok = pid in listings.index and e.actor_id == listings.loc[pid, "seller_id"]
        elif ok:
            ok = e.actor_id == line["buyer_id"]
        if ok and e.action == "ship":
            ok = pid in stock and 1 <= line["order_amount"] <= stock[pid]
            if ok:
                stock[pid] -= line["order_amount"]
        if ok:
            status[e.order_id] = rule[1]
        out[e.event_id] = (e.order_id, bool(ok), status[e.order_id])
    return out


def test_order_actions_match_sequential_model(spark, sf001):
    got = {r["event_id"]: (r["order_id"], r["accepted"], r["status_after"])
           for r in jobs.apply_order_actions(spark, sf001).collect()}
    assert got == sequential_model(sf001)
