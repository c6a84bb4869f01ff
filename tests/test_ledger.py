"""The per-shop ledger adds up to the settlement ledger it summarises."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens import load_tables
from marketlens.operators import fulfilment


def test_seller_ledger_adds_up(spark, sf001):
    m = load_tables(spark, sf001)
    _, applied = fulfilment.apply_order_actions(m)
    ledger, settled = fulfilment.settle_orders(m, applied["transitions"])
    per_shop = fulfilment.seller_ledger(m, ledger)
    totals = ledger.groupBy("kind").agg(F.sum("amount").alias("a"), F.count("*").alias("n")).collect()
    by_kind = {r["kind"]: (r["a"], r["n"]) for r in totals}
    sums = per_shop.agg(F.sum("payout_amount"), F.sum("payouts"), F.sum("refund_amount"), F.sum("refunds")).first()
    assert (sums[0], sums[1]) == by_kind["payout"]
    assert (sums[2], sums[3]) == by_kind["refund"]
    # balances move by exactly the ledger's total
    before = m.accounts.agg(F.sum("balance")).first()[0]
    after = settled["accounts"].agg(F.sum("balance")).first()[0]
    payees = ledger.join(m.accounts.select(F.col("user_id").alias("payee_id")), "payee_id", "left_semi")
    assert after - before == payees.agg(F.sum("amount")).first()[0]
