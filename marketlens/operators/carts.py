"""Carts: bulk cart changes, quantity edits and checkout.

Checkout needs no fold: one failing line voids the whole cart, so the first
failing line is found from a running sum of wallet-paid costs per buyer.  The
running sums use :func:`running_totals`, which splits a bulk buyer's lines
over several tasks instead of sorting them in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import line_total
from marketlens.functions.ranking import running_totals
from marketlens.functions.status import CART
from marketlens.operators.tables import append_rows, new_ids, once, split_rows
from marketlens.schema import BALANCE
from marketlens.sources.tables import Marketplace

# Address stored on a new cart line until the buyer enters one.
PLACEHOLDER_ADDRESS = "address pending"


def checkout_carts(m: Marketplace, buyers: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Check out whole carts: every line becomes ORDERED, or none does.

    Lines are taken in order_id order.  A line fails if its quantity exceeds
    the stock, or else, if paid from the wallet, if the running wallet-paid
    cost (this line included) exceeds the balance (0 without an account).
    """
    cart = m.order_lines.where(F.col("order_status") == CART)
    if buyers is not None:
        cart = cart.join(buyers.select("buyer_id").distinct(), "buyer_id", "left_semi")
    priced = cart.select("order_id", "buyer_id", "product_id", "order_amount", "payment_method").join(
        m.listings.select("product_id", "product_price", "product_stock"), "product_id"
    ).withColumn("_cost", line_total("order_amount", "product_price")).withColumn(
        "_wallet_cost", F.when(F.col("payment_method") == "BALANCE", F.col("_cost")).otherwise(F.lit(0))
    )
    balances = m.accounts.select(F.col("user_id").alias("buyer_id"), "balance")
    run = running_totals(priced, ["buyer_id"], ["order_id"], {"_spent": "_wallet_cost"}, position=None)
    judged = run.join(balances, "buyer_id", "left").withColumn(
        "_reason",
        F.when(F.col("order_amount") > F.col("product_stock"), "stock").when(
            (F.col("payment_method") == "BALANCE") & (F.col("_spent") > F.coalesce("balance", F.lit(0))),
            "balance",
        ),
    )
    verdict = judged.groupBy("buyer_id").agg(
        F.count("*").alias("lines"),
        F.min(F.when(F.col("_reason").isNotNull(), F.struct("order_id", "_reason"))).alias("_first"),
        F.sum("_wallet_cost").alias("_total"),
        F.max("balance").alias("balance"),
    )
    accepted = F.col("_first").isNull()
    charged = F.when(accepted, F.col("_total")).otherwise(F.lit(0)).cast("decimal(31,2)")
    outcome = verdict.select(
        "buyer_id", accepted.alias("accepted"), F.col("_first._reason").alias("reason"),
        F.col("_first.order_id").alias("failed_order_id"), "lines", charged.alias("charged"),
        (F.col("balance") - charged).cast(BALANCE).alias("new_balance"),
    )
    ok_buyers = outcome.where("accepted").select("buyer_id", "charged")
    ordered = cart.join(ok_buyers, "buyer_id", "left_semi").join(
        m.listings.select("product_id"), "product_id", "left_semi"
    ).select("order_id", F.lit("ORDERED").alias("_new"))
    in_cart, others = split_rows(m.order_lines, F.col("order_status") == CART)
    new_lines = in_cart.join(ordered, "order_id", "left").withColumn(
        "order_status", F.coalesce("_new", "order_status")
    ).select(*m.order_lines.columns).unionByName(others)
    new_accounts = m.accounts.join(
        ok_buyers.withColumnRenamed("buyer_id", "user_id"), "user_id", "left"
    ).withColumn(
        "balance", (F.col("balance") - F.coalesce("charged", F.lit(0))).cast(BALANCE)
    ).drop("charged").select(*m.accounts.columns)
    return outcome, {"order_lines": new_lines, "accounts": new_accounts}


def update_carts(m: Marketplace, edits: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Edit cart quantities; one refused edit voids all of that buyer's edits.

    ``edits`` has event_id, ts, buyer_id, order_id, quantity and, optionally,
    payment_method, card_number and address.  An edit of line L is refused if
    L's new quantity plus all the buyer's other lines of the product, in any
    status, exceeds stock; each edit sees the buyer's earlier edits applied.
    Only the buyer's own cart lines whose product has a listing can be edited.
    """
    lines = m.order_lines.select("order_id", "buyer_id", "product_id", "order_amount", "order_status")
    base = m.order_lines.groupBy("buyer_id", "product_id").agg(F.sum("order_amount").alias("_base"))
    stock = m.listings.select("product_id", "product_stock")
    e = edits.alias("e").join(lines.alias("l"), "order_id").where(
        (F.col("e.buyer_id") == F.col("l.buyer_id")) & (F.col("order_status") == CART)
    ).select("event_id", "ts", "order_id", F.col("l.buyer_id").alias("buyer_id"), "product_id",
             "order_amount", "quantity").join(stock, "product_id")
    per_line = Window.partitionBy("order_id").orderBy("ts", "event_id")
    e = e.withColumn(
        "_delta", F.col("quantity") - F.coalesce(F.lag("quantity").over(per_line), F.col("order_amount"))
    )
    run = running_totals(e, ["buyer_id", "product_id"], ["ts", "event_id"], {"_moved": "_delta"}, position=None)
    judged = run.join(base, ["buyer_id", "product_id"]).withColumn(
        "_refused", (F.col("_base") + F.col("_moved")) > F.col("product_stock")
    )
    outcome = judged.groupBy("buyer_id").agg(
        F.count("*").alias("edits"),
        F.min(F.when(F.col("_refused"), F.struct("ts", "event_id", "order_id"))).alias("_first"),
    ).select(
        "buyer_id", F.col("_first").isNull().alias("accepted"), "edits",
        F.col("_first.order_id").alias("first_refused_order_id"),
    )
    applied = judged.join(outcome.where("accepted").select("buyer_id"), "buyer_id", "left_semi")
    cols = [c for c in ("payment_method", "card_number", "address") if c in edits.columns]
    last = applied.join(edits.select("event_id", *cols), "event_id", "left") if cols else applied
    latest = last.groupBy("order_id").agg(
        F.max_by(F.struct("quantity", *cols), F.struct("ts", "event_id")).alias("_new")
    )
    in_cart, others = split_rows(m.order_lines, F.col("order_status") == CART)
    new_lines = in_cart.join(latest, "order_id", "left").withColumn(
        "order_amount", F.coalesce("_new.quantity", "order_amount")
    )
    if "payment_method" in cols:
        new_lines = new_lines.withColumn("payment_method", F.coalesce("_new.payment_method", "payment_method"))
        card = F.when(F.col("payment_method") == "CARD", F.coalesce("_new.card_number", "card_number"))
        new_lines = new_lines.withColumn("card_number", F.when(F.col("_new").isNull(), F.col("card_number")).otherwise(card))
    if "address" in cols:
        new_lines = new_lines.withColumn("order_address", F.coalesce("_new.address", "order_address"))
    new_lines = new_lines.select(*m.order_lines.columns).unionByName(others)
    return outcome, {"order_lines": new_lines}


def apply_cart_changes(m: Marketplace, changes: DataFrame, day: dt.date | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add cart lines, or delete a buyer's own cart lines, in bulk.

    ``changes`` has event_id, ts, op ('add' or 'delete'), buyer_id, product_id,
    order_id and quantity (for adds).  An add needs an existing product and a
    quantity of at least 1; it becomes a SELECTED, BALANCE line with the
    placeholder address, dated the day of its ``ts`` (or ``day``).  It may
    bring the new line's id, which must be free, and a later delete may name
    it; without one it gets the next id, in (ts, event_id) order.  A line can
    be deleted once.
    """
    changes, at = once(changes), F.struct("ts", "event_id")
    adds = new_ids(changes.where(F.col("op") == "add"), m.order_lines, "order_id")
    valid_add = adds.join(m.listings.select("product_id"), "product_id", "left_semi").where(F.col("quantity") >= 1)
    new_rows = valid_add.select(
        "event_id", "ts", "order_id", F.lit(CART).alias("order_status"),
        F.col("quantity").cast("int").alias("order_amount"),
        (F.lit(day) if day is not None else F.to_date("ts")).alias("order_date"),
        F.lit(PLACEHOLDER_ADDRESS).alias("order_address"), F.lit("BALANCE").alias("payment_method"),
        "buyer_id", "product_id",
    )
    appended, assigned = append_rows(m.order_lines, new_rows, "order_id", ["ts", "event_id"], "order_lines")
    assigned = assigned.checkpoint()
    in_cart = m.order_lines.where(F.col("order_status") == CART).select("order_id", "buyer_id").unionByName(
        assigned.select("order_id", "buyer_id"))
    added_at = assigned.select("order_id", at.alias("_added"))
    own = changes.where(F.col("op") == "delete").select("event_id", "ts", "buyer_id", "order_id").join(
        in_cart, ["order_id", "buyer_id"], "left_semi").join(added_at, "order_id", "left").where(
        F.col("_added").isNull() | (F.col("_added") < at))
    gone = own.groupBy("order_id").agg(F.min(at)["event_id"].alias("event_id")).checkpoint()
    deletable, others = split_rows(appended, F.col("order_status") == CART)
    remaining = deletable.join(gone.select("order_id"), "order_id", "left_anti").unionByName(others)
    outcome = changes.select("event_id", "op").join(
        assigned.select("event_id", F.col("order_id").alias("new_order_id")), "event_id", "left"
    ).join(gone.select("event_id", F.lit(True).alias("_deleted")), "event_id", "left").select(
        "event_id", "op",
        (F.col("new_order_id").isNotNull() | F.col("_deleted").isNotNull()).alias("accepted"),
        "new_order_id",
    )
    return outcome, {"order_lines": remaining}
