"""Fulfilment: shipping against stock, the order status machine, and settlement.

Stock is per product and status is per order, and shipping couples the two:
a line's ship depends on every earlier ship of the same product.  Stock is
therefore allocated by product, in order_id order for bulk shipping and in
(ts, event_id) order for actions, over range slices chained by small per-slice
summaries, so a busy product is never handled in one task.  Actions otherwise
fold per order.  Everything around the folds (deduplication of unknown orders,
new snapshots, the ledger) is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.folds import chain_slices
from marketlens.functions.measures import line_total
from marketlens.functions.status import PAYOUT_TO_SELLER, REFUND_TO_BUYER, TRANSITIONS
from marketlens.operators.tables import split_rows
from marketlens.schema import BALANCE
from marketlens.sources.tables import Marketplace

SHIP_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("order_amount", T.IntegerType()),
    T.StructField("shipped", T.BooleanType()), T.StructField("stock_after", T.IntegerType()),
])


def _ship_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ship lines sorted by (slice, product, order id), each slice starting from ``_start``."""
    current, stock = None, 0
    for pdf in batches:
        parts = pdf["_part"].to_numpy()
        pids = pdf["product_id"].to_numpy()
        amounts = pdf["order_amount"].to_numpy()
        start = pdf["_start"].to_numpy()
        shipped = np.zeros(len(pdf), dtype=bool)
        after = np.zeros(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            if (parts[i], pids[i]) != current:
                current, stock = (parts[i], pids[i]), int(start[i])
            a = int(amounts[i])
            if 1 <= a <= stock:
                stock -= a
                shipped[i] = True
            after[i] = stock
        yield pd.DataFrame({
            "order_id": pdf["order_id"].to_numpy(), "product_id": pids,
            "order_amount": amounts, "shipped": shipped, "stock_after": after.astype(np.int32),
        })


def _stock_after(stock: int, part: Row) -> int | None:
    """Stock left after a slice that grants all of its requests, or none; None if it may grant some."""
    if part["_demand"] and stock >= part["_demand"]:
        return stock - part["_demand"]
    return stock if part["_least"] is None or stock < part["_least"] else None


def allocate_stock(requests: DataFrame, order: list[str]) -> DataFrame:
    """Allocate each product's stock to its requests in ``order``; a request that does not fit is refused.

    ``requests`` has order_id, product_id, order_amount, product_stock (the
    product's opening stock) and the ``order`` columns, which must be total
    within a product.  A request is granted if 1 <= amount <= remaining stock,
    which then drops; a refused request uses nothing.

    Requests are range-partitioned on (product, order), so a product with
    very many requests is split into slices in order.  Only products spanning
    a slice boundary need to be chained (at most one per boundary), so their
    per-slice summaries are bounded by the partition count: they are collected,
    and the chained starting stocks are broadcast.  A slice that can grant only
    some of its requests is shipped once more to see what it leaves.  Each such
    slice uses stock up, so few of them come before the rest is refused whole.
    """
    spark = requests.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = requests.repartitionByRange(n, "product_id", *order).withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint(eager=True)

    def ship(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("_part", "product_id", *order).select(
            "_part", "order_id", "product_id", "order_amount", "_start"
        ).mapInPandas(_ship_step, SHIP_SCHEMA)

    def started(starts: list) -> DataFrame:
        return F.broadcast(spark.createDataFrame(starts, "product_id long, _part int, _chained long"))

    def left_by(starts: list) -> dict[int, int]:
        rows = ranged.join(started(starts), ["product_id", "_part"]).withColumn("_start", F.col("_chained"))
        # stock only falls, so the least is what the slice leaves
        return {r[0]: r[1] for r in ship(rows).groupBy("product_id").agg(F.min("stock_after")).collect()}

    # Slices cover contiguous product ranges, so a product spans slices only if it
    # ends one slice and starts the next: the first and last product of every
    # slice (one row per slice, a bounded summary) tell which products span.
    ends = ranged.groupBy("_part").agg(
        F.min(F.struct("product_id", "product_stock")).alias("lo"),
        F.max(F.struct("product_id", "product_stock")).alias("hi"),
    ).collect()
    seen: dict[int, list] = {}
    for r in ends:
        for end in {(r["lo"]["product_id"], r["lo"]["product_stock"]), (r["hi"]["product_id"], r["hi"]["product_stock"])}:
            seen.setdefault(end[0], [end[1], set()])[1].add(r["_part"])
    openings = {pid: opening for pid, (opening, parts) in seen.items() if len(parts) > 1}
    if not openings:
        return ship(ranged.withColumn("_start", F.col("product_stock")))
    spanning = F.broadcast(spark.createDataFrame([(pid,) for pid in openings], "product_id long"))
    valid = F.when(F.col("order_amount") >= 1, F.col("order_amount"))
    # One row per slice of a spanning product: at most two per slice.
    summary = ranged.join(spanning, "product_id", "left_semi").groupBy("product_id", "_part").agg(
        F.coalesce(F.sum(valid), F.lit(0)).alias("_demand"), F.min(valid).alias("_least")
    ).collect()
    starts = chain_slices(summary, "product_id", openings, _stock_after, left_by)
    return ship(ranged.join(started(starts), ["product_id", "_part"], "left").withColumn(
        "_start", F.coalesce("_chained", "product_stock")))


def _use_stock(m: Marketplace, used: DataFrame) -> DataFrame:
    """The listings without the stock ``_used``, updated at ``_at``."""
    return m.listings.join(used, "product_id", "left").withColumn(
        "product_stock", (F.col("product_stock") - F.coalesce("_used", F.lit(0))).cast("int")
    ).withColumn("last_update_date", F.greatest("last_update_date", "_at")).select(*m.listings.columns)


def _set_status(m: Marketplace, new: DataFrame, may_change: Column) -> DataFrame:
    """The order lines with the status ``_new`` where ``new`` has one; only lines that ``may_change`` are looked up."""
    open_lines, others = split_rows(m.order_lines, may_change)
    return open_lines.join(new, "order_id", "left").withColumn(
        "order_status", F.coalesce("_new", "order_status")
    ).select(*m.order_lines.columns).unionByName(others)


def ship_orders(m: Marketplace, lines: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Ship ORDERED lines against stock, per product in order_id order.

    A line ships if 1 <= quantity <= remaining stock; a refused line uses
    nothing, so a later smaller line may still ship.  Returns the outcome per
    line and the new ``order_lines`` and ``listings`` tables.  Stock is
    allocated by :func:`allocate_stock`, which splits a hot product into
    slices that ship in parallel.
    """
    requests = lines if lines is not None else m.order_lines.where(F.col("order_status") == "ORDERED")
    requests = requests.select("order_id", "product_id", "order_amount")
    stock = m.listings.select("product_id", "product_stock")
    folded = allocate_stock(requests.join(stock, "product_id"), ["order_id"])
    unlisted = requests.join(stock, "product_id", "left_anti").select(
        "order_id", "product_id", "order_amount", F.lit(False).alias("shipped"),
        F.lit(None).cast("int").alias("stock_after"),
    )
    # Materialised once: the outcome and both new tables are read from it.
    outcome = folded.unionByName(unlisted).checkpoint(eager=True)
    shipped = outcome.where("shipped").select("order_id", F.lit("SHIPPED").alias("_new"))
    new_lines = _set_status(m, shipped, F.col("order_status") == "ORDERED" if lines is None else F.lit(True))
    used = outcome.where("shipped").groupBy("product_id").agg(F.sum("order_amount").alias("_used"))
    new_listings = _use_stock(m, used.withColumn("_at", F.localtimestamp()))
    result = outcome.select("order_id", "product_id", "shipped", "stock_after")
    return result, {"order_lines": new_lines, "listings": new_listings}


# ---------------------------------------------------------------- order actions

ACTION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("status_before", T.StringType()), T.StructField("status_after", T.StringType()),
    T.StructField("shipped_amount", T.IntegerType()),
])
# Actions that skip the from-state check under the loose rules (strict=False).
_LOOSE_STATE = {"cancel", "finalize", "return", "accept_return"}


class OrderMachine:
    """Status per order and stock per product, advanced one action at a time."""

    def __init__(self, strict: bool = True):
        self.strict = strict
        self.product = None
        self.stock = None
        self.status: dict[int, str] = {}

    def start_product(self, product_id, stock):
        self.product = product_id
        self.stock = None if stock is None or pd.isna(stock) else int(stock)
        self.status = {}

    def apply(self, order_id, initial_status, action, may, amount):
        """Return (accepted, status before, status after, shipped amount)."""
        status = self.status.setdefault(order_id, initial_status)
        granted = self.stock is not None and amount is not None and 1 <= amount <= self.stock
        accepted, self.status[order_id], shipped = _order_move(status, action, amount, may, granted, self.strict)
        if shipped:
            self.stock -= shipped
        return accepted, status, self.status[order_id], shipped


def may_act(strict: bool = True) -> Column:
    """Whether the actor is the party whose action it is.

    Ids are compared here and not in the folds: pandas rounds large ids in a column with nulls.
    """
    seller = F.col("seller_id").isNotNull()
    if strict:
        seller = seller & (F.col("actor_id") == F.col("seller_id"))
    of_seller = sorted(action for action, rule in TRANSITIONS.items() if rule[2] == "seller")
    own = F.when(F.col("action").isin(of_seller), seller).otherwise(F.col("actor_id") == F.col("buyer_id"))
    return F.coalesce(own, F.lit(False))


def prepare_actions(m: Marketplace, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split actions into those on known orders (with order and listing fields) and the rest."""
    lines = m.order_lines.select("order_id", "order_status", "buyer_id", "product_id", "order_amount")
    listings = m.listings.select("product_id", "seller_id", "product_stock")
    known = actions.join(lines, "order_id").join(listings, "product_id", "left")
    unknown = actions.join(lines, "order_id", "left_anti").dropDuplicates(["event_id"]).select(
        "event_id", "ts", "order_id", F.lit(None).cast("long").alias("product_id"), "action",
        F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("status_before"),
        F.lit(None).cast("string").alias("status_after"), F.lit(0).alias("shipped_amount"),
    )
    return known, unknown


_STEP_COLUMNS = ("event_id", "ts", "order_id", "product_id", "action", "order_amount", "_may", "_granted")


def _order_move(status, action, amount, may, granted, strict):
    """One action on an order whose stock decision is already made: (accepted, new status, shipped)."""
    rule = TRANSITIONS.get(action)
    if rule is None or not may or not (status == rule[0] or (not strict and action in _LOOSE_STATE)):
        return False, status, 0
    if action == "ship":
        return (True, rule[1], int(amount)) if granted else (False, status, 0)
    return True, rule[1], 0


def _order_step_for(strict: bool):
    """The status machine over rows sorted by (slice, order, ts, event_id); each slice starts at ``_start``."""
    def order_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, status, last_event = None, None, None
        for pdf in batches:
            out = {k: [] for k in ("event_id", "ts", "order_id", "product_id", "action", "accepted",
                                   "status_before", "status_after", "shipped_amount")}
            cols = [pdf[c].tolist() for c in ("_part", "_start", *_STEP_COLUMNS)]
            for part, start, event_id, ts, order_id, product_id, action, amount, may, granted in zip(*cols):
                if event_id == last_event:
                    continue
                last_event = event_id
                if (part, order_id) != current:
                    current, status = (part, order_id), start
                before = status
                accepted, status, shipped = _order_move(status, action, amount, may, granted, strict)
                for k, v in (("event_id", event_id), ("ts", ts), ("order_id", order_id), ("product_id", product_id),
                             ("action", action), ("accepted", accepted), ("status_before", before),
                             ("status_after", status), ("shipped_amount", shipped)):
                    out[k].append(v)
            yield pd.DataFrame(out)
    return order_step


STATUS_TABLE_SCHEMA = "order_id long, _part int, order_status string, table map<string,string>"
# Stands for a missing status in a status table, whose keys cannot be null.
_NO_STATUS = "\x00"


def _status_key(status):
    return _NO_STATUS if status is None else status
STATUS_START_SCHEMA = "order_id long, _part int, _chained string"


def _status_table_for(strict: bool):
    def status_table(pdf: pd.DataFrame) -> pd.DataFrame:
        """For one slice of one order: the status after the slice, for every status it may start in."""
        pdf = pdf.sort_values(["ts", "event_id"])
        pdf = pdf[pdf["event_id"].ne(pdf["event_id"].shift())]
        initial = pdf["order_status"].iloc[0]
        domain = {initial} | {state for rule in TRANSITIONS.values() for state in rule[:2]}
        rows = list(zip(*[pdf[c].tolist() for c in _STEP_COLUMNS]))
        table = {}
        for start in domain:
            status = start
            for _, _, _, _, action, amount, may, granted in rows:
                status = _order_move(status, action, amount, may, granted, strict)[1]
            table[_status_key(start)] = _status_key(status)
        return pd.DataFrame({"order_id": [pdf["order_id"].iloc[0]], "_part": [pdf["_part"].iloc[0]],
                             "order_status": [initial], "table": [table]})
    return status_table


def _chain_statuses(pdf: pd.DataFrame) -> pd.DataFrame:
    """Starting status of each slice of one order: the previous slices' tables applied in order."""
    pdf = pdf.sort_values("_part")
    status = pdf["order_status"].iloc[0]
    starts = []
    for table in pdf["table"]:
        starts.append(status)
        status = dict(table)[_status_key(status)]
        status = None if status == _NO_STATUS else status
    return pd.DataFrame({"order_id": pdf["order_id"].to_numpy(), "_part": pdf["_part"].to_numpy(),
                         "_chained": starts})


def fold_order_slices(staged: DataFrame, strict: bool) -> DataFrame:
    """Run the status machine over every order's actions in (ts, event_id) order, busy orders in slices.

    Actions are range-partitioned on (order, ts, event_id).  An order whose
    actions span slices (at most one per slice boundary) gets, per slice, a
    table of status in -> status out over the machine's few statuses; chaining
    the tables gives each slice its starting status, and every slice then runs
    in parallel.
    """
    spark = staged.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged.repartitionByRange(n, "order_id", "ts", "event_id").withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint(eager=True)
    ends = ranged.groupBy("_part").agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).collect()
    seen: dict[int, set] = {}
    for r in ends:
        for oid in {r["lo"], r["hi"]}:
            seen.setdefault(oid, set()).add(r["_part"])
    spanning = [(oid,) for oid, parts in seen.items() if len(parts) > 1]
    if spanning:
        ids = F.broadcast(spark.createDataFrame(spanning, "order_id long"))
        tables = ranged.join(ids, "order_id", "left_semi").groupBy("order_id", "_part").applyInPandas(
            _status_table_for(strict), STATUS_TABLE_SCHEMA
        )
        starts = tables.groupBy("order_id").applyInPandas(_chain_statuses, STATUS_START_SCHEMA)
        ranged = ranged.join(F.broadcast(starts), ["order_id", "_part"], "left").withColumn(
            "_start", F.coalesce("_chained", "order_status")
        )
    else:
        ranged = ranged.withColumn("_start", F.col("order_status"))
    return ranged.sortWithinPartitions("_part", "order_id", "ts", "event_id").select(
        "_part", "_start", *_STEP_COLUMNS
    ).mapInPandas(_order_step_for(strict), ACTION_SCHEMA)


def _leaves_ordered(strict: bool) -> Column:
    """Condition on an action row: accepted from ORDERED without using stock (it closes the order)."""
    closing = sorted(a for a, (source, _, _) in TRANSITIONS.items()
                     if a != "ship" and (source == "ORDERED" or (not strict and a in _LOOSE_STATE)))
    return F.col("action").isin(closing) & may_act(strict)


def _per_order_actions(m: Marketplace, known: DataFrame, strict: bool = True) -> DataFrame:
    """Order actions without a per-product fold, under either rule set.

    No transition leads back to ORDERED and stock only ever falls, so once an
    order's first valid ship attempt is refused for stock, every later attempt
    is refused too; and an accepted action that leaves ORDERED before that
    attempt closes the order.  Each order therefore puts at most one request on
    its product's stock: its first valid ship attempt, if it comes before any
    such closing action.  Those requests are allocated by :func:`allocate_stock`
    in (ts, event_id) order, which splits a busy product into parallel slices;
    everything else is the status machine per order, which splits a busy order
    the same way (:func:`fold_order_slices`).
    """
    valid_ship = (F.col("action") == "ship") & may_act(strict) & (F.col("order_amount") >= 1)
    firsts = known.groupBy("order_id").agg(
        F.min(F.when(valid_ship, F.struct("ts", "event_id"))).alias("_s"),
        F.min(F.when(_leaves_ordered(strict), F.struct("ts", "event_id"))).alias("_c"),
    ).where(F.col("_s").isNotNull() & (F.col("_c").isNull() | (F.col("_s") < F.col("_c"))))
    ordered = m.order_lines.where(F.col("order_status") == "ORDERED").select("order_id", "product_id", "order_amount")
    requests = firsts.join(ordered, "order_id").join(
        m.listings.select("product_id", "product_stock"), "product_id"
    ).select("order_id", "product_id", "order_amount", "product_stock",
             F.col("_s.ts").alias("_t"), F.col("_s.event_id").alias("_ship_event"))
    granted = allocate_stock(requests, ["_t", "_ship_event"]).select("order_id", F.col("shipped").alias("_granted"))
    grants = requests.select("order_id", "_ship_event").join(granted, "order_id")
    # product ids pass the fold as text, as pandas rounds large ones in a column with nulls
    staged = known.join(grants, "order_id", "left").select(
        "event_id", "ts", "order_id", F.col("product_id").cast("string").alias("product_id"), "action", "order_status",
        "order_amount", may_act(strict).alias("_may"),
        F.coalesce(F.col("_granted") & (F.col("event_id") == F.col("_ship_event")), F.lit(False)).alias("_granted"))
    return fold_order_slices(staged, strict).withColumn("product_id", F.col("product_id").cast("long"))


def run_order_actions(m: Marketplace, actions: DataFrame | None = None, strict: bool = True) -> DataFrame:
    """Every distinct action event with its outcome, in full detail.

    Both rule sets run as one fold per order plus a sliced stock allocation.
    """
    actions = m.order_actions if actions is None else actions
    known, unknown = prepare_actions(m, actions)
    return _per_order_actions(m, known, strict).unionByName(unknown)


def apply_order_actions(
    m: Marketplace, actions: DataFrame | None = None, strict: bool = True,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the action feed through the status machine.

    Returns one outcome row per distinct event and the new ``order_lines``,
    ``listings`` and ``transitions`` (accepted events, for settlement).
    """
    # Materialised once: the outcome, the new tables and the transitions read from it.
    detail = run_order_actions(m, actions, strict).checkpoint(eager=True)
    outcome = detail.select("event_id", "order_id", "accepted", "status_after")
    accepted = detail.where("accepted")
    final = accepted.groupBy("order_id").agg(
        F.max_by("status_after", F.struct("ts", "event_id")).alias("_new")
    )
    # under the loose rules some actions start from any status
    movable = F.col("order_status").isin(sorted({rule[0] for rule in TRANSITIONS.values()})) if strict else F.lit(True)
    new_lines = _set_status(m, final, movable)
    used = accepted.where("shipped_amount > 0").groupBy("product_id").agg(
        F.sum("shipped_amount").alias("_used"), F.max("ts").alias("_at"))
    new_listings = _use_stock(m, used)
    transitions = accepted.select(
        "event_id", "ts", "order_id", "product_id", "action",
        F.col("status_before").alias("from_status"), F.col("status_after").alias("to_status"),
    )
    return outcome, {"order_lines": new_lines, "listings": new_listings, "transitions": transitions}


# ---------------------------------------------------------------- settlement

def settle_orders(m: Marketplace, transitions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Ledger rows for transitions that move money, and the settled balances.

    Into REJECTED or RETURN_FINALIZED the buyer is refunded; into FINALIZED or
    RETURN_REJECTED the product's seller is paid; the amount is the line's
    cost at the current price, with no fees.
    """
    lines = m.order_lines.select("order_id", "buyer_id", "order_amount")
    listings = m.listings.select("product_id", "seller_id", "product_price")
    moves = transitions.where(F.col("to_status").isin(*REFUND_TO_BUYER, *PAYOUT_TO_SELLER))
    priced = moves.join(lines, "order_id").join(listings, "product_id")
    refund = F.col("to_status").isin(*REFUND_TO_BUYER)
    ledger = priced.select(
        "event_id", "order_id",
        F.when(refund, F.col("buyer_id")).otherwise(F.col("seller_id")).alias("payee_id"),
        F.when(refund, "refund").otherwise("payout").alias("kind"),
        line_total("order_amount", "product_price").alias("amount"),
    )
    credit = ledger.groupBy(F.col("payee_id").alias("user_id")).agg(F.sum("amount").alias("_credit"))
    accounts = m.accounts.join(credit, "user_id", "left").withColumn(
        "balance", (F.col("balance") + F.coalesce("_credit", F.lit(0))).cast(BALANCE)
    ).drop("_credit").select(*m.accounts.columns)
    return ledger, {"accounts": accounts}


def seller_ledger(m: Marketplace, ledger: DataFrame) -> DataFrame:
    """Per shop: payouts received and refunds made to buyers of its products, in count and money."""
    products = m.order_lines.select("order_id", "product_id").join(
        m.listings.select("product_id", "seller_id"), "product_id"
    )
    per_shop = ledger.join(products, "order_id").groupBy("seller_id").agg(
        F.sum(F.when(F.col("kind") == "payout", 1).otherwise(0)).cast("bigint").alias("payouts"),
        F.sum(F.when(F.col("kind") == "payout", F.col("amount"))).alias("_pay"),
        F.sum(F.when(F.col("kind") == "refund", 1).otherwise(0)).cast("bigint").alias("refunds"),
        F.sum(F.when(F.col("kind") == "refund", F.col("amount"))).alias("_ref"),
    )
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name")
    return per_shop.join(shops, "seller_id", "left").select(
        "seller_id", "business_name", "payouts",
        F.coalesce("_pay", F.lit(0)).cast("decimal(31,2)").alias("payout_amount"), "refunds",
        F.coalesce("_ref", F.lit(0)).cast("decimal(31,2)").alias("refund_amount"),
    )
