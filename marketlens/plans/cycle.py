"""Batch cycles: change jobs in fixed phases, each on the tables as the one before left them.

The daily cycle moves orders and money, so a refund settled in phase four can
fund a wallet withdrawal in phase five.  The catalogue cycle takes sign-ups,
profile edits, listings, reviews and favourites.  Each phase publishes a
snapshot with its outcome rows, and a cycle that is started again in the same
folder goes on from the phases that finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schema
from marketlens.functions.ranking import running_totals
from marketlens.operators import carts, changes, fulfilment, moderation, wallet
from marketlens.operators.reports import warning_counts
from marketlens.operators.tables import once
from marketlens.sources import feeds
from marketlens.sources.snapshot import load_snapshot, publish, published_tables, read_snapshot_table, write_snapshot
from marketlens.sources.tables import Marketplace

PHASES = ("cart_changes", "checkout", "order_actions", "settlement", "wallet_events")
STATEMENT_MONEY = "decimal(38,2)"

Job = Callable[[Marketplace], tuple[DataFrame, dict[str, DataFrame]]]


def _folder(run_dir: str, i: int, name: str) -> str:
    return f"{run_dir}/{i + 1}-{name}"


def _run(spark: SparkSession, m: Marketplace, jobs: dict[str, Job], run_dir: str) -> Marketplace:
    """Run each job on what the one before published, and return the last state of all tables."""
    for i, (name, job) in enumerate(jobs.items()):
        outcome, tables = job(m)
        write_snapshot(spark, _folder(run_dir, i, name), {"outcome": outcome, **tables})
        m = load_snapshot(spark, _folder(run_dir, i, name), m)
    return m


def _decided(spark: SparkSession, run_dir: str, i: int, name: str, counts: tuple[str, str]) -> DataFrame:
    """How many changes a phase decided, and how many of them it accepted."""
    rows = read_snapshot_table(spark, _folder(run_dir, i, name), "outcome")
    accepted = F.col("accepted") if "accepted" in rows.columns else F.lit(True)
    return rows.agg(F.count("*").alias(counts[0]), F.count_if(accepted).alias(counts[1]))


def daily_cycle(spark: SparkSession, m: Marketplace, cart_changes: DataFrame, run_dir: str) -> DataFrame:
    """Run the five phases and return, per phase, how many changes it saw and accepted."""
    def settle(now: Marketplace) -> tuple[DataFrame, dict[str, DataFrame]]:
        return fulfilment.settle_orders(now, read_snapshot_table(spark, _folder(run_dir, 2, PHASES[2]), "transitions"))

    jobs = (lambda now: carts.apply_cart_changes(now, cart_changes), carts.checkout_carts, fulfilment.apply_order_actions, settle,
            wallet.apply_wallet_events)
    _run(spark, m, dict(zip(PHASES, jobs, strict=True)), run_dir)
    return reduce(DataFrame.unionByName, [
        _decided(spark, run_dir, i, name, ("changes", "accepted")).select(F.lit(i + 1).alias("step"), F.lit(name).alias("phase"), "changes", "accepted")
        for i, name in enumerate(PHASES)])


def wallet_statements(spark: SparkSession, m: Marketplace, run_dir: str) -> DataFrame:
    """Every change that a finished daily cycle made to a balance, in order, with the balance after it.

    ``m`` is the state before the cycle and ``run_dir`` the cycle's folder.
    Per account come the charge of its cart, then refunds and payouts, then
    deposits and withdrawals, each kind of phase in the order of its events.
    Numbers and balances run over range slices, so a very long statement is
    split over many tasks.
    """
    def outcome(i: int) -> DataFrame:
        return read_snapshot_table(spark, _folder(run_dir, i, PHASES[i]), "outcome")

    no_event = (F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("event_id"))
    charges = outcome(1).where("accepted").select(
        F.col("buyer_id").alias("user_id"), F.lit(2).alias("_phase"), *no_event, F.lit("checkout").alias("kind"), (-F.col("charged")).alias("amount"))
    when = read_snapshot_table(spark, _folder(run_dir, 2, PHASES[2]), "transitions").select("event_id", "ts")
    settled = outcome(3).join(when, "event_id").select(
        F.col("payee_id").alias("user_id"), F.lit(4).alias("_phase"), "ts", "event_id", "kind", "amount")
    asked = once(m.wallet_events).select("event_id", "ts", "kind", "amount")
    moved = outcome(4).where("accepted").select("event_id", "user_id").join(asked, "event_id").select(
        "user_id", F.lit(5).alias("_phase"), "ts", "event_id", "kind",
        F.when(F.col("kind") == "withdraw", -F.col("amount")).otherwise(F.col("amount")).alias("amount"))
    lines = reduce(DataFrame.unionByName, [df.withColumn("amount", F.col("amount").cast(STATEMENT_MONEY)) for df in (charges, settled, moved)])
    opening = m.accounts.select("user_id", F.col("balance").alias("_opening"))
    run = running_totals(lines.where("amount <> 0").join(opening, "user_id"), ["user_id"], ["_phase", "ts", "event_id"],
                         {"_moved": "amount"}, position="line")
    return run.select("user_id", F.col("line").cast("bigint"), "kind", "event_id", "amount",
                      (F.col("_opening") + F.col("_moved")).cast(STATEMENT_MONEY).alias("balance_after"))


def catalog_cycle(spark: SparkSession, m: Marketplace, location: str, run_dir: str) -> DataFrame:
    """Run the change feeds under ``location`` in six phases and publish all tables they change as one snapshot.

    Returns, per phase, how many changes it decided and accepted, and the rows
    then in the table it changes.  The snapshot is in ``run_dir``/result.
    """
    offers, edits = feeds.listing_offers(spark, location), feeds.listing_edits(spark, location)
    jobs: dict[str, Job] = {
        "signups": lambda now: changes.register_accounts(now, feeds.sign_ups(spark, location)),
        "profile_edits": lambda now: changes.update_profiles(now, feeds.profile_edits(spark, location)),
        "listing_offers": lambda now: changes.add_listings(now, *offers),
        "listing_edits": lambda now: changes.edit_listings(now, *edits),
        "review_changes": lambda now: changes.apply_review_changes(now, feeds.review_changes(spark, location)),
        "favorite_changes": lambda now: changes.apply_favorite_changes(now, feeds.favorite_changes(spark, location)),
    }
    _run(spark, m, jobs, run_dir)
    tables, summary = {}, []
    for i, (name, changed) in enumerate(zip(jobs, ("accounts", "accounts", "listings", "listings", "reviews", "favorites"), strict=True)):
        tables |= {k: v for k, v in published_tables(spark, _folder(run_dir, i, name)).items() if k in schema.TABLES}
        rows_after = read_snapshot_table(spark, _folder(run_dir, i, name), changed).agg(F.count("*").alias("rows_after"))
        summary.append(_decided(spark, run_dir, i, name, ("decided", "accepted")).crossJoin(rows_after).select(
            F.lit(i + 1).alias("position"), F.lit(name).alias("phase"), "decided", "accepted", "rows_after"))
    publish(spark, f"{run_dir}/result", tables)
    return reduce(DataFrame.unionByName, summary)


def moderation_cycle(spark: SparkSession, m: Marketplace, run_dir: str, admin_id: int, as_of: dt.datetime) -> DataFrame:
    """Decide all open complaints by the standing rules, those about products first, and publish one snapshot.

    Returns what it means for each user who lost a listing or was warned.
    Only a warning about the user blocks, but warnings about products count
    towards the three.  The snapshot is in ``run_dir``/result.
    """
    jobs: dict[str, Job] = {
        "products": lambda now: moderation.moderate_products(now, moderation.product_decisions(now, admin_id, as_of)),
        "users": lambda now: moderation.moderate_users(now, moderation.user_decisions(now, admin_id, as_of)),
    }
    after = _run(spark, m, jobs, run_dir)
    tables: dict[str, str] = {}
    for i, name in enumerate(jobs):
        tables |= {k: v for k, v in published_tables(spark, _folder(run_dir, i, name)).items() if k in schema.TABLES}
    publish(spark, f"{run_dir}/result", tables)
    owners = m.listings.select("product_id", F.col("seller_id").alias("user_id"))
    owned = read_snapshot_table(spark, _folder(run_dir, 0, "products"), "outcome").join(owners, "product_id").groupBy("user_id").agg(
        F.count_if(F.col("action") == "delete").alias("listings_deleted"), F.sum("warnings_added").alias("product_warnings"))
    warned = read_snapshot_table(spark, _folder(run_dir, 1, "users"), "outcome").select(
        "user_id", F.col("new_warnings").alias("user_warnings"), "blocked", "unverified")
    stood = m.accounts.select("user_id", "is_blocked")
    return owned.join(warned, "user_id", "full").join(warning_counts(after), "user_id", "left").join(stood, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listings_deleted", "product_warnings", "user_warnings")],
        F.coalesce("warnings", F.lit(0)).cast("bigint").alias("total_warnings"),
        F.coalesce("blocked", "is_blocked", F.lit(False)).alias("blocked"), F.coalesce("unverified", F.lit(False)).alias("unverified"))
