"""Moderation: file complaints, warn and block users, delete or warn about products.

Decisions arrive as a DataFrame with event_id, ts, admin_id, report_id and
action.  Every decided complaint is removed; warnings are appended to
saved_reports as JSON warning objects under new ids; deletes cascade.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.status import is_open
from marketlens.operators.complaints import complaint_kind
from marketlens.operators.reports import WARNING, warning_counts
from marketlens.operators.tables import append_rows
from marketlens.sources.tables import Marketplace

REPORT_COLUMNS = ("report_id", "reporting_user_id", "report_date", "description")


def file_complaints(m: Marketplace, filed: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Class each complaint and split it into the complaint table and its subtype tables.

    A complaint naming a user is a user complaint; else one naming a product
    is a product complaint; else it is general.  Subtype rows are written from
    whichever target columns are set, so one naming both has both.
    """
    c = m.complaints if filed is None else filed
    kinds = c.select("report_id", complaint_kind("user", "product", "general").alias("kind"))
    reports = c.select(*REPORT_COLUMNS)
    user_reports = c.where(F.col("reported_user_id").isNotNull()).select("report_id", "reported_user_id")
    product_reports = c.where(F.col("reported_product_id").isNotNull()).select(
        "report_id", "reported_product_id", "report_reason"
    )
    return kinds, {"reports": reports, "user_reports": user_reports, "product_reports": product_reports}


def _warning_rows(decided: DataFrame, product: bool) -> DataFrame:
    """Warning Report rows (without ids) for warn decisions on ``decided``."""
    uid = F.col("user_id").cast("long") if product else F.col("user_id").cast("string")
    fields = [F.lit("warn").alias("action"), uid.alias("user_id"), F.col("username"),
              F.col("description")]
    if product:
        fields.append(F.col("product_id"))
    what = F.format_string("Warning about product %s", F.col("product_id")) if product else F.lit("Warning")
    return decided.select(
        "event_id", "ts", F.col("admin_id").cast("long").alias("admin_id"),
        F.lit(WARNING).alias("report_name"), F.col("ts").alias("report_date"),
        F.concat_ws(": ", what, F.coalesce("description", F.lit(""))).alias("report_details"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("report_file"),
    )


def moderate_users(m: Marketplace, decisions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply block, warn and dismiss decisions on user complaints.

    A warning drops a seller's verified flag and blocks the user once the
    user's warnings, existing ones included, reach three.  Returns one row per
    user with a decision and the new accounts, shops, saved_reports and complaints.
    """
    about = m.complaints.where(F.col("reported_user_id").isNotNull()).select(
        "report_id", F.col("reported_user_id").alias("user_id"), "description"
    )
    users = m.accounts.select("user_id", "username", "is_blocked")
    decided = decisions.join(about, "report_id").join(users, "user_id")
    warns = decided.where(F.col("action") == "warn")
    existing = warning_counts(m).withColumnRenamed("warnings", "_existing")
    per_user = decided.groupBy("user_id").agg(
        F.sum(F.when(F.col("action") == "warn", 1).otherwise(0)).alias("new_warnings"),
        F.max(F.col("action") == "block").alias("_block"),
        F.max(F.coalesce("is_blocked", F.lit(False))).alias("_was_blocked"),
    ).join(existing, "user_id", "left").withColumn(
        "total_warnings", (F.col("new_warnings") + F.coalesce("_existing", F.lit(0))).cast("bigint")
    )
    has_shop = m.shops.select("user_id").distinct().withColumn("_shop", F.lit(True))
    outcome = per_user.join(has_shop, "user_id", "left").select(
        "user_id", F.col("new_warnings").cast("bigint").alias("new_warnings"), "total_warnings",
        (F.col("_was_blocked") | F.col("_block") | ((F.col("new_warnings") > 0) & (F.col("total_warnings") >= 3)))
        .alias("blocked"),
        ((F.col("new_warnings") > 0) & F.col("_shop").isNotNull()).alias("unverified"),
    )
    new_reports, _ = append_rows(m.saved_reports, _warning_rows(warns, product=False),
                                 "system_report_id", ["ts", "event_id"], "saved_reports")
    blocked = outcome.where("blocked").select("user_id", F.lit(True).alias("_b"))
    accounts = m.accounts.join(blocked, "user_id", "left").withColumn(
        "is_blocked", F.when(F.col("_b"), F.lit(True)).otherwise(F.col("is_blocked"))
    ).drop("_b").select(*m.accounts.columns)
    unverify = outcome.where("unverified").select("user_id", F.lit(True).alias("_u"))
    shops = m.shops.join(unverify, "user_id", "left").withColumn(
        "is_verified", F.when(F.col("_u"), F.lit(False)).otherwise(F.col("is_verified"))
    ).drop("_u").select(*m.shops.columns)
    complaints = m.complaints.join(decided.select("report_id"), "report_id", "left_anti")
    return outcome, {"accounts": accounts, "shops": shops, "saved_reports": new_reports,
                     "complaints": complaints}


def moderate_products(m: Marketplace, decisions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply delete, warn and dismiss decisions on product complaints.

    A delete removes the listing with its order lines, photos, reviews,
    favourites and every complaint about it.  A warning, unless the product is
    deleted in the same batch, is saved addressed to the listing's owner.
    """
    about = m.complaints.where(F.col("reported_product_id").isNotNull()).select(
        "report_id", F.col("reported_product_id").alias("product_id"), "description"
    )
    owners = m.listings.select("product_id", F.col("seller_id").alias("user_id")).join(
        m.accounts.select("user_id", "username"), "user_id", "left"
    )
    decided = decisions.join(about, "report_id").join(owners, "product_id")
    per_product = decided.groupBy("product_id").agg(
        F.max(F.col("action") == "delete").alias("_delete"),
        F.count("*").alias("complaints"),
        F.sum(F.when(F.col("action") == "warn", 1).otherwise(0)).alias("_warns"),
    )
    deleted = per_product.where("_delete").select("product_id")
    lines_gone = m.order_lines.join(deleted, "product_id", "left_semi").groupBy("product_id").agg(
        F.count("*").alias("_lines")
    )
    outcome = per_product.join(lines_gone, "product_id", "left").select(
        "product_id", F.when(F.col("_delete"), "delete").otherwise("warn").alias("action"),
        "complaints",
        F.when(F.col("_delete"), F.lit(0)).otherwise(F.col("_warns")).cast("bigint").alias("warnings_added"),
        F.when(F.col("_delete"), F.coalesce("_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("orders_removed"),
    )
    warns = decided.where(F.col("action") == "warn").join(deleted, "product_id", "left_anti")
    new_reports, _ = append_rows(m.saved_reports, _warning_rows(warns, product=True),
                                 "system_report_id", ["ts", "event_id"], "saved_reports")
    gone = deleted
    # An anti join keeps rows with a null key, so complaints about no product stay.
    complaints = m.complaints.join(decided.select("report_id"), "report_id", "left_anti").join(
        gone.withColumnRenamed("product_id", "reported_product_id"), "reported_product_id", "left_anti"
    )
    tables = {
        "listings": m.listings.join(gone, "product_id", "left_anti"),
        "order_lines": m.order_lines.join(gone, "product_id", "left_anti"),
        "photos": m.photos.join(gone, "product_id", "left_anti"),
        "reviews": m.reviews.join(gone, "product_id", "left_anti"),
        "favorites": m.favorites.join(gone, "product_id", "left_anti"),
        "complaints": complaints,
        "saved_reports": new_reports,
    }
    return outcome, tables


def retire_listings(m: Marketplace, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Soft-delete listings whose owner asks, if no open order line names them.

    ``requests`` has seller_id and product_id.  A request by anyone but the
    owner, or for a listing with an open line (a cart line is open), is
    refused and changes nothing.  Retired listings lose their photos and are
    updated as of now.
    """
    owned = requests.select("product_id", "seller_id").join(
        m.listings.select("product_id", "seller_id"), ["product_id", "seller_id"], "left_semi"
    )
    busy = m.order_lines.where(is_open()).select("product_id").distinct()
    retired = owned.join(busy, "product_id", "left_anti").select("product_id").distinct()
    photo_counts = m.photos.join(retired, "product_id", "left_semi").groupBy("product_id").agg(
        F.count("*").alias("_photos")
    )
    outcome = requests.select("product_id").distinct().join(
        retired.withColumn("retired", F.lit(True)), "product_id", "left"
    ).join(photo_counts, "product_id", "left").select(
        "product_id", F.coalesce("retired", F.lit(False)).alias("retired"),
        F.coalesce("_photos", F.lit(0)).cast("bigint").alias("photos_dropped"),
    )
    flag = retired.withColumn("_r", F.lit(True))
    listings = m.listings.join(flag, "product_id", "left").withColumn(
        "is_deleted", F.when(F.col("_r"), F.lit(True)).otherwise(F.col("is_deleted"))
    ).withColumn("last_update_date", F.when(F.col("_r"), F.localtimestamp()).otherwise(F.col("last_update_date"))).drop("_r").select(
        *m.listings.columns
    )
    photos = m.photos.join(retired, "product_id", "left_anti")
    return outcome, {"listings": listings, "photos": photos}


def product_decisions(m: Marketplace, admin_id: int, ts: dt.datetime) -> DataFrame:
    """The standing rule for complaints about listed products: spam deletes the product, anything else warns its owner."""
    action = F.when(F.col("report_reason") == "spam", "delete").otherwise("warn")
    about = m.complaints.join(m.listings.select(F.col("product_id").alias("reported_product_id")), "reported_product_id", "left_semi")
    return _decisions(about, action, admin_id, ts)


def user_decisions(m: Marketplace, admin_id: int, ts: dt.datetime) -> DataFrame:
    """The standing rule for complaints about users: a warning each."""
    return _decisions(m.complaints.where(F.col("reported_user_id").isNotNull()), F.lit("warn"), admin_id, ts)


def _decisions(complaints: DataFrame, action: Column, admin_id: int, ts: dt.datetime) -> DataFrame:
    return complaints.select(F.col("report_id").alias("event_id"), F.lit(ts).cast("timestamp_ntz").alias("ts"),
                             F.lit(admin_id).alias("admin_id"), "report_id", action.alias("action"))
