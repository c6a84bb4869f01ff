"""Complaint views: filed complaints, moderation queues, repeat targets, reporters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import fold
from marketlens.sources.tables import Marketplace


def complaint_kind(user: str = "User", product: str = "Product", general: str = "General"):
    return (
        F.when(F.col("reported_user_id").isNotNull(), user)
        .when(F.col("reported_product_id").isNotNull(), product)
        .otherwise(general)
    )


def filed_complaints(m: Marketplace, user_id: int | None = None) -> DataFrame:
    """Complaints by reporter, with target, reason and kind (User, else Product, else General)."""
    c = m.complaints if user_id is None else m.complaints.where(F.col("reporting_user_id") == user_id)
    return c.select(
        "report_id", "reporting_user_id", "report_date", "description",
        complaint_kind().alias("kind"), "reported_user_id", "reported_product_id", "report_reason",
    )


def repeat_targets(m: Marketplace, min_reports: int = 3, kind: str | None = None) -> DataFrame:
    """Users and products named by at least ``min_reports`` complaints."""
    parts = []
    if kind in (None, "user"):
        parts.append(m.complaints.where(F.col("reported_user_id").isNotNull()).groupBy(
            F.col("reported_user_id").alias("target_id")).agg(F.count("*").alias("complaints")
        ).select(F.lit("user").alias("kind"), "target_id", "complaints"))
    if kind in (None, "product"):
        parts.append(m.complaints.where(F.col("reported_product_id").isNotNull()).groupBy(
            F.col("reported_product_id").alias("target_id")).agg(F.count("*").alias("complaints")
        ).select(F.lit("product").alias("kind"), "target_id", "complaints"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.where(F.col("complaints") >= min_reports)


def product_complaint_queue(
    m: Marketplace, min_reports: int = 0, reporter: int | None = None,
    product_id: int | None = None, reason: str | None = None,
) -> DataFrame:
    """Product complaints about products with at least ``min_reports`` complaints.

    The threshold counts every complaint about the product, before the other filters.
    """
    about = m.complaints.where(F.col("reported_product_id").isNotNull())
    if min_reports > 0:
        hot = repeat_targets(m, min_reports, "product").select(F.col("target_id").alias("reported_product_id"))
        about = about.join(hot, "reported_product_id", "left_semi")
    if reporter is not None:
        about = about.where(F.col("reporting_user_id") == reporter)
    if product_id is not None:
        about = about.where(F.col("reported_product_id") == product_id)
    if reason is not None:
        about = about.where(F.col("report_reason") == reason)
    reporters = m.accounts.select(F.col("user_id").alias("reporting_user_id"),
                                  F.col("username").alias("reporting_username"))
    products = m.listings.select(F.col("product_id").alias("reported_product_id"), "product_name")
    return about.join(reporters, "reporting_user_id").join(products, "reported_product_id").select(
        "report_id", "reporting_username", F.col("reported_product_id").alias("product_id"),
        "product_name", "report_reason", "description", "report_date",
    )


def user_complaint_queue(
    m: Marketplace, min_reports: int = 0, reporter: int | None = None, user_id: int | None = None,
    sellers_only: bool = False, buyers_only: bool = False,
) -> DataFrame:
    """User complaints about users with at least ``min_reports`` complaints, with both usernames.

    The role flags are combined with AND, so asking for both returns nothing
    unless a user is both buyer and seller.
    """
    about = m.complaints.where(F.col("reported_user_id").isNotNull())
    if min_reports > 0:
        hot = repeat_targets(m, min_reports, "user").select(F.col("target_id").alias("reported_user_id"))
        about = about.join(hot, "reported_user_id", "left_semi")
    if reporter is not None:
        about = about.where(F.col("reporting_user_id") == reporter)
    if user_id is not None:
        about = about.where(F.col("reported_user_id") == user_id)
    if sellers_only:
        about = about.join(m.shops.select(F.col("user_id").alias("reported_user_id")), "reported_user_id", "left_semi")
    if buyers_only:
        about = about.join(m.shoppers.select(F.col("user_id").alias("reported_user_id")), "reported_user_id", "left_semi")
    reporters = m.accounts.select(F.col("user_id").alias("reporting_user_id"),
                                  F.col("username").alias("reporting_username"))
    reported = m.accounts.select(F.col("user_id").alias("reported_user_id"),
                                 F.col("username").alias("reported_username"))
    return about.join(reporters, "reporting_user_id").join(reported, "reported_user_id").select(
        "report_id", "reporting_username", "reported_user_id", "reported_username", "description",
        "report_date",
    )


def active_reporters(m: Marketplace) -> DataFrame:
    """Distinct usernames (folded) of accounts that filed a complaint."""
    filers = m.complaints.select(F.col("reporting_user_id").alias("user_id"))
    return m.accounts.join(filers, "user_id", "left_semi").groupBy(
        fold("username").alias("_k")
    ).agg(F.min("username").alias("username")).select("username")
