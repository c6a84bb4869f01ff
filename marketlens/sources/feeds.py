"""Change feeds as the bulk jobs take them: one frame for each kind of request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table


def _requests(spark: SparkSession, location: str, name: str, feed: str) -> DataFrame:
    return read_table(spark, location, name).where(F.col("feed") == feed).drop("feed")


def sign_ups(spark: SparkSession, location: str) -> DataFrame:
    """Requests for new accounts, for :func:`marketlens.operators.changes.register_accounts`."""
    return _requests(spark, location, "account_changes", "signup")


def profile_edits(spark: SparkSession, location: str) -> DataFrame:
    """Whole profile forms, for :func:`marketlens.operators.changes.update_profiles`."""
    return _requests(spark, location, "account_changes", "profile").drop("role")


def _listing_forms(spark: SparkSession, location: str, feed: str) -> tuple[DataFrame, DataFrame]:
    forms = _requests(spark, location, "listing_changes", feed).withColumnRenamed("actor_id", "seller_id")
    files = forms.select("event_id", F.posexplode("files").alias("_at", "_file")).select(
        "event_id", F.concat_ws("/", F.col("event_id").cast("string"), F.lpad(F.col("_at").cast("string"), 4, "0"),
                                F.coalesce("_file.file_name", F.lit(""))).alias("path"),
        F.col("_file.image_data").alias("content"))
    return forms.drop("files"), files


def listing_offers(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """New listings and their files, for :func:`marketlens.operators.changes.add_listings`."""
    forms, files = _listing_forms(spark, location, "offer")
    return forms.drop("product_id"), files


def listing_edits(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Edited listings and their files, for :func:`marketlens.operators.changes.edit_listings`."""
    return _listing_forms(spark, location, "edit")


def review_changes(spark: SparkSession, location: str) -> DataFrame:
    """Added, edited and deleted reviews, for :func:`marketlens.operators.changes.apply_review_changes`."""
    return _requests(spark, location, "feedback_changes", "review").withColumnRenamed("kind", "op")


def favorite_changes(spark: SparkSession, location: str) -> DataFrame:
    """Added and removed favourites, for :func:`marketlens.operators.changes.apply_favorite_changes`."""
    return _requests(spark, location, "feedback_changes", "favorite").withColumnRenamed("kind", "op")


def cart_changes(spark: SparkSession, location: str) -> DataFrame:
    """Added and deleted cart lines, for :func:`marketlens.operators.carts.apply_cart_changes`."""
    return read_table(spark, location, "cart_changes").withColumnsRenamed(
        {"kind": "op", "user_id": "buyer_id", "order_amount": "quantity"})
