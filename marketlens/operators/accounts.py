"""Account views: standing by role precedence, and contact profiles per role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Marketplace

SELLER_FIELDS = ("tax_number", "business_name", "business_address", "is_verified", "bio")
CONTACT_FIELDS = (
    "user_id", "username", "name", "surname", "email", "contact_info_address",
    "contact_info_phone_no", "balance", "is_blocked",
)


def account_roles(m: Marketplace) -> DataFrame:
    """Each account's balance and standing: blocked, else buyer, else seller, else none."""
    buyers = m.shoppers.select("user_id").distinct().withColumn("_buyer", F.lit(True))
    sellers = m.shops.select("user_id").distinct().withColumn("_seller", F.lit(True))
    joined = m.accounts.select("user_id", "balance", "is_blocked").join(buyers, "user_id", "left").join(
        sellers, "user_id", "left"
    )
    role = (
        F.when(F.col("is_blocked") == F.lit(True), "blocked")
        .when(F.col("_buyer").isNotNull(), "buyer")
        .when(F.col("_seller").isNotNull(), "seller")
        .otherwise("none")
    )
    return joined.select("user_id", "balance", role.alias("role"))


def account_profiles(m: Marketplace, role: str | None = None) -> DataFrame:
    """Contact details of buyers, and of sellers with their business fields."""
    contact = m.accounts.select(*CONTACT_FIELDS)
    buyers = contact.join(m.shoppers.select("user_id"), "user_id").select(
        F.lit("buyer").alias("role"), *CONTACT_FIELDS,
        *[F.lit(None).cast(m.shops.schema[f].dataType).alias(f) for f in SELLER_FIELDS],
    )
    sellers = contact.join(m.shops.select("user_id", *SELLER_FIELDS), "user_id").select(
        F.lit("seller").alias("role"), *CONTACT_FIELDS, *SELLER_FIELDS
    )
    if role == "buyer":
        return buyers
    if role == "seller":
        return sellers
    return buyers.unionByName(sellers)
