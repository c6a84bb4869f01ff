"""Order views: carts, order histories for buyers and shops, sold items, retirable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import line_total
from marketlens.functions.status import CART, is_open
from marketlens.sources.tables import Marketplace


def cart_lines(m: Marketplace, buyer_id: int | None = None) -> DataFrame:
    """Every cart line with unit and total cost, stock, payment method and address."""
    lines = m.order_lines.where(F.col("order_status") == CART)
    if buyer_id is not None:
        lines = lines.where(F.col("buyer_id") == buyer_id)
    listed = lines.join(
        m.listings.select("product_id", "product_name", "product_price", "product_stock"), "product_id"
    )
    return listed.select(
        "order_id", "buyer_id", "product_id", "product_name",
        F.col("order_amount").alias("quantity"), F.col("product_price").alias("unit_cost"),
        line_total("order_amount", "product_price").alias("total_cost"), "product_stock",
        "payment_method", "card_number", F.col("order_address").alias("address"),
    )


def cart_totals(m: Marketplace) -> DataFrame:
    """Line count and summed cost of each buyer's cart."""
    return cart_lines(m).groupBy("buyer_id").agg(
        F.count("*").alias("lines"), F.sum("total_cost").cast("decimal(31,2)").alias("cart_total")
    )


def buyer_orders(m: Marketplace, buyer_id: int | None = None, status: str | None = None) -> DataFrame:
    """Order history per buyer, cart lines included, with product, shop and line total."""
    lines = m.order_lines
    if buyer_id is not None:
        lines = lines.where(F.col("buyer_id") == buyer_id)
    if status is not None:
        lines = lines.where(F.col("order_status") == status)
    shops = m.shops.select(F.col("user_id").alias("seller_id"), "business_name")
    joined = lines.join(
        m.listings.select("product_id", "product_name", "product_price", "seller_id"), "product_id"
    ).join(shops, "seller_id")
    return joined.select(
        "buyer_id", "order_id", "order_status", "order_amount", "order_date", "product_id",
        "product_name", "business_name", line_total().alias("line_total"),
    )


def seller_orders(m: Marketplace, seller_id: int | None = None, status: str | None = None) -> DataFrame:
    """Incoming orders per shop (cart lines excluded) with buyer username and line total."""
    lines = m.order_lines.where(F.col("order_status") != CART)
    if status is not None:
        lines = lines.where(F.col("order_status") == status)
    listings = m.listings.select("product_id", "product_name", "product_price", "seller_id")
    if seller_id is not None:
        listings = listings.where(F.col("seller_id") == seller_id)
    shops = m.shops.select(F.col("user_id").alias("seller_id"))
    buyers = m.accounts.select(F.col("user_id").alias("buyer_id"), F.col("username").alias("buyer_username"))
    joined = lines.join(listings.join(shops, "seller_id", "left_semi"), "product_id").join(buyers, "buyer_id")
    return joined.select(
        "seller_id", "order_id", "order_status", "order_amount", "order_date", "order_address",
        "buyer_username", "product_name", line_total().alias("line_total"),
    )


def sold_items(m: Marketplace, seller_id: int | None = None) -> DataFrame:
    """Per shop, name, current price and finalized date of its FINALIZED lines."""
    listings = m.listings.select("product_id", "product_name", "product_price", "seller_id")
    if seller_id is not None:
        listings = listings.where(F.col("seller_id") == seller_id)
    lines = m.order_lines.where(F.col("order_status") == "FINALIZED")
    return lines.join(listings, "product_id").select(
        "seller_id", "order_id", "product_id", "product_name", "product_price", "finalized_date"
    )


def retirable_products(m: Marketplace) -> DataFrame:
    """Listings, deleted or not, that no open order line names (a cart line is open)."""
    # distinct first: a hot product's open lines collapse to one key before the shuffle
    open_products = m.order_lines.where(is_open()).select("product_id").distinct()
    return m.listings.join(open_products, "product_id", "left_anti").select(
        "product_id", "seller_id", "is_deleted"
    )
