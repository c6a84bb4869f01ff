"""Sales analytics: the completed-sales fact table, time series and leaderboards.

Money is quantity times the product's *current* price.  Leaderboards aggregate
order lines per product first (a partial aggregate collapses a hot product on
the map side), and only then join the much smaller per-product result to
listings and shops.  Date windows are written as ranges on ``order_date`` so
that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.measures import line_total
from marketlens.functions.ranking import next_values
from marketlens.functions.status import COMPLETED
from marketlens.functions.text import fold
from marketlens.sources.tables import Marketplace

PERIOD_DAYS = {"week": 7, "month": 30, "year": 365}
REVENUE = "decimal(31,2)"


def order_date_window(as_of: dt.datetime, period: str | int | None) -> tuple[dt.date | None, dt.date]:
    """Dates whose midnight lies in [as_of - period, as_of], as inclusive date bounds."""
    upper = as_of.date()
    if period is None:
        return None, upper
    days = PERIOD_DAYS[period] if isinstance(period, str) else int(period)
    start = as_of - dt.timedelta(days=days)
    lower = start.date() if start.time() == dt.time(0) else start.date() + dt.timedelta(days=1)
    return lower, upper


def _between(c: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def completed_lines(m: Marketplace, start=None, end=None) -> DataFrame:
    """Order lines in a completed status, optionally within an inclusive date range."""
    lines = m.order_lines.where(F.col("order_status").isin(*COMPLETED))
    if start is not None or end is not None:
        lines = lines.where(_between(F.col("order_date"), start, end))
    return lines


def _listing_filter(
    m: Marketplace, seller: str | None = None, category: str | None = None,
    min_price=None, max_price=None,
) -> DataFrame:
    """Listings (deleted ones included) narrowed by shop username, category and price band."""
    listings = m.listings
    if category not in (None, "", "all"):
        listings = listings.where(fold("product_type") == fold(F.lit(category)))
    if min_price is not None or max_price is not None:
        listings = listings.where(_between(F.col("product_price"), min_price, max_price))
    if seller not in (None, "", "all"):
        # The seller is named by username; an unknown name matches nothing.
        owners = m.accounts.where(fold("username") == fold(F.lit(seller))).select(
            F.col("user_id").alias("seller_id")
        )
        listings = listings.join(owners, "seller_id", "left_semi")
    return listings


def completed_sales(
    m: Marketplace, seller: str | None = None, category: str | None = None,
    start=None, end=None, min_price=None, max_price=None,
) -> DataFrame:
    """Every completed order line with its product and line total at current price."""
    lines = completed_lines(m, start, end)
    listings = _listing_filter(m, seller, category, min_price, max_price).select(
        "product_id", "seller_id", "product_type", "product_price"
    )
    return lines.join(listings, "product_id").select(
        "order_id", "buyer_id", "product_id", "seller_id", "product_type", "order_date",
        F.col("order_amount").alias("units"), "product_price",
        line_total("order_amount", "product_price").alias("line_total"),
    )


def trailing_sales(m: Marketplace, as_of: dt.datetime, period: str | int = "month") -> DataFrame:
    """Completed sales whose order date, read as midnight, is within the trailing period."""
    lo, hi = order_date_window(as_of, period)
    return completed_sales(m, start=lo, end=hi)


def product_units(
    m: Marketplace, seller=None, category=None, start=None, end=None,
    min_price=None, max_price=None,
) -> DataFrame:
    """Completed units per product that has a listing, with listing fields and revenue."""
    units = completed_lines(m, start, end).groupBy("product_id").agg(
        F.sum("order_amount").alias("units")
    )
    listings = _listing_filter(m, seller, category, min_price, max_price).select(
        "product_id", "product_name", "product_type", "product_price", "seller_id"
    )
    return units.join(listings, "product_id").withColumn(
        "revenue", F.col("units").cast("decimal(20,0)") * F.col("product_price")
    )


def _top(df: DataFrame, measure: str, key: str, limit: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(measure).desc(), F.col(key).asc())
    return ordered.limit(limit) if limit is not None else ordered


# ---------------------------------------------------------------- seller rankings

def _shop_names(m: Marketplace) -> DataFrame:
    return m.shops.select(F.col("user_id").alias("seller_id"), "business_name")


def top_sellers_by_revenue(
    m: Marketplace, as_of: dt.datetime, limit: int = 3, period: str | None = "year",
    category: str | None = None,
) -> DataFrame:
    """Shops by completed-sales revenue in the trailing period ending at ``as_of``."""
    lo, hi = order_date_window(as_of, period)
    per_product = product_units(m, category=category, start=lo, end=hi)
    per_shop = per_product.groupBy("seller_id").agg(F.sum("revenue").alias("total_revenue"))
    ranked = per_shop.join(_shop_names(m), "seller_id").select(
        "seller_id", "business_name", F.col("total_revenue").cast(REVENUE).alias("total_revenue")
    )
    return _top(ranked, "total_revenue", "seller_id", limit)


def top_sellers_by_units(
    m: Marketplace, as_of: dt.datetime, limit: int = 5, period: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Shops by completed units with an order date up to ``as_of``."""
    lo, hi = order_date_window(as_of, period)
    per_product = product_units(m, category=category, start=lo, end=hi)
    per_shop = per_product.groupBy("seller_id").agg(F.sum("units").alias("total_sales"))
    ranked = per_shop.join(_shop_names(m), "seller_id").select(
        "seller_id", "business_name", F.col("total_sales").cast("bigint")
    )
    return _top(ranked, "total_sales", "seller_id", limit)


def top_sellers_by_listings(
    m: Marketplace, as_of: dt.datetime, limit: int = 1, period: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Shops by listings created in the period up to ``as_of``, deleted ones included."""
    listings = _listing_filter(m, category=category)
    cond = F.col("creation_date") <= F.lit(as_of)
    if period is not None:
        days = PERIOD_DAYS[period] if isinstance(period, str) else int(period)
        cond = cond & (F.col("creation_date") >= F.lit(as_of - dt.timedelta(days=days)))
    counts = listings.where(cond).groupBy("seller_id").agg(F.count("*").alias("total_products"))
    ranked = counts.join(_shop_names(m), "seller_id").select(
        "seller_id", "business_name", "total_products"
    )
    return _top(ranked, "total_products", "seller_id", limit)


# ---------------------------------------------------------------- product rankings

def top_products_by_units(
    m: Marketplace, limit: int = 5, seller=None, category=None, start=None, end=None,
    min_price=None, max_price=None, measure: str = "total_orders",
) -> DataFrame:
    """Products by completed units sold."""
    per_product = product_units(m, seller, category, start, end, min_price, max_price)
    ranked = per_product.select(
        "product_id", "product_name", F.col("units").cast("bigint").alias(measure)
    )
    return _top(ranked, measure, "product_id", limit)


def _per_product_counts(rows: DataFrame, listings: DataFrame, measure: str) -> DataFrame:
    counts = rows.groupBy("product_id").agg(F.count("*").alias(measure))
    return counts.join(
        listings.select("product_id", "product_name", "product_type"), "product_id"
    )


def top_products_by_favorites(
    m: Marketplace, limit: int = 5, seller=None, category=None, min_price=None, max_price=None,
) -> DataFrame:
    """Products by rows in favorites (the stored fav_count is never maintained)."""
    listings = _listing_filter(m, seller, category, min_price, max_price)
    counted = _per_product_counts(m.favorites, listings, "favorites_count")
    return _top(counted.select("product_id", "product_name", "favorites_count"),
                "favorites_count", "product_id", limit)


def top_products_by_reviews(
    m: Marketplace, limit: int = 5, seller=None, category=None, min_price=None, max_price=None,
) -> DataFrame:
    """Products by number of reviews, null stars and repeat reviews included."""
    listings = _listing_filter(m, seller, category, min_price, max_price)
    counted = _per_product_counts(m.reviews, listings, "reviews_count")
    return _top(counted.select("product_id", "product_name", "reviews_count"),
                "reviews_count", "product_id", limit)


def _by_category(counted: DataFrame, measure: str, limit: int) -> DataFrame:
    ordered = counted.orderBy(
        F.col("product_type").isNotNull().asc(), fold("product_type").asc(),
        F.col(measure).desc(), F.col("product_id").asc(),
    )
    return ordered.select("product_type", "product_id", "product_name", measure).limit(limit)


def favorites_by_category(m: Marketplace, limit: int = 5, min_price=None, max_price=None) -> DataFrame:
    """Favourite counts sorted by category then count, under one global limit."""
    listings = _listing_filter(m, min_price=min_price, max_price=max_price)
    return _by_category(_per_product_counts(m.favorites, listings, "favorites_count"),
                        "favorites_count", limit)


def reviews_by_category(m: Marketplace, limit: int = 5, min_price=None, max_price=None) -> DataFrame:
    """Review counts sorted by category then count, under one global limit."""
    listings = _listing_filter(m, min_price=min_price, max_price=max_price)
    return _by_category(_per_product_counts(m.reviews, listings, "reviews_count"),
                        "reviews_count", limit)


def category_best_sellers(m: Marketplace, limit: int = 5, min_price=None, max_price=None) -> DataFrame:
    """The best seller of each category by completed units, ties kept, then the top overall.

    The per-category maximum is an aggregate joined back on (category, units),
    so a category holding most products is never sorted inside one task.
    """
    per_product = product_units(m, min_price=min_price, max_price=max_price).where(
        F.col("product_type").isNotNull()
    ).withColumn("_cat", fold("product_type"))
    best = per_product.groupBy("_cat").agg(
        F.max("units").alias("units"), F.min("product_type").alias("label")
    )
    winners = per_product.join(best, ["_cat", "units"]).select(
        F.col("label").alias("product_type"), "product_id", "product_name",
        F.col("units").cast("bigint").alias("total_sales"),
    )
    return _top(winners, "total_sales", "product_id", limit)


def top_categories(
    m: Marketplace, limit: int = 10, seller=None, min_price=None, max_price=None,
) -> DataFrame:
    """Categories by completed-sales revenue; a null category is a group of its own."""
    per_product = product_units(m, seller=seller, min_price=min_price, max_price=max_price)
    per_cat = per_product.groupBy(fold("product_type").alias("_cat")).agg(
        F.min("product_type").alias("product_type"), F.sum("revenue").alias("total_revenue")
    )
    ranked = per_cat.select(
        "product_type", F.col("total_revenue").cast(REVENUE).alias("total_revenue")
    ).orderBy(F.col("total_revenue").desc(), F.col("product_type").asc_nulls_first())
    return ranked.limit(limit) if limit is not None else ranked


def best_and_worst_product(m: Marketplace, seller=None, category=None, start=None, end=None) -> DataFrame:
    """The most and the least sold product among those with a completed sale."""
    per_product = product_units(m, seller, category, start, end)
    picked = per_product.agg(
        F.min(F.struct((-F.col("units")).alias("k"), "product_id", "product_name", "units")).alias("hi"),
        F.min(F.struct(F.col("units").alias("k"), "product_id", "product_name", "units")).alias("lo"),
    )
    rows = picked.select(
        F.explode(F.array(
            F.struct(F.lit("highest").alias("which"), F.col("hi").alias("p")),
            F.struct(F.lit("lowest").alias("which"), F.col("lo").alias("p")),
        )).alias("r")
    )
    return rows.where(F.col("r.p").isNotNull()).select(
        F.col("r.which").alias("which"), F.col("r.p.product_id").alias("product_id"),
        F.col("r.p.product_name").alias("product_name"),
        F.col("r.p.units").cast("bigint").alias("total_sales"),
    )


# ---------------------------------------------------------------- customer rankings

def top_customers_by_spend(m: Marketplace, limit: int = 10, category=None, start=None, end=None) -> DataFrame:
    """Buyers by money spent on completed sales."""
    per_pair = completed_lines(m, start, end).groupBy("buyer_id", "product_id").agg(
        F.sum("order_amount").alias("units")
    )
    listings = _listing_filter(m, category=category).select("product_id", "product_price")
    spent = per_pair.join(listings, "product_id").groupBy("buyer_id").agg(
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("product_price")).alias("total_spent")
    )
    names = m.accounts.select(F.col("user_id").alias("buyer_id"), "username")
    ranked = spent.join(names, "buyer_id").select(
        "buyer_id", "username", F.col("total_spent").cast(REVENUE).alias("total_spent")
    )
    return _top(ranked, "total_spent", "buyer_id", limit)


def top_customers_by_orders(m: Marketplace, limit: int = 10, category=None, start=None, end=None) -> DataFrame:
    """Buyers by number of completed order lines (not orders, not units)."""
    per_pair = completed_lines(m, start, end).groupBy("buyer_id", "product_id").agg(
        F.count("*").alias("n")
    )
    listings = _listing_filter(m, category=category).select("product_id")
    counts = per_pair.join(listings, "product_id", "left_semi").groupBy("buyer_id").agg(
        F.sum("n").alias("orders_count")
    )
    return _top(counts.select("buyer_id", F.col("orders_count").cast("bigint")),
                "orders_count", "buyer_id", limit)


def top_customers_by_reviews(m: Marketplace, limit: int = 10) -> DataFrame:
    """Users by reviews written."""
    counts = m.reviews.groupBy("user_id").agg(F.count("*").alias("reviews_count"))
    ranked = counts.join(m.accounts.select("user_id", "username"), "user_id").select(
        "user_id", "username", "reviews_count"
    )
    return _top(ranked, "reviews_count", "user_id", limit)


# ---------------------------------------------------------------- time series

def sales_by_month(m: Marketplace, year: int | None = None) -> DataFrame:
    """Completed units per calendar month, ascending; months without sales are absent."""
    start = dt.date(year, 1, 1) if year is not None else None
    end = dt.date(year, 12, 31) if year is not None else None
    lines = completed_lines(m, start, end).where(F.col("order_date").isNotNull())
    return (
        lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("order_amount").alias("total_sales"))
        .orderBy("month")
    )


def sales_by_day(m: Marketplace, year: int | None, month: int | None) -> DataFrame:
    """Completed units per day of one month; a month without a year falls back to months."""
    if year is None or month is None:
        return sales_by_month(m, year)
    start = dt.date(year, month, 1)
    end = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1))
    return (
        completed_lines(m, start, end)
        .groupBy(F.date_format("order_date", "yyyy-MM-dd").alias("day"))
        .agg(F.sum("order_amount").alias("total_sales"))
        .orderBy("day")
    )


def _daily(m: Marketplace, seller, category, start, end) -> DataFrame:
    per_day_product = completed_lines(m, start, end).groupBy("order_date", "product_id").agg(
        F.sum("order_amount").alias("units")
    )
    listings = _listing_filter(m, seller, category).select("product_id", "product_price")
    return per_day_product.join(listings, "product_id")


def daily_revenue(m: Marketplace, seller=None, category=None, start=None, end=None, limit: int = 10) -> DataFrame:
    """Revenue per order date, keeping the earliest days; a null date sorts first."""
    per_day = _daily(m, seller, category, start, end).groupBy("order_date").agg(
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("product_price")).alias("total_revenue")
    )
    ordered = per_day.select(
        "order_date", F.col("total_revenue").cast(REVENUE).alias("total_revenue")
    ).orderBy(F.col("order_date").asc_nulls_first())
    return ordered.limit(limit) if limit is not None else ordered


def daily_units(m: Marketplace, seller=None, category=None, start=None, end=None, limit: int = 10) -> DataFrame:
    """Units per order date, keeping the earliest days; a null date sorts first."""
    per_day = _daily(m, seller, category, start, end).groupBy("order_date").agg(
        F.sum("units").cast("bigint").alias("total_sales")
    )
    ordered = per_day.orderBy(F.col("order_date").asc_nulls_first())
    return ordered.limit(limit) if limit is not None else ordered


def price_extremes(m: Marketplace, category: str | None = None) -> DataFrame:
    """Highest and lowest listing price, deleted listings included; nulls if none match."""
    return _listing_filter(m, category=category).agg(
        F.max("product_price").alias("max_price"), F.min("product_price").alias("min_price")
    )


# ---------------------------------------------------------------- buying behaviour

def buyer_cohorts(m: Marketplace) -> DataFrame:
    """How many buyers of each first month buy again in later months, and what they spend.

    Sales without a date are left out.  Months in which nobody of a cohort buys have no row.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = completed_sales(m).where(F.col("order_date").isNotNull()).groupBy("buyer_id", month).agg(F.sum("line_total").alias("spent"))
    first = F.min("month").over(Window.partitionBy("buyer_id"))  # a buyer has one row for each month by now
    since = F.months_between("month", "cohort").cast("int")
    rows = monthly.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("buyers"), F.sum("spent").cast(REVENUE).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return rows.select(F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", size.alias("cohort_size"), "buyers", "revenue")


def next_purchases(m: Marketplace, limit: int = 5) -> DataFrame:
    """For each product, the live listings that its buyers most often buy right after it.

    A buyer's purchases are in order_id order.  Steps to the same product, or
    to one that is not live, do not count, and nothing is skipped instead.
    """
    bought = completed_lines(m).select("order_id", "buyer_id", "product_id").join(m.listings.select("product_id"), "product_id", "left_semi")
    steps = next_values(bought, "buyer_id", "order_id", "product_id", "next_product_id").where("next_product_id <> product_id").groupBy(
        "product_id", "next_product_id").agg(F.count("*").alias("steps"))
    live = m.listings.where(F.col("is_deleted") == F.lit(False)).select(F.col("product_id").alias("next_product_id"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("steps").desc(), "next_product_id"))
    return steps.join(live, "next_product_id", "left_semi").withColumn("position", place).where(F.col("position") <= limit).select(
        "product_id", "position", "next_product_id", "steps")
