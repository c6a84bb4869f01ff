"""The admin sales dashboard: every panel over one shared, compacted set of completed sales.

Completed lines are collapsed once to units per (product, order date,
status) and checkpointed; every panel then reads that compact table instead
of rescanning order lines.  Panels come back in one long frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.status import COMPLETED
from marketlens.functions.text import fold
from marketlens.operators import catalog, sales
from marketlens.sources.tables import Marketplace

VALUE = "decimal(31,2)"
RANKINGS = {
    "units": lambda m, limit, lo, hi: sales.top_products_by_units(m, limit, min_price=lo, max_price=hi),
    "favorites": lambda m, limit, lo, hi: sales.top_products_by_favorites(m, limit, min_price=lo, max_price=hi),
    "reviews": lambda m, limit, lo, hi: sales.top_products_by_reviews(m, limit, min_price=lo, max_price=hi),
    "favorites_by_category": lambda m, limit, lo, hi: sales.favorites_by_category(m, limit, lo, hi),
    "reviews_by_category": lambda m, limit, lo, hi: sales.reviews_by_category(m, limit, lo, hi),
    "best_per_category": lambda m, limit, lo, hi: sales.category_best_sellers(m, limit, lo, hi),
}


def compact_sales(m: Marketplace) -> DataFrame:
    """Completed units per (product, order date, status): the dashboard's shared fact table."""
    return m.order_lines.where(F.col("order_status").isin(*COMPLETED)).groupBy(
        "product_id", "order_date", "order_status"
    ).agg(F.sum("order_amount").alias("order_amount"))


def _panel(name: str, df: DataFrame, key: str, label: str | None, value: str, order: list[Column] | None = None) -> DataFrame:
    """One panel, numbered by ``order``: unless given, the largest value first, then the smallest key."""
    # each panel is a ranking that carries its own limit, so numbering it is tiny
    place = F.row_number().over(Window.partitionBy("_panel").orderBy(*(order or [F.col(value).desc(), F.col(key)])))
    return df.withColumn("_panel", F.lit(name)).select(
        F.col("_panel").alias("panel"), place.alias("position"), F.col(key).cast("string").alias("key"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"), F.col(value).cast(VALUE).alias("value"))


def sales_dashboard(
    m: Marketplace, as_of: dt.datetime, year: int | None = None, month: int | None = None,
    ranking: str = "units", limit: int = 5, min_price=0, max_price=999999,
    period: str | None = None, category: str | None = None,
) -> DataFrame:
    """Series, product ranking, three seller rankings, listings leader and category list."""
    compact = compact_sales(m).checkpoint(eager=True)
    c = m.with_tables(order_lines=compact)
    series = sales.sales_by_day(c, year, month) if (year and month) else sales.sales_by_month(c, year)
    series_key = "day" if (year and month) else "month"
    ranked = RANKINGS[ranking](c, limit, min_price, max_price)
    measure = [x for x in ranked.columns if x not in ("product_id", "product_name", "product_type")][0]
    by_category = [F.col("product_type").isNotNull(), fold("product_type"), F.col(measure).desc(), F.col("product_id")]
    panels = [
        _panel("series", series, series_key, None, "total_sales", [F.col(series_key)]),
        _panel("products", ranked, "product_id", "product_name", measure, by_category if ranking.endswith("_by_category") else None),
        _panel("sellers_by_units", sales.top_sellers_by_units(c, as_of, limit=5), "seller_id", "business_name",
               "total_sales"),
        _panel("sellers_by_units_in_period",
               sales.top_sellers_by_units(c, as_of, limit=3, period=period, category=category),
               "seller_id", "business_name", "total_sales"),
        _panel("sellers_by_revenue",
               sales.top_sellers_by_revenue(c, as_of, limit=3, period=period, category=category),
               "seller_id", "business_name", "total_revenue"),
        _panel("sellers_by_listings",
               sales.top_sellers_by_listings(c, as_of, limit=1, period=period, category=category),
               "seller_id", "business_name", "total_products"),
    ]
    categories = catalog.catalog_facets(m, include_deleted=True).where(F.col("facet") == "type").select(
        F.lit("categories").alias("panel"), F.lit(None).cast("int").alias("position"),
        F.col("value").alias("key"), F.col("value").alias("label"), F.lit(None).cast(VALUE).alias("value"),
    )
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out.unionByName(categories)
