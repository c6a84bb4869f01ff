"""Saved analytics reports: eleven report types, each honouring its own filters.

A report type maps to one ranking operator and to the filters it accepts;
parameters it does not honour are ignored.  The result is saved into
saved_reports as JSON under the next id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import fold
from marketlens.operators import reports, sales
from marketlens.sources.tables import Marketplace

DEFAULT_LIMIT = 10
DEFAULT_PRICE_BAND = {"min_price": 0, "max_price": 999_999}


def _c(name):
    return F.col(name)


# report type -> (builder of the result, ascending JSON order keys, filters honoured, shape)
REPORT_TYPES = {
    "popular_categories": (
        lambda m, p: sales.top_categories(m, p["limit"], seller=p.get("seller"), min_price=p.get("min_price"),
                                          max_price=p.get("max_price")),
        lambda: [-_c("total_revenue"), _c("product_type")], ("seller", "min_price", "max_price", "limit"), "array"),
    "most_popular_products": (
        lambda m, p: sales.top_products_by_units(m, p["limit"], seller=p.get("seller"), category=p.get("category"),
                                                 start=p.get("start"), end=p.get("end"), measure="sales_count"),
        lambda: [-_c("sales_count"), _c("product_id")], ("seller", "category", "start", "end", "limit"), "array"),
    "popular_products_by_review": (
        lambda m, p: sales.top_products_by_reviews(m, p["limit"], seller=p.get("seller"), category=p.get("category"),
                                                   min_price=p.get("min_price"), max_price=p.get("max_price")),
        lambda: [-_c("reviews_count"), _c("product_id")],
        ("seller", "category", "min_price", "max_price", "limit"), "array"),
    "popular_products_by_favorited": (
        lambda m, p: sales.top_products_by_favorites(m, p["limit"], seller=p.get("seller"),
                                                     category=p.get("category"), min_price=p.get("min_price"),
                                                     max_price=p.get("max_price")),
        lambda: [-_c("favorites_count"), _c("product_id")],
        ("seller", "category", "min_price", "max_price", "limit"), "array"),
    "top_customers": (
        lambda m, p: sales.top_customers_by_spend(m, p["limit"], category=p.get("category"), start=p.get("start"),
                                                  end=p.get("end")),
        lambda: [-_c("total_spent"), _c("buyer_id")], ("category", "start", "end", "limit"), "array"),
    "top_customers_by_orders": (
        lambda m, p: sales.top_customers_by_orders(m, p["limit"], category=p.get("category"), start=p.get("start"),
                                                   end=p.get("end")),
        lambda: [-_c("orders_count"), _c("buyer_id")], ("category", "start", "end", "limit"), "array"),
    "top_customers_by_reviews": (
        lambda m, p: sales.top_customers_by_reviews(m, p["limit"]),
        lambda: [-_c("reviews_count"), _c("user_id")], ("limit",), "array"),
    "sales_over_time_by_revenue": (
        lambda m, p: sales.daily_revenue(m, p.get("seller"), p.get("category"), p.get("start"), p.get("end"),
                                         p["limit"]),
        lambda: [_c("order_date")], ("seller", "category", "start", "end", "limit"), "array"),
    "sales_over_time_by_amount": (
        lambda m, p: sales.daily_units(m, p.get("seller"), p.get("category"), p.get("start"), p.get("end"),
                                       p["limit"]),
        lambda: [_c("order_date")], ("seller", "category", "start", "end", "limit"), "array"),
    "most_exp_most_chp_product": (
        lambda m, p: sales.price_extremes(m, p.get("category")),
        lambda: [_c("max_price")], ("category",), "array"),
    "products_with_highest_lowest_orders": (
        lambda m, p: sales.best_and_worst_product(m, p.get("seller"), p.get("category"), p.get("start"),
                                                  p.get("end")),
        lambda: [_c("which")], ("seller", "category", "start", "end"), "extremes"),
}


def run_report(
    m: Marketplace, report_type: str, params: dict | None, admin_id: int, as_of: dt.datetime, offset: int = 1,
) -> DataFrame:
    """The saved_reports row for one report, numbered ``offset`` after the current largest id.

    With a seller filter, every row of the result carries the seller's ``user_id``.
    """
    if report_type not in REPORT_TYPES:
        raise ValueError(f"unknown report type {report_type!r}")
    build, order, honoured, shape = REPORT_TYPES[report_type]
    given = dict(params or {})
    used = {k: v for k, v in given.items() if k in honoured and v not in (None, "", "all")}
    for bound, price in DEFAULT_PRICE_BAND.items():
        if bound in honoured:
            used.setdefault(bound, price)
    used.setdefault("limit", DEFAULT_LIMIT)
    result = build(m, used)
    if "seller" in used:  # each saved row tells whose it is
        owner = m.accounts.where(fold("username") == fold(F.lit(used["seller"]))).select(F.min("user_id")).scalar()
        result = result.withColumn("user_id", owner)
    shown = {k: v for k, v in used.items() if k != "limit" or "limit" in honoured}
    return reports.save_report(m, result, order(), report_type, shown, admin_id, as_of, shape, offset)


def run_all_reports(m: Marketplace, params: dict | None, admin_id: int, as_of: dt.datetime) -> DataFrame:
    """Every report type with the same parameters, saved under consecutive new ids."""
    rows = None
    for i, report_type in enumerate(REPORT_TYPES, start=1):
        row = run_report(m, report_type, params, admin_id, as_of, offset=i)
        rows = row if rows is None else rows.unionByName(row)
    return rows
