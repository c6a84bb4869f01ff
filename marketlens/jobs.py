"""Runnable jobs: each reads the marketplace tables under ``path`` and returns its result.

Every function here takes ``(spark, path)``, loads the typed tables with
:func:`marketlens.load_tables`, and runs one operator with the parameters a
scheduled run uses.  Jobs that change tables write their new snapshots under
the shared work folder (see :mod:`marketlens.session`) and return the outcome
rows read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    accounts, carts, catalog, changes, complaints, fulfilment, moderation, orders, quality, reports, sales,
    sellers, wallet,
)
from marketlens.plans import cycle, dashboard, ingest, report_runner
from marketlens.session import new_run_dir
from marketlens.sources import feeds, photos
from marketlens.sources.snapshot import read_snapshot_table, write_snapshot
from marketlens.sources.tables import Marketplace, load_tables

# The moment scheduled rankings are computed for.
RANKING_AS_OF = dt.datetime(2025, 1, 1)
# The moment the trailing-month extract is cut at.
TRAILING_AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)
# The default price band of the ranking panels.
PRICE_BAND = (0, 999999)


# ---------------------------------------------------------------- sales

def completed_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_sales(load_tables(spark, path))


def trailing_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.trailing_sales(load_tables(spark, path), TRAILING_AS_OF, "month")


def top_sellers_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_sellers_by_revenue(load_tables(spark, path), RANKING_AS_OF, limit=3, period="year")


def top_sellers_by_units(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_sellers_by_units(load_tables(spark, path), RANKING_AS_OF, limit=5)


def top_sellers_by_listings(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_sellers_by_listings(load_tables(spark, path), RANKING_AS_OF, limit=1)


def top_products_by_units(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_units(load_tables(spark, path), 5, min_price=PRICE_BAND[0], max_price=PRICE_BAND[1])


def top_products_by_favorites(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_favorites(load_tables(spark, path), 5, min_price=PRICE_BAND[0], max_price=PRICE_BAND[1])


def top_products_by_reviews(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_reviews(load_tables(spark, path), 5, min_price=PRICE_BAND[0], max_price=PRICE_BAND[1])


def favorites_by_category(spark: SparkSession, path: str) -> DataFrame:
    return sales.favorites_by_category(load_tables(spark, path), 5, *PRICE_BAND)


def reviews_by_category(spark: SparkSession, path: str) -> DataFrame:
    return sales.reviews_by_category(load_tables(spark, path), 5, *PRICE_BAND)


def category_best_sellers(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_best_sellers(load_tables(spark, path), 5, *PRICE_BAND)


def top_categories(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_categories(load_tables(spark, path), 10, min_price=PRICE_BAND[0], max_price=PRICE_BAND[1])


def best_and_worst_product(spark: SparkSession, path: str) -> DataFrame:
    return sales.best_and_worst_product(load_tables(spark, path))


def top_customers_by_spend(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_customers_by_spend(load_tables(spark, path), 10)


def top_customers_by_orders(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_customers_by_orders(load_tables(spark, path), 10)


def top_customers_by_reviews(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_customers_by_reviews(load_tables(spark, path), 10)


def sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_by_month(load_tables(spark, path))


def sales_by_day(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_by_day(load_tables(spark, path), 2024, 11)


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_revenue(load_tables(spark, path), limit=10)


def daily_units(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_units(load_tables(spark, path), limit=10)


def price_extremes(spark: SparkSession, path: str) -> DataFrame:
    return sales.price_extremes(load_tables(spark, path))


def buyer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return sales.buyer_cohorts(load_tables(spark, path))


def next_purchases(spark: SparkSession, path: str) -> DataFrame:
    return sales.next_purchases(load_tables(spark, path))


# ---------------------------------------------------------------- catalog

def first_photos(spark: SparkSession, path: str) -> DataFrame:
    return catalog.first_photos(load_tables(spark, path))


def product_ratings(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_ratings(load_tables(spark, path))


def shop_ratings(spark: SparkSession, path: str) -> DataFrame:
    return catalog.shop_ratings(load_tables(spark, path))


def product_cards(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_cards(load_tables(spark, path))


def product_overview(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_overview(load_tables(spark, path))


def product_details(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_details(load_tables(spark, path))


def seller_inventory(spark: SparkSession, path: str) -> DataFrame:
    return catalog.seller_inventory(load_tables(spark, path))


def seller_storefront(spark: SparkSession, path: str) -> DataFrame:
    return catalog.seller_storefront(load_tables(spark, path))


def review_details(spark: SparkSession, path: str) -> DataFrame:
    return catalog.review_details(load_tables(spark, path))


def review_feed(spark: SparkSession, path: str) -> DataFrame:
    return catalog.review_feed(load_tables(spark, path))


def catalog_facets(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_facets(load_tables(spark, path))


def filter_catalog(spark: SparkSession, path: str) -> DataFrame:
    found = catalog.filter_catalog(load_tables(spark, path), product_type="ceramics",
                                   min_price=Decimal("10.00"), max_price=Decimal("50.00"))
    return found.select("product_id", "product_name", "product_type", "product_price")


def search_catalog(spark: SparkSession, path: str) -> DataFrame:
    found = catalog.search_catalog(load_tables(spark, path), "STONEWARE M_G")
    return found.select("product_id", "product_name")


def catalog_gallery(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_gallery(load_tables(spark, path))


def catalog_page(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_page(load_tables(spark, path), sort="name", page=1, per_page=9)


def entity_directory(spark: SparkSession, path: str) -> DataFrame:
    return catalog.entity_directory(load_tables(spark, path))


def favorite_products(spark: SparkSession, path: str) -> DataFrame:
    return catalog.favorite_products(load_tables(spark, path))


def active_shops(spark: SparkSession, path: str) -> DataFrame:
    return catalog.active_shops(load_tables(spark, path))


def export_photos(spark: SparkSession, path: str) -> DataFrame:
    out = new_run_dir(spark, "export_photos")
    return photos.export_photos(load_tables(spark, path), out)


# ---------------------------------------------------------------- orders, accounts, complaints

def cart_lines(spark: SparkSession, path: str) -> DataFrame:
    return orders.cart_lines(load_tables(spark, path))


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return orders.cart_totals(load_tables(spark, path))


def buyer_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.buyer_orders(load_tables(spark, path))


def seller_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.seller_orders(load_tables(spark, path))


def sold_items(spark: SparkSession, path: str) -> DataFrame:
    return orders.sold_items(load_tables(spark, path))


def retirable_products(spark: SparkSession, path: str) -> DataFrame:
    return orders.retirable_products(load_tables(spark, path))


def account_roles(spark: SparkSession, path: str) -> DataFrame:
    return accounts.account_roles(load_tables(spark, path))


def account_profiles(spark: SparkSession, path: str) -> DataFrame:
    return accounts.account_profiles(load_tables(spark, path))


def filed_complaints(spark: SparkSession, path: str) -> DataFrame:
    return complaints.filed_complaints(load_tables(spark, path))


def repeat_targets(spark: SparkSession, path: str) -> DataFrame:
    return complaints.repeat_targets(load_tables(spark, path), min_reports=3)


def product_complaint_queue(spark: SparkSession, path: str) -> DataFrame:
    return complaints.product_complaint_queue(load_tables(spark, path), min_reports=2)


def user_complaint_queue(spark: SparkSession, path: str) -> DataFrame:
    return complaints.user_complaint_queue(load_tables(spark, path), min_reports=2)


def active_reporters(spark: SparkSession, path: str) -> DataFrame:
    return complaints.active_reporters(load_tables(spark, path))


# ---------------------------------------------------------------- data quality

def check_values(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_values(load_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_unique(load_tables(spark, path))


def check_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_references(load_tables(spark, path))


def check_role_overlap(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_role_overlap(load_tables(spark, path))


def check_photo_cap(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_photo_cap(load_tables(spark, path), cap=5)


# ---------------------------------------------------------------- saved reports

def warning_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.warning_counts(load_tables(spark, path))


def visible_reports(spark: SparkSession, path: str) -> DataFrame:
    return reports.visible_reports(load_tables(spark, path))


def read_saved_reports(spark: SparkSession, path: str) -> DataFrame:
    return reports.read_saved_reports(load_tables(spark, path))


def _append_reports(spark: SparkSession, m: Marketplace, rows: DataFrame, job: str) -> DataFrame:
    """Write the new reports, then the table with them; the reports are worked out once."""
    out = new_run_dir(spark, job)
    write_snapshot(spark, f"{out}/new", {"saved": rows})
    saved = read_snapshot_table(spark, f"{out}/new", "saved")
    write_snapshot(spark, out, {"saved_reports": m.saved_reports.unionByName(saved)})
    return saved


def save_report(spark: SparkSession, path: str) -> DataFrame:
    """Save the category ranking by admin 1 and append it to saved_reports."""
    m = load_tables(spark, path)
    result = sales.top_categories(m, 10, min_price=PRICE_BAND[0], max_price=PRICE_BAND[1])
    row = reports.save_report(
        m, result, [-F.col("total_revenue"), F.col("product_type")], "popular_categories", None,
        admin_id=1, as_of=RANKING_AS_OF,
    )
    return _append_reports(spark, m, row, "save_report")


def seller_reports(spark: SparkSession, path: str) -> DataFrame:
    """Save seven reports for every shop by admin 1; returns their rows."""
    m = load_tables(spark, path)
    out = new_run_dir(spark, "seller_reports")
    write_snapshot(spark, out, {"rows": sellers.seller_report_rows(m)})
    rows = read_snapshot_table(spark, out, "rows")
    table, _ = sellers.save_seller_reports(m, rows, admin_id=1, as_of=RANKING_AS_OF)
    write_snapshot(spark, f"{out}/saved", {"saved_reports": table})
    return rows


def seller_scorecards(spark: SparkSession, path: str) -> DataFrame:
    return sellers.seller_scorecards(load_tables(spark, path))


# ---------------------------------------------------------------- orders and money

def publish(spark: SparkSession, job: str, outcome: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the outcome and the new tables as one snapshot; return the outcome as written."""
    out = new_run_dir(spark, job)
    write_snapshot(spark, out, {"outcome": outcome, **tables})
    return read_snapshot_table(spark, out, "outcome")


def ship_orders(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = fulfilment.ship_orders(load_tables(spark, path))
    return publish(spark, "ship_orders", outcome, tables)


def apply_order_actions(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = fulfilment.apply_order_actions(load_tables(spark, path))
    return publish(spark, "apply_order_actions", outcome, tables)


def settle_orders(spark: SparkSession, path: str) -> DataFrame:
    m = load_tables(spark, path)
    _, applied = fulfilment.apply_order_actions(m)
    ledger, tables = fulfilment.settle_orders(m, applied["transitions"])
    return publish(spark, "settle_orders", ledger, tables)


def apply_wallet_events(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = wallet.apply_wallet_events(load_tables(spark, path))
    return publish(spark, "apply_wallet_events", outcome, tables)


def checkout_carts(spark: SparkSession, path: str) -> DataFrame:
    outcome, tables = carts.checkout_carts(load_tables(spark, path))
    return publish(spark, "checkout_carts", outcome, tables)


# ---------------------------------------------------------------- moderation

def file_complaints(spark: SparkSession, path: str) -> DataFrame:
    kinds, tables = moderation.file_complaints(load_tables(spark, path))
    return publish(spark, "file_complaints", kinds, tables)


# ---------------------------------------------------------------- ingest

def ingest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    counts, _ = ingest.ingest_snapshot(spark, path)
    return counts


# ---------------------------------------------------------------- composite jobs

def sales_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.sales_dashboard(load_tables(spark, path), RANKING_AS_OF, period="year")


def run_report(spark: SparkSession, path: str) -> DataFrame:
    """Run every report type with default filters by admin 1 and append them to saved_reports."""
    m = load_tables(spark, path)
    rows = report_runner.run_all_reports(m, {"limit": 10}, admin_id=1, as_of=RANKING_AS_OF)
    return _append_reports(spark, m, rows, "run_report")


def strikes(spark: SparkSession, path: str) -> DataFrame:
    return reports.strikes(load_tables(spark, path))


def seller_ledger(spark: SparkSession, path: str) -> DataFrame:
    m = load_tables(spark, path)
    _, applied = fulfilment.apply_order_actions(m)
    ledger, _ = fulfilment.settle_orders(m, applied["transitions"])
    return fulfilment.seller_ledger(m, ledger)


# ---------------------------------------------------------------- change feeds

def register_accounts(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "register_accounts", *changes.register_accounts(load_tables(spark, path), feeds.sign_ups(spark, path)))


def update_profiles(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "update_profiles", *changes.update_profiles(load_tables(spark, path), feeds.profile_edits(spark, path)))


def add_listings(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "add_listings", *changes.add_listings(load_tables(spark, path), *feeds.listing_offers(spark, path)))


def edit_listings(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "edit_listings", *changes.edit_listings(load_tables(spark, path), *feeds.listing_edits(spark, path)))


def apply_review_changes(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "apply_review_changes", *changes.apply_review_changes(load_tables(spark, path), feeds.review_changes(spark, path)))


def apply_favorite_changes(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "apply_favorite_changes", *changes.apply_favorite_changes(load_tables(spark, path), feeds.favorite_changes(spark, path)))


def apply_cart_changes(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "apply_cart_changes", *carts.apply_cart_changes(load_tables(spark, path), feeds.cart_changes(spark, path)))


def daily_cycle(spark: SparkSession, path: str) -> DataFrame:
    return cycle.daily_cycle(spark, load_tables(spark, path), feeds.cart_changes(spark, path), new_run_dir(spark, "daily_cycle"))


def wallet_statements(spark: SparkSession, path: str) -> DataFrame:
    """Run a daily cycle and write the statement of every account."""
    m, out = load_tables(spark, path), new_run_dir(spark, "wallet_statements")
    cycle.daily_cycle(spark, m, feeds.cart_changes(spark, path), out)
    write_snapshot(spark, f"{out}/statements", {"lines": cycle.wallet_statements(spark, m, out)})
    return read_snapshot_table(spark, f"{out}/statements", "lines")


def catalog_cycle(spark: SparkSession, path: str) -> DataFrame:
    return cycle.catalog_cycle(spark, load_tables(spark, path), path, new_run_dir(spark, "catalog_cycle"))


def moderation_cycle(spark: SparkSession, path: str) -> DataFrame:
    """Decide all open complaints by admin 1."""
    return cycle.moderation_cycle(spark, load_tables(spark, path), new_run_dir(spark, "moderation_cycle"), 1, RANKING_AS_OF)
