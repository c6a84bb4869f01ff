"""Dashboard panels and saved reports, worked out by hand on a small made-up marketplace."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketlens.plans import dashboard, report_runner
from tests.builders import T0, account, line, listing, market, shop

MARCH = dt.date(2024, 3, 31)
AS_OF = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def m(spark):
    return market(
        spark, accounts=[account(100, username="Potter "), account(200), account(7), account(8)], shops=[shop(100), shop(200)],
        listings=[listing(1, 100, "10.00"), listing(2, 100, "2.00", ptype="Toys"), listing(3, 200, "1.00", ptype=None), listing(4, 200, "99.00")],
        order_lines=[line(1, 7, 1, 2, "FINALIZED"), line(2, 8, 2, 2, "RETURN_REJECTED", day=MARCH), line(3, 8, 3, 9, "FINALIZED"),
                     line(4, 7, 4, 5, "ORDERED"), line(5, 7, 1, 1, "FINALIZED", day=MARCH)],
        reviews=[{"review_id": i, "user_id": 7, "product_id": p, "post_date": T0} for i, p in enumerate([2, 2, 1, 4])],
        favorites=[{"user_id": 7, "product_id": 4, "favorite_date": T0}])


def _panels(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.panel, r.position or 0, r.key or "")):
        out.setdefault(r.panel, []).append((r.key, r.label, None if r.value is None else float(r.value)))
    return out


def test_dashboard_panels(m):
    found = _panels(dashboard.sales_dashboard(m, AS_OF))
    assert found["series"] == [("2024-03", None, 3), ("2024-04", None, 11)]
    assert found["products"] == [("3", "Item 3", 9), ("1", "Item 1", 3), ("2", "Item 2", 2)]
    assert found["sellers_by_units"] == [("200", "Shop 200", 9), ("100", "Shop 100", 5)]
    assert found["sellers_by_revenue"] == [("100", "Shop 100", 34), ("200", "Shop 200", 9)]
    assert found["sellers_by_listings"] == [("100", "Shop 100", 2)]
    assert [key for key, *_ in found["categories"]] == [None, "Ceramics", "Toys"]  # listings without a category are one of their own
    by_category = _panels(dashboard.sales_dashboard(m, AS_OF, 2024, 3, ranking="reviews_by_category"))
    assert by_category["series"] == [("2024-03-31", None, 3)]
    assert by_category["products"] == [("1", "Item 1", 1), ("4", "Item 4", 1), ("2", "Item 2", 2)]


def test_saved_reports(m):
    rows = report_runner.run_all_reports(m, {"limit": 2}, 1, AS_OF).collect()
    assert [r.system_report_id for r in rows] == list(range(1, 12))
    found = {r.report_name: json.loads(r.report_file) for r in rows}
    assert found["popular_categories"] == [{"product_type": "Ceramics", "total_revenue": "30.00"}, {"product_type": None, "total_revenue": "9.00"}]
    assert [p["product_id"] for p in found["most_popular_products"]] == [3, 1]
    assert found["top_customers"] == [{"buyer_id": 7, "username": "user7", "total_spent": "30.00"}, {"buyer_id": 8, "username": "user8", "total_spent": "13.00"}]
    assert found["sales_over_time_by_amount"] == [{"order_date": "2024-03-31", "total_sales": 3}, {"order_date": "2024-04-01", "total_sales": 11}]
    assert found["most_exp_most_chp_product"] == [{"max_price": "99.00", "min_price": "1.00"}]
    assert found["products_with_highest_lowest_orders"]["lowest"]["product_id"] == 2


def test_reports_of_one_seller_name_the_seller(m):
    row = report_runner.run_report(m, "most_popular_products", {"seller": "potter"}, 1, AS_OF).first()
    assert [(p["product_id"], p["user_id"]) for p in json.loads(row.report_file)] == [(1, 100), (2, 100)]
    assert "seller: potter" in row.report_details
