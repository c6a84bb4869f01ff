"""Reports and scorecards of every shop, worked out by hand on a small made-up marketplace."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from marketlens.operators import sellers
from tests.builders import T0, account, line, listing, market, shop

DAY = dt.date(2024, 4, 1)


def _review(rid, pid, stars):
    return {"review_id": rid, "user_id": 7, "product_id": pid, "star_count": stars, "post_date": T0}


def _complaint(rid, user=None, product=None):
    return {"report_id": rid, "reporting_user_id": 7, "report_date": T0, "reported_user_id": user, "reported_product_id": product}


@pytest.fixture(scope="module")
def m(spark):
    listings = [listing(1, 100, "10.00", ptype="Toys "), listing(2, 100, "2.50", ptype="toys", deleted=True), listing(3, 100, ptype=None),
                listing(4, 200, "5.00"), listing(5, 900)]
    lines = [line(1, 7, 1, 2, "FINALIZED"), line(2, 7, 2, 4, "RETURN_REJECTED", day=None), line(3, 8, 1, 1, "FINALIZED", day=DAY - dt.timedelta(1)),
             line(4, 8, 3, 3, "RETURNED"), line(5, 8, 4, 9, "REJECTED"), line(6, 8, 5, 9, "FINALIZED"), line(7, 8, 77, 9, "FINALIZED")]
    warning = {"report_name": "Warning Report", "admin_id": 1, "report_date": T0}
    return market(
        spark, accounts=[account(100), account(200), account(300)], shops=[shop(100), shop(200), shop(300)], listings=listings, order_lines=lines,
        reviews=[_review(1, 1, 5), _review(2, 1, None), _review(3, 2, 4), _review(4, 77, 1)],
        complaints=[_complaint(1, user=100, product=1), _complaint(2, product=1), _complaint(3, user=200, product=1), _complaint(4), _complaint(5, user=7)],
        saved_reports=[{**warning, "system_report_id": 40, "report_file": '{"user_id": "100"}'},
                       {**warning, "system_report_id": 41, "report_file": '{"user_id": 100, "product_id": 1}'}])


def test_scorecards(m):
    cards = {r.seller_id: tuple(r)[1:] for r in sellers.seller_scorecards(m).collect()}
    #    live, units, revenue, returned, rejected, rating, reviews, complaints, warnings
    assert cards == {100: (2, 7, Decimal("40.00"), 2, 0, Decimal("4.5"), 3, 3, 2),
                     200: (1, 0, Decimal("0.00"), 0, 1, Decimal("0.0"), 0, 1, 0),
                     300: (0, 0, Decimal("0.00"), 0, 0, Decimal("0.0"), 0, 0, 0)}


def test_reports_of_each_shop(m):
    rows = sellers.seller_report_rows(m, limit=2).orderBy("user_id", "report_name", "position").collect()
    found = {}
    for r in rows:
        found.setdefault((r.user_id, r.report_name), []).append((r.key, r.label, str(r.value)))
    assert found == {
        (100, "popular_categories"): [("Toys ", "Toys ", "40.00")],
        (100, "most_popular_products"): [("2", "Item 2", "4.00"), ("1", "Item 1", "3.00")],
        (100, "popular_products_by_review"): [("1", "Item 1", "2.00"), ("2", "Item 2", "1.00")],
        (100, "sales_over_time_by_revenue"): [(None, None, "10.00"), ("2024-03-31", None, "10.00")],  # the third day is over the limit
        (100, "sales_over_time_by_amount"): [(None, None, "4.00"), ("2024-03-31", None, "1.00")],
        (100, "products_with_highest_lowest_orders"): [("2", "Item 2", "4.00"), ("1", "Item 1", "3.00")],
    }


def test_saved_reports_name_their_shop(m):
    table, added = sellers.save_seller_reports(m, sellers.seller_report_rows(m), 1, T0)
    saved = {r.report_name: json.loads(r.report_file) for r in added.collect()}
    assert len(saved) == 6 and table.count() == 8
    assert sorted(r.system_report_id for r in added.collect()) == list(range(42, 48))
    assert saved["most_popular_products"] == [{"product_id": 2, "product_name": "Item 2", "sales_count": 4, "user_id": 100},
                                              {"product_id": 1, "product_name": "Item 1", "sales_count": 3, "user_id": 100}]
    assert saved["sales_over_time_by_revenue"][0] == {"order_date": None, "total_revenue": "10.00", "user_id": 100}
    assert saved["products_with_highest_lowest_orders"]["lowest"]["product_id"] == 1


def test_tasks_keep_few_rows_of_a_shop(m):
    """The best rows are picked before the shuffle, so a shop with very many listings stays small."""
    rows = sellers.seller_report_rows(m)
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan
