"""Edge cases of the read-only operators on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from marketlens.operators import catalog, complaints, reports, sales
from tests.builders import T0, account, line, listing, market, shop

STATUSES = ["SELECTED", "PAYMENT", "ORDERED", "SHIPPED", "FINALIZED", "RETURNED", "RETURN_FINALIZED",
            "RETURN_REJECTED", "REJECTED"]


def _review(rid, pid, stars, uid=1, when=T0):
    return {"review_id": rid, "user_id": uid, "product_id": pid, "review_content": "Made-up review.",
            "star_count": stars, "post_date": when}


def test_only_two_statuses_are_completed_sales(spark):
    m = market(spark, listings=[listing(1, 100)],
               order_lines=[line(i, 7, 1, 1, s) for i, s in enumerate(STATUSES)])
    got = sorted(r["order_id"] for r in sales.completed_sales(m).collect())
    assert got == [STATUSES.index("FINALIZED"), STATUSES.index("RETURN_REJECTED")]


def test_trailing_week_compares_midnights_with_the_moment(spark):
    days = [dt.date(2024, 4, d) for d in (8, 9, 15)]
    m = market(spark, listings=[listing(1, 100)],
               order_lines=[line(i, 7, 1, 1, "FINALIZED", day=d) for i, d in enumerate(days)])
    got = sorted(r["order_date"] for r in sales.trailing_sales(m, dt.datetime(2024, 4, 15, 12), "week").collect())
    assert got == days[1:]


def test_search_folds_case_and_treats_wildcards(spark):
    m = market(spark, listings=[listing(1, 100, name="Glass Vase"), listing(2, 100, name="Back\\slash jug")])
    def ids(text):
        return sorted(r["product_id"] for r in catalog.search_catalog(m, text).collect())

    assert ids("VASE") == [1]
    assert ids("v_se") == [1]
    assert ids("k\\s") == [2]
    assert ids("\\") == [2]


def test_ratings_round_half_up_and_count_null_stars(spark):
    m = market(spark, listings=[listing(1, 100), listing(2, 100)],
               reviews=[_review(i, 1, s) for i, s in enumerate([4, 4, 4, 5, None])])
    got = {r["product_id"]: (r["average_rating"], r["total_reviews"], r["stars"])
           for r in catalog.product_ratings(m).collect()}
    assert got == {1: (Decimal("4.3"), 5, 4), 2: (Decimal("0.0"), 0, 0)}


def test_shop_rating_is_over_all_reviews(spark):
    m = market(spark, shops=[shop(100), shop(200)], listings=[listing(1, 100), listing(2, 100)],
               reviews=[_review(1, 1, 5), _review(2, 1, 5), _review(3, 1, 5), _review(4, 2, 1)])
    got = {r["seller_id"]: (r["average_rating"], r["total_reviews"]) for r in catalog.shop_ratings(m).collect()}
    assert got == {100: (Decimal("4.0"), 4), 200: (Decimal("0.0"), 0)}


def test_best_sellers_keep_ties_and_drop_null_category(spark):
    m = market(spark, listings=[listing(1, 100, ptype="Glass"), listing(2, 100, ptype="glass "),
                                listing(3, 100, ptype=None), listing(4, 100, ptype="Wood")],
               order_lines=[line(1, 7, 1, 4, "FINALIZED"), line(2, 7, 2, 4, "FINALIZED"),
                            line(3, 7, 3, 9, "FINALIZED"), line(4, 7, 4, 1, "FINALIZED")])
    got = [(r["product_type"], r["product_id"], r["total_sales"]) for r in sales.category_best_sellers(m).collect()]
    assert got == [("Glass", 1, 4), ("Glass", 2, 4), ("Wood", 4, 1)]


def test_cards_and_gallery_rows_per_picture(spark):
    photos = [{"image_id": 10 + i, "product_id": 3, "image_data": b"\x89PNG"} for i in range(3)]
    photos.append({"image_id": 9, "product_id": 2, "image_data": b""})
    m = market(spark, shops=[shop(100)], listings=[listing(p, 100) for p in (1, 2, 3)], photos=photos)
    cards = {r["product_id"]: r["first_image_id"] for r in catalog.product_cards(m).collect()}
    assert cards == {1: None, 2: 9, 3: 10}
    gallery = [r["product_id"] for r in catalog.catalog_gallery(m).collect()]
    assert sorted(gallery) == [1, 2, 3, 3, 3]
    first = {r["product_id"]: (r["image_id"], r["image_size"]) for r in catalog.first_photos(m).collect()}
    assert first == {2: (9, 0), 3: (10, 4)}


def test_queue_threshold_counts_all_complaints_before_filters(spark):
    c = [{"report_id": i, "reporting_user_id": u, "report_date": T0, "reported_product_id": 1,
          "report_reason": "spam"} for i, u in ((1, 7), (2, 8))]
    m = market(spark, accounts=[account(7), account(8)], listings=[listing(1, 100)], complaints=c)
    got = complaints.product_complaint_queue(m, min_reports=2, reporter=7).collect()
    assert [r["report_id"] for r in got] == [1]


def test_pages_partition_the_matches(spark):
    m = market(spark, listings=[listing(p, 100, name=f"Bowl {p:02d}") for p in range(1, 20)])
    pages = [catalog.catalog_page(m, page=p).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [9, 9, 1, 0]
    assert pages[0][0]["total_products"] == 19 and pages[0][0]["total_pages"] == 3
    seen = [r["product_id"] for p in pages for r in p]
    assert sorted(seen) == list(range(1, 20)) and len(set(seen)) == 19


def test_saved_json_shapes(spark):
    rows = [{"system_report_id": 1, "admin_id": 1, "report_name": "x", "report_date": T0,
             "report_file": json.dumps([{"a": 1}, {"a": 2}])},
            {"system_report_id": 2, "admin_id": 1, "report_name": "x", "report_date": T0,
             "report_file": json.dumps({"highest": {"a": 1}, "lowest": None})},
            # made-up broken JSON for the test
            {"system_report_id": 3, "admin_id": 1, "report_name": "x", "report_date": T0,
             "report_file": '{"broken": '},
            {"system_report_id": 4, "admin_id": 1, "report_name": "x", "report_date": T0, "report_file": "[]"}]
    m = market(spark, saved_reports=rows)
    got = sorted((r["system_report_id"], r["shape"], r["position"], r["element"] and json.loads(r["element"]))
                 for r in reports.read_saved_reports(m).collect())
    assert got == [(1, "array", 0, {"a": 1}), (1, "array", 1, {"a": 2}),
                   (2, "object", None, {"highest": {"a": 1}, "lowest": None}), (3, "invalid", None, None),
                   (4, "array", None, None)]


def _warning(rid, uid, product=None, when=0):
    body = {"action": "warn", "user_id": str(uid) if product is None else uid, "username": "someone",
            "description": "Made-up warning text."}
    if product is not None:
        body["product_id"] = product
    return {"system_report_id": rid, "admin_id": 1, "report_name": "Warning Report",
            "report_date": T0 + dt.timedelta(hours=when or rid), "report_file": json.dumps(body)}


def test_three_strikes_need_a_user_warning(spark):
    m = market(spark, saved_reports=[_warning(1, 5, product=9), _warning(2, 5, product=9), _warning(3, 5),
                                     _warning(4, 6, product=9), _warning(5, 6, product=9), _warning(6, 6, product=9)])
    got = [(r["user_id"], r["blocked_report_id"], r["warnings"]) for r in reports.strikes(m).collect()]
    assert got == [(5, 3, 3)]
    counts = {r["user_id"]: r["warnings"] for r in reports.warning_counts(m).collect()}
    assert counts == {5: 3, 6: 3}


def test_public_and_addressed_reports(spark):
    rows = [_warning(1, 5), {"system_report_id": 2, "admin_id": 1, "report_name": "top", "report_date": T0,
                             "report_file": "[]"}]
    m = market(spark, accounts=[account(5, username="Someone "), account(6)], saved_reports=rows)
    got = sorted((r["system_report_id"], r["viewer_id"]) for r in reports.visible_reports(m).collect())
    assert got == [(1, 5), (2, None)]


def test_text_after_a_json_value_breaks_it(spark):
    """Deliberately broken JSON, made up for the test."""
    broken = ['{"user_id": 5} x', '{"user_id": 5}, 1', '{"user_id": 5},"<end>"] x', '{"user_id": 5', "", '{"user_id": 5}]']
    whole = ['{"user_id": 5}', ' {"user_id": "5"}\n', '{"user_id": 5, "description": "a ] b, \\"<end>\\""}']
    m = market(spark, saved_reports=[_warning(i, 5) | {"report_file": text} for i, text in enumerate(broken + whole)])
    assert sorted(r["system_report_id"] for r in reports.warnings(m).collect()) == [6, 7, 8]
