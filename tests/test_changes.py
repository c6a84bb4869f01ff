"""Edge cases of the bulk change jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import carts, changes, moderation
from marketlens.operators.tables import append_rows
from tests.builders import T0, account, line, listing, market, shop


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_cart_edit_counts_every_order_of_the_product(spark):
    m = market(spark, listings=[listing(1, 100, stock=10)],
               order_lines=[line(1, 7, 1, 8, "FINALIZED"), line(2, 7, 1, 1, "SELECTED"),
                            line(3, 8, 1, 1, "SELECTED")])
    edits = spark.createDataFrame(
        [(1, _at(1), 7, 2, 3), (2, _at(2), 8, 3, 9)], "event_id long, ts timestamp_ntz, buyer_id long, order_id long, quantity int")
    out, tables = carts.update_carts(m, edits)
    got = {r["buyer_id"]: (r["accepted"], r["first_refused_order_id"]) for r in out.collect()}
    assert got == {7: (False, 2), 8: (True, None)}
    amounts = {r["order_id"]: r["order_amount"] for r in tables["order_lines"].collect()}
    assert amounts == {1: 8, 2: 1, 3: 9}


def test_earliest_sign_up_wins_and_taken_names_are_refused(spark):
    m = market(spark, accounts=[account(1, username="Taken")], shops=[])
    rows = [(1, _at(1), "buyer", "new", "A", "B", "a@example.test", None, None),
            (2, _at(2), "buyer", "NEW ", "A", "B", "b@example.test", None, None),
            (3, _at(3), "buyer", "taken", "A", "B", "c@example.test", None, None),
            (4, _at(4), "seller", "shopper", "A", "B", "d@example.test", None, "T1"),
            (5, _at(5), "seller", "maker", "A", "B", "e@example.test", "Made-up Shop", "T2")]
    signups = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, role string, username string, "
                                          "name string, surname string, email string, business_name string, tax_number string")
    out, tables = changes.register_accounts(m, signups)
    got = {r["event_id"]: (r["accepted"], r["reason"], r["user_id"]) for r in out.collect()}
    assert got[1] == (True, None, 2)
    assert got[2][:2] == (False, "username claimed earlier in batch")
    assert got[3][:2] == (False, "username taken")
    assert got[4][:2] == (False, "missing field")
    assert got[5] == (True, None, 3)
    assert {r["user_id"] for r in tables["shoppers"].collect()} == {2}
    shops = tables["shops"].collect()
    assert [(r["user_id"], r["is_verified"]) for r in shops] == [(3, False)]
    assert {r["user_id"]: r["balance"] for r in tables["accounts"].collect()}[3] == Decimal("0.00")


def test_only_authors_edit_and_a_delete_is_final(spark):
    m = market(spark, listings=[listing(1, 100)],
               reviews=[{"review_id": 10, "user_id": 7, "product_id": 1, "review_content": "Made-up.",
                         "star_count": 3, "post_date": T0}])
    rows = [(1, _at(1), "edit", 10, 8, None, "not mine", 1),
            (2, _at(2), "edit", 10, 7, None, "better", 4),
            (3, _at(3), "delete", 10, 7, None, None, None),
            (4, _at(4), "edit", 10, 7, None, "too late", 5),
            (5, _at(5), "add", None, 8, 1, "new one", 5),
            (6, _at(6), "add", None, 8, 99, "no product", 5)]
    ch = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, op string, review_id long, user_id long, "
                                     "product_id long, review_content string, star_count int")
    out, tables = changes.apply_review_changes(m, ch)
    got = {r["event_id"]: (r["accepted"], r["review_id"]) for r in out.collect()}
    assert got == {1: (False, 10), 2: (True, 10), 3: (True, 10), 4: (False, 10), 5: (True, 11), 6: (False, None)}
    assert [(r["review_id"], r["review_content"]) for r in tables["reviews"].collect()] == [(11, "new one")]


def test_a_later_add_restores_a_removed_favourite(spark):
    m = market(spark, listings=[listing(1, 100), listing(2, 100)],
               favorites=[{"user_id": 7, "product_id": 1, "favorite_date": T0}])
    rows = [(1, _at(1), "remove", 7, 1), (2, _at(2), "add", 7, 1), (3, _at(3), "add", 7, 2),
            (4, _at(4), "remove", 7, 2)]
    ch = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, op string, user_id long, product_id long")
    _, tables = changes.apply_favorite_changes(m, ch)
    assert [(r["user_id"], r["product_id"], r["favorite_date"]) for r in tables["favorites"].collect()] == [(7, 1, _at(2))]


def test_cart_adds_need_a_product_and_deletes_need_the_owner(spark):
    m = market(spark, listings=[listing(1, 100)], order_lines=[line(5, 7, 1, 1, "SELECTED"), line(6, 8, 1, 1, "SELECTED")])
    rows = [(1, _at(1), "add", 7, 1, None, 2), (2, _at(2), "add", 7, 1, None, 0), (3, _at(3), "add", 7, 42, None, 1),
            (4, _at(4), "delete", 7, None, 5, None), (5, _at(5), "delete", 7, None, 6, None)]
    ch = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, op string, buyer_id long, product_id long, "
                                     "order_id long, quantity int")
    out, tables = carts.apply_cart_changes(m, ch)
    got = {r["event_id"]: (r["accepted"], r["new_order_id"]) for r in out.collect()}
    assert got == {1: (True, 7), 2: (False, None), 3: (False, None), 4: (True, None), 5: (False, None)}
    lines = {r["order_id"]: (r["order_status"], r["order_address"]) for r in tables["order_lines"].collect()}
    assert lines == {6: ("SELECTED", "1 Test Road"), 7: ("SELECTED", "address pending")}


def test_appended_rows_get_ids_after_the_largest_and_defaults(spark):
    m = market(spark, listings=[listing(40, 100)])
    rows = spark.createDataFrame([(2, "Made-up mug", Decimal("5.00"), 3, 100, T0), (1, "Made-up cup", Decimal("4.00"), 1, 100, T0)],
                                 "k long, product_name string, product_price decimal(10,2), product_stock int, seller_id long, creation_date timestamp_ntz")
    table, added = append_rows(m.listings, rows, "product_id", ["k"], "listings")
    got = sorted((r["product_id"], r["product_name"], r["product_gender"], r["is_deleted"], r["fav_count"])
                 for r in table.collect())
    assert got == [(40, "Item 40", None, False, None), (41, "Made-up cup", "unisex adult", False, 0),
                   (42, "Made-up mug", "unisex adult", False, 0)]


def test_warnings_block_at_three_and_clear_complaints(spark):
    c = [{"report_id": i, "reporting_user_id": 1, "report_date": T0, "reported_user_id": 5} for i in (1, 2)]
    c.append({"report_id": 3, "reporting_user_id": 1, "report_date": T0, "reported_user_id": 6})
    existing = [{"system_report_id": 50, "admin_id": 1, "report_name": "Warning Report", "report_date": T0,
                 "report_file": '{"action": "warn", "user_id": 5, "product_id": 3}'}]
    m = market(spark, accounts=[account(1), account(5), account(6)], shops=[shop(5)], complaints=c,
               saved_reports=existing)
    decisions = spark.createDataFrame([(i, _at(i), 1, i, "warn") for i in (1, 2, 3)],
                                      "event_id long, ts timestamp_ntz, admin_id long, report_id long, action string")
    out, tables = moderation.moderate_users(m, decisions)
    got = {r["user_id"]: (r["new_warnings"], r["total_warnings"], r["blocked"], r["unverified"]) for r in out.collect()}
    assert got == {5: (2, 3, True, True), 6: (1, 1, False, False)}
    assert tables["complaints"].count() == 0
    saved = tables["saved_reports"].orderBy("system_report_id").collect()
    assert [r["system_report_id"] for r in saved] == [50, 51, 52, 53]
    assert {r["user_id"]: r["is_blocked"] for r in tables["accounts"].collect()}[5] is True
    assert tables["shops"].collect()[0]["is_verified"] is False


def test_product_delete_cascades(spark):
    c = [{"report_id": 1, "reporting_user_id": 7, "report_date": T0, "reported_product_id": 1, "report_reason": "spam"},
         {"report_id": 2, "reporting_user_id": 7, "report_date": T0, "reported_product_id": 1, "report_reason": "other"},
         {"report_id": 3, "reporting_user_id": 7, "report_date": T0, "reported_product_id": 2, "report_reason": "other"},
         {"report_id": 4, "reporting_user_id": 7, "report_date": T0}]
    m = market(spark, accounts=[account(7), account(100)], shops=[shop(100)],
               listings=[listing(1, 100), listing(2, 100)],
               order_lines=[line(1, 7, 1, 1, "ORDERED"), line(2, 7, 2, 1, "ORDERED")],
               photos=[{"image_id": 1, "product_id": 1, "image_data": b"x"}], complaints=c)
    decisions = spark.createDataFrame([(1, _at(1), 1, 1, "delete"), (2, _at(2), 1, 2, "warn"), (3, _at(3), 1, 3, "warn")],
                                      "event_id long, ts timestamp_ntz, admin_id long, report_id long, action string")
    out, tables = moderation.moderate_products(m, decisions)
    got = {r["product_id"]: (r["action"], r["complaints"], r["warnings_added"], r["orders_removed"]) for r in out.collect()}
    assert got == {1: ("delete", 2, 0, 1), 2: ("warn", 1, 1, 0)}
    assert [r["product_id"] for r in tables["listings"].collect()] == [2]
    assert [r["order_id"] for r in tables["order_lines"].collect()] == [2]
    assert tables["photos"].count() == 0
    assert [r["report_id"] for r in tables["complaints"].collect()] == [4]
    warning = tables["saved_reports"].where(F.col("report_name") == "Warning Report").collect()
    assert len(warning) == 1 and '"product_id":2' in warning[0]["report_file"]


def test_retire_needs_the_owner_and_no_open_line(spark):
    m = market(spark, listings=[listing(1, 100), listing(2, 100), listing(3, 100)],
               order_lines=[line(1, 7, 2, 1, "SELECTED"), line(2, 7, 3, 1, "FINALIZED")],
               photos=[{"image_id": i, "product_id": 3, "image_data": b"x"} for i in (1, 2)])
    req = spark.createDataFrame([(200, 1), (100, 2), (100, 3)], "seller_id long, product_id long")
    out, tables = moderation.retire_listings(m, req)
    got = {r["product_id"]: (r["retired"], r["photos_dropped"]) for r in out.collect()}
    assert got == {1: (False, 0), 2: (False, 0), 3: (True, 2)}
    assert {r["product_id"]: r["is_deleted"] for r in tables["listings"].collect()} == {1: False, 2: False, 3: True}
    assert tables["photos"].count() == 0


SIGNUP = ("event_id long, ts timestamp_ntz, role string, username string, name string, surname string, email string, "
          "business_name string, tax_number string")


def test_refused_sign_up_holds_no_name(spark):
    m = market(spark, accounts=[account(1)])
    wanted = [("a", "a"), ("b", "a"), ("b", "b"), ("c", "b"), ("c", "c"), ("d", "user1@example.test"), ("d", "d")]
    signups = spark.createDataFrame(
        [(i, _at(i), "buyer", name, "A", "B", mail, None, None) for i, (name, mail) in enumerate(wanted)], SIGNUP)
    out, tables = changes.register_accounts(m, signups)
    got = {r["event_id"]: r["reason"] for r in out.collect()}
    assert {i for i, reason in got.items() if reason is None} == {0, 2, 4, 6}
    assert got[1] == got[3] == "email claimed earlier in batch"
    assert tables["accounts"].count() == 5


def test_profile_edits_keep_names_unique(spark):
    names = ["x", "taken", "third", "Same", "same "]
    m = market(spark, accounts=[account(i, username=name) for i, name in enumerate(names, 1)])
    edits = spark.createDataFrame(
        [(1, _at(1), 1, "taken", None), (2, _at(2), 3, "X", None), (3, _at(3), 4, "Same", "2 Test Road"), (4, _at(4), 2, "free", None)],
        "event_id long, ts timestamp_ntz, user_id long, username string, contact_info_address string")
    _, tables = changes.update_profiles(m, edits)
    got = {r["user_id"]: (r["username"], r["contact_info_address"]) for r in tables["accounts"].collect()}
    assert got == {1: ("x", None), 2: ("free", None), 3: ("third", None), 4: ("Same", "2 Test Road"), 5: ("same ", None)}


def test_favourite_of_a_missing_listing_can_be_removed(spark):
    m = market(spark, favorites=[{"user_id": 7, "product_id": 1, "favorite_date": T0}])
    rows = spark.createDataFrame([(1, _at(1), "remove", 7, 1), (2, _at(2), "add", 8, 1)],
                                 "event_id long, ts timestamp_ntz, op string, user_id long, product_id long")
    out, tables = changes.apply_favorite_changes(m, rows)
    assert {r["event_id"]: r["accepted"] for r in out.collect()} == {1: True, 2: False}
    assert tables["favorites"].count() == 0
