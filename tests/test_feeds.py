"""The change feeds: events that arrive twice, ids that the changes bring, and the cycles over all of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import load_tables
from marketlens.operators import carts, changes
from marketlens.plans import cycle
from marketlens.session import new_run_dir
from marketlens.sources import feeds
from marketlens.sources.snapshot import load_snapshot, published_tables
from tests.builders import T0, account, line, listing, market, shop


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _whole(df):
    return df.select(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()


JOBS = {
    "sign-ups": (changes.register_accounts, feeds.sign_ups), "profiles": (changes.update_profiles, feeds.profile_edits),
    "offers": (changes.add_listings, feeds.listing_offers), "edits": (changes.edit_listings, feeds.listing_edits),
    "reviews": (changes.apply_review_changes, feeds.review_changes), "favourites": (changes.apply_favorite_changes, feeds.favorite_changes),
    "carts": (carts.apply_cart_changes, feeds.cart_changes),
}


@pytest.mark.parametrize("name", JOBS)
def test_events_that_arrive_twice_count_once(spark, sf0001, name):
    job, read = JOBS[name]
    m, feed = load_tables(spark, sf0001), read(spark, sf0001)
    parts = feed if isinstance(feed, tuple) else (feed,)
    outcome, tables = job(m, *(p.dropDuplicates([c for c in ("event_id", "path") if c in p.columns]) for p in parts))
    again, tables_again = job(m, *(p.unionByName(p) for p in parts))
    assert _whole(again) == _whole(outcome)
    assert {k: _whole(t) for k, t in tables_again.items()} == {k: _whole(t) for k, t in tables.items()}


def test_refused_profile_edit_holds_no_name(spark):
    m = market(spark, accounts=[account(i) for i in (1, 2, 3)], shops=[shop(3)])
    rows = [(1, _at(1), 1, "free", "USER3@example.test", None), (2, _at(2), 2, "Free ", None, None), (3, _at(0), 2, "first", None, "TX3"),
            (4, _at(3), 3, None, None, "TX9"), (5, _at(4), 9, "x", None, None)]
    edits = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, username string, email string, tax_number string")
    out, tables = changes.update_profiles(m, edits)
    assert {r.event_id: r.reason for r in out.collect()} == {
        1: "email taken", 2: None, 3: "overtaken by a later edit", 4: None, 5: "unknown user"}
    assert {r.user_id: r.username for r in tables["accounts"].collect()} == {1: "user1", 2: "Free ", 3: "user3"}
    assert tables["shops"].first().tax_number == "TX9"


def test_reviews_and_cart_lines_of_the_same_feed_can_change(spark):
    m = market(spark, listings=[listing(1, 100)], order_lines=[line(5, 7, 1, 1, "ORDERED")],
               reviews=[{"review_id": 10, "user_id": 7, "product_id": 1, "star_count": 3, "post_date": T0}])
    rows = [(1, _at(1), "edit", 20, 7, None, "too early", 1), (2, _at(2), "add", 20, 7, 1, "new", 4), (3, _at(3), "edit", 20, 7, None, "better", 5),
            (4, _at(4), "add", 20, 8, 1, "same id", 1), (5, _at(5), "add", 10, 8, 1, "taken id", 1), (6, _at(6), "add", 21, 8, 1, "short", 1),
            (7, _at(7), "delete", 21, 8, None, None, None), (8, _at(8), "delete", 21, 8, None, None, None)]
    reviews = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, op string, review_id long, user_id long, product_id long, "
                                          "review_content string, star_count int")
    out, tables = changes.apply_review_changes(m, reviews)
    assert sorted(r.event_id for r in out.where("accepted").collect()) == [2, 3, 6, 7]
    assert {r.review_id: r.review_content for r in tables["reviews"].collect()} == {10: None, 20: "better"}
    rows = [(1, _at(1), "add", 7, 1, 30, 2), (2, _at(2), "delete", 7, None, 30, None), (3, _at(3), "delete", 7, None, 30, None),
            (4, _at(4), "add", 7, 1, 5, 2), (5, _at(5), "add", 7, 1, None, 2), (6, _at(6), "delete", 7, None, 5, None)]
    lines = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, op string, buyer_id long, product_id long, order_id long, quantity int")
    out, tables = carts.apply_cart_changes(m, lines)
    assert {r.event_id: r.new_order_id for r in out.where("accepted").collect()} == {1: 30, 2: None, 5: 31}
    assert sorted(r.order_id for r in tables["order_lines"].collect()) == [5, 31]


FORM = "event_id long, ts timestamp_ntz, seller_id long, product_id long, product_name string, product_price decimal(10,2), product_stock int, product_description string"
FILE = "event_id long, path string, content binary"


def test_offered_and_edited_listings(spark):
    """Which forms pass, which files become pictures, and whose they are; all bytes are made up."""
    m = market(spark, shops=[shop(100)], listings=[listing(1, 100), listing(2, 100)],
               photos=[{"image_id": 8, "product_id": 1, "image_data": b"old"}, {"image_id": 9, "product_id": 2, "image_data": b"kept"}])
    price = Decimal("3.00")
    offers = [(1, _at(2), 100, None, "mug", price, 1, "d"), (2, _at(1), 100, None, "cup", price, 1, "d"), (3, _at(3), 7, None, "no shop", price, 1, "d"),
              (4, _at(4), 100, None, "no file", price, 1, "d"), (5, _at(5), 100, None, "six", price, 1, "d"), (6, _at(6), 100, None, " ", price, 1, "d")]
    files = [(1, "1/a.PNG", b"1a"), (1, "1/b.pdf", b"1b"), (2, "2/x.jpeg", b"2x"), (3, "3/a.png", b"3"), (6, "6/a.png", b"6"),
             *((5, f"5/{k}.png", b"5") for k in range(6))]
    out, tables = changes.add_listings(m, spark.createDataFrame(offers, FORM).drop("product_id"), spark.createDataFrame(files, FILE))
    assert {r.event_id: (r.reason, r.product_id, r.images_added) for r in out.collect()} == {
        1: (None, 4, 1), 2: (None, 3, 1), 3: ("not a shop", None, 0), 4: ("no picture", None, 0), 5: ("too many pictures", None, 0),
        6: ("missing field", None, 0)}
    assert {r.image_id: (r.product_id, bytes(r.image_data)) for r in tables["photos"].collect()} == {
        8: (1, b"old"), 9: (2, b"kept"), 10: (3, b"2x"), 11: (4, b"1a")}
    assert {r.creation_date for r in tables["listings"].where("product_id = 3").collect()} == {_at(1)}

    edits = [(1, _at(1), 100, 1, "first", price, 1, "d"), (2, _at(2), 100, 1, "last", price, 1, "d"), (3, _at(1), 100, 2, "no files", price, 1, "d"),
             (4, _at(9), 200, 2, "not mine", price, 1, "d")]
    files = [(1, "1/a.png", b"1"), (2, "2/a.gif", b"2"), (2, "2/b.txt", b"no"), (4, "4/a.png", b"4")]
    out, tables = changes.edit_listings(m, spark.createDataFrame(edits, FORM), spark.createDataFrame(files, FILE))
    assert {r.event_id: (r.accepted, r.reason, r.images_replaced) for r in out.collect()} == {
        1: (True, "superseded", False), 2: (True, None, True), 3: (True, None, False), 4: (False, "not the owner", False)}
    assert {r.product_id: r.product_name for r in tables["listings"].collect()} == {1: "last", 2: "no files"}
    assert {r.image_id: bytes(r.image_data) for r in tables["photos"].collect()} == {9: b"kept", 10: b"2"}


def test_statement_of_a_small_cycle(spark):
    """A cart paid from the wallet, a refund, a payout, and requests of which one is too large."""
    m = market(spark, accounts=[account(7, "50.00"), account(100, "1.00")], shops=[shop(100)], listings=[listing(1, 100, "10.00")],
               order_lines=[line(1, 7, 1, 2, "SELECTED"), line(2, 7, 1, 1, "SHIPPED"), line(3, 7, 1, 3, "ORDERED"), line(4, 9, 1, 1, "ORDERED")],
               order_actions=[{"event_id": 20, "ts": _at(5), "order_id": 2, "actor_id": 7, "action": "finalize"},
                              {"event_id": 21, "ts": _at(4), "order_id": 3, "actor_id": 7, "action": "cancel"},
                              {"event_id": 22, "ts": _at(4), "order_id": 4, "actor_id": 9, "action": "cancel"}],
               wallet_events=[{"event_id": e, "ts": _at(t), "user_id": 7, "kind": kind, "amount": Decimal(a)}
                              for e, t, kind, a in ((30, 1, "withdraw", 61), (31, 2, "withdraw", 60), (31, 2, "withdraw", 60), (32, 1, "deposit", 5))])
    none = spark.createDataFrame([], "event_id long, ts timestamp_ntz, op string, buyer_id long, product_id long, order_id long, quantity int")
    run = new_run_dir(spark, "test-cycle")
    steps = cycle.daily_cycle(spark, m, none, run).collect()
    assert [(r.phase, r.changes, r.accepted) for r in steps] == [
        ("cart_changes", 0, 0), ("checkout", 1, 1), ("order_actions", 3, 3), ("settlement", 3, 3), ("wallet_events", 3, 2)]
    found = cycle.wallet_statements(spark, m, run).orderBy("user_id", "line").collect()
    assert [(r.user_id, r.line, r.kind, r.event_id, int(r.amount), int(r.balance_after)) for r in found] == [
        (7, 1, "checkout", None, -20, 30), (7, 2, "refund", 21, 30, 60), (7, 3, "deposit", 32, 5, 65), (7, 4, "withdraw", 31, -60, 5),
        (100, 1, "payout", 20, 10, 11)]


def test_statements_end_at_the_balances_of_the_cycle(spark, sf0001):
    m, run = load_tables(spark, sf0001), new_run_dir(spark, "test-cycle")
    cycle.daily_cycle(spark, m, feeds.cart_changes(spark, sf0001), run)
    last = cycle.wallet_statements(spark, m, run).groupBy("user_id").agg(F.max_by("balance_after", "line").alias("last"))
    left = load_snapshot(spark, f"{run}/5-wallet_events", m).accounts.select("user_id", F.col("balance").alias("left"))
    joined = m.accounts.select("user_id", "balance").join(left, "user_id").join(last, "user_id", "left")
    assert joined.where(F.coalesce("last", "balance") != F.col("left")).count() == 0
    assert last.count() > 0


def test_catalogue_cycle_publishes_all_its_tables(spark, sf0001):
    m, run = load_tables(spark, sf0001), new_run_dir(spark, "test-catalogue")
    phases = cycle.catalog_cycle(spark, m, sf0001, run).orderBy("position").collect()
    rows = [m.accounts.count()] * 2 + [m.listings.count()] * 2
    assert phases[0].rows_after == phases[1].rows_after == rows[0] + phases[0].accepted
    assert phases[2].rows_after == phases[3].rows_after == rows[2] + phases[2].accepted
    assert all(0 < p.accepted <= p.decided for p in phases)
    assert published_tables(spark, f"{run}/result").keys() == {"accounts", "shops", "shoppers", "listings", "photos", "reviews", "favorites"}
    assert load_snapshot(spark, f"{run}/result", m).reviews.count() == phases[4].rows_after
