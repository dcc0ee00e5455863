"""Exports for others, the backlog of orders, and purchases of shelved books."""

import datetime as dt
import hashlib
import hmac

import pytest

from shelfwise.plans import fulfilment, handover, shelves
from shelfwise.plans.nightly import clean_exports
from shelfwise.sources import warehouse
from tests import builders
from tests.support import assert_same, duck
from tests.test_merges import UPDATE_SCHEMA, ts

CASES = {
    "customer_change_export": (handover.run_customer_change_export, handover.CUSTOMER_CHANGE_EXPORT_SQL),
    "order_backlog_by_day": (fulfilment.run_order_backlog_by_day, fulfilment.ORDER_BACKLOG_BY_DAY_SQL),
    "shelf_to_purchase": (shelves.run_shelf_to_purchase, shelves.SHELF_TO_PURCHASE_SQL),
    "pseudonymous_export": (lambda spark, sf: handover.run_pseudonymous_export(spark, sf).drop("person"),
                            handover.PSEUDONYMOUS_ORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf_mid, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("secret", ["made up for this test", "long and made up " * 9])
def test_pseudonyms_link_orders_and_reviews(spark, scratch, secret):
    person = lambda customer: hmac.new(secret.encode(), customer.encode(), hashlib.sha256).hexdigest()
    reviews = builders.REVIEWS + [("R11", None, "B1", "3", None), ("R12", "N/A", "B1", "3", None)]
    handover.pseudonymous_export(builders.exports(spark, reviews=reviews), secret, scratch)
    orders, kept = (warehouse.read_table(spark, scratch, name) for name in ("orders", "reviews"))
    assert orders.columns == ["person", "city", "signup_month", "book_id", "order_date", "status", "quantity", "revenue"]
    assert {r.person for r in orders.collect()} == {person(c) for c in ("C1", "C2", "C3", "C4")}
    assert {r.city for r in orders.where(orders.person == person("C1")).collect()} == {"Port Alder"}
    assert kept.columns == ["person", "book_id", "rating", "review_date"]
    assert [r.person for r in kept.where("rating = 3").collect()] == [None, None]
    assert person("C1") in {r.person for r in kept.collect()}
    with pytest.raises(ValueError, match="secret"):
        handover.pseudonymous_export(builders.exports(spark), "", scratch)


def test_customer_changes_name_what_differs(spark):
    # made-up changes: C1 moves and back, C2's missing email stays missing, C4 goes, C7 comes, C8 comes and goes
    updates = [(1, "C1", "Ada Brook", "ada@shop.test", "Lakemont", "U", ts(1)),
               (2, "C1", "Ada Brook", "ada@shop.test", "Port Alder", "U", ts(2)),
               (3, "C2", "bo chen", None, "Eastholm ", "U", ts(1)), (4, "C4", None, None, None, "D", ts(1)),
               (5, "C7", "Gus", "NA", None, "U", ts(1)), (6, "C8", "Hal", None, None, "U", ts(1)), (7, "C8", None, None, None, "D", ts(2))]
    raw = builders.exports(spark).customers
    changes = handover.customer_changes(raw, spark.createDataFrame(updates + updates[:3], UPDATE_SCHEMA))
    assert sorted(map(tuple, changes.collect())) == [
        ("C2", "changed", "bo chen", None, "Eastholm ", ["name", "city"]), ("C4", "removed", None, None, None, None),
        ("C7", "added", "Gus", None, None, None)]


def test_backlog_counts_days_without_events_and_stuck_orders(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    events = [(1, "O1", "Placed", at(1)), (2, "O1", "shipped ", at(16, 5)), (3, "O2", "Placed", at(2)), (4, "O2", "Cancelled", at(2)),
              (5, "O3", "Placed", at(3, 23)), (5, "O3", "Placed", at(3, 23)), (6, "O4", None, at(30))]
    feed = spark.createDataFrame(events, "event_id bigint, order_id string, status string, changed_at timestamp")
    days = [tuple(r)[1:] for r in fulfilment.order_backlog_by_day(feed).orderBy("day").collect()]
    assert days == [(1, 0, 0)] * 2 + [(2, 0, 0)] * 12 + [(2, 0, 1), (1, 1, 0)]
    assert fulfilment.order_backlog_by_day(feed.limit(0)).count() == 0


def test_shelved_books_bought_before_and_after(spark):
    orders = clean_exports(builders.exports(spark)).orders
    at = lambda month, day: dt.datetime(2023, month, day, 23, tzinfo=dt.timezone.utc)
    entries = [("C1", "B1", at(10, 3)), ("C1", "B1", at(12, 9)), ("C1", "B4", at(10, 3)), ("C4", "B2", at(12, 31)),
               ("C5", "B1", at(12, 1)), ("C2", "B1", dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))]
    table = shelves.shelf_to_purchase(spark.createDataFrame(entries, "customer_id string, book_id string, added_at timestamp"), orders)
    # O1 comes 90 days after the first entry, O2 91 days
    assert sorted(tuple(r)[1:] for r in table.collect()) == [(1, 1, 0, None), (2, 0, 1, 0.5), (2, 0, 1, 0.5)]
