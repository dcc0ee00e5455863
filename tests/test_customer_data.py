"""Jobs that follow customers through changes: sales as of their day, erasure, persons, stuck orders."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise.plans import erasure, persons, star
from shelfwise.plans.nightly import clean_exports, store_clean_tables
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_exports
from shelfwise.streaming import alerts
from tests import builders
from tests.support import assert_same, duck
from tests.test_merges import UPDATE_SCHEMA, ts
from tests.test_streaming import _land_in_parts

CASES = {
    "sales_star_schema": (star.run_sales_star_schema, star.SALES_STAR_SCHEMA_SQL),
    "customer_erasure": (erasure.run_customer_erasure, erasure.CUSTOMER_ERASURE_SQL),
    "customer_single_view": (persons.run_customer_single_view, persons.CUSTOMER_SINGLE_VIEW_SQL),
    "stalled_order_alerts": (alerts.run_stalled_order_alerts, alerts.STALLED_ORDER_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf_mid, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_mid), duck(sf_mid, sql))


# Made-up changes: C1 moves twice, the second time at midnight; C2 is deleted and comes back; C4 is deleted.
UPDATES = [(1, "C1", "Ada", None, "Lakemont", "U", ts(1, 12)), (2, "C1", "Ada", None, "N/A", "U", ts(3)),
           (3, "C2", None, None, None, "D", ts(2)), (4, "C2", "Bo", None, "Westholm", "U", ts(5, 1)),
           (5, "C4", None, None, None, "D", ts(9)), (5, "C4", None, None, None, "D", ts(9))]


def test_sales_keep_the_city_of_their_day(spark, scratch):
    orders = [(f"O{i}", customer, "B1", "1", day, "Delivered") for i, (customer, day) in enumerate([
        ("C1", "2023-12-31"), ("C1", "2024-01-01"), ("C1", "2024-01-02"), ("C1", "2024-01-03"), ("C2", "2024-01-04"),
        ("C2", "2024-01-05"), ("C1", None), ("C1", None)])]
    exports = builders.exports(spark, orders=orders)
    star.load_sales_star(spark, exports, spark.createDataFrame(UPDATES, UPDATE_SCHEMA), scratch)
    sales = warehouse.read_table(spark, scratch, "sales").orderBy("order_id").collect()
    assert [(r.customer_version, r.city) for r in sales] == [
        (1, "Port Alder"), (2, "Lakemont"), (2, "Lakemont"), (3, None), (None, None), (2, "Westholm"), (None, None), (None, None)]
    assert warehouse.read_table(spark, scratch, "books").groupBy("book_id").count().where("count > 1").count() == 0


@pytest.fixture
def stored(spark, scratch):
    src = builders.write_exports(spark, os.path.join(scratch, "in"))
    store_clean_tables(read_exports(spark, src), os.path.join(scratch, "wh"))
    return os.path.join(scratch, "wh")


def test_erasure_keeps_revenue_and_can_be_repeated(spark, stored):
    revenue = lambda: sorted(map(tuple, warehouse.read_table(spark, stored, "orders").groupBy("genre").sum("revenue").collect()), key=str)
    before, updates = revenue(), spark.createDataFrame(UPDATES, UPDATE_SCHEMA)
    assert erasure.erase_customers(spark, updates, stored) == {"customers": 2, "books": 0, "orders": 1, "reviews": 1}
    assert revenue() == before and sorted(os.listdir(stored)) == sorted(warehouse.CLEAN_TABLES)
    for name in ("customers", "orders", "reviews"):
        assert warehouse.read_table(spark, stored, name).where("customer_id = 'C4'").count() == 0
    assert set(erasure.erase_customers(spark, updates, stored).values()) == {0}


def test_erasure_goes_on_where_it_stopped(spark, stored, monkeypatch):
    updates = spark.createDataFrame(UPDATES, UPDATE_SCHEMA)
    replace = warehouse.write_table

    def stop(df, place, name):
        # a replacement that was stopped leaves part of the rows and no marker
        df.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            warehouse.table_path(place, name))
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse, "write_table", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_customers(spark, updates, stored)
    monkeypatch.setattr(warehouse, "write_table", replace)
    assert erasure.erase_customers(spark, updates, stored) == {"customers": 0, "books": 0, "orders": 1, "reviews": 1}
    assert warehouse.read_table(spark, stored, "customers").count() == len(builders.CUSTOMERS) - 2
    assert sorted(os.listdir(stored)) == sorted(warehouse.CLEAN_TABLES)


def test_persons_join_ids_of_one_address(spark):
    customers = builders.CUSTOMERS + [("C9", "Ada B", " ADA@shop.test ", None, "2022-01-05"), ("C8", "X", "no address", None, None)]
    tables = clean_exports(exports := builders.exports(spark, customers=customers))
    people = {r.person_id: r for r in persons.customer_single_view(exports.customers, tables.orders, tables.reviews).collect()}
    ada = people["C1"]
    assert ada.customer_ids == ["C1", "C9"] and ada.signup_date == dt.date(2022, 1, 5) and len(people) == 6
    # O1 stands twice in the export, O2's book twice in the catalogue; O5 is an order of C9
    assert (ada.orders, ada.delivered_revenue, ada.reviews, ada.avg_rating) == (3, 2 * 20 + 2 * 12.5 + 10, 2, 4.25)
    assert (people["C8"].orders, people["C8"].delivered_revenue, people["C8"].avg_rating) == (0, 0, None)


def test_alerts_are_withdrawn_and_corrected(spark, scratch):
    at = lambda day, month=1: dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)
    landing, table = os.path.join(scratch, "in"), os.path.join(scratch, "moves")

    def arrive(part, *events):  # made-up messages
        columns = ("event_id", "order_id", "status", "changed_at")
        rows = [dict(zip(columns, e), received_at=e[-1]) for e in events]
        pq.write_table(pa.Table.from_pylist(rows), f"{landing}/order_events-{part}.parquet")
        alerts.watch_orders(spark, landing, table)
        return {(r.order_id, r.status): r.moved_at and r.moved_at.day for r in alerts.current_alerts(spark, table).collect()}

    os.makedirs(landing)
    assert arrive(1, (1, "O1", "Placed", at(1)), (2, "O2", "placed ", at(2)), (3, "O3", "Shipped", at(15))) == {}
    assert arrive(2, (4, "O3", "Delivered", at(16))) == {("O1", "Placed"): None}
    assert arrive(3, (5, "O1", "Shipped", at(20)), (5, "O1", "Shipped", at(20))) == {("O1", "Placed"): 20, ("O2", "Placed"): None}
    assert arrive(4, (6, "O1", "Shipped", at(10)), (7, "O2", "Cancelled", at(16))) == {}


def test_alerts_in_any_order_and_batches(spark, sf_small, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "moves")
    os.makedirs(landing)
    _land_in_parts(sf_small, "order_events", landing, parts=3)
    alerts.watch_orders(spark, landing, table, files_per_batch=1)
    assert_same(alerts.current_alerts(spark, table), duck(sf_small, alerts.STALLED_ORDER_ALERTS_SQL))
