"""The sales warehouse: order lines that point to customers as they were when they bought.

Customers move and change their names. Each sale refers to the version of its customer that was
valid at the end of the order day, so reports of a past month don't change with later moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.missing import present
from shelfwise.functions.timeutil import utc_day
from shelfwise.operators.cleaning import priced_books
from shelfwise.plans.changes import SHOPPER_HISTORY_SQL, shopper_history
from shelfwise.plans.nightly import clean_exports, validate_dates
from shelfwise.plans.sqltext import BASE_CTES, p
from shelfwise.sources import warehouse
from shelfwise.sources.exports import Exports, read_exports, read_feed
from shelfwise.sources.workspace import new_run_dir


def sales_as_of_day(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Enriched order lines with the version of their customer at the end of the order day.

    Versions of a customer don't overlap, so a line meets one at most; it meets none if the
    customer was deleted by then or the line has no date. Both sides are joined by customer, and
    Spark splits the busiest one.
    """
    dated = versions.select(F.col("customer_id").alias("_customer"), F.col("version").alias("customer_version"),
                            present("city").alias("city"), utc_day("valid_from").alias("_from"), utc_day("valid_to").alias("_to"))
    day = F.col("order_date")
    valid = (day.isNotNull() & (F.col("_from").isNull() | (F.col("_from") <= day))
             & (F.col("_to").isNull() | (F.col("_to") > day)))
    return (orders.join(dated, (F.col("customer_id") == F.col("_customer")) & valid, "left")
            .select("order_id", "customer_id", "customer_version", "city", "book_id", "order_date", "quantity", "revenue"))


def load_sales_star(spark: SparkSession, exports: Exports, updates: DataFrame, destination: str) -> None:
    """Store customer versions, books (one row each) and sales under ``destination``, replacing what is there."""
    warehouse.refuse_overlap(spark, destination, exports.locations)
    validate_dates(exports)
    books = priced_books(exports.books)
    details = F.struct(*[c for c in books.columns if c != "book_id"])
    warehouse.store_tables({
        "customer_versions": shopper_history(exports.customers, updates),
        "books": books.groupBy("book_id").agg(F.max(details).alias("_book")).select("book_id", "_book.*")}, destination)
    versions = warehouse.read_table(spark, destination, "customer_versions")
    warehouse.write_table(sales_as_of_day(clean_exports(exports).orders, versions), destination, "sales")


def run_sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales warehouse and return its sales."""
    destination = new_run_dir(spark, "sales-star")
    load_sales_star(spark, read_exports(spark, source_dir), read_feed(spark, source_dir, "shopper_updates"), destination)
    return warehouse.read_table(spark, destination, "sales")


SALES_STAR_SCHEMA_SQL = BASE_CTES + f""",
versions AS ({SHOPPER_HISTORY_SQL})
SELECT e.order_id, e.customer_id, v.version AS customer_version, {p('v.city')} AS city, e.book_id, e.order_date,
       e.quantity, e.revenue
FROM enriched e LEFT JOIN versions v
  ON v.customer_id = e.customer_id AND e.order_date IS NOT NULL
 AND (v.valid_from IS NULL OR v.valid_from < CAST(e.order_date + 1 AS TIMESTAMPTZ))
 AND (v.valid_to IS NULL OR v.valid_to >= CAST(e.order_date + 1 AS TIMESTAMPTZ))
"""
