"""Exports for others: order data without names for analysts, customer changes for the mailing system."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.missing import present
from shelfwise.functions.timeutil import month_start
from shelfwise.operators.cleaning import clean_customers
from shelfwise.plans.changes import SHOPPER_UPSERT_SQL, base_state, change_state
from shelfwise.plans.nightly import clean_exports, validate_dates
from shelfwise.plans.sqltext import BASE_CTES, p
from shelfwise.sources import warehouse
from shelfwise.sources.exports import Exports, read_export, read_exports, read_feed
from shelfwise.sources.workspace import new_run_dir

MAILED = ("name", "email", "city")


# ---------------------------------------------------------------- pseudonyms

def pseudonym(customer_id: str, secret: str) -> Column:
    """HMAC-SHA256 of an id under a secret, as 64 hex digits; null for a null id.

    Ids are few and easy to list, so a plain hash could be looked up. With the secret as key, only
    its holder can tell whose pseudonym it is.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.col(customer_id).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymous_export(exports: Exports, secret: str, destination: str) -> None:
    """Store ``orders`` and ``reviews`` under ``destination`` with a pseudonym in place of each customer.

    Both tables name a customer alike, and every run with this secret does so again. Neither the
    secret nor any customer, order or review id is stored. Query plans hold the key: keep Spark's
    event log of this job from those who get the tables.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    spark = exports.orders.sparkSession
    warehouse.refuse_overlap(spark, destination, exports.locations)
    validate_dates(exports)
    tables, person = clean_exports(exports), pseudonym("customer_id", secret).alias("person")
    # stored first, so that Spark can split the busiest customer in the join
    details = (clean_customers(exports.customers).where(F.col("customer_id").isNotNull())
               .groupBy(F.col("customer_id").alias("_customer"))
               .agg(F.max(F.struct("city", month_start("signup_date").alias("signup_month"))).alias("_details"))
               .checkpoint())
    orders = (tables.orders.join(details, F.col("customer_id") == F.col("_customer"), "left")
              .select(person, "_details.city", "_details.signup_month", "book_id", "order_date", "status", "quantity", "revenue"))
    reviews = tables.reviews.select(person, "book_id", "rating", "review_date")
    warehouse.store_tables({"orders": orders, "reviews": reviews}, destination)


def run_pseudonymous_export(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Store both tables and return the orders. Without a secret a new one is made and forgotten."""
    destination = new_run_dir(spark, "pseudonymous")
    pseudonymous_export(read_exports(spark, source_dir), secret or secrets.token_hex(32), destination)
    return warehouse.read_table(spark, destination, "orders")


#: The exported orders but for the pseudonym.
PSEUDONYMOUS_ORDERS_SQL = BASE_CTES + """,
details AS (SELECT customer_id, MAX(city) AS city, date_trunc('month', MAX(signup_date))::DATE AS signup_month
            FROM clean_customers GROUP BY customer_id)
SELECT d.city, d.signup_month, e.book_id, e.order_date, e.status, e.quantity, e.revenue
FROM enriched e LEFT JOIN details d USING (customer_id)
"""


# ---------------------------------------------------------------- changes for mailing

def customer_changes(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers whose name, email or city differ once the change feed is applied, one row each.

    ``change`` is added, removed or changed; the columns hold the new values. Only customers in the
    feed can differ, so the customer table is read for those alone. Missing tokens are one missing value.
    """
    def contact(at: str) -> Column:
        return F.struct(*[present(f"last.{c}").alias(c) for c in MAILED]).alias(at)

    before = base_state(raw_customers).select(F.col("customer_id").alias("_known"), contact("_before"))
    after = change_state(updates).select("customer_id", contact("_after"), (F.col("last.op") == "D").alias("_gone"))
    known = F.col("_known").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in MAILED]))
    change = (F.when(F.col("_gone"), F.when(known, F.lit("removed")))
              .when(~known, F.lit("added")).when(F.size(differing) > 0, F.lit("changed")))
    return (after.join(before, F.col("customer_id") == F.col("_known"), "left").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("customer_id", "change", *[F.when(~F.col("_gone"), F.col(f"_after.{c}")).alias(c) for c in MAILED],
                    F.when(F.col("change") == "changed", differing).alias("changed_columns")))


def run_customer_change_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the changes for the mailing system and return them as stored."""
    destination = new_run_dir(spark, "mailing")
    changes = customer_changes(read_export(spark, source_dir, "customers"), read_feed(spark, source_dir, "shopper_updates"))
    warehouse.store_tables({"customer_changes": changes}, destination, [source_dir])
    return warehouse.read_table(spark, destination, "customer_changes")


CUSTOMER_CHANGE_EXPORT_SQL = f"""
WITH before AS (SELECT DISTINCT customer_id, {p('name')} AS name, {p('email')} AS email, {p('city')} AS city FROM shoppers),
after AS (SELECT customer_id, {p('name')} AS name, {p('email')} AS email, {p('city')} AS city FROM ({SHOPPER_UPSERT_SQL})),
both_sides AS (
  SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.name, a.email, a.city,
         CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
                      CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
                      CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END], lambda c: c IS NOT NULL) AS differing
  FROM before b FULL JOIN after a ON a.customer_id = b.customer_id)
SELECT customer_id, change, name, email, city, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM both_sides WHERE change <> 'changed' OR len(differing) > 0
"""
