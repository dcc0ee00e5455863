"""One row per person: what is known about customers, with the several ids some of them hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.casts import cents_to_double, line_cents
from shelfwise.functions.missing import present
from shelfwise.functions.text import fold_key
from shelfwise.operators.cleaning import clean_customers
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES, date_of, p


def persons(raw_customers: DataFrame) -> DataFrame:
    """(person_id, customer_ids, signup_date): customers with one email address are one person.

    Addresses are compared trimmed and in lower case. Customers without an address that holds one ``@`` are
    each a person alone.
    """
    email = fold_key(present("email"))
    single = F.length(email) - F.length(F.replace(email, F.lit("@"))) == 1
    customers = clean_customers(raw_customers).where(F.col("customer_id").isNotNull())
    alone = F.when(~F.coalesce(single, F.lit(False)), F.col("customer_id"))
    return (customers.groupBy(F.when(single, email).alias("_email"), alone.alias("_alone"))
            .agg(F.min("customer_id").alias("person_id"), F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
                 F.min("signup_date").alias("signup_date")).drop("_email", "_alone"))


def customer_single_view(raw_customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every person with their orders and reviews under any of their ids.

    ``orders`` and ``reviews`` are the clean tables. Lines and reviews are added up per customer and order
    before they meet the persons, so the busiest customer is few rows in that join.
    """
    people = persons(raw_customers)
    ids = people.select("person_id", F.explode("customer_ids").alias("customer_id"))
    delivered = F.when(F.col("status") == "Delivered", line_cents("quantity", "price"))
    bought = (orders.groupBy("customer_id", "order_id")
              .agg(F.sum(delivered).alias("cents"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
              .join(ids, "customer_id").groupBy("person_id")
              .agg(F.count_distinct("order_id").alias("orders"), F.sum("cents").alias("cents"),
                   F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")))
    rated = (reviews.dropDuplicates(["review_id"]).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("stars"))
             .join(ids, "customer_id").groupBy("person_id").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars")))
    return people.join(bought, "person_id", "left").join(rated, "person_id", "left").select(
        "person_id", "customer_ids", "signup_date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        cents_to_double(F.coalesce("cents", F.lit(0))).alias("delivered_revenue"), "first_order", "last_order",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), (F.col("stars") / F.col("reviews")).alias("avg_rating"))


def run_customer_single_view(spark: SparkSession, source_dir: str) -> DataFrame:
    exports, tables = cleaned(spark, source_dir)
    return customer_single_view(exports.customers, tables.orders, tables.reviews)


_EMAIL = f"lower(trim({p('email')}))"
CUSTOMER_SINGLE_VIEW_SQL = BASE_CTES + f""",
keyed AS (
  SELECT {p('customer_id')} AS customer_id, {date_of('signup_date')} AS signup_date,
         CASE WHEN length({_EMAIL}) - length(replace({_EMAIL}, '@', '')) = 1 THEN 'email ' || {_EMAIL}
              ELSE 'id ' || customer_id END AS person
  FROM shoppers),
people AS (SELECT person, MIN(customer_id) AS person_id, list_sort(list(DISTINCT customer_id)) AS customer_ids,
                  MIN(signup_date) AS signup_date FROM keyed GROUP BY person),
ids AS (SELECT DISTINCT person, customer_id FROM keyed),
bought AS (SELECT person, COUNT(DISTINCT order_id) AS orders, SUM(revenue) FILTER (status = 'Delivered') AS revenue,
                  MIN(order_date) AS first_order, MAX(order_date) AS last_order
           FROM enriched JOIN ids USING (customer_id) GROUP BY person),
rated AS (SELECT person, COUNT(*) AS reviews, AVG(rating) AS avg_rating
          FROM (SELECT DISTINCT * FROM valid_reviews) JOIN ids USING (customer_id) GROUP BY person)
SELECT person_id, customer_ids, signup_date, COALESCE(orders, 0) AS orders, CAST(COALESCE(revenue, 0) AS DOUBLE) AS delivered_revenue,
       first_order, last_order, COALESCE(reviews, 0) AS reviews, avg_rating
FROM people LEFT JOIN bought USING (person) LEFT JOIN rated USING (person)
"""
