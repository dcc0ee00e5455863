"""The four standard reports.

Every report aggregates before it joins: the per-customer, per-book or per-genre
partial aggregates are small, so the follow-up join against a dimension moves little
data, and the top-k report is cut to k rows before it meets the customer table.
Money is summed exactly as whole cents in 64-bit integers (no per-row BigDecimal) and
turned into double only in the output, giving the same value as an exact decimal sum.

All ordering ties are broken on the group key, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.casts import cents_to_double, line_cents
from shelfwise.operators.ranking import with_group_position
from shelfwise.plans.sqltext import BASE_CTES

DELIVERED = "Delivered"


# ---------------------------------------------------------------- top customers

def top_customers_order() -> list[Column]:
    return [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]


def top_customers_keyed(enriched: DataFrame, customers: DataFrame,
                        status: str = DELIVERED, k: int = 5) -> DataFrame:
    """customer_id, name, total_spent, num_orders for the k biggest spenders on ``status``
    lines (status compared exactly). A customer listed twice yields two rows."""
    spend = (enriched.where(F.col("status") == status)
             .groupBy("customer_id")
             .agg(F.sum(line_cents("quantity", "price")).alias("total_spent"),
                  F.count("order_id").alias("num_orders")))
    # Every spender is a known customer, so each spend row yields at least one joined
    # row: the top k joined rows come from the top k spend rows. Cutting first keeps
    # the join to k rows (a bounded broadcast).
    top = spend.orderBy(*top_customers_order()).limit(k)
    joined = (customers.select("customer_id", "name")
              .join(F.broadcast(top), "customer_id"))
    return (joined.orderBy(*top_customers_order()).limit(k)
            .select("customer_id", "name",
                    cents_to_double("total_spent").alias("total_spent"),
                    "num_orders"))


def top_customers(enriched: DataFrame, customers: DataFrame,
                  status: str = DELIVERED, k: int = 5) -> DataFrame:
    """Name the k customers who spent most on delivered orders."""
    return (top_customers_keyed(enriched, customers, status, k)
            .orderBy(*top_customers_order()).select("name", "total_spent", "num_orders"))


TOP_CUSTOMERS_SQL = BASE_CTES + """,
spend AS (
  SELECT customer_id, SUM(revenue) AS total_spent, COUNT(order_id) AS num_orders
  FROM enriched WHERE status = 'Delivered' GROUP BY customer_id)
SELECT c.name, CAST(s.total_spent AS DOUBLE) AS total_spent, s.num_orders
FROM spend s JOIN clean_customers c ON c.customer_id = s.customer_id
ORDER BY s.total_spent DESC NULLS LAST, s.customer_id ASC
LIMIT 5
"""


# ---------------------------------------------------------------- genre popularity

def genre_order() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("genre").asc_nulls_first()]


def genre_popularity(enriched: DataFrame, priced_books: DataFrame) -> DataFrame:
    """Orders and revenue per genre over all statuses.

    Each enriched line meets every priced catalogue row of its book again, so a book
    listed twice counts its lines four times. Lines are first reduced to one row per
    book (order count and copies), which makes the second join catalogue-sized:
    sum(price * quantity) over the pairs equals price * sum(quantity) per book.
    """
    per_book = (enriched.groupBy("book_id")
                .agg(F.count("order_id").alias("_orders"),
                     F.sum("quantity").alias("_copies")))
    books = priced_books.select("book_id", "genre", "price")
    return (per_book.join(books, "book_id")
            .groupBy("genre")
            .agg(F.sum("_orders").alias("nbr_orders"),
                 F.sum(line_cents("_copies", "price")).alias("total_revenue"))
            .select("genre", F.col("nbr_orders").cast("bigint").alias("nbr_orders"),
                    cents_to_double("total_revenue").alias("total_revenue"))
            .orderBy(*genre_order()))


GENRE_POPULARITY_SQL = BASE_CTES + """
SELECT b.genre, COUNT(e.order_id) AS nbr_orders,
       CAST(SUM(b.price * e.quantity) AS DOUBLE) AS total_revenue
FROM enriched e JOIN priced_books b ON e.book_id = b.book_id
GROUP BY b.genre
ORDER BY SUM(b.price * e.quantity) DESC NULLS LAST, b.genre ASC NULLS FIRST
"""


# ---------------------------------------------------------------- city breakdown

def city_order() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_first()]


def city_breakdown(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers and revenue per city, all statuses; a customer listed twice
    counts its revenue twice. Revenue is summed per customer before the join."""
    per_customer = (enriched.groupBy("customer_id")
                    .agg(F.sum(line_cents("quantity", "price")).alias("_revenue")))
    return (customers.select("customer_id", "city")
            .join(per_customer, "customer_id")
            .groupBy("city")
            .agg(F.count_distinct("customer_id").alias("unique_customers"),
                 F.sum("_revenue").alias("total_revenue"))
            .select("city", "unique_customers",
                    cents_to_double("total_revenue").alias("total_revenue"))
            .orderBy(*city_order()))


CITY_BREAKDOWN_SQL = BASE_CTES + """
SELECT c.city, COUNT(DISTINCT e.customer_id) AS unique_customers,
       CAST(SUM(e.revenue) AS DOUBLE) AS total_revenue
FROM clean_customers c JOIN enriched e ON c.customer_id = e.customer_id
GROUP BY c.city
ORDER BY SUM(e.revenue) DESC NULLS LAST, c.city ASC NULLS FIRST
"""


# ---------------------------------------------------------------- highest rated books

def rated_order() -> list[Column]:
    return [F.col("avg_rating").desc_nulls_last(), F.col("book_id").asc()]


def highest_rated_books_keyed(priced_books: DataFrame, valid_reviews: DataFrame,
                              min_reviews: int = 2) -> DataFrame:
    """book_id, title, avg_rating, total_reviews for books with enough valid ratings.

    Reviews are reduced to (count, sum) per book before meeting the catalogue; a book
    listed twice doubles both, which leaves its mean unchanged and doubles its count.
    The mean is rounded to one decimal, halves away from zero.
    """
    per_book = (valid_reviews.groupBy("book_id")
                .agg(F.count("rating").alias("_n"), F.sum("rating").alias("_sum")))
    return (priced_books.select("book_id", "title")
            .join(per_book, "book_id")
            .groupBy("book_id")
            .agg(F.min("title").alias("title"),
                 F.sum("_n").alias("total_reviews"),
                 F.sum("_sum").alias("_sum"))
            .where(F.col("total_reviews") >= min_reviews)
            .select("book_id", "title",
                    F.round(F.col("_sum") / F.col("total_reviews"), 1).alias("avg_rating"),
                    F.col("total_reviews").cast("bigint").alias("total_reviews")))


def highest_rated_books(priced_books: DataFrame, valid_reviews: DataFrame,
                        min_reviews: int = 2) -> DataFrame:
    """Books with at least ``min_reviews`` valid ratings, best rounded mean first."""
    return (highest_rated_books_keyed(priced_books, valid_reviews, min_reviews)
            .orderBy(*rated_order()).select("title", "avg_rating", "total_reviews"))


HIGHEST_RATED_BOOKS_SQL = BASE_CTES + """
SELECT MIN(b.title) AS title, ROUND(AVG(v.rating), 1) AS avg_rating,
       COUNT(v.rating) AS total_reviews
FROM priced_books b JOIN valid_reviews v ON b.book_id = v.book_id
GROUP BY b.book_id
HAVING COUNT(v.rating) >= 2
ORDER BY avg_rating DESC, b.book_id ASC
"""


# ---------------------------------------------------------------- stacked layout

STACKED_COLUMNS = ("report", "position", "label", "amount", "n")


def _stack_rows(df: DataFrame, report: str, label: str, amount: str, n: str,
                key: str) -> DataFrame:
    return df.select(F.lit(report).alias("report"),
                     F.col(label).cast("string").alias("label"),
                     F.col(amount).cast("double").alias("amount"),
                     F.col(n).cast("bigint").alias("n"),
                     F.col(key).cast("string").alias("_key"))


def stack_reports(top: DataFrame, genres: DataFrame, cities: DataFrame,
                  rated: DataFrame) -> DataFrame:
    """The four reports as one table: report, 1-based position, label, amount, n.

    ``top`` and ``rated`` are the keyed forms (with customer_id / book_id) so that
    positions follow the full tie-breaking order. The top-k report is bounded by k and
    numbered with a plain window; the other three, which grow with the catalogue and
    the city list, are numbered together by one distributed per-report numbering
    (all three orders are amount descending, then the group key ascending).
    """
    first = (_stack_rows(top, "top_customers", "name", "total_spent", "num_orders", "customer_id")
             .withColumn("position", F.row_number().over(
                 Window.orderBy(F.col("amount").desc_nulls_last(), F.col("_key").asc()))))
    rest = (_stack_rows(genres, "genre_popularity", "genre", "total_revenue", "nbr_orders", "genre")
            .unionByName(_stack_rows(cities, "city_breakdown", "city", "total_revenue",
                                     "unique_customers", "city"))
            .unionByName(_stack_rows(rated, "highest_rated_books", "title", "avg_rating",
                                     "total_reviews", "book_id")))
    numbered = with_group_position(rest, ["report"], [F.col("amount").desc_nulls_last(),
                                                      F.col("_key").asc_nulls_first()])
    return (first.unionByName(numbered)
            .select("report", F.col("position").cast("int").alias("position"),
                    "label", "amount", "n"))


STACKED_REPORTS_SQL = BASE_CTES + """,
spend AS (
  SELECT customer_id, SUM(revenue) AS total_spent, COUNT(order_id) AS num_orders
  FROM enriched WHERE status = 'Delivered' GROUP BY customer_id),
r1 AS (
  SELECT c.name AS label, CAST(s.total_spent AS DOUBLE) AS amount, s.num_orders AS n,
         s.customer_id AS k
  FROM spend s JOIN clean_customers c ON c.customer_id = s.customer_id
  ORDER BY s.total_spent DESC NULLS LAST, s.customer_id ASC LIMIT 5),
r2 AS (
  SELECT b.genre AS label, SUM(b.price * e.quantity) AS amount, COUNT(e.order_id) AS n
  FROM enriched e JOIN priced_books b ON e.book_id = b.book_id GROUP BY b.genre),
r3 AS (
  SELECT c.city AS label, SUM(e.revenue) AS amount, COUNT(DISTINCT e.customer_id) AS n
  FROM clean_customers c JOIN enriched e ON c.customer_id = e.customer_id GROUP BY c.city),
r4 AS (
  SELECT b.book_id AS k, MIN(b.title) AS label, ROUND(AVG(v.rating), 1) AS amount,
         COUNT(v.rating) AS n
  FROM priced_books b JOIN valid_reviews v ON b.book_id = v.book_id
  GROUP BY b.book_id HAVING COUNT(v.rating) >= 2)
SELECT 'top_customers' AS report,
       CAST(ROW_NUMBER() OVER (ORDER BY amount DESC NULLS LAST, k ASC) AS INTEGER) AS position,
       label, amount, n FROM r1
UNION ALL
SELECT 'genre_popularity',
       CAST(ROW_NUMBER() OVER (ORDER BY amount DESC NULLS LAST, label ASC NULLS FIRST) AS INTEGER),
       label, CAST(amount AS DOUBLE), n FROM r2
UNION ALL
SELECT 'city_breakdown',
       CAST(ROW_NUMBER() OVER (ORDER BY amount DESC NULLS LAST, label ASC NULLS FIRST) AS INTEGER),
       label, CAST(amount AS DOUBLE), n FROM r3
UNION ALL
SELECT 'highest_rated_books',
       CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, k ASC) AS INTEGER),
       label, amount, n FROM r4
ORDER BY report, position
"""
