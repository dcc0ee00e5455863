"""Cleaning rules over the raw exports.

Each rule comes as a pair: the rows it keeps and the rows it rejects, both as
distributed DataFrames. Rejected rows are never computed as "input minus kept": a row
with a missing rating, for example, is neither a valid review nor an out-of-range one.

Typed casts are strict (junk text raises) but are only evaluated on rows a rule keeps,
so a bad date on an orphan order line is reported, not fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.casts import strict_decimal, strict_double, strict_long
from shelfwise.functions.dates import is_valid_date_text, strict_date
from shelfwise.functions.missing import present
from shelfwise.sources.exports import RAW_COLUMNS

# Rating scale bounds, inclusive.
RATING_MIN = 1.0
RATING_MAX = 5.0


def _present_all(cols) -> list[Column]:
    return [present(c).alias(c) for c in cols]


# ---------------------------------------------------------------- customers

def clean_customers(raw: DataFrame) -> DataFrame:
    """Every customer row, missing tokens as NULL, signup_date parsed (junk raises)."""
    return raw.select(
        *_present_all(("customer_id", "name", "email", "city")),
        strict_date("signup_date", "customers.signup_date").alias("signup_date"),
    )


def customer_ids(raw_customers: DataFrame) -> DataFrame:
    """The present customer ids, repeats included.

    Semi and anti joins don't mind repeats, and Spark splits the busiest customer's
    partition only if both sides come straight from a shuffle, not from a ``distinct``.
    """
    return (raw_customers.select(present("customer_id").alias("customer_key"))
            .where(F.col("customer_key").isNotNull()))


def customer_keys(raw_customers: DataFrame) -> DataFrame:
    """The distinct present customer ids, for joins in which a repeat would double lines."""
    return customer_ids(raw_customers).distinct()


# ---------------------------------------------------------------- books

def _typed_price(c: str = "price") -> Column:
    return strict_decimal(c, "books.price")


def typed_books(raw: DataFrame) -> DataFrame:
    """Every catalogue row typed: price decimal(12,2), pages bigint, text unchanged."""
    return raw.select(
        *_present_all(("book_id", "title", "author", "genre")),
        _typed_price().alias("price"),
        strict_long("pages", "books.pages").alias("pages"),
    )


def priced_books(raw: DataFrame) -> DataFrame:
    """Catalogue rows with a present price (zero kept), typed. Repeats kept."""
    return typed_books(raw).where(F.col("price").isNotNull())


def unpriced_books_raw(raw: DataFrame) -> DataFrame:
    """Catalogue rows with no price, all columns as exported."""
    return raw.where(_typed_price().isNull())


def unpriced_books(raw: DataFrame) -> DataFrame:
    """Catalogue rows with no price: book_id and title as exported."""
    return unpriced_books_raw(raw).select("book_id", "title")


def book_price_status(raw_books: DataFrame) -> DataFrame:
    """Per present book_id: whether any of its catalogue rows has a price."""
    return (raw_books
            .select(present("book_id").alias("book_key"), _typed_price().alias("price"))
            .where(F.col("book_key").isNotNull())
            .groupBy("book_key")
            .agg(F.max(F.col("price").isNotNull()).alias("has_price")))


# ---------------------------------------------------------------- reviews

def _rating() -> Column:
    return strict_double("rating", "reviews.rating")


def _rating_ok(r: Column) -> Column:
    return r.between(RATING_MIN, RATING_MAX)


def valid_reviews(raw: DataFrame) -> DataFrame:
    """Reviews rated 1..5 inclusive, with typed rating and parsed review_date."""
    rated = raw.withColumn("_rating", _rating())
    ok = _rating_ok(F.col("_rating"))
    return (rated.where(ok)
            .select(
                *_present_all(("review_id", "customer_id", "book_id")),
                F.col("_rating").alias("rating"),
                # Guarded by the rating rule, so a pushed-down filter never parses
                # a date of a rejected row.
                strict_date(F.when(ok, F.col("review_date")), "reviews.review_date")
                .alias("review_date"),
            ))


def out_of_range_reviews(raw: DataFrame) -> DataFrame:
    """Reviews whose present rating is below 1 or above 5; other columns as exported."""
    rated = raw.withColumn("rating", _rating())
    return rated.where(F.col("rating").isNotNull() & ~_rating_ok(F.col("rating"))) \
        .select(*RAW_COLUMNS["reviews"])


def missing_rating_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with no rating: neither valid nor out of range."""
    return raw.where(_rating().isNull())


# ---------------------------------------------------------------- orders

def _key_join(raw_orders: DataFrame, raw_customers: DataFrame, how: str) -> DataFrame:
    keys = customer_ids(raw_customers)
    cond = present(raw_orders["customer_id"]) == keys["customer_key"]
    return raw_orders.join(keys.hint("shuffle_hash"), cond, how)  # the busiest customer's lines needn't be sorted


def known_customer_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Order lines whose customer exists (exact text), each line once. Raw columns."""
    return _key_join(raw_orders, raw_customers, "left_semi").select(*RAW_COLUMNS["orders"])


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Order lines whose customer is missing or unknown. Raw columns."""
    return _key_join(raw_orders, raw_customers, "left_anti").select(*RAW_COLUMNS["orders"])


def unpriced_book_orders(raw_orders: DataFrame, raw_customers: DataFrame,
                         raw_books: DataFrame) -> DataFrame:
    """Known-customer lines the priced catalogue join would silently drop, with a reason.

    ``unknown_book`` when no catalogue row has the id (or the id is missing),
    ``unpriced_book`` when rows exist but none has a price.
    """
    known = known_customer_orders(raw_orders, raw_customers)
    priced = priced_books(raw_books).select(F.col("book_id").alias("priced_id"))
    # the bestsellers' lines go here, in a join that Spark can split
    known = known.join(priced, present(known["book_id"]) == priced["priced_id"], "left_anti")
    status = book_price_status(raw_books)
    joined = known.join(status, present(known["book_id"]) == status["book_key"], "left")
    return (joined.where(F.col("has_price").isNull() | ~F.col("has_price"))
            .select(*RAW_COLUMNS["orders"],
                    F.when(F.col("has_price").isNull(), F.lit("unknown_book"))
                    .otherwise(F.lit("unpriced_book")).alias("reason")))


# ---------------------------------------------------------------- dates

def order_date_problems(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """The part of ``date_problems`` that concerns order lines."""
    keys = customer_keys(raw_customers)
    bad = raw_orders.where(~is_valid_date_text("order_date"))
    # hashed per partition: a broadcast would copy every customer's id to each task
    return (bad.join(keys.hint("shuffle_hash"), present(bad["customer_id"]) == keys["customer_key"], "left")
            .select(F.lit("book_orders").alias("source"), F.lit("order_date").alias("column_name"),
                    F.col("order_id").alias("row_id"), F.col("order_date").alias("value"),
                    F.col("customer_key").isNotNull().alias("on_kept_row")))


def date_problems(raw_customers: DataFrame, raw_orders: DataFrame,
                  raw_reviews: DataFrame) -> DataFrame:
    """Present date texts that are not real yyyy-MM-dd dates, one row per raw row.

    ``on_kept_row`` tells whether the row survives cleaning (customers always; order
    lines with a known customer; reviews rated 1..5), i.e. whether it would fail a load.
    """
    def bad(df: DataFrame, col: str) -> DataFrame:
        return df.where(~is_valid_date_text(col))

    cust = bad(raw_customers, "signup_date").select(
        F.lit("shoppers").alias("source"), F.lit("signup_date").alias("column_name"),
        F.col("customer_id").alias("row_id"), F.col("signup_date").alias("value"),
        F.lit(True).alias("on_kept_row"))

    orders = order_date_problems(raw_customers, raw_orders)

    reviews = bad(raw_reviews, "review_date").select(
        F.lit("book_reviews").alias("source"), F.lit("review_date").alias("column_name"),
        F.col("review_id").alias("row_id"), F.col("review_date").alias("value"),
        F.coalesce(_rating_ok(_rating()), F.lit(False)).alias("on_kept_row"))

    return cust.unionByName(orders).unionByName(reviews)


class UnloadableDates(ValueError):
    """A row that cleaning keeps carries a date that does not parse."""


def assert_dates_loadable(problems: DataFrame) -> None:
    """Fail (before any write) when a kept row has an invalid date."""
    first = problems.where(F.col("on_kept_row")).limit(1).collect()
    if first:
        r = first[0]
        raise UnloadableDates(
            f"{r['source']}.{r['column_name']} of row {r['row_id']!r} is not a date: {r['value']!r}")
