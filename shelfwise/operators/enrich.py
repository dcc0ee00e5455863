"""Order enrichment: add book details and revenue to every valid order line.

Plan shape: order lines are semi-joined with the customer ids as exported, then joined
with the priced catalogue on ``book_id``. Both joins hash the ids' side and let the lines
pass, so that no task has to sort the lines of the busiest customer or the bestseller. A
bestseller's lines are dealt to ``SHARES`` tasks, each with a copy of its catalogue rows, so
that what follows doesn't start from one task with all of them. Other books have no copies,
which would fill the tasks' memory when the catalogue is large.

Each line pairs with every priced catalogue row of its book (a book listed twice
doubles its lines), and a line whose customer is listed twice is still kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.casts import REVENUE, strict_long
from shelfwise.functions.dates import lenient_date
from shelfwise.functions.missing import present
from shelfwise.operators.cleaning import customer_ids, priced_books

ENRICHED_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "book_id", "quantity", "order_date", "status",
    "title", "author", "genre", "price", "pages", "revenue",
)

SHARES = 16
BESTSELLERS = 1000  # a bestseller has more than one in so many order lines, so there are fewer of them


def enrich_orders(raw_orders: DataFrame, raw_customers: DataFrame,
                  raw_books: DataFrame) -> DataFrame:
    """The enriched order lines from the raw exports (see ``enrich_with``)."""
    return enrich_with(raw_orders, customer_ids(raw_customers), priced_books(raw_books), bestsellers(raw_orders))


def bestsellers(raw_orders: DataFrame) -> DataFrame:
    """The ids (column ``bestseller``) of the books with more than one in ``BESTSELLERS`` order lines."""
    lines = raw_orders.groupBy(present("book_id").alias("bestseller")).agg(F.count(F.lit(1)).alias("_lines"))
    total = raw_orders.agg(F.count(F.lit(1)).alias("_total"))
    return (lines.where(F.col("bestseller").isNotNull()).crossJoin(F.broadcast(total))
            .where(F.col("_lines") * BESTSELLERS > F.col("_total")).select("bestseller"))


def dealt_books(priced: DataFrame, hot: DataFrame | None) -> DataFrame:
    """The priced catalogue rows with ``_copy``: ``SHARES`` copies of those in ``hot`` (None: of all), one of the others."""
    books, shares = priced.withColumnRenamed("book_id", "_book_id"), F.lit(SHARES)
    if hot is not None:
        books = books.join(F.broadcast(hot), F.col("_book_id") == F.col("bestseller"), "left")
        shares = F.when(F.col("bestseller").isNotNull(), SHARES).otherwise(1)
    return books.withColumn("_copy", F.explode(F.sequence(F.lit(0), shares - 1))).drop("bestseller")


def enrich_with(raw_orders: DataFrame, keys: DataFrame, priced: DataFrame,
                hot: DataFrame | None = None) -> DataFrame:
    """The enriched order lines (12 columns, see ``ENRICHED_COLUMNS``).

    ``keys`` holds the known customer ids (column ``customer_key``, repeats allowed) and
    ``priced`` the typed priced catalogue rows, so callers can materialise them once
    and reuse them (streams do, per run). ``hot`` names the books whose lines are dealt out (see
    ``bestsellers``); without it, as in streams, those of every book are.

    order_date is parsed here without raising: the optimizer may evaluate a filter on
    it below the customer join, i.e. on lines the customer rule rejects, whose dates
    are allowed to be bad. Jobs that must fail on a bad date of a kept line run
    ``validate_dates`` (one pass over the date columns) before they write or return.
    quantity is parsed strictly.
    """
    orders = raw_orders.select(
        present("order_id").alias("order_id"),
        present("customer_id").alias("customer_id"),
        present("book_id").alias("book_id"),
        F.col("quantity").alias("_quantity"),
        F.col("order_date").alias("_order_date"),
        present("status").alias("status"),
    )
    books = dealt_books(priced, hot)
    known = orders.join(keys.hint("shuffle_hash"), orders["customer_id"] == keys["customer_key"], "left_semi")
    shares = F.lit(SHARES)
    if hot is not None:
        known = known.join(F.broadcast(hot), F.col("book_id") == F.col("bestseller"), "left")
        shares = F.when(F.col("bestseller").isNotNull(), SHARES).otherwise(1)
    known = known.withColumn(
        "_share", F.pmod(F.xxhash64("order_id", "customer_id", "_order_date"), shares).cast("int")).drop("bestseller")
    kept = known.join(books.hint("shuffle_hash"),
                      (known["book_id"] == books["_book_id"]) & (known["_share"] == books["_copy"]), "inner")

    matched = F.col("_book_id").isNotNull()
    quantity = strict_long(F.when(matched, F.col("_quantity")), "orders.quantity")
    order_date = lenient_date(F.col("_order_date"))
    return kept.select(
        "order_id", "customer_id", "book_id",
        quantity.alias("quantity"),
        order_date.alias("order_date"),
        "status", "title", "author", "genre", "price", "pages",
    ).withColumn("revenue", (F.col("quantity") * F.col("price")).cast(REVENUE))


def order_preview(enriched: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` enriched rows sorted on all columns, ascending, nulls first."""
    return enriched.orderBy(*[F.col(c).asc_nulls_first() for c in ENRICHED_COLUMNS]).limit(n)
