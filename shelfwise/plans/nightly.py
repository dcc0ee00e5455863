"""The nightly job: extract the exports, clean them, store four clean tables, report.

Building blocks are the cleaning rules in ``shelfwise.operators.cleaning`` and the
enrichment in ``shelfwise.operators.enrich``; this module wires them into the job and
its audits. Every ``run_*`` function takes a Spark session and the folder holding the
exports, and returns a DataFrame. Jobs that write keep their tables in a fresh folder
under the session's shared checkpoint location (see ``shelfwise.sources.workspace``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.casts import strict_decimal, strict_double
from shelfwise.functions.missing import present
from shelfwise.operators import cleaning as rules
from shelfwise.operators.enrich import ENRICHED_COLUMNS, enrich_orders, order_preview
from shelfwise.plans import reports
from shelfwise.plans.sqltext import BASE_CTES, date_of, p
from shelfwise.sources import warehouse
from shelfwise.sources.exports import RAW_COLUMNS, Exports, export_row_counts, read_exports
from shelfwise.sources.workspace import new_run_dir


@dataclass(frozen=True)
class CleanTables:
    """The four clean tables of one run, plus the rows each rule set aside."""

    customers: DataFrame
    books: DataFrame
    orders: DataFrame
    reviews: DataFrame
    unpriced_books: DataFrame
    out_of_range_reviews: DataFrame
    orphan_orders: DataFrame

    def stored(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "books": self.books,
                "orders": self.orders, "reviews": self.reviews}


def clean_exports(exports: Exports) -> CleanTables:
    """Apply every cleaning rule; nothing runs until an action."""
    return CleanTables(
        customers=rules.clean_customers(exports.customers),
        books=rules.priced_books(exports.books),
        orders=enrich_orders(exports.orders, exports.customers, exports.books),
        reviews=rules.valid_reviews(exports.reviews),
        unpriced_books=rules.unpriced_books(exports.books),
        out_of_range_reviews=rules.out_of_range_reviews(exports.reviews),
        orphan_orders=rules.orphan_orders(exports.orders, exports.customers),
    )


def validate_dates(exports: Exports) -> None:
    """Fail when a row that cleaning keeps has a present date that does not parse."""
    rules.assert_dates_loadable(
        rules.date_problems(exports.customers, exports.orders, exports.reviews))


def cleaned(spark: SparkSession, source_dir: str) -> tuple[Exports, CleanTables]:
    """The exports and their clean tables; a bad date on a kept order line stops here."""
    exports = read_exports(spark, source_dir)
    rules.assert_dates_loadable(rules.order_date_problems(exports.customers, exports.orders))
    return exports, clean_exports(exports)


# ---------------------------------------------------------------- cleaning summary

SUMMARY_METRICS: tuple[str, ...] = (
    "customers_read", "customers_stored", "books_read", "books_stored", "orders_read",
    "orders_valid_customer", "orders_loaded", "reviews_read", "reviews_stored",
    "reviews_out_of_range", "reviews_null_rating",
)


def cleaning_summary(exports: Exports) -> DataFrame:
    """Rows read, kept and rejected per table, one (metric, row_count) row each.

    Known customers' order lines are counted per book before they meet the number of
    priced catalogue rows per book, so a bestseller is one row in that join.
    """
    cust = exports.customers.agg(F.count(F.lit(1)).alias("customers_read")) \
        .withColumn("customers_stored", F.col("customers_read"))

    price = strict_decimal("price", "books.price")
    books = exports.books.agg(F.count(F.lit(1)).alias("books_read"),
                              F.count(price).alias("books_stored"))

    mult = (rules.priced_books(exports.books).groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("_copies")))
    lines = (rules.known_customer_orders(exports.orders, exports.customers)
             .groupBy(present("book_id").alias("_book")).agg(F.count(F.lit(1)).alias("_lines")))
    loaded = lines.join(mult, lines["_book"] == mult["book_id"], "left").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("orders_valid_customer"),
        F.coalesce(F.sum(F.col("_lines") * F.col("_copies")), F.lit(0)).alias("orders_loaded"))
    orders = exports.orders.agg(F.count(F.lit(1)).alias("orders_read")).crossJoin(loaded)  # one row each

    rating = strict_double("rating", "reviews.rating")
    reviews = exports.reviews.agg(
        F.count(F.lit(1)).alias("reviews_read"),
        F.count_if(rating.between(rules.RATING_MIN, rules.RATING_MAX)).alias("reviews_stored"),
        F.count_if(rating.isNotNull() & ~rating.between(rules.RATING_MIN, rules.RATING_MAX))
        .alias("reviews_out_of_range"),
        F.count_if(rating.isNull()).alias("reviews_null_rating"))

    wide = cust.crossJoin(books).crossJoin(orders).crossJoin(reviews)  # four 1-row tables
    pairs = ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in SUMMARY_METRICS)
    return wide.select(F.expr(f"stack({len(SUMMARY_METRICS)}, {pairs}) AS (metric, row_count)"))


def run_cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning_summary(read_exports(spark, source_dir))


_RATING = f"TRY_CAST({p('rating')} AS DOUBLE)"
CLEANING_SUMMARY_SQL = BASE_CTES + f""",
counts AS (
  SELECT (SELECT COUNT(*) FROM shoppers) AS customers_read,
         (SELECT COUNT(*) FROM books) AS books_read,
         (SELECT COUNT(*) FROM priced_books) AS books_stored,
         (SELECT COUNT(*) FROM book_orders) AS orders_read,
         (SELECT COUNT(*) FROM book_orders o WHERE EXISTS (
             SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')}))
           AS orders_valid_customer,
         (SELECT COUNT(*) FROM enriched) AS orders_loaded,
         (SELECT COUNT(*) FROM book_reviews) AS reviews_read,
         (SELECT COUNT(*) FROM book_reviews WHERE {_RATING} BETWEEN 1 AND 5) AS reviews_stored,
         (SELECT COUNT(*) FROM book_reviews WHERE {_RATING} < 1 OR {_RATING} > 5)
           AS reviews_out_of_range,
         (SELECT COUNT(*) FROM book_reviews WHERE {_RATING} IS NULL) AS reviews_null_rating)
SELECT metric, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'customers_read' AS metric, customers_read AS row_count FROM counts
  UNION ALL SELECT 'customers_stored', customers_read FROM counts
  UNION ALL SELECT 'books_read', books_read FROM counts
  UNION ALL SELECT 'books_stored', books_stored FROM counts
  UNION ALL SELECT 'orders_read', orders_read FROM counts
  UNION ALL SELECT 'orders_valid_customer', orders_valid_customer FROM counts
  UNION ALL SELECT 'orders_loaded', orders_loaded FROM counts
  UNION ALL SELECT 'reviews_read', reviews_read FROM counts
  UNION ALL SELECT 'reviews_stored', reviews_stored FROM counts
  UNION ALL SELECT 'reviews_out_of_range', reviews_out_of_range FROM counts
  UNION ALL SELECT 'reviews_null_rating', reviews_null_rating FROM counts)
ORDER BY metric
"""


# ---------------------------------------------------------------- extract

def run_extract_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four exports by table name and count their rows (missing export raises)."""
    return export_row_counts(read_exports(spark, source_dir))


EXTRACT_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM shoppers
UNION ALL SELECT 'books', COUNT(*) FROM books
UNION ALL SELECT 'orders', COUNT(*) FROM book_orders
UNION ALL SELECT 'reviews', COUNT(*) FROM book_reviews
ORDER BY table_name
"""


# ---------------------------------------------------------------- rule audits

def run_missing_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.unpriced_books(read_exports(spark, source_dir).books)


MISSING_PRICE_AUDIT_SQL = f"""
SELECT book_id, title FROM books WHERE {p('price')} IS NULL
"""


def run_drop_missing_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.priced_books(read_exports(spark, source_dir).books)


DROP_MISSING_PRICE_SQL = BASE_CTES + "\nSELECT * FROM priced_books\n"


def run_invalid_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.out_of_range_reviews(read_exports(spark, source_dir).reviews)


INVALID_RATINGS_SQL = f"""
SELECT review_id, customer_id, book_id, {_RATING} AS rating, review_date
FROM book_reviews WHERE {_RATING} < 1 OR {_RATING} > 5
"""


def run_valid_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.valid_reviews(read_exports(spark, source_dir).reviews)


VALID_RATINGS_SQL = BASE_CTES + "\nSELECT * FROM valid_reviews\n"


def run_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_exports(spark, source_dir)
    return rules.orphan_orders(e.orders, e.customers)


ORPHAN_ORDERS_SQL = BASE_CTES + f"""
SELECT o.* FROM book_orders o
WHERE NOT EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
"""


def run_known_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_exports(spark, source_dir)
    return rules.known_customer_orders(e.orders, e.customers)


KNOWN_CUSTOMER_ORDERS_SQL = BASE_CTES + f"""
SELECT o.* FROM book_orders o
WHERE EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
"""


def run_unpriced_book_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_exports(spark, source_dir)
    return rules.unpriced_book_orders(e.orders, e.customers, e.books)


_PRICE_STATUS_CTE = f"""price_status AS (
  SELECT {p('book_id')} AS book_key, bool_or({p('price')} IS NOT NULL) AS has_price
  FROM books WHERE {p('book_id')} IS NOT NULL GROUP BY 1)"""

UNPRICED_BOOK_ORDERS_SQL = BASE_CTES + f""",
{_PRICE_STATUS_CTE}
SELECT o.*, CASE WHEN s.has_price IS NULL THEN 'unknown_book' ELSE 'unpriced_book' END AS reason
FROM book_orders o LEFT JOIN price_status s ON s.book_key = {p('o.book_id')}
WHERE EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
  AND (s.has_price IS NULL OR NOT s.has_price)
"""


# ---------------------------------------------------------------- quarantine

def _as_record(df: DataFrame, source: str, reason, columns) -> DataFrame:
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        F.lit(source).alias("source"), reason_col.alias("reason"),
        F.col(columns[0]).alias("row_id"),
        F.to_json(F.struct(*[F.col(c) for c in columns]),
                  {"ignoreNullFields": "false"}).alias("record"))


def reject_quarantine(exports: Exports) -> DataFrame:
    """Every rejected raw row with the rule that rejected it: source, reason, row_id
    (first column) and the raw row as a JSON object (nulls kept as JSON null)."""
    books = rules.unpriced_books_raw(exports.books)
    rated = exports.reviews.withColumn("_r", strict_double("rating", "reviews.rating"))
    out_of_range = rated.where(F.col("_r").isNotNull()
                               & ~F.col("_r").between(rules.RATING_MIN, rules.RATING_MAX))
    no_rating = rated.where(F.col("_r").isNull())
    orphans = rules.orphan_orders(exports.orders, exports.customers)
    unpriced = rules.unpriced_book_orders(exports.orders, exports.customers, exports.books)
    return (_as_record(books, "books", "missing_price", RAW_COLUMNS["books"])
            .unionByName(_as_record(out_of_range, "reviews", "rating_out_of_range",
                                    RAW_COLUMNS["reviews"]))
            .unionByName(_as_record(no_rating, "reviews", "rating_missing", RAW_COLUMNS["reviews"]))
            .unionByName(_as_record(orphans, "orders", "unknown_customer", RAW_COLUMNS["orders"]))
            .unionByName(_as_record(unpriced, "orders", F.col("reason"), RAW_COLUMNS["orders"])))


def run_reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table to the shared workspace and return it as stored."""
    exports = read_exports(spark, source_dir)
    dest = new_run_dir(spark, "quarantine")
    warehouse.store_tables({"rejects": reject_quarantine(exports)}, dest, exports.locations)
    return warehouse.read_table(spark, dest, "rejects")


def _json_sql(columns) -> str:
    return "to_json({" + ", ".join(f"'{c}': {c}" for c in columns) + "})"


REJECT_QUARANTINE_SQL = BASE_CTES + f""",
{_PRICE_STATUS_CTE}
SELECT 'books' AS source, 'missing_price' AS reason, book_id AS row_id,
       {_json_sql(RAW_COLUMNS['books'])}::VARCHAR AS record
FROM books WHERE {p('price')} IS NULL
UNION ALL
SELECT 'reviews', 'rating_out_of_range', review_id, {_json_sql(RAW_COLUMNS['reviews'])}::VARCHAR
FROM book_reviews WHERE {_RATING} < 1 OR {_RATING} > 5
UNION ALL
SELECT 'reviews', 'rating_missing', review_id, {_json_sql(RAW_COLUMNS['reviews'])}::VARCHAR
FROM book_reviews WHERE {_RATING} IS NULL
UNION ALL
SELECT 'orders', 'unknown_customer', o.order_id,
       {_json_sql(['o.' + c for c in RAW_COLUMNS['orders']]).replace("'o.", "'")}::VARCHAR
FROM book_orders o
WHERE NOT EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
UNION ALL
SELECT 'orders', CASE WHEN s.has_price IS NULL THEN 'unknown_book' ELSE 'unpriced_book' END,
       o.order_id, {_json_sql(['o.' + c for c in RAW_COLUMNS['orders']]).replace("'o.", "'")}::VARCHAR
FROM book_orders o LEFT JOIN price_status s ON s.book_key = {p('o.book_id')}
WHERE EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
  AND (s.has_price IS NULL OR NOT s.has_price)
"""


# ---------------------------------------------------------------- date audit

def run_date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid present dates with whether they sit on a kept row.

    The audit is returned as data; ``validate_dates`` is the step that fails a load.
    """
    e = read_exports(spark, source_dir)
    return rules.date_problems(e.customers, e.orders, e.reviews)


def _bad_date(col: str) -> str:
    return f"({p(col)} IS NOT NULL AND {date_of(col)} IS NULL)"


DATE_PARSE_AUDIT_SQL = BASE_CTES + f"""
SELECT 'shoppers' AS source, 'signup_date' AS column_name, customer_id AS row_id,
       signup_date AS value, TRUE AS on_kept_row
FROM shoppers WHERE {_bad_date('signup_date')}
UNION ALL
SELECT 'book_orders', 'order_date', o.order_id, o.order_date,
       EXISTS (SELECT 1 FROM cust_keys k WHERE k.customer_key = {p('o.customer_id')})
FROM book_orders o WHERE {_bad_date('o.order_date')}
UNION ALL
SELECT 'book_reviews', 'review_date', review_id, review_date,
       COALESCE({_RATING} BETWEEN 1 AND 5, FALSE)
FROM book_reviews WHERE {_bad_date('review_date')}
"""


# ---------------------------------------------------------------- enrichment

def run_clean_and_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate dates on kept rows, then return the enriched order lines."""
    exports = read_exports(spark, source_dir)
    validate_dates(exports)
    return clean_exports(exports).orders


CLEAN_AND_ENRICH_SQL = BASE_CTES + "\nSELECT * FROM enriched\n"


def run_order_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_preview(cleaned(spark, source_dir)[1].orders)


ORDER_PREVIEW_SQL = BASE_CTES + "\nSELECT * FROM enriched ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ENRICHED_COLUMNS) + " LIMIT 2\n"


# ---------------------------------------------------------------- store and report

def store_clean_tables(exports: Exports, destination: str) -> dict[str, str]:
    """Validate, then replace the four stored tables under ``destination``.

    Refuses a destination overlapping an input and fails on an invalid kept date,
    both before anything is written. Each table is replaced whole, so rerunning after
    a stop (at any point) ends with exactly the tables of one clean run.
    """
    warehouse.refuse_overlap(exports.orders.sparkSession, destination, exports.locations)
    validate_dates(exports)
    return warehouse.store_tables(clean_exports(exports).stored(), destination,
                                  exports.locations)


def stored_table_stats(spark: SparkSession, destination: str,
                       distinct: bool = False) -> DataFrame:
    """Per stored table: row_count and column_count (or distinct_rows)."""
    parts = []
    for name in warehouse.CLEAN_TABLES:
        df = warehouse.read_table(spark, destination, name)
        if distinct:
            stats = df.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(
                df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")))
        else:
            stats = df.agg(F.count(F.lit(1)).alias("row_count")) \
                .withColumn("column_count", F.lit(len(df.columns)).cast("int"))
        parts.append(stats.select(F.lit(name).alias("table_name"), *stats.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_store_clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = read_exports(spark, source_dir)
    destination = new_run_dir(spark, "warehouse")
    store_clean_tables(exports, destination)
    return stored_table_stats(spark, destination)


def reports_from_tables(customers: DataFrame, books: DataFrame, orders: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """The four reports, stacked, from clean tables (stored or in flight)."""
    return reports.stack_reports(
        reports.top_customers_keyed(orders, customers),
        reports.genre_popularity(orders, books),
        reports.city_breakdown(orders, customers),
        reports.highest_rated_books_keyed(books, reviews))


def report_suite(spark: SparkSession, destination: str) -> DataFrame:
    """The four reports computed only from the stored clean tables."""
    t = warehouse.read_tables(spark, destination)
    return reports_from_tables(t["customers"], t["books"], t["orders"], t["reviews"])


def end_to_end_job(spark: SparkSession, exports: Exports, destination: str) -> DataFrame:
    """Extract, validate, clean, store, then report from what was stored."""
    store_clean_tables(exports, destination)
    return report_suite(spark, destination)


def run_end_to_end_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return end_to_end_job(spark, read_exports(spark, source_dir), new_run_dir(spark, "nightly"))


def run_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean tables once, then report from the stored tables alone."""
    destination = new_run_dir(spark, "warehouse")
    store_clean_tables(read_exports(spark, source_dir), destination)
    return report_suite(spark, destination)


def run_stored_table_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean tables, then answer an ad hoc question with SQL by table name:
    lines, copies and revenue per order status."""
    destination = new_run_dir(spark, "warehouse")
    store_clean_tables(read_exports(spark, source_dir), destination)
    return warehouse.stored_sql(spark, destination, """
        SELECT status, COUNT(*) AS lines, SUM(quantity) AS copies,
               CAST(SUM(revenue) AS DOUBLE) AS revenue
        FROM {orders} GROUP BY status""")


STATUS_TOTALS_SQL = BASE_CTES + """
SELECT status, COUNT(*) AS lines, SUM(quantity) AS copies, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM enriched GROUP BY status
"""


# ---------------------------------------------------------------- incremental load

def load_order_days(orders: DataFrame, table: str, days: Iterable[date] = ()) -> None:
    """Load enriched lines into the day-partitioned orders table at ``table``.

    Every order_date present in ``orders`` is one load: its partition is replaced,
    other days are untouched, so reloading a day never duplicates it. Lines with a
    missing date form their own partition. Of the ``days`` that the load is for, those
    without lines become empty.
    """
    warehouse.replace_partitions(orders, table, "order_date", ["order_id"], days)


def stored_day_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per stored order_date: lines and revenue."""
    stored = spark.read.parquet(table)
    return (stored.groupBy(F.col("order_date").cast("date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))


def run_incremental_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day, then load every day again: the second load replaces the first.

    The lines are enriched once and stored; both loads, which look at the days before they
    deal out the lines, read them from there.
    """
    exports = read_exports(spark, source_dir)
    validate_dates(exports)
    staged = new_run_dir(spark, "orders-to-load")
    warehouse.write_table(clean_exports(exports).orders, staged, "orders")
    orders = warehouse.read_table(spark, staged, "orders")
    table = new_run_dir(spark, "orders-by-day")
    load_order_days(orders, table)
    load_order_days(orders, table)
    return stored_day_totals(spark, table)


INCREMENTAL_ORDER_LOAD_SQL = BASE_CTES + """
SELECT order_date, COUNT(*) AS lines, SUM(revenue) AS revenue
FROM enriched GROUP BY order_date ORDER BY order_date
"""


# ---------------------------------------------------------------- the four reports

def run_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return reports.top_customers(t.orders, t.customers)


def run_genre_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return reports.genre_popularity(t.orders, t.books)


def run_city_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return reports.city_breakdown(t.orders, t.customers)


def run_highest_rated_books(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return reports.highest_rated_books(t.books, t.reviews)
