"""Revenue and best-seller reports over the enriched order lines.

Lines are reduced to one row per (group, day) or (group, book) first; windows then run
over a genre's days or a month's books, never over raw lines. Top-k-per-group filters
on ``row_number``/``dense_rank`` let Spark keep only the leading rows of each group in
every task before the shuffle (window group limit).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.casts import cents_to_double, line_cents
from shelfwise.functions.text import fold_key
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES

DELIVERED = "Delivered"


def _double(c: str):
    return F.col(c).cast("double")


# ---------------------------------------------------------------- daily revenue

def daily_revenue(enriched: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Lines, copies and revenue per order day (missing date is one row)."""
    lines = enriched if statuses is None else enriched.where(F.col("status").isin(*statuses))
    amount = line_cents("quantity", "price")
    return (lines.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("copies"),
                 F.sum(amount).alias("_rev"),
                 F.coalesce(F.sum(F.when(F.col("status") == DELIVERED, amount)),
                            F.lit(0)).alias("_del"))
            .select("order_date", "lines", "copies", cents_to_double("_rev").alias("revenue"),
                    cents_to_double("_del").alias("delivered_revenue")))


def run_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(cleaned(spark, source_dir)[1].orders)


DAILY_REVENUE_SQL = BASE_CTES + """
SELECT order_date, COUNT(*) AS lines, SUM(quantity) AS copies,
       CAST(SUM(revenue) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE status = 'Delivered'), 0) AS DOUBLE)
         AS delivered_revenue
FROM enriched GROUP BY order_date
"""


# ---------------------------------------------------------------- rolling 7 days

def rolling_revenue(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue and line count per genre for every calendar day
    from the genre's first to its last order day (quiet days included)."""
    daily = (enriched.where(F.col("order_date").isNotNull())
             .groupBy("genre", F.col("order_date").alias("day"))
             .agg(F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_lines")))
    spans = daily.groupBy("genre").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    calendar = spans.select("genre", F.explode(F.sequence("_a", "_b")).alias("day"))
    dense = calendar.join(daily, (calendar["genre"].eqNullSafe(daily["genre"]))
                          & (calendar["day"] == daily["day"]), "left") \
        .select(calendar["genre"], calendar["day"], "_rev", "_lines")
    w = Window.partitionBy("genre").orderBy("day").rowsBetween(-(days - 1), 0)
    return dense.select(
        "genre", "day",
        F.coalesce(F.sum("_rev").over(w), F.lit(0)).cast("double").alias("revenue_7d"),
        F.coalesce(F.sum("_lines").over(w), F.lit(0)).cast("bigint").alias("lines_7d"))


def run_rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_revenue(cleaned(spark, source_dir)[1].orders)


ROLLING_7DAY_REVENUE_SQL = BASE_CTES + """,
daily AS (SELECT genre, order_date AS day, SUM(revenue) AS rev, COUNT(*) AS lines
          FROM enriched WHERE order_date IS NOT NULL GROUP BY genre, order_date),
spans AS (SELECT genre, MIN(day) AS a, MAX(day) AS b FROM daily GROUP BY genre),
cal AS (SELECT genre, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
        FROM spans)
SELECT c.genre, c.day,
       CAST(COALESCE(SUM(d.rev), 0) AS DOUBLE) AS revenue_7d,
       CAST(COALESCE(SUM(d.lines), 0) AS BIGINT) AS lines_7d
FROM cal c LEFT JOIN daily d ON c.genre IS NOT DISTINCT FROM d.genre
     AND d.day BETWEEN c.day - 6 AND c.day
GROUP BY c.genre, c.day
"""


# ---------------------------------------------------------------- monthly genre revenue

def monthly_genre_revenue(enriched: DataFrame) -> DataFrame:
    """Copies and revenue per month and genre, with the genre's share of the month."""
    per = (enriched.where(F.col("order_date").isNotNull())
           .groupBy(F.trunc("order_date", "month").alias("month"), "genre")
           .agg(F.sum("quantity").alias("copies"), F.sum("revenue").alias("_rev")))
    month_total = F.sum("_rev").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, _double("_rev") / month_total.cast("double"))
    return per.select("month", "genre", "copies", _double("_rev").alias("revenue"),
                      share.alias("share"))


def run_monthly_genre_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_genre_revenue(cleaned(spark, source_dir)[1].orders)


MONTHLY_GENRE_REVENUE_SQL = BASE_CTES + """,
per AS (SELECT date_trunc('month', order_date)::DATE AS month, genre,
               SUM(quantity) AS copies, SUM(revenue) AS rev
        FROM enriched WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, genre, copies, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY month) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY month) AS DOUBLE) END
         AS share
FROM per
"""


# ---------------------------------------------------------------- rollup

def revenue_rollup_city_genre(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and lines by (city, genre), by city, and in total (levels 2, 1, 0).

    Lines are reduced per (customer, genre) before meeting the customer table, and the
    rollup runs over those partial sums.
    """
    per = (enriched.groupBy("customer_id", "genre")
           .agg(F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_lines")))
    joined = customers.select("customer_id", "city").join(per, "customer_id")
    level = (2 - F.grouping("city") - F.grouping("genre")).cast("int")
    return (joined.rollup("city", "genre")
            .agg(F.sum("_rev").alias("_rev"), F.sum("_lines").alias("lines"),
                 level.alias("level"))
            .select("level", "city", "genre", _double("_rev").alias("revenue"),
                    F.col("lines").cast("bigint").alias("lines")))


def run_revenue_rollup_city_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return revenue_rollup_city_genre(t.orders, t.customers)


REVENUE_ROLLUP_CITY_GENRE_SQL = BASE_CTES + """
SELECT CAST(2 - GROUPING(c.city) - GROUPING(e.genre) AS INTEGER) AS level, c.city, e.genre,
       CAST(SUM(e.revenue) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM clean_customers c JOIN enriched e ON e.customer_id = c.customer_id
GROUP BY ROLLUP (c.city, e.genre)
"""


# ---------------------------------------------------------------- top books per genre

def top_books_per_genre(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k books with most delivered copies in each genre (ties to the smaller id)."""
    per = (enriched.where(F.col("status") == DELIVERED)
           .groupBy("genre", "book_id")
           .agg(F.sum("quantity").alias("copies"), F.sum("revenue").alias("_rev"),
                F.min("title").alias("title")))
    w = Window.partitionBy("genre").orderBy(F.col("copies").desc_nulls_last(),
                                            F.col("book_id").asc())
    return (per.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"), "book_id", "title",
                    "copies", _double("_rev").alias("revenue")))


def run_top_books_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_books_per_genre(cleaned(spark, source_dir)[1].orders)


TOP_BOOKS_PER_GENRE_SQL = BASE_CTES + """,
per AS (SELECT genre, book_id, SUM(quantity) AS copies, SUM(revenue) AS rev,
               MIN(title) AS title
        FROM enriched WHERE status = 'Delivered' GROUP BY genre, book_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre
                  ORDER BY copies DESC NULLS LAST, book_id) AS rk FROM per)
SELECT genre, CAST(rk AS INTEGER) AS rank, book_id, title, copies,
       CAST(rev AS DOUBLE) AS revenue
FROM ranked WHERE rk <= 3
"""


# ---------------------------------------------------------------- monthly bestsellers

def monthly_bestsellers(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Books ranked by delivered copies within each month, dense rank k or better."""
    per = (enriched.where((F.col("status") == DELIVERED) & F.col("order_date").isNotNull())
           .groupBy(F.trunc("order_date", "month").alias("month"), "book_id")
           .agg(F.sum("quantity").alias("copies"), F.min("title").alias("title")))
    w = Window.partitionBy("month").orderBy(F.col("copies").desc_nulls_last())
    return (per.withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= k)
            .select("month", "book_id", "title", "copies", F.col("rank").cast("int").alias("rank")))


def run_monthly_bestsellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_bestsellers(cleaned(spark, source_dir)[1].orders)


MONTHLY_BESTSELLERS_SQL = BASE_CTES + """,
per AS (SELECT date_trunc('month', order_date)::DATE AS month, book_id,
               SUM(quantity) AS copies, MIN(title) AS title
        FROM enriched WHERE status = 'Delivered' AND order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY month ORDER BY copies DESC NULLS LAST) AS rk
           FROM per)
SELECT month, book_id, title, copies, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 10
"""


# ---------------------------------------------------------------- authors

def author_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per author, merging spellings that differ only in case or blanks."""
    lines = (enriched.withColumn("author_key", fold_key("author"))
             .where(F.col("author_key").isNotNull()))
    totals = (lines.groupBy("author_key")
              .agg(F.count_distinct("book_id").alias("books"),
                   F.sum("quantity").alias("copies"),
                   F.sum("revenue").alias("_rev")))
    spellings = lines.groupBy("author_key", "author").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("author_key").orderBy(F.col("_n").desc(), F.col("author").asc())
    best = (spellings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("author_key", "author"))
    return (totals.join(best, "author_key")
            .select("author_key", "author", "books", "copies", _double("_rev").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("author_key").asc()))


def run_author_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return author_revenue(cleaned(spark, source_dir)[1].orders)


AUTHOR_REVENUE_SQL = BASE_CTES + """,
lines AS (SELECT *, lower(trim(author)) AS author_key FROM enriched WHERE author IS NOT NULL),
totals AS (SELECT author_key, COUNT(DISTINCT book_id) AS books, SUM(quantity) AS copies,
                  SUM(revenue) AS rev FROM lines GROUP BY author_key),
spell AS (SELECT author_key, author, COUNT(*) AS n FROM lines GROUP BY 1, 2),
best AS (SELECT author_key, author FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY author_key ORDER BY n DESC, author) AS r
           FROM spell) WHERE r = 1)
SELECT t.author_key, b.author, t.books, t.copies, CAST(t.rev AS DOUBLE) AS revenue
FROM totals t JOIN best b ON b.author_key = t.author_key
ORDER BY t.rev DESC NULLS LAST, t.author_key
"""


# ---------------------------------------------------------------- returns

def return_rate_by_genre(enriched: DataFrame) -> DataFrame:
    """Lines, delivered, returned and cancelled counts per genre, with their rates."""
    st = fold_key("status")
    per = (enriched.groupBy("genre")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if(st == "delivered").alias("delivered"),
                F.count_if(st == "returned").alias("returned"),
                F.count_if(st == "cancelled").alias("cancelled")))
    settled = F.col("delivered") + F.col("returned")
    return per.select("genre", "lines", "delivered", "returned", "cancelled",
                      F.when(settled > 0, F.col("returned") / settled).alias("return_rate"),
                      F.when(F.col("lines") > 0, F.col("cancelled") / F.col("lines"))
                      .alias("cancel_rate"))


def run_return_rate_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_rate_by_genre(cleaned(spark, source_dir)[1].orders)


RETURN_RATE_BY_GENRE_SQL = BASE_CTES + """,
per AS (SELECT genre, COUNT(*) AS lines,
               COUNT(*) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered,
               COUNT(*) FILTER (WHERE lower(trim(status)) = 'returned') AS returned,
               COUNT(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled
        FROM enriched GROUP BY genre)
SELECT genre, lines, delivered, returned, cancelled,
       CASE WHEN delivered + returned > 0 THEN returned / (delivered + returned) END AS return_rate,
       CASE WHEN lines > 0 THEN cancelled / lines END AS cancel_rate
FROM per
"""


# ---------------------------------------------------------------- price bands

def price_band_histogram(priced_books: DataFrame, enriched: DataFrame,
                         width: int = 5) -> DataFrame:
    """Catalogue books and delivered copies per price band [band_low, band_low + width)."""
    def band(c: str):
        return (F.floor(F.col(c) / width) * width).cast("int")

    books = (priced_books.distinct().groupBy(band("price").alias("band_low"))
             .agg(F.count_distinct("book_id").alias("books")))
    copies = (enriched.where(F.col("status") == DELIVERED)
              .groupBy(band("price").alias("band_low"))
              .agg(F.sum("quantity").alias("_copies")))
    return (books.join(copies, "band_low", "left")
            .select("band_low", "books",
                    F.coalesce(F.col("_copies"), F.lit(0)).cast("bigint").alias("copies")))


def run_price_band_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return price_band_histogram(t.books, t.orders)


PRICE_BAND_HISTOGRAM_SQL = BASE_CTES + """,
b AS (SELECT CAST(floor(price / 5) * 5 AS INTEGER) AS band_low, COUNT(DISTINCT book_id) AS books
      FROM (SELECT DISTINCT * FROM priced_books) GROUP BY 1),
c AS (SELECT CAST(floor(price / 5) * 5 AS INTEGER) AS band_low, SUM(quantity) AS copies
      FROM enriched WHERE status = 'Delivered' GROUP BY 1)
SELECT b.band_low, b.books, CAST(COALESCE(c.copies, 0) AS BIGINT) AS copies
FROM b LEFT JOIN c ON c.band_low = b.band_low
"""


# ---------------------------------------------------------------- anomalies

def daily_order_anomalies(enriched: DataFrame, history_days: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Days whose line count is more than ``threshold`` population standard deviations
    from the mean of the ``history_days`` days before it (quiet days count as 0).

    Lines are first reduced to one count per day; the trailing window then runs over
    the calendar of order days, whose length is bounded by the span of days, not by the
    number of lines.
    """
    daily = (enriched.where(F.col("order_date").isNotNull())
             .groupBy(F.col("order_date").alias("_d")).agg(F.count(F.lit(1)).alias("_lines")))
    span = daily.agg(F.min("_d").alias("_a"), F.max("_d").alias("_b"))
    calendar = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    full = (calendar.join(daily, calendar["day"] == daily["_d"], "left")
            .select("day", F.coalesce("_lines", F.lit(0)).alias("lines")))
    w = Window.orderBy("day").rowsBetween(-history_days, -1)
    scored = full.select("day", "lines",
                         F.avg("lines").over(w).alias("mean_28d"),
                         F.stddev_pop("lines").over(w).alias("std_28d"),
                         F.count(F.lit(1)).over(w).alias("_n"))
    z = F.when(F.col("std_28d") != 0, (F.col("lines") - F.col("mean_28d")) / F.col("std_28d"))
    return (scored.where(F.col("_n") == history_days).withColumn("z", z)
            .where(F.abs("z") > threshold)
            .select("day", "lines", "mean_28d", "std_28d", "z"))


def run_daily_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_order_anomalies(cleaned(spark, source_dir)[1].orders)


DAILY_ORDER_ANOMALIES_SQL = BASE_CTES + """,
d AS (SELECT order_date AS day, COUNT(*) AS lines FROM enriched
      WHERE order_date IS NOT NULL GROUP BY 1),
span AS (SELECT MIN(day) AS a, MAX(day) AS b FROM d),
cal AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT c.day, COALESCE(d.lines, 0) AS lines FROM cal c LEFT JOIN d ON d.day = c.day),
w AS (SELECT day, lines, AVG(lines) OVER w28 AS mean_28d, STDDEV_POP(lines) OVER w28 AS std_28d,
             COUNT(*) OVER w28 AS n
      FROM filled WINDOW w28 AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN std_28d <> 0 THEN (lines - mean_28d) / std_28d END AS z FROM w
      WHERE n = 28)
SELECT day, lines, mean_28d, std_28d, z FROM z WHERE abs(z) > 3
"""
