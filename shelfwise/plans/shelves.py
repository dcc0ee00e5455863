"""From the reading app to the shop: which shelved books their readers go on to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timeutil import month_start, utc_day
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES
from shelfwise.sources.exports import read_feed


def shelf_to_purchase(entries: DataFrame, enriched: DataFrame, within_days: int = 90) -> DataFrame:
    """Per month of shelving: books put on a shelf, bought before that, and bought within ``within_days``.

    ``share`` is that of the books not yet bought. A reader's first purchase of a book decides, so both
    sides shrink to one row per reader and book before they meet.
    """
    pair = ["customer_id", "book_id"]
    shelved = entries.groupBy(*pair).agg(utc_day(F.min("added_at")).alias("_shelved"))
    bought = (enriched.where(F.col("order_date").isNotNull()).groupBy(*pair).agg(F.min("order_date").alias("_bought")))
    before = F.col("_bought") < F.col("_shelved")
    after = ~before & (F.col("_bought") <= F.date_add("_shelved", within_days))
    return (shelved.join(bought, pair, "left").groupBy(month_start("_shelved").alias("month"))
            .agg(F.count(F.lit(1)).alias("shelved"), F.count_if(before).alias("bought_before"),
                 F.count_if(after).alias("bought_after"))
            .withColumn("share", F.try_divide("bought_after", F.col("shelved") - F.col("bought_before"))))


def run_shelf_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return shelf_to_purchase(read_feed(spark, source_dir, "shelf_entries"), cleaned(spark, source_dir)[1].orders)


SHELF_TO_PURCHASE_SQL = BASE_CTES + """,
pairs AS (SELECT customer_id, book_id, CAST(timezone('UTC', MIN(added_at)) AS DATE) AS day FROM shelf_entries GROUP BY 1, 2),
lines AS MATERIALIZED (SELECT customer_id, book_id, order_date FROM enriched WHERE order_date IS NOT NULL),
flags AS (SELECT s.day, COALESCE(bool_or(e.order_date < s.day), FALSE) AS early,
                 COALESCE(bool_or(e.order_date BETWEEN s.day AND s.day + 90), FALSE) AS late
          FROM pairs s LEFT JOIN lines e ON e.customer_id = s.customer_id AND e.book_id = s.book_id
          GROUP BY s.customer_id, s.book_id, s.day)
SELECT date_trunc('month', day)::DATE AS month, COUNT(*) AS shelved, COUNT(*) FILTER (early) AS bought_before,
       COUNT(*) FILTER (late AND NOT early) AS bought_after,
       COUNT(*) FILTER (late AND NOT early) / NULLIF(COUNT(*) FILTER (NOT early), 0) AS share
FROM flags GROUP BY 1
"""
