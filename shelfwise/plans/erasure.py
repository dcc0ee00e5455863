"""Erasing customers who asked to be forgotten from the stored tables.

The change feed says who is deleted. Their customer rows go; their orders and reviews stay without a
name on them, so that revenue and ratings add up as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.changes import LAST_CHANGE_CTES, change_state
from shelfwise.plans.nightly import store_clean_tables
from shelfwise.plans.sqltext import BASE_CTES
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_exports, read_feed
from shelfwise.sources.workspace import new_run_dir


def deleted_customers(updates: DataFrame) -> DataFrame:
    """The ids whose last change is a deletion."""
    return change_state(updates).where(F.col("last.op") == "D").select(F.col("customer_id").alias("erased_id"))


def without_customers(table: DataFrame, erased: DataFrame, keep_rows: bool) -> DataFrame:
    """The table without the erased customers' rows, or with these rows but without their customer id."""
    gone = F.col("customer_id") == F.col("erased_id")
    if not keep_rows:
        return table.join(erased, gone, "left_anti")
    unlinked = F.when(F.col("erased_id").isNull(), F.col("customer_id")).alias("customer_id")
    return table.join(erased, gone, "left").select(*[unlinked if c == "customer_id" else c for c in table.columns])


def erase_customers(spark: SparkSession, updates: DataFrame, stored: str) -> dict[str, int]:
    """Erase the feed's deleted customers from the tables at ``stored``; returns the rows changed in each.

    A table without rows of theirs is left alone, so a second run changes nothing. The others are replaced
    by way of a draft beside them (see ``warehouse.redraft_table``), so that a run which was stopped
    anywhere can be repeated to the same end, and no copy of the old rows is left.
    """
    erased = deleted_customers(updates)
    changed = {}
    for name in warehouse.CLEAN_TABLES:
        warehouse.finish_redraft(spark, stored, name)
        table = warehouse.read_table(spark, stored, name)
        changed[name] = 0
        if "customer_id" in table.columns:
            changed[name] = table.join(erased, F.col("customer_id") == F.col("erased_id"), "left_semi").count()
        if changed[name]:
            warehouse.redraft_table(without_customers(table, erased, keep_rows=name != "customers"), stored, name)
    return changed


def run_customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean tables, erase the deleted customers, and count what is stored and what was erased."""
    stored = new_run_dir(spark, "warehouse")
    store_clean_tables(read_exports(spark, source_dir), stored)
    changed = erase_customers(spark, read_feed(spark, source_dir, "shopper_updates"), stored)
    rows = [(name, warehouse.read_table(spark, stored, name).count(), n) for name, n in changed.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, erased_rows bigint")


CUSTOMER_ERASURE_SQL = BASE_CTES + f""",
{LAST_CHANGE_CTES},
erased AS (SELECT customer_id FROM last WHERE op = 'D')
SELECT 'customers' AS table_name, COUNT(*) FILTER (customer_id IS NULL OR customer_id NOT IN (FROM erased)) AS row_count,
       COUNT(*) FILTER (customer_id IN (FROM erased)) AS erased_rows FROM clean_customers
UNION ALL SELECT 'books', COUNT(*), 0 FROM priced_books
UNION ALL SELECT 'orders', COUNT(*), COUNT(*) FILTER (customer_id IN (FROM erased)) FROM enriched
UNION ALL SELECT 'reviews', COUNT(*), COUNT(*) FILTER (customer_id IN (FROM erased)) FROM valid_reviews
"""
