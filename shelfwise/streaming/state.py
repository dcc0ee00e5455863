"""Stateful streaming jobs: running aggregates, deduplication, closed-day counts and
continuous upserts. State lives in the query checkpoint (or in versioned tables for
merges), so every job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.casts import REVENUE
from shelfwise.functions.text import canonical_status
from shelfwise.functions.timeutil import hours_between, utc_day
from shelfwise.operators.enrich import enrich_with
from shelfwise.plans import changes, fulfilment
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_export, read_feed
from shelfwise.sources.workspace import new_run_dir
from shelfwise.streaming.ingest import lookups
from shelfwise.streaming.common import (
    EVENT_SCHEMA, UPDATE_SCHEMA, drain, stream_export, stream_files,
)


# ---------------------------------------------------------------- genre revenue

def genre_totals(enriched: DataFrame, priced: DataFrame) -> DataFrame:
    """Running order count and revenue per genre (null genre is one group).

    As in the genre report, each enriched line meets every priced catalogue row of its book again.
    """
    books = priced.select("book_id", "genre", "price")
    return (enriched.select("order_id", "book_id", "quantity").join(books, "book_id").groupBy("genre")
            .agg(F.count("order_id").alias("nbr_orders"),
                 F.sum((F.col("quantity") * F.col("price")).cast(REVENUE)).alias("_rev"))
            .select("genre", "nbr_orders", F.col("_rev").cast("double").alias("total_revenue")))


def genre_revenue_stream(spark: SparkSession, source_dir: str, lookup_dir: str,
                         out_dir: str, files_per_batch: int | None = None) -> None:
    """Keep the per-genre totals table current: after each micro-batch the complete,
    updated result is written as the next version of the table."""
    lines = stream_export(spark, source_dir, "orders", files_per_batch)
    keys, priced = lookups(read_export(spark, lookup_dir, "customers"),
                           read_export(spark, lookup_dir, "books"))
    enriched = enrich_with(lines, keys, priced)

    def on_batch(result: DataFrame, batch_id: int) -> None:
        warehouse.write_version(result, f"{out_dir}/genre_revenue", batch_id)

    drain(genre_totals(enriched, priced), f"{out_dir}/_checkpoint", on_batch, output_mode="complete")


def current_genre_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    table = f"{out_dir}/genre_revenue"
    return warehouse.read_version(spark, table, warehouse.latest_version(spark, table))


def run_streaming_genre_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_run_dir(spark, "genre-stream")
    genre_revenue_stream(spark, source_dir, source_dir, out)
    genre_revenue_stream(spark, source_dir, source_dir, out)
    return current_genre_revenue(spark, out)


# ---------------------------------------------------------------- event dedupe

def dedupe_events_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> None:
    """Keep each fulfilment message once, whatever its lateness.

    The set of seen event ids is streaming state in the checkpoint (no watermark, since
    late messages must not be dropped); for very large feeds run the session with the
    RocksDB state store so that state spills to local disk.
    """
    events = stream_files(spark, source_dir, "order_events", EVENT_SCHEMA, files_per_batch)
    drain(events.dropDuplicates(["event_id"]), f"{out_dir}/_checkpoint",
          sink_path=f"{out_dir}/events")


def run_order_events_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_run_dir(spark, "event-dedupe")
    dedupe_events_stream(spark, source_dir, out)
    dedupe_events_stream(spark, source_dir, out)
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/events")


ORDER_EVENTS_DEDUPE_SQL = "SELECT DISTINCT event_id, order_id, status, changed_at, received_at FROM order_events"


# ---------------------------------------------------------------- daily status counts

CLOSED_DAY_SCHEMA = "day date, status string, events bigint, orders bigint"


def daily_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        lateness_hours: int = fulfilment.DEFAULT_LATENESS_HOURS,
                        files_per_batch: int | None = None) -> None:
    """Append each (day, status) count once the day is closed.

    Late messages (received more than ``lateness_hours`` after the change) are left
    out, so once the watermark on changed_at passes a day's end plus the allowed
    lateness no counted message for that day can still arrive. Messages are first
    deduplicated, then counted per (day, status, order) and finally per (day, status),
    which gives exact distinct event and order counts with bounded state.
    """
    events = stream_files(spark, source_dir, "order_events", EVENT_SCHEMA, files_per_batch)
    on_time = (events.withColumn("status", canonical_status("status"))
               .where(F.col("status").isNotNull()
                      & (hours_between("changed_at", "received_at") <= lateness_hours))
               .withWatermark("changed_at", f"{lateness_hours} hours")
               .dropDuplicates(["event_id", "changed_at"]))
    per_order = (on_time.groupBy(F.window("changed_at", "1 day").alias("w"), "status", "order_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_day = (per_order.groupBy(F.window(F.window_time("w"), "1 day").alias("w"), "status")
               .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("orders"))
               .select(utc_day(F.col("w.start")).alias("day"), "status", "events", "orders"))
    drain(per_day, f"{out_dir}/_checkpoint", sink_path=f"{out_dir}/closed_days")


def run_daily_status_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed days from the stream, plus the days still open at the end of the input
    counted by the same rules."""
    out = new_run_dir(spark, "daily-status")
    daily_counts_stream(spark, source_dir, out)
    daily_counts_stream(spark, source_dir, out)
    closed = spark.read.schema(CLOSED_DAY_SCHEMA).parquet(f"{out}/closed_days")  # on a short feed none is closed
    current = fulfilment.daily_status_counts(read_feed(spark, source_dir, "order_events"))
    still_open = current.join(closed.select("day").distinct(), "day", "left_anti")
    return closed.unionByName(still_open.select("day", "status", "events", "orders"))


# ---------------------------------------------------------------- customer upserts

def customer_upsert_stream(spark: SparkSession, source_dir: str, lookup_dir: str,
                           table: str, files_per_batch: int | None = None) -> None:
    """Merge each micro-batch of customer changes into the stored customer table.

    The first batch starts from the customer export. Each batch rewrites only the hash
    buckets of the customers it names; the merge keeps the newest change per customer,
    so a batch replayed after a restart leaves the table as it was.
    """
    base = read_export(spark, lookup_dir, "customers")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes.upsert_customers(spark, batch, table, base)

    if not warehouse.table_exists(spark, table):
        changes.upsert_customers(spark, spark.createDataFrame([], UPDATE_SCHEMA), table, base)
    updates = stream_files(spark, source_dir, "shopper_updates", UPDATE_SCHEMA, files_per_batch)
    drain(updates, f"{table}_checkpoint", on_batch)


def run_streaming_shopper_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    table = new_run_dir(spark, "customer-stream")
    customer_upsert_stream(spark, source_dir, source_dir, table)
    customer_upsert_stream(spark, source_dir, source_dir, table)
    return changes.stored_customers(spark, table)
