"""The fulfilment feed: one message per status change of an order line.

Messages are cleaned once (null status dropped, status trimmed and matched ignoring
case to its canonical spelling); a redelivered message repeats its event_id and is
counted once. Per-order results use aggregates whose outcome does not depend on
message order (``max_by`` over (changed_at, event_id), min/max, distinct counts), so
they can be applied in any order or batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.missing import present
from shelfwise.functions.text import canonical_status
from shelfwise.functions.timeutil import hours_between, utc_day, utc_month
from shelfwise.operators.ranking import grouped_median
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_export, read_feed
from shelfwise.sources.workspace import new_run_dir

EVENT_COLUMNS = ("event_id", "order_id", "status", "changed_at", "received_at")
DEFAULT_LATENESS_HOURS = 48
DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)

_STATUS_SQL = """CASE lower(trim(status)) WHEN 'placed' THEN 'Placed' WHEN 'shipped' THEN 'Shipped'
      WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
      WHEN 'returned' THEN 'Returned' END"""
CLEAN_EVENTS_CTE = f"""WITH ev AS (
  SELECT DISTINCT event_id, order_id, {_STATUS_SQL} AS status, changed_at, received_at
  FROM order_events WHERE status IS NOT NULL AND {_STATUS_SQL} IS NOT NULL)"""


def status_changes(events: DataFrame) -> DataFrame:
    """Usable messages with canonical status; copies of one event_id are not removed."""
    return (events.withColumn("status", canonical_status("status"))
            .where(F.col("status").isNotNull()))


# ---------------------------------------------------------------- current status

def order_status_batch(changes: DataFrame) -> DataFrame:
    """Per order: the state a batch of changes contributes to the status table."""
    return (changes.groupBy("order_id")
            .agg(F.max(F.struct("changed_at", "event_id", "status")).alias("last"),
                 F.min("changed_at").alias("first_at"),
                 F.array_sort(F.collect_set("event_id")).alias("event_ids")))


def merge_order_status(state: DataFrame | None, batch_state: DataFrame) -> DataFrame:
    """Upsert a batch's per-order state into the status table state.

    The merge keeps the latest (changed_at, event_id) change, the earliest change and
    the set of event ids seen, so applying batches in any order or grouping gives the
    same table.
    """
    both = batch_state if state is None else state.unionByName(batch_state)
    return (both.groupBy("order_id")
            .agg(F.max("last").alias("last"), F.min("first_at").alias("first_at"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("event_ids"))))
                 .alias("event_ids")))


def status_table_view(state: DataFrame) -> DataFrame:
    """The published columns of the status table."""
    return state.select("order_id", F.col("last.status").alias("status"),
                        F.col("last.changed_at").alias("status_at"), "first_at",
                        F.size("event_ids").cast("bigint").alias("events"))


def upsert_order_status(spark: SparkSession, events: DataFrame, table: str) -> None:
    """Merge a batch of feed messages into the stored status table at ``table``,
    rewriting only the hash buckets of the orders in the batch."""
    def merge(existing, batch):
        return merge_order_status(existing, order_status_batch(status_changes(batch)))

    warehouse.merge_into_buckets(spark, table, events, "order_id", merge)


def stored_order_status(spark: SparkSession, table: str) -> DataFrame:
    return status_table_view(warehouse.read_buckets(spark, table))


def run_order_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    table = new_run_dir(spark, "order-status")
    upsert_order_status(spark, read_feed(spark, source_dir, "order_events"), table)
    return stored_order_status(spark, table)


ORDER_STATUS_UPSERT_SQL = CLEAN_EVENTS_CTE + """
SELECT order_id, arg_max(status, (changed_at, event_id)) AS status,
       MAX(changed_at) AS status_at, MIN(changed_at) AS first_at,
       COUNT(DISTINCT event_id) AS events
FROM ev GROUP BY order_id
"""


# ---------------------------------------------------------------- as of an instant

def order_status_as_of(events: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The status each order line had at ``at`` (by when changes happened)."""
    changes = status_changes(events).where(F.col("changed_at") <= F.lit(at))
    return (changes.groupBy("order_id")
            .agg(F.max(F.struct("changed_at", "event_id", "status")).alias("_l"))
            .select("order_id", F.col("_l.status").alias("status"),
                    F.col("_l.changed_at").alias("since")))


def run_order_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_as_of(read_feed(spark, source_dir, "order_events"))


ORDER_STATUS_AS_OF_SQL = CLEAN_EVENTS_CTE + """
SELECT order_id, arg_max(status, (changed_at, event_id)) AS status, MAX(changed_at) AS since
FROM ev WHERE changed_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
GROUP BY order_id
"""


# ---------------------------------------------------------------- transitions

def status_transition_counts(events: DataFrame) -> DataFrame:
    """How often order lines move from one status to the next (first: from null)."""
    w = Window.partitionBy("order_id").orderBy("changed_at", "event_id")
    changes = status_changes(events).select("order_id", "event_id", "changed_at", "status")
    # Copies of an event sort next to each other; keep the first of each run.
    once = (changes.withColumn("_prev_id", F.lag("event_id").over(w))
            .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("event_id"))))
    steps = once.select("order_id", F.lag("status").over(w).alias("from_status"),
                        F.col("status").alias("to_status"))
    return (steps.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("order_id").alias("orders")))


def run_status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transition_counts(read_feed(spark, source_dir, "order_events"))


STATUS_TRANSITION_COUNTS_SQL = CLEAN_EVENTS_CTE + """,
steps AS (SELECT order_id, LAG(status) OVER (PARTITION BY order_id ORDER BY changed_at, event_id)
                   AS from_status, status AS to_status FROM ev)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM steps GROUP BY 1, 2
"""


# ---------------------------------------------------------------- fulfilment times

def fulfilment_times(events: DataFrame) -> DataFrame:
    """Hours from placement to shipping and to delivery, per UTC month of placement."""
    changes = status_changes(events)

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("changed_at")))

    per = (changes.groupBy("order_id")
           .agg(first("Placed").alias("placed"), first("Shipped").alias("shipped"),
                first("Delivered").alias("delivered"))
           .where(F.col("placed").isNotNull())
           .select(utc_month("placed").alias("month"),
                   hours_between("placed", "shipped").alias("_ship"),
                   hours_between("placed", "delivered").alias("_deliver")))
    stats = (per.groupBy("month")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.avg("_ship").alias("ship_hours_avg"),
                  F.avg("_deliver").alias("deliver_hours_avg")))
    medians = grouped_median(per, ["month"], "_deliver", "deliver_hours_median")
    return (stats.join(medians, "month", "left")
            .select("month", "orders", "ship_hours_avg", "deliver_hours_avg",
                    "deliver_hours_median"))


def run_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment_times(read_feed(spark, source_dir, "order_events"))


FULFILMENT_TIMES_SQL = CLEAN_EVENTS_CTE + """,
per AS (SELECT order_id,
               MIN(changed_at) FILTER (WHERE status = 'Placed') AS placed,
               MIN(changed_at) FILTER (WHERE status = 'Shipped') AS shipped,
               MIN(changed_at) FILTER (WHERE status = 'Delivered') AS delivered
        FROM ev GROUP BY order_id),
h AS (SELECT date_trunc('month', CAST(timezone('UTC', placed) AS DATE))::DATE AS month,
             (epoch_us(shipped) - epoch_us(placed)) / 3600000000.0 AS ship,
             (epoch_us(delivered) - epoch_us(placed)) / 3600000000.0 AS deliver
      FROM per WHERE placed IS NOT NULL)
SELECT month, COUNT(*) AS orders, AVG(ship) AS ship_hours_avg, AVG(deliver) AS deliver_hours_avg,
       MEDIAN(deliver) AS deliver_hours_median
FROM h GROUP BY month
"""


# ---------------------------------------------------------------- export vs feed

def status_feed_mismatch(raw_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Order lines whose exported status disagrees with the feed's final status
    (only where the feed ends in Delivered, Cancelled or Returned)."""
    final = status_table_view(merge_order_status(None, order_status_batch(status_changes(events))))
    final = final.where(F.col("status").isin("Delivered", "Cancelled", "Returned"))
    exported = (raw_orders.select(present("order_id").alias("order_id"),
                                  F.trim(present("status")).alias("export_status"))
                .where(F.col("export_status").isNotNull()).distinct())
    return (exported.join(final, "order_id")
            .where(F.lower("export_status") != F.lower("status"))
            .select("order_id", "export_status", F.col("status").alias("feed_status"),
                    F.col("status_at").alias("feed_at")))


def run_status_feed_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_feed_mismatch(read_export(spark, source_dir, "orders"),
                                read_feed(spark, source_dir, "order_events"))


STATUS_FEED_MISMATCH_SQL = CLEAN_EVENTS_CTE + """,
fin AS (SELECT order_id, arg_max(status, (changed_at, event_id)) AS status,
               MAX(changed_at) AS at FROM ev GROUP BY order_id),
ex AS (SELECT DISTINCT order_id, trim(CASE WHEN status IN ('', 'N/A', 'NA', 'null', 'NULL',
              'n/a', 'NaN', 'None') THEN NULL ELSE status END) AS export_status
       FROM book_orders)
SELECT ex.order_id, ex.export_status, fin.status AS feed_status, fin.at AS feed_at
FROM ex JOIN fin ON fin.order_id = ex.order_id
WHERE ex.export_status IS NOT NULL AND fin.status IN ('Delivered', 'Cancelled', 'Returned')
  AND lower(ex.export_status) <> lower(fin.status)
"""


# ---------------------------------------------------------------- late messages

def late_events(events: DataFrame, lateness_hours: float = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Distinct messages received more than ``lateness_hours`` after the change."""
    delay = hours_between("changed_at", "received_at")
    return (events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
            .withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > lateness_hours))


def run_late_event_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the late messages to a quarantine table and return it as stored."""
    dest = new_run_dir(spark, "late-events")
    warehouse.store_tables({"late_events": late_events(read_feed(spark, source_dir,
                                                                  "order_events"))}, dest,
                           [source_dir])
    return warehouse.read_table(spark, dest, "late_events")


LATE_EVENT_QUARANTINE_SQL = """
SELECT DISTINCT event_id, order_id, status, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS delay_hours
FROM order_events
WHERE (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 > 48
"""


# ---------------------------------------------------------------- daily counts

def daily_status_counts(events: DataFrame,
                        lateness_hours: float = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Per UTC day of change and status: distinct events and orders, late messages out."""
    on_time = status_changes(events).where(
        hours_between("changed_at", "received_at") <= lateness_hours)
    return (on_time.groupBy(utc_day("changed_at").alias("day"), "status")
            .agg(F.count_distinct("event_id").alias("events"),
                 F.count_distinct("order_id").alias("orders")))


DAILY_STATUS_COUNTS_SQL = CLEAN_EVENTS_CTE + """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, status,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT order_id) AS orders
FROM ev WHERE (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 <= 48
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- lead time

def order_lead_time_by_genre(enriched: DataFrame, events: DataFrame) -> DataFrame:
    """Days from order date to first delivery, per genre, over orders that were delivered.

    An order counts once in each genre it has lines of. The median holds one counter per
    number of days, so a genre's orders need not be sorted.
    """
    ordered = (enriched.where(F.col("order_date").isNotNull())
               .groupBy("genre", "order_id").agg(F.min("order_date").alias("_ordered")))
    delivered = (status_changes(events).where(F.col("status") == "Delivered")
                 .groupBy("order_id").agg(F.min("changed_at").alias("_delivered"))
                 .where(F.col("_delivered").isNotNull()))
    return (ordered.join(delivered, "order_id")
            .withColumn("_days", F.datediff(utc_day("_delivered"), "_ordered"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("orders"), F.avg("_days").alias("lead_days_avg"),
                                  F.percentile("_days", 0.5).alias("lead_days_median")))


def run_order_lead_time_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lead_time_by_genre(cleaned(spark, source_dir)[1].orders, read_feed(spark, source_dir, "order_events"))


ORDER_LEAD_TIME_BY_GENRE_SQL = BASE_CTES + f""",
delivered AS (SELECT order_id, MIN(changed_at) AS delivered_at FROM order_events
              WHERE {_STATUS_SQL} = 'Delivered' GROUP BY order_id),
ordered AS (SELECT genre, order_id, MIN(order_date) AS day FROM enriched WHERE order_date IS NOT NULL GROUP BY 1, 2),
waits AS (SELECT genre, CAST(timezone('UTC', delivered_at) AS DATE) - day AS days
         FROM ordered JOIN delivered USING (order_id) WHERE delivered_at IS NOT NULL)
SELECT genre, COUNT(*) AS orders, AVG(days) AS lead_days_avg, MEDIAN(days) AS lead_days_median
FROM waits GROUP BY genre
"""


# ---------------------------------------------------------------- backlog

def order_backlog_by_day(events: DataFrame, stuck_after_days: int = 14) -> DataFrame:
    """Per calendar day: orders that are placed or shipped at its end (UTC), and those of both that are stuck.

    An order is stuck once its latest change is over ``stuck_after_days`` before midnight. Each status
    an order ends a day with adds one on that day and takes it away on the day of the next change, so the
    backlog is a running sum over one row per day, and no order is repeated for every day it waits.
    """
    changes = status_changes(events)
    day_ends = (changes.groupBy("order_id", utc_day("changed_at").alias("_day"))
                .agg(F.max(F.struct("changed_at", "event_id", "status")).alias("_last")))
    until = F.lead("_day").over(Window.partitionBy("order_id").orderBy("_day"))
    waits = (day_ends.select("_day", until.alias("_until"), (F.col("_last.status") == "Placed").cast("bigint").alias("_placed"),
                             (F.col("_last.status") == "Shipped").cast("bigint").alias("_shipped"))
             .where(F.col("_placed") + F.col("_shipped") > 0))
    stuck_from = F.date_add("_day", stuck_after_days)
    stuck = (F.col("_until").isNull() | (F.col("_until") > stuck_from)).cast("bigint")

    def step(day, placed, shipped, stuck):
        return F.struct(day.alias("day"), placed.alias("placed"), shipped.alias("shipped"), stuck.alias("stuck"))

    none = F.lit(0).cast("bigint")
    steps = waits.select(F.inline(F.array(
        step(F.col("_day"), F.col("_placed"), F.col("_shipped"), none), step(stuck_from, none, none, stuck),
        step(F.col("_until"), -F.col("_placed"), -F.col("_shipped"), -stuck))))
    sums = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "shipped", "stuck")])
    calendar = (changes.agg(utc_day(F.min("changed_at")).alias("_first"), utc_day(F.max("changed_at")).alias("_end"))
                .select(F.explode(F.sequence("_first", "_end")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(sums, "day", "left")
            .select("day", *[F.coalesce(F.sum(c).over(so_far), none).alias(c) for c in ("placed", "shipped", "stuck")]))


def run_order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog_by_day(read_feed(spark, source_dir, "order_events"))


ORDER_BACKLOG_BY_DAY_SQL = CLEAN_EVENTS_CTE + """,
spans AS (SELECT status, timezone('UTC', changed_at) AS since,
                 LEAD(timezone('UTC', changed_at)) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS until FROM ev),
days AS (SELECT UNNEST(generate_series(MIN(since)::DATE, MAX(since)::DATE, INTERVAL 1 DAY))::DATE AS day FROM spans)
SELECT day, COUNT(*) FILTER (status = 'Placed') AS placed, COUNT(*) FILTER (status = 'Shipped') AS shipped,
       COUNT(*) FILTER (status IS NOT NULL AND since < day + 1 - INTERVAL 14 DAY) AS stuck
FROM days LEFT JOIN (FROM spans WHERE status IN ('Placed', 'Shipped')) s
  ON s.since < day + 1 AND (s.until IS NULL OR s.until >= day + 1)
GROUP BY day
"""
