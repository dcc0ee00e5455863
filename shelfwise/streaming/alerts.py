"""Alerts for orders that are stuck before delivery, kept up to date while the fulfilment feed runs.

Streaming state holds every order's status changes. Whenever one arrives, all alerts of its order are
worked out anew and replace the stored ones, so a late message withdraws or corrects what it disproves.
An order that nothing more is heard of is stuck once the feed as a whole has moved on; that is decided
when the alerts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.fulfilment import CLEAN_EVENTS_CTE, status_changes
from shelfwise.sources import warehouse
from shelfwise.sources.workspace import new_run_dir
from shelfwise.streaming.common import EVENT_SCHEMA, drain, stream_files

WAIT_DAYS = 14
ALERT_SCHEMA = "order_id string, moves array<struct<status string, since timestamp, moved_at timestamp>>"


def order_moves(events: DataFrame) -> DataFrame:
    """Per order its status changes in order of time, each with the time of the next; repeated messages count once."""
    steps = F.array_sort(F.collect_set(F.struct("changed_at", "event_id", "status")))
    grouped = status_changes(events).groupBy("order_id").agg(steps.alias("steps"))
    return grouped.select("order_id", F.transform("steps", lambda step, i: F.struct(
        step["status"].alias("status"), step["changed_at"].alias("since"),
        F.get("steps", i + 1)["changed_at"].alias("moved_at"))).alias("moves"))


def stalled(moves: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """One row for each change to Placed or Shipped that took more than ``wait_days`` to be followed by another.

    The last change of an order counts if the newest change of all orders is that much later.
    """
    newest = moves.agg(F.max(F.element_at("moves", -1)["since"]).alias("newest"))  # one row
    steps = moves.select("order_id", F.explode("moves").alias("move")).select("order_id", "move.*")
    late = F.coalesce("moved_at", "newest") > F.col("since") + F.make_dt_interval(F.lit(wait_days))
    return (steps.where(F.col("status").isin("Placed", "Shipped")).crossJoin(F.broadcast(newest))
            .where(late).select("order_id", "status", "since", "moved_at"))


def watch_orders(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> None:
    """Bring the stored moves at ``table`` up to date with the feed's new files, then stop.

    A batch hands on whole orders, so applying it again after a restart changes nothing.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge_into_buckets(spark, table, batch, "order_id", lambda stored, new: new if stored is None else
                                     stored.join(new.select("order_id"), "order_id", "left_anti").unionByName(new))

    events = stream_files(spark, source_dir, "order_events", EVENT_SCHEMA, files_per_batch)
    drain(order_moves(events), f"{table}_checkpoint", on_batch, output_mode="update")


def current_alerts(spark: SparkSession, table: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    if not warehouse.table_exists(spark, table):  # nothing has arrived yet
        return stalled(spark.createDataFrame([], ALERT_SCHEMA), wait_days)
    return stalled(warehouse.read_buckets(spark, table), wait_days)


def run_stalled_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the watch over the feed, and again from where it stopped; the alerts it ends with."""
    table = new_run_dir(spark, "order-moves")
    watch_orders(spark, source_dir, table)
    watch_orders(spark, source_dir, table)
    return current_alerts(spark, table)


STALLED_ORDER_ALERTS_SQL = CLEAN_EVENTS_CTE + f""",
moves AS (SELECT order_id, status, changed_at AS since,
                 LEAD(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS moved_at FROM ev)
SELECT order_id, status, since, moved_at FROM moves
WHERE status IN ('Placed', 'Shipped')
  AND COALESCE(moved_at, (SELECT MAX(changed_at) FROM ev)) > since + INTERVAL {WAIT_DAYS} DAYS
"""
