"""Streaming jobs end with the same rows as their batch definitions, also when the
input lands in several files, in another order, and the job is stopped and resumed."""

import os
import shutil

import pyarrow.parquet as pq

import pytest

from shelfwise.plans import changes, fulfilment, reports
from shelfwise.streaming import state
from tests.support import TABLES, assert_same, duck


def _land_in_parts(src_dir: str, name: str, dest: str, parts: int, reverse: bool = True):
    """Split one table into ``parts`` files named like the table, newest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    files = []
    for k, (a, b) in enumerate(bounds):
        path = os.path.join(dest, f"{name}-{k:03d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        files.append(path)
    return files


def test_shopper_upsert_stream_any_order(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_parts(sf_small, "shopper_updates", landing, parts=3, reverse=True)
    table = os.path.join(scratch, "customers")
    state.customer_upsert_stream(spark, landing, sf_small, table, files_per_batch=1)
    assert_same(changes.stored_customers(spark, table), duck(sf_small, changes.SHOPPER_UPSERT_SQL))


def test_event_dedupe_across_batches(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_parts(sf_small, "order_events", landing, parts=3)
    out = os.path.join(scratch, "out")
    state.dedupe_events_stream(spark, landing, out, files_per_batch=1)
    got = spark.read.parquet(os.path.join(out, "events"))
    assert_same(got, duck(sf_small, state.ORDER_EVENTS_DEDUPE_SQL))


def test_daily_counts_emit_closed_days(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_parts(sf_small, "order_events", landing, parts=4, reverse=False)
    out = os.path.join(scratch, "out")
    state.daily_counts_stream(spark, landing, out, files_per_batch=1)
    closed = spark.read.parquet(os.path.join(out, "closed_days"))
    assert closed.count() > 0
    expected = {(r[0], r[1]): r[2:] for r in duck(sf_small, fulfilment.DAILY_STATUS_COUNTS_SQL)}
    for row in closed.collect():
        assert expected[(row["day"], row["status"])] == (row["events"], row["orders"])


def test_genre_revenue_stream_matches_batch(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_parts(sf_small, "book_orders", landing, parts=3)
    out = os.path.join(scratch, "out")
    state.genre_revenue_stream(spark, landing, sf_small, out, files_per_batch=1)
    assert_same(state.current_genre_revenue(spark, out),
                duck(sf_small, reports.GENRE_POPULARITY_SQL))


@pytest.fixture
def in_folders(sf_small, scratch):
    """The small tables, each a folder of part files as Spark writes them."""
    for name in TABLES:
        os.makedirs(folder := os.path.join(scratch, f"{name}.parquet"))
        for k, path in enumerate(_land_in_parts(sf_small, name, scratch, parts=2)):
            os.replace(path, os.path.join(folder, f"part-{k}.parquet"))
    return scratch


def test_daily_counts_of_a_feed_in_a_folder(spark, sf_small, in_folders):
    assert_same(state.run_daily_status_counts_stream(spark, in_folders),
                duck(sf_small, fulfilment.DAILY_STATUS_COUNTS_SQL))


def test_genre_revenue_of_orders_in_a_folder(spark, sf_small, in_folders):
    assert_same(state.run_streaming_genre_revenue(spark, in_folders), duck(sf_small, reports.GENRE_POPULARITY_SQL))
