"""Merge-maintained tables: any batching and order of changes gives the same table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.plans import changes, fulfilment
from tests import builders

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made-up customer changes.
UPDATES = [
    (1, "C1", "Ada New", "ada@new.test", "Lakemont", "U", ts(2)),
    (2, "C1", "Ada Newer", None, None, "U", ts(3)),            # null fields stay null
    (3, "C2", "Bo", "bo@shop.test", "Eastholm", "D", ts(5)),    # delete ...
    (4, "C2", "Bo Old", "old@shop.test", "Eastholm", "U", ts(4)),  # ... older upsert
    (5, "C7", "New Sign", "n@shop.test", "Port Alder", "U", ts(6)),  # new customer
    (6, "C3", "Cy A", None, "X", "U", ts(7)),
    (7, "C3", "Cy B", None, "Y", "U", ts(7)),                   # same time, larger id wins
    (7, "C3", "Cy B", None, "Y", "U", ts(7)),                   # repeated
]
UPDATE_SCHEMA = ("update_id long, customer_id string, name string, email string, city string, "
                 "op string, updated_at timestamp")


def _table(spark, rows):
    return {r["customer_id"]: (r["name"], r["email"], r["city"]) for r in rows.collect()}


def test_customer_merge_is_order_independent(spark, scratch):
    base = builders.frames(spark)["customers"]
    updates = spark.createDataFrame(UPDATES, UPDATE_SCHEMA)
    at_once = _table(spark, changes.shopper_upsert(base, updates))
    assert "C2" not in at_once                         # delete wins over the older upsert
    assert at_once["C1"] == ("Ada Newer", None, None)
    assert at_once["C3"] == ("Cy B", None, "Y")
    assert at_once["C7"] == ("New Sign", "n@shop.test", "Port Alder")
    assert at_once["C5"] == ("Ed Fox", "ed@shop.test", "Port Alder")  # untouched
    for split in ([3, 4], [0, 1, 2], [7, 6, 5]):
        first = spark.createDataFrame([r for i, r in enumerate(UPDATES) if i in split], UPDATE_SCHEMA)
        second = spark.createDataFrame([r for i, r in enumerate(UPDATES) if i not in split],
                                       UPDATE_SCHEMA)
        for batches in ((first, second), (second, first)):
            table = os.path.join(scratch, f"t{len(os.listdir(scratch))}")
            for i, b in enumerate(batches):
                changes.upsert_customers(spark, b, table, base if i == 0 else None)
            got = _table(spark, changes.stored_customers(spark, table))
            assert got == at_once


def test_first_merge_that_was_stopped_is_done_again(spark, scratch):
    base = builders.frames(spark)["customers"]
    updates = spark.createDataFrame(UPDATES, UPDATE_SCHEMA)
    table = os.path.join(scratch, "stopped")
    # a stopped write leaves some buckets and no marker
    some = changes.base_state(base).limit(1).withColumn("_bucket", F.lit(3))
    (some.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("_bucket").parquet(table))
    changes.upsert_customers(spark, updates, table, base)
    assert _table(spark, changes.stored_customers(spark, table)) == _table(spark, changes.shopper_upsert(base, updates))


def test_history_versions_do_not_overlap(spark):
    base = builders.frames(spark)["customers"]
    updates = spark.createDataFrame(UPDATES, UPDATE_SCHEMA)
    hist = changes.shopper_history(base, updates).collect()
    by = {}
    for r in hist:
        by.setdefault(r["customer_id"], []).append(r)
    c2 = sorted(by["C2"], key=lambda r: r["version"])
    # base version, ended by the older upsert, which the delete then ends
    assert [(r["name"], r["is_current"]) for r in c2] == [("Bo Chen", False), ("Bo Old", False)]
    for versions in by.values():
        versions.sort(key=lambda r: r["version"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]
        assert sum(r["is_current"] for r in versions) <= 1


def test_history_merged_in_batches_equals_one_run(spark, scratch):
    base = builders.frames(spark)["customers"]
    whole = sorted(tuple(r) for r in changes.shopper_history(
        base, spark.createDataFrame(UPDATES, UPDATE_SCHEMA)).collect())
    for split in ([0, 2], [3, 5, 6], [1, 4, 7]):
        table = os.path.join(scratch, f"h{len(os.listdir(scratch))}")
        first = spark.createDataFrame([r for i, r in enumerate(UPDATES) if i in split], UPDATE_SCHEMA)
        rest = spark.createDataFrame([r for i, r in enumerate(UPDATES) if i not in split],
                                     UPDATE_SCHEMA)
        changes.merge_history(spark, table, base, first)
        changes.merge_history(spark, table, base, rest)
        changes.merge_history(spark, table, base, first)  # a batch applied twice
        got = sorted(tuple(r) for r in changes.stored_history(spark, table).collect())
        assert got == whole


# Made-up fulfilment messages.
EVENTS = [
    (1, "O1", "Placed", ts(1), ts(1, 1)),
    (2, "O1", " shipped", ts(2), ts(2, 1)),
    (3, "O1", "DELIVERED", ts(3), ts(3, 1)),
    (3, "O1", "DELIVERED", ts(3), ts(3, 2)),       # redelivered
    (4, "O2", "Placed", ts(1), ts(1, 1)),
    (5, "O2", "Cancelled", ts(2), ts(2, 1)),
    (6, "O2", "Returned", ts(2), ts(9)),          # same time, larger id wins; late
    (7, "O3", None, ts(1), ts(1)),                # ignored
]
EVENT_SCHEMA = ("event_id long, order_id string, status string, changed_at timestamp, "
                "received_at timestamp")


def _status(df):
    return {r["order_id"]: (r["status"], r["events"]) for r in df.collect()}


def test_order_status_merge_any_batches(spark):
    ev = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    whole = fulfilment.status_table_view(fulfilment.merge_order_status(
        None, fulfilment.order_status_batch(fulfilment.status_changes(ev))))
    want = _status(whole)
    assert want == {"O1": ("Delivered", 3), "O2": ("Returned", 3)}
    for cut in (1, 3, 5):
        parts = [EVENTS[:cut], EVENTS[cut:]]
        for order in (parts, parts[::-1]):
            state = None
            for part in order:
                batch = spark.createDataFrame(part, EVENT_SCHEMA)
                state = fulfilment.merge_order_status(
                    state, fulfilment.order_status_batch(fulfilment.status_changes(batch)))
            assert _status(fulfilment.status_table_view(state)) == want


def test_late_messages_and_transitions(spark):
    ev = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    late = {r["event_id"]: r["delay_hours"] for r in fulfilment.late_events(ev).collect()}
    assert late == {6: 7 * 24.0}
    edge = spark.createDataFrame([(9, "O9", "Placed", ts(1), ts(3))], EVENT_SCHEMA)
    assert fulfilment.late_events(edge).count() == 0      # exactly 48 hours is on time
    trans = {(r["from_status"], r["to_status"]): r["transitions"]
             for r in fulfilment.status_transition_counts(ev).collect()}
    assert trans == {(None, "Placed"): 2, ("Placed", "Shipped"): 1,
                     ("Shipped", "Delivered"): 1, ("Placed", "Cancelled"): 1,
                     ("Cancelled", "Returned"): 1}


def test_status_as_of_uses_change_time(spark):
    ev = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    got = {r["order_id"]: r["status"]
           for r in fulfilment.order_status_as_of(ev, ts(2, 12)).collect()}
    assert got == {"O1": "Shipped", "O2": "Returned"}
