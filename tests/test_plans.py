"""Physical plans keep the properties that matter at scale."""

import contextlib
import io
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, enrich
from shelfwise.plans import catalogue, fulfilment, nightly, quality, sales
from shelfwise.sources import exports as sources
from shelfwise.sources.exports import read_exports
from tests import builders


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feed_time_filter_reaches_the_scan(spark, sf_small):
    text = plan(fulfilment.run_order_status_as_of(spark, sf_small))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(changed_at", text)
    assert "ReadSchema: struct<event_id:bigint,order_id:string,status:string,changed_at:timestamp>" in text


def test_reports_read_only_the_columns_they_need(spark, sf_small):
    text = plan(nightly.run_top_customers(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<customer_id:string,name:string>" in schemas
    assert all("email" not in s and "signup_date" not in s for s in schemas)
    assert "TakeOrderedAndProject" in text


def test_conflicting_ids_shuffle_once(spark, sf_small):
    text = plan(quality.run_conflicting_order_ids(spark, sf_small))
    exchanges = [line for line in text.splitlines() if re.match(r"\(\d+\) Exchange", line.strip())]
    assert len(exchanges) == 1


@pytest.fixture
def splitting(spark):
    """Settings under which a join splits even the small partitions of the test tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plan_that_ran(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_busiest_customer_is_split_in_the_customer_join(spark, sf_small, splitting):
    exports = read_exports(spark, sf_small)
    # a partition is split between the tasks that wrote it, so there have to be several
    df = nightly.clean_exports(replace(exports, orders=exports.orders.repartition(8))).orders
    assert "skew=true" in plan_that_ran(df)


def test_enrichment_neither_sorts_nor_gathers_the_bestseller(spark, splitting):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    lines = [(f"O{i}", "C1", "B1", "1", "2024-01-01", "Delivered") for i in range(400)]
    df = nightly.clean_exports(builders.exports(spark, orders=lines)).orders
    try:
        per_task = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 400 and max(per_task) < 300
        assert "SortMergeJoin" not in plan_that_ran(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def test_only_bestsellers_have_copies_of_their_catalogue_rows(spark):
    lines = [(f"O{i}", "C1", f"B{i}", "1", "2024-01-01", "Delivered") for i in range(2, 2002)]
    lines += [(f"X{i}", "C1", "B1", "1", "2024-01-01", "Delivered") for i in range(10)]
    e = builders.exports(spark, orders=lines)
    priced = spark.createDataFrame([(f"B{i}", "Title") for i in range(1, 2002)], "book_id string, title string")
    dealt = enrich.dealt_books(priced, enrich.bestsellers(e.orders))
    assert {r["_book_id"]: r["count"] for r in dealt.groupBy("_book_id").count().where("count > 1").collect()} == {"B1": 16}
    assert dealt.count() == 2000 + 16


def test_date_check_does_not_broadcast_the_customers(spark, sf_small):
    exports = read_exports(spark, sf_small)
    assert "BroadcastHashJoin" not in plan(cleaning.order_date_problems(exports.customers, exports.orders))


def test_large_exports_are_shuffled_to_more_tasks(spark, sf_small, monkeypatch):
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.shuffle.partitions"
    before = spark.conf.get(number)
    lines = read_exports(spark, sf_small).orders.count()
    assert spark.conf.get(number) == before and spark.conf.get(size, None) is None  # one task can hold these
    monkeypatch.setattr(sources, "LINES_PER_TASK", lines // 20)
    try:
        read_exports(spark, sf_small)
        assert int(spark.conf.get(number)) in (20, 21) and spark.conf.get(size) == sources.TASK_SIZE
        spark.conf.set(number, "30")
        spark.conf.set(size, "1m")
        read_exports(spark, sf_small)
        assert spark.conf.get(number) == "30" and spark.conf.get(size) == "1m"
    finally:
        spark.conf.set(number, before)
        spark.conf.unset(size)


def test_reviews_of_the_bestseller_are_split(spark, sf_small, splitting):
    reviews = nightly.clean_exports(read_exports(spark, sf_small)).reviews
    assert "skew=true" in plan_that_ran(catalogue.reviewer_bias(reviews))


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_small):
    text = plan(sales.run_monthly_bestsellers(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 2


def test_order_days_are_loaded_from_lines_enriched_once(spark, sf_small, monkeypatch):
    plans, load = [], nightly.load_order_days
    monkeypatch.setattr(nightly, "load_order_days", lambda orders, *rest: (plans.append(plan(orders)), load(orders, *rest)))
    nightly.run_incremental_order_load(spark, sf_small)
    assert len(plans) == 2 and not any("Join" in text for text in plans)
