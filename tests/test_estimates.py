"""Estimates stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from shelfwise.plans import estimates, reports
from shelfwise.plans.nightly import cleaned
from shelfwise.sources.exports import read_export


def test_distinct_buyers_within_five_percent(spark, sf_mid):
    _, t = cleaned(spark, sf_mid)
    exact = {r["city"]: r["unique_customers"]
             for r in reports.city_breakdown(t.orders, t.customers).collect()}
    est = {r["city"]: r["buyers_est"]
           for r in estimates.approx_distinct_buyers_by_city(t.orders, t.customers).collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(est[city] - n) <= max(1, 0.05 * n)


def test_quantiles_are_values_with_rank_in_bound(spark, sf_mid):
    _, t = cleaned(spark, sf_mid)
    values = {}
    for r in t.orders.where(F.col("revenue").isNotNull()).select("genre", "revenue").collect():
        values.setdefault(r["genre"], []).append(float(r["revenue"]))
    for r in estimates.approx_order_value_quantiles(t.orders).collect():
        vals = sorted(values[r["genre"]])
        n = len(vals)
        assert r["n"] == n and r["value_est"] in vals
        below = sum(v < r["value_est"] for v in vals)
        upto = sum(v <= r["value_est"] for v in vals)
        target = r["p"] * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_top_books_bounds(spark, sf_mid):
    _, t = cleaned(spark, sf_mid)
    exact = {r["book_id"]: r["c"] for r in
             t.orders.groupBy("book_id").agg(F.sum("quantity").alias("c")).collect()
             if r["c"] is not None}
    total = sum(exact.values())
    got = {r["book_id"]: r["copies_est"] for r in estimates.approx_top_books(t.orders).collect()}
    must = {b for b, c in exact.items() if c >= 0.001 * total}
    assert must <= got.keys()
    for b, c in got.items():
        assert exact[b] >= 0.001 * total / 2 and abs(c - exact[b]) <= 0.001 * total / 2


def test_sample_fraction_per_stratum_and_repeatable(spark, sf_mid):
    orders = read_export(spark, sf_mid, "orders")
    s1 = estimates.run_stratified_order_sample(spark, sf_mid)
    s2 = estimates.run_stratified_order_sample(spark, sf_mid)
    a = sorted(tuple(r) for r in s1.collect())
    assert a == sorted(tuple(r) for r in s2.collect())
    sizes = {r["status"]: r["count"] for r in orders.groupBy("status").count().collect()}
    kept = {r["status"]: r["count"] for r in s1.groupBy("status").count().collect()}
    for status, n in sizes.items():
        k = kept.get(status, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    # a sub-multiset of the export
    assert s1.exceptAll(orders).count() == 0
