"""Approximate answers for very large order volumes, and audit samples.

Each estimate states its bound: HyperLogLog++ distinct counts with a 1% standard
error, quantiles from Spark's approximate percentile with rank error 1/10000, and a
heavy-hitter list whose per-book totals are exact partial aggregates (the catalogue is
small next to the order lines, so one pass with map-side combining is already cheap).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.nightly import cleaned
from shelfwise.sources.exports import RAW_COLUMNS, read_export

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers_by_city(enriched: DataFrame, customers: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per city (HyperLogLog++, ``rsd`` std error).

    Lines are first reduced to their buyers (combined map-side, so the shuffle carries
    at most one row per buyer and task), then matched to the customers' cities; the
    per-city sketches are merged from partial sketches.
    """
    buyers = enriched.select("customer_id").distinct()
    return (customers.select("customer_id", "city").join(buyers, "customer_id")
            .groupBy("city")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers_est")))


def run_approx_distinct_buyers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return approx_distinct_buyers_by_city(t.orders, t.customers)


def approx_order_value_quantiles(enriched: DataFrame, probabilities=QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per genre and probability p: an actual line value whose rank is within
    n/``accuracy`` of p*n, and the exact n."""
    values = enriched.where(F.col("revenue").isNotNull()) \
        .select("genre", F.col("revenue").cast("double").alias("v"))
    per = (values.groupBy("genre")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("v", list(probabilities), accuracy).alias("_q")))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (per.select("genre", "n", F.arrays_zip(probs.alias("p"), F.col("_q").alias("value_est"))
                       .alias("_z"))
            .select("genre", F.explode("_z").alias("_e"), "n")
            .select("genre", F.col("_e.p").alias("p"), "n", F.col("_e.value_est").alias("value_est")))


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(cleaned(spark, source_dir)[1].orders)


def approx_top_books(enriched: DataFrame, share: float = 0.001) -> DataFrame:
    """Books selling at least ``share`` of all copies.

    Copies per book are summed with map-side partial aggregation (one pass over the
    lines, shuffling at most one partial row per book and task); the cut-off is then
    applied to that catalogue-sized table, so the reported counts carry no error.
    """
    per = (enriched.groupBy("book_id").agg(F.sum("quantity").alias("copies_est"))
           .where(F.col("copies_est").isNotNull()))
    total = per.agg(F.sum("copies_est").alias("_t"))
    return (per.crossJoin(F.broadcast(total))  # one-row table
            .where(F.col("copies_est") >= F.lit(share) * F.col("_t"))
            .select("book_id", "copies_est"))


def run_approx_top_books(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_books(cleaned(spark, source_dir)[1].orders)


def stratified_sample(df: DataFrame, stratum: str, fraction: float | Mapping[str, float],
                      seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    A row's draw is a hash of the seed, its content and, for repeated rows, the number of
    the copy, so the same seed and rows give the same sample however they are stored.

    ``fraction`` is one probability for every stratum or a mapping from stratum value to
    probability (strata not named get 0).
    """
    if isinstance(fraction, Mapping):
        lookup = F.create_map(*[x for k, v in fraction.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(F.element_at(lookup, F.col(stratum)), F.lit(0.0))
    else:
        p = F.lit(float(fraction))
    copies = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *df.columns), 11) / float(1 << 53)
    return copies.where(draw < p).select(*df.columns)


def run_stratified_order_sample(spark: SparkSession, source_dir: str,
                                fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    orders = read_export(spark, source_dir, "orders")
    return stratified_sample(orders, "status", fraction, seed).select(*RAW_COLUMNS["orders"])
