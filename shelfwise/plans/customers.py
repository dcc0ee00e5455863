"""Customer analytics over the enriched order lines.

Plans aggregate to one row per customer (or per customer and day) before any window
or join, so a customer who places a large share of all lines costs one partial
aggregate per task, and every window runs over one customer's order days at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.casts import cents_to_double, line_cents
from shelfwise.functions.missing import present
from shelfwise.functions.text import fold_key
from shelfwise.operators.ranking import ntile_from_position, with_group_position
from shelfwise.plans.nightly import cleaned
from shelfwise.plans.sqltext import BASE_CTES, p
from shelfwise.sources.exports import read_exports

DELIVERED = "Delivered"


def _dated(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("order_date").isNotNull())


def _signups(customers: DataFrame) -> DataFrame:
    """One row per customer id with its parsed signup date (copies agree)."""
    return customers.groupBy("customer_id").agg(F.max("signup_date").alias("signup_date"))


# ---------------------------------------------------------------- first order

def customer_first_order(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order day per buying customer and days from sign-up to first buy."""
    per = (_dated(enriched).groupBy("customer_id")
           .agg(F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"),
                F.count_distinct("order_date").alias("order_days")))
    return (per.join(_signups(customers), "customer_id", "left")
            .select("customer_id", "signup_date", "first_order", "last_order", "order_days",
                    F.datediff("first_order", "signup_date").alias("days_to_first")))


def run_customer_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_first_order(t.orders, t.customers)


CUSTOMER_FIRST_ORDER_SQL = BASE_CTES + """,
signups AS (SELECT customer_id, MAX(signup_date) AS signup_date
            FROM clean_customers GROUP BY customer_id)
SELECT e.customer_id, s.signup_date, MIN(e.order_date) AS first_order,
       MAX(e.order_date) AS last_order, COUNT(DISTINCT e.order_date) AS order_days,
       CAST(date_diff('day', s.signup_date, MIN(e.order_date)) AS INTEGER) AS days_to_first
FROM enriched e LEFT JOIN signups s ON s.customer_id = e.customer_id
WHERE e.order_date IS NOT NULL
GROUP BY e.customer_id, s.signup_date
"""


# ---------------------------------------------------------------- cohort retention

def signup_cohort_retention(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each sign-up month's customers active in each month after (or before)."""
    cohorts = (customers.where(F.col("signup_date").isNotNull())
               .select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
               .distinct())
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (_dated(enriched)
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    months_since = ((F.year("month") - F.year("cohort")) * 12
                    + F.month("month") - F.month("cohort")).cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort")
            .select("cohort", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def run_signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return signup_cohort_retention(t.orders, t.customers)


SIGNUP_COHORT_RETENTION_SQL = BASE_CTES + """,
cohorts AS (SELECT DISTINCT customer_id, date_trunc('month', signup_date)::DATE AS cohort
            FROM clean_customers WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort),
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM enriched WHERE order_date IS NOT NULL)
SELECT c.cohort,
       CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER)
         AS months_since,
       s.cohort_size, COUNT(*) AS active, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c ON c.customer_id = a.customer_id
JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since, s.cohort_size
"""


# ---------------------------------------------------------------- repeat purchase

def repeat_purchase_rate(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per city: buyers, buyers who came back on another day, and their share."""
    days = (_dated(enriched).groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("_days")))
    cities = customers.select("customer_id", "city").distinct()
    return (days.join(cities, "customer_id")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_days") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def run_repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return repeat_purchase_rate(t.orders, t.customers)


REPEAT_PURCHASE_RATE_SQL = BASE_CTES + """,
days AS (SELECT customer_id, COUNT(DISTINCT order_date) AS n FROM enriched
         WHERE order_date IS NOT NULL GROUP BY customer_id),
cities AS (SELECT DISTINCT customer_id, city FROM clean_customers)
SELECT c.city, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE d.n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE d.n >= 2)) / COUNT(*) AS repeat_rate
FROM days d JOIN cities c ON c.customer_id = d.customer_id
GROUP BY c.city
"""


# ---------------------------------------------------------------- RFM

def customer_rfm(enriched: DataFrame, quantiles: int = 5) -> DataFrame:
    """Recency, frequency and spend on delivered lines, each scored 1..``quantiles``.

    Scores cut the customers into equal groups (sizes differ by at most one, larger
    groups first) along each measure's order, ties by customer_id. The three orders are
    stacked as (measure, sort value) rows and numbered in one distributed pass
    (``with_group_position``), so no single task sees every customer.
    """
    lines = _dated(enriched).where(F.col("status") == DELIVERED)
    ref = lines.agg(F.max("order_date").alias("_ref"))
    per = (lines.groupBy("customer_id")
           .agg(F.max("order_date").alias("_last"),
                F.count_distinct("order_id").alias("frequency"),
                F.coalesce(F.sum("revenue"), F.lit(0)).alias("_money")))
    base = (per.crossJoin(F.broadcast(ref))  # one-row table
            .select("customer_id",
                    F.datediff("_ref", "_last").alias("recency_days"),
                    "frequency", "_money")).checkpoint(eager=True)
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    # Most recent is best, so recency is ranked by descending days (ascending -days).
    stacked = base.select("customer_id", F.explode(F.array(
        F.struct(F.lit("r").alias("m"), (-F.col("recency_days")).cast("decimal(38,2)").alias("v")),
        F.struct(F.lit("f").alias("m"), F.col("frequency").cast("decimal(38,2)").alias("v")),
        F.struct(F.lit("m").alias("m"), F.col("_money").cast("decimal(38,2)").alias("v")),
    )).alias("_s")).select("customer_id", F.col("_s.m").alias("measure"), F.col("_s.v").alias("v"))
    placed = with_group_position(stacked, ["measure"], [F.col("v").asc(), F.col("customer_id").asc()],
                                 "_p")
    scores = (placed.crossJoin(F.broadcast(total))  # one-row table
              .withColumn("_score", ntile_from_position(F.col("_p"), F.col("_total"), quantiles))
              .groupBy("customer_id")
              .agg(*[F.max(F.when(F.col("measure") == m, F.col("_score"))).alias(f"{m}_score")
                     for m in ("r", "f", "m")]))
    return (base.join(scores, "customer_id")
            .select("customer_id", "recency_days", "frequency",
                    F.col("_money").cast("double").alias("monetary"),
                    "r_score", "f_score", "m_score"))


def run_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_rfm(t.orders)


CUSTOMER_RFM_SQL = BASE_CTES + """,
lines AS (SELECT * FROM enriched WHERE status = 'Delivered' AND order_date IS NOT NULL),
per AS (
  SELECT customer_id,
         CAST(date_diff('day', MAX(order_date), (SELECT MAX(order_date) FROM lines)) AS INTEGER)
           AS recency_days,
         COUNT(DISTINCT order_id) AS frequency, COALESCE(SUM(revenue), 0) AS money
  FROM lines GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, CAST(money AS DOUBLE) AS monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY money ASC, customer_id) AS INTEGER) AS m_score
FROM per
"""


# ---------------------------------------------------------------- lifetime value

def customer_lifetime_value(enriched: DataFrame) -> DataFrame:
    """Net spend per customer: delivered minus returned revenue, with line counts.

    Status is compared trimmed and ignoring case; null revenue counts as 0.
    """
    st = fold_key("status")
    rev = F.coalesce(line_cents("quantity", "price"), F.lit(0))

    def total(status: str):
        return F.coalesce(F.sum(F.when(st == status, rev)), F.lit(0))

    per = (enriched.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                total("delivered").alias("_d"), total("returned").alias("_r"),
                F.count_if(st == "cancelled").alias("cancelled_lines")))
    return per.select("customer_id", "lines",
                      cents_to_double("_d").alias("delivered"),
                      cents_to_double("_r").alias("returned"),
                      "cancelled_lines",
                      cents_to_double(F.col("_d") - F.col("_r")).alias("net"))


def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_lifetime_value(t.orders)


CUSTOMER_LIFETIME_VALUE_SQL = BASE_CTES + """,
per AS (
  SELECT customer_id, COUNT(*) AS lines,
    COALESCE(SUM(CASE WHEN lower(trim(status)) = 'delivered' THEN COALESCE(revenue, 0) END), 0) AS d,
    COALESCE(SUM(CASE WHEN lower(trim(status)) = 'returned' THEN COALESCE(revenue, 0) END), 0) AS r,
    COUNT(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled_lines
  FROM enriched GROUP BY customer_id)
SELECT customer_id, lines, CAST(d AS DOUBLE) AS delivered, CAST(r AS DOUBLE) AS returned,
       cancelled_lines, CAST(d - r AS DOUBLE) AS net
FROM per
"""


# ---------------------------------------------------------------- running spend

def customer_running_spend(enriched: DataFrame) -> DataFrame:
    """Cumulative spend per customer by order day, with the day's ordinal."""
    days = (_dated(enriched).groupBy("customer_id", "order_date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("_day")))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return days.select(
        "customer_id", "order_date",
        F.row_number().over(w).alias("day_number"),
        F.col("_day").cast("double").alias("day_revenue"),
        F.sum("_day").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
        .alias("cumulative"))


def run_customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_running_spend(t.orders)


CUSTOMER_RUNNING_SPEND_SQL = BASE_CTES + """,
days AS (SELECT customer_id, order_date, COALESCE(SUM(revenue), 0) AS day_rev
         FROM enriched WHERE order_date IS NOT NULL GROUP BY customer_id, order_date)
SELECT customer_id, order_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS day_number,
       CAST(day_rev AS DOUBLE) AS day_revenue,
       CAST(SUM(day_rev) OVER (PARTITION BY customer_id ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative
FROM days
"""


# ---------------------------------------------------------------- order gaps

def customer_order_gaps(enriched: DataFrame) -> DataFrame:
    """Days between consecutive order days, per customer with two or more order days."""
    days = _dated(enriched).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
            .where(F.col("_gap").isNotNull()))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.avg("_gap").alias("mean_gap_days"),
                 F.max("_gap").alias("max_gap_days"),
                 F.max_by("_gap", "order_date").alias("last_gap_days")))


def run_customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_order_gaps(t.orders)


CUSTOMER_ORDER_GAPS_SQL = BASE_CTES + """,
days AS (SELECT DISTINCT customer_id, order_date FROM enriched WHERE order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                CAST(date_diff('day', LAG(order_date) OVER (PARTITION BY customer_id
                     ORDER BY order_date), order_date) AS INTEGER) AS gap
         FROM days)
SELECT customer_id, COUNT(*) AS gaps, AVG(gap) AS mean_gap_days,
       MAX(gap) AS max_gap_days, arg_max(gap, order_date) AS last_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id
"""


# ---------------------------------------------------------------- inactive

def inactive_customers(enriched: DataFrame, window_days: int = 90) -> DataFrame:
    """Customers whose last order day is more than ``window_days`` before the latest
    order day in the data."""
    ref = _dated(enriched).agg(F.max("order_date").alias("_ref"))
    per = (enriched.groupBy("customer_id")
           .agg(F.max("order_date").alias("last_order"),
                F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev")))
    return (per.crossJoin(F.broadcast(ref))  # one-row table
            .withColumn("days_inactive", F.datediff("_ref", "last_order"))
            .where(F.col("days_inactive") > window_days)
            .select("customer_id", "last_order", "days_inactive",
                    F.col("_rev").cast("double").alias("lifetime_revenue")))


def run_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return inactive_customers(t.orders)


INACTIVE_CUSTOMERS_SQL = BASE_CTES + """,
per AS (SELECT customer_id, MAX(order_date) AS last_order, COALESCE(SUM(revenue), 0) AS rev
        FROM enriched GROUP BY customer_id)
SELECT customer_id, last_order,
       CAST(date_diff('day', last_order, (SELECT MAX(order_date) FROM enriched)) AS INTEGER)
         AS days_inactive,
       CAST(rev AS DOUBLE) AS lifetime_revenue
FROM per
WHERE date_diff('day', last_order, (SELECT MAX(order_date) FROM enriched)) > 90
"""


# ---------------------------------------------------------------- without orders

def customers_without_orders(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Registered customers no order line names (any status, book or date)."""
    buyers = raw_orders.select(present("customer_id").alias("customer_id")) \
        .where(F.col("customer_id").isNotNull()).distinct()
    customers = raw_customers.select(
        *[present(c).alias(c) for c in ("customer_id", "name", "email", "city")]).distinct()
    return customers.join(buyers, "customer_id", "left_anti")


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    e = read_exports(spark, source_dir)
    return customers_without_orders(e.customers, e.orders)


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT DISTINCT {p('customer_id')} AS customer_id, {p('name')} AS name,
       {p('email')} AS email, {p('city')} AS city
FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM book_orders o
                  WHERE {p('o.customer_id')} = {p('s.customer_id')})
"""


# ---------------------------------------------------------------- genre affinity

def customer_genre_affinity(enriched: DataFrame) -> DataFrame:
    """Each customer's top genre by revenue, its share, and how many genres they buy."""
    per = (enriched.where(F.col("genre").isNotNull() & F.col("revenue").isNotNull())
           .groupBy("customer_id", "genre").agg(F.sum("revenue").alias("_rev")))
    w = Window.partitionBy("customer_id").orderBy(F.col("_rev").desc(), F.col("genre").asc())
    ranked = per.withColumn("_rank", F.row_number().over(w))
    return (ranked.groupBy("customer_id")
            .agg(F.max(F.when(F.col("_rank") == 1, F.col("genre"))).alias("top_genre"),
                 F.max(F.when(F.col("_rank") == 1, F.col("_rev"))).alias("_top"),
                 F.count(F.lit(1)).alias("genres"),
                 F.sum("_rev").alias("_total"))
            .where(F.col("_total") > 0)
            .select("customer_id", "top_genre",
                    (F.col("_top").cast("double") / F.col("_total").cast("double")).alias("top_share"),
                    "genres", F.col("_total").cast("double").alias("total_revenue")))


def run_customer_genre_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = cleaned(spark, source_dir)
    return customer_genre_affinity(t.orders)


CUSTOMER_GENRE_AFFINITY_SQL = BASE_CTES + """,
per AS (SELECT customer_id, genre, SUM(revenue) AS rev FROM enriched
        WHERE genre IS NOT NULL AND revenue IS NOT NULL GROUP BY customer_id, genre),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rev DESC, genre) AS rk
           FROM per)
SELECT customer_id, MAX(genre) FILTER (WHERE rk = 1) AS top_genre,
       CAST(MAX(rev) FILTER (WHERE rk = 1) AS DOUBLE) / CAST(SUM(rev) AS DOUBLE) AS top_share,
       COUNT(*) AS genres, CAST(SUM(rev) AS DOUBLE) AS total_revenue
FROM ranked GROUP BY customer_id HAVING SUM(rev) > 0
"""
