"""Data-quality reports on the raw exports: repeated and conflicting lines, shared and
malformed emails, city spellings, and a per-column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.missing import present
from shelfwise.functions.text import fold_key
from shelfwise.plans.sqltext import BASE_CTES, p
from shelfwise.sources.exports import RAW_COLUMNS, EXPORT_FILES, read_exports

ORDER_COLUMNS = list(RAW_COLUMNS["orders"])


# ---------------------------------------------------------------- repeated lines

def dedupe_order_lines(raw_orders: DataFrame) -> DataFrame:
    """One row per distinct order line (all six texts equal, nulls equal) with the
    number of times the export sent it."""
    return raw_orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def run_dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_order_lines(read_exports(spark, source_dir).orders)


DEDUPE_ORDER_LINES_SQL = """
SELECT order_id, customer_id, book_id, quantity, order_date, status, COUNT(*) AS copies
FROM book_orders GROUP BY ALL
"""


def conflicting_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids sent with different contents: number of versions, lines, and the
    distinct quantity and status texts (sorted, joined by '|', null shown empty).

    Lines are hash-partitioned on order_id once; both the per-version and the per-id
    aggregation are clustered by it, so the plan has a single shuffle.
    """
    versions = (raw_orders.repartition("order_id")
                .groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))

    def listed(c: str):
        return F.array_join(F.array_sort(F.collect_set(F.coalesce(F.col(c), F.lit("")))), "|")

    return (versions.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("_copies").alias("lines"),
                 listed("quantity").alias("quantities"),
                 listed("status").alias("statuses"))
            .where(F.col("versions") >= 2))


def run_conflicting_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_order_ids(read_exports(spark, source_dir).orders)


CONFLICTING_ORDER_IDS_SQL = """
WITH v AS (SELECT order_id, customer_id, book_id, quantity, order_date, status,
                  COUNT(*) AS copies FROM book_orders GROUP BY ALL)
SELECT order_id, COUNT(*) AS versions, SUM(copies) AS lines,
       array_to_string(list_sort(list_distinct(list(COALESCE(quantity, '')))), '|') AS quantities,
       array_to_string(list_sort(list_distinct(list(COALESCE(status, '')))), '|') AS statuses
FROM v GROUP BY order_id HAVING COUNT(*) >= 2
"""


# ---------------------------------------------------------------- emails

def _at_count(c):
    return F.length(c) - F.length(F.regexp_replace(c, "@", ""))


def duplicate_customers_by_email(raw_customers: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more customer ids."""
    keyed = (raw_customers
             .select(present("customer_id").alias("customer_id"),
                     fold_key(present("email")).alias("email_key"))
             .where(F.col("email_key").isNotNull() & (_at_count(F.col("email_key")) == 1)))
    return (keyed.groupBy("email_key")
            .agg(F.count_distinct("customer_id").alias("ids"),
                 F.array_join(F.array_sort(F.collect_set("customer_id")), ",").alias("customer_ids"))
            .where(F.col("ids") >= 2))


def run_duplicate_customers_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_customers_by_email(read_exports(spark, source_dir).customers)


DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = f"""
WITH k AS (SELECT {p('customer_id')} AS customer_id, lower(trim({p('email')})) AS email_key
           FROM shoppers)
SELECT email_key, COUNT(DISTINCT customer_id) AS ids,
       array_to_string(list_sort(list_distinct(list(customer_id))), ',') AS customer_ids
FROM k WHERE email_key IS NOT NULL
  AND length(email_key) - length(replace(email_key, '@', '')) = 1
GROUP BY email_key HAVING COUNT(DISTINCT customer_id) >= 2
"""


def email_class(email_col) -> F.Column:
    """'missing', 'valid' or 'malformed' for an email cell.

    Valid, after trimming: exactly one '@', no blank, something before the '@', and a
    '.' after it with at least one character on each side.
    """
    e = F.trim(present(email_col))
    domain = F.substring_index(e, "@", -1)
    valid = ((_at_count(e) == 1) & ~e.rlike(r"\s") & (F.instr(e, "@") > 1)
             & domain.rlike(r"^.+\..+$"))
    return F.when(e.isNull(), "missing").when(valid, "valid").otherwise("malformed")


def email_validity_audit(raw_customers: DataFrame) -> DataFrame:
    """Valid, missing and malformed emails per city over distinct customer rows."""
    rows = raw_customers.distinct().select(present("city").alias("city"),
                                           email_class(F.col("email")).alias("_c"))
    return (rows.groupBy("city")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("_c") == "valid").alias("valid"),
                 F.count_if(F.col("_c") == "missing").alias("missing"),
                 F.count_if(F.col("_c") == "malformed").alias("malformed")))


def run_email_validity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_validity_audit(read_exports(spark, source_dir).customers)


_E = f"trim({p('email')})"
EMAIL_VALIDITY_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shoppers),
c AS (SELECT {p('city')} AS city,
        CASE WHEN {_E} IS NULL THEN 'missing'
             WHEN length({_E}) - length(replace({_E}, '@', '')) = 1
              AND NOT regexp_matches({_E}, '\\s')
              AND instr({_E}, '@') > 1
              AND regexp_matches(split_part({_E}, '@', 2), '^.+\\..+$') THEN 'valid'
             ELSE 'malformed' END AS cls
      FROM d)
SELECT city, COUNT(*) AS customers, COUNT(*) FILTER (WHERE cls = 'valid') AS valid,
       COUNT(*) FILTER (WHERE cls = 'missing') AS missing,
       COUNT(*) FILTER (WHERE cls = 'malformed') AS malformed
FROM c GROUP BY city
"""


# ---------------------------------------------------------------- cities

def city_normalization(raw_customers: DataFrame) -> DataFrame:
    """Map every raw city text to one canonical spelling per trimmed, lower-cased key.

    The canonical name is the trimmed text most frequent among rows with that key
    (ties to the smallest). Accents are kept, so differently accented names stay apart.
    """
    raw = (raw_customers.select(present("city").alias("raw_city"))
           .where(F.col("raw_city").isNotNull())
           .groupBy("raw_city").agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("city_key", fold_key("raw_city")))
    spellings = (raw.groupBy("city_key", F.trim("raw_city").alias("canonical"))
                 .agg(F.sum("rows").alias("_n")))
    w = Window.partitionBy("city_key").orderBy(F.col("_n").desc(), F.col("canonical").asc())
    best = (spellings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("city_key", "canonical"))
    return raw.join(best, "city_key").select("raw_city", "city_key", "canonical",
                                             F.col("rows").cast("bigint").alias("rows"))


def run_city_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_normalization(read_exports(spark, source_dir).customers)


CITY_NORMALIZATION_SQL = f"""
WITH raw AS (SELECT {p('city')} AS raw_city, COUNT(*) AS rows FROM shoppers
             WHERE {p('city')} IS NOT NULL GROUP BY 1),
keyed AS (SELECT *, lower(trim(raw_city)) AS city_key FROM raw),
sp AS (SELECT city_key, trim(raw_city) AS canonical, SUM(rows) AS n FROM keyed GROUP BY 1, 2),
best AS (SELECT city_key, canonical FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY city_key ORDER BY n DESC, canonical) AS r
           FROM sp) WHERE r = 1)
SELECT k.raw_city, k.city_key, b.canonical, k.rows
FROM keyed k JOIN best b ON b.city_key = k.city_key
"""


# ---------------------------------------------------------------- column profile

def column_profile(exports: dict[str, DataFrame]) -> DataFrame:
    """Fill, distinct values and text lengths for every column of every export.

    Each export is unpivoted into (column_name, value) rows and profiled by one
    aggregation; the distinct counts are exact.
    """
    parts = []
    for table, df in exports.items():
        cols = RAW_COLUMNS[table]
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(df.select(F.lit(EXPORT_FILES[table]).alias("table_name"),
                               F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")))
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    v = present("value")
    return (long.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(v.isNull()).alias("missing"),
                 F.count_distinct(v).alias("distinct_values"),
                 F.min(F.char_length(v)).alias("min_length"),
                 F.max(F.char_length(v)).alias("max_length")))


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_exports(spark, source_dir).as_dict())


def _profile_sql() -> str:
    parts = []
    for table, cols in RAW_COLUMNS.items():
        name = EXPORT_FILES[table]
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
                f"COUNT(*) FILTER (WHERE {p(c)} IS NULL) AS missing, "
                f"COUNT(DISTINCT {p(c)}) AS distinct_values, "
                f"CAST(MIN(length({p(c)})) AS INTEGER) AS min_length, "
                f"CAST(MAX(length({p(c)})) AS INTEGER) AS max_length FROM {name}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


# ---------------------------------------------------------------- genres

def genre_key(c) -> F.Column:
    """Genre text folded for matching: trimmed, lower-cased, letters and digits only,
    so 'Self Help', 'self-help' and 'Self-Help ' share one key."""
    return F.regexp_replace(fold_key(c), r"[^\p{L}\p{N}]", "")


def genre_normalization(raw_books: DataFrame) -> DataFrame:
    """Map raw genre spellings to one canonical genre per folded key.

    canonical is the trimmed spelling found on most catalogue rows with that key (ties
    to the smallest text); rows counts catalogue rows with the raw spelling.
    """
    raw = (raw_books.select(present("genre").alias("raw_genre"))
           .where(F.col("raw_genre").isNotNull())
           .groupBy("raw_genre").agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("genre_key", genre_key("raw_genre")))
    spellings = (raw.groupBy("genre_key", F.trim("raw_genre").alias("canonical"))
                 .agg(F.sum("rows").alias("_n")))
    w = Window.partitionBy("genre_key").orderBy(F.col("_n").desc(), F.col("canonical").asc())
    best = (spellings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("genre_key", "canonical"))
    return raw.join(best, "genre_key").select("raw_genre", "genre_key", "canonical",
                                              F.col("rows").cast("bigint").alias("rows"))


def run_genre_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return genre_normalization(read_exports(spark, source_dir).books)


GENRE_NORMALIZATION_SQL = rf"""
WITH raw AS (SELECT {p('genre')} AS raw_genre, COUNT(*) AS rows FROM books
             WHERE {p('genre')} IS NOT NULL GROUP BY 1),
keyed AS (SELECT *, regexp_replace(lower(trim(raw_genre)), '[^\p{{L}}\p{{N}}]', '', 'g') AS genre_key
          FROM raw),
sp AS (SELECT genre_key, trim(raw_genre) AS canonical, SUM(rows) AS n FROM keyed GROUP BY 1, 2),
best AS (SELECT genre_key, canonical FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY genre_key ORDER BY n DESC, canonical) AS r
           FROM sp) WHERE r = 1)
SELECT k.raw_genre, k.genre_key, b.canonical, k.rows
FROM keyed k JOIN best b ON b.genre_key = k.genre_key
"""


# ---------------------------------------------------------------- canonical cities

def canonical_city_breakdown(enriched: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """city_breakdown over canonical city names: distinct buyers and revenue per city
    once case and blank variants of its name are merged (missing city is one group).

    The spelling map has one row per distinct raw city text and is joined to the
    per-customer revenue, which is itself reduced before the join.
    """
    mapping = city_normalization(raw_customers).select("raw_city", "canonical")
    customers = raw_customers.select(present("customer_id").alias("customer_id"),
                                     present("city").alias("raw_city"))
    per_customer = enriched.groupBy("customer_id").agg(F.sum("revenue").alias("_rev"))
    return (customers.join(per_customer, "customer_id")
            .join(mapping, "raw_city", "left")
            .groupBy(F.col("canonical").alias("city"))
            .agg(F.count_distinct("customer_id").alias("unique_customers"),
                 F.sum("_rev").cast("double").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_first()))


def run_canonical_city_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans.nightly import cleaned
    exports, t = cleaned(spark, source_dir)
    return canonical_city_breakdown(t.orders, exports.customers)


CANONICAL_CITY_BREAKDOWN_SQL = BASE_CTES + f""",
raw AS (SELECT {p('city')} AS raw_city, COUNT(*) AS rows FROM shoppers
        WHERE {p('city')} IS NOT NULL GROUP BY 1),
sp AS (SELECT lower(trim(raw_city)) AS city_key, trim(raw_city) AS canonical, SUM(rows) AS n
       FROM raw GROUP BY 1, 2),
best AS (SELECT city_key, canonical FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY city_key ORDER BY n DESC, canonical) AS r
           FROM sp) WHERE r = 1),
m AS (SELECT r.raw_city, b.canonical FROM raw r JOIN best b ON b.city_key = lower(trim(r.raw_city)))
SELECT m.canonical AS city, COUNT(DISTINCT e.customer_id) AS unique_customers,
       CAST(SUM(e.revenue) AS DOUBLE) AS total_revenue
FROM clean_customers c JOIN enriched e ON c.customer_id = e.customer_id
LEFT JOIN m ON m.raw_city = c.city
GROUP BY m.canonical
ORDER BY SUM(e.revenue) DESC NULLS LAST, m.canonical ASC NULLS FIRST
"""
