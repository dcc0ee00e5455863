"""The customer change feed: upserts, deletes and new sign-ups.

The customer table is kept as a merge state that also remembers deletions
(tombstones) and the (updated_at, update_id) of the change behind every row. Merging
takes, per customer, the change with the greatest (updated_at, update_id), so an older
change that arrives late never overwrites a newer one or revives a deleted customer,
and batches can be applied in any order or grouping with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.functions.missing import present
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_export, read_feed
from shelfwise.sources.workspace import new_run_dir

CUSTOMER_COLUMNS = ("customer_id", "name", "email", "city", "signup_date", "updated_at")
UPDATE_COLUMNS = ("update_id", "customer_id", "name", "email", "city", "op", "updated_at")
_FIELDS = ("op", "name", "email", "city", "updated_at", "update_id")


def base_state(raw_customers: DataFrame) -> DataFrame:
    """The customer export as merge state: one row per customer, no change applied.

    Name, email and city stay as exported, whatever they hold.
    """
    rows = raw_customers.distinct().select(
        present("customer_id").alias("customer_id"), "name", "email", "city",
        strict_date("signup_date", "customers.signup_date").alias("signup_date"))
    return (rows.groupBy("customer_id")
            .agg(F.max(F.struct(F.lit(None).cast("timestamp").alias("updated_at"),
                                F.lit(None).cast("bigint").alias("update_id"),
                                F.lit("B").alias("op"), "name", "email", "city")).alias("last"),
                 F.max("signup_date").alias("signup_date")))


def change_state(updates: DataFrame) -> DataFrame:
    """A batch of changes reduced to its last change per customer."""
    return (updates.groupBy("customer_id")
            .agg(F.max(F.struct("updated_at", "update_id", "op", "name", "email", "city"))
                 .alias("last"),
                 F.lit(None).cast("date").alias("signup_date")))


def merge_customers(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch (as ``change_state``) into the customer merge state.

    Struct ordering puts a base row (null time) below every change and orders changes
    by (updated_at, update_id); the sign-up date only ever comes from the base row.
    """
    return (state.unionByName(changes).groupBy("customer_id")
            .agg(F.max("last").alias("last"), F.max("signup_date").alias("signup_date")))


def customers_view(state: DataFrame) -> DataFrame:
    """The visible customer table: deleted customers left out."""
    return (state.where(F.col("last.op") != "D")
            .select("customer_id", F.col("last.name").alias("name"),
                    F.col("last.email").alias("email"), F.col("last.city").alias("city"),
                    "signup_date", F.col("last.updated_at").alias("updated_at")))


def shopper_upsert(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    return customers_view(merge_customers(base_state(raw_customers), change_state(updates)))


def upsert_customers(spark: SparkSession, updates: DataFrame, table: str,
                     raw_customers: DataFrame | None = None) -> None:
    """Merge a batch of changes into the stored customer table at ``table``.

    The first merge starts from ``raw_customers``. Only the hash buckets of the
    customers in the batch are rewritten; the merge keeps the newest change per
    customer, so replaying or reordering batches gives the same table.
    """
    def merge(existing, batch):
        state = base_state(raw_customers) if existing is None else existing
        return merge_customers(state, change_state(batch))

    if raw_customers is None and not warehouse.table_exists(spark, table):
        raise ValueError("the first merge needs the customer export as its base")
    warehouse.merge_into_buckets(spark, table, updates, "customer_id", merge)


def stored_customers(spark: SparkSession, table: str) -> DataFrame:
    return customers_view(warehouse.read_buckets(spark, table))


def run_shopper_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    table = new_run_dir(spark, "customers")
    upsert_customers(spark, read_feed(spark, source_dir, "shopper_updates"), table,
                     read_export(spark, source_dir, "customers"))
    return stored_customers(spark, table)


_TOKENS = "('', 'N/A', 'NA', 'null', 'NULL', 'n/a', 'NaN', 'None')"


def _p(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


LAST_CHANGE_CTES = """upd AS (SELECT DISTINCT * FROM shopper_updates),
last AS (SELECT customer_id, op, name, email, city, updated_at FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                        ORDER BY updated_at DESC, update_id DESC) AS r
           FROM upd) WHERE r = 1)"""

_BASE_SQL = f"""base AS (
  SELECT DISTINCT {_p('customer_id')} AS customer_id, name, email, city,
         CAST(TRY_STRPTIME({_p('signup_date')}, '%Y-%m-%d') AS DATE) AS signup_date
  FROM shoppers),
{LAST_CHANGE_CTES}"""

SHOPPER_UPSERT_SQL = "WITH " + _BASE_SQL + """
SELECT COALESCE(l.customer_id, b.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NULL THEN b.name ELSE l.name END AS name,
       CASE WHEN l.customer_id IS NULL THEN b.email ELSE l.email END AS email,
       CASE WHEN l.customer_id IS NULL THEN b.city ELSE l.city END AS city,
       b.signup_date, l.updated_at
FROM base b FULL OUTER JOIN last l ON l.customer_id = b.customer_id
WHERE l.op IS NULL OR l.op <> 'D'
"""


# ---------------------------------------------------------------- history

def shopper_history(raw_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer's name, email and city with its validity span.

    The base row is a version valid from null; each change (in updated_at, update_id
    order) ends the open version at its time, and an upsert starts a new one.
    """
    base = (raw_customers.distinct()
            .select(present("customer_id").alias("customer_id"),
                    F.lit("U").alias("op"), "name", "email", "city",
                    F.lit(None).cast("timestamp").alias("updated_at"),
                    F.lit(None).cast("bigint").alias("update_id"),
                    F.lit(0).alias("_is_base")))
    changes = (updates.dropDuplicates(["update_id"])
               .select("customer_id", "op", "name", "email", "city", "updated_at", "update_id",
                       F.lit(1).alias("_is_base")))
    steps = base.unionByName(changes)
    w = Window.partitionBy("customer_id").orderBy(
        F.col("_is_base"), F.col("updated_at"), F.col("update_id"))
    with_end = steps.withColumn("valid_to", F.lead("updated_at").over(w))
    versions = with_end.where(F.col("op") == "U")
    vw = Window.partitionBy("customer_id").orderBy(
        F.col("_is_base"), F.col("updated_at"), F.col("update_id"))
    return versions.select(
        "customer_id", F.row_number().over(vw).cast("int").alias("version"),
        "name", "email", "city", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def merge_history(spark: SparkSession, table: str, raw_customers: DataFrame,
                  updates: DataFrame) -> int:
    """Merge a batch of changes into the stored history at ``table``.

    Next to the versions the table keeps the log of distinct changes (a late change
    can depend on earlier ones that ended no version, such as a second delete). A merge
    adds the batch to the log and recomputes the versions of the customers the batch
    touches; every other customer's versions are carried over unchanged. Returns the
    version written.
    """
    log_table, hist_table = f"{table}/log", f"{table}/versions"
    current = warehouse.latest_version(spark, hist_table)
    batch = updates.select(*UPDATE_COLUMNS)
    if current is None:
        log = batch.dropDuplicates(["update_id"])
        history = shopper_history(raw_customers, log)
        version = 1
    else:
        old_log = warehouse.read_version(spark, log_table, current)
        log = old_log.unionByName(batch).dropDuplicates(["update_id"])
        touched = batch.select("customer_id").distinct()
        base = raw_customers.join(touched, present(raw_customers["customer_id"])
                                  == touched["customer_id"], "left_semi")
        redone = shopper_history(base, log.join(touched, "customer_id", "left_semi"))
        kept = warehouse.read_version(spark, hist_table, current).join(touched, "customer_id",
                                                                       "left_anti")
        history = kept.unionByName(redone)
        version = current + 1
    warehouse.write_version(log, log_table, version)
    warehouse.write_version(history, hist_table, version)
    return version


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    hist_table = f"{table}/versions"
    return warehouse.read_version(spark, hist_table, warehouse.latest_version(spark, hist_table))


def run_shopper_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into a stored history table and return the stored rows."""
    table = new_run_dir(spark, "customer-history")
    merge_history(spark, table, read_export(spark, source_dir, "customers"),
                  read_feed(spark, source_dir, "shopper_updates"))
    return stored_history(spark, table)


SHOPPER_HISTORY_SQL = f"""
WITH steps AS (
  SELECT DISTINCT {_p('customer_id')} AS customer_id, 'U' AS op, name, email, city,
         CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS BIGINT) AS update_id, 0 AS is_base
  FROM shoppers
  UNION ALL
  SELECT DISTINCT customer_id, op, name, email, city, updated_at, update_id, 1 FROM shopper_updates),
ends AS (SELECT *, LEAD(updated_at) OVER (PARTITION BY customer_id
                   ORDER BY is_base, updated_at, update_id) AS valid_to FROM steps)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY is_base, updated_at, update_id)
            AS INTEGER) AS version,
       name, email, city, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ends WHERE op = 'U'
"""
