"""The four nightly exports and the two change feeds.

The exports keep every field as the text of its cell. They are read by column name
(order in the file does not matter and extra columns are ignored), and nothing is typed
here: the cleaning rules decide what each text means.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table name in this library -> name of the export it is read from.
EXPORT_FILES: dict[str, str] = {
    "customers": "shoppers",
    "books": "books",
    "orders": "book_orders",
    "reviews": "book_reviews",
}

# Columns of each export, in table order; all are text.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "name", "email", "city", "signup_date"),
    "books": ("book_id", "title", "author", "genre", "price", "pages"),
    "orders": ("order_id", "customer_id", "book_id", "quantity", "order_date", "status"),
    "reviews": ("review_id", "customer_id", "book_id", "rating", "review_date"),
}

# Order lines that one task of a shuffle should get, tasks beyond which only the session's own setting
# goes, and the shuffled size up to which adaptive execution joins small partitions.
LINES_PER_TASK = 500_000
MOST_TASKS = 10_000
TASK_SIZE = "16m"


def export_path(location: str, export_name: str, fmt: str = "parquet",
                template: str | None = None) -> str:
    """Where an export lives: ``{location}/{template}`` with ``{name}`` and ``{fmt}`` filled in."""
    template = template or "{name}.{fmt}"
    return f"{location.rstrip('/')}/" + template.format(name=export_name, fmt=fmt)


def read_export(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
                template: str | None = None) -> DataFrame:
    """Read one export as text columns bound by name. A missing export raises."""
    path = export_path(location, EXPORT_FILES[table], fmt, template)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        from shelfwise.sources.csv import read_csv_text
        df = read_csv_text(spark, path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


@dataclass(frozen=True)
class Exports:
    """The four raw exports of one nightly delivery."""

    customers: DataFrame
    books: DataFrame
    orders: DataFrame
    reviews: DataFrame
    locations: tuple[str, ...] = ()

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "books": self.books,
                "orders": self.orders, "reviews": self.reviews}


def fit_shuffles(orders: DataFrame) -> None:
    """Let the session's shuffles deal large exports to more tasks, so that a task's memory doesn't grow with them.

    A join's hash table has to fit into its task's memory, however few partitions the session
    asks for. The number of partitions is only ever raised, and a partition size that the session sets
    stays. Both settings hold for what the session runs later, as results are computed only then.
    """
    conf = orders.sparkSession.conf
    tasks = min(MOST_TASKS, math.ceil(orders.count() / LINES_PER_TASK))
    if tasks > int(conf.get("spark.sql.shuffle.partitions")):
        conf.set("spark.sql.shuffle.partitions", tasks)
    if tasks > 1 and conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None:
        conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_SIZE)


def read_exports(spark: SparkSession, location: str, fmt: str = "parquet",
                 template: str | None = None) -> Exports:
    """Load the four exports from one location by table name, and fit the session's shuffles to them."""
    frames = {t: read_export(spark, location, t, fmt, template) for t in EXPORT_FILES}
    fit_shuffles(frames["orders"])
    return Exports(**frames, locations=(location,))


def read_feed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a change feed (``order_events`` or ``shopper_updates``) as stored."""
    return spark.read.parquet(export_path(location, name))


def export_row_counts(exports: Exports) -> DataFrame:
    """Rows per export, repeats included: (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in exports.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
