"""CSV exports.

Spark's CSV reader is given no schema: every column comes back as text named by the
header, so columns bind by name rather than by position. ``escape='"'`` makes doubled
quotes inside a quoted field read as one quote, the common CSV dialect. ``multiLine`` is
opt-in because it stops Spark from splitting large files across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.casts import strict_decimal, strict_long
from shelfwise.functions.missing import present


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, all columns as text, empty fields as NULL."""
    return (spark.read
            .option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("enforceSchema", False)
            .csv(path))


def read_typed_books_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Catalogue CSV as typed rows: price decimal(12,2), pages bigint, text unchanged.

    Missing tokens become NULL; a present price or page count that is not a number
    fails the read.
    """
    raw = read_csv_text(spark, path, multi_line)
    return raw.select(
        present("book_id").alias("book_id"),
        present("title").alias("title"),
        present("author").alias("author"),
        present("genre").alias("genre"),
        strict_decimal("price", "books.price").alias("price"),
        strict_long("pages", "books.pages").alias("pages"),
    )
