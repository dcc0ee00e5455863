"""Reading the corpus tables and keeping intermediate tables in the shared workspace."""

from __future__ import annotations

import ctypes
import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.sources.workspace import new_run_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ...) stored as Parquet under a folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared workspace and read it back.

    This cuts the lineage, so a lost executor costs only the tasks that read the files,
    and a table that is used twice is computed once.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """The third of the documents that no model learns from: crc32 of the id as text, mod 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def parts_for(amount: float, per_part: float, most: int = 1 << 20) -> int:
    """How many parts of about ``per_part`` hold ``amount``; at least one."""
    return max(1, min(most, math.ceil(amount / per_part)))


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for later tasks, which may need it elsewhere."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
