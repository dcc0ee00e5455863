"""Stored clean tables: Parquet folders under one warehouse location.

Each table is its own folder and every store replaces it whole (rows and schema), so a
rerun after a partial or failed run ends with exactly the tables of one clean run.
Readers refuse a folder without Spark's ``_SUCCESS`` marker, i.e. a half-written table.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

CLEAN_TABLES: tuple[str, ...] = ("customers", "books", "orders", "reviews")


def full_location(spark: SparkSession, path: str) -> str:
    """One spelling for each place: the scheme and host of the session's file system where the path names none."""
    hadoop, java = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jvm.java
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    local = default.getScheme() == "file" and "://" not in path
    home = os.getcwd() if local else "/user/" + java.lang.System.getProperty("user.name")
    place = hadoop.Path(path.strip()).makeQualified(default, hadoop.Path(home)).toUri()
    scheme = "s3" if place.getScheme() in ("s3a", "s3n") else place.getScheme()
    host = (place.getAuthority() or "").removesuffix(":8020" if scheme == "hdfs" else "")
    return f"{scheme}://{host}{posixpath.normpath('/' + place.getPath().lstrip('/'))}"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one location is the other or lies inside it."""
    x, y = (full_location(spark, place).rstrip("/") + "/" for place in (a, b))
    return x.startswith(y) or y.startswith(x)


def refuse_overlap(spark: SparkSession, destination: str, inputs: Iterable[str]) -> None:
    """Raise before anything is written if the destination overlaps an input location.

    Overwriting a folder that is also being read deletes the input first and leaves an
    empty table, so this is checked up front.
    """
    for src in inputs:
        if overlaps(spark, destination, src):
            raise ValueError(f"destination {destination!r} overlaps input {src!r}")


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def write_table(df: DataFrame, warehouse: str, name: str) -> str:
    """Replace one stored table with ``df`` (rows and schema)."""
    path = table_path(warehouse, name)
    df.write.mode("overwrite").parquet(path)
    return path


def store_tables(tables: Mapping[str, DataFrame], warehouse: str,
                 inputs: Iterable[str] = ()) -> dict[str, str]:
    """Replace every table in ``tables`` under ``warehouse``; refuse overlap first."""
    for df in tables.values():
        refuse_overlap(df.sparkSession, warehouse, inputs)
        break
    return {name: write_table(df, warehouse, name) for name, df in tables.items()}


def _committed(spark: SparkSession, path: str) -> bool | None:
    """Whether the folder carries the ``_SUCCESS`` marker; None when it cannot be checked."""
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    jpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a stored table; a half-written one (no commit marker) raises."""
    path = table_path(warehouse, name)
    if _committed(spark, path) is False:
        raise RuntimeError(f"stored table {name!r} at {path} is incomplete; rerun the load")
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, warehouse: str,
                names: Iterable[str] = CLEAN_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, warehouse, n) for n in names}


def stored_sql(spark: SparkSession, warehouse: str, query: str,
               names: Iterable[str] = CLEAN_TABLES) -> DataFrame:
    """Run ad hoc Spark SQL against the stored tables.

    Tables are referenced as ``{customers}``, ``{books}``, ``{orders}`` and ``{reviews}``;
    Spark binds them for this one query, so no session-wide view is created or replaced.
    """
    return spark.sql(query, **read_tables(spark, warehouse, names))


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       order_cols: Iterable[str] = (), loaded: Iterable[object] = ()) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    ``loaded`` names values of the partition column that this load covers as a whole;
    those without rows in ``df`` become empty partitions.

    Rows are range-partitioned on the partition column (then ``order_cols``) so each
    task writes a contiguous run of partition folders and a large partition is split
    across tasks instead of landing in one.
    """
    (df.repartitionByRange(partition_col, *order_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    loaded = set(loaded)
    if loaded:
        column = df[partition_col]
        filled = {r[0] for r in df.where(column.isin(list(loaded))).select(column).distinct().collect()}
        for value in loaded - filled:
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


# ---------------------------------------------------------------- replacing a table by what is made of it

def _draft_path(warehouse: str, name: str) -> str:
    return table_path(warehouse, f"_draft_{name}")


def redraft_table(df: DataFrame, warehouse: str, name: str) -> None:
    """Replace a stored table by ``df``, which may be made from this very table.

    The rows are first written to a draft beside the table, which is removed in the end. If the run
    stops while the table is being replaced, the draft is whole; ``finish_redraft`` goes on from it.
    """
    spark, draft = df.sparkSession, _draft_path(warehouse, name)
    df.write.mode("overwrite").parquet(draft)
    write_table(spark.read.schema(df.schema).parquet(draft), warehouse, name)
    fs, written = _fs(spark, draft)
    fs.delete(written, True)  # written above


def finish_redraft(spark: SparkSession, warehouse: str, name: str) -> None:
    """If an earlier run stopped while it replaced this table, finish that, so that no draft is left."""
    path, draft = table_path(warehouse, name), _draft_path(warehouse, name)
    if table_exists(spark, draft):
        if not table_exists(spark, path):
            write_table(spark.read.parquet(draft), warehouse, name)
        redraft_table(spark.read.parquet(path), warehouse, name)


# ---------------------------------------------------------------- versioned tables

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there to the end; a stopped first write doesn't count."""
    fs, marker = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v{version:08d}"


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a merge-maintained table.

    A merge reads the current version and writes the next one next to it, so the
    table is never overwritten while it is read; a rewrite of the same version (a
    replayed batch) replaces only that version.
    """
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest committed version number of a merge-maintained table, or None."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                n = int(name[1:])
                best = n if best is None or n > best else best
    return best


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table, version))


# ---------------------------------------------------------------- bucketed merge tables

BUCKET_COLUMN = "_bucket"


def bucket_of(key: str, buckets: int):
    from pyspark.sql import functions as F
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_into_buckets(spark: SparkSession, table: str, batch: DataFrame, key: str,
                       merge, buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``table``, rewriting only the buckets it touches.

    The table is partitioned by a hash bucket of ``key``. ``merge(existing, batch)``
    combines the touched buckets' rows with the batch (``existing`` is None on the first
    write); it must be idempotent and independent of order, so a replayed batch leaves
    the table unchanged. The merged rows are checkpointed before the bucket overwrite,
    so the write never reads the folders it replaces. A first write that was stopped is
    done again from the start. Large buckets are written by several tasks.
    """
    from pyspark.sql import functions as F
    keyed = batch.withColumn(BUCKET_COLUMN, bucket_of(key, buckets))
    first = not table_exists(spark, table)
    if first:
        merged = merge(None, keyed.drop(BUCKET_COLUMN))
    else:
        touched = [r[0] for r in keyed.select(BUCKET_COLUMN).distinct().collect()]  # <= buckets
        existing = (spark.read.parquet(table).where(F.col(BUCKET_COLUMN).isin(touched))
                    .drop(BUCKET_COLUMN))
        merged = merge(existing, keyed.drop(BUCKET_COLUMN))
    out = merged.withColumn(BUCKET_COLUMN, bucket_of(key, buckets)).checkpoint(eager=True)
    (out.repartitionByRange(BUCKET_COLUMN, key).write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if first else "dynamic")
        .partitionBy(BUCKET_COLUMN).parquet(table))


def read_buckets(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(BUCKET_COLUMN)
