"""Positions in a global order without funnelling rows through one task.

``with_position`` numbers rows 1, 2, 3, ... in a total order the way ``zipWithIndex``
does: rows are range-partitioned on the sort keys (so partition i holds a contiguous
slice of the order), sorted inside each partition and numbered locally. The numbered
rows are checkpointed to the shared checkpoint folder, so the per-partition counts and
the rows themselves come from one materialisation (and survive a lost executor); the
count table has one row per partition and is broadcast back to give each partition its
offset. A window with no PARTITION BY would instead pull every row into a single task.

The sort keys should make the order total (end with a unique key); rows that tie
exactly may otherwise swap positions between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.workspace import workspace_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  kind: str = "int") -> DataFrame:
    """Add ``name`` (1-based) = row position in ``order``; tables of billions of rows need ``bigint``."""
    workspace_root(df.sparkSession)  # the checkpoint needs the shared folder
    numbered = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
            .drop("_pid", "_local", "_offset"))


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """Group 1..n of a 1-based position among ``total`` rows, sizes differing by at most
    one with the larger groups first (the SQL ``NTILE`` rule)."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big - 1) / q) + 1).cast("int")


def with_group_position(df: DataFrame, group: list[str], order: list[Column],
                        name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group, in ``order``.

    One ``with_position`` over (group, order) numbers all groups at once; each group's
    first position comes from a table of per-group counts (one row per group, broadcast),
    so a large group is still spread over many tasks.
    """
    gorder = [F.col(g).asc_nulls_first() for g in group]
    placed = with_position(df, gorder + order, "_pos", "bigint")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                          F.coalesce(F.sum("_n").over(
                              Window.orderBy(*[F.col(g).asc_nulls_first() for g in group])
                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                          .alias("_start"))
    cond = None
    for i, g in enumerate(group):
        c = placed[g].eqNullSafe(starts[f"_g{i}"])
        cond = c if cond is None else cond & c
    return (placed.join(F.broadcast(starts), cond)
            .withColumn(name, (F.col("_pos") - F.col("_start")).cast(kind))
            .drop("_pos", "_start", *[f"_g{i}" for i in range(len(group))]))


def grouped_median(df: DataFrame, group: list[str], value: str,
                   name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    Spark's exact ``percentile`` keeps every value of a group in one task's memory;
    here rows are numbered within their group by ``with_group_position`` and only the
    one or two middle rows of each group are kept and averaged.
    Null values are ignored; groups with no values are absent.
    """
    vals = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    placed = with_group_position(vals, group, [F.col("_v").asc()], "_rank", "bigint")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    joined = placed.join(F.broadcast(sizes.select(*[F.col(g).alias(f"_s{i}") for i, g in enumerate(group)], "_n")),
                         [placed[g].eqNullSafe(F.col(f"_s{i}")) for i, g in enumerate(group)])
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = joined.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*group).agg(F.avg("_v").alias(name))
