"""Shards of equal size with similar documents together, by a k-d tree over their metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.tables import keep, parts_for, read_table

#: Metadata as SQL for numbers from 0 up to 2 ** 31; values of text columns are ordered by hash.
DIMENSIONS = {"length": f"floor(log2(size + 1) * {1 << 25})", "language": "shiftrightunsigned(xxhash64(lang), 33)",
              "origin": "shiftrightunsigned(xxhash64(source), 33)"}
BITS = 62  # of a place along a dimension: the number, then a hash that orders equal numbers
DIGIT = 12  # bits by which a median is narrowed down at once
#: Copies that weigh more than this share of a shard are dealt out one by one.
HEAVY = 0.02


def by_node(values: list[int]) -> Column:
    """The value at a row's node; a node is named by its first shard."""
    return F.get(F.lit(values), F.col("node"))


def weighted_cuts(units: DataFrame, wanted: dict[int, float], shards: int, exact: float) -> list[int]:
    """For each node the place below which the wanted weight lies; for others one beyond all places.

    The weights are summed in 4096 intervals, then in 4096 parts of the interval that
    holds the cut, until that weighs less than ``exact``.
    """
    base = [0 if n in wanted else 1 << BITS for n in range(shards)]
    waiting = set(wanted)
    for shift in [*range(BITS - DIGIT, 0, -DIGIT), 0]:
        begin = by_node([base[n] if n in waiting else 1 << BITS for n in range(shards)])
        within = (F.col("place") >= begin) & (F.col("place") - begin < 1 << min(BITS, shift + DIGIT))
        sums = (units.where(within).groupBy("node", F.shiftright("place", shift).alias("at"))
                .agg(F.sum("weight").alias("weight")).orderBy("node", "at").collect())  # 4096 rows a node at most
        for n in list(waiting):
            for row in (r for r in sums if r["node"] == n):
                if wanted[n] <= row["weight"]:
                    base[n] = row["at"] << shift
                    if row["weight"] <= exact or not shift:
                        base[n] += (1 << shift) if wanted[n] > row["weight"] / 2 else 0
                        waiting.discard(n)
                    break
                wanted[n] -= row["weight"]
        if not waiting:
            break
    return base


def shard_by_tree(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Documents (doc_id, text, lang, source) -> (doc_id, size, text_crc32, shard, slot), one row each.

    A row's size is the UTF-8 length of its text, 0 if null, plus 16. The tree splits all
    rows at the weighted median of the dimension in which they lie furthest apart, and so
    on until every leaf has the size of one shard. Rows with equal texts stay together,
    unless they weigh more than a fiftieth of a shard; then they are dealt out singly so
    that the shards stay equal. ``slot`` numbers the rows of a shard from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 16).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"), "lang", "source")
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    total, count = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    target = (total or 0) / shards
    heavy = (rows.groupBy("copies").agg(F.sum("size").alias("all")).where(F.col("all") > HEAVY * target)
             .select("copies", F.lit(True).alias("heavy")))  # shards / HEAVY rows at most
    rows = keep(rows.join(F.broadcast(heavy), "copies", "left")
                .withColumn("unit", F.when(F.col("heavy"), F.xxhash64("row")).otherwise(F.col("copies"))).drop("heavy"),
                "document-units")
    fine = F.shiftrightunsigned(F.xxhash64("unit"), 33)
    units = keep(rows.groupBy("unit").agg(F.sum("size").alias("weight"), F.min("size").alias("size"),
                                          F.min("lang").alias("lang"), F.min("source").alias("source"))
                 .select("unit", "weight", *[(F.shiftleft(F.least(F.expr(n), F.lit((1 << 31) - 1)), 31) + fine).alias(name)
                                             for name, n in DIMENSIONS.items()]), "shard-units")
    units = units.withColumn("node", F.lit(0))
    sizes = {0: shards} if count else {}
    while max(sizes.values(), default=1) > 1:
        spans = {r["node"]: r for r in units.groupBy("node").agg(
            F.sum("weight").alias("weight"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()}
        names, split = list(DIMENSIONS), {n: sizes[n] for n in spans if sizes[n] > 1}
        widest = [max(range(len(names)), key=lambda d: spans[n][names[d]]) if n in split else 0 for n in range(shards)]
        placed = units.withColumn("place", F.get(F.array(*names), by_node(widest)))
        cuts = weighted_cuts(placed, {n: spans[n]["weight"] * (k // 2) / k for n, k in split.items()}, shards, 0.002 * target)
        step = by_node([split.get(n, 0) // 2 for n in range(shards)])
        units = keep(placed.withColumn("node", F.when(F.col("place") >= by_node(cuts), F.col("node") + step)
                                       .otherwise(F.col("node"))).drop("place"), "shard-units")
        sizes = {m: k for n in spans for m, k in (
            ((n, sizes[n] // 2), (n + sizes[n] // 2, sizes[n] - sizes[n] // 2)) if sizes[n] > 1 else ((n, 1),))}
    parts = parts_for(count, 50_000 * shards)
    placed = keep(rows.join(units.select("unit", F.col("node").alias("shard")), "unit")
                  .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))), "sharded-documents")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("number", number).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_by_tree(read_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
