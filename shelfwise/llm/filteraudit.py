"""What text filters do to each other in every order in which they can run.

Every document gets the set of filters that it fails. A walk in Gray-code order visits all
subsets of filters and switches one filter on or off at a time, so it only touches the
documents that fail this one. What each subset leaves is stored; a step of any order is
the difference of two stored subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import keep, read_table

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"


def failed_filters(text: str) -> int:
    """The filters on a text's own content that it fails, as bits 0 to 3.

    A: under 100 words. B: under 80 percent of the words differ. C: over 10 percent of the
    characters are capitals A-Z. D: it has one of the signs ``#$%&*|``. Words are split at
    ASCII white space, which is what ``bytes.split`` does.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text)) << 2 | (len(data.translate(None, SIGNS)) < len(data)) << 3)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, lang) -> (doc_id, part, failed), one row each.

    ``part`` is the language, empty if null. Bits 0 to 3 of ``failed`` are those of
    ``failed_filters``; bit 4 (E) is set if a document with a smaller id has the same text. A
    null text counts as empty. A row without id is no copy, and nor are rows that share the
    smallest id. Other columns are ignored.
    """
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([failed_filters(t) for t in texts], dtype="int32")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = keep(docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                              F.pandas_udf(judge, "int")(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")),
                  "judged-texts")
    # joined by text and id, so that no task gets all copies of a text
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(16))
    copy = F.when(F.col("doc_id").isNull(), 0).otherwise(16 - F.coalesce("first", F.lit(0)))
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def walk_subsets(cells: np.ndarray) -> np.ndarray:
    """Counts by set of failed filters (rows) -> what is left by set of active filters (rows)."""
    sets = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)  # how many active filters each set of failed ones meets
    states, left, active = np.empty_like(cells), cells.sum(axis=0), 0
    states[0] = left
    for i in range(1, len(cells)):
        toggled = i & -i
        active ^= toggled
        met = (sets & toggled) > 0
        if active & toggled:
            left = left - cells[met & (failing == 0)].sum(axis=0)
            failing[met] += 1
        else:
            failing[met] -= 1
            left = left + cells[met & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def audit_filters(judged: DataFrame, names: str, losses: list[str]) -> DataFrame:
    """Judged rows (part, failed, and a boolean column for each of ``losses``) -> a row for each part, order and step.

    Bit i of ``failed`` stands for the filter ``names[i]``. Returns ``filter_order`` (every
    order of the names), ``step`` (from 1), and counts of the part's rows: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail the step's filter but were gone
    before), ``unique_fails`` (they fail this filter only), ``<loss>_lost`` (removed by the step
    and marked), and ``shapley``, what the filter removes in all orders together. A null mark counts
    as false. Only counts leave the tasks, 2 ** len(names) rows for each part.
    """
    orders = list(permutations(range(len(names))))
    bit = np.array([1 << f for order in orders for f in order])
    after = np.array([np.cumsum([1 << f for f in order]) for order in orders]).ravel()
    labels = ["".join(names[f] for f in order) for order in orders for _ in order]
    steps = np.tile(np.arange(1, len(names) + 1), len(orders))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                cells = np.zeros((1 << len(names), 1 + len(losses)), np.int64)
                for cell in found:
                    cells[cell["failed"]] = cell["counts"]
                left = walk_subsets(cells)
                removed = left[after - bit] - left[after]
                fails = left[0, 0] - left[bit, 0]
                total = {b: removed[bit == b, 0].sum() for b in set(bit.tolist())}
                yield pd.DataFrame({
                    "part": part, "filter_order": labels, "step": steps, "kept": left[after, 0], "removed": removed[:, 0],
                    "redundant": fails - removed[:, 0], "unique_fails": cells[bit, 0],
                    **{f"{name}_lost": removed[:, i + 1] for i, name in enumerate(losses)},
                    "shapley": [total[b] for b in bit.tolist()]})

    counts = F.array(F.count(F.lit(1)), *[F.count_if(F.col(name)) for name in losses])
    cells = judged.groupBy("part", "failed").agg(counts.alias("counts"))
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in losses], "shapley"]
    return (cells.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("cells"))
            .mapInPandas(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)))


def run_audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each language what five text filters remove in every order, and how many good and toxic documents go."""
    judged = judge_texts(read_table(spark, source_dir, "documents"))
    labels = read_table(spark, source_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(judged.join(labels, "doc_id", "left"), "ABCDE", ["good", "toxic"])
