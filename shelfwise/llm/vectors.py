"""Near-duplicate vectors by cross-polytope hashing.

Each hash turns a vector by a fast pseudo-random rotation (sign flips and Hadamard
transforms) and takes the nearest signed axis. A table's key joins several hashes; a
vector also enters the buckets that the second-nearest axes name. Vectors that share a
bucket are compared exactly, and a pair counts only in the first bucket it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.components import Groups, connected_components
from shelfwise.llm.tables import keep, parts_for, read_table

TABLES = 5
HASHES = 2
#: Vectors of a bucket that are compared in one piece; larger buckets are cut into such blocks.
BLOCK = 2048
#: Bucket entries that one task compares together.
SHARE = 16384
SEED = 7


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and fast Hadamard transforms; the width is a power of two."""
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            low, high = pairs[:, :, 0], pairs[:, :, 1]
            vectors = np.stack([low + high, low - high], axis=2).reshape(len(vectors), -1)
            half *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES) -> np.ndarray:
    """(n, tables, 1 + hashes) keys: the nearest axes, then each hash's second-nearest in turn."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    flips = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, hashes, 3, width))
    rows = np.arange(len(vectors))
    keys = np.zeros((len(vectors), tables, 1 + hashes), np.int64)
    for t in range(tables):
        for h in range(hashes):
            turned = rotate(vectors, flips[t, h])
            size = np.abs(turned)
            first = size.argmax(axis=1)
            size[rows, first] = -1
            second = size.argmax(axis=1)
            axis = [2 * at + (turned[rows, at] < 0) for at in (first, second)]
            for probe in range(1 + hashes):
                keys[:, t, probe] = keys[:, t, probe] * 2 * width + axis[probe == 1 + h]
    return keys


def first_shared(a: np.ndarray, b: np.ndarray, table: int, key: int) -> np.ndarray:
    """Whether (table, key) is the first bucket that the key sets of each pair share."""
    if table and (a[:, :table, :, None] == b[:, :table, None, :]).any():
        earlier = (a[:, :table, :, None] == b[:, :table, None, :]).any(axis=(1, 2, 3))
    else:
        earlier = np.zeros(len(a), bool)
    here = (a[:, table, :, None] == b[:, table, None, :]).any(axis=2)
    return ~earlier & (np.where(here, a[:, table], np.iinfo(np.int64).max).min(axis=1) == key)


def bucket_links(vectors: np.ndarray, keys: np.ndarray, rows: np.ndarray, right: np.ndarray, within: bool,
                 least: float, table: int, key: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket the rows it is linked with here, and its group's first position.

    ``within``: all pairs are compared, else those of a left with a ``right`` vector.
    """
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    columns = np.flatnonzero(right)
    links, groups = np.zeros(len(unit), np.int64), Groups(len(unit))
    for i in range(0, len(unit), 256):
        a, b = np.nonzero(unit[i:i + 256] @ unit[columns].T >= least)
        a, b = a + i, columns[b]
        once = (a < b) if within else ~right[a]
        a, b = a[once], b[once]
        for j in range(0, len(a), 1 << 16):
            x, y = a[j:j + (1 << 16)], b[j:j + (1 << 16)]
            new = first_shared(keys[x], keys[y], table, key)
            x, y = x[new], y[new]
            np.add.at(links, x, rows[y])
            np.add.at(links, y, rows[x])
            groups.link(x, y)
    return links, groups.of


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, tables: int = TABLES,
                           hashes: int = HASHES) -> DataFrame:
    """Vectors (vec_id, embedding, label) -> (vec_id, n_links, component_id, kept), one row each.

    Two vectors of one label are linked when their cosine, in double precision, is
    ``least`` or more. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` marks the row
    with that id. A vector that is null, empty or zero or holds null or non-finite
    components, and one without a label, has no links. Vectors of different length are
    never linked. Equal vectors are compared once, as one.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sound = F.coalesce(sound, F.lit(False))
    same = ["label", "embedding"]
    classes = keep(vectors.where(sound).groupBy(*same)
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("vec_id").alias("first"))
                   .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].str.len()):
                unit = np.stack(part["embedding"].to_list())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                keys = bucket_keys(unit, tables, hashes)
                yield part.assign(width=width, keys=list(keys.reshape(len(part), -1)))

    placed = keep(classes.select("node", "label", "rows", "embedding").mapInPandas(
        place, f"node long, label {dict(classes.dtypes)['label']}, rows long, embedding array<double>, "
               "width int, keys array<long>"),
        "vector-buckets")
    buckets = (placed.select("*", F.posexplode("keys").alias("at", "key"))
               .withColumn("table", F.floor(F.col("at") / (1 + hashes)).cast("int")).drop("at"))
    bucket = ["label", "width", "table", "key"]
    full = (buckets.groupBy(*bucket).count().where(F.col("count") > BLOCK)
            .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    shares = parts_for(placed.count() * tables * (1 + hashes), SHARE)
    block_pairs = (buckets.join(full, bucket, "left").fillna(1, "blocks")
                   .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
                   .withColumn("piece", F.xxhash64(*bucket, "low", "high"))
                   .withColumn("share", F.pmod("piece", F.lit(shares)))
                   .select("share", "piece", "table", "key", "low", "high", "own",
                           "node", "rows", "embedding", "keys"))

    def compare(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values("piece", kind="stable")
        table, key, low, high, own, node, rows = (
            share[c].to_numpy() for c in ("table", "key", "low", "high", "own", "node", "rows"))
        unit = np.stack(share["embedding"].to_list()) if share["embedding"].str.len().nunique() == 1 else None
        found = []
        cuts = np.flatnonzero(np.diff(share["piece"].to_numpy())) + 1
        for start, end in zip([0, *cuts], [*cuts, len(share)]):
            if end - start > 1:
                part = slice(start, end)
                vectors = np.stack(share["embedding"].iloc[part].to_list()) if unit is None else unit[part]
                keys = np.stack(share["keys"].iloc[part].to_list()).reshape(end - start, tables, 1 + hashes)
                links, group = bucket_links(vectors, keys, rows[part], own[part] == high[start],
                                            low[start] == high[start], least, table[start], key[start])
                linked = np.flatnonzero(links)
                found.append((node[part][linked], node[part][group[linked]], links[linked]))
        a, b, n = (np.concatenate([f[i] for f in found] or [np.array([], np.int64)]) for i in range(3))
        return pd.DataFrame({"a": a, "b": b, "n": n})

    links = keep(block_pairs.groupBy("share").applyInPandas(compare, "a long, b long, n long"),
                 "vector-links")
    roots = connected_components(links)
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    classes = (classes.join(roots, "node", "left").join(counts, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least_ids = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = keep(classes.join(least_ids, "root")
                   .select(*same, (F.col("rows") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                           "component_id"), "vector-groups")
    linked = vectors.where(sound).join(classes, same).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                         F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector of the embeddings table with its links and its near-duplicate group."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
