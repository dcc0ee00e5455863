"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. Two
fingerprints that differ in at most ``max_bits`` bits agree in at least one of
``max_bits + 1`` segments, so the distinct fingerprints are dealt out by segment. Within
a share they are sorted by Gray rank and every run of neighbours gets a node that holds
the bits all of them have in common. A search goes from node to node, adds up the
differences in those shared bits and leaves out a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.components import Groups, connected_components
from shelfwise.llm.tables import keep, parts_for, read_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
FANOUT = 8
#: Fingerprints that one task indexes together.
SHARE = 8192


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint as a signed number; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[i:i + (1 << 16)].tolist(), ends[i:i + (1 << 16)].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the single codes up, each (mask, pattern) of the bits that a node's codes share.

    Node i of a level covers nodes i * FANOUT up to (i + 1) * FANOUT of the level below.
    """
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, pattern = levels[-1]
        at = np.arange(0, len(mask), FANOUT)
        ones = np.bitwise_and.reduceat(pattern & mask, at)
        zeros = np.bitwise_and.reduceat(~pattern & mask, at)
        levels.append((ones | zeros, ones))
    return levels


def search(levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
           max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query position, code position) that differ in at most ``max_bits`` bits."""
    who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    known, apart = np.zeros(len(queries), np.uint64), np.zeros(len(queries), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        mask, pattern = levels[depth]
        fresh = mask[node] & ~known  # the bits above were counted on the way down
        apart = apart + np.bitwise_count((queries[who] ^ pattern[node]) & fresh)
        near = apart <= max_bits
        who, node, apart, known = who[near], node[near], apart[near], mask[node[near]]
        if depth:
            children = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            there = children < len(levels[depth - 1][0])
            who, apart, known = (np.repeat(x, FANOUT)[there] for x in (who, apart, known))
            node = children[there]
    return who, node


def near_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the codes which near pairs join; at most one per code."""
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    levels, groups = build_index(codes), Groups(len(codes))
    for i in range(0, len(codes), 256):
        who, other = search(levels, codes[i:i + 256], max_bits)
        groups.link(who + i, other)
    linked = np.flatnonzero(groups.of != np.arange(len(codes)))
    return codes[linked], codes[groups.of[linked]]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints (fp) -> links (a, b) whose components are those of all near pairs."""
    width = -(-64 // (max_bits + 1))
    total = prints.count()
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fp", i * width).bitwiseAND((1 << min(width, 64 - i * width)) - 1).alias("value"))
        for i in range(max_bits + 1)])
    shares = parts_for(total, SHARE, 1 << width)
    dealt = (prints.select("fp", F.explode(segments).alias("s"))
             .select("fp", "s.segment", "s.value", (F.col("s.value") % shares).alias("share")))
    # a segment value that very many fingerprints have is cut into blocks, and each pair of blocks is searched
    sizes = (dealt.groupBy("segment", "share").count()
             .select("segment", "share", F.ceil(F.col("count") / (4 * SHARE)).cast("int").alias("blocks")))
    dealt = (dealt.join(sizes, ["segment", "share"])
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("segment", "share", "fp", "value",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def link(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values("value", kind="stable")
        codes, value = share["fp"].to_numpy().view(np.uint64), share["value"].to_numpy()
        cuts = np.flatnonzero(np.diff(value)) + 1
        pairs = [near_links(part, max_bits) for part in np.split(codes, cuts) if len(part) > 1]
        a, b = (np.concatenate([p[k] for p in pairs] or [np.array([], np.uint64)]) for k in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("segment", "share", "low", "high").applyInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Documents (doc_id, text) -> (doc_id, text_key, fp, root, component_id), one row each.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, ``root`` names the
    component and ``text_key`` is a hash of the text. A null, empty or blank text has the fingerprint 0 and is linked like any
    other. Repeated rows stay and share their component; null ids are never the smallest.
    Other columns are ignored.
    """
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    hashed = F.pandas_udf(fingerprints, "long")
    docs = keep(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                            hashed(F.col("text").cast("string")).alias("fp")), "fingerprints")
    prints = keep(docs.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(prints.select("fp"), max_bits))
    prints = (prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = keep(prints.select("fp", "root").join(least, "root"), "fingerprint-groups")
    return docs.join(named, "fp").select("doc_id", "text_key", "fp", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents of which each SimHash group keeps one, that with the smallest doc_id.

    All columns stay as they are. Of repeated rows with that id one stays.
    """
    kept = (simhash_groups(docs, shingle, max_bits).where("doc_id <=> component_id")
            .dropDuplicates(["root"]).select(F.struct("doc_id", "text_key").alias("_kept")))
    row = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    return (docs.withColumn("_row", row).join(kept, F.col("_row") == F.col("_kept"), "left_semi")
            .dropDuplicates(["_row"]).drop("_row"))


def run_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint as hexadecimal digits and its near-duplicate group."""
    found = simhash_groups(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
