"""Removing long passages that repeat anywhere in a corpus, by merge-sorted suffixes.

A byte goes when a string of ``length`` bytes that covers it starts at another place too.
Sorting every suffix would move the corpus many times over. Instead each string is
looked up by its anchor, the place among its first ``WINDOW`` bytes whose hash is least;
equal strings have their anchors at equal places. What matters of an anchor is its
context, from the first to the last byte of the strings it stands for:

1. contexts are counted by hash; one that occurs twice repeats as a whole;
2. of the others, those whose first bytes after the anchor occur elsewhere are cut from
   the texts, sorted in each task as suffixes from the anchor on, and exchanged as
   front-coded runs (each suffix without what it shares with the one before);
3. the receiving task merges its runs with a loser tree that starts every comparison
   behind the prefix already known to be common, and so gets the length that neighbours
   share. With the same for the bytes before the anchor it finds each repeated string.

A task gets all contexts that go on alike after the anchor. Where these are too many for
one task, as around a passage that stands in a large part of the corpus, each string of
the contexts is counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import keep, parts_for, read_table

WINDOW = 256
GRAM = 16
PIECE = 1 << 20  # bytes whose anchors are looked for at once
RUN = 1 << 14  # suffixes in one front-coded run
SHARE = 1 << 15  # suffixes that one task merges
ROWS = 1 << 16  # hashed strings handed on at once


def find_anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes that lie within one text.

    ``data`` holds texts one after another, which end at ``ends``. Returns for each
    anchor its place and the first and last start of the strings it stands for.
    """
    empty = np.array([], np.int64)
    found = [(empty, empty, empty)]
    weights = np.random.default_rng(GRAM).integers(1, 1 << 63, 256, np.uint64)
    for begin in range(0, len(data), PIECE):
        part = np.frombuffer(data, np.uint8, min(len(data) - begin, PIECE + length), begin)
        starts = len(part) - length + 1
        if starts <= 0:
            break
        hashes, width = weights[part], 1
        while width < GRAM:
            hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
            hashes ^= hashes >> np.uint64(29)
            width *= 2
        place = np.arange(len(hashes), dtype=np.uint64)
        least, width = (hashes & ~np.uint64((1 << 22) - 1)) | place, 1  # of equal hashes the first counts
        while width < WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        starts = min(starts, PIECE)
        anchor = (least[:starts] & np.uint64((1 << 22) - 1)).astype(np.int64) + begin
        start = np.arange(begin, begin + starts)
        inside = start + length <= ends[np.searchsorted(ends, start, "right")]
        start, anchor = start[inside], anchor[inside]
        if len(start):
            cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(start) != 1)) + 1
            first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(start)]]) - 1
            found.append((anchor[first], start[first], start[last]))
    return tuple(np.concatenate(x) for x in zip(*found))


def anchors_of(texts: DataFrame, length: int) -> DataFrame:
    """Texts (key, body) -> one row for each anchor of a text, with hashes of its surroundings."""
    core = length - WINDOW + 1  # bytes from the anchor on that all its strings hold

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["body"].str.len() >= length]
            sizes = np.fromiter(map(len, batch["body"]), np.int64, len(batch))
            groups = (np.cumsum(sizes) - sizes) // PIECE
            for _, part in batch.groupby(groups, sort=False):
                data = b"".join(part["body"])
                ends = np.cumsum(np.fromiter(map(len, part["body"]), np.int64, len(part)))
                at, first, last = find_anchors(data, ends, length)
                text = np.searchsorted(ends, first, "right")
                begin = np.concatenate([[0], ends[:-1]])[text]
                cuts = list(zip(at.tolist(), first.tolist(), last.tolist()))
                yield pd.DataFrame({
                    "key": part["key"].to_numpy()[text], "at": at - begin, "back": at - first, "ahead": last + length - at,
                    "core": np.array([xxhash.xxh3_64_intdigest(data[a:a + core]) for a, _, _ in cuts],
                                     np.uint64).view(np.int64),
                    "context": np.array([xxhash.xxh3_64_intdigest(data[f:e + length], a - f) for a, f, e in cuts],
                                        np.uint64).view(np.int64)})

    return texts.mapInPandas(find, "key binary, at long, back int, ahead int, core long, context long")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share from the start, given that they share ``known``."""
    end, step = min(len(a), len(b)), 8
    if a[known:end] == b[known:end]:
        return end
    while a[known:known + step] == b[known:known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known += step
    return known


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the length shared with the one before, and the rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded runs; yields run, position in the run, string, length shared with the last string.

    A loser tree: each inner node keeps the string that lost there and how much it shares
    with the winner. The string that shares more with the last output is the smaller one;
    only if both share as much are they compared, from there on.
    """
    done = (True, -1, b"")
    size = 1 << max(0, (len(runs) - 1).bit_length())
    at = [-1] * len(runs)
    text = [b""] * len(runs)

    def following(run: int) -> tuple[bool, int, bytes, int]:
        at[run] += 1
        shared, rest = runs[run]
        if at[run] == len(rest):
            return (*done, run)
        text[run] = text[run][:shared[at[run]]] + rest[at[run]]
        return False, shared[at[run]], text[run], run

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """The winner and the loser, with what the loser shares with the winner."""
        if a[0] or b[0] or a[1] != b[1]:
            return (a, b) if b[0] or not a[0] and a[1] > b[1] else (b, a)
        shared = common_prefix(a[2], b[2], a[1])
        if a[2][shared:shared + 1] > b[2][shared:shared + 1]:
            a, b = b, a
        return a, (False, shared, b[2], b[3])

    nodes: list[tuple] = [(*done, -1)] * (2 * size)
    best = [following(i) if i < len(runs) else (*done, -1) for i in range(size)]
    best = [(*done, -1)] * size + best
    for i in range(size - 1, 0, -1):
        best[i], nodes[i] = play(best[2 * i], best[2 * i + 1])
    winner = best[1]
    while not winner[0]:
        _, shared, string, run = winner
        yield run, at[run], string, shared
        winner, i = following(run), (size + run) // 2
        while i:
            winner, nodes[i] = play(winner, nodes[i])
            i //= 2


def repeated_starts(ahead: np.ndarray, shared_ahead: np.ndarray, back: list[bytes], length: int) -> list[list[int]]:
    """For contexts sorted from the anchor on, how far before the anchor repeated strings start.

    ``ahead`` has the bytes from the anchor on, ``shared_ahead`` how many of them the
    context shares with the one before it, ``back`` the bytes before the anchor. Returns
    for each context pairs: each distance from the first up to the second is repeated.
    """
    turned = [b[::-1] for b in back]
    order = np.array(sorted(range(len(back)), key=turned.__getitem__), np.int64)
    behind = np.array([len(b) for b in back])
    shared_back = np.array([0, *(common_prefix(turned[a], turned[b]) for a, b in zip(order, order[1:]))])
    ranges: list[list[int]] = [[] for _ in back]
    for distance in range(int(behind.max()) + 1):
        after = np.cumsum(shared_ahead < length - distance)
        before = np.empty(len(back), np.int64)
        before[order] = np.cumsum(shared_back < distance)
        held = np.flatnonzero((behind >= distance) & (ahead >= length - distance))
        if not len(held):
            continue
        same = after[held] * (len(back) + 1) + before[held]
        ranked = np.argsort(same, kind="stable")
        equal = np.diff(same[ranked]) == 0
        twice = np.zeros(len(held), bool)
        twice[ranked[1:][equal]] = twice[ranked[:-1][equal]] = True
        for i in held[twice].tolist():
            if ranges[i] and ranges[i][-1] == distance - 1:
                ranges[i][-1] = distance
            else:
                ranges[i] += [distance, distance]
    return ranges


def count_strings(texts: DataFrame, length: int) -> DataFrame:
    """Texts (body, cuts) -> (core, context, distances) as ``repeated_starts`` has them, for any number of contexts."""
    def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, out = ["core", "context", "distance", "string"], []
        for batch in batches:
            for body, found in zip(batch["body"], batch["cuts"]):
                for c in found:
                    for distance in range(length - c["ahead"], c["back"] + 1):
                        start = c["at"] - distance
                        string = xxhash.xxh3_64_intdigest(body[start:start + length]) - (1 << 63)
                        out.append((c["core"], c["context"], distance, string))
                    if len(out) >= ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    strings = keep(texts.mapInPandas(hash_strings, "core long, context long, distance int, string long"), "hashed-strings")
    same = ["core", "distance", "string"]  # equal strings have their anchors at equal places
    twice = strings.groupBy(*same).count().where("count > 1").select(*same)
    found = strings.join(twice, same, "left_semi").groupBy("core", "context").agg(F.sort_array(F.collect_list("distance")).alias("all"))
    edges = lambda step: F.filter("all", lambda d: ~F.array_contains("all", d + step))
    return found.select("core", "context", F.flatten(F.zip_with(edges(-1), edges(1), lambda a, b: F.array(a, b))).alias("distances"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Texts (key, body) -> (key, ranges): pairs of begin and end of the bytes to remove, unmerged."""
    anchors = keep(anchors_of(texts, length).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    same = ["core", "context"]
    contexts = keep(anchors.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min("anchor").alias("anchor")),
                    "contexts")
    mixed = contexts.groupBy("core").count().where("count > 1").select("core", (F.col("count") > SHARE).alias("many"))
    open_contexts = keep(anchors.join(contexts.join(mixed, "core").select("anchor", "many"), "anchor")
                         .select("key", "at", "back", "ahead", "many", *same), "open-contexts")
    total, many = open_contexts.agg(F.count(F.lit(1)), F.count_if("many")).first()
    shares = parts_for(total - many, SHARE)

    def with_cuts(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("key").agg(F.collect_list(F.struct("at", "back", "ahead", *same)).alias("cuts"))
        return texts.join(wanted, "key").select("body", "cuts")

    def sort_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], tuple] = {}

        def runs() -> pd.DataFrame:
            rows = sorted(held.values())
            starts = [i for i in range(len(rows)) if not i or rows[i][0] != rows[i - 1][0]]
            out = []
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                shared, rest = front_code([r[1] for r in rows[a:b]])
                out.append((rows[a][0], shared, rest, [r[2] for r in rows[a:b]], [r[3] for r in rows[a:b]],
                            [r[4] for r in rows[a:b]]))
            held.clear()
            return pd.DataFrame(out, columns=["share", "shared", "rest", "before", *same])

        for batch in batches:
            for body, found in zip(batch["body"], batch["cuts"]):
                for c in found:
                    at = c["at"]
                    held[c["core"], c["context"]] = (
                        c["core"] % shares, body[at:at + c["ahead"]],
                        body[at - c["back"]:at], c["core"], c["context"])
                    if len(held) >= RUN:
                        yield runs()
        if held:
            yield runs()

    def merge(share: pd.DataFrame) -> pd.DataFrame:
        columns = {c: share[c].to_list() for c in ("shared", "rest", "before", *same)}
        merged = [(columns["core"][run][i], columns["context"][run][i], columns["before"][run][i], len(string), shared)
                  for run, i, string, shared in merge_runs(list(zip(columns["shared"], columns["rest"])))]
        core, context, before, ahead, shared = zip(*merged)
        ranges = repeated_starts(np.array(ahead), np.array(shared), list(before), length)
        out = pd.DataFrame({"core": core, "context": context, "distances": ranges})
        return out[out["distances"].str.len() > 0]

    runs = (with_cuts(open_contexts.where(~F.col("many"))).mapInPandas(
        sort_runs, "share int, shared array<int>, rest array<binary>, before array<binary>, "
                   "core array<long>, context array<long>"))
    partly = keep(runs.groupBy("share").applyInPandas(merge, "core long, context long, distances array<int>"),
                  "repeated-strings")
    if many:
        partly = partly.unionByName(count_strings(with_cuts(open_contexts.where("many")), length))
    wholly = contexts.where("n > 1").select(*same, F.lit(None).cast("array<int>").alias("distances"))
    repeated = wholly.unionByName(partly.join(wholly, same, "left_anti"))
    # a distance d before the anchor is a string from at - d up to at - d + length
    whole = F.array(F.array(F.col("at") - F.col("back"), F.col("at") + F.col("ahead")))
    parts = F.transform(F.sequence(F.lit(0), (F.size("distances") / 2 - 1).cast("int")), lambda i: F.array(
        F.col("at") - F.element_at("distances", 2 * i + 2), F.col("at") - F.element_at("distances", 2 * i + 1) + length))
    return (anchors.join(repeated, same)
            .select("key", F.explode(F.when(F.col("distances").isNull(), whole).otherwise(parts)).alias("range"))
            .groupBy("key").agg(F.collect_set("range").alias("ranges")))


def cut_repeats(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """Documents with text -> the same rows with ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``.

    Texts are judged as UTF-8 bytes. Every byte goes that a string of ``length`` bytes
    covers which also starts anywhere else in the table, the same text included; strings
    may overlap and never cross texts. All copies of a passage go. A null text counts as
    empty; of a repeated row both copies go. ``n_spans`` counts the removed runs of bytes. With
    ``as_text``, ``kept`` is text; of a character that is cut in two nothing is left.
    """
    if length < WINDOW + GRAM:
        raise ValueError(f"length must be at least {WINDOW + GRAM}")
    row, body = F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(row, body.alias("body")).withColumn("key", F.unhex(F.md5("body")))
    ranges = repeated_ranges(texts.select("key", "body"), length)

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for bodies, found in batches:
            out = []
            for body, spans in zip(bodies, found):
                kept, done, removed, runs = [], 0, 0, 0
                for begin, end in sorted(map(tuple, spans)) if spans is not None else ():
                    if begin > done or not runs:
                        kept.append(body[done:begin])
                        removed, runs, done = removed + end - begin, runs + 1, end
                    elif end > done:
                        removed, done = removed + end - done, end
                kept.append(body[done:])
                left = b"".join(kept)
                out.append((left.decode("utf-8", "ignore") if as_text else left, len(body), removed, runs,
                            hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    cut_udf = F.pandas_udf(cut, f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return (texts.join(ranges, "key", "left").select("row", cut_udf("body", "ranges").alias("cut")))


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents without the passages that ``cut_repeats`` finds; other columns stay as they are.

    Where a passage begins or ends within a character, the rest of that character goes too.
    """
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("row.text"))
    cut = cut_repeats(docs, length, as_text=True)
    return cut.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def run_cut_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document how much of its text repeats elsewhere, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
