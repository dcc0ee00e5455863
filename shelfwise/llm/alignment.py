"""Which tokens of two tokenizers cover the same text, and how often each pair does so in a corpus.

The tokens of both cut a text's bytes in different places. Where a token of each ends at
the same byte, a group ends; the tokens of a group are linked to each other. Finding the
groups is a merge of two sorted rows of ends. Binary searches along the diagonals of the merge
divide it into pieces of equal work that are merged independently of each other, all at
once; adding up how many groups ended in the pieces before stitches those together that
lie in several pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.taskcontext import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.bytepairs import read_ranks, tokenizer_file
from shelfwise.llm.packing import encode_plain
from shelfwise.llm.tables import keep, read_table, release_memory

#: Ends that a piece of a merge holds.
PIECE = 256
#: Characters that are aligned at once, and tokens of both kinds in a share of the documents.
BATCH, SHARE = 1 << 18, 8_000_000
#: Bits of an id within a pair of ids.
ID = 20


@lru_cache(2)
def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


@lru_cache(2)
def sentence_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The processor of a model file, and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    return model, [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()
                   for name in names]


def split_merge(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``size`` begin in two sorted rows that are merged, a's values first among equals.

    On the diagonal d of the merge i values of a and d - i of b come first; a binary search
    finds i for all diagonals at once.
    """
    diagonal = np.arange(0, len(a) + len(b), size)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        first = a[middle] <= b[diagonal[searching] - 1 - middle]
        low[searching[first]] = middle[first] + 1
        high[searching[~first]] = middle[~first]
    return low, diagonal - low


def merge_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Strictly rising ends of two rows of tokens -> the number of the group of each token of both.

    A group ends where both rows have an end.
    """
    first_a, first_b = split_merge(a, b, size)
    i, j = first_a.copy(), first_b.copy()
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    total = ended = np.zeros(len(i), np.int64)  # groups that have ended in each piece
    ends_a, ends_b = (np.append(x, np.iinfo(np.int64).max) for x in (a, b))
    for step in range(min(size, len(a) + len(b))):
        if step == len(a) + len(b) - size * (len(total) - 1):  # the last piece can be shorter
            i, j, ended = i[:-1], j[:-1], total[:-1]
        from_a = ends_a[i] <= ends_b[j]
        from_b = ~from_a
        group_a[i[from_a]] = ended[from_a]
        group_b[j[from_b]] = ended[from_b]
        ended += from_b & (ends_a[i - 1] == ends_b[j])
        i += from_a
        j += from_b
    before = np.cumsum(total) - total
    return (group_a + np.repeat(before, np.diff(first_a, append=len(a))),
            group_b + np.repeat(before, np.diff(first_b, append=len(b))))


def align_texts(texts: list[str], a_path: str, b_path: str) -> pd.DataFrame:
    """For each text the number of tokens of both, their packed ids, and a bit for each token that is 1 if its group ends there."""
    tokens, (model, pieces) = byte_tokens(a_path), sentence_pieces(b_path)
    found = []
    for text, b in zip(texts, model.encode(texts, num_threads=1)):
        spaced = " " + text
        a = encode_plain(spaced, a_path).tolist() if text else []
        data = spaced.encode()
        same = b"".join(map(tokens.__getitem__, a)) == data == b"".join(map(pieces.__getitem__, b))
        found.append((a, b) if same else ([], []))
    ids = [np.fromiter(chain.from_iterable(f[k] for f in found), np.int64) for k in (0, 1)]
    ends = [np.cumsum(np.fromiter(map(len, names), np.int64, len(names))[i]) for names, i in zip((tokens, pieces), ids)]
    last = [np.diff(group, append=-1) != 0 for group in merge_ends(*ends)]
    stops = [np.cumsum([len(f[k]) for f in found]).tolist() for k in (0, 1)]
    cut = lambda values, at: [values[i:j] for i, j in zip([0, *at], at)]
    columns = {}
    for side, names, i, ends, at in zip("ab", (tokens, pieces), ids, last, stops):
        columns |= {f"n_{side}": np.diff(at, prepend=0), side: [x.tobytes() for x in cut(i.astype(id_type(len(names))), at)],
                    f"{side}_last": [np.packbits(x).tobytes() for x in cut(ends, at)]}
    return pd.DataFrame(columns)


def id_type(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32


def slices(rows: pd.DataFrame, sizes: pd.Series, most: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows of together about ``most``."""
    for _, part in rows.groupby((sizes.cumsum() - sizes).to_numpy() // most, sort=False):
        yield part


def unpack(docs: pd.DataFrame, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a tokenizer in all documents, and which of them are the last of their group."""
    n = docs[f"n_{side}"].to_numpy(np.int64)
    room = (n + 7) // 8 * 8  # the bits of each document fill whole bytes
    bits = np.unpackbits(np.frombuffer(b"".join(docs[f"{side}_last"]), np.uint8))
    last = bits[np.arange(n.sum()) + np.repeat(np.cumsum(room - n) - room + n, n)].astype(bool)
    ids = b"".join(docs[side])
    return np.frombuffer(ids, np.uint16 if len(ids) == 2 * len(last) else np.uint32).astype(np.int64), last


def count_groups(docs: pd.DataFrame) -> list[int]:
    """How many groups each document has."""
    return [int.from_bytes(ends).bit_count() for ends in docs["a_last"]]


def linked_pairs(docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``align_texts`` -> each document's linked pairs of ids, and how many pairs of tokens have these ids.

    Returns places of documents in rising order, pairs (a << ID | b) and numbers. Within a group equal
    ids are counted first, so a long text without common ends doesn't list all its pairs of tokens.
    """
    sides = []
    for side in "ab":
        ids, last = unpack(docs, side)
        keys, n = np.unique(np.cumsum(last) - last << ID | ids, return_counts=True)
        sides.append((keys >> ID, keys & (1 << ID) - 1, n))
    (group_a, a, n_a), (group_b, b, n_b) = sides
    first = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, "right") - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    doc = np.repeat(np.arange(len(docs)), count_groups(docs))[group_a[left]]
    keys = doc << 2 * ID | a[left] << ID | b[right]
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], (n_a[left] * n_b[right])[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] >> 2 * ID, keys[new] & (1 << 2 * ID) - 1, np.add.reduceat(n, new) if len(new) else n


@lru_cache(1)
def id_names(most: int) -> list[np.ndarray]:
    """Ids in decimal, followed by each of the three signs that can follow them."""
    return [np.array([f"{i}{sign}" for i in range(most)], object) for sign in ",|;"]


def write_groups(docs: pd.DataFrame, names: list[np.ndarray]) -> list[str]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    sides = [unpack(docs, side) for side in "ab"]
    sizes = [np.diff(np.flatnonzero(last), prepend=-1) for _, last in sides]
    start = np.cumsum(sizes[0] + sizes[1]) - sizes[0] - sizes[1]
    out = np.empty(sum(len(ids) for ids, _ in sides), object)
    for (ids, last), size, begin, sign in zip(sides, sizes, (start, start + sizes[0]), (1, 2)):
        at = np.arange(len(ids)) + np.repeat(begin - np.cumsum(size) + size, size)
        out[at] = names[0][ids]
        out[at[last]] = names[sign][ids[last]]
    stops = np.cumsum(docs["n_a"].astype(np.int64) + docs["n_b"]).tolist()
    return ["".join(out[i:j])[:-1] for i, j in zip([0, *stops], stops)]


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Documents (doc_id, text) -> how the tokens of a byte-level BPE (a) and a sentence-piece model (b) match, one row each.

    a encodes the text with a space before it, b adds that space itself; strings of special tokens are
    text. Returns the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens of a
    group), ``n_best`` (links whose ids are linked in as many documents as the a id is with any
    b id), ``count_sum`` (that number of documents, over all links), and ``groups`` as text. A
    text that is null or empty, or that either tokenizer changes, has no tokens. Rows that repeat
    count each for itself; other columns are ignored. Every executor must be able to read both files.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch, batch["text"].str.len(), BATCH):
                found = align_texts(part["text"].to_list(), a_path, b_path)
                found.insert(0, "share", share)
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found
                held += int(found["n_a"].sum() + found["n_b"].sum())
                if held >= SHARE:
                    share, held = share + 1, 0
            batch = part = found = None  # free it before the next batch is read
            release_memory()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share, held = None, []

        def counted() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"share": share, "pair": pairs, "here": n})

        for batch in batches:
            for following, rows in batch.groupby("share", sort=False):
                if held and following != share:
                    yield counted()
                share = following
                held += [linked_pairs(part)[1] for part in slices(rows, rows["n_a"], BATCH)]
            batch = rows = None  # free it before the next batch is read
        if held:
            yield counted()
        release_memory()

    def judge(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        known, n_docs, best = (pairs[c].to_numpy() for c in ("pair", "n", "best"))
        names, out = id_names(max(len(byte_tokens(a_path)), len(sentence_pieces(b_path)[1]))), []
        for part in slices(docs, docs["n_a"], BATCH):
            doc, pair, n = linked_pairs(part)
            at, edges = np.searchsorted(known, pair), np.searchsorted(doc, np.arange(len(part) + 1))
            total = lambda values: np.diff(np.append(0, np.cumsum(values))[edges])
            out.append(pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "n_a": part["n_a"].to_numpy(),
                "n_b": part["n_b"].to_numpy(), "n_groups": count_groups(part),
                "n_links": total(n), "n_best": total(n * best[at]), "count_sum": total(n * n_docs[at]),
                "groups": write_groups(part, names)}))
        release_memory()
        return pd.concat(out)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = keep(docs.select("doc_id", text.alias("text")).mapInPandas(
        align, f"doc_id {kind}, share long, n_a int, a binary, a_last binary, n_b int, b binary, b_last binary"), "aligned-tokens")
    counts = keep(tokens.drop("doc_id").mapInPandas(count, "share long, pair long, here long"), "linked-pairs")
    totals = counts.groupBy("pair").agg(F.sum("here").alias("n")).withColumn("a", F.shiftright("pair", ID))
    best = totals.groupBy("a").agg(F.max("n").alias("most"))  # a row for each id of a vocabulary at most
    judged = counts.select("share", "pair").join(totals.join(best, "a"), "pair").select("share", "pair", "n", (F.col("n") == F.col("most")).alias("best"))
    return tokens.groupBy("share").cogroup(judged.groupBy("share")).applyInPandas(
        judge, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def run_align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document; the groups as a digest."""
    found = align_tokenizers(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
