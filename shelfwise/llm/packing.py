"""Packing documents into training sequences with related documents side by side.

Documents are dealt out to shards by a rare word each, which related documents tend to
have in common, however many shards there are. Each shard builds an inverted index of its words and
scores by BM25 with document frequencies from the whole corpus. A seed document opens a
window; the index returns its unused neighbours, best first, and they fill the window. A
document that doesn't fit is cut, and what is left of it is the seed of the next window,
so only a shard's last window has padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.bytepairs import read_ranks, tokenizer_file, vocabulary
from shelfwise.llm.tables import keep, parts_for, read_table, release_memory

#: How a GPT-2 vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEPARATOR = 0
#: Tokens of a shard.
SHARD = 4_000_000
K1, B = 1.2, 0.75


@lru_cache(2)
def added_tokens(path: str) -> dict[str, int]:
    """The strings that the tokenizer of a ``.json`` file keeps whole, with their ids."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(2)
def whole_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The tokenizer itself, which only texts with added tokens need."""
    return tokenizers.Tokenizer.from_file(path)


@lru_cache(2)
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a vocabulary file, and which of its tokens start with white space."""
    ranks = read_ranks(path)
    opens = np.zeros(max([*ranks.values(), *added_tokens(path).values()]) + 1, bool)
    opens[[i for token, i in ranks.items() if token[:1].isspace()]] = True
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), opens


def encode(text: str, path: str) -> np.ndarray:
    """The ids of a text; a string that the vocabulary file adds as a token is one id."""
    if any(token in text for token in added_tokens(path)):
        return np.array(whole_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return encode_plain(text, path)


def encode_plain(text: str, path: str) -> np.ndarray:
    """The ids of a text in which added tokens are text like any other."""
    try:
        return encoding(path)[0].encode_to_numpy(text)
    except ValueError:  # white space too long for the encoder's regular expression
        return np.frombuffer(vocabulary(path).encode([text])[0], "<u4")


def hash_words(docs: list[np.ndarray], opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of some documents, its highest token id, and where each document's words start.

    A word is a token and those after it, up to the next that starts with white space.
    """
    ids = np.concatenate(docs)
    firsts = np.cumsum([0] + [len(d) for d in docs[:-1]])
    begins = opens[ids]
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    within = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * (2 * within.astype(np.uint64) + np.uint64(1))
    return (np.add.reduceat(mixed, starts) * np.uint64(0xBF58476D1CE4E5B9), np.maximum.reduceat(ids, starts),
            np.searchsorted(starts, firsts))


def in_groups(docs: list[np.ndarray], size: int = 100_000) -> Iterator[list[np.ndarray]]:
    """The documents in groups of about ``size`` tokens, so that small ones are handled together."""
    group, held = [], 0
    for doc in docs:
        group.append(doc)
        held += len(doc)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def distinct_words(docs: list[np.ndarray], opens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each document the sorted hashes of its words, and how often it has each."""
    for group in in_groups(docs):
        hashes, _, firsts = hash_words(group, opens)
        for words in np.split(hashes, firsts[1:]):
            yield np.unique(words, return_counts=True)


def topic_words(docs: list[np.ndarray], opens: np.ndarray) -> np.ndarray:
    """The hash of one word for each document; the more rare words two have in common, the likelier it is the same.

    Byte-pair vocabularies number tokens from frequent to rare, so a word's highest id stands for its
    rarity. Words race with that speed and a luck that depends on the word alone; the first wins.
    """
    winners = []
    for group in in_groups(docs):
        hashes, rarity, firsts = hash_words(group, opens)
        luck = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        time = -np.log(((luck >> np.uint64(11)) + 0.5) / 2.0 ** 53) / (rarity + 1.0)
        best = np.minimum.reduceat(time, firsts)
        at = np.flatnonzero(time == np.repeat(best, np.diff(np.append(firsts, len(time)))))
        winners.append(hashes[at[np.searchsorted(at, firsts)]])
    return np.concatenate(winners) if winners else np.zeros(0, np.uint64)


def unpack(packed: bytes, opens: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed, np.uint16 if len(opens) <= 1 << 16 else np.uint32)


def count_shared_words(tokens: DataFrame, path: str) -> DataFrame:
    """Documents (shard, ids) -> (shard, word, n): in how many documents of the table a word is.

    A shard has a row for each word that several of its documents share.
    """
    def count(shard: pd.DataFrame) -> pd.DataFrame:
        opens = encoding(path)[1]
        words, n = np.unique(np.concatenate([w for w, _ in distinct_words([unpack(p, opens) for p in shard["ids"]], opens)]),
                             return_counts=True)
        return pd.DataFrame({"shard": shard["shard"].iloc[0], "word": words.view(np.int64), "here": n})

    counted = keep(tokens.select("shard", "ids").groupBy("shard").applyInPandas(count, "shard long, word long, here long"),
                   "shard-words")
    return (counted.where("here > 1").select("shard", "word")
            .join(counted.groupBy("word").agg(F.sum("here").alias("n")), "word").select("shard", "word", "n"))


class Index:
    """Inverted index of a shard's documents for BM25, over the words (sorted hashes) that they share."""

    def __init__(self, docs: list[np.ndarray], opens: np.ndarray, words: np.ndarray, rarity: np.ndarray, average: float):
        found = list(distinct_words(docs, opens))
        hashes, counts = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        doc = np.repeat(np.arange(len(docs)), [len(f[0]) for f in found])
        word = np.searchsorted(words, hashes)
        shared = np.searchsorted(words, hashes, "right") > word
        word, doc, counts = word[shared], doc[shared], counts[shared]
        length = np.array([len(d) for d in docs])[doc]
        score = rarity[word] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / average))
        self.words, self.first = word, np.searchsorted(doc, np.arange(len(docs) + 1))
        order = np.argsort(word, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.sizes = np.bincount(word, minlength=len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # words in many documents have a score for every document, which adds up faster than a list
        often = self.sizes * 8 > len(docs)
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.rows = np.zeros((often.sum(), len(docs)), np.float32)
        self.rows[self.row[word[often[word]]], doc[often[word]]] = score[often[word]]

    def neighbours(self, seed: int, unused: np.ndarray, most: int = 100) -> np.ndarray:
        """The ``most`` best unused documents among those that share words with the seed, best first."""
        words = self.words[self.first[seed]:self.first[seed + 1]]
        row = self.row[words]
        listed = words[row < 0]
        sizes = self.sizes[listed]
        at = np.repeat(self.starts[listed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = self.rows[row[row >= 0]].sum(axis=0) + np.bincount(self.doc[at], self.score[at], len(unused))
        found = np.flatnonzero(unused & (scores > 0))
        if len(found) > most:
            found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(lengths: np.ndarray, index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    unused = np.ones(len(lengths), bool)
    sequence = offset = following = 0
    seed, waiting = -1, []  # the open window's first document, and its best neighbours, best last
    doc = -1
    for _ in range(len(lengths)):
        for candidate in {seed: 0, doc: 0} if doc >= 0 else ():  # after the seed's neighbours, those of the last document
            if not waiting:
                seed, waiting = candidate, index.neighbours(candidate, unused)[::-1].tolist()
        if waiting:
            doc = waiting.pop()
        else:
            while not unused[following]:
                following += 1
            doc = seed = following
        unused[doc] = False
        start, opened = 0, offset == 0
        while start < lengths[doc]:
            length = min(window - offset, int(lengths[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, opened = sequence + 1, 0, True
        if offset and opened:
            seed, waiting = doc, []


def deal_to_shards(tokens: DataFrame, total: int, per_shard: int = SHARD) -> DataFrame:
    """Adds the shard of each document (row, size, topic): one for each topic, several for topics of many tokens.

    ``total`` is the sum of the sizes. A topic is split into parts of a 32nd of a shard, so
    that shards stay about equal.
    """
    part = per_shard / 32
    large = keep(tokens.groupBy("topic").agg(F.sum("size").alias("held")).where(F.col("held") > part)
                 .select("topic", F.ceil(F.col("held") / part).alias("parts")), "large-topics")
    piece = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))
    return (tokens.join(large, "topic", "left")
            .withColumn("shard", F.pmod(F.xxhash64("topic", piece), F.lit(parts_for(total, per_shard)))).drop("topic", "parts"))


def pack_documents(docs: DataFrame, path: str, window: int = 1024) -> DataFrame:
    """Documents (doc_id, text) -> the pieces of packed sequences.

    Every document becomes its ids by the vocabulary at ``path`` and a separator 0; a null
    or empty text is the separator alone. Returns doc_id, start and length of the piece
    in its document's ids, ids (little-endian 32-bit numbers), doc_tokens, sequence_id,
    and the piece's offset in the sequence. Each id lies in one piece. Sequences hold
    ``window`` ids, but for the last of each shard. Rows that repeat are packed each for
    itself; other columns are ignored.
    """
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kind = np.uint16 if len(encoding(path)[1]) <= 1 << 16 else np.uint32
        for texts in batches:
            ids = [np.append(encode(t, path), SEPARATOR).astype(kind) for t in texts]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids], "size": [len(i) for i in ids],
                                "topic": topic_words(ids, encoding(path)[1]).view(np.int64)})
        release_memory()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = keep(docs.select("doc_id", F.pandas_udf(tokenize, "ids binary, size long, topic long")(text).alias("encoded"))
                  .select("doc_id", "encoded.*")
                  .withColumn("row", F.monotonically_increasing_id()), "document-ids")

    rows, size = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    tokens = deal_to_shards(tokens, size)

    def pack(shard: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        opens = encoding(path)[1]
        shard = shard.sort_values("row")
        ids = [unpack(p, opens) for p in shard["ids"]]
        lengths = np.array([len(i) for i in ids])
        hashes, n = words["word"].to_numpy(np.int64).view(np.uint64), words["n"].to_numpy(float)
        order = np.argsort(hashes)
        index = Index(ids, opens, hashes[order], np.log1p((rows - n + 0.5) / (n + 0.5))[order], size / rows)
        pieces = pd.DataFrame(fill_windows(lengths, index, window), columns=["doc", "start", "length", "sequence", "offset"])
        doc = pieces["doc"].to_numpy()
        del index
        release_memory()
        return pd.DataFrame({
            "doc_id": shard["doc_id"].to_numpy()[doc], "start": pieces["start"], "length": pieces["length"],
            "ids": [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, pieces["start"], pieces["length"])],
            "doc_tokens": lengths[doc], "sequence_id": pieces["sequence"] + (int(shard["shard"].iloc[0]) << 32),
            "offset": pieces["offset"]})

    kind = dict(docs.dtypes)["doc_id"]
    return tokens.groupBy("shard").cogroup(count_shared_words(tokens, path).groupBy("shard")).applyInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids; each piece's ids as a checksum."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
