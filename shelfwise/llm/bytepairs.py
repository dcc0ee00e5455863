"""Byte-level BPE encoding and decoding without regular expressions.

Texts are split the way GPT-2 vocabularies expect: contractions, then runs of letters,
of numbers and of other signs with one blank before them, then white space. An automaton
over character classes does this. What it does on a stretch of text is a function from
state to state, and functions compose in any grouping, so the scan runs over many
stretches at once. Each split-off piece is then merged pair by pair, lowest rank first,
and remembered.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import read_table, release_memory

#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 250_000
#: Characters that are split at once.
BATCH = 1 << 20
#: Bytes from which on a piece is merged by itself.
LONG = 64

LETTER, NUMBER, OTHER, JOINED_BLANK, SPACE, LAST_SPACE, SHORT_ENDING, LONG_ENDING = range(8)
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
#: The character classes that vocabularies split by, as regular expressions name them.
CLASSES = {r"\p{L}": LETTER, r"\p{N}": NUMBER, r"\s": SPACE}


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece starts with it."""
    if kind == JOINED_BLANK:
        return AFTER_BLANK, True
    if kind == LAST_SPACE:
        return START, True
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (START if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state not in (IN_OTHER, AFTER_BLANK):
            return (ONE_LEFT if kind == SHORT_ENDING else TWO_LEFT), True
        kind = OTHER
    inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[kind]
    return inside, state not in (inside, AFTER_BLANK)


@lru_cache(1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states and piece starts by (state, kind), products of functions, results by (function, state).

    Kinds 8 to 15 are kinds 0 to 7 for the first character of a text, where any state counts as START.
    """
    table = [[step(START if kind > 7 else state, kind % 8) for kind in range(16)] for state in range(8)]
    after, starts = (np.array([[cell[i] for cell in row] for row in table], np.uint8) for i in (0, 1))
    functions = [tuple(after[:, kind].tolist()) for kind in range(16)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows until every product is known
        for kind in range(16):
            g = tuple(int(after[s, kind]) for s in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
    products = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return after, starts, products, np.array(functions, np.uint8)


def states_before(kinds: np.ndarray, products: np.ndarray, functions: np.ndarray, width: int = 64) -> np.ndarray:
    """The automaton's state before each of a row of functions, by a scan over stretches of them."""
    rows = -(-len(kinds) // width)
    if rows == 1:
        states = np.zeros(len(kinds), np.uint8)
        for i in range(1, len(kinds)):
            states[i] = functions[kinds[i - 1], states[i - 1]]
        return states
    grid = np.zeros(rows * width, np.uint16)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    whole = grid[0]
    for column in grid[1:]:
        whole = products[whole, column]
    states = np.empty((width, rows), np.uint8)
    states[0] = states_before(whole, products, functions)
    for i in range(1, width):
        states[i] = functions[grid[i - 1], states[i - 1]]
    return states.T.ravel()[:len(kinds)]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER by code point.

    Versions of Unicode differ in what they call a letter. This asks the tiktoken library, with a
    vocabulary of single bytes, which of all characters are in a class.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, OTHER, np.uint8)
    for name, kind in CLASSES.items():
        of_class = tiktoken.Encoding(name, pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(of_class.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(texts: list[str]) -> np.ndarray:
    """Where pieces start in the texts put one after another."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.array([], np.int64)
    kinds = character_kinds()[codes]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)[sizes > 0]
    last = np.zeros(len(codes), bool)
    last[ends - 1] = True
    following = np.append(codes[1:], 0)
    following[last] = 0
    space = kinds == SPACE
    final = space & ~last & ~np.append(space[1:], True)
    kinds[final] = np.where(codes[final] == 32, JOINED_BLANK, LAST_SPACE)
    marks = np.flatnonzero((codes == 39) & ~last)
    if len(marks):
        one, two = following[marks], following[np.minimum(marks + 1, len(codes) - 1)]
        is_pair = lambda a, b: (one == ord(a)) & (two == ord(b))
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        kinds[marks[is_pair("r", "e") | is_pair("v", "e") | is_pair("l", "l")]] = LONG_ENDING
    kinds[ends[:-1]] += 8
    kinds[0] += 8
    after, starts, products, functions = automaton()
    return np.flatnonzero(starts[states_before(kinds, products, functions), kinds])


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id, from a ``.tiktoken`` rank file or the ``.json`` file of a byte-level BPE."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        letters = byte_letters()
        return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
                if token not in special}
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Vocabulary(dict):
    """Piece of text -> its ids as little-endian 32-bit numbers, as far as they have been worked out."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        size = self.none = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:i]] * size + ranks[t[i:]]): r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each two tokens make together, or ``none``."""
        wanted = left * self.none + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.none)

    def learn(self, pieces: list[str]) -> None:
        """Work out short pieces, those of equal length together.

        In every turn each piece merges its pair of lowest rank, the first of equals,
        until none of its pairs has a rank.
        """
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) < LONG:
                names, found = by_length.setdefault(len(data), ([], []))
                names.append(piece)
                found.append(data)
        for width, (names, found) in by_length.items():
            tokens = self.single[np.frombuffer(b"".join(found), np.uint8)].reshape(-1, width)
            ranks, who = self.pair_ranks(tokens[:, :-1], tokens[:, 1:]), np.arange(len(names))
            while len(who):
                row, at = np.arange(len(who)), ranks.argmin(axis=1)
                done = ranks[row, at] == self.none
                packed = tokens[done].astype("<u4").tobytes()
                for i, name in enumerate(who[done].tolist()):
                    self[names[name]] = packed[4 * width * i:4 * width * (i + 1)]
                tokens, ranks, who, at = tokens[~done], ranks[~done], who[~done], at[~done]
                row = np.arange(len(who))
                tokens[row, at] = ranks[row, at]
                stays = np.ones(tokens.shape, bool)
                stays[row, at + 1] = False
                tokens = tokens[stays].reshape(len(who), width - 1)
                stays = np.ones(ranks.shape, bool)
                stays[row, at] = False
                ranks = ranks[stays].reshape(len(who), width - 2)
                width -= 1
                for left in (at - 1, at):
                    fits = (left >= 0) & (left < width - 1)
                    r, c = row[fits], left[fits]
                    ranks[r, c] = self.pair_ranks(tokens[r, c], tokens[r, c + 1])
                if width == 1:
                    packed = tokens.astype("<u4").tobytes()
                    for i, name in enumerate(who.tolist()):
                        self[names[name]] = packed[4 * i:4 * i + 4]
                    break

    def __missing__(self, piece: str) -> bytes:
        """A long piece; it isn't remembered."""
        return np.array(self.merge_long(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()

    def merge_long(self, data: bytes) -> list[int]:
        """The same for one piece, with a heap of pairs."""
        ranks, n = self.ranks, len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            if end[i] < 0 or end[i] == n or end[end[i]] != stop:
                continue  # one of the two parts has changed
            end[end[i]], end[i] = -1, stop
            if stop < n:
                before[stop] = i
            for a in (before[i], i):
                if a >= 0 and end[a] < n and (r := ranks.get(data[a:end[end[a]]])) is not None:
                    heapq.heappush(heap, (r, a, end[end[a]]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        out, at = [], 0
        while at < len(texts):
            stop, size = at, 0
            while stop < len(texts) and (size < BATCH or stop == at):
                size += len(texts[stop])
                stop += 1
            part = texts[at:stop]
            starts = piece_starts(part)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
            joined, cuts = "".join(part), np.append(starts, ends[-1]).tolist()
            pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
            if len(self) >= REMEMBERED:
                self.clear()
            self.learn([p for p in set(pieces) if p not in self])
            packed = list(map(self.__getitem__, pieces))
            stops = np.searchsorted(starts, ends).tolist()
            out += [b"".join(packed[a:b]) for a, b in zip([0, *stops], stops)]
            at = stop
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the encoded bytes."""
        return np.cumsum(self.lengths[ids])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for, each token written to its offsets."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for i in range(0, len(ids), BATCH):
            part = ids[i:i + BATCH]
            ends, lengths = self.offsets(part), self.lengths[part]
            source = np.repeat(self.places[part] - (ends - lengths), lengths)
            out.append(self.letters[source + np.arange(len(source))].tobytes())
        return b"".join(out)


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file; a worker reads it once."""
    return Vocabulary(read_ranks(path))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """Text -> ids as little-endian 32-bit numbers (binary). A null text counts as empty.

    Strings of special tokens are ordinary text. Every executor must be able to read ``path``.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(vocabulary(path).encode(texts.to_list()), dtype=object)

    return F.pandas_udf(run, "binary")(F.coalesce(text.cast("string"), F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """Ids as ``encode`` returns them -> the bytes of the text."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([vocabulary(path).decode(p) for p in packed], dtype=object)

    return F.pandas_udf(run, "binary")(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Documents (doc_id, text) -> (doc_id, ids, decoded), one row each: what ``encode`` and ``decode`` return.

    Both happen in one Python step, which loads the vocabulary once and hands on a few texts at a time.
    A null text counts as empty, rows that repeat are encoded each for itself, and other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = vocabulary(path)
        for batch in batches:
            sizes = batch["text"].str.len()
            for _, part in batch.groupby((sizes.cumsum() - sizes) // BATCH, sort=False):
                ids = own.encode(part["text"].to_list())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": list(map(own.decode, ids))})
        release_memory()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).mapInPandas(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary, decoded binary")


def run_encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
