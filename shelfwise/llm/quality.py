"""Quality scores by a generalised additive model with pairwise interactions.

Texts become a few numbers, each number a bin. The model holds a table for every feature
and for the most useful pairs of features; a score adds up one entry from each. The
tables are learned by boosting: turn by turn, each feature's table gains a shallow tree
fitted to what is still unexplained, then each pair's.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import held_out, keep, read_table

UPPER, DIGITS, SYMBOLS, STOPS = (bytes(s, "ascii") for s in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>=_~^@{}[]\\+", ".,;:!?"))
FEATURES = ["log_bytes", "word_length", "upper", "digits", "symbols", "stops", "exclamations", "beyond_ascii",
            "distinct_words", "same_as_last_word", "same_lines", "line_words"]
#: Labelled documents that the tables are learned from.
SAMPLE = 20_000
BINS, TURNS, PAIR_TURNS, PAIRS, RATE, PRIOR = 32, 300, 100, 6, 0.1, 1.0


def text_features(text: str | None) -> list[float]:
    """The numbers in FEATURES; all zero for a null or empty text."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * len(FEATURES)
    words, lines = data.split(), data.split(b"\n")
    size, n = len(data), max(1, len(words))
    share = lambda signs: 1 - len(data.translate(None, signs)) / size
    return [np.log(size), sum(map(len, words)) / n, share(UPPER), share(DIGITS), share(SYMBOLS), share(STOPS),
            data.count(b"!") / n, 1 - len((text or "").encode("ascii", "ignore")) / size, len(set(words)) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), np.log(n / len(lines) + 1)]


def best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    left, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gains = left ** 2 / (w + PRIOR) + (slope.sum() - left) ** 2 / (weight.sum() - w + PRIOR)
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, 0)


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps for a row of bins from a tree with up to 2 ** depth leaves."""
    gain, cut = best_cut(slope, weight) if depth else (0.0, 0)
    if gain <= slope.sum() ** 2 / (weight.sum() + PRIOR) + 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + PRIOR))
    return np.concatenate([tree(slope[:cut], weight[:cut], depth - 1), tree(slope[cut:], weight[cut:], depth - 1)])


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the steps of the best single cut along both sides of a grid of bins."""
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
    quarters = [(x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
                 x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]) for x in (s, w)]
    gains = sum(a ** 2 / (b + PRIOR) for a, b in zip(*quarters))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.array([a[i, j] / (b[i, j] + PRIOR) for a, b in zip(*quarters)]).reshape(2, 2)
    return float(gains[i, j]), np.repeat(np.repeat(steps, [i + 1, len(slope) - i - 1], 0), [j + 1, len(slope) - j - 1], 1)


class AdditiveModel:
    """Bin edges, a start value, and tables by feature and by pair of features."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        self.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        self.tables = np.zeros((len(self.edges), BINS))
        self.pairs: list[tuple[int, int]] = []
        self.grids = np.zeros((0, BINS, BINS))
        bins, total = self.bins(values), np.full(len(labels), self.start)

        def unexplained(at: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return (np.bincount(at, labels - chance, cells), np.bincount(at, chance * (1 - chance), cells))

        for _ in range(TURNS):
            for f, own in enumerate(bins.T):
                step = RATE * tree(*unexplained(own, BINS))
                self.tables[f] += step
                total += step[own]
        grid = lambda pair: bins[:, pair[0]] * BINS + bins[:, pair[1]]
        fit = lambda at: pair_tree(*(x.reshape(BINS, BINS) for x in unexplained(at, BINS * BINS)))
        self.pairs = sorted(combinations(range(len(self.edges)), 2), key=lambda p: -fit(grid(p))[0])[:PAIRS]
        self.grids = np.zeros((len(self.pairs), BINS, BINS))
        for _ in range(PAIR_TURNS):
            for p, pair in enumerate(self.pairs):
                at = grid(pair)
                step = RATE * fit(at)[1]
                self.grids[p] += step
                total += step.ravel()[at]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of features."""
        bins, total = self.bins(values), np.full(len(values), self.start)
        for table, own in zip(self.tables, bins.T):
            total += table[own]
        for grid, (a, b) in zip(self.grids, self.pairs):
            total += grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel | None:
    """Learn from documents (doc_id, text) with labels (doc_id, quality) outside the held-out third.

    About ``sample`` labelled documents are read, chosen by a hash of their id. Labels
    other than 0 and 1 are ignored. Returns None if none are left.
    """
    labels = keep(labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
                  .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label")), "labels")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 20)) < share * (1 << 20)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts], dtype=object)

    rows = (docs.where(chosen("doc_id")).select("doc_id", F.pandas_udf(measure, "array<double>")("text").alias("values"))
            .join(labels.where(chosen("labelled")), F.col("doc_id") == F.col("labelled")).select("values", "label")
            .toPandas())  # about ``sample`` rows of a few numbers
    return AdditiveModel(np.stack(rows["values"].to_list()), rows["label"].to_numpy()) if len(rows) else None


def score_quality(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """The documents with ``quality_score``, from 0 to 1; only the text is looked at.

    A null text scores as an empty one. Without a model every text scores 0.5.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(values) if model else np.full(len(values), 0.5))

    return docs.withColumn("quality_score", F.pandas_udf(score, "double")(F.col("text").cast("string")))


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two thirds of the documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, read_table(spark, source_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
