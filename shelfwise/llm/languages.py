"""Language identification by word frequencies, with shorter and shorter letter groups for unseen words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import held_out, keep, read_table

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Documents that the frequencies are learned from, words and letter groups that are kept, words a worker remembers.
SAMPLE, KNOWN, REMEMBERED = 20_000, 60_000, 300_000
SMOOTHING = 10


class LanguageModel(dict):
    """Word -> row of ``scores``, which holds log frequencies by language; -1 for a word without letters."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        super().__init__()
        self.languages = languages
        self.words, table = self.log_frequencies(words)
        self.grams, table_of_grams = self.log_frequencies(grams)
        self.gram_scores = np.vstack([table_of_grams, np.zeros(len(languages))])  # the last row is for unknown letters
        self.known, self.scores, self.room = len(table), table, table
        self.update(self.words)

    def log_frequencies(self, counts: pd.DataFrame) -> tuple[dict[str, int], np.ndarray]:
        """Rows (lang, item, n) -> the row number of each item, and its smoothed log share in each language.

        Each language is given ``SMOOTHING`` items more, shared out as in all languages together. A language
        with little text thus gives no more to items that it lacks than their share in the whole.
        """
        items = {item: i for i, item in enumerate(counts["item"].unique())}
        table = np.zeros((len(items), len(self.languages)))
        table[counts["item"].map(items), counts["lang"].map(self.languages.index)] = counts["n"]
        table += SMOOTHING * table.sum(axis=1, keepdims=True) / max(1, table.sum())
        return items, np.log(table / table.sum(axis=0)) if items else table

    def back_off(self, words: list[str]) -> np.ndarray:
        """For each word the mean over its longest letter groups that are known at all."""
        groups = [self.known_groups(f"<{word}>") for word in words]
        sizes = np.fromiter(map(len, groups), np.int64, len(groups))
        rows = self.gram_scores[np.fromiter(chain.from_iterable(groups), np.int64, sizes.sum())]
        return np.add.reduceat(rows, np.cumsum(sizes) - sizes) / sizes[:, None]

    def known_groups(self, marked: str) -> list[int]:
        for length in range(LONGEST, 0, -1):
            found = [i for at in range(len(marked) - length + 1)
                     if (i := self.grams.get(marked[at:at + length])) is not None]
            if found:
                return found
        return [-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = WORD.findall((text or "").lower())
        if len(self) > self.known + REMEMBERED:
            self.clear()
            self.update(self.words)
            self.scores = self.scores[:self.known]
        fresh = [w for w in set(words) if w not in self]
        rows = len(self.scores)
        if fresh:
            with_letters = [w for w in fresh if any(map(str.isalpha, w))]
            self.update(dict.fromkeys(fresh, -1))
            self.update({w: rows + i for i, w in enumerate(with_letters)})
            if with_letters:
                self.extend(self.back_off(with_letters))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        at = at[at >= 0]
        if not len(at) or not self.languages:
            return "und", 0.0
        total = self.scores[at].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def extend(self, rows: np.ndarray) -> None:
        """Add rows to ``scores``; its memory doubles when it is full, so most calls copy nothing."""
        used = len(self.scores)
        if used + len(rows) > len(self.room):
            self.room = np.zeros((2 * (used + len(rows)), len(self.languages)))
            self.room[:used] = self.scores
        self.room[used:used + len(rows)] = rows
        self.scores = self.room[:used + len(rows)]


def learn_languages(docs: DataFrame, sample: int = SAMPLE, known: int = KNOWN) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) outside the held-out third whose lang isn't null.

    About ``sample`` documents are read, chosen by a hash of their id, and the ``known``
    most frequent words and letter groups are kept.
    """
    docs = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    words = keep(chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("item"))
                 .groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    marked = F.concat(F.lit("<"), "item", F.lit(">"))
    groups = F.flatten(F.array(*[
        F.when(F.length("item") + 2 >= n, F.transform(F.sequence(F.lit(1), F.length("item") + 3 - n),
                                                      lambda i: marked.substr(i, F.lit(n)))).otherwise(F.array())
        for n in range(1, LONGEST + 1)]))
    grams = words.select("lang", "n", F.explode(groups).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))
    top = lambda counts: counts.orderBy(F.desc("n"), "lang", "item").limit(known).toPandas()
    languages = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]
    return LanguageModel(languages, top(words), top(grams))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents (doc_id, text) -> (doc_id, lang_pred, score), one row each; only the text is looked at.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.words, model.scores, model.grams, model.gram_scores))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel.__new__(LanguageModel)
        own.languages, own.words, own.scores, own.grams, own.gram_scores = shared.value
        own.known, own.room = len(own.scores), own.scores
        own.update(own.words)
        for texts in batches:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text").cast("string"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def run_identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, source_dir, "documents")
    return (identify_languages(docs, learn_languages(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
