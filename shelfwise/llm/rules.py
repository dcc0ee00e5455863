"""Quality rules for texts, in DataFrame functions only.

Texts that are too short or repeat themselves fail outright. For the rest, histograms of
character classes and of common words are compared with those of each language by
Jensen-Shannon distance. Which words are common, and both histograms, come from all sound
documents of every language in the table.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.tables import keep, read_table

#: How many of its most frequent words a language's reference has.
COMMON_WORDS = 12
#: Character classes beside white space; what is in none of them is a class too.
CLASSES = {"upper": "A-Z", "digit": "0-9", "stop": ".,;:!?", "symbol": "#*$%&|<>"}
SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add counts of words, symbols, repetitions and character classes to documents with a text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    solid = reduce(lambda rest, sign: F.replace(rest, F.lit(sign), F.lit("")), " \t\n\x0b\x0c\r", text)
    docs = docs.select(
        "*", split_words(text).alias("_words"), lines.alias("_lines"),
        F.length(solid).cast("long").alias("word_chars"),
        *[F.length(F.regexp_replace(text, f"[^{signs}]+", "")).alias(f"_{kind}") for kind, signs in CLASSES.items()])
    # a window's hash stands above its place, so that sorting puts equal windows side by side
    docs = docs.select("*", F.size("_words").cast("long").alias("n_words"),
                       F.ceil(F.log2(F.size("_words") + 2)).cast("int").alias("_bits"))
    docs = docs.select("*", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")).alias("_places"))
    word = lambda i: F.get("_words", i)
    windows = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(word(i), word(i + 1), word(i + 2)), F.col("_bits")).bitwiseOR(i)))
    docs = docs.select("*", F.sort_array(windows).alias("_windows"))
    window = lambda i: F.get("_windows", i)
    place = lambda i: window(i).bitwiseAND(F.col("_places") - 1)
    # in a text of millions of words few bits of the hash are left, so the words decide
    same = lambda i, k: word(place(i).cast("int") + k) == word(place(i + 1).cast("int") + k)
    pairs = F.when(F.size("_windows") >= 2, F.filter(
        F.sequence(F.lit(0), F.size("_windows") - 2),
        lambda i: window(i).bitwiseXOR(window(i + 1)).between(0, F.col("_places") - 1) & same(i, 0) & same(i, 1) & same(i, 2)))
    docs = docs.select("*", pairs.alias("_pairs"))
    places = F.array_sort(F.array_union(F.transform("_pairs", place), F.transform("_pairs", lambda i: place(i + 1))))
    long = lambda n: F.lit(n).cast("long")
    covered = F.aggregate(places, F.struct(long(0).alias("n"), long(-3).alias("last")),
                          lambda s, p: F.struct((s["n"] + F.least(long(3), p - s["last"])).alias("n"), p.alias("last")),
                          lambda s: s["n"])
    measures = ["word_chars", F.col("_symbol").cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, long(0)).alias("n_repeat_words"),
                F.array(*[F.col(f"_{kind}") for kind in CLASSES], (F.length(text) - F.col("word_chars")).cast("int"),
                        F.length(text)).alias("_characters")]
    return docs.select("row", "lang", "n_words", *measures)


def shares(counts: Column) -> Column:
    """Counts of some kinds and, last, of everything -> the share of each kind and of the rest."""
    total = F.greatest(F.element_at(counts, -1), F.lit(1))
    kinds = F.transform(F.slice(counts, 1, F.size(counts) - 1), lambda n: n / total)
    rest = F.aggregate(kinds, F.lit(1.0), lambda left, share: left - share)
    return F.concat(kinds, F.array(F.greatest(rest, F.lit(0.0))))


def common_words(sound: DataFrame) -> list[str]:
    """The most frequent words of each language, in lower case."""
    counts = (sound.where(F.col("lang").isNotNull())
              .select("lang", F.explode_outer(split_words(F.lower("row.text"))).alias("word"))
              .where("word is not null").groupBy("lang", "word").count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).select("word").distinct()
    return sorted(r["word"] for r in found.collect())  # COMMON_WORDS rows a language at most


def add_common_shares(measured: DataFrame, words: list[str]) -> DataFrame:
    """Add ``_common``: place in ``words`` and share of the text for each common word that it has."""
    forms = sorted({form for w in words for form in (w, w.capitalize())})
    known = F.transform(F.filter(split_words(F.col("row.text").cast("string")), lambda w: w.isin(forms)), F.lower)
    measured = measured.withColumn("_known", F.coalesce(known, F.array().cast("array<string>")))
    return measured.withColumn("_common", F.transform(F.array_distinct("_known"), lambda w: F.struct(
        (F.array_position(F.lit(words), w) - 1).cast("int").alias("at"),
        ((F.size("_known") - F.size(F.array_remove("_known", w))) / F.col("n_words")).alias("share")))).drop("_known")


def part(p: Column, q: Column) -> Column:
    """What a kind with shares p and q adds to twice the Jensen-Shannon divergence."""
    one = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return one(p) + one(q)


def distance(twice: Column) -> Column:
    """Jensen-Shannon distance, from 0 for equal to 1 for disjoint distributions."""
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def characters_distance(found: Column, reference: Column) -> Column:
    return distance(F.aggregate(F.zip_with(found, reference, part), F.lit(0.0), lambda total, x: total + x))


def words_distance(found: Column, reference: Column) -> Column:
    """Distance of the common words in a text from a reference: the share of each, and last of all other words."""
    rest = F.element_at(reference, -1)
    # a word that the text lacks adds its share in the reference
    sums = F.aggregate(found, F.struct((1 - rest).alias("twice"), F.lit(1.0).alias("left")), lambda s, w: F.struct(
        (s["twice"] + part(w["share"], F.get(reference, w["at"])) - F.get(reference, w["at"])).alias("twice"),
        (s["left"] - w["share"]).alias("left")), lambda s: s["twice"] + part(F.greatest(s["left"], F.lit(0.0)), rest))
    return distance(sums)


def closest(found: str, references: list[list[float]], apart) -> Column:
    """The least distance from any reference."""
    held = F.from_json(F.lit(json.dumps(references)), "array<array<double>>")  # one literal for any number of languages
    return F.array_min(F.transform(held, lambda r: apart(F.col(found), r)))


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50,
                        characters_apart: float = 0.28, words_apart: float = 0.25, words_needed: int = 200,
                        documents_needed: int = 10) -> DataFrame:
    """Documents (text, lang) -> the same rows with counts, ``base_failed`` and ``kept``.

    A text fails at once with fewer than ``least_words`` words or if more than
    ``most_repeated`` percent of them lie in three-word windows that occur twice. It goes
    too if its character classes are further than ``characters_apart`` from every
    language's, or, from ``words_needed`` words on, its common words further than
    ``words_apart``. A null text has no words. Every value of ``lang`` with ``documents_needed`` sound
    texts has a reference made of them, so a few odd texts can't vouch for each other. The words of texts
    whose ``lang`` is null or has no reference are not judged; without any reference nothing more
    is judged. Rows that repeat are judged each for itself, and the columns of the documents are
    kept together in ``row``, so that their names can't clash with those of the results.
    """
    row = F.struct(*docs.columns).alias("row")
    measured = keep(measure_texts(docs.select(row, "text", "lang")).withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "text-measures")
    measured = measured.withColumn("_characters", shares(F.col("_characters")))
    sound = measured.where(~F.col("base_failed") & F.col("lang").isNotNull())
    averages = sound.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.avg(F.col("_characters")[i]) for i in range(len(CLASSES) + 2)]).alias("characters"))
    averages = averages.where(F.col("n") >= documents_needed).collect()  # a row for each language
    if not averages:
        return measured.withColumn("kept", ~F.col("base_failed"))
    known = F.col("lang").isin([r["lang"] for r in averages])
    sound = sound.where(known)
    words = common_words(sound)
    common = {r["lang"]: [0.0] * len(words) for r in averages}
    texts = {r["lang"]: r["n"] for r in averages}
    # explode() would add a filter that works out the shares once more for each word
    for r in (add_common_shares(sound, words).select("lang", F.explode_outer("_common").alias("word")).where("word is not null")
              .groupBy("lang", "word.at").agg(F.sum("word.share").alias("share")).collect()):  # languages x words at most
        common[r["lang"]][r["at"]] = r["share"] / texts[r["lang"]]
    measured = add_common_shares(measured, words).select(
        "*", closest("_characters", [r["characters"] for r in averages], characters_distance).alias("characters_apart"),
        closest("_common", [[*c, max(0.0, 1 - sum(c))] for c in common.values()], words_distance).alias("words_apart"))
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("characters_apart") <= characters_apart)
                               & (~F.coalesce(known, F.lit(False)) | (F.col("n_words") < words_needed)
                                  | (F.col("words_apart") <= words_apart)))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules count in every document, and which documents stay."""
    judged = apply_quality_rules(read_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
