"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` stores what a
stage returns in the shared workspace and reads it again for the next. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.bytepairs import tokenizer_file
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.rules import apply_quality_rules
from shelfwise.llm.simhash import drop_near_copies
from shelfwise.llm.suffixes import drop_repeats
from shelfwise.llm.tables import keep, read_table

PASSAGE = 272  # bytes, about 50 words; the shortest that can be looked for


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model, learned from the labels, rates 0.5 or more."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_quality(whole, model).where("quality_score >= 0.5").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    # stored first: a filter on the verdict would work out its distances again for every condition
    return keep(apply_quality_rules(docs).select("row", "kept"), "judged-documents").where("kept").select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of some 50 words or more that occur more than once."""
    return drop_repeats(docs, PASSAGE).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality classifier", quality_classifier), ("quality rules", quality_rules),
          ("near copies", near_copies), ("repeated passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
