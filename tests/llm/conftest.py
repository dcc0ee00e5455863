import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, shard int, n_words string, row string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; extra columns bear names that operators use themselves."""
    def build(texts, ids=None, lang="en"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, lang, "made up", len(t or ""), 7, "x", "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCUMENT).repartition(3)
    return build


@pytest.fixture
def odd_texts():
    """Made-up texts: null, empty, blank, one word, signs only, repeated, very long, non-Latin."""
    words = random.Random(5)
    long = " ".join("".join(words.choices("aeinrst", k=words.randint(1, 9))) for _ in range(30_000))
    plain = " ".join(words.choices(["the", "of", "river", "stone", "and", "light", "keeps", "under", "a"], k=120))
    return [None, "", " \n\t ", "word", "?!", plain, plain, long, "日本語 текст ½ 😀", " " * 5000, "a" * 5000]
