import random

import numpy as np
import pytest

import corpus_pipeline
from shelfwise.llm.bytepairs import tokenizer_file
from shelfwise.llm.packing import encode


@pytest.fixture
def corpus(spark, scratch, documents, odd_texts):
    """A made-up corpus: plain texts, labelled junk, copies, a shared passage, odd texts, and an input column ``quality_score``."""
    rng = random.Random(12)
    words = ["the", "river", "stone", "and", "keeps", "under", "light", "of", *("".join(rng.choices("aeinrst", k=6)) for _ in range(400))]
    plain = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=90))
    texts = plain + [f"{plain[i]} {passage}" for i in range(2)] + [plain[5]] * 30 + odd_texts + ["*** # 7 " * 40] * 20
    docs = documents(texts).withColumnRenamed("n_words", "quality_score").withColumnRenamed("row", "kept")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 92)) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, docs, texts, passage


def test_stages_hand_on_whole_documents(spark, corpus):
    folder, docs, texts, passage = corpus
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "test")
        assert docs.columns == corpus_pipeline.read_table(spark, folder, "documents").columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not [i for i in left["quality classifier"] if i >= len(texts) - 20]  # the junk
    assert set(range(62)) <= set(left["quality rules"]) and not {92, 93, 94, 95, 96} & set(left["quality rules"])
    assert [i for i in left["near copies"] if texts[i] == texts[5]] == [5]
    assert all(passage not in text for text in left["repeated passages"].values())
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    path = tokenizer_file("byte_bpe_50k.json")
    for doc_id, text in left["repeated passages"].items():
        ids = b"".join(pieces[pieces["doc_id"] == doc_id].sort_values("start")["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(text or "", path).tolist(), 0]


def test_an_empty_table_gives_nothing(spark, scratch, corpus):
    folder, docs, *_ = corpus
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_passages_of_fifty_words_go(spark, documents):
    rng = random.Random(3)  # made-up words
    def text(n):
        return " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(n))
    passage = text(55)
    docs = documents([f"{text(60)} {passage} {text(60)}" for _ in range(2)])
    left = corpus_pipeline.repeated_passages(spark, docs, "").collect()
    assert len(left) == 2 and all(passage not in r.text and len(r.text.split()) >= 119 for r in left)
