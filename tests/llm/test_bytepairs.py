import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from shelfwise.llm.bytepairs import decode, encode, encode_documents, read_ranks, tokenizer_file, vocabulary
from shelfwise.llm.packing import (
    SPLIT, Index, count_shared_words, deal_to_shards, distinct_words, encoding, pack_documents, topic_words,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_ids_equal_the_reference_encoder(path, odd_texts):
    ranks = read_ranks(path)
    assert ranks == read_ranks(tokenizer_file("byte_bpe_50k.json"))
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "1", "½", "é", "B", "!", "\xa0", "日", "😀", "\x1c", "'S"]
    texts = [t or "" for t in odd_texts] + ["".join(rng.choices(signs, k=rng.randint(0, 50))) for _ in range(3000)]
    own = vocabulary(path)
    for text, packed in zip(texts, own.encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text)
        assert own.decode(packed) == text.encode()


def test_every_character_is_split_as_the_reference_encoder_does(path):
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}a1{c}1!{c}" for c in characters[i:i + 2000]) for i in range(0, len(characters), 2000)]
    for text, packed in zip(texts, vocabulary(path).encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text)


def test_columns_round_trip(documents, odd_texts, path):
    docs = documents(odd_texts).withColumn("ids", encode(F.col("text"), path))
    for row in docs.select("text", decode(F.col("ids"), path).alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")
    both = {r.doc_id: r for r in encode_documents(docs.drop("ids"), path).collect()}
    for row in docs.collect():
        assert both[row.doc_id].ids == row.ids and bytes(both[row.doc_id].decoded).decode() == (row.text or "")
    assert encode_documents(docs.drop("ids").union(docs.drop("ids")), path).count() == 2 * len(odd_texts)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_packing_holds_every_id_once(documents, odd_texts, path):
    texts = odd_texts + ["<|endoftext|> and more"]
    docs = documents(texts, ids=[*range(len(odd_texts)), None])
    pieces = pack_documents(docs, path, window=256).toPandas()
    own = vocabulary(path)
    for doc_id, text in zip([*range(len(odd_texts)), None], texts):
        mine = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id].sort_values("start")
        assert b"".join(mine["ids"]) == own.encode([text or ""])[0] + bytes(4)
        assert (mine["start"] == mine["length"].cumsum() - mine["length"]).all()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces["offset"] == pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]).all()
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.max() == 256 and (sizes < 256).sum() <= 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_added_tokens_are_one_id(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    texts = ["one<|endoftext|> two", "<|endoftext|>", "<|endoftext|><|endoftext|>\n  x", "<|endoftext", "plain text"]
    pieces = pack_documents(documents(texts), path).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces["ids"][pieces["doc_id"] == i]), "<u4").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids + [0]


def test_words_are_counted_one_by_one_over_all_shards(spark, path):
    rng = np.random.default_rng(2)
    docs = [rng.integers(300, 50_000, 3000).astype(np.uint16) for _ in range(60)]
    rows = [(i % 3, d.tobytes()) for i, d in enumerate(docs)]
    expected = Counter(w for words, _ in distinct_words(docs, encoding(path)[1]) for w in words.view(np.int64).tolist())
    found = count_shared_words(spark.createDataFrame(rows, "shard long, ids binary"), path).collect()
    assert found and all(expected[r.word] == r.n for r in found)


def test_neighbours_are_scored_by_all_shared_words():
    # ids are words; 20 rare words each lead to another document, 40 common ones to the last
    docs = [np.arange(60), *[np.array([i, *range(100 + 50 * i, 149 + 50 * i)]) for i in range(20)], np.arange(20, 60),
            *[np.arange(20, 60)[i::2].repeat(2) for i in range(2)]]
    opens = np.ones(2000, bool)
    words, n = np.unique(np.concatenate([w for w, _ in distinct_words(docs, opens)]), return_counts=True)
    index = Index(docs, opens, words[n > 1], np.log1p((len(docs) - n + 0.5) / (n + 0.5))[n > 1], 50)
    found = index.neighbours(0, np.arange(len(docs)) > 0).tolist()
    assert found[0] == 21 and sorted(found) == list(range(1, len(docs)))


def test_related_documents_share_a_shard(spark):
    # made-up ids: every document has 100 common words; pairs also share 80 of 100 rare ones; 1,500 are one text
    rng = np.random.default_rng(3)
    docs, opens = [], np.ones(50_000, bool)
    for _ in range(500):
        shared = rng.integers(5000, 50_000, 80)
        docs += [np.concatenate([np.arange(100), shared, rng.integers(5000, 50_000, 20)]) for _ in range(2)]
    docs += [np.arange(300, 500)] * 1500
    rows = [(i, 200, t) for i, t in enumerate(topic_words(docs, opens).view(np.int64).tolist())]
    tokens = spark.createDataFrame(rows, "row long, size long, topic long")
    for shards in (2, 10):  # a shard holds hundreds of documents, so that a pair is small beside its 32nd part
        dealt = deal_to_shards(tokens, 500_000, 500_000 // shards).toPandas().sort_values("row")["shard"].to_numpy()
        assert len(dealt) == len(docs) and len(set(dealt)) == shards
        assert (dealt[:1000:2] == dealt[1:1000:2]).mean() > 0.6
        assert np.bincount(dealt).max() < 2 * len(docs) / shards
