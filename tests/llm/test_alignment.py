from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from shelfwise.llm import alignment
from shelfwise.llm.alignment import align_tokenizers, byte_tokens, merge_ends, sentence_pieces, split_merge
from shelfwise.llm.bytepairs import tokenizer_file


@pytest.mark.parametrize("size", [1, 3, 16, 256])
def test_pieces_are_equal_and_groups_end_where_both_rows_do(size):
    rng = np.random.default_rng(size)
    for n, m in [(0, 0), (1, 1), (50, 70), (400, 300), (1000, 3)]:
        a, b = (np.unique(np.append(rng.integers(0, 900, k), [900] * (k > 0))) for k in (n, m))
        i, j = split_merge(a, b, size)
        assert (i + j == np.arange(0, len(a) + len(b), size)).all()
        groups, cuts = merge_ends(a, b, size), np.intersect1d(a, b)
        assert all((g == np.searchsorted(cuts, ends)).all() for g, ends in zip(groups, (a, b)))


def plain_alignment(texts, a_path, b_path):
    tokenizer, tokens = tokenizers.Tokenizer.from_file(a_path), byte_tokens(a_path)
    tokenizer.encode_special_tokens = True
    model, pieces = sentence_pieces(b_path)
    found, documents = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = tokenizer.encode(data.decode(), add_special_tokens=False).ids, model.encode(text or "")
        if not text or b"".join(tokens[i] for i in a) != data or b"".join(pieces[i] for i in b) != data:
            found.append((0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for names, ids in ((tokens, a), (pieces, b))]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, stops) if last < e <= cut] for ids, stops in zip((a, b), ends)])
            last = cut
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        documents.update(links.keys())
        found.append((len(a), len(b), groups, links))
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    return [(n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if documents[p] == best[p[0]]),
             sum(n * documents[p] for p, n in links.items()),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) for n_a, n_b, groups, links in found]


def test_alignment_equals_brute_force(documents, odd_texts, monkeypatch):
    a_path, b_path = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = [t for t in odd_texts if len(t or "") < 10_000] + [
        "changed by one of them: ▁", "<|endoftext|> and <s> are text", "ab" * 3000, "\x00 \x01", " leading", "don't  stop\n\n\n now", "the river"]
    monkeypatch.setattr(alignment, "SHARE", 500)
    docs = documents(texts, ids=[*range(len(texts) - 1), None])
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, a_path, b_path).collect()}
    expected = plain_alignment(texts, a_path, b_path)
    assert found == dict(zip([*range(len(texts) - 1), None], expected))
    assert any(n_links > n_a for n_a, _, _, n_links, *_ in expected)
    assert align_tokenizers(docs.limit(0), a_path, b_path).count() == 0
    twice = align_tokenizers(docs.where(F.col("doc_id").isNull()).union(docs.where(F.col("doc_id").isNull())), a_path, b_path)
    assert [r.count_sum for r in twice.collect()] == [2 * found[None][3]] * 2


def test_ends_of_groups_take_a_bit_for_each_token():
    texts = ["the river runs past the old mill and on to the sea", "", "ab"]
    found = alignment.align_texts(texts, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert found["n_a"][0] > 8 and found["n_a"][1] == 0
    for side in "ab":
        assert found[f"{side}_last"].str.len().to_list() == [(n + 7) // 8 for n in found[f"n_{side}"]]
