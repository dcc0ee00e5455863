import random

from shelfwise.llm import suffixes
from shelfwise.llm.suffixes import common_prefix, cut_repeats, drop_repeats, front_code, merge_runs


def plain_cut(texts, length):
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(t, gone) if not g), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())


def test_merging_front_coded_runs_sorts_and_measures_prefixes():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 9))) for _ in range(5)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [m[2] for m in merged]
    assert strings == sorted(sum(runs, []))
    assert [m[3] for m in merged[1:]] == list(map(common_prefix, strings, strings[1:]))


def test_removal_equals_brute_force(documents, odd_texts):
    rng = random.Random(4)
    base = "".join(rng.choices("abcde fgé", k=4000))
    texts = [t for t in odd_texts if len(t or "") < 10_000] + ["ab" * 600, base[:2000], base[900:1350] + "Q" + base[1300:1800]]
    for _ in range(25):
        pieces = [base[a:a + rng.randint(300, 800)] for a in rng.choices(range(3200), k=rng.randint(1, 3))]
        texts.append(rng.choice(["", "!", "ab"]).join(["".join(rng.choices("xyz ", k=rng.randint(0, 300))), *pieces]))
    docs = documents(texts)
    found = {r.row.doc_id: r.cut for r in cut_repeats(docs).collect()}
    expected = list(plain_cut([(t or "").encode() for t in texts], 400))
    assert [(bytes(found[i].kept), found[i].n_removed, found[i].n_spans) for i in range(len(texts))] == expected
    left = {r.doc_id: r.text for r in drop_repeats(docs).collect()}
    assert left == {i: t if not gone else kept.decode("utf-8", "ignore") for i, (t, (kept, gone, _)) in enumerate(zip(texts, expected))}


def test_a_passage_in_many_surroundings_is_not_merged_in_one_task(documents, monkeypatch):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcde fgh", k=n))
    passage, left, right = noise(300), noise(200), noise(200)
    texts = [noise(300) + passage + noise(300) for _ in range(40)]
    texts += [noise(300) + left[-n:] + passage + right[:m] + noise(300) for n, m in [(60, 90), (150, 20), (90, 40), (1, 99), (199, 199)]]
    kept = {}
    monkeypatch.setattr(suffixes, "SHARE", 8)
    monkeypatch.setattr(suffixes, "keep", lambda df, purpose, keep=suffixes.keep: kept.setdefault(purpose, keep(df, purpose)))
    found = {r.row.doc_id: r.cut for r in cut_repeats(documents(texts)).collect()}
    expected = list(plain_cut([t.encode() for t in texts], 400))
    assert any(gone for _, gone, _ in expected)
    assert [(bytes(found[i].kept), found[i].n_removed, found[i].n_spans) for i in range(len(texts))] == expected
    merged = kept["open-contexts"].where("not many").groupBy("core").count()
    assert kept["open-contexts"].where("many").count() > 8 and merged.where("count > 8").count() == 0


def test_repeated_ids_and_empty_table(documents):
    docs = documents(["word " * 100, "stone and river " * 2, None], ids=[1, 1, None])
    assert drop_repeats(docs).columns == docs.columns and drop_repeats(docs).count() == 3
    assert cut_repeats(docs.limit(0)).count() == 0
