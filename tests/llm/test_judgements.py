import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.llm.languages import identify_languages, learn_languages
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.rules import apply_quality_rules
from shelfwise.llm.sharding import shard_by_tree
from shelfwise.llm.tables import held_out, read_table
from shelfwise.llm.urls import RULES, judge_urls


def test_languages_of_made_up_texts(documents, odd_texts):
    rng = random.Random(6)
    stems = {"en": ["river", "stone", "thing"], "de": ["schloss", "zeit", "straße"]}
    texts = {lang: [" ".join(a + b for a, b in zip(rng.choices(s, k=30), rng.choices(["", "en", "er"], k=30)))
                    for _ in range(60)] for lang, s in stems.items()}
    docs = documents(texts["en"]).unionByName(documents(texts["de"], ids=range(60, 120), lang="de"))
    model = learn_languages(docs)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == ("en" if i < 60 else "de") and found[i].score > 0.5 for i in range(120))
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(odd_texts), model).collect()}
    assert [i for i, (lang, _) in odd.items() if lang == "und"] and all(0 <= s <= 1 for _, s in odd.values())
    assert {i for i, (lang, _) in odd.items() if lang == "und"} == {0, 1, 2, 4, 9}
    empty = docs.limit(0)
    assert identify_languages(docs, learn_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_rules_decide_before_trees(spark):
    urls = {"https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "x://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", "allow"), "x://com/de/a/b": ("com", "/de/a/b", "com/de/", "block"),
            "http://notexample.org?/es/": ("notexample.org", "", None, None), "no scheme": ("", "", None, None),
            "": ("", "", None, None), None: ("", "", None, None), "http://new.net/" + "9" * 5000: ("new.net", "/" + "9" * 5000, None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, suffix string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_quality_on_held_out_texts(spark, documents, odd_texts):
    rng = random.Random(7)
    words = ["the", "river", "stone", "and", "keeps", "under", "light"]
    texts = [" ".join(rng.choices(words, k=60)) if i % 3 else "*** ".join(rng.choices(words, k=60)) for i in range(300)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in scores)
    odd = score_quality(documents(odd_texts), model)
    assert odd.where("quality_score between 0 and 1").count() == len(odd_texts)
    assert learn_quality(docs, labels.limit(0)) is None


def test_rule_counts_equal_brute_force(documents, odd_texts):
    texts = odd_texts + ["a b c a b c a b\nx\n\nx\n x", "one two\n" * 40]
    found = {r["row"].doc_id: r for r in apply_quality_rules(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert apply_quality_rules(documents(texts).limit(0)).count() == 0


def test_every_language_has_a_reference(documents):
    rng = random.Random(9)
    common = {"en": ["the", "of", "and", "to", "in", "is"], "pl": ["i", "w", "nie", "na", "się", "z"], None: ["og", "det", "er"]}
    texts = {lang: [" ".join(rng.choice(words) if rng.random() < 0.4 else "".join(rng.choices("aeklmnorst", k=6))
                             for _ in range(300)) for _ in range(20)] for lang, words in common.items()}
    # made-up text without any common word
    texts["pl"].append(" ".join("".join(rng.choices("aeklmnorst", k=6)) for _ in range(300)))
    docs = documents(texts["en"]).unionByName(documents(texts["pl"], ids=range(100, 121), lang="pl")).unionByName(
        documents(texts[None], ids=range(200, 220), lang=None))
    kept = {r["row"].doc_id: r.kept for r in apply_quality_rules(docs).collect()}
    assert len(kept) == 61 and [i for i, k in kept.items() if not k] == [120]


def test_few_odd_texts_are_no_reference(documents):
    rng = random.Random(9)
    clean = [" ".join(rng.choice(["the", "of", "and", "to", "in", "is"]) if rng.random() < 0.4 else "".join(rng.choices("aeklmnorst", k=6))
                      for _ in range(300)) for _ in range(20)]
    junk = " ".join("".join(rng.choices("0123456789#*", k=6)) for _ in range(300))  # made up
    docs = documents(clean + [junk]).unionByName(documents([junk, junk], ids=[50, 50], lang="zz"))
    assert sorted(r["row"].doc_id for r in apply_quality_rules(docs).where("not kept").collect()) == [20, 50, 50]


def test_equal_hashes_of_different_words_are_no_repeat(documents, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda first, *_, whole=F.xxhash64: whole(first))
    words = [f"w{i}" for i in range(100)]
    row = apply_quality_rules(documents([" ".join([*words, "p q r", *reversed(words), "p q r"])])).first()
    assert (row.n_words, row.n_repeat_words) == (206, 6)


def test_shards_are_equal_and_gapless(documents, odd_texts):
    rng = random.Random(8)
    texts = odd_texts[:7] + ["word " * rng.randint(1, 30) + str(i // 2) for i in range(900)] + ["copy"] * 400
    found = shard_by_tree(documents(texts), 10).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 10 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert shard_by_tree(documents([]), 10).count() == 0


def test_a_language_with_few_documents_is_not_favoured(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").where("text is not null and lang is not null")
    rows = docs.where(held_out(F.col("doc_id")) & (F.col("lang") == "en")).select("text").collect()
    snippets = [" ".join(words[i:i + 5]) for words in (r.text.split() for r in rows) for i in range(0, min(len(words), 200), 25)]
    german = docs.where((F.col("lang") == "de") & ~held_out(F.col("doc_id")))
    few = german.orderBy("doc_id").limit(6)
    errors = [sum(model.predict(s)[0] == "de" for s in snippets) for model in (
        learn_languages(docs), learn_languages(docs.where("lang != 'de'").unionByName(few)))]
    assert errors[1] <= errors[0] < 0.01 * len(snippets)
