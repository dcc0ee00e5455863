import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.filteraudit import audit_filters, judge_texts, run_audit_filters, walk_subsets

NAMES = "ABCDE"


def plain_failures(rows):
    """The filters that each (doc_id, text) fails, as text."""
    out = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in rows)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
        out.append("".join(name for name, failed in zip(NAMES, fails) if failed))
    return out


def plain_report(parts, fails, good, toxic):
    """Every order applied to the rows one filter at a time."""
    report, removed_in_all = {}, {}
    for part in set(parts):
        rows = [i for i, p in enumerate(parts) if p == part]
        for order in permutations(NAMES):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in rows) - len(gone),
                    sum(fails[i] == name for i in rows), sum(good[i] for i in gone), sum(toxic[i] for i in gone)]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def texts_for_filters(odd_texts):
    words = random.Random(11)
    word = lambda: "".join(words.choices("aeinrst", k=5))
    varied = " ".join(word() for _ in range(150))
    return odd_texts + [varied, varied, varied.upper(), varied + " #", "same " * 150, "SAME " * 150, "A*", None, varied]


def test_walk_leaves_what_no_active_filter_removes():
    cells = np.random.default_rng(1).integers(0, 9, (32, 2))
    for active, left in enumerate(walk_subsets(cells)):
        assert (left == sum(cells[i] for i in range(32) if not i & active)).all()


def test_every_order_equals_applying_the_filters_one_by_one(spark, scratch, documents, odd_texts):
    texts = texts_for_filters(odd_texts)
    langs = [["en", "de", None][i % 3] for i in range(len(texts))]
    docs = documents(texts).withColumn("lang", F.get(F.array(*map(F.lit, langs)), F.col("doc_id").cast("int")))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in run_audit_filters(spark, scratch).collect()}
    assert found == plain_report([lang or "" for lang in langs], plain_failures(list(enumerate(texts))),
                                 [i % 2 for i in range(len(texts))], [i % 5 == 0 for i in range(len(texts))])


def test_repeated_and_missing_ids_and_an_empty_table(documents):
    rows = [(3, "a copy"), (3, "a copy"), (None, "a copy"), (4, "a copy"), (5, None), (6, "")]
    docs = documents([t for _, t in rows], ids=[i for i, _ in rows])
    found = [(r.doc_id, bool(r.failed & 16)) for r in judge_texts(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, False), (3, False), (None, False), (4, True), (5, False), (6, True)], key=str)
    assert audit_filters(judge_texts(docs.limit(0)), NAMES, []).count() == 0
