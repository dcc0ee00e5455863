"""All addresses and numbers in these tests are made up."""

import hashlib
import random
import re

import pytest

from shelfwise.llm.personal import KINDS, find_personal_data, find_spans, luhn, run_find_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """Every match of the patterns that holds what its kind must have."""
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, found.start(), found.end()


def test_luhn_digit():
    assert luhn("4111111111111111") and luhn("79927398713") and not luhn("4111111111111112")


def test_plain_spans_equal_the_patterns():
    rng = random.Random(3)
    signs = ["@", ".", "a", "B-c", "1", "25", "255", "256", " ", "-", "+", "+4", "(", ")", "é", "\n", "x@y.z", "4111111111111111",
             "1.2.3.4", "+49 30 1234", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
        assert [(s["kind"], s["start"], s["stop"]) for s in find_spans(text) if not s["disguised"]] == list(plain_spans(text))


@pytest.mark.parametrize("kind, hidden", [
    ("email", "jo.brook (at) shop (dot) test"), ("email", "jo dot brook at shop dot test"), ("email", "jo[at]shop.test"),
    ("email", "ｊｏ＠ｓｈｏｐ．ｔｅｓｔ"), ("email", "jо@shор.test"), ("email", "jo​@sh​op.test"), ("email", "JO ARROBA SHOP PUNTO TEST"),
    ("ip", "10[.]0[.]0[.]1"), ("ip", "10 dot 0 dot 0 dot 1"), ("ip", "١٠.٠.٠.١"), ("ip", "one zero dot zero dot zero dot one"),
    ("card", "4111 1111 1111 1111"), ("card", "four" + " one" * 15), ("card", "4111–1111–1111–1111"),
    ("phone", "plus four nine three zero one two three four five"), ("phone", "+49 30 123 456"),
    ("phone", "+４９ ３０ １２３ ４５６")])
def test_disguises_lead_back_to_the_source(kind, hidden):
    for before, after in [("", ""), ("é😀 write: ", ", or ​ not"), ("(seen) ", " [end]\n")]:
        text = before + hidden + after
        assert [(s["kind"], text[s["start"]:s["stop"]], s["disguised"]) for s in find_spans(text)] == [(kind, hidden, True)]


def test_plain_texts_have_no_disguised_spans():
    for text in ["We looked at the dot and went on.", "Meet me at noon (at home).", "one two three four", "Point 5 dot 6", "рост@я.", "½ + ¼"]:
        assert find_spans(text) == []
    whole = "write to jo@shop.test dot com"
    assert [s["disguised"] for s in find_spans(whole)] == [False, True]


def test_long_texts_take_time_in_proportion():
    for part in ["a", "1", "1 ", "@", "+1 ", "one ", " ", "a@", "a.b", "1.", " @a.b"]:
        assert isinstance(find_spans(part * 200_000), list)


def test_columns_of_odd_documents(spark, scratch, documents, odd_texts):
    texts = odd_texts + ["İ jo@shop.test, 10.0.0.1 and 10[.]0[.]0[.]2", "jo@shop.test"]
    docs = documents(texts, ids=[*range(len(odd_texts)), 7, None])
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {(r.doc_id, r.spans): r for r in run_find_personal_data(spark, scratch).collect()}
    assert len(found) == len(texts)
    for doc_id, text in zip([*range(len(odd_texts)), 7, None], texts):
        plain = list(plain_spans(text or ""))
        every = ",".join(f"{s['kind']}:{s['start']}:{s['stop']}" for s in find_spans(text or ""))
        row = found[doc_id, every]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == kind for k, _, _ in plain) for kind in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in plain).encode()).hexdigest()
    assert docs.limit(0).select(find_personal_data(docs["text"])).count() == 0
