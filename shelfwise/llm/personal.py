"""Personal data in texts, disguised or not, with its place in the original text.

Detectors find email addresses, IP addresses, card numbers and phone numbers. They run twice:
on the text as it is, and on what two transducers make of it. The first replaces each
look-alike character by the ASCII one it imitates. The second rewrites "(at)", " dot ", spelled-out
digits and invisible characters, and records which characters every part of its output came
from, so that what is found there can be marked in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, stop int, disguised boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters, and dashes, that look like ASCII characters.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−",
                      "aeopcyxijshdqwABEKMHOPCTYXIJSovpABEZHIKMNOPTYX------", strict=True))
AT_WORDS = ["at", "arroba", "arobase"]
DOT_WORDS = ["dot", "punkt", "point", "punto"]
#: The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = ["zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
               "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve"]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """A domain after ``@``, with all that can be a local part before it; one look at each character."""
    free = 0  # where the next local part can begin: behind the last address or the last @
    for found in DOMAIN.finditer(text):
        before = text[free:found.start()]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        if size:
            yield found.start() - size, found.end()
        free = found.end() if size else found.start() + 1


def find_plain(text: str) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind in a text as it is: leftmost, not overlapping, valid."""
    return {
        "email": list(find_emails(text)) if "@" in text else [],
        "ip": [m.span() for m in ADDRESS.finditer(text)
               if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if len(d := only_digits(m[0])) < 20 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15] if "+" in text else []}


@lru_cache(1)
def imitations() -> dict[int, str]:
    """Characters that stand for one ASCII character: compatibility forms, digits of all scripts, look-alikes."""
    table = {ord(c): plain for c, plain in LOOKALIKES.items()}
    for code in range(0x80, 0x20000):
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and plain.isascii():
            table[code] = plain
    return table


@lru_cache(1)
def disguises() -> tuple[re.Pattern, dict[str, str]]:
    """What the second transducer replaces, and the sign that each word in it stands for."""
    signs = {w: "@" for w in ["@", *AT_WORDS]} | {w: "." for w in [".", *DOT_WORDS]} | {"plus": "+"}
    signs |= {w: str(i) for words in DIGIT_WORDS for i, w in enumerate(words.split())}
    at, dot = "|".join(AT_WORDS), "|".join(DOT_WORDS)
    digit = "|".join(sorted({w for words in DIGIT_WORDS for w in words.split()}, key=len, reverse=True))
    bracketed = lambda sign: rf" ?[(\[{{<] ?{sign} ?[)\]}}>] ?"
    return re.compile(
        r"[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+|" + bracketed(rf"(?P<bracketed>@|\.|{at}|{dot})")
        # a spoken sign stands between blanks; "at" counts only before a name with a spoken dot
        + rf"| (?P<at>{at}) (?!(?:the|a|an) )(?=[a-z0-9-]+(?: (?:{dot}) |{bracketed(rf'(?:[.]|{dot})')})[a-z])"
        + rf"| (?P<dot>{dot}) (?=[a-z0-9])"
        + rf"|\b(?P<run>(?:plus )?(?:{digit})(?:[ -](?:{digit}|{dot})){{2,}})\b"), signs


def replacements(text: str) -> Iterator[tuple[int, int, str]]:
    """What to replace: start, stop, and one character or nothing, from left to right."""
    pattern, signs = disguises()
    small = text.lower()
    if len(small) != len(text):  # a few capitals become two characters
        small = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for found in pattern.finditer(small):
        if found["run"]:  # each word for itself, with the blank before it
            at = found.start()
            for word in re.findall(r"[ -]?[^ -]+", found["run"]):
                yield at, at + len(word), signs[word.lstrip(" -")]
                at += len(word)
        else:
            sign = found["bracketed"] or found["at"] or found["dot"]
            yield found.start(), found.end(), signs[sign] if sign else ""


class Rewritten:
    """A text without its disguises, from which spans lead back to the source."""

    def __init__(self, text: str):
        self.starts, self.sources, size, done, out = [], [], 0, 0, []  # parts: start here; start, stop there
        for start, stop, new in [*replacements(text), (len(text), len(text), "")]:
            for begin, end, part in ((done, start, text[done:start]), (start, stop, new)):
                if part:
                    out.append(part)
                    self.starts.append(size)
                    self.sources.append((begin, end))
                    size += len(part)
            done = stop
        self.text = "".join(out)

    def source(self, start: int, stop: int) -> tuple[int, int]:
        first, last = (bisect_right(self.starts, at) - 1 for at in (start, stop - 1))
        begin, end = self.sources[first][0] + start - self.starts[first], self.sources[last][1]
        following = self.starts[last + 1] if last + 1 < len(self.starts) else len(self.text)
        return begin, end - (following - stop)


def find_spans(text: str) -> list[dict]:
    """All spans by kind and start; those found behind a disguise are marked so."""
    plain = find_plain(text)
    smooth = text if text.isascii() else text.translate(imitations())
    rewritten = Rewritten(smooth)
    hidden = find_plain(rewritten.text) if rewritten.text != text else {}
    out = []
    for kind in KINDS:
        spans = {(start, stop, False) for start, stop in plain[kind]}
        for place in hidden.get(kind, []):
            start, stop = rewritten.source(*place)
            start += text[start] in " -"  # what separated a spelled-out digit from the word before
            if not any(a <= start and stop <= b for a, b in plain[kind]):
                spans.add((start, stop, True))
        out += [{"kind": kind, "start": a, "stop": b, "disguised": d} for a, b, d in sorted(spans)]
    return out


def find_personal_data(text: Column) -> Column:
    """Text -> its spans of personal data: kind, start, stop (exclusive, in characters), disguised.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, in this order; spans of one kind are in order
    of their start. What stands in plain sight is always among them. A disguised span may
    reach beyond a plain one that it holds, never lie within it. A null text has no spans.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_spans(t) for t in texts], dtype=object)

    return F.pandas_udf(run, SPANS)(F.coalesce(text.cast("string"), F.lit("")))


def join_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what stands in plain sight, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(join_spans(plain), 256).alias("base_sha256"), join_spans(F.col("found")).alias("spans"))
