"""Spans of personal data against plain regular expressions. All data here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from clickpath.llm import personal_data
from clickpath.llm.personal_data import find, mask


def luhn(number: str) -> bool:
    total = 0
    for n, digit in enumerate(reversed([int(x) for x in number])):
        total += digit if n % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
}


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PATTERNS.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_spans_equal_patterns():
    draw = random.Random(11)
    parts = ["1", "25", "256", "0", ".", ".", "-", " ", "@", "a", "b.c", "+", "+1", "(", ")", "é", "_", "4111111111111111", "5500 0000 0000 0004", "10.0.0.1", "x@y.z", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert [span for span in find(text) if span[0] in PATTERNS] == by_patterns(text), text


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("see https://ann:pa55word@db.example.org/x", "login", "https://ann:pa55word@db.example.org"),
        ("https://example.org/a", "login", None),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "account", "DE89 3704 0044 0532 0130 00"),
        ("IBAN: DE88 3704 0044 0532 0130 00.", "account", None),
        ("Account no. 12345678 is closed", "account", "12345678"),
        ("on account of 12345678", "account", None),
        ('token = "04dbebab91ab8568"', "secret", "04dbebab91ab8568"),
        ("a token of thanks", "secret", None),
        ("tokens: everything", "secret", None),
    ],
)
def test_announced_identifiers(text, kind, found):
    spans = [text[start:stop] for name, start, stop in find(text) if name == kind]
    assert spans == ([found] if found else [])


@pytest.mark.parametrize("text", ["1", "1.", "a", "+1((", "a@", "1 ", "token=", "IBAN AA11AAAA", "://a:b"])
def test_very_long_texts(text):
    short = text * 300 + "@"
    assert [span for span in find(short) if span[0] in PATTERNS] == by_patterns(short)
    find(text * 200_000 + "@")  # plain patterns would take hours here


def test_masked_texts():
    text = "Ann (ann@example.org, +1 (017) 555-7713)"
    assert mask(text, find(text)) == "Ann ([email], [phone])"
    assert mask("abcdef", [("x", 0, 3), ("y", 1, 5)]) == "[x]f"


def test_tables(spark):
    rows = [(1, "a@b.cd", "x"), (1, "a@b.cd", "x"), (2, None, "x"), (None, "", None), (3, "1.2.3.4", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((str(r.doc_id), [tuple(span) for span in r.spans]) for r in personal_data.personal_data(docs).collect())
    assert found == [("1", [("email", 0, 6)])] * 2 + [("2", []), ("3", [("ip", 0, 7)]), ("None", [])]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(str, masked.select("text").toPandas()["text"])) == ["", "None", "[email]", "[email]", "[ip]"]
    assert personal_data.personal_data(docs.limit(0)).collect() == []
