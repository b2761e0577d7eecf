"""Personal data in texts: where it lies, and texts with it masked.

One Aho-Corasick automaton reads each text once and stops at anchors: at-signs, plus signs,
digits, schemes of web addresses, and words such as "account" that announce an identifier. At
each anchor a small parser of that kind looks for the boundaries and checks what they enclose.

| kind | anchor | what is enclosed |
| --- | --- | --- |
| email | @ | an address with a dotted domain |
| ip | digit | four numbers up to 255 |
| card | digit | 13 to 19 digits, in groups or not, with a valid check digit |
| phone | + | 9 to 15 digits of an international number |
| login | :// | a web address that holds a user name and password |
| account | IBAN, account, passport, SSN | a valid IBAN, or a number of 6 to 18 digits, after the word |
| secret | token, password, secret, API key | the value of at least 8 characters that is assigned to it |
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "login", "account", "secret"]
SPANS = "array<struct<kind:string,start:long,stop:long>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile("[0-9]+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
GROUPED_DIGITS = re.compile("[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|#))?[ :=#]{1,3}(?:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8})|([0-9](?:[ -]?[0-9]){5,17}))(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"',;]{8,})")
CUES = {"account": ["iban", "account", "passport", "ssn"], "secret": ["token", "password", "secret", "api key", "api_key", "apikey"]}

# A parser takes a text, the place of an anchor and the end of the match before of its kind. It
# returns the start and stop of what it read, and whether that is valid. Nothing is read twice.
Parser = Callable[[str, int, int], tuple[int, int, bool]]


def email(text: str, at: int, free: int) -> tuple[int, int, bool]:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else (at, at + 1, False)


def ip(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = FOUR_NUMBERS.match(text, at)
    if found is None:
        return at, DIGITS.match(text, at).end(), False
    return at, found.end(), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups())


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def card(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = GROUPED_DIGITS.match(text, at)
    if found is None:
        return at, at + 1, False
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 13 <= len(digits) <= 19 and passes_luhn(digits)


def phone(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = INTERNATIONAL.match(text, at)
    return (at, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15) if found else (at, at + 1, False)


def login(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = LOGIN.match(text, at)
    if found is None:
        return at, at + 1, False
    start = at
    while start > free and at - start < 16 and text[start - 1].isalnum():
        start -= 1
    return start, found.end(), start < at


def valid_iban(text: str) -> bool:
    """Whether an IBAN's check digits fit: letters count from 10 and the first four characters go last."""
    letters = text.replace(" ", "")
    return int("".join(str(int(letter, 36)) for letter in letters[4:] + letters[:4])) % 97 == 1


def account(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = ACCOUNT.match(text, at)
    if found is None:
        return at, at, False
    kind = 1 if found[1] else 2
    return found.start(kind), found.end(kind), kind == 2 or valid_iban(found[1])


def secret(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = SECRET.match(text, at)
    return (found.start(1), found.end(1), True) if found else (at, at, False)


@lru_cache(maxsize=1)
def anchors():
    """The automaton of all anchors. Each names its parsers, and whether they start after it as after a word."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    signs = {"@": [("email", email)], "+": [("phone", phone)], "://": [("login", login)]} | {digit: [("ip", ip), ("card", card)] for digit in "0123456789"}
    for sign, parsers in signs.items():
        automaton.add_word(sign, (len(sign), False, parsers))
    for kind, parser in (("account", account), ("secret", secret)):
        for word in CUES[kind]:
            for cue in {word, word.upper(), word.capitalize()}:
                automaton.add_word(cue, (len(cue), True, [(kind, parser)]))
    automaton.make_automaton()
    return automaton


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and stop (in code points, stop exclusive) of all personal data, by kind and start."""
    spans = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (length, is_word, parsers) in anchors().iter(text):
        start = last + 1 - length
        if is_word and start and text[start - 1].isalnum():
            continue
        at = last + 1 if is_word else start
        for kind, parser in parsers:
            if at >= free[kind]:
                start, stop, valid = parser(text, at, free[kind])
                free[kind] = stop
                if valid:
                    spans[kind].append((kind, start, stop))
    return [span for kind in KINDS for span in spans[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with [kind] in the place of each span; of overlapping ones, the first and longest names the place."""
    parts, done = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, stop)
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: doc_id, spans (kind, start, stop), one row for each row of `docs`.

    Reads `doc_id` and `text`; other columns are ignored. Null and empty texts have no spans.
    Repeated rows and null doc_ids are kept, and an empty table gives an empty one.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"

    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": kind, "start": start, "stop": stop} for kind, start, stop in find(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with its personal data masked in `text`. All columns and rows stay; a null text stays null."""

    def masked(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and mask(text, find(text)) for text in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(masked, docs.schema)
