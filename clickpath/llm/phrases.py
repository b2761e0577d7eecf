"""Fingerprints from the phrases that a Lempel-Ziv parser finds in a text.

The parser cuts a text into the shortest phrases it has not met before, as a compressor
does. Texts that would compress each other well share many phrases; the share of equal
minimum hashes of two phrase sets estimates how many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 64
DIGITS = 4  # hexadecimal digits kept of each minimum, the lowest
_random = np.random.default_rng(11)
MULTIPLIERS = _random.integers(1, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SUMMANDS = _random.integers(0, 2**32, HASHES, np.uint32)


def parse(text: str, found: set[str], start: int = 0, read: int = 0) -> int:
    """Add the phrases of `text` to `found`; a known phrase at its end adds nothing.

    To go on after the first `read` characters, pass the start of the phrase that was open
    there. Returns the start of the phrase that is open at the end.
    """
    for end in range(read + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in found:
            found.add(phrase)
            start = end
    return start


def minimum_hashes(phrases: set[str]) -> str:
    """Fingerprint of a phrase set; all digits f for an empty one."""
    import xxhash

    hashes = np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), 4096):
        mixed = hashes[at : at + 4096, None] * MULTIPLIERS + SUMMANDS
        least = np.minimum(least, mixed.min(axis=0))
    # The minima of large sets are small numbers, which differ in their low bits only.
    return (least & np.uint32(0xFFFF)).astype(">u2").tobytes().hex()


def fingerprint(text: str) -> str:
    found: set[str] = set()
    parse(text, found)
    return minimum_hashes(found)


def common_start(a: str, b: str) -> int:
    """How many characters two texts begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint_versions(a: str, b: str) -> tuple[str, str]:
    """Fingerprints of two versions of a text, whose common beginning is parsed once."""
    same = common_start(a, b)
    found: set[str] = set()
    start = parse(a[:same], found)
    other = set(found)
    parse(a, found, start, same)
    parse(b, other, start, same)
    return minimum_hashes(found), minimum_hashes(other)


def fingerprint_columns(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column: `texts` maps new columns to text columns.

    The text columns go, and so do columns that a new one is named after; all others stay. A
    null text counts as empty, repeated rows are kept, and an empty table stays empty. Texts that
    occur again in the same batch, as copies or in several columns, are parsed once, and so
    is what a text has in common with the second column's, which may be a version of it.
    """
    rest = [name for name in docs.columns if name not in {*texts.values(), *texts}]
    schema = docs.select(rest).schema
    for name in texts:
        schema = schema.add(name, "string")

    def mark(batches):
        for batch in batches:
            known: dict[str, str] = {}
            values = [[value or "" for value in batch.column(source).to_pylist()] for source in texts.values()]
            for text, version in zip(values[0], values[min(1, len(values) - 1)]):
                if text not in known:
                    known[text], known[version] = fingerprint_versions(text, version)
            known.update((text, fingerprint(text)) for column in values for text in column if text not in known)
            columns = [batch.column(name) for name in rest] + [pa.array([known[x] for x in column], pa.string()) for column in values]
            yield pa.RecordBatch.from_arrays(columns, [*rest, *texts])

    return docs.select(*rest, *set(texts.values())).mapInArrow(mark, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal minimum hashes of two fingerprints, from 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(HASHES * DIGITS), F.lit(DIGITS))
    equal = F.filter(places, lambda at: F.substring(a, at, F.lit(DIGITS)) == F.substring(b, at, F.lit(DIGITS)))
    return F.size(equal) / F.lit(float(HASHES))
