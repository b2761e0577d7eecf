"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are compared exactly, in tiles: arrays of fingerprints that a task combines by
exclusive-or and counts bits of. Which tiles meet follows from two facts. Cut into four
parts, fingerprints at most two bits apart agree in two whole parts at least, so only
fingerprints that share such a pair of parts are compared. And their numbers of set bits
differ by two at most, so tiles are formed by that number and others skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.storage import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
PARTS = 4
TILE = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[n:] for n in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of `text` as a signed 64-bit integer."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"

    def mark(batches):
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(mark, schema)


def local_roots(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles, reduced to one for each linked fingerprint.

    Every fingerprint that has a partner is linked to the smallest one it can reach in the
    tiles, so that a dense group gives as many links as members and not all pairs.
    """
    nodes = np.unique(np.concatenate([a, b]))
    near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits
    left, right = np.nonzero(near)
    left, right = np.searchsorted(nodes, a[left]), np.searchsorted(nodes, b[right])
    roots = np.arange(len(nodes))
    while True:
        before = roots.copy()
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        roots = roots[roots]
        if (roots == before).all():
            break
    linked = roots != np.arange(len(nodes))
    return nodes[linked], nodes[roots[linked]]


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS, tile: int = TILE) -> DataFrame:
    """Links a, b that connect all fingerprints at most `max_bits` apart, directly or in steps.

    `marks` has the distinct fingerprints in column fingerprint.
    """
    width = 64 // parts
    part = [F.shiftrightunsigned("fingerprint", width * n).bitwiseAND((1 << width) - 1) for n in range(parts)]
    shared = list(combinations(range(parts), parts - max_bits))
    keys = [F.struct(F.lit(n).alias("parts"), F.array(*[part[i] for i in chosen]).alias("bits")) for n, chosen in enumerate(shared)]
    keyed = marks.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    keyed = keyed.withColumn("set_bits", F.bit_count("fingerprint"))
    groups = keyed.groupBy("key", "set_bits").agg(F.count("*").alias("alike")).withColumn("members", F.sum("alike").over(W.partitionBy("key")))
    members = keyed.join(groups.where("members > 1"), ["key", "set_bits"])
    # A tile holds fingerprints of one bit count, or for small groups of all.
    split = F.col("members") > tile
    bits = F.when(split, F.col("set_bits")).otherwise(-1)
    portion = F.when(split, F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("alike") / tile))).otherwise(0).cast("int")
    tiles = members.groupBy("key", bits.alias("set_bits"), portion.alias("portion")).agg(F.collect_list("fingerprint").alias("tile"))
    tiles = stored(tiles, "tiles")
    other = tiles.select("key", F.col("set_bits").alias("other_bits"), F.col("portion").alias("other_portion"), F.col("tile").alias("other"))
    in_order = F.struct("set_bits", "portion") <= F.struct("other_bits", "other_portion")
    close = F.abs(F.col("set_bits") - F.col("other_bits")) <= max_bits
    meeting = tiles.join(other, "key").where(in_order & close).select("tile", "other")

    def compare(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                a, b = (batch.column(name)[row].values.to_numpy() for name in ("tile", "other"))
                found.append(local_roots(a, b, max_bits))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return meeting.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of `docs`: doc_id, fingerprint (hexadecimal), component_id.

    Reads `doc_id` and `text`; other columns are ignored. component_id is the smallest
    doc_id that can be reached in steps of at most `max_bits` differing bits. Null and empty
    texts have fingerprint 0 and are linked like any other. A null doc_id stays null and
    never becomes a component_id while its group has another.
    """
    marks = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marks.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay. doc_id tells documents apart: of rows that repeat one, one stays, and
    rows without doc_id stay as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))
