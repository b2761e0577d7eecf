"""Roots and proofs against a tree built with hashlib."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickpath.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in FIELDS))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for every node its neighbours on the way there."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for n, place in enumerate(places):
            run = place // 16 * 16
            proofs[n] += nodes[run:place] + nodes[place + 1 : run + 16]
            places[n] = place // 16
        nodes = [digest("".join(nodes[at : at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0], proofs


def rows_of(sizes: dict) -> list[tuple]:
    rows = [(n * 3, source, f"text é {n % 50}") for source, size in sizes.items() for n in range(size)]
    return [*rows, (None, "b", None), (None, "b", ""), rows[0], rows[0]]


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 16, "b": 17, "é": 1, "a": 257}, {"hot": 4400, **{f"s{n}": 2 for n in range(20)}}])
def test_manifest_equals_hashlib(spark, sizes):
    docs = spark.createDataFrame(rows_of(sizes), "doc_id long, source string, text string").withColumn("root", F.lit("x"))
    leaves = docs.repartition(5).select("*", merkle.row_digest(*map(F.col, FIELDS)).alias("leaf"))
    found = merkle.manifest(leaves, keep=("source",))
    assert found.columns == ["doc_id", "leaf", "source", "subroot", "root", "proof"]
    found = found.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("proof")), "proof": merkle.proof_digest(F.col("proof"))}).collect()

    first_nulls = lambda x: (x is not None, x if isinstance(x, int) else (x or "").encode())
    trees: dict = {}
    for row in docs.collect():
        trees.setdefault(row.source, []).append((first_nulls(row.doc_id), leaf(row), row.doc_id))
    sources = sorted(trees, key=first_nulls)
    ways = {source: climb([x[1] for x in sorted(trees[source])]) for source in sources}
    root, above = climb([ways[source][0] for source in sources])
    wanted = []
    for source, upper in zip(sources, above):
        subroot, proofs = ways[source]
        wanted += [(str(doc_id), own, str(source), subroot, root, digest("".join(proof + upper)), root) for (_, own, doc_id), proof in zip(sorted(trees[source]), proofs)]
    got = [(str(r.doc_id), r.leaf, str(r.source), r.subroot, r.root, r.proof, r.folded) for r in found]
    # Repeated rows are equal leaves at neighbouring places, so they are compared as a group.
    assert sorted(got) == sorted(wanted)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    leaves = docs.select("*", merkle.row_digest(F.col("text")).alias("leaf"), merkle.row_digest(F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))).alias("received"))
    found = merkle.manifest(leaves, keep=("received",))
    assert [r.doc_id for r in found.where(merkle.fold(F.col("received"), F.col("proof")) != F.col("root")).collect()] == [7]


def test_empty_table_gives_empty_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []
