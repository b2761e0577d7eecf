"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to, itself included: node, root.

    `edges` has columns a and b. Two steps alternate until nothing changes: each node hangs
    its larger neighbours, then its smaller ones, on the smallest node it knows. Every
    step is one aggregate and one join over the edges, and the number of steps grows with
    the logarithm of the longest chain.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = hang(both, lambda neighbour, node: neighbour > node)
        smaller = stored(hang(larger, lambda neighbour, node: neighbour < node), "links")
        if not changed(pairs, smaller):
            return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root")).distinct()
        pairs = smaller


def hang(pairs: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to the smallest of them all."""
    least = pairs.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    chosen = pairs.where(which(F.col("root"), F.col("node"))).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return chosen.unionByName(own).where("node <> root").distinct()


def changed(before: DataFrame, after: DataFrame) -> bool:
    digest = [F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.bit_xor(F.xxhash64("root", "node"))]
    return before.agg(*digest).first() != after.agg(*digest).first()
