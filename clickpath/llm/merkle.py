"""A Merkle manifest: one root digest for a dataset, and a proof for every row that it is in it.

The rows of each source form a tree, in order of doc_id: 16 neighbours together give the
digest above them, level by level, until one is left. The sources' digests form the last
tree, whose top is the root. A row's proof lists its neighbours on the way up, so anyone who
knows the root can check a single row without the others.

Trees are built in blocks of two levels. The last digits of a row's rank are grouped away one
after the other, each time nesting the nodes below, so that a block holds all the digests that
its rows need, and one expression unfolds it into their proofs. The blocks' own digests are
the leaves of the next round, which is 256 times smaller. No group grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.storage import stored

FANOUT = 16
BLOCK = FANOUT**2
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length, so that no two rows read alike."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to. It is the manifest's root if neither was changed."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the row to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(leaves: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The place of every row in the manifest: doc_id, leaf, the columns of `keep`, subroot, root, proof.

    `leaves` has doc_id, source and leaf (the row's digest). Other columns are ignored, except
    those that `keep` names. Null sources form one tree, which comes first, and null doc_ids
    come first in theirs; rows with one doc_id are ordered by leaf, and repeated rows are
    leaves of their own. An empty table gives an empty manifest.
    """
    item = F.struct("doc_id", *keep)
    nodes = leaves.select(F.col("source").alias("tree"), F.struct("doc_id", "leaf").alias("key"), F.col("leaf").alias("digest"), item.alias("item"))
    placed = prove(number(nodes), above_sources)
    return placed.select("item.doc_id", F.col("digest").alias("leaf"), *[f"item.{name}" for name in keep], F.get("tops", F.lit(0)).alias("subroot"), F.get("tops", F.lit(1)).alias("root"), "proof")


def above_sources(tops: DataFrame) -> DataFrame:
    """The way from the top of each source's tree to the root."""
    sources = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", "item")
    root = lambda last: last.select("item", F.array("digest").alias("tops"), F.array().cast(PROOF).alias("proof"))
    return prove(number(sources), root).select("item", F.concat(F.array("digest"), "tops").alias("tops"), "proof")


def number(nodes: DataFrame) -> DataFrame:
    """Add the rank of each node in its tree, in order of key, and the tree's size.

    Range partitions are numbered on their own and moved by what the ones before hold of the tree.
    """
    in_order = nodes.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
    in_order = stored(in_order.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).drop("key"), "ordered-leaves")
    parts = in_order.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    moved = parts.select(F.col("tree").alias("its_tree"), F.col("part").alias("its_part"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    same = in_order["part"].eqNullSafe(moved["its_part"]) & in_order["tree"].eqNullSafe(moved["its_tree"])
    return in_order.join(moved, same).select("tree", "size", (F.col("at") + F.col("shift")).alias("rank"), "digest", "item")


def prove(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Build all trees over numbered nodes: item, digest, tops, proof of each node.

    `above` continues from the trees' tops; it returns item, tops and proof for each.
    """
    blocks = stored(nest(nodes).withColumn("id", F.monotonically_increasing_id()), "tree-blocks")
    tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "digest", F.col("id").alias("item"))
    higher = above(tops) if tops.where("size > 1").isEmpty() else prove(tops, above)
    return unfold(blocks.join(higher.select(F.col("item").alias("id"), "tops", "proof"), "id"))


def nest(nodes: DataFrame) -> DataFrame:
    """Blocks of runs of nodes: tree, size, block, runs, digest."""

    def together(group: Column, several: Column) -> Column:
        """The digest above a run. A tree's only node is its top and has none above it."""
        digests = group["digest"]
        return F.when(several, F.sha2(F.array_join(digests, ""), 256)).otherwise(F.get(digests, F.lit(0)))

    digits = nodes.withColumns({"block": F.floor(F.col("rank") / BLOCK), "run": F.floor(F.col("rank") / FANOUT)}).repartition("tree", "size", "block")
    runs = digits.groupBy("tree", "size", "block", "run").agg(F.sort_array(F.collect_list(F.struct("rank", "digest", "item"))).alias("nodes"))
    runs = runs.withColumn("digest", together(F.col("nodes"), F.col("size") > 1))
    blocks = runs.groupBy("tree", "size", "block").agg(F.sort_array(F.collect_list(F.struct("run", "digest", "nodes"))).alias("runs"))
    return blocks.withColumn("digest", together(F.col("runs"), F.col("size") > FANOUT))


def unfold(blocks: DataFrame) -> DataFrame:
    """One row for each node of the blocks, with its neighbours in the block before those above it."""

    def others(group: Column, at: Column) -> Column:
        joined = lambda start, n: F.array_join(F.slice(group["digest"], start, n), "")
        return F.struct(joined(F.lit(1), at).alias("before"), joined(at + 2, F.lit(FANOUT)).alias("after"))

    def node_rows(run: Column, j: Column) -> Column:
        return F.transform(run["nodes"], lambda node, i: F.struct(node["item"].alias("item"), node["digest"].alias("digest"), F.array(others(run["nodes"], i), others(F.col("runs"), j)).alias("levels")))

    levels = F.when(F.col("size") > FANOUT, 2).when(F.col("size") > 1, 1).otherwise(0)
    rows = blocks.select(levels.alias("n"), "tops", "proof", F.explode(F.flatten(F.transform("runs", node_rows))).alias("node"))
    return rows.select("node.item", "node.digest", "tops", F.concat(F.slice("node.levels", F.lit(1), F.col("n")), "proof").alias("proof"))
