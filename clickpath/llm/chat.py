"""Conversations as one token stream in which shared beginnings occur once.

Turns form a prefix tree: conversations that begin with the same turns share those nodes.
The stream lists the nodes depth-first, each with its token ids. A node's position ids go on
from its parent's, and it may attend to the intervals of the stream that hold its ancestors
and itself, so every conversation is read as if it stood alone.

Of the branches after a node, the one that most conversations take comes first. A node outside
it has at most half of the conversations, so its ancestors lie in few intervals, however long
the conversation is: at most one more than the binary logarithm of the number of conversations.

A turn is written as <|turn|>role<|text|>text<|end|>. Inside roles and texts every backslash
is doubled and <| becomes <\\|, so they never hold a control string and can be restored.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.storage import stored
from clickpath.llm.word_ids import word_memo

TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
TRAINED_ROLE = "assistant"
BLOCK_IDS = 1024  # intervals of the stream meet its nodes by blocks of so many ids


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def restore(text: str) -> str:
    return text.replace("<\\|", "<|").replace("\\\\", "\\")


def turn_nodes(turns: DataFrame) -> DataFrame:
    """The prefix-tree node of every turn: conv_id, depth, node, parent (empty for a first turn), role, text.

    A node is named by a 128-bit hash of all turns up to its own, each hashed with its place.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    so_far = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(so_far))
    by_depth = W.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(W.unboundedPreceding, 0)
    halves = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far)) for seed in (0, 1)]
    rows = rows.withColumn("node", F.concat_ws("-", *halves))
    return rows.select("conv_id", "depth", "node", F.lag("node", 1, "").over(by_depth).alias("parent"), "role", "text")


def format_conversations(turns: DataFrame, tokenizer_path: str) -> tuple[DataFrame, DataFrame]:
    """The token stream of all conversations, and where each conversation ends in it.

    Reads conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    then role and text; null roles and texts count as empty, and repeated rows as further
    turns. Rows with a null conv_id form one conversation.

    The stream has a row for each node: node, start and n_ids (its place in the stream), ids
    (little-endian unsigned 32-bit integers), loss_start and loss_end (the ids of the node
    that are trained on: an assistant's text), first_position, and attention (start and end
    of the intervals that its ancestors fill, and last its own). The second table has conv_id
    and node.
    """
    rows = stored(turn_nodes(turns), "turns")
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    nodes = rows.groupBy("node").agg(*[F.first(name).alias(name) for name in ("conv_id", "parent", "role", "text")], F.count("*").alias("n_conversations"))
    trained = F.col("role") == TRAINED_ROLE
    kept = ["node", "conv_id", "parent", "n_conversations"]
    parts = nodes.select(*kept, trained.alias("trained"), F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>")).alias("before"), escape(F.col("text")).alias("text"))

    def encode(batches):
        memo = word_memo(tokenizer_path, False)
        for batch in batches:
            before, text, after = (list(memo.encode(x)) for x in (batch.column("before").to_pylist(), batch.column("text").to_pylist(), ["<|end|>"] * batch.num_rows))
            loss = [(len(b) // 4, (len(b) + len(t) * trained) // 4) for b, t, trained in zip(before, text, batch.column("trained").to_pylist())]
            ids = [b"".join(x) for x in zip(before, text, after)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([x for x, _ in loss], pa.int64()), pa.array([x for _, x in loss], pa.int64())],
                [*kept, "ids", "n_ids", "loss_start", "loss_end"],
            )

    schema = parts.select(kept).schema
    for name, kind in (("ids", "binary"), ("n_ids", "long"), ("loss_start", "long"), ("loss_end", "long")):
        schema = schema.add(name, kind)
    encoded = stored(parts.mapInArrow(encode, schema), "nodes")
    parents = stored(encoded.groupBy("parent").count(), "parents")
    routes = stored(leaf_routes(rows, encoded, parents), "routes")
    placed = stored(in_stream_order(encoded.drop(*kept[1:]).join(first_routes(routes, encoded, parents), "node")), "stream")
    stream = placed.join(intervals_above(routes, placed), "leaf").withColumns({"attention": attention(), "first_position": F.col("ids_above") + F.col("start") - F.col("last_start")})
    return stream.select("node", "start", "n_ids", "ids", "loss_start", "loss_end", "first_position", "attention"), ends


def leaf_routes(rows: DataFrame, nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """The way from the root to every leaf, as one of the conversations that end there takes it: leaf, depth, node."""
    leaves = nodes.join(parents.select(F.col("parent").alias("node")), "node", "left_anti").select(F.col("node").alias("leaf"), F.col("conv_id").alias("taken_by"))
    return rows.join(leaves, rows["conv_id"].eqNullSafe(leaves["taken_by"])).select("leaf", "depth", "node")


def first_routes(routes: DataFrame, nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """For every node the first leaf below it in depth-first order: node, depth, leaf, place (the leaf's place).

    Leaves are ordered by the nodes at which their ways part from others. Unbranched turns do
    not count, and a way has only as many such nodes as other conversations leave it.
    """
    branching = parents.where("count > 1 or parent = ''").select("parent")
    turnings = nodes.join(branching, "parent").select("node", "n_conversations")
    turning = F.struct("depth", (-F.col("n_conversations")).alias("rarity"), "node")
    ways = routes.join(turnings, "node").groupBy("leaf").agg(F.sort_array(F.collect_list(turning)).alias("way"))
    order = stored(ways.repartitionByRange("way").sortWithinPartitions("way").select("leaf", F.monotonically_increasing_id().alias("place")), "leaves")
    first = routes.join(order, "leaf").groupBy("node").agg(F.min(F.struct("place", "depth", "leaf")).alias("first"))
    return first.select("node", "first.*")


def in_stream_order(nodes: DataFrame) -> DataFrame:
    """Order the nodes by place and depth, which is depth-first, and add `start`, the ids before each.

    Ids are added up within range partitions first; only the partitions' totals meet.
    """
    parted = stored(nodes.repartitionByRange("place", "depth").withColumn("part", F.spark_partition_id()), "ordered-nodes")
    totals = parted.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = W.rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("place", "depth")), F.lit(0))
    return parted.withColumn("within", within).join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("within")).drop("part", "offset", "within")


def intervals_above(routes: DataFrame, placed: DataFrame) -> DataFrame:
    """The intervals of the stream that each leaf's way fills: leaf, above (all but the last), last_start, ids_above.

    The nodes that come first in the stream on this way all lie in its last interval.
    """
    way = W.partitionBy("leaf").orderBy("depth")
    spans = routes.join(placed.select("node", "start", "n_ids"), "node").withColumn("end_before", F.lag(F.col("start") + F.col("n_ids")).over(way))
    gaps = spans.where("end_before is null or start != end_before").groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("start", "end_before"))).alias("gaps"))
    ends = F.slice("gaps.end_before", F.lit(2), F.size("gaps"))
    above = F.zip_with(F.slice("gaps.start", F.lit(1), F.size("gaps") - 1), ends, lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    ids_above = F.aggregate("above", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return gaps.select("leaf", above.alias("above"), F.element_at("gaps.start", -1).alias("last_start")).withColumn("ids_above", ids_above)


def attention() -> Column:
    """All intervals above a node, the part of the last one before it, and its own."""
    interval = lambda start, end: F.struct(F.col(start).alias("start"), end.alias("end"))
    before = F.filter(F.array(interval("last_start", F.col("start"))), lambda x: x["start"] < x["end"])
    return F.concat("above", before, F.array(interval("start", F.col("start") + F.col("n_ids"))))


def read_conversations(stream: DataFrame, ends: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every conversation, decoded from the intervals that its last turn attends to.

    Returns conv_id, formatted (the text with its control strings), turns (role and text of
    each) and trained_text (all text under the loss mask).
    """
    last = ends.join(stream.select("node", "attention"), "node").select("conv_id", F.inline("attention").alias("from", "to"))
    blocks = F.sequence(F.floor(F.col("from") / BLOCK_IDS), F.floor((F.col("to") - 1) / BLOCK_IDS))
    pieces = last.withColumn("block", F.explode(blocks)).join(stream.select(F.floor(F.col("start") / BLOCK_IDS).alias("block"), "start", "ids", "loss_start", "loss_end"), "block").where("start >= from and start < to")
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids", "loss_start", "loss_end"))).alias("nodes"))
    schema = f"conv_id {ends.schema['conv_id'].dataType.simpleString()}, formatted string, turns array<struct<role:string,text:string>>, trained_text string"

    def decode(batches):
        tokenizer = word_memo(tokenizer_path, False).tokenizer
        read = lambda ids: tokenizer.decode(memoryview(ids).cast("I").tolist(), skip_special_tokens=False)
        for batch in batches:
            rows = []
            for nodes in batch.column("nodes").to_pylist():
                text = "".join(read(node["ids"]) for node in nodes)
                turns = [{"role": restore(role), "text": restore(content)} for role, content in TURN.findall(text)]
                trained = "".join(restore(read(node["ids"][4 * node["loss_start"] : 4 * node["loss_end"]])) for node in nodes)
                rows.append((text, turns, trained))
            if rows:
                texts, turns, trained = zip(*rows)
                kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(turns, kind), pa.array(trained, pa.string())], ["conv_id", "formatted", "turns", "trained_text"])

    return whole.mapInArrow(decode, schema)
