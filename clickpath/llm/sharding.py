"""Uniform random shuffle of a table into shards of exact size.

Drawing a random order of all rows would need one global sort. Here the rows lie in blocks,
and only the number of rows that each block sends to each shard is drawn, from the exact
(hypergeometric) law that a random order would give. Each block then permutes its own rows
and cuts them by those counts, and each shard permutes what it receives. All this is decided
on row numbers; the rows themselves move once, when their places are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.storage import stored
from clickpath.llm.text_stats import let

BLOCK_ROWS = 200_000  # about as many rows are ordered in one task


def uniform(*keys: Column | int) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    bits = F.shiftrightunsigned(F.xxhash64(*[F.lit(key) if isinstance(key, int) else key for key in keys]), 11)
    return (bits + F.lit(0.5)) * 2.0**-53


def hypergeometric(population: Column, marked: Column, draws: Column, u: Column) -> Column:
    """How many of `draws` items out of `population` are marked, by inverting u in (0, 1).

    Weights are taken relative to the most likely count and run 12 standard deviations to
    both sides of it, beyond which nothing is left that a double could tell from 0.
    """
    spread = F.sqrt(draws * marked / F.greatest(population, F.lit(1)) * (1 - marked / F.greatest(population, F.lit(1))))
    mode = F.floor((draws + 1.0) * (marked + 1) / (population + 2)).cast("long")
    low, high = F.greatest(F.lit(0).cast("long"), draws + marked - population), F.least(draws, marked)
    bounds = F.struct(
        F.greatest(low, F.least(mode, high) - (12 * spread + 12).cast("long")).alias("low"),
        F.least(high, F.greatest(mode, low) + (12 * spread + 12).cast("long")).alias("high"),
        F.greatest(low, F.least(mode, high)).alias("mode"),
    )
    # Weight of k + 1 over that of k.
    ratio = lambda k: (marked - k).cast("double") * (draws - k) / ((k + 1.0) * (population - marked - draws + k + 1))

    def invert(b: Column) -> Column:
        steps = lambda first, last: F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        lowest = F.aggregate(steps(b["low"], b["mode"] - 1), F.lit(1.0), lambda w, k: w / ratio(k))
        start = lambda w: F.struct(w.alias("weight"), w.alias("total"), b["low"].alias("count"))
        add = lambda s, k: F.struct((s["weight"] * ratio(k)).alias("weight"), (s["total"] + s["weight"] * ratio(k)).alias("total"), s["count"])

        def pick(weight: Column) -> Column:
            total = F.aggregate(steps(b["low"], b["high"] - 1), start(weight), add)["total"]
            step = lambda goal: lambda s, k: F.when(s["total"] >= goal, s).otherwise(
                F.struct((s["weight"] * ratio(k)).alias("weight"), (s["total"] + s["weight"] * ratio(k)).alias("total"), (k + 1).alias("count"))
            )
            return let(total * u, lambda goal: F.aggregate(steps(b["low"], b["high"] - 1), start(weight), step(goal))["count"])

        return let(lowest, pick)

    return let(bounds, invert)


def communication_matrix(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows that each block sends to each shard: block, shard, n, first (its first rank in the block).

    `blocks` has block (0 to before their number) and n. Shard sizes differ by one at most.
    The blocks take their rows in turn from what the shards still have to receive, so this
    runs over one row that holds a number for each block, not for each table row.
    """
    sizes = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.floor(F.col("total") / shards).cast("long") + (j < F.col("total") % shards).cast("long"))
    no_rows = F.array().cast("array<bigint>")

    def draw_block(state: Column, block: Column) -> Column:
        def draw_shard(row: Column, j: Column) -> Column:
            free = F.get(state["room"], j)
            drawn = hypergeometric(row["population"], free, row["draws"], uniform(F.lit(seed), block["block"], j))
            return let(
                drawn,
                lambda n: F.struct((row["population"] - free).alias("population"), (row["draws"] - n).alias("draws"), F.concat(row["sent"], F.array(n)).alias("sent")),
            )

        left = F.aggregate(state["room"], F.lit(0).cast("long"), lambda a, x: a + x)
        begin = F.struct(left.alias("population"), block["n"].alias("draws"), no_rows.alias("sent"))
        sent = F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), begin, draw_shard)["sent"]
        return let(
            sent,
            lambda row: F.struct(F.zip_with(state["room"], row, lambda a, x: a - x).alias("room"), F.concat(state["matrix"], F.array(row)).alias("matrix")),
        )

    begin = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("matrix"))
    matrix = sizes.select("blocks", F.aggregate("blocks", begin, draw_block)["matrix"].alias("matrix"))
    rows = matrix.select(F.explode(F.arrays_zip("blocks", "matrix")).alias("x")).select("x.blocks.block", "x.matrix")
    cells = rows.select("block", "matrix", F.posexplode("matrix").alias("shard", "n"))
    first = F.aggregate(F.slice("matrix", 1, F.col("shard")), F.lit(0).cast("long"), lambda a, x: a + x)
    return cells.select("block", "shard", "n", first.alias("first"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with `shard` (0 to before `shards`) and `slot`, their place in it from 0 without gaps.

    Shards' row counts differ by one at most, and every assignment is equally likely over
    the seeds. Any columns are allowed, nulls and repeated rows included; input columns
    named shard or slot are replaced. An empty table stays empty.
    """
    data = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")]).alias("data")
    # Rows are numbered as they are stored, so that numbers stay the same if an executor is lost.
    numbered = stored(rows.select(data, F.monotonically_increasing_id().alias("row")), "numbered")
    n_blocks = max(shards, -(-numbered.count() // block_rows))
    placed = numbered.select("row").withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(n_blocks)).cast("int"))
    matrix = stored(communication_matrix(placed.groupBy("block").agg(F.count("*").alias("n")), shards, seed), "matrix")

    # Permute each block and cut it by its row of the matrix.
    order = W.partitionBy("block").orderBy(uniform(F.lit(seed + 1), F.col("row")), "row")
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1)
    cuts = matrix.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "n"))).alias("cuts"))
    cut = F.filter("cuts", lambda c: (c["first"] <= F.col("rank")) & (F.col("rank") < c["first"] + c["n"]))
    sent = ranked.join(cuts, "block").withColumn("shard", F.get(cut, F.lit(0))["shard"])

    # Permute each shard: by a random part first, then within the part.
    parts = max(1, -(-n_blocks // shards))
    sent = stored(sent.select("row", "shard", uniform(F.lit(seed + 2), F.col("row")).alias("key")).withColumn("part", F.floor(F.col("key") * parts).cast("int")), "exchanged")
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sent.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("key", "row")) - 1
    places = sent.withColumn("within", within).join(offsets, ["shard", "part"]).select("row", "shard", (F.col("offset") + F.col("within")).alias("slot"))
    return numbered.join(places, "row").select("data.*", "shard", "slot")
