"""Spelling variants: words that differ in one letter, and the usual form of rare ones.

Near words are found by walking tries. A trie is a table of edges: a node is a hash of the
letters up to it, and an edge leads over the letters to the next place where words part or
end. The frontier is a table of states: how far a word has been read, and the node that was
reached. States leave their word's own way with one edit; then every step joins the frontier
with the edges and keeps the states that can still go on. Those that end with their word name
a near word.

Near the root of a trie everything branches. So each word starts in the middle: the half
before it is read without an edit, in a trie of the words for edits in the second half and
in one of the words spelt backwards for edits in the first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.storage import stored

MIN_LETTERS, MIN_COUNT, USUAL = 7, 2, 10
COUNTED_AT_ONCE = 200_000  # distinct words that a task gathers before it passes them on


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        long_runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A to Z only.
                counts.update(long_runs.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield batch_of()
                    counts.clear()
        if counts:
            yield batch_of()

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spell(words: DataFrame) -> DataFrame:
    """Each word in both directions, with the node after each of its letters: backward, text, nodes."""

    def hashes(batches) -> Iterator[pa.RecordBatch]:
        import xxhash

        def nodes(text: str, seed: int) -> Iterator[int]:
            so_far = xxhash.xxh64(seed=seed)
            for letter in text:
                so_far.update(letter.encode())
                yield so_far.intdigest() - 2**63

        for batch in batches:
            for backward in (False, True):
                texts = [word[::-1] if backward else word for word in batch.column("word").to_pylist()]
                found = pa.array([list(nodes(text, backward)) for text in texts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([backward] * len(texts), pa.bool_()), pa.array(texts, pa.string()), found], ["backward", "text", "nodes"])

    return words.select("word").mapInArrow(hashes, "backward boolean, text string, nodes array<long>")


def letter_bit(code: Column) -> Column:
    """One of 64 bits for a letter. A set of letters is the bits of them all; few letters share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), code % 64)


def ways(spelt: DataFrame, first: int) -> DataFrame:
    """The forks on each text's way: backward, text, way (array of read, node, next, ends, in order).

    A fork is a node where texts part or one ends, or that has `first` letters: there tries begin.
    `next` has the bits of the letters that can follow, and `ends` tells whether a text ends there.
    """
    places = spelt.select("backward", "text", F.posexplode(F.slice("nodes", F.lit(first), F.size("nodes"))).alias("place", "node"))
    places = places.select("backward", "text", (F.col("place") + first).alias("read"), "node")
    letter = F.ascii(F.substring("text", F.col("read") + 1, F.lit(1)))  # 0 where a text ends
    nodes = places.groupBy("node").agg(F.min(letter).alias("low"), F.max(letter).alias("high"), F.min("read").alias("depth"), F.bit_or(F.when(letter > 0, letter_bit(letter)).otherwise(0)).alias("next"))
    forks = nodes.where(f"low = 0 or low < high or depth = {first}").select("node", "next", (F.col("low") == 0).alias("ends"))
    return places.join(forks, "node").groupBy("backward", "text").agg(F.sort_array(F.collect_list(F.struct("read", "node", "next", "ends"))).alias("way"))


def trie_edges(routes: DataFrame) -> DataFrame:
    """The edges of the tries: node, letters, child, next, word.

    `next` has the bits of the letters that can follow the child, and `word` is the text that ends there, if one does.
    """

    def edge(fork: Column, k: Column) -> Column:
        child = F.get("way", k + 1)
        letters = F.substring("text", fork["read"] + 1, child["read"] - fork["read"])
        word = F.when(child["ends"], F.substring("text", F.lit(1), child["read"]))
        return F.struct(fork["node"].alias("node"), letters.alias("letters"), child["node"].alias("child"), child["next"].alias("next"), word.alias("word"))

    forks_before_end = F.slice("way", F.lit(1), F.size("way") - 1)
    return routes.select(F.inline(F.transform(forks_before_end, edge))).distinct()


def ahead(length: Column) -> Column:
    """The next letters of a state's text."""
    return F.substring("text", F.col("read") + 1, length)


def goes_on(length: Column) -> Column:
    """Whether the letter after these follows the edge's child or, after the last one, a word ends there."""
    letter = F.ascii(F.substring("text", F.col("read") + length + 1, F.lit(1)))
    return F.when(letter == 0, F.col("word").isNotNull()).otherwise(F.col("next").bitwiseAND(letter_bit(letter)) != 0)


def edit(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Leave the texts' own ways at their forks, over edges that fit with one letter replaced or left out.

    One letter more is the same pair seen from the other word, and of two words that differ in a
    letter the one with the smaller letter finds the other.
    """
    n = F.char_length("letters")
    one_edit = lambda length: goes_on(length) & (F.char_length(ahead(length)) == length) & (F.levenshtein(ahead(length), "letters", 1) == 1)
    replaced = (ahead(n) < F.col("letters")) & one_edit(n)
    left_out = (ahead(n) != F.col("letters")) & one_edit(n + 1)
    reads = F.array_compact(F.array(F.when(replaced, F.col("read") + n), F.when(left_out, F.col("read") + n + 1)))
    edited = frontier.join(edges, "node").where(replaced | left_out)
    return edited.select("backward", "text", F.explode(reads).alias("read"), F.col("child").alias("node"), "word")


def follow(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Take edited texts one edge further. At most one edge has their next letters."""
    n = F.char_length("letters")
    met = frontier.drop("word").withColumn("letter", F.ascii(ahead(F.lit(1)))).join(edges.withColumn("letter", F.ascii("letters")), ["node", "letter"])
    return met.where((ahead(n) == F.col("letters")) & goes_on(n)).select("backward", "text", (F.col("read") + n).alias("read"), F.col("child").alias("node"), "word")


def near_words(words: DataFrame, shortest: int = MIN_LETTERS) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced letter turns into each other: a, b.

    `words` has the distinct words, of at least `shortest` letters, in column word. Each pair occurs once.
    """
    routes = stored(ways(spell(words), shortest // 2), "word-ways")
    edges = stored(trie_edges(routes), "trie-edges")
    length = F.char_length("text")
    half = F.floor((length + F.col("backward").cast("int")) / 2)
    start = F.array_max(F.transform("way", lambda fork: F.when(fork["read"] <= half, fork["read"])))
    forks = routes.withColumn("start", start).select("backward", "text", F.inline(F.filter("way", lambda fork: fork["read"] >= F.col("start"))))
    # Without its last letter a text ends on its own way.
    found = forks.where(F.col("ends") & (F.col("read") == length - 1)).select("backward", "text", F.substring("text", F.lit(1), length - 1).alias("word"))
    frontier = stored(edit(forks.select("backward", "text", "read", "node"), edges), "frontier")
    while not frontier.isEmpty():
        found = found.unionByName(frontier.where(F.col("read") == length).select("backward", "text", "word"))
        frontier = stored(follow(frontier.where(F.col("read") < length), edges), "frontier")
    forward = lambda name: F.when(F.col("backward"), F.reverse(name)).otherwise(F.col(name))
    pairs = found.select(forward("text").alias("a"), forward("word").alias("b"))
    # Nodes are 64-bit hashes; among billions two may be equal and lead to another word.
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def usual_forms(counts: DataFrame, shortest: int = MIN_LETTERS, usual: int = USUAL) -> DataFrame:
    """Every word with its usual form: word, n, n_near, form, form_n, root.

    `counts` has each word once, with its number of occurrences n. n_near counts its near words.
    Its form is the most frequent of them (of equals, the first in order of code points) if
    that occurs at least `usual` times as often, else null. root follows the forms up to a
    word without one. An empty table gives an empty one.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    pairs = stored(near_words(counts, shortest), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    known = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = known.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    often = -F.col("best.rarity") >= usual * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.rarity")).alias("form_n")
    )
    forms = stored(forms, "word-forms")
    roots = last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow links word, root to their ends. Each round doubles the steps taken, and each step leads to a more frequent word."""
    while True:
        further = stored(links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root"), "further-forms")
        if further.isEmpty():
            return links
        links = stored(links.join(further.select("word", "next"), "word", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
