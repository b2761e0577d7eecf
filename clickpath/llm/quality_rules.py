"""A cascade of rejection rules, run in the order that rejects most per unit of work.

A document leaves at the first rule that it breaks, so the later rules are never evaluated
for it. Which documents are kept does not depend on the order; only the work does.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm import text_stats as stats

SAMPLE_ROWS = 1000

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_CAPITALS = 0.3  # of the characters in words
MAX_REPEATED_LINES = 0.5


def base_counts(text: Column) -> Column:
    """Struct of the counts that length and repetition are judged by."""
    return stats.let(
        stats.words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            stats.word_chars(text).alias("word_chars"),
            stats.symbols(text).alias("n_symbols"),
            stats.repeated_lines(stats.lines(text)).alias("n_dup_lines"),
            stats.repeated_words(words).alias("n_repeat_words"),
        ),
    )


def breaks_base(counts: Column) -> Column:
    """Too short, or mostly repeated."""
    few = counts["n_words"] < MIN_WORDS
    return few | (counts["n_repeat_words"] > MAX_REPEATED_WORDS * counts["n_words"])


def content_rules(text: Column, counts: Column | None = None) -> dict[str, Column]:
    """Conditions, true for a document to reject, on what a text consists of.

    What `counts`, the text's base counts, already holds is not counted again.
    """
    known = lambda name, value: value if counts is None else counts[name]
    n_words = known("n_words", F.size(stats.words(text)))
    dup_lines = stats.let(stats.lines(text), lambda x: known("n_dup_lines", stats.repeated_lines(x)) > MAX_REPEATED_LINES * F.size(x))
    return {
        "symbols": known("n_symbols", stats.symbols(text)) > MAX_SYMBOLS_PER_WORD * n_words,
        "capitals": stats.capitals(text) > MAX_CAPITALS * known("word_chars", stats.word_chars(text)),
        "repeated_lines": dup_lines,
    }


def all_rules(text: Column, min_words: int = MIN_WORDS) -> dict[str, Column]:
    """The content rules and the base rules, each on its own."""
    repeated = stats.let(stats.words(text), lambda x: stats.repeated_words(x) > MAX_REPEATED_WORDS * F.size(x))
    return {"few_words": F.size(stats.words(text)) < min_words, "repeated_words": repeated, **content_rules(text)}


def order_by_benefit(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, those first that reject most per second on the first rows of `docs`."""
    sample = docs.limit(sample_rows).cache()
    sample.count()

    def rejected(rule: Column) -> tuple[int, float]:
        """Rejected rows, and the shortest of three times, which other work on the machine disturbs least."""
        times = []
        for _ in range(3):
            began = time.perf_counter()
            count = sample.agg(F.count_if(rule)).first()[0]
            times.append(time.perf_counter() - began)
        return count, min(times)

    rejected(F.lit(False))  # compiles what all rules share
    benefit = {name: count / seconds for name, (count, seconds) in ((n, rejected(r)) for n, r in rules.items())}
    sample.unpersist()
    return sorted(rules, key=lambda name: (-benefit[name], name))


def first_broken_rule(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule, in this order, that a document breaks; null if it keeps all.

    A null condition counts as kept.
    """
    cascade = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        cascade = cascade.when(rules[name], F.lit(name))
    return cascade


def keep_good(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, min_words: int = 1) -> DataFrame:
    """The rows of `docs` whose `text` breaks no rule, with all their columns.

    A short text can be a good one, so only those without any word are too short unless
    `min_words` says otherwise. Null and empty texts go. Repeated rows are judged alike, an empty
    table stays empty, and null values in other columns make no difference.
    """
    rules = all_rules(F.col("text"), min_words)
    order = order_by_benefit(docs.select("text"), rules, sample_rows)
    return docs.where(first_broken_rule(rules, order).isNull())
