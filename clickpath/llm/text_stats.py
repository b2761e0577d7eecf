"""Statistics of texts as Spark column expressions. A null text counts as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r"  # besides the space
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters between white space (space, tab, line ends, form feed)."""
    return F.array_remove(F.split(F.translate(whole(text), WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def word_chars(text: Column) -> Column:
    return F.char_length(F.translate(whole(text), WHITE_SPACE + " ", "")).cast("long")


def symbols(text: Column) -> Column:
    return (F.char_length(whole(text)) - F.char_length(F.translate(whole(text), SYMBOLS, ""))).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(whole(text), "\n"), lambda line: F.translate(line, WHITE_SPACE + " ", "") != "")


def repeated_lines(lines: Column) -> Column:
    """Lines that equal an earlier one."""
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    The windows' 64-bit hashes are sorted, so that equal ones are neighbours; then each
    repeated window adds the words that the one before it doesn't cover.
    """

    def windows(x: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(0), F.size(x) - 3),
            lambda i: F.struct(F.xxhash64(F.get(x, i), F.get(x, i + 1), F.get(x, i + 2)).alias("hash"), i.alias("at")),
        )
        return F.sort_array(hashed)

    def starts(x: Column) -> Column:
        same = lambda w, j: F.coalesce(w["hash"] == F.get(x, j)["hash"], F.lit(False))
        repeated = F.transform(x, lambda w, j: F.when(same(w, j - 1) | same(w, j + 1), w["at"]))
        return F.sort_array(F.array_compact(repeated))

    def covered(x: Column) -> Column:
        added = F.transform(x, lambda at, k: F.least(F.lit(3), at - F.coalesce(F.get(x, k - 1), F.lit(-3))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    return let(words, lambda x: F.when(F.size(x) >= 3, let(let(windows(x), starts), covered)).otherwise(0)).cast("long")


def word_pairs_repeated(words: Column) -> Column:
    """Words that equal the word before them."""
    following = lambda x: F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(0)))
    return let(words, lambda x: F.size(F.filter(F.zip_with(x, following(x), lambda a, b: a == b), lambda same: same)))


def capitals(text: Column) -> Column:
    return F.char_length(whole(text)) - F.char_length(F.regexp_replace(whole(text), r"\p{Lu}+", ""))
