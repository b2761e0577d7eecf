"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its words, with the characters and tokens below
every node. An edit looks up the words it touches, encodes them again together with one
word on each side, and corrects the sums above them. The tree's leaves can be stored with the
text, so that later edits take it up where it was left.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.word_ids import WordMemo, word_memo


class SegmentTree:
    """Sums of characters and tokens over a document's words; node 1 is the root."""

    def __init__(self, words: np.ndarray, spacing: int = 1):
        """`words` has a row of characters and tokens for each word. With a `spacing`, others fit between them."""
        n = spacing * len(words)
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + n : spacing] = words
        self.add_up(self.leaves, 2 * self.leaves - 1)

    def add_up(self, first: int, last: int) -> None:
        """Renew the sums above the nodes `first` to `last` of one level."""
        while first > 1:
            first, last = first >> 1, last >> 1
            self.sums[first : last + 1] = self.sums[2 * first : 2 * last + 2 : 2] + self.sums[2 * first + 1 : 2 * last + 2 : 2]

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character of the text, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            left = int(self.sums[node, 0])
            if char >= start + left:
                start += left
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, memo: WordMemo) -> tuple[str, int]:
        """Replace text[start:end] by `new`; returns the new text and how many characters were encoded."""
        if not text:
            first = last = self.leaves
            low = high = 0
        else:
            first, low = self.find(min(start, len(text) - 1))
            if low:
                first, low = self.find(low - 1)
            last, at = self.find(min(end, len(text) - 1))
            high = at + int(self.sums[last, 0])
            if high < len(text):
                last, at = self.find(high)
                high = at + int(self.sums[last, 0])
        region = text[low:start] + new + text[end:high]
        words = measure(region, memo)
        if len(words) <= last + 1 - first:
            self.sums[first : last + 1] = 0
            self.sums[first : first + len(words)] = words
            self.add_up(first, last)
        else:
            kept = self.sums[self.leaves : first], words, self.sums[last + 1 :]
            self.__init__(filled(np.concatenate(kept)), spacing=2)
        return text[:low] + region + text[high:], len(region)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])


def filled(leaves: np.ndarray) -> np.ndarray:
    return leaves[leaves[:, 0] > 0]


def measure(text: str, memo: WordMemo) -> np.ndarray:
    """Characters and tokens of each word of the text."""
    words = memo.split(text)
    ids = memo.look_up(set(words))
    return np.array([(len(word), len(ids[word]) // 4) for word in words], np.int64).reshape(-1, 2)


def count_words(text: str, memo: WordMemo) -> SegmentTree:
    return SegmentTree(measure(text, memo))


def token_counts(docs: DataFrame, tokenizer_path: str, resume: bool = False) -> DataFrame:
    """Tokens of every text before and after its edits.

    Reads `doc_id`, `text` and `edits`, an array of (start, stop, replacement) in characters,
    applied in order, each to the text that the one before it left. Bounds outside the text
    are moved to its ends; null texts and replacements count as empty, and null edits as none.
    Other columns are ignored, repeated rows are kept, and an empty table gives an empty one.

    To `resume`, `docs` also has leaf_chars and leaf_tokens as an earlier call returned them
    with its edited_text, which is now `text`. Then only what the edits touch is encoded. A
    document whose leaves are null is counted from the start.

    Returns doc_id, n_tokens, edited_text, edited_tokens, encoded_chars (characters encoded
    again), and the tree's leaves after the edits: leaf_chars and leaf_tokens.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, edited_text string, edited_tokens long, encoded_chars long, leaf_chars array<long>, leaf_tokens array<long>"

    def count(batches):
        memo = word_memo(tokenizer_path, False)
        for batch in batches:
            rows = []
            leaves = zip(batch.column("leaf_chars"), batch.column("leaf_tokens")) if resume else repeat((pa.NULL, pa.NULL))
            for text, edits, (chars, tokens) in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), leaves):
                known = chars.is_valid and tokens.is_valid
                tree = SegmentTree(np.stack([chars.values, tokens.values], axis=1)) if known else count_words(text, memo)
                total, encoded = tree.tokens, 0
                for edit in filter(None, edits or []):
                    start = min(max(edit["start"] or 0, 0), len(text))
                    stop = min(max(edit["stop"] or 0, start), len(text))
                    text, chars = tree.edit(text, start, stop, edit["replacement"] or "", memo)
                    encoded += chars
                rows.append((total, text, tree.tokens, encoded, *filled(tree.sums[tree.leaves :]).T))
            if rows:
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), types))],
                    ["doc_id", "n_tokens", "edited_text", "edited_tokens", "encoded_chars", "leaf_chars", "leaf_tokens"],
                )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "edits", *(["leaf_chars", "leaf_tokens"] if resume else [])).mapInArrow(count, schema)
