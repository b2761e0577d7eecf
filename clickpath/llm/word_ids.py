"""Token ids of texts, looked up word by word from a memo that each Python worker keeps.

A tokenizer spends most of its time on words it has just seen. The encoders here cut a
text only where its pre-tokenizer always cuts as well, so the ids of the parts, put
together, are exactly the ids of the text, and every distinct part is encoded once while
it stays in the memo.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

# Characters that the tokenizers' regular expressions treat as white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space and the word after it. A byte-level pre-tokenizer always cuts where a word ends.
SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A mark right after a letter: a pre-tokenizer that drops white space cuts here anyway.
CLOSING_MARK = re.compile(r"[.,](?<=[^\W\d_].)(?=[ \n]|$)")
# Words of Latin letters, composed: no pre-tokenizer cuts them and no normalization but case changes them.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
# Byte-level vocabularies write a byte as the character of that number if it is printable,
# and the others, in order, as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(byte for byte in range(256) if byte not in PRINTABLE)}
# Texts are split in portions of about this many characters, to bound the lists of words.
PORTION_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo:
    """Ids of words as little-endian unsigned 32-bit integers, for one tokenizer.

    Two generations of at most `size` words each bound the memory: when the young one is
    full it becomes the old one, and words that are met again move back.
    """

    def __init__(self, path: str, size: int = 250_000, longest: int = 64):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size, self.longest = size, longest
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def forget(self) -> None:
        """Give the memory back, for tasks that share no words with those before them."""
        self.young, self.old = {}, {}

    def split(self, text: str) -> list[str]:
        return SPACED_WORD.findall(text)

    def is_plain(self, word: str) -> bool:
        return PLAIN_WORD.fullmatch(word, word.startswith(" ")) is not None

    def encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Plain words go straight to the model, which saves most of the tokenizer's time."""
        ids, tokenize, others = {}, self.tokenizer.model.tokenize, []
        for word in words:
            if self.is_plain(word):
                letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids[word] = array("I", [token.id for token in tokenize(letters)]).tobytes()
            else:
                others.append(word)
        encodings = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update((word, array("I", encoding.ids).tobytes()) for word, encoding in zip(others, encodings))
        return ids

    def look_up(self, words: set[str]) -> dict[str, bytes]:
        """Ids of every word of the set; words that neither generation holds are encoded."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        unseen = words.difference(self.young)
        again = {word: self.old[word] for word in unseen if word in self.old}
        self.young.update(again)
        ids = self.encode_new([word for word in unseen if word not in again])
        long = {word: ids.pop(word) for word in [word for word in ids if len(word) > self.longest]}
        self.young.update(ids)
        return self.young | long if long else self.young

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        for portion in portions(texts):
            split = [self.split(text) for text in portion]
            ids = self.look_up(set().union(*split))
            for words in split:
                yield b"".join(map(ids.__getitem__, words))


class LowerCaseWordMemo(WordMemo):
    """For tokenizers that lower-case texts and drop white space, which makes for fewer words."""

    def split(self, text: str) -> list[str]:
        lower = text.lower()
        # Only here could lower-casing first change the ids: special tokens, composed
        # characters and the Greek sigma, whose lower case depends on its place in the word.
        if "<|" in text or "\u03a3" in text or not is_normalized("NFC", text) or not is_normalized("NFC", lower):
            # A letter may still turn into a letter and a mark, so marks stay with their words.
            return text.replace("\n", " ").split(" ")
        return CLOSING_MARK.sub(r" \g<0>", lower).replace("\n", " ").split(" ")

    def is_plain(self, word: str) -> bool:
        return word.islower() and PLAIN_WORD.fullmatch(word) is not None


def portions(texts: list[str], chars: int = PORTION_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about `chars` characters."""
    portion: list[str] = []
    total = 0
    for text in texts:
        portion.append(text)
        total += len(text)
        if total >= chars:
            yield portion
            portion, total = [], 0
    if portion:
        yield portion


@lru_cache(maxsize=2)
def word_memo(path: str, lower_case: bool) -> WordMemo:
    """The memo of this Python process for one tokenizer; it lasts over tasks."""
    return (LowerCaseWordMemo if lower_case else WordMemo)(path)
