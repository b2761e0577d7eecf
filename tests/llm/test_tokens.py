"""Token ids, counts, packing and files against the tokenizers library."""

from __future__ import annotations

import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickpath.llm import bpe, packing, token_counts, token_files
from clickpath.llm.word_ids import tokenizer_file, word_memo

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD_TEXTS = [
    "it's İstanbul ΣΑΣ a\x1cb  \t x <|endoftext|> <|ENDOFTEXT|> ée ...",
    "a\n\n\nb \t\n c  ",
    "'s don't!!\x1c ?? ½x5_y² 中文é 中文, K Å",
    "a<|endoftext|>b, Of. of, " + "long" * 40,
    " ",
    "",
]
SCHEMA = "doc_id long, text string, ids string, start string"


def expected(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def odd_documents(spark):
    """Texts, a null text, repeated rows, a null doc_id, and columns named like the results'."""
    rows = [(10 - n, text, "x", None) for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (99, None, None, None), (3, "same row", "x", "y"), (3, "same row", "x", "y"), (None, "no id", None, None)], SCHEMA)


@pytest.mark.parametrize("name, lower_case", [(BYTE, False), (WORD, True)])
def test_memo_equals_library(name, lower_case):
    memo = word_memo(tokenizer_file(name), lower_case)
    for _ in range(2):  # first new words, then remembered ones
        for text, ids in zip(ODD_TEXTS, memo.encode(ODD_TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == expected(name, text)


@pytest.mark.parametrize("name, lower_case", [(BYTE, False), (WORD, True)])
def test_memo_equals_library_on_random_texts(name, lower_case):
    """Letters with a case, combining marks, white space, and what keeps a text from being lower-cased first."""
    memo, tokenizer, draw = word_memo(tokenizer_file(name), lower_case), Tokenizer.from_file(tokenizer_file(name)), random.Random(7)
    everything = [chr(n) for n in range(0x30000) if not 0xD800 <= n < 0xE000]
    cased = [c for c in everything if c.lower() != c.upper()]
    marks = [c for c in everything if unicodedata.category(c)[0] == "M"]
    spaces = [c for c in everything if c.isspace()]
    usual = ["İ", ".", ",", " ", "\n", "a", "B", "1", "'s", "क़"]
    for n in range(4000):
        parts = draw.choices(usual, k=6) + draw.choices(cased, k=4) + draw.choices(marks, k=n % 3) + draw.choices(spaces, k=2)
        draw.shuffle(parts)
        text = "".join(parts) + ["", " Σ", " <|", " <|endoftext|>"][n % 4]
        assert np.frombuffer(next(memo.encode([text])), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_encode_and_decode(spark):
    docs = odd_documents(spark)
    found = sorted((str(r.doc_id), r.decoded, r.ids) for r in bpe.encode_and_decode(docs, tokenizer_file(BYTE)).collect())
    assert found == sorted((str(r.doc_id), r.text or "", expected(BYTE, r.text)) for r in docs.collect())
    assert bpe.encode_and_decode(docs.limit(0), tokenizer_file(BYTE)).collect() == []


def test_encode_and_decode_in_changing_row_order(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    rows = [(n, f"text {n} of many") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInArrow(shuffled, "doc_id long, text string")
    found = bpe.encode_and_decode(docs, tokenizer_file(BYTE)).collect()
    assert sorted((r.doc_id, r.decoded) for r in found) == rows


def test_edited_counts_equal_a_new_count():
    memo = word_memo(tokenizer_file(BYTE), False)
    count = lambda text: len(memo.tokenizer.encode(text, add_special_tokens=False).ids)
    draw = random.Random(3)
    parts = ["a", "b ", "  ", "\n", "'s", "ab", "é", "12", "!", "<|endoftext|>", "\t", " the"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randrange(30)))
        tree = token_counts.count_words(text, memo)
        for _ in range(4):
            start = draw.randint(0, len(text))
            stop = draw.randint(start, len(text))
            new = "".join(draw.choices(parts, k=draw.randrange(4)))
            wanted = text[:start] + new + text[stop:]
            text, _ = tree.edit(text, start, stop, new, memo)
            assert (text, tree.tokens) == (wanted, count(wanted))


def test_edit_encodes_only_its_surroundings(spark):
    rows = [(1, "word " * 1000, [(2500, 2502, "x")]), (2, None, None), (3, "short", [(99, -5, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,stop:long,replacement:string>>")
    found = {r.doc_id: r for r in token_counts.token_counts(docs, tokenizer_file(BYTE)).collect()}
    assert found[1].encoded_chars < 30 and found[1].edited_tokens == len(expected(BYTE, found[1].edited_text))
    assert (found[2].n_tokens, found[2].edited_tokens) == (0, 0)
    assert found[3].edited_text == "short"


def test_every_edit_at_one_place_encodes_as_little():
    memo = word_memo(tokenizer_file(BYTE), False)
    text = "one two three four five six " * 50
    tree, encoded = token_counts.count_words(text, memo), []
    for n in range(400):
        text, chars = tree.edit(text, 700 + n, 700 + n, "typed words "[n % 12], memo)
        encoded.append(chars)
    assert max(encoded) <= 30
    assert tree.tokens == len(expected(BYTE, text))


def test_stored_trees_take_further_edits(spark):
    edit = "edits array<struct<start:long,stop:long,replacement:string>>"
    rows = [(1, "word " * 1000, [(2500, 2502, "x")]), (2, None, None), (3, "a b", [(1, 1, " new words")]), (3, "a b", [(1, 1, " new words")])]
    first = token_counts.token_counts(spark.createDataFrame(rows, f"doc_id long, text string, {edit}"), tokenizer_file(BYTE))
    again = first.selectExpr("doc_id", "edited_text as text", "leaf_chars", "if(doc_id = 3, null, leaf_tokens) as leaf_tokens", "array(struct(3L as start, 4L as stop, ' more ' as replacement)) as edits")
    found = token_counts.token_counts(again, tokenizer_file(BYTE), resume=True).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 3]
    for r in found:
        assert r.edited_tokens == sum(r.leaf_tokens) == len(expected(BYTE, r.edited_text))
        assert r.encoded_chars < 30
    assert token_counts.token_counts(again.limit(0), tokenizer_file(BYTE), resume=True).collect() == []


def test_packing_cuts_at_powers_of_two(spark):
    docs = odd_documents(spark)
    found = packing.pack_documents(docs, tokenizer_file(WORD), longest=8).collect()
    texts = sorted((str(r.doc_id), expected(WORD, r.text) + [2]) for r in docs.collect() if r.doc_id != 3)
    ids: dict = {}
    for r in sorted(found, key=lambda r: r.start):
        assert r.length <= 8 and r.length & (r.length - 1) == 0 and r.length * 4 == len(r.ids) and r.offset == 0
        if r.doc_id != 3:
            ids.setdefault(str(r.doc_id), []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert sorted(ids.items()) == texts
    assert len({r.sequence_id for r in found}) == len(found)
    assert packing.pack_documents(docs.limit(0), tokenizer_file(WORD)).collect() == []


def test_blocks_round_trip():
    draw = np.random.default_rng(5)
    for high in (1, 2, 50_000, 2**32 - 1):
        ids = draw.integers(0, high, 20_000, np.uint32)
        ids[::97] = 2**32 - 1
        starts, payload = token_files.pack_page(ids)
        assert (token_files.unpack_range(payload, starts, 0, len(ids)) == ids).all()
        assert (token_files.unpack_range(payload, starts, 8190, 8195) == ids[8190:8195]).all()


def test_token_files_keep_order_and_ids(spark, tmp_path):
    docs = odd_documents(spark).repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(WORD))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    start = 0
    for row, r in zip(rows, found):
        ids = np.array(expected(WORD, row.text) + [1], "<u4").tobytes()
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file(WORD))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
