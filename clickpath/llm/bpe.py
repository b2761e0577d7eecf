"""Byte-level BPE over a table of distinct words.

Texts are split into words at places where the tokenizer always cuts. Documents are
gathered in blocks; a block keeps its distinct words once and writes each document as
positions in that list. The lists of all blocks are dealt out by word, so that one task
meets all copies of a word and encodes it once. The ids then return to their blocks and
take the place of the positions. Decoding joins ids to the pieces of the vocabulary.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.storage import shuffle_partitions, stored_in_buckets
from clickpath.llm.word_ids import BYTE_LETTERS, SPACED_WORD, word_memo

BLOCK_CHARS = 24_000_000
BLOCK_SCHEMA = "doc_ids array<long>, n_words array<int>, positions binary, buckets array<struct<lengths:binary,letters:binary>>"


PACKED_WORDS = pa.struct([("lengths", pa.binary()), ("letters", pa.binary())])


def number_words() -> dict[str, int]:
    """A dictionary that numbers new words in the order in which they are looked up."""
    return defaultdict(count().__next__)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, compressed with their high bytes together."""
    return zlib.compress(numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1)


def pack_words(words: list[str]) -> dict[str, bytes]:
    return {"lengths": pack_numbers(np.array([len(word) for word in words], np.uint32)), "letters": zlib.compress("".join(words).encode(), 1)}


def unpack_words(packed: dict[str, bytes]) -> list[str]:
    letters = zlib.decompress(packed["letters"]).decode()
    ends = np.cumsum(unpack_numbers(packed["lengths"]), dtype=np.int64).tolist()
    return [letters[a:b] for a, b in zip([0, *ends], ends)]


def build_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of whole documents, each with its distinct words by bucket.

    There are as many buckets as shuffle partitions, since each is a task's share of the words.
    """
    n_buckets = shuffle_partitions(texts.sparkSession)

    def block(doc_ids: list, n_words: list[int], positions: list[np.ndarray], seen: dict[str, int]) -> pa.RecordBatch:
        words = list(seen)
        bucket = np.array([zlib.crc32(word.encode()) % n_buckets for word in words], np.int32)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words))
        ends = np.searchsorted(bucket[order], range(n_buckets + 1))
        buckets = [pack_words([words[i] for i in order[a:b]]) for a, b in zip(ends, ends[1:])]
        packed = pack_numbers(place[np.concatenate(positions)])
        return pa.RecordBatch.from_arrays(
            [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([n_words], pa.list_(pa.int32())), pa.array([packed], pa.binary()), pa.array([buckets], pa.list_(PACKED_WORDS))],
            ["doc_ids", "n_words", "positions", "buckets"],
        )

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        doc_ids, n_words, positions, seen, size = [], [], [], number_words(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), map(pa.StringScalar.as_py, batch.column("text"))):
                words = SPACED_WORD.findall(text)
                doc_ids.append(doc_id)
                n_words.append(len(words))
                positions.append(np.fromiter(map(seen.__getitem__, words), np.uint32, len(words)))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield block(doc_ids, n_words, positions, seen)
                    doc_ids, n_words, positions, seen, size = [], [], [], number_words(), 0
        if doc_ids:
            yield block(doc_ids, n_words, positions, seen)

    return texts.mapInArrow(blocks, BLOCK_SCHEMA).select(F.monotonically_increasing_id().alias("block"), "*")


def encode_words(blocks: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids of each block's words: block, words (array of bucket, number of ids by word, ids)."""

    def encode(batches) -> Iterator[pa.RecordBatch]:
        memo = word_memo(tokenizer_path, False)
        for batch in batches:
            for row in range(batch.num_rows):
                words = unpack_words(batch.column("words")[row].as_py())
                ids = memo.look_up(set(words))
                found = [ids[word] for word in words]
                counts = np.array([len(x) // 4 for x in found], np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block")[row : row + 1], batch.column("bucket")[row : row + 1], pa.array([pack_numbers(counts)], pa.binary()), pa.array([pack_numbers(np.frombuffer(b"".join(found), "<u4"))], pa.binary())],
                    ["block", "bucket", "counts", "ids"],
                )
        memo.forget()

    dealt = blocks.select("block", F.posexplode("buckets").alias("bucket", "words")).repartition("bucket")
    encoded = dealt.mapInArrow(encode, "block long, bucket int, counts binary, ids binary")
    return encoded.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts", "ids"))).alias("encoded"))


def vocabulary_pieces(tokenizer_path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    vocabulary = word_memo(tokenizer_path, False).tokenizer.get_vocab(with_added_tokens=True)
    letter_bytes = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, at in vocabulary.items():
        pieces[at] = piece.translate(letter_bytes).encode("latin-1")
    return pieces


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text and the text decoded from them: doc_id, ids, decoded.

    Reads `doc_id` (an integer) and `text`; other columns are ignored. A null text counts as
    empty and has no ids. Repeated rows and null doc_ids are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Positions and words must come from the same pass: rows may arrive in another order in the next.
    blocks = stored_in_buckets(build_blocks(texts), "blocks", "block")

    def documents(batches) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary_pieces(tokenizer_path)
        for batch in batches:
            for row in range(batch.num_rows):
                yield from block_documents({name: batch.column(name)[row].as_py() for name in batch.schema.names}, pieces)

    joined = blocks.drop("buckets").join(encode_words(blocks, tokenizer_path), "block")
    return joined.select("doc_ids", "n_words", "positions", "encoded").mapInArrow(documents, "doc_id long, ids array<int>, decoded string")


def block_documents(block: dict, pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Put the words' ids, and the pieces joined to them, in the place of the positions."""
    counts = np.concatenate([unpack_numbers(part["counts"]) for part in block["encoded"]])
    ids = b"".join(unpack_numbers(part["ids"]).tobytes() for part in block["encoded"])
    ends = 4 * np.cumsum(counts, dtype=np.int64)
    words = [ids[a:b] for a, b in zip((ends - 4 * counts.astype(np.int64)).tolist(), ends.tolist())]
    found = iter(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    texts = [b"".join([next(found) for _ in range(n)]) for n in counts.tolist()]
    positions = unpack_numbers(block["positions"])
    rows, start, size = [], 0, 0
    for doc_id, n in zip(block["doc_ids"], block["n_words"]):
        own = positions[start : start + n].tolist()
        start += n
        rows.append((doc_id, b"".join([words[i] for i in own]), b"".join([texts[i] for i in own]).decode(errors="replace")))
        size += len(rows[-1][1])
        if size >= 8_000_000:
            yield document_batch(rows)
            rows, size = [], 0
    if rows:
        yield document_batch(rows)


def document_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, ids, texts = zip(*rows)
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
