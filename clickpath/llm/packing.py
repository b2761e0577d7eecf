"""Packing of tokenized documents into training sequences without padding.

A document's ids are cut into pieces whose lengths are powers of two: full sequences of the
longest length first, then the binary digits of the rest in falling order. Each piece is a
sequence of its own, so no sequence crosses documents, and sequences of equal length form
rectangular batches that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.word_ids import word_memo

ID_BYTES = 4


def binary_lengths(total: int, longest: int) -> Iterator[int]:
    """Lengths of the pieces of a document with `total` ids; `longest` is a power of two."""
    for _ in range(total // longest):
        yield longest
    rest, length = total % longest, longest >> 1
    while length:
        if rest & length:
            yield length
        length >>= 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    longest: int = 4096,
    lower_case: bool = True,
) -> DataFrame:
    """One row for each piece of each document, which is also one training sequence.

    Reads `doc_id` and `text`; other columns are ignored. `end_id` closes each document, so
    a null or empty text gives one piece of length 1. Repeated rows are packed as often as
    they occur, and a null doc_id stays null. `lower_case` tells that the tokenizer
    lower-cases texts and drops white space.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset (always 0: a sequence
    starts with its only piece).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"

    def cut(batches):
        memo = word_memo(tokenizer_path, lower_case)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            rows: list[tuple] = []
            size = 0
            for at, ids in enumerate(memo.encode(batch.column("text").to_pylist())):
                ids += end
                total, start = len(ids) // ID_BYTES, 0
                for length in binary_lengths(total, longest):
                    rows.append((at, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], total))
                    start += length
                size += len(ids)
                if size > 8_000_000:
                    yield piece_batch(doc_ids, rows)
                    rows, size = [], 0
            if rows:
                yield piece_batch(doc_ids, rows)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def piece_batch(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    at, start, length, ids, total = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(at)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
        ["doc_id", "start", "length", "ids", "doc_tokens"],
    )


def write_batches_by_length(sequences: DataFrame, path: str) -> None:
    """Write the sequences into one folder for each length, ready to be read in batches."""
    sequences.write.partitionBy("length").parquet(path)
