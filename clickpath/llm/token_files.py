"""Token ids on disk in patched frame-of-reference blocks.

A data set is a folder of Parquet files whose rows are pages: runs of whole documents in
ascending doc_id order. A page holds its documents' ids and lengths, the number of token
ids before it in its file, and one payload of packed blocks with the byte at which each
block starts. A block stores its smallest id once
and the differences to it in as many bits as a given share of them needs; the high bits of
the few larger ones follow in an exception list.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.word_ids import word_memo

BLOCK_IDS = 8192  # at most 65,536: exception positions take 16 bits
PAGE_IDS = 1 << 20
PACKED_SHARE = 0.97
PAGE_SCHEMA = "first_id long, doc_ids array<long>, doc_tokens array<long>, block_starts array<long>, payload binary"
PAGE_SCHEMA_NAMES = ["first_id", "doc_ids", "doc_tokens", "block_starts", "payload"]
HEADER = struct.Struct("<IIHB")  # ids, smallest id, exceptions, bits


def pack_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """One block: header, packed differences, exception positions, exceptions' high bits."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    at = int(share * (len(rest) - 1))
    bits = int(np.partition(rest, at)[at]).bit_length()
    high = rest >> np.uint32(bits) if bits < 32 else np.zeros_like(rest)
    odd = np.flatnonzero(high)
    planes = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    packed = np.packbits(planes, bitorder="little").tobytes()
    return HEADER.pack(len(ids), low, len(odd), bits) + packed + odd.astype("<u2").tobytes() + high[odd].tobytes()


def unpack_block(payload: bytes, start: int) -> np.ndarray:
    n, low, n_odd, bits = HEADER.unpack_from(payload, start)
    start += HEADER.size
    size = (n * bits + 7) // 8
    planes = np.zeros((n, 32), np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(payload, np.uint8, size, start), count=n * bits, bitorder="little").reshape(n, bits)
    rest = np.packbits(planes, axis=1, bitorder="little").reshape(-1).view("<u4")
    odd = np.frombuffer(payload, "<u2", n_odd, start + size)
    rest[odd] |= np.frombuffer(payload, "<u4", n_odd, start + size + 2 * n_odd) << np.uint32(bits)
    return rest + np.uint32(low)


def pack_page(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The blocks of a page and the byte at which each starts."""
    blocks = [pack_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    return np.cumsum([0, *map(len, blocks)])[:-1].tolist(), b"".join(blocks)


def unpack_range(payload: bytes, block_starts: list[int], first: int, last: int) -> np.ndarray:
    """The ids `first` to before `last` of a page; only the blocks that hold them are unpacked."""
    if first >= last:
        return np.zeros(0, "<u4")
    blocks = range(first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1)
    ids = np.concatenate([unpack_block(payload, block_starts[b]) for b in blocks])
    return ids[first - blocks[0] * BLOCK_IDS : last - blocks[0] * BLOCK_IDS]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, lower_case: bool = True) -> None:
    """Encode every text, close it with `end_id` and write all ids in ascending doc_id order.

    Reads `doc_id` (an integer) and `text`; other columns are ignored. A null text counts as
    empty, documents with a null doc_id come first, and rows with equal doc_id are ordered
    by text. An empty table gives an empty data set.
    """
    end = end_id.to_bytes(4, "little")

    def page(before: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        starts, payload = pack_page(np.frombuffer(b"".join(parts), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([before // 4], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) // 4 for x in parts]], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
            PAGE_SCHEMA_NAMES,
        )

    def pages(batches):
        memo = word_memo(tokenizer_path, lower_case)
        before, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), memo.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1])
                if size >= 4 * PAGE_IDS:
                    yield page(before, doc_ids, parts)
                    before, size, doc_ids, parts = before + size, 0, [], []
        if parts:
            yield page(before, doc_ids, parts)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # Files are numbered as their partitions, which rise with doc_id.
    in_order.mapInArrow(pages, PAGE_SCHEMA).withColumn("file", F.spark_partition_id()).write.parquet(path)


def file_offsets(pages: DataFrame) -> DataFrame:
    """Number of ids before each file: file, file_start. Has one row for each written file."""
    ids = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    files = pages.groupBy("file").agg(F.sum(ids).alias("ids"))
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a data set: doc_id, start (ids of all documents before), n_tokens, ids."""

    def documents(batches):
        for batch in batches:
            for page in batch.to_pylist():
                lengths = page["doc_tokens"]
                ends = np.cumsum(lengths)
                ids = unpack_range(page["payload"], page["block_starts"], 0, int(ends[-1]))
                raw, starts = ids.tobytes(), ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page["doc_ids"], pa.int64()), pa.array(starts + page["file_start"] + page["first_id"], pa.int64()), pa.array(lengths, pa.int64()), pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    pages = spark.read.schema(f"{PAGE_SCHEMA}, file int").parquet(path)
    return pages.join(F.broadcast(file_offsets(pages)), "file").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
