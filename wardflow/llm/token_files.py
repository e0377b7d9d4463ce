"""Token-id files: documents' ids in Simple-8b blocks.

Simple-8b packs as many ids as fit into the low 60 bits of a 64-bit word, all at
one width; the top four bits, the *selector*, say which width.  Blocks of 4,096
ids start at a word of their own, so all words of a document can be decoded at
once.  Ids of 60 bits or more are escaped: the word holds a zero, and the id
follows whole after the words.

One record holds one document, little-endian:

    u32 ids, u32 escapes, u32 first word of each block, u64 words, u64 places of escapes, u64 escaped ids

The files are Parquet with the columns ``place`` (ascends with doc_id over all
files), ``shard``, ``doc_id``, ``n_ids``, ``ids`` (the record).  Spark's own writer commits
them, so a lost executor leaves no half file, and any store Spark writes to will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.word_ids import word_ids

#: Ids in a word by selector.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK = 4096
FILES = "place long, shard int, doc_id long, n_ids long, ids binary"


def pack_blocks(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """The words of blocks of ids below 2**60: from each place on, as many ids as fit."""
    gap = COUNTS[-1]  # zeros after each block, so that its last word is filled up
    begin = np.cumsum([0, *(len(block) + gap for block in blocks)]).tolist()
    ids = np.zeros(begin[-1] + gap, np.uint64)
    for at, block in zip(begin, blocks):
        ids[at : at + len(block)] = block
    n, largest = begin[-1], int(ids.max())
    selector = np.zeros(n, np.int8)
    narrow = ids.astype(np.uint32) if largest < 1 << 32 else ids
    for s, count in enumerate(COUNTS[1:], 1):
        if largest >> 60 // count == 0:
            selector[:] = s
            continue
        wide = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(narrow >= narrow.dtype.type(1 << 60 // count), out=wide[1:])
        fits = wide[count : count + n] == wide[:n]
        if not fits.any():
            break
        selector[fits] = s
    following = (np.arange(n) + np.take(COUNTS, selector)).tolist()
    starts, sizes = [], [0]
    for at, block in zip(begin, blocks):
        end = at + len(block)
        while at < end:
            starts.append(at)
            at = following[at]
        sizes.append(len(starts))
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        which, count = np.flatnonzero(chosen == s), COUNTS[s]
        for i in range(count):
            words[which] |= ids[starts[which] + i] << np.uint64(i * (60 // count))
    return [words[a:b] for a, b in zip(sizes, sizes[1:])]


def pack_ids(documents: list[np.ndarray]) -> list[bytes]:
    """The records of documents' ids (unsigned integers of up to 64 bits)."""
    escapes = [np.flatnonzero(ids >> np.uint64(60)) if ids.itemsize == 8 else np.zeros(0, np.int64) for ids in documents]
    plain = [np.where(ids >> np.uint64(60), np.uint64(0), ids) if len(escaped) else ids for ids, escaped in zip(documents, escapes)]
    blocks = [[ids[start : start + BLOCK] for start in range(0, len(ids), BLOCK)] for ids in plain]
    words = iter(pack_blocks([block for own in blocks for block in own]))
    records = []
    for ids, escaped, own in zip(documents, escapes, blocks):
        packed = [next(words) for _ in own]
        first = np.cumsum([0, *map(len, packed)])[:-1]
        records.append(b"".join([np.array([len(ids), len(escaped), *first], "<u4").tobytes(), *(x.tobytes() for x in packed), escaped.astype("<u8").tobytes(), ids[escaped].astype("<u8").tobytes()]))
    return records


def unpack_ids(records: list[bytes]) -> list[np.ndarray]:
    """The ids of each record; all words of a width are decoded at once."""
    words, first, starts, ends, bounds, n_words = [], [], [], [], [0], 0
    for record in records:
        n, escapes = struct.unpack_from("<II", record)
        n_blocks = -(-n // BLOCK)
        first += [n_words + x for x in struct.unpack_from(f"<{n_blocks}I", record, 8)]
        starts += [bounds[-1] + i * BLOCK for i in range(n_blocks)]
        ends += [bounds[-1] + min(n, (i + 1) * BLOCK) for i in range(n_blocks)]
        words.append(record[8 + 4 * n_blocks : len(record) - 16 * escapes])
        n_words += len(words[-1]) // 8
        bounds.append(bounds[-1] + n)
    words = np.frombuffer(b"".join(words), "<u8")
    selector = (words >> np.uint64(60)).astype(np.int8)
    counts = np.take(COUNTS, selector)
    before = np.cumsum(counts) - counts
    first, starts, ends = (np.array(x, np.int64) for x in (first, starts, ends))
    sizes = np.diff(np.append(first, len(words)))
    places, ends = before + np.repeat(starts - before[first], sizes), np.repeat(ends, sizes)
    ids = np.zeros(bounds[-1] + COUNTS[-1], np.uint64)
    for s in np.unique(selector):
        which, count = np.flatnonzero(selector == s), COUNTS[s]
        values, at, end = words[which], places[which], ends[which]
        for i in range(count):  # what fills up a block's last word goes behind all ids
            ids[np.where(at + i < end, at + i, bounds[-1])] = values >> np.uint64(i * (60 // count)) & np.uint64((1 << 60 // count) - 1)
    out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
    for record, own in zip(records, out):
        if escapes := struct.unpack_from("<I", record, 4)[0]:
            at, values = np.frombuffer(record[-16 * escapes :], "<u8").reshape(2, -1)
            own[at.astype(np.int64)] = values
    return out


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into files under ``path``, in ascending doc_id order.

    Each document's ids end with ``end_id``; a null or empty text has only that.
    Null doc_ids come first, and rows that repeat a doc_id stay rows of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(ids + end, "<u4") for ids in encoder.encode(part["text"].to_pylist())]
                sizes, records = list(map(len, ids)), pack_ids(ids)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(records, pa.binary())], ["doc_id", "n_ids", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(encode, "doc_id long, n_ids long, ids binary")
    files = files.select(F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("shard"), "doc_id", "n_ids", "ids")
    files.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(place, shard, doc_id, ids binary)``: the decoded ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [x.astype("<u4").tobytes() for x in unpack_ids(part["ids"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["place"], part["shard"], part["doc_id"], pa.array(ids, pa.binary())], part.schema.names)

    files = spark.read.schema(FILES).parquet(path).select("place", "shard", "doc_id", "ids")
    return files.mapInArrow(decode, files.schema)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it: those of earlier shards,
    from one total per shard, and those before it in its own.
    """

    index = read_token_files(spark, path).select("place", "shard", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(FILES).parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("shard").orderBy("place")), F.lit(0))
    return index.join(shards, "shard").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
