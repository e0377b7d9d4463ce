"""Word-shingle sets of texts, and the exact check of which pairs of texts are similar."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import in_portions, joined_bytes, shingle_hashes, word_hashes

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Rows of about 60 bytes that may be sent to every executor.
MOST_BROADCAST = 1_000_000
#: Sets that are compared with one set in one place.
PARTNERS = 64
#: Small rows, and texts, that one task takes.
TASK_ROWS, TASK_TEXTS = 50_000, 2_000


def text_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; shorter texts have one, empty ones none."""
    for portion in in_portions(texts):
        data, doc_starts = joined_bytes(texts[portion])
        words, starts, _ = word_hashes(data, WORD_BYTE)
        first = np.searchsorted(starts, [*doc_starts, len(data)]).tolist()
        shingles = shingle_hashes(words, n)
        for a, b in zip(first, first[1:]):
            yield np.unique(shingles[a : b - n + 1] if b - a >= n else shingle_hashes(words[a:b], b - a) if b > a else shingles[:0])


def class_of(shingles: np.ndarray) -> bytes | None:
    """A name for a set, the same for equal sets; null for an empty one."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def row_key() -> Column:
    """A number for a row's doc_id and text, by which texts are fetched again."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def broadcast_few(rows: DataFrame) -> DataFrame:
    """The rows, to be sent to every executor when joined unless they are too many for that."""
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def similar_texts(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` of ``classes`` (key, class) whose full sets are similar, from the texts of ``docs`` (key, text).

    The text of each ``b`` goes to where its partners are compared with it, in several
    places if they are many.  So a text of one pair travels once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, against = None, None, np.zeros(0, np.uint64)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, fits = batch.slice(start, 200), []
                for at, a, b, found in zip(part["place"].to_pylist(), part["a"].to_pylist(), part["b"].to_pylist(), text_sets(part["text"].to_pylist(), n)):
                    repeated, last = (at, a, b) == last, (at, a, b)
                    if a is None:  # the text that the following ones are compared with
                        place, against = (at, b), found
                    shared = len(np.intersect1d(found, against, assume_unique=True)) if a and not repeated and place == (at, b) else 0
                    fits.append(shared > 0 and 100 * shared >= similarity * (len(found) + len(against) - shared))
                yield part.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    pairs = pairs.repartition(1 + pairs.count() // TASK_ROWS, "b")
    places = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("places"))
    members = pairs.join(places, "b").select("a", "b", F.pmod(F.hash("a"), "places").alias("place"), F.col("a").alias("class"))
    centres = places.select(F.lit(None).cast("binary").alias("a"), "b", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"), F.col("b").alias("class"))
    wanted = classes.select("key", "class").join(broadcast_few(members.union(centres).checkpoint()), "class").select("a", "b", "place", "key").checkpoint()
    texts = docs.join(broadcast_few(wanted), "key").select("a", "b", "place", "text")
    return texts.repartition(1 + wanted.count() // TASK_TEXTS, "b", "place").sortWithinPartitions("b", "place", F.asc_nulls_first("a")).mapInArrow(compare, "a binary, b binary")
