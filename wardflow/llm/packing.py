"""Packing documents into training sequences of one width, in order.

The documents of an input partition form one stream of ids, and a sequence is a
window of it.  Windows may end after a document, after a sentence, or, where a
sentence is long, within it.  Dynamic programming picks the ends with the least
padding plus penalties for what is torn apart.  The best start for each end lies
in a sliding range, and a monotone queue keeps the candidates there in order, so
every allowed end costs constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import worker_object
from wardflow.llm.word_ids import word_ids

#: What a cut costs, in tokens of padding, after a sentence and within one.
SENTENCE_CUT, TORN_SENTENCE = 8.0, 64.0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(ends: list[int], penalties: list[float], width: int) -> list[int]:
    """The cheapest chain of cuts from the first to the last of ``ends``.

    ``ends`` are ascending places with gaps of at most ``width``; ``penalties``
    are the costs of cutting there.  A window costs its padding to ``width``.
    """
    cost, back = [0.0] * len(ends), [0] * len(ends)
    queue = deque([(ends[0] + 0.0, 0)])  # (cost + place, number), rising in both
    for j in range(1, len(ends)):
        end = ends[j]
        while ends[queue[0][1]] < end - width:
            queue.popleft()
        lowest, back[j] = queue[0]
        cost[j] = lowest + width - end + penalties[j]
        key = cost[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chain = [len(ends) - 1]
    while chain[-1]:
        chain.append(back[chain[-1]])
    return [ends[j] for j in reversed(chain)]


def allowed_ends(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, step: int) -> tuple[list[int], list[float]]:
    """Places where a window may end, with their penalties; never more than ``step`` apart."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[[0, -1]] = 0
    soft = np.flatnonzero(penalty < np.inf)
    gaps = np.flatnonzero(np.diff(soft) > step)
    torn = np.concatenate([np.empty(0, np.int64), *(np.arange(soft[g] + step, soft[g + 1], step) for g in gaps)])
    penalty[torn] = TORN_SENTENCE
    ends = np.union1d(soft, torn)
    return ends.tolist(), penalty[ends].tolist()


def powers_of_two(n: int, width: int) -> list[int]:
    """``n`` as a sum of ``width``s and falling powers of two: lengths that need no padding."""
    out = [width] * (n // width)
    return out + [1 << bit for bit in reversed(range((n % width).bit_length())) if n % width >> bit & 1]


def sentence_ends(vocabulary: str) -> np.ndarray:
    """For each id whether it is a sentence's last mark."""
    tokens = word_ids(vocabulary).tokenizer.get_vocab()
    marks = np.zeros(max([*tokens.values(), 2]) + 1, bool)
    marks[[number for token, number in tokens.items() if token.removesuffix("</w>") in {".", "!", "?", "...", ".\"", "!\"", "?\""}]] = True
    return marks


def pack_documents(docs: DataFrame, vocabulary: str, width: int = 4096, end_id: int = 2, block: int = 256) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``width`` ids.

    Returns one row per piece of a document: its ids (little-endian unsigned
    32-bit), where it starts in the document (``start``) and in its sequence
    (``offset``).  Every document's ids end with ``end_id``; a null or empty text
    has only that.  Rows that repeat a doc_id are documents of their own; an
    empty table gives no rows.

    Documents keep their order within an input partition.  About ``block``
    sequences are planned at a time, and the last of them is planned again with
    what follows.  What is left at a partition's end is cut at powers of two,
    which sequences of such lengths need no padding for.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        marks = worker_object(f"sentence_ends {vocabulary}", lambda: sentence_ends(vocabulary))
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, ids, the document's ids)

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, sequence
            ids = np.frombuffer(b"".join(x[2] for x in waiting), "<u4")
            bounds = np.cumsum([0, *(len(x[2]) // 4 for x in waiting)])
            cuts = best_cuts(*allowed_ends(ids, bounds, marks, width // 8), width)
            rest = cuts.pop() - cuts[-1]  # the last window isn't full yet
            if last:
                cuts += (cuts[-1] + np.cumsum(powers_of_two(rest, width))).tolist()
            rows, kept = [], []
            number = 0
            for (doc_id, start, piece, total), a, b in zip(waiting, bounds.tolist(), bounds[1:].tolist()):
                at = a
                while at < b:
                    while number + 1 < len(cuts) and cuts[number + 1] <= at:
                        number += 1
                    if number + 1 == len(cuts):
                        kept.append((doc_id, start + at - a, piece[4 * (at - a) :], total))
                        break
                    to = min(b, cuts[number + 1])
                    rows.append((doc_id, start + at - a, to - at, piece[4 * (at - a) : 4 * (to - a)], total, sequence + number, at - cuts[number]))
                    at = to
            sequence += len(cuts) - 1
            waiting = kept
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(names, zip(*rows) if rows else [[]] * 7)], names)

        held = 0
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    waiting.append((doc_id, 0, ids + end, len(ids) // 4 + 1))
                    held += len(ids) // 4 + 1
                if held > block * width:
                    yield from cut(False)
                    held = sum(len(x[2]) // 4 for x in waiting)
        if waiting:
            yield from cut(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
