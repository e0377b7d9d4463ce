"""Helpers shared by the corpus operations."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def worker_object(name: str, make: Callable[[], Any]) -> Any:
    """The object called ``name`` of this Python process, made at the first call.

    Spark reuses its Python workers, but unpickles a job's functions anew for
    every task, so module globals don't last.  Vocabularies and word memos do
    when they hang on an entry of ``sys.modules``.
    """
    store = sys.modules.setdefault("_wardflow_worker_objects", types.ModuleType("_wardflow_worker_objects"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id long, vector array<double>)``, one row per id, of the usable vectors.

    Null vectors, null ids and vectors that hold a null or non-finite component
    take no part, nor do vectors of another length than the commonest one.  An
    id that occurs more than once keeps its smallest vector.
    """
    valid = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size("vector") > 0))
        .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    )
    lengths = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return valid.where(F.size("vector") == (lengths[0]["n"] if lengths else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``k`` largest scores, best first.

    Equal scores go to the smaller column.  Columns scored with the type's
    smallest value (minus infinity) are left out.
    """
    least = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    width = scores.shape[1]
    if width > k:
        edge = np.partition(scores, width - k, axis=1)[:, width - k, None]
        rows, columns = np.nonzero((scores >= edge) & (scores > least))
    else:
        rows, columns = np.nonzero(scores > least)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.searchsorted(rows, rows)  # where the row begins
    best = np.arange(len(rows)) - first < k
    return rows[best], columns[best]


_POWERS: dict[int, np.ndarray] = {}
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_RATIO = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RATIO, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(1 << max(n, 1 << 16).bit_length(), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have


def word_hashes(data: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes, starts and ends of the words in ``data`` (bytes as uint8).

    ``word_byte`` tells for each of the 256 byte values whether it belongs to a
    word.  A hash depends on a word's bytes only, not on where it stands.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_byte[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_RATIO, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return hashes ^ (hashes >> np.uint64(29)), starts, ends


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` words, given the words' hashes."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(_RATIO) + words[i : i + len(out)]
    return out ^ (out >> np.uint64(32))


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in UTF-8 with A-Z lower-cased, a space between them, as one array; and where each starts."""
    parts = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    starts = np.cumsum([0, *(len(part) + 1 for part in parts)])[:-1]
    return np.frombuffer(b" ".join(parts), np.uint8), starts


def in_portions(texts: list[str | None], most: int = 1 << 18):
    """Slices of a list of texts with about ``most`` characters each, or one longer text.

    Hashing words takes about 60 bytes a character at once, so few characters keep a worker small.
    """
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= most or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, held = i + 1, 0
