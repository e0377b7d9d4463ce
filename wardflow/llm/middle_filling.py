"""Fill-in-the-middle training texts from seekable compressed documents.

A text is kept as independent zstandard frames of a fixed number of characters,
each with the number of units before it, where a unit is a run of Latin letters or
one other character.  To cut a document at given units, only the frames that hold a
cut are decompressed and written anew; all others move to their new place as they
are.  The frames of a transformed document in a row are one valid zstandard file, so
it is read, hashed and turned back as a stream, however long it is.

Frames may be saved as a table and cut again with another seed for each epoch.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardflow.llm.common import worker_object

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
FRAMES = "array<struct<data: binary, chars: long, units_before: long>>"
CUT = "form string, prefix_chars long, middle_chars long, output array<binary>"
LETTER = np.zeros(128, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def to_frame(text: str) -> bytes:
    return worker_object("zstandard writer", lambda: zstandard.ZstdCompressor(level=3)).compress(text.encode("utf-8", "surrogatepass"))


def to_bytes(frame: bytes) -> bytes:
    return worker_object("zstandard reader", zstandard.ZstdDecompressor).decompress(frame)


def to_text(frame: bytes) -> str:
    return to_bytes(frame).decode("utf-8", "surrogatepass")


def unit_starts(text: str, before: str = "") -> np.ndarray:
    """Where in ``text`` a unit begins, given the character before it."""
    codes = np.frombuffer((before + text).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes < 128) & LETTER[np.minimum(codes, 127)]
    begins = ~letter
    begins[0] = True
    begins[1:] |= ~letter[:-1]
    return np.flatnonzero(begins[len(before) :])


def to_frames(text: str, frame_chars: int) -> tuple[list[dict], int]:
    """The frames of a text and its number of units."""
    frames, units = [], 0
    for at in range(0, len(text), frame_chars):
        part = text[at : at + frame_chars]
        frames.append({"data": to_frame(part), "chars": len(part), "units_before": units})
        units += len(unit_starts(part, text[at - 1 : at] if at else ""))
    return frames, units


def split_at(frames: list[dict], unit: int) -> tuple[int, str, str]:
    """The frame in which unit number ``unit`` begins, and that frame's text before and after this place."""
    i = bisect_right([frame["units_before"] for frame in frames], unit) - 1
    text, until = to_text(frames[i]["data"]), frames[i + 1]["units_before"] if i + 1 < len(frames) else None
    starts = unit_starts(text)
    if until is None:  # the last frame's own count isn't kept: look at the character before it
        starts = unit_starts(text, to_text(frames[i - 1]["data"])[-1:] if i else "")
    else:
        starts = starts[len(starts) - until + frames[i]["units_before"] :]  # a run from the frame before begins no unit here
    at = int(starts[unit - frames[i]["units_before"]])
    return i, text[:at], text[at:]


def cut(frames: list[dict], units: int, first: int, second: int) -> tuple[list[list[bytes]], list[int]]:
    """Frames of the parts before unit ``first``, up to unit ``second`` and after it; and the first two parts' characters."""
    places = [(len(frames), "", "") if unit == units else split_at(frames, unit) for unit in (first, second)]
    packed = lambda text: [to_frame(text)] if text else []
    whole = lambda a, b: [frame["data"] for frame in frames[a:b]]
    (i, head, rest), (j, until, tail) = places
    middle = packed(until[len(head) :]) if i == j else packed(rest) + whole(i + 1, j) + packed(until)
    ends = [sum(frame["chars"] for frame in frames[:k]) + len(text) for k, text, _ in places]
    return [whole(0, i) + packed(head), middle, packed(tail) + whole(j + 1, len(frames))], [ends[0], ends[1] - ends[0]]


def draws(seed: str, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def to_seekable(docs: DataFrame, frame_chars: int = 1 << 16) -> DataFrame:
    """``(doc_id, units, marked, frames)`` of every row of ``docs`` (doc_id, text).

    ``marked`` tells whether the text holds one of the marks itself.  Null and empty
    texts have no frames and no units.  Repeated rows stay apart, other columns are
    left out, and an empty table gives no rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            frames, units = zip(*(to_frames(text, frame_chars) for text in texts)) if texts else ((), ())
            marked = [any(mark in text for mark in MARKS) for text in texts]
            kind = pa.list_(pa.struct([("data", pa.binary()), ("chars", pa.int64()), ("units_before", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(units, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, kind)], ["doc_id", "units", "marked", "frames"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(work, f"doc_id long, units long, marked boolean, frames {FRAMES}")


def fill_in_middle(documents: DataFrame, seed: str = "1", percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of documents from ``to_seekable``.

    Two units drawn from the seed and the doc_id cut a text into prefix, middle and
    suffix.  ``percent`` of the documents move their middle to the end: of these,
    ``suffix_first`` percent as suffix, prefix, middle (``spm``) and the others as
    prefix, suffix, middle (``psm``).  The rest, empty texts and texts that hold a mark
    themselves stay as they are (``plain``, with null character counts).  ``output`` holds the frames of
    the new text in order.  Rows without a doc_id all get the same draws.
    """
    marks = {mark: to_frame(mark) for mark in MARKS}

    def transformed(row: dict) -> tuple:
        one, two, used, turned = draws(seed, row["doc_id"])
        n = row["units"]
        if not n or row["marked"] or used % 100 >= percent:
            return "plain", None, None, [frame["data"] for frame in row["frames"]]
        (prefix, middle, suffix), chars = cut(row["frames"], n, *sorted((one % (n + 1), two % (n + 1))))
        prefix, suffix = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
        form, parts = ("spm", suffix + prefix) if turned % 100 < suffix_first else ("psm", prefix + suffix)
        return form, *chars, [*parts, marks[MIDDLE], *middle]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*map(transformed, batch.to_pylist()))) or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["units"], *map(pa.array, made, kinds)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select("doc_id", "units", "marked", "frames").mapInArrow(work, f"doc_id long, n long, {CUT}")


def original(output: list[bytes], form: str) -> Iterable[bytes]:
    """The frames of the text that a transformed one was made from.  A mark always has a frame of its own."""
    if form == "plain":
        return output
    parts: dict[str, list[bytes]] = {}
    for frame in output:
        text = to_text(frame) if zstandard.frame_content_size(frame) == len(PREFIX) else ""
        if text in MARKS:
            part = parts[text] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def digest(frames: Iterable[bytes]) -> str:
    """The SHA-256 of a text in UTF-8, read frame by frame."""
    found = hashlib.sha256()
    for frame in frames:
        found.update(to_bytes(frame))
    return found.hexdigest()


def with_digests(transformed: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with digests of the new text and of the one rebuilt from it, without ``output``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch["output"].to_pylist(), batch["form"].to_pylist()
            both = [[digest(output) for output in outputs], [digest(original(output, form)) for output, form in zip(outputs, forms)]]
            kept = [name for name in batch.schema.names if name != "output"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *(pa.array(x, pa.string()) for x in both)], [*kept, "output_sha256", "restored_sha256"])

    return transformed.mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
