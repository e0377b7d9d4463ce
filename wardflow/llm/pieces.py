"""SentencePiece encoding and decoding by streaming Viterbi.

For the byte-pair models of SentencePiece, every prefix of a text has one
encoding, and whether a piece can end it depends on the piece before alone: the
two must stand next to each other when their joint text is encoded.  So a
Viterbi pass over the text, with one backpointer per place, finds the encoding
that merging by rank would.  The pass keeps the places within reach of the
longest piece and commits ids as soon as all backpointers from there lead
through one boundary.  Between two characters that no piece holds side by side
the paths meet at once; the runs between such boundaries repeat, and each Python
worker remembers theirs, as well as the paths through the first characters of runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardflow.llm.common import worker_object

SPACE = "▁"
#: Runs that begin with the same characters, so many of them, share the paths there.
SHARED = 5


class PieceCodec:
    """Encodes and decodes with a byte-pair SentencePiece model that has byte pieces.

    Meant for models without text normalisation that put a space before a text.
    """

    def __init__(self, path: str, most_runs: int = 1_000_000):
        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        other = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(model))]
        self.ids = {name: i for i, name in enumerate(names) if not other[i]}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.names = names
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.longest = max(map(len, self.ids))
        self.joined = {name[i : i + 2] for name in self.ids for i in range(len(name) - 1)}
        lengths: dict[str, set[int]] = {}
        for name in self.ids:
            if len(name) > 2:
                lengths.setdefault(name[-3:], set()).add(len(name))
        # By the last three characters of a place: the lengths of the pieces that may end there, longest first.
        self.ending = {end: (*sorted(sizes, reverse=True), 2, 1) for end, sizes in lengths.items()}
        self.word_starts = all(pair[1] != SPACE or pair[0] == SPACE for pair in self.joined)
        raw = [b"" if other[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self.bytes):
            raw[i] = bytes([byte])
        self.raw = pa.array(raw, pa.large_binary())
        self.code = {name: i.to_bytes(4, "little") for name, i in self.ids.items()}
        self.beside: dict[str, dict[str, bool]] = {}
        self.begun: dict[str, list[tuple]] = {}
        self.most_runs = most_runs  # in memory; beyond it the memo starts afresh
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by definition: join the best-ranked pair, again and again."""
        parts = list(text)
        while True:
            ranks = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranks:
                return parts
            i = min(ranks)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stand(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty: begin a run)."""
        found = self.beside[before][piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def viterbi(self, run: str) -> Iterator[str]:
        """The pieces of a run of known characters, committed while it is read."""
        # A path is (piece, path before it, place where the piece ends, what is known to follow the piece or not).
        beside, ending, code = self.beside, self.ending, self.code
        window = self.begun.get(run[:SHARED])  # paths to the last places, at least as many as the longest piece has characters
        window = window[:] if window else [("", None, 0, beside.setdefault("", {}))]
        root = window[0]
        for end in range(len(window), len(run) + 1):
            for size in ending.get(run[end - 3 : end], (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                piece = run[end - size : end]
                if piece in code and size <= end:
                    path = window[-size]
                    stands = path[3].get(piece)
                    if stands or stands is None and self.stand(path[0], piece):
                        follow = beside.get(piece)
                        window.append((piece, path, end, beside.setdefault(piece, {}) if follow is None else follow))
                        break
            else:
                raise ValueError(f"the model has no pieces for {run[:end]!r}")
            if end == SHARED:
                self.begun[run[:SHARED]] = window[:]
            if end % 64 == 0 and end < len(run):
                del window[: -self.longest]
                alive = {id(path): path for path in window}
                while len(alive) > 1:  # take the furthest path back until all have met
                    last = max(alive.values(), key=lambda path: path[2])
                    del alive[id(last)]
                    alive[id(last[1])] = last[1]
                meeting = next(iter(alive.values()))
                yield from self.between(root, meeting)
                root = meeting
        yield from self.between(root, window[-1])

    @staticmethod
    def between(root: tuple, path: tuple) -> list[str]:
        """The pieces of a path behind ``root``."""
        done = []
        while path[2] > root[2]:
            done.append(path[0])
            path = path[1]
        return done[::-1]

    def learn(self, run: str) -> bytes:
        """Encode a run; it falls apart where no piece holds both neighbours."""
        out, start, joined = [], 0, self.joined
        for end in [*(i for i, pair in enumerate(map(add, run, run[1:]), 1) if pair not in joined), len(run)]:
            part, start = run[start:end], end
            ids = self.known.get(part)
            if ids is None:
                if len(part) == 1 and part not in self.ids:
                    ids = b"".join([self.bytes[byte].to_bytes(4, "little") for byte in part.encode()])
                else:
                    ids = b"".join([self.code[piece] for piece in self.viterbi(part)])
                self.known[part] = ids
            out.append(ids)
        if len(out) > 1:
            self.known[run] = b"".join(out)
        return self.known[run]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers; none for a null or empty one."""
        if not text:
            return b""
        if len(self.known) > self.most_runs:
            self.known, self.beside, self.begun = {}, {}, {}
        text = SPACE + text.replace(" ", SPACE)
        if not self.word_starts:
            return self.learn(text)
        runs = re.findall(f"{SPACE}+[^{SPACE}]*", text) if SPACE * 2 in text else text.replace(SPACE, f" {SPACE}")[1:].split(" ")
        ids = list(map(self.known.get, runs))
        if None in ids:
            ids = [self.known.get(run) or self.learn(run) if found is None else found for run, found in zip(runs, ids)]
        return b"".join(ids)

    def decode_lists(self, lists: pa.ListArray) -> list[str]:
        """The texts of lists of ids, without the space put before each; bytes that are no UTF-8 become U+FFFD."""
        pieces = self.raw.take(lists.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset :]
        cuts = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])].tolist()
        data = memoryview(pieces.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids."""
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0]


def piece_codec(path: str) -> PieceCodec:
    """This worker's codec for the model file at ``path``."""
    return worker_object(f"pieces {path}", lambda: PieceCodec(path))


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids array<int>)`` of every row of ``docs`` (doc_id, text).

    Null and empty texts have no ids; repeated rows stay; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(text) for text in part["text"].to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, text)`` of every row of ``encoded`` (doc_id, ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(codec.decode_lists(part["ids"]), pa.string())], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, ids array<int>, text string")
