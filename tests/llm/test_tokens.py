"""Encoders, token files and packing: equal to the libraries, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardflow.llm import packing, pieces, token_files
from wardflow.llm.word_ids import WordIds

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [*"ab the ing  \n\t,.é漢字😀'0123<>|▁—_=*/#", "it's", "İ", "ΑΣ ", "e\u0301", " \u0301", "\x1c", "\xa0", "½", "!?", "      ", "import ", "</s>", "<0x0A>", "<|endoftext|>", "Straße,", "ÉÀÖ", "ÿþð!", "×÷"]
#: Made-up texts with odd characters and spacing.
TEXTS = ["".join(random.Random(i).choices(PARTS, k=i % 50)) for i in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS[:300])] + [(7, TEXTS[7], None), (1000, None, ""), (1001, "", ""), (1002, "A sentence of words. " * 9000, ""), (1003, "word" * 9000, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def library_ids(text):
    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, 2]


def test_word_by_word_equals_whole_texts():
    want = [line.ids for line in Tokenizer.from_file(VOCABULARY).encode_batch(TEXTS, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(VOCABULARY).encode(TEXTS)] == want


def test_a_new_word_is_encoded_when_it_is_looked_up():
    encoder = WordIds(VOCABULARY, most_words=3)
    for word in ("Straße,", "<|ENDOFTEXT|>", "River", "river!"):
        assert np.frombuffer(encoder.known[word], "<u4").tolist() == library_ids(word)[:-1]
    assert np.frombuffer(encoder.encode(["A River <|ENDOFTEXT|>"])[0], "<u4").tolist() == library_ids("A River <|ENDOFTEXT|>")[:-1]
    assert encoder.encode(["river!", None]) == [encoder.known["river"] + encoder.known["!"], b""]  # after the memo started afresh


def test_pieces_equal_the_library():
    model, codec = SentencePieceProcessor(model_file=MODEL), pieces.PieceCodec(MODEL, most_runs=500)
    for text in [*TEXTS, "x" * 5000, " " * 700]:
        ids = np.frombuffer(codec.encode(text), "<i4").tolist()
        assert ids == model.encode(text)
        assert codec.decode(ids) == model.decode(ids)


def test_runs_that_begin_alike_share_their_first_paths():
    codec = pieces.PieceCodec(MODEL)
    codec.encode("unthinkable")
    started = {begin: list(paths) for begin, paths in codec.begun.items()}
    model = SentencePieceProcessor(model_file=MODEL)
    lines = [model.encode(text) for text in ("unthinking", "unthankful", "unth")]
    assert [np.frombuffer(codec.encode(text), "<i4").tolist() for text in ("unthinking", "unthankful", "unth")] == lines
    assert len(started) == 1 and codec.begun == started
    assert codec.decode_lists(pa.array([[], *lines, None], pa.list_(pa.int32()))[1:]) == ["unthinking", "unthankful", "unth", ""]


def test_pieces_job(spark, docs):
    got = pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL).select("doc_id", "text").collect()
    want = [(row.doc_id, (row.text or "").replace("▁", " ")) for row in docs.collect()]
    assert sorted(map(tuple, got)) == sorted(want)
    assert pieces.encode_pieces(docs.limit(0), MODEL).collect() == []


def test_packed_words_round_trip():
    r = random.Random(6)
    documents = [np.array([r.getrandbits(r.choice([0, 1, 2, 8, 16, 40, 60, 63, 64])) for _ in range(n)], np.uint64) for n in (0, 1, 59, 60, 61, 0, 4095, 4096, 4097, 9000)]
    for some in ([], documents, *([ids] for ids in documents), [np.zeros(500, np.uint32)]):
        assert [ids.tolist() for ids in token_files.unpack_ids(token_files.pack_ids(some))] == [ids.tolist() for ids in some]


def test_token_files(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), VOCABULARY, 2)
    got = token_files.token_index(spark, str(tmp_path / "files")).orderBy("start").collect()
    texts, start = {row.doc_id: row.text for row in docs.collect()}, 0
    assert [row.doc_id for row in got] == sorted(row.doc_id for row in docs.collect())
    for row in got:
        ids = library_ids(texts[row.doc_id])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "files"), VOCABULARY, 2)
    assert token_files.token_index(spark, str(tmp_path / "files")).collect() == []


def test_best_cuts_against_all_chains():
    r = random.Random(4)
    for _ in range(60):
        ends = np.cumsum([0, *(r.randint(1, 5) for _ in range(9))]).tolist()
        penalties = [0.0, *(r.choice([0.0, 1.0, 3.0]) for _ in ends[1:])]
        best = {0: 0.0}
        for j in range(1, len(ends)):
            best[j] = min(best[i] + 7 - (ends[j] - ends[i]) + penalties[j] for i in range(j) if ends[j] - ends[i] <= 7)
        cuts = packing.best_cuts(ends, penalties, 7)
        cost = sum(7 - (b - a) + penalties[ends.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[len(ends) - 1] and cuts[0] == 0 and cuts[-1] == ends[-1]


def test_packing_keeps_every_id_once(spark, docs):
    width = 256
    rows = packing.pack_documents(docs.where("doc_id <> 7"), VOCABULARY, width=width, block=8).collect()
    texts = {row.doc_id: row.text for row in docs.collect() if row.doc_id != 7}
    for doc_id, text in texts.items():
        own = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = library_ids(text)
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own)]).tolist()[:-1]
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == ids and {row.doc_tokens for row in own} == {len(ids)}
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    sizes = np.array(list(sequences.values()))
    assert sizes.max() <= width
    padding = np.where(sizes & (sizes - 1), width - sizes, 0).sum()
    assert padding < 0.03 * sizes.sum()
    assert packing.pack_documents(docs.limit(0), VOCABULARY).collect() == []
