"""Fill-in-the-middle texts against a plain version on whole strings."""

import hashlib
import random
import re

import pytest

from wardflow.llm import middle_filling, queries

UNIT = re.compile(r"(?s)[A-Za-z]+|[^A-Za-z]")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    name = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    r = random.Random(4)
    odd = [None, "", "a", " ", "abc" * 50, "é😀\n\r x", "holds <M> itself", "<", "<P", "S>", "\0", "ab" * 7 + "!" + "cd" * 9]
    return odd * 6 + ["".join(r.choices("ab<>PSM .é😀\n", k=r.randint(1, 60))) for _ in range(200)]


@pytest.mark.parametrize("frame_chars", [1, 7, 1 << 16])
def test_outputs_equal_the_plain_version(spark, frame_chars):
    rows = [*enumerate(texts()), (None, "without an id"), (3, "a repeated id"), (3, "a repeated id")]
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, frames int").repartition(3)
    made = middle_filling.fill_in_middle(middle_filling.to_seekable(docs, frame_chars)).collect()
    got = sorted((str(row.doc_id), row.n, row.form, row.prefix_chars, row.middle_chars, "".join(map(middle_filling.to_text, row.output))) for row in made)
    assert str(got) == str(sorted((str(i), *plain_version(i, text)) for i, text in rows))
    back = sorted((str(row.doc_id), "".join(map(middle_filling.to_text, middle_filling.original(row.output, row.form)))) for row in made)
    assert back == sorted((str(i), text or "") for i, text in rows)
    assert {row.form for row in made} == {"plain", "psm", "spm"}


def test_registered_form(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = queries.middle_filling_digests(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    got, sha = {row.doc_id: row for row in out.collect()}, lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(rows)
    for doc_id, text in rows:
        *counts, output = plain_version(doc_id, text)
        assert tuple(got[doc_id]) == (doc_id, *counts, sha(output), sha(text or ""))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middle_filling.with_digests(middle_filling.fill_in_middle(middle_filling.to_seekable(docs))).collect() == []
