"""Filter audits against applying the filters one after another."""

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import filter_audit, queries

WORDS = [f"w{i}" for i in range(80)]


def rows():
    r = random.Random(8)
    made = [" ".join(r.choices(WORDS, k=r.choice([3, 49, 50, 51, 90]))) for _ in range(60)]
    made = [text.upper() if r.random() < 0.2 else text + r.choice(["", " #", "\t|x", " é"]) for text in made]
    texts = made + r.choices(made, k=40) + ["", None, " \n", "A", "a" * 19 + "B", "a" * 20 + "B", " ".join(WORDS[:50]), " ".join(WORDS[:65] + ["w0"] * 35), " ".join(WORDS[:64] + ["w0"] * 36)]
    return [(i, text, r.choice(["x", "y", "", None])) for i, text in enumerate(r.sample(texts, len(texts)))]


def serial(docs, labels):
    """Every order applied filter by filter to lists of documents."""
    fails, first = {}, {}
    for at, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text) if word]
        first[text] = min(first.get(text, doc_id), doc_id)
        fails[at] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    for at, (doc_id, text, _) in enumerate(docs):
        fails[at]["E"] = first[text or ""] < doc_id
    out = {}
    for part in {source or "" for _, _, source in docs}:
        every = [at for at, (_, _, source) in enumerate(docs) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                gone = [at for at in left if fails[at][name]]
                left = [at for at in left if not fails[at][name]]
                total[name] += len(gone)
                marks = [labels.get(docs[at][0], (0, 0)) for at in gone]
                failing = sum(fails[at][name] for at in every)
                unique = sum(fails[at][name] and sum(fails[at].values()) == 1 for at in every)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), unique, sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for (of, order, step), counts in out.items():
            if of == part:
                counts.append(total[order[step - 1]])
    return out


def test_every_order_equals_applying_the_filters(spark, tmp_path):
    docs = rows()
    docs.append(docs[0])  # a repeated row isn't a copy of itself
    labels = {doc_id: (doc_id % 3 % 2, doc_id % 5 // 4) for doc_id, _, _ in docs if doc_id % 7}
    spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("mask", F.lit("clash")).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = queries.filter_orders(spark, str(tmp_path))
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(row[:3]): list(row[3:]) for row in out.collect()} == serial(docs, labels)


def test_rows_without_an_id_are_no_copies(spark):
    docs = spark.createDataFrame([(None, "x", "s"), (None, "x", "s"), (2, "x", "s"), (1, "x", "s")], "doc_id long, text string, source string")
    got = filter_audit.failure_masks(docs, "source", {}).collect()
    assert sorted((str(row.doc_id), row.mask) for row in got) == [("1", 0), ("2", 1), ("None", 0), ("None", 0)]


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = filter_audit.failure_masks(docs, "source", filter_audit.text_failures(F.col("text")))
    assert filter_audit.audit_orders(masks, labels, "ABCDE").collect() == []


def test_survivors_of_all_subsets():
    cells = np.random.default_rng(3).integers(0, 9, (16, 2))
    masks = np.arange(16)
    assert (filter_audit.survivors(cells) == [cells[masks & subset == 0].sum(0) for subset in masks]).all()
