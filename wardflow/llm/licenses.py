"""License phrases and notices, found by diagonal voting.

Every run of ``k`` words of a text is joined to the places where a template has
the same words.  Runs of one copied passage lie on one diagonal (place in the
text minus place in the template), so the matches are counted by diagonal.  A
word left out or put in moves the rest of a passage to a diagonal nearby;
neighbouring diagonals are merged, and a span counts when enough of its template
is found in it.  Phrases must be complete, on one diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import in_portions, joined_bytes, shingle_hashes, word_hashes

#: Phrases that must stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices, of which most must be there.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
}

#: Digits, letters (A-Z lower-cased) and everything beyond ASCII.
WORD_BYTE = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HITS = "row long, doc_id long, n_words long, hits array<struct<place:int,run:long,words:string>>"


def template_runs(phrases: dict[str, str], notices: dict[str, str], k: int) -> list[tuple]:
    """``(template, label, exact, runs in it, place, hash, words)`` of every run of ``k`` words, or fewer in a shorter template."""
    out = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        data, _ = joined_bytes([text])
        words, starts, ends = word_hashes(data, WORD_BYTE)
        size = min(k, len(words))
        names = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
        hashes = shingle_hashes(words, size).view(np.int64).tolist()
        out += [(number, label, number < len(phrases), len(hashes), place, run, " ".join(names[place : place + size])) for place, run in enumerate(hashes)]
    return out


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, k: int = 3, least_share: float = 0.6, slack: int = 3) -> DataFrame:
    """``(doc_id, n_words, spans)`` of every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, end, label, score, exact) in order: the words
    it covers, counted from 0, end exclusive; the share of the template's runs
    found there; and whether it is a phrase.  Texts are taken whole, with A-Z
    lower-cased.  Null and empty texts have no words and no spans, rows that
    repeat a doc_id stay apart, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    table = template_runs(phrases, notices, k)
    wanted = {size: np.unique(np.array([row[5] for row in table if len(row[6].split(" ")) == size], np.int64).view(np.uint64)) for size in range(1, k + 1)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for portion in in_portions(texts):
                data, doc_starts = joined_bytes(texts[portion])
                words, starts, ends = word_hashes(data, WORD_BYTE)
                first = np.searchsorted(starts, [*doc_starts, len(data)])  # each text's first word
                hits: list[list] = [[] for _ in doc_starts]
                for size, runs in wanted.items():
                    if len(runs) and len(words) >= size:
                        hashes = shingle_hashes(words, size)
                        for i in np.flatnonzero(np.isin(hashes, runs)).tolist():
                            doc = int(np.searchsorted(first, i, side="right")) - 1
                            if i + size <= first[doc + 1]:
                                text = " ".join(data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[i : i + size], ends[i : i + size]))
                                hits[doc].append({"place": i - int(first[doc]), "run": int(hashes[i : i + 1].view(np.int64)[0]), "words": text})
                part = batch.slice(portion.start, len(doc_starts))
                kind = pa.list_(pa.struct([("place", pa.int32()), ("run", pa.int64()), ("words", pa.string())]))
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(np.diff(first), pa.int64()), pa.array(hits, kind)], ["row", "doc_id", "n_words", "hits"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, HITS)
    # As small as the templates given, so it may go to every executor.
    templates = F.broadcast(spark.createDataFrame(table, "template int, label string, exact boolean, runs int, at int, run long, words string"))
    hits = rows.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit")).select("row", "doc_id", "n_words", "hit.*")
    votes = (
        hits.join(templates, ["run", "words"], "left")
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count("at").alias("votes"), F.min("place").alias("first"), F.max(F.col("place") + F.size(F.split("words", " "))).alias("end"))
    )
    before = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(before)) > slack) | (F.col("first") - F.lag("end").over(before) > slack) | F.col("exact")
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(before))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("end").alias("end"))
        .withColumn("score", F.least(F.col("votes") / F.col("runs"), F.lit(1.0)))
    )
    enough = F.col("label").isNotNull() & (F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(least_share))
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "label", "score", "exact")
    return spans.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(F.when(enough, span))).alias("spans")).drop("row")
