"""Groups of near-duplicate documents, found through an LSH forest.

Documents are compared by their sets of five-word shingles.  Documents with equal
sets form one class at once.  Each class has 80 MinHash values, and ten orders of
the classes are sorted by eight of them each.  A neighbour in such an order
shares the longest prefix there is, so the depth of the forest adapts by itself:
among few similar documents one equal value brings two together, in a crowded
region many are needed.

Each class meets two of its neighbours in an order, the one whose sketch agrees best
and any other, and the *hub* of its region: the class most like all those around it.
Copies that were each edited elsewhere resemble their original more than one another,
so hubs join a large group at once.  Pairs are confirmed on the full sets.  From then on
only documents in different groups meet, which keeps the work in proportion to the
rows even when a third of them are copies of one text.

Classes with more neighbours than they met are sorted again by other values.  This
goes on until it adds no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.text_pairs import TASK_ROWS, broadcast_few, class_of, row_key, similar_texts, text_sets
from wardflow.session import ensure_checkpoint_dir_for

ORDERS, DEPTH = 10, 8
FACTORS = np.random.default_rng(5).integers(1, 2**32, (ORDERS * DEPTH, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
#: Sketches of linked sets agree in 60 of 80 values on average, and in fewer than 44 about once in 40,000 times.
LEAST_EQUAL = 44
#: Linked sets share the first value of fewer than two orders about once in 30,000 times.
LEAST_CROWDED = 2
SKETCHED = "doc_id long, key long, n_shingles long, class binary, marks binary"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The set's 80 MinHash values."""
    smallest = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 4096):
        values = (shingles[start : start + 4096] >> np.uint64(32)).astype(np.uint32) * FACTORS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(smallest, values.min(1), out=smallest)
    return smallest


def sketch(docs: DataFrame, n: int) -> DataFrame:
    """``(doc_id, key, n_shingles, class, marks)`` of every row; ``marks`` are the MinHash values, big-endian."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, sizes, classes, marks = batch.slice(start, 500), [], [], []
                for shingles in text_sets(part["text"].to_pylist(), n):
                    sizes.append(len(shingles))
                    classes.append(class_of(shingles))
                    marks.append(min_hashes(shingles).astype(">u4").tobytes() if len(shingles) else None)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["key"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(marks, pa.binary())], ["doc_id", "key", "n_shingles", "class", "marks"])

    return docs.mapInArrow(work, SKETCHED)


def low_bytes() -> Column:
    """The last byte of each MinHash value."""
    return F.concat(*(F.substring("marks", 4 * i + 4, 1) for i in range(ORDERS * DEPTH)))


def order_key(tree: int, turn: int) -> Column:
    """The values that an order sorts by; eight turns begin with each of the 80 values once."""
    return F.concat(*(F.substring("marks", 4 * ((DEPTH * tree + turn + i * (1 + DEPTH * turn)) % (ORDERS * DEPTH)) + 1, 4) for i in range(DEPTH)))


def chosen_pairs(a: np.ndarray, b: np.ndarray, equal: np.ndarray, names: np.ndarray, turn: int) -> np.ndarray:
    """Numbers of the pairs ``(a, b)`` in which either row meets its best partner, or its first one in an order shuffled by ``turn``."""
    own, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
    shuffled = (names[a] ^ names[b]) * FACTORS[turn % len(FACTORS)].astype(np.uint64)
    chosen = []
    for rank in (-equal, shuffled):
        order = np.lexsort((np.tile(rank, 2), own))
        chosen.append(pair[order[np.unique(own[order], return_index=True)[1]]])
    return np.unique(np.concatenate(chosen))


def region_hubs(tree: np.ndarray, keys: np.ndarray, sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of every region with at least ``least`` rows, and beside each the one most like all of them.

    A region shares the first one to four values of an order, so that both wide and narrow ones have their hubs.
    """
    differs = np.logical_or.accumulate(keys[1:, :4] != keys[:-1, :4], 1)[np.arange(len(keys) - 1), tree[1:] % 4] | (tree[1:] != tree[:-1])
    bounds = np.concatenate([[0], np.flatnonzero(differs) + 1, [len(keys)]])
    rows, hubs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in np.flatnonzero(np.diff(bounds) >= least):
        own = np.arange(bounds[start], bounds[start + 1])
        counts = np.bincount((sketches[own] + 256 * np.arange(ORDERS * DEPTH)).ravel(), minlength=256 * ORDERS * DEPTH)
        commonest = counts.reshape(-1, 256).argmax(1)
        rows.append(own)
        hubs.append(np.full(len(own), own[(sketches[own] == commonest).sum(1).argmax()]))
    return np.concatenate(rows), np.concatenate(hubs)


def forest_neighbours(classes: DataFrame, similarity: int, reach: int, turn: int = 0) -> DataFrame:
    """``(a, b, equal, trees)``: classes that meet in an order, of fitting sizes and sketches, and how many values agree.

    Where ``classes`` have a ``root``, only pairs from different groups are returned.
    A class has a row with itself if there may be more to meet: neighbours left out, or
    classes with its first value over ``reach`` places away.  The bits of its ``trees`` name the orders.
    """
    grouped = "root" in classes.columns
    root = F.xxhash64("root") if grouped else F.lit(0).cast("long")
    # Beside explode, the sketch would be computed for every order instead of once for a class.
    sketched = classes.withColumn("sketch", low_bytes())
    rows = sketched.select("class", F.col("n_shingles").alias("n"), root.alias("root"), "sketch", F.explode(F.array(*(
        F.struct(F.lit(i).alias("tree"), order_key(i, turn).alias("key")) for i in range(ORDERS)))).alias("at")).select("at.*", "class", "n", "root", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([*([held] if held is not None else []), batch]).combine_chunks()
            old = len(table) - len(batch)
            if not len(table):
                continue
            batch = table.to_batches()[0]
            keys = np.frombuffer(b"".join(batch["key"].to_pylist()), ">u4").reshape(-1, DEPTH)
            tree, n, root, first = batch["tree"].to_numpy(), batch["n"].to_numpy(), batch["root"].to_numpy(), keys[:, 0]
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, ORDERS * DEPTH)

            def fitting(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                fits = (i != j) & (np.minimum(n[i], n[j]) * 100 >= similarity * np.maximum(n[i], n[j])) & ((root[i] != root[j]) | (not grouped))
                i, j = i[fits], j[fits]
                equal = (sketches[i] == sketches[j]).sum(1)
                fits = equal >= LEAST_EQUAL
                return i[fits], j[fits], equal[fits]

            hubs, found = fitting(*region_hubs(tree, keys, sketches, reach + 2)), [(np.zeros(0, np.int64),) * 3]
            for gap in range(1, min(reach, len(batch) - 1) + 1):
                i = np.arange(max(0, old - gap), len(batch) - gap)
                i = i[(first[i] == first[i + gap]) & (tree[i] == tree[i + gap])]
                found.append(fitting(i, i + gap))
            i, j, equal = map(np.concatenate, zip(*found))
            names = np.frombuffer(b"".join(batch["class"].to_pylist()), np.uint64)[::2]
            chosen = chosen_pairs(i, j, equal, names, ORDERS * turn + int(tree[-1]))
            left = np.setdiff1d(np.arange(len(i)), chosen)
            far = np.arange(max(0, old - reach - 1), max(0, len(batch) - reach - 1))
            far = far[(first[far] == first[far + reach + 1]) & (tree[far] == tree[far + reach + 1])]
            more = np.unique(np.concatenate([far, far + reach + 1, i[left], j[left]]))
            a, b, equal = (np.concatenate(parts) for parts in zip(hubs, (i[chosen], j[chosen], equal[chosen]), (more, more, np.zeros(len(more), np.int64))))
            trees = np.where(a == b, np.left_shift(1, tree[a]), 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["class"].take(pa.array(a)), batch["class"].take(pa.array(b)), pa.array(equal.astype(np.int32)), pa.array(trees)], ["a", "b", "equal", "trees"])
            held = batch.slice(max(0, len(batch) - reach - 1))

    tasks = 1 + classes.count() * ORDERS // TASK_ROWS
    ordered = rows.repartitionByRange(tasks, "tree", "key", "class").sortWithinPartitions("tree", "key", "class")
    found = ordered.mapInArrow(compare, "a binary, b binary, equal int, trees int")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "equal", "trees").repartition(tasks, "a", "b").groupBy("a", "b").agg(F.max("equal").alias("equal"), F.bit_or("trees").alias("trees"))


def crowded_classes(found: DataFrame) -> DataFrame:
    """The classes that may have links to classes out of reach."""
    return found.where((F.col("a") == F.col("b")) & (F.bit_count("trees") >= LEAST_CROWDED)).select(F.col("a").alias("class"))


def best_pairs(pairs: DataFrame) -> DataFrame:
    """Two of the pairs ``(a, b)`` for every class, those whose sketches agree best: enough to join most of a group."""
    sides = F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("side")
    best = [F.max_by("other", F.struct("equal", F.xxhash64("other", F.lit(i)))) for i in range(2)]
    chosen = pairs.select(sides, "equal").select("side.*", "equal").groupBy("own").agg(F.array(*best).alias("others"))
    return chosen.select("own", F.explode("others").alias("other")).select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node reachable.

    In turn every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Groups become stars after a number of rounds that
    grows with the logarithm of their size.  Each round is checkpointed; no round
    has more rows than there are links.
    """
    ensure_checkpoint_dir_for(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    tasks = 1 + edges.count() // TASK_ROWS
    # The links of a single task need no shuffle.
    spread = lambda rows, by: rows.repartition(tasks, by) if tasks > 1 else rows.coalesce(1)
    while True:
        least = spread(edges, "u").groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "v")
        large = spread(spread(edges, "v").join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v"), F.col("m").isNotNull().alias("moved")), "u")
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"), (F.col("moved") | (F.col("v") != F.col("m"))).alias("moved")).checkpoint()
        if edges.where("moved").isEmpty():
            nodes = F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("root")), F.struct(F.col("v").alias("node"), F.col("v").alias("root")))).alias("at")
            return spread(edges.select(nodes).select("at.*"), "node").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, similarity: int = 75, reach: int = 16) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, class, group, key)`` of every row of ``docs`` (doc_id, text).

    Words are what ASCII white space separates, with A-Z lower-cased.  A text of
    fewer than ``n`` words has its whole word sequence as its one shingle; null
    and empty texts have an empty set and no links.  Two rows are linked when
    their sets overlap by ``similarity`` percent of their union or more; links are
    confirmed on the full sets.  ``component_id`` is the smallest doc_id reachable
    by links, and ``kept`` tells whether it is the row's own.  Rows that repeat a
    doc_id are judged by their own texts; an empty table gives no rows.  Rows without
    a doc_id link like others; a group of only such rows has a null ``component_id``.  ``class``
    names the row's set and ``group`` its component; both are null for an empty set.
    ``key`` is the row's ``text_pairs.row_key()``.
    """
    ensure_checkpoint_dir_for(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key().alias("key"))
    rows = sketch(docs, n).checkpoint()
    classes = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("marks").alias("marks")).checkpoint()
    confirmed = lambda pairs: similar_texts(pairs, classes, docs, n, similarity).checkpoint()

    found = forest_neighbours(classes, similarity, reach).checkpoint()
    tried = best_pairs(found.where("a <> b")).checkpoint()
    groups = components(confirmed(tried)).checkpoint()
    # Classes without a neighbour so far have none in these orders.
    met = found.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("class")).distinct().checkpoint()
    members, turn = classes.drop("doc_id", "key").join(broadcast_few(met), "class").checkpoint(), 0
    while not members.isEmpty():
        rooted = members.join(broadcast_few(groups.withColumnRenamed("node", "class")), "class", "left").withColumn("root", F.coalesce("root", "class")).checkpoint()
        found = forest_neighbours(rooted, similarity, reach, turn).checkpoint()
        met = found.where("a <> b").select("a", "b").join(broadcast_few(tried), ["a", "b"], "left_anti").checkpoint()
        new = confirmed(met)
        if not new.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(new)).checkpoint()
        elif turn:
            break
        tried, members, turn = tried.union(met), members.join(broadcast_few(crowded_classes(found)), "class").checkpoint(), turn + 1

    named = classes.select("class", "doc_id").join(broadcast_few(groups.withColumnRenamed("node", "class")), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    owner = named.join(smallest, "root").select("class", "component_id", F.col("root").alias("group"))
    out = rows.select("doc_id", "n_shingles", "class", "key").join(owner, "class", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "class", "group", "key")
