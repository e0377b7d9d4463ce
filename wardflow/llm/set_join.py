"""Similar texts by the Jaccard similarity of their word shingles, as a size-aware join.

Texts with equal sets form one class at once.  Classes are then joined in two ways,
by the size of their sets:

* A **small** set is replaced by its subsets of the sizes that a similar set may
  share with it.  Sets that meet in a subset are similar by their sizes alone, so
  each only needs a link to the largest part of the meeting, and nothing is compared.
* A **large** set scans inverted lists: those of its rarest shingles, of which two
  similar sets always share one.  A set without another of a fitting size leaves the
  list.  Lists first meet in their hub, the set that occurs in most lists.  Then only
  sets that are still in different groups are compared, so thousands of variants of
  one text don't become all their pairs.

The size at which one way becomes cheaper than the other is found by cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import in_portions
from wardflow.llm.near_duplicates import components
from wardflow.llm.text_pairs import class_of, similar_texts, text_sets
from wardflow.session import ensure_checkpoint_dir_for

#: Shingles are counted in this many buckets, sent in blocks.  The counts only decide which lists are scanned.
BUCKETS, BLOCK = 1 << 18, 1 << 12
#: Bits of a set's parity; two sets differ in at least as many shingles as their parities in bits.
PARITY_BITS = 1024
#: These say little about sets of thousands, so sets above this size have more bits too, looked at last.
WIDE_ABOVE, WIDE_BITS = 1500, 8192
#: Larger sets have too many subsets to be worth enumerating.
MOST_ENUMERATED = 32
#: What a row through a shuffle costs, in comparisons of two rows of a list.
ROW_COST = 10


def needed(n: int | np.ndarray, similarity: int) -> int | np.ndarray:
    """Shingles that a set of ``n`` shares with any similar one, at least."""
    return -(-similarity * n // 100)


def shared_at_least(n: int | np.ndarray, similarity: int) -> int | np.ndarray:
    """Shingles that a set of ``n`` shares with any similar one that isn't smaller, at least."""
    return -(-2 * similarity * n // (100 + similarity))


def dropped(core: int, similarity: int) -> int:
    """Shingles that two sets sharing ``core`` may have beside them, in sum, to be similar."""
    return core * (100 - similarity) // similarity


def enumerated(n: int, similarity: int) -> list[int]:
    """How many shingles a set of ``n`` leaves out of the subsets that it is replaced by."""
    return [left for left in range(n) if left <= dropped(n - left, similarity) and dropped(n - left, similarity)]


def parity(shingles: np.ndarray, width: int = PARITY_BITS) -> np.ndarray:
    """For each bit, whether it stands for an odd number of the set's shingles."""
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % width, minlength=width) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % BUCKETS


def sketch(docs: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``(doc_id, key, n, class, parity, wide, small)``, and shingle counts ``(n, counts)`` by block.

    ``small`` holds the shingles of small sets.  Each task adds one row per block of counts.
    """
    names, longs = ["doc_id", "key", "n", "class", "parity", "wide", "small", "counts"], pa.list_(pa.int64())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in in_portions(batch["text"].to_pylist(), 1 << 21):
                rows = batch.slice(part.start, part.stop - part.start)
                sets = list(text_sets(rows["text"].to_pylist(), n))
                counts += np.bincount(bucket(np.concatenate(sets)), minlength=BUCKETS)
                small = [x.view(np.int64) if 0 < len(x) <= MOST_ENUMERATED else None for x in sets]
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], rows["key"], pa.array([len(x) for x in sets], pa.int32()), pa.array(map(class_of, sets), pa.binary()),
                    pa.array([parity(x) for x in sets], longs), pa.array([parity(x, WIDE_BITS) if len(x) > WIDE_ABOVE else None for x in sets], longs), pa.array(small, longs), pa.nulls(len(rows), pa.binary())], names)
        blocks = BUCKETS // BLOCK
        none = [pa.nulls(blocks, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), longs, longs, longs)]
        yield pa.RecordBatch.from_arrays([*none[:2], pa.array(range(blocks), pa.int32()), *none[2:], pa.array([x.tobytes() for x in counts.astype("<i4").reshape(blocks, BLOCK)])], names)

    both = docs.mapInArrow(work, "doc_id long, key long, n int, class binary, parity array<long>, wide array<long>, small array<long>, counts binary").checkpoint()
    return both.where("counts is null").drop("counts"), both.where("counts is not null").select("n", "counts")


def bucket_counts(counts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts: an array of fixed size, whatever the input."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, line in zip(batch["n"].to_pylist(), batch["counts"].to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(line, "<i4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["n", "counts"])

    lines = counts.repartition("n").mapInArrow(add, "n int, counts binary").collect()
    return np.concatenate([np.frombuffer(line.counts, np.int64) for line in sorted(lines)]) if lines else np.zeros(BUCKETS, np.int64)


def short_name(column: str = "class") -> Column:
    """Half as long as a class, for the many rows of lists.  Only candidates are found by it."""
    return F.xxhash64(column)


def postings(docs: DataFrame, counts: np.ndarray, n: int, similarity: int) -> DataFrame:
    """``(shingle, name, n, early)``: the inverted lists of each set's rarest shingles, with the ``short_name()`` of its class.

    With all shingles in one order, two similar sets share one of these: either set
    would otherwise lack more than a similar one may.  The first one shared is ``early``
    in the smaller set, which can't lack as many.
    """
    loads = docs.sparkSession.sparkContext.broadcast(counts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes | None] = set()  # copies in this task add nothing; what passes it is dropped later
        for batch in batches:
            shingles, classes, sizes, early = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, bool)]
            for found in text_sets(batch["text"].to_pylist(), n):
                name = class_of(found)
                if name in seen or not dropped(len(found), similarity):
                    continue
                seen = seen if len(seen) < 1_000_000 else set()
                seen.add(name)
                rarest = np.argsort(loads.value[bucket(found)], kind="stable")[: len(found) - needed(len(found), similarity) + 1]
                shingles.append(found[rarest])
                classes += [name] * len(rarest)
                sizes += [len(found)] * len(rarest)
                early.append(np.arange(len(rarest)) <= len(found) - shared_at_least(len(found), similarity))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(classes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(np.concatenate(early))], ["shingle", "class", "n", "early"])

    return docs.select("text").mapInArrow(work, "shingle long, class binary, n int, early boolean").select("shingle", short_name().alias("name"), "n", "early")


def shared_lists(rows: DataFrame, similarity: int) -> DataFrame:
    """``(shingle, name, n, first)``: the postings with a class of a fitting size beside them in their list, each once.

    ``first`` tells whether the shingle may be the first one that the class shares with a
    similar one: the smaller of the two has it early.  In order of size, the nearest
    class on either side tells whether any fits.
    """
    whole = Window.partitionBy("shingle")
    several = F.min("name").over(whole) != F.max("name").over(whole)
    once = rows.withColumn("several", several).where("several").drop("several").distinct()
    by_size = whole.orderBy("n", "name")
    early_before = F.last(F.when(F.col("early"), F.col("n")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    near = once.select("*", F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"), early_before.alias("early_before"))
    fits = lambda n, m: F.coalesce(F.col(n) * 100 >= similarity * F.col(m), F.lit(False))
    return near.where(fits("smaller", "n") | fits("n", "larger")).select("shingle", "name", "n", ((F.col("early") & fits("n", "larger")) | fits("early_before", "n")).alias("first"))


def cheapest_boundary(classes: DataFrame, lists: DataFrame, similarity: int) -> int:
    """The largest size of a set that is enumerated: the one with the smallest cost of both ways together."""
    small = F.col("n") <= MOST_ENUMERATED
    sizes = {row.n: row["count"] for row in classes.where(small).groupBy("n").count().collect()}
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("length"))
    scans = {row.n: row.scanned for row in lists.where(small).join(lengths, "shingle").groupBy("n").agg(F.sum("length").alias("scanned")).collect()}
    subsets = {n: ROW_COST * found * sum(comb(n, left) for left in enumerated(n, similarity)) for n, found in sizes.items()}
    listed = {n: scans.get(n, 0) + ROW_COST * found * (n - needed(n, similarity) + 1) for n, found in sizes.items() if dropped(n, similarity)}
    cost = lambda most: sum(x for n, x in subsets.items() if n <= most) + sum(x for n, x in listed.items() if n >= needed(most + 1, similarity))
    return min(range(MOST_ENUMERATED + 1), key=lambda most: (cost(most), -most))


def subset_links(small: DataFrame, similarity: int) -> DataFrame:
    """``(a, b)``: links that connect all similar sets among ``small`` (class, small)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, found in zip(batch["class"].to_pylist(), batch["small"].to_pylist()):
                found = np.array(found, np.int64).view(np.uint64)
                for left in enumerated(len(found), similarity):
                    # A subset is named by the sum of its shingles, which are hashes.
                    out = np.array([*combinations(range(len(found)), left)], np.int64).reshape(comb(len(found), left), left)
                    names = (found.sum() - found[out].sum(1, dtype=np.uint64)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.full(len(names), len(found) - left, np.int32)), pa.array(np.full(len(names), left, np.int32)), pa.array([name] * len(names), pa.binary())], ["subset", "size", "left", "class"])

    rows = small.select("class", "small").mapInArrow(work, "subset long, size int, left int, class binary").repartition("subset", "size")
    # Who is similar to any set that meets here is similar to the one with the least beside the subset.
    least = rows.groupBy("subset", "size").agg(F.min(F.struct("left", "class")).alias("least"))
    fits = (F.col("class") != F.col("least.class")) & (F.col("left") + F.col("least.left") <= F.floor(F.col("size") * (100 - similarity) / similarity))
    return rows.join(least, ["subset", "size"]).where(fits).select(F.col("class").alias("a"), F.col("least.class").alias("b"))


def may_be_similar(x: str, y: str, similarity: int) -> Column:
    """Whether the sizes and parities of two structs (n, parity) allow similar sets.  No similar pair fails."""
    apart = sum((F.bit_count(F.get(f"{x}.parity", F.lit(i)).bitwiseXOR(F.get(f"{y}.parity", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (F.least(n, m) * 100 >= similarity * F.greatest(n, m)) & (apart * (100 + similarity) <= (n + m) * (100 - similarity))


def hub_pairs(lists: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``(a, b)``: every set and the hub that it meets in most lists; a list's hub is the one of its sets that occurs in most lists.

    ``lists`` are (shingle, name) and ``sets`` (name, class, traits), the traits being n and parity.
    """
    used = lists.withColumn("lists", F.count("*").over(Window.partitionBy("name")))
    hubs = used.groupBy("shingle").agg(F.max_by("name", F.struct("lists", "name")).alias("hub"))
    met = lists.join(hubs, "shingle").where("name <> hub").groupBy("name", "hub").agg(F.count("*").alias("lists"))
    pairs = met.groupBy("name").agg(F.max_by("hub", F.struct("lists", "hub")).alias("hub"))
    of = lambda name, side, traits: sets.select(F.col("name").alias(name), F.col("class").alias(side), F.col("traits").alias(traits))
    return pairs.join(of("name", "a", "x"), "name").join(of("hub", "b", "y"), "hub").where(may_be_similar("x", "y", similarity)).select("a", "b")


def stray_pairs(lists: DataFrame, sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """``(a, b)``: sets that share a list but not a group, where ``groups`` (node, root) has those with links.

    One side is always a set outside its list's largest group.
    """
    roots = groups.select(short_name("node").alias("name"), short_name("root").alias("root"))
    rooted = lists.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name")).checkpoint()
    counts = rooted.groupBy("shingle", "root").agg(F.count("*").alias("sets")).groupBy("shingle").agg(F.max_by("root", F.struct("sets", "root")).alias("largest"), F.count("*").alias("roots"))
    rooted = rooted.join(counts.where("roots > 1").drop("roots"), "shingle").join(sets, "name")
    side = lambda *names: [F.col(old).alias(new) for old, new in zip(("class", "root", "traits"), names)]
    pairs = rooted.select("shingle", *side("a", "a_root", "x")).join(rooted.where("root <> largest").select("shingle", *side("b", "b_root", "y")), "shingle")
    return pairs.where((F.col("a_root") != F.col("b_root")) & may_be_similar("x", "y", similarity)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar; large sets are told apart by their wide parities first."""
    wide = lambda side, bits: classes.where("wide is not null").select(F.col("class").alias(side), F.struct("n", "wide").alias(bits))
    apart = F.aggregate(F.zip_with("x.wide", "y.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    fits = apart * (100 + similarity) <= (F.col("x.n") + F.col("y.n")) * (100 - similarity)
    pairs = pairs.join(wide("a", "x"), "a", "left").join(wide("b", "y"), "b", "left").where(F.coalesce(fits, F.lit(True))).select("a", "b").checkpoint()
    return similar_texts(pairs, classes, docs, n, similarity)


def similar_sets(docs: DataFrame, n: int = 3, similarity: int = 90, most_enumerated: int | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id, class)`` of every row of ``docs`` (doc_id, text).

    Words are what ASCII white space separates, with A-Z lower-cased.  A text of fewer
    than ``n`` words has its whole word sequence as its one shingle; null and empty
    texts have an empty set and no links.  Two rows are linked when their sets overlap
    by ``similarity`` percent of their union or more, and ``component_id`` is the smallest
    doc_id reachable by links.  All links count: none is left out by a limit.

    ``most_enumerated`` sets the boundary between the two ways by hand (32 at most).  ``class``
    names the row's set.  Rows that repeat a doc_id are judged by their own texts; rows
    without one link like others, and a group of only such rows has a null
    ``component_id``.  An empty table gives no rows.
    """
    ensure_checkpoint_dir_for(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))  # texts are fetched again by it
    rows, counts = sketch(docs, n)
    classes = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), *(F.first(name).alias(name) for name in ("n", "parity", "wide", "small"))).checkpoint()
    lists = shared_lists(postings(docs, bucket_counts(counts), n, similarity), similarity).checkpoint()
    boundary = cheapest_boundary(classes, lists, similarity) if most_enumerated is None else most_enumerated

    linked = lambda pairs: similar_pairs(pairs, classes, docs, n, similarity)
    large = classes.where(F.col("n") >= needed(boundary + 1, similarity)).select(short_name().alias("name"), "class", F.struct("n", "parity").alias("traits"))
    lists = lists.where(F.col("n") >= needed(boundary + 1, similarity)).select("shingle", "name", "first")
    small = subset_links(classes.where((F.col("n") <= boundary) & F.col("small").isNotNull()), similarity)
    groups = components(linked(hub_pairs(lists.drop("first"), large, similarity)).union(small)).checkpoint()
    strays = linked(stray_pairs(lists.where("first").drop("first"), large, groups, similarity))
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(strays))

    named = classes.select("class", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    owner = named.join(smallest, "root").select("class", "component_id")
    out = rows.join(owner, "class", "left")
    return out.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "class")
