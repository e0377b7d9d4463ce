"""How a chain of document filters overlaps, for every order of the filters at once.

What a filter removes depends on the filters before it.  Documents are first counted
by the set of filters that they fail (a mask), which is all that matters for any
order.  A walk through the subsets of filters in Gray-code order then switches one
filter on or off at a time: every mask cell keeps how many active filters it fails,
and only cells that begin or stop failing change the running number of survivors.
With the survivors of all subsets stored, any step of any order is a difference of two.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import ensure_checkpoint_dir_for


def text_failures(text: Column) -> dict[str, Column]:
    """Filters of single texts, as conditions under which a text fails; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    # A struct of one element binds the words to a name, so they are split only once.
    few = F.transform(F.array(words), lambda found: F.struct((F.size(found) < 50).alias("few"), (100 * F.size(F.array_distinct(found)) < 65 * F.size(found)).alias("same")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": few["few"], "B": few["same"], "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def mask_of(failures: list[Column]) -> Column:
    """One bit for each condition that holds, the first one's lowest."""
    return sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(failures)), F.lit(0))


def failure_masks(docs: DataFrame, part_col: str, failures: Mapping[str, Column]) -> DataFrame:
    """``(doc_id, part, mask)`` of every row of ``docs`` (doc_id, text, ``part_col``).

    The bits of ``mask`` stand for the conditions in ``failures``, in order, and one
    more for a text that a row with a smaller doc_id has too, anywhere in the table.
    Rows that repeat a doc_id don't count as copies of each other, and a row without a doc_id
    neither is a copy nor makes others one.  A null part counts as an empty string.
    """
    ensure_checkpoint_dir_for(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), mask_of([*failures.values()]).alias("mask")).checkpoint()
    # Joined by doc_id too, so that the copies of one text spread over all tasks.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(1 << len(failures)))
    copy = F.when(F.col("doc_id").isNull() | F.col("first").isNotNull(), 0).otherwise(1 << len(failures))
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What passes every subset of filters, by the subset's bits; ``cells`` holds counts by mask, in one or more columns."""
    masks = np.arange(len(cells))
    failing, running = np.zeros(len(cells), int), cells.sum(0)
    states = np.empty_like(cells)
    states[0] = running
    for step in range(1, len(cells)):
        before, active = (step - 1) ^ ((step - 1) >> 1), step ^ (step >> 1)
        switched = before ^ active
        hit = (masks & switched) > 0
        if active & switched:
            running = running - cells[hit & (failing == 0)].sum(0)
            failing += hit
        else:
            failing -= hit
            running = running + cells[hit & (failing == 0)].sum(0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step; ``cells`` counts all, good and toxic documents by mask."""
    states, n = survivors(cells), len(names)
    failing = [cells[(np.arange(len(cells)) >> i) & 1 == 1, 0].sum() for i in range(n)]
    orders = np.array([*permutations(range(n))])
    after = np.cumsum(1 << orders, axis=1)
    lost = states[after - (1 << orders)] - states[after]
    removed = lost[..., 0]
    shapley = [removed[orders == i].sum() for i in range(n)]
    columns = {
        "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], n), "step": np.tile(np.arange(1, n + 1), factorial(n)),
        "kept": states[after][..., 0], "removed": removed, "redundant": np.take(failing, orders) - removed, "unique_fails": cells[1 << orders, 0],
        "good_lost": lost[..., 1], "toxic_lost": lost[..., 2], "shapley": np.take(shapley, orders),
    }
    return pd.DataFrame({name: np.ravel(values) for name, values in columns.items()})


COUNTS = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def audit_orders(masks: DataFrame, labels: DataFrame, names: str) -> DataFrame:
    """What every filter removes at every step of every order, by part.

    ``masks`` are rows of ``failure_masks`` and ``names`` has a letter for each of their bits.
    ``labels`` (doc_id, quality, toxic) may lack documents; of repeated labels the largest count.
    Returns for each part, order and step (from 1): documents ``kept`` after the step and
    ``removed`` by it, those failing its filter but removed earlier (``redundant``) or failing no
    other filter (``unique_fails``), removed ones labelled good or toxic, and ``shapley``,
    what its filter removes summed over all orders.  No documents give no rows.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    count = lambda name: F.count(F.when(F.col(name), 1)).alias(name)
    cells = masks.join(marked, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("docs"), count("good"), count("toxic"))

    def steps(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), np.int64)
        table[found["mask"]] = found[["docs", "good", "toxic"]]
        out = order_steps(table, names)
        out.insert(0, "part", key[0])
        return out

    # A group has one row per mask, whatever the number of documents.
    return cells.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {COUNTS}")
