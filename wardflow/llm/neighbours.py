"""Approximate nearest neighbours by a forest of random-projection trees.

A tree halves the space again and again by hyperplanes between two random
vectors.  The hyperplanes are fitted on a bounded sample; every vector is then
filed under its leaf in every tree.  A query walks all trees at once: their leaves
share one queue, ordered by how far the query lies beyond the hyperplanes on the
way, and are taken in that order until they hold enough rows.
The candidates in those leaves are scored exactly.

The share of the rows to look at is a parameter.  Vectors spread evenly over
all directions, as random ones, need a large share for a high recall; clustered
ones need little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import best_columns
from wardflow.session import ensure_checkpoint_dir_for


@dataclass
class Tree:
    """Inner nodes as arrays; a child below zero is leaf ``-child - 1``, numbered from left to right."""

    normals: np.ndarray
    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_leaves: int
    weights: np.ndarray  # each leaf's share of the sample


def grow_tree(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """Split the sample at medians until at most ``leaf_rows`` rows are together."""
    normals, offsets, left, right, sizes = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = (a - b) / (np.linalg.norm(a - b) or 1.0)
            along = sample[rows] @ normal
            low = along <= np.median(along)
            if 0 < low.sum() < len(rows):
                node = len(normals)
                normals.append(normal), offsets.append(np.median(along)), left.append(0), right.append(0)
                left[node], right[node] = grow(rows[low]), grow(rows[~low])
                return node
        sizes.append(len(rows))
        return -len(sizes)

    grow(np.arange(len(sample)))
    width = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(left, int), np.array(right, int), len(sizes), np.array(sizes) / max(1, len(sample)))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    out = np.zeros(len(vectors), np.int64)
    at = np.zeros(len(vectors), np.int64) if len(tree.offsets) else np.full(len(vectors), -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        beyond = np.einsum("ij,ij->i", vectors[inner], tree.normals[node]) > tree.offsets[node]
        at[inner] = np.where(beyond, tree.right[node], tree.left[node])
    out[:] = -at - 1
    return out


def visited_leaves(forest: list[Tree], queries: np.ndarray, share: float) -> list[np.ndarray]:
    """For each tree, whether a query (row) visits a leaf (column): nearest leaves first, until they hold ``share`` of the rows.

    This is the order in which one priority queue over all trees would reach the
    leaves, since a branch is never nearer than the one it stands on.
    """
    far = []
    for tree in forest:
        margins = (queries @ tree.normals.T - tree.offsets).T
        nodes, leaves = np.zeros((len(tree.offsets), len(queries))), np.zeros((tree.n_leaves, len(queries)))
        for node, margin in enumerate(margins):  # parents come before their children
            for child, beyond in ((tree.left[node], margin > 0), (tree.right[node], margin <= 0)):
                (nodes[child] if child >= 0 else leaves[-child - 1])[:] = nodes[node] + beyond * margin * margin
        far.append(leaves.T)
    order = np.argsort(np.hstack(far), axis=1, kind="stable")
    weights = np.concatenate([tree.weights for tree in forest])[order]
    visited = np.zeros(order.shape, bool)
    np.put_along_axis(visited, order, np.cumsum(weights, axis=1) - weights < share, axis=1)
    return np.split(visited, np.cumsum([tree.n_leaves for tree in forest])[:-1], axis=1)


def rerank(queries: pd.DataFrame, members: pd.DataFrame, k: int, at_once: int = 256) -> pd.DataFrame:
    """Exact inner products of the queries with the members of the leaves they visit; the best ``k`` each.

    A query's own vector is among them: other ids may share it.
    """
    if queries.empty or members.empty:
        return pd.DataFrame({"query_id": np.array([], "int64"), "vec_id": np.array([], "int64"), "score": np.array([], "float64")})
    members = members.sort_values("id")
    ids, vectors, leaf = members["id"].to_numpy(), np.stack(members["vector"].to_numpy()), members["leaf"].to_numpy()
    first, n_leaves = leaf.min(), leaf.max() - leaf.min() + 1
    by_leaf = np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf - first))[:-1])
    found = []
    for start in range(0, len(queries), at_once):
        some = queries.iloc[start : start + at_once]
        names = some["id"].to_numpy()
        visited = np.zeros((len(some), n_leaves), bool)
        for line, leaves in zip(visited, some["leaves"]):
            leaves = leaves - first
            line[leaves[(leaves >= 0) & (leaves < n_leaves)]] = True
        wanted, scores = np.stack(some["vector"].to_numpy()), np.full((len(some), len(ids)), -np.inf)
        for visitors, rows in zip(visited.T, by_leaf):
            visitors = np.flatnonzero(visitors)
            if len(visitors) and len(rows):
                scores[visitors[:, None], rows] = wanted[visitors] @ vectors[rows].T
        rows, columns = best_columns(scores, k)
        found.append(pd.DataFrame({"query_id": names[rows], "vec_id": ids[columns], "score": scores[rows, columns]}))
    return pd.concat(found)


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, trees: int = 4, share: float = 1.0, least_rows: int = 4000,
                       leaf_rows: int = 64, sample_rows: int = 20_000, block_rows: int = 16_384, query_block: int = 4096, seed: int = 7) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found, by largest inner product.

    Both inputs are ``(id long, vector array<double>)`` with one row per id and
    vectors of one length; zero vectors must have been left out.  A candidate
    with the query's own id is left out; equal scores rank by smaller id; an
    empty side gives no rows.  Vectors that many ids share are filed once, under
    the smallest ids that can be among a query's best.

    ``sample_rows`` bounds the sample that the hyperplanes are fitted on; all
    rows are filed.  A query looks at leaves that hold ``share`` times the rows,
    counted once per tree, and at no fewer than ``least_rows`` rows per tree.
    """
    spark = candidates.sparkSession
    ensure_checkpoint_dir_for(spark)
    same = Window.partitionBy("vector").orderBy("id")
    distinct = candidates.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    # Kept, because the sample, the leaves and the ids of what is found all start from it.
    filed = distinct.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    sample_ids = filed.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_rows)
    sample = np.array([row.vector for row in sample_ids.select("vector").toLocalIterator()])
    n_rows, n_queries = candidates.count(), queries.count()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    rng = np.random.default_rng(seed)
    small_leaf = max(2, min(leaf_rows, len(sample) * leaf_rows // n_rows))
    forest = [grow_tree(sample, small_leaf, rng) for _ in range(trees)]
    enough = max(share, trees * least_rows / n_rows)
    # Runs of neighbouring leaves make a block of about block_rows rows.
    run = max(1, max(t.n_leaves for t in forest) * block_rows // max(n_rows, 1))
    blocks = max(1, math.ceil(n_queries / query_block))

    def file_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy())
                for number, tree in enumerate(forest):
                    leaf = leaves_of(tree, vectors)
                    yield batch.assign(tree=number, block=leaf // run, leaf=leaf)

    def plan_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start : start + 256]
                for number, visited in enumerate(visited_leaves(forest, np.stack(some["vector"].to_numpy()), enough)):
                    query, leaf = np.nonzero(visited)
                    block = leaf // run
                    begins = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(block, prepend=-1))
                    leaves = pd.Series(np.split(leaf, begins[1:]) if len(begins) else [], dtype=object)
                    yield some.iloc[query[begins]].reset_index(drop=True).assign(tree=number, block=block[begins], leaves=leaves)

    place = "tree int, block long"
    members = filed.select("id", "vector").mapInPandas(file_rows, f"id long, vector array<double>, {place}, leaf long")
    visits = queries.mapInPandas(plan_visits, f"id long, vector array<double>, {place}, leaves array<long>")
    part = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = visits.withColumn("part", part).groupBy("tree", "block", "part")
    right = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tree", "block", "part")
    found = left.cogroup(right).applyInPandas(lambda a, b: rerank(a, b, k + 1), "query_id long, vec_id long, score double")

    # A vector is found once per tree; the ids that share it come in again here.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    near = once.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = near.join(filed.select(F.col("id").alias("vec_id"), "ids"), "vec_id").select("query_id", F.explode("ids").alias("vec_id"), "score")
    return (
        named.where(F.col("vec_id") != F.col("query_id")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
