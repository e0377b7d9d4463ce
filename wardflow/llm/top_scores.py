"""Exact top-k search over sparse integer vectors, term at a time.

Candidates are dealt into blocks.  Within a block every component (a *term*)
has a posting list: the candidates where it is not zero, with its weight there.
A query adds ``its weight * posting weight`` of each of its own terms into one
dense array of scores, and the best entries are then selected by partition.
Each query keeps its best ``k`` of every block, and a ranked merge keeps the
best ``k`` of all.  Every candidate is scored, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import best_columns

RESULT = "query_id long, vec_id long, score long"


def accumulate(query: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], scores: np.ndarray) -> None:
    """Add one query's products with every posting of its non-zero terms to ``scores``."""
    for term in np.flatnonzero(query):
        rows, weights = postings[term]
        scores[rows] += query[term] * weights


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, at_once: int = 64) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query, itself left out."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    candidates = candidates.sort_values("id")
    ids, weights = candidates["id"].to_numpy(), np.stack(candidates["vector"].to_numpy())
    postings = [(rows := np.flatnonzero(column), column[rows]) for column in weights.T]
    names, wanted = queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy())
    found = []
    for start in range(0, len(names), at_once):
        some = names[start : start + at_once]
        scores = np.zeros((len(some), len(ids)), np.int64)
        for query, line in zip(wanted[start : start + at_once], scores):
            accumulate(query, postings, line)
        scores[some[:, None] == ids] = np.iinfo(np.int64).min
        rows, columns = best_columns(scores, k)
        found.append(pd.DataFrame({"query_id": some[rows], "vec_id": ids[columns], "score": scores[rows, columns]}))
    return pd.concat(found)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5, candidate_block: int = 8192, query_block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products.

    Both inputs are ``(id long, vector array<long>)`` with one row per id and
    vectors of one length.  A candidate with the query's own id is left out;
    equal scores rank by smaller id; a query with fewer candidates than ``k``
    gets them all, and an empty side gives no rows.  Queries and candidates meet
    block by block, so a task holds one block of each, whatever the tables' size.
    """
    n_candidates, n_queries = (max(1, math.ceil(df.count() / size)) for df, size in ((candidates, candidate_block), (queries, query_block)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(queries, "q", n_queries, "c", n_candidates).groupBy("q", "c")
    right = dealt(candidates, "c", n_candidates, "q", n_queries).groupBy("q", "c")
    found = left.cogroup(right).applyInPandas(lambda a, b: search_block(a, b, k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
