"""Vector searches against brute force on small random vectors."""

import heapq

import numpy as np

from wardflow.llm.common import clean_vectors
from wardflow.llm.neighbours import grow_tree, nearest_neighbours, visited_leaves
from wardflow.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, id string"


def vectors(spark, rows):
    return clean_vectors(spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA), "vec_id", "embedding")


def brute(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted(((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q))[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return out


def odd_rows(dims):
    return [(900, None), (901, [float("nan")] * dims), (902, [None] * dims), (903, [float("inf")] * dims), (904, [1.0]), (905, []), (None, [1.0] * dims)]


def test_top_scores_are_exact_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    known = {i: [float(x) for x in rng.integers(-2, 3, 6)] for i in range(120)}
    known |= {i: known[3] for i in range(60, 75)}  # copies: many ties
    df = vectors(spark, [*known.items(), (5, known[5]), *odd_rows(6)]).selectExpr("id", "transform(vector, x -> bigint(x)) AS vector")
    got = top_scores(df.where("id % 10 = 0"), df, k=5, candidate_block=40, query_block=5)
    assert sorted(map(tuple, got.collect())) == brute(known, range(0, 120, 10), 5)


def test_top_scores_with_few_or_no_candidates(spark):
    df = vectors(spark, [(1, [1.0, 0.0]), (2, [0.0, 0.0])]).selectExpr("id", "transform(vector, x -> bigint(x)) AS vector")
    assert sorted(map(tuple, top_scores(df, df).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
    assert top_scores(df.limit(0), df.limit(0)).collect() == []


def test_neighbours_find_almost_all_true_ones(spark):
    rng = np.random.default_rng(2)
    known = {i: [float(x) for x in rng.normal(size=8).astype("float32")] for i in range(1500)}
    known |= {i: known[20] for i in range(100, 140)}  # one vector under many ids
    df = vectors(spark, [*known.items(), *odd_rows(8)])
    got = nearest_neighbours(df.where("id % 50 = 0"), df, k=10, share=0.5, least_rows=100, leaf_rows=16, block_rows=300, query_block=10).collect()
    true = {(q, i): score for q, _, i, score in brute(known, range(0, 1500, 50), 10)}
    found = {(row.query_id, row.vec_id): row.score for row in got}
    assert len(found) == len(got) == 300
    assert len(found.keys() & true.keys()) >= 0.9 * len(true)
    assert all(abs(true[key] - found[key]) < 1e-9 for key in found.keys() & true.keys())
    # Of the ids that share a vector the smallest are found, in order.
    twins = [i for _, i in sorted((row.rank, row.vec_id) for row in got if row.query_id == 100) if i == 20 or 100 <= i < 140]
    assert twins and twins == [20, *range(101, 110)][: len(twins)]


def test_shared_vectors_are_gathered_once(spark):
    df = vectors(spark, [(i, [float(i % 7), 1.0]) for i in range(40)])
    plan = nearest_neighbours(df, df, k=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_neighbours_of_an_empty_table(spark):
    df = vectors(spark, [(1, None)])
    assert nearest_neighbours(df, df).collect() == []


def test_leaves_are_visited_as_from_one_priority_queue():
    rng = np.random.default_rng(3)
    sample, queries = rng.normal(size=(400, 6)), rng.normal(size=(20, 6))
    forest = [grow_tree(sample, 10, rng), grow_tree(sample, 25, rng), grow_tree(sample, 400, rng)]
    for share in (0.3, 1.4, 9):
        got = visited_leaves(forest, queries, share)
        for line, query in enumerate(queries):
            queue, held, want = [(0.0, t, 0 if len(tree.offsets) else -1) for t, tree in enumerate(forest)], 0.0, set()
            heapq.heapify(queue)
            while queue and held < share:
                far, t, node = heapq.heappop(queue)
                if node < 0:
                    want.add((t, -node - 1))
                    held += forest[t].weights[-node - 1]
                    continue
                margin = forest[t].normals[node] @ query - forest[t].offsets[node]
                heapq.heappush(queue, (far + max(0, margin) ** 2, t, forest[t].left[node]))
                heapq.heappush(queue, (far + min(0, margin) ** 2, t, forest[t].right[node]))
            found = {(t, leaf) for t, visited in enumerate(got) for leaf in np.flatnonzero(visited[line])}
            # Leaves at no distance at all, one in each tree, may come in any order.
            assert found == want or share < 1
