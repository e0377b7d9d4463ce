"""The similarity join against comparing all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from wardflow.llm import queries, set_join

WORDS = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def shingles(text):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")) if word]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(rows, similarity):
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= similarity * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[i], group[j]
            group = [new if x == old else x for x in group]
    smallest = {}
    for (doc_id, _), root in zip(rows, group):
        if doc_id is not None:
            smallest[root] = min(doc_id, smallest.get(root, doc_id))
    return sorted((str(doc_id), len(found), str(smallest.get(root))) for (doc_id, _), found, root in zip(rows, sets, group))


def texts():
    """Texts of all sizes around the boundary with variants that lack, add or swap words."""
    r, made = random.Random(9), [None, "", " ", "one", "One two", "one two", "one two three"]
    for n in [9, 10, 11, 12, 13, 14, 18, 20, 21, 22, 30, 31, 34, 40, 60, 150] * 2:
        words = r.choices(WORDS, k=n)
        made += [" ".join(words), " ".join(words[1:]), " ".join(words[:-1]), " ".join(words + ["new"]), " ".join(words[2:] + ["end"]), " ".join(words[:-3]).upper()]
        made += [" ".join(words[: n // 2] + [r.choice(WORDS)] + words[n // 2 + r.randint(0, 1) :]) for _ in range(3)]
    return made


def join(spark, rows, **options):
    docs = spark.createDataFrame([(*row, b"clash", 1) for row in rows], "doc_id long, text string, class binary, n int").repartition(3)
    return sorted((str(row.doc_id), row.n_shingles, str(row.component_id)) for row in set_join.similar_sets(docs, **options).collect())


@pytest.mark.parametrize("options", [{}, {"most_enumerated": 0}, {"most_enumerated": 22}, {"similarity": 80, "most_enumerated": 14}])
def test_groups_equal_those_of_all_pairs(spark, options):
    r = random.Random(2)
    made = texts()
    rows = [*enumerate(made + r.choices(made, k=30)), (None, made[8]), (None, "text without an id"), (5, "a repeated id")]
    r.shuffle(rows)
    assert join(spark, rows, **options) == all_pairs(rows, options.get("similarity", 90))


def test_variants_of_one_text_are_all_found(spark):
    """Each variant is similar to the original, and few are to one another."""
    r = random.Random(6)
    words = [r.choice(WORDS) + str(i) for i in range(90)]
    rows = [(0, " ".join(words))]
    for i in range(1, 400):
        a, b = r.sample(range(3, 87), 2)
        rows.append((i, " ".join(f"x{i}" if at in (a, a if i % 2 else b) else word for at, word in enumerate(words))))
    assert join(spark, rows) == all_pairs(rows, 90)


def test_registered_form_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(2, "a b c d"), (1, "A b c\td"), (3, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = queries.similar_sets(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, out.collect())) == [(1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert set_join.similar_sets(docs.limit(0)).collect() == []


def test_long_texts(spark):
    r = random.Random(11)
    words = [r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(3000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:2900] + ["x"] * 40)), (3, " ".join(words[:2700] + words[:5])), (4, " ".join(words[:2000])), (5, " ".join(words[:1490])), (6, " ".join(words[:1600]))]
    assert join(spark, rows) == all_pairs(rows, 90)


def test_lists_keep_only_sets_of_fitting_sizes(spark):
    """Unlike texts that share a rare phrase stay in its list only where their sizes are alike."""
    sizes = {1: 40, 2: 43, 3: 60, 4: 90, 5: 91, 6: 200}
    docs = spark.createDataFrame([(i, " ".join(["same", "rare", "phrase", *(f"w{i}x{at}" for at in range(n))])) for i, n in sizes.items()], "doc_id long, text string")
    rows = set_join.postings(docs, np.zeros(set_join.BUCKETS, np.int64), 3, 1)
    # All their shingles are listed here, so the phrase is in each of them.
    lists = set_join.shared_lists(rows.union(rows), 90).collect()
    assert sorted(row.n for row in lists) == [41, 44, 91, 92]


def test_first_shared_shingles_of_all_similar_sets_stay(spark):
    """Every similar pair meets in a list where both may have their first shared shingle."""
    docs = spark.createDataFrame([*enumerate(texts())], "doc_id long, text string")
    sets = {set_join.class_of(found): set(found.tolist()) for found in set_join.text_sets(texts(), 3) if len(found) > 9}
    names = {row.name: row["class"] for row in spark.createDataFrame([(x,) for x in sets], "class binary").select("class", set_join.short_name().alias("name")).collect()}
    held = {}
    for row in set_join.shared_lists(set_join.postings(docs, np.zeros(set_join.BUCKETS, np.int64), 3, 90), 90).where("first").collect():
        held.setdefault(bytes(names.get(row.name, b"")), set()).add(row.shingle)
    similar = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    assert len(similar) > 50 and all(held.get(a, set()) & held.get(b, set()) for a, b in similar)
