"""Vector search and hard negatives against plain loops over all rows, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from starforge.llm.hard_negatives import hard_negatives
from starforge.llm.split_tree import SplitTree
from starforge.llm.vector_search import nearest_vectors, ranked
from starforge.llm.vectors import best_columns, inner_products

SCHEMA = "vec_id long, embedding array<double>, label string, id string, matches int"


def vectors(n=600, seed=3):
    """Clustered vectors with ties, repeated rows, and rows that cannot take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        c = i % 6
        v = centres[c] + rng.normal(scale=0.4, size=8)
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], f"l{rng.choice([c, c, c, 0])}", "x", 1))
    same = rows[0][1]
    rows += [(n + i, same, "l1" if i % 2 else "l0", "x", 1) for i in range(40)]
    rows += [(10_001, None, "l1", "x", 1), (10_002, [1.0, None] * 4, "l1", "x", 1), (10_003, [math.nan] * 8, "l1", "x", 1), (10_004, [math.inf] * 8, "l1", "x", 1)]
    rows += [(10_005, [], "l1", "x", 1), (None, same, "l1", "x", 1), (10_006, same, None, "x", 1), (10_007, [0.5, 0.5], "l1", "x", 1), (10_008, [0.5, 0.1], "l1", "x", 1)]
    return rows


def plain(rows, scale):
    ok = [(i, v, l) for i, v, l, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(x * scale) for x in v], l) for i, v, l in ok]


def best_of(one, rows, keep=lambda r: True):
    i, v, _ = one
    scored = [(-sum(a * b for a, b in zip(v, w)), j, l) for j, w, l in rows if len(w) == len(v) and j != i]
    return sorted(s for s in scored if keep(s))


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA).repartition(5).cache()


def test_nearest_vectors_equal_a_loop_over_all(spark, table):
    rows = plain(vectors(), 1000)
    got = ranked(nearest_vectors(table, table.where("vec_id % 20 = 0 OR vec_id > 10000"), 7, scale=1000), "query")
    expected = [(r[0], n + 1, j, -s) for r in rows if r[0] % 20 == 0 or r[0] > 10_000 for n, (s, j, _) in enumerate(best_of(r, rows)[:7])]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_repeated_rows_match_each_time_and_repeated_queries_are_answered_once(spark):
    rows = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [3.0]), (2, [3.0]), (3, [-1.0])], "vec_id long, embedding array<double>")
    got = ranked(nearest_vectors(rows, rows, 3), "query").where("query < 3").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, -1), (2, 1, 1, 3), (2, 2, 1, 3), (2, 3, 3, -3)]


def test_searches_without_rows(spark, table):
    none = table.limit(0)
    assert nearest_vectors(none, none, 3).collect() == nearest_vectors(table, none, 3).collect() == nearest_vectors(none, table, 3).collect() == []
    assert hard_negatives(none, none).collect() == hard_negatives(table, none).collect() == hard_negatives(none, table).collect() == []


def test_large_components_are_multiplied_exactly():
    a, b = np.array([[2.0**26, 1]]), np.array([[2.0**26, 1], [2.0**26, 3]])
    assert inner_products(np.repeat(a, 9, 1), np.repeat(b, 9, 1)).tolist() == [[9 * 2**52 + 9, 9 * 2**52 + 27]]


def test_ties_go_to_the_first_columns():
    rows, columns = best_columns(np.array([[5, 7, 5, 5, 1], [0, 0, 0, 0, 0]]), 3)
    assert list(zip(rows, columns)) == [(0, 1), (0, 0), (0, 2), (1, 0), (1, 1), (1, 2)]


def test_hard_negatives_equal_a_loop_over_all(spark, table):
    rows = [r for r in plain(vectors(), 200) if r[2]]
    anchors = [r for r in rows if r[0] % 25 == 0 or r[0] > 10_000]
    found = hard_negatives(table, table.where("vec_id % 25 = 0 OR vec_id > 10000"), positives=4, k=2, scale=200)
    expected = []
    for one in anchors:
        for s, p, _ in best_of(one, rows, lambda r: r[2] == one[2])[:4]:
            inside = lambda r: r[2] != one[2] and 50 * -s <= 100 * -r[0] <= 95 * -s
            expected += [(one[0], p, -s, n + 1, j, -t) for n, (t, j, _) in enumerate(best_of(one, rows, inside)[:2])]
    assert len(expected) > 50
    assert sorted(map(tuple, ranked(found, "query", "positive", "score").toDF("q", "p", "ps", "r", "n", "ns").collect())) == sorted(expected)


def test_tree_leaves_out_far_parts_and_never_a_vector_in_the_window():
    rng = np.random.default_rng(0)
    centres = rng.normal(scale=100, size=(30, 6))
    data = np.floor(centres[rng.integers(30, size=4000)] + rng.normal(scale=5, size=(4000, 6)))
    tree = SplitTree.fit(data[:500])

    def seen(path, away):
        low, high = away.min(0), away.max(0)
        tree.low[path] = np.minimum(tree.low.get(path, low), low)
        tree.high[path] = np.maximum(tree.high.get(path, high), high)

    leaf_of = {int(r): path for path, rows in tree.place(data, seen) for r in rows}
    assert len(leaf_of) == len(data)
    queries = data[:200]
    scores = queries @ data.T
    most = np.sort(scores, axis=1)[:, -20]
    least = np.floor(most * 0.9)
    visited = {(int(q), path) for path, rows in tree.reachable(queries, least, most) for q in rows}
    q, r = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
    assert all((int(a), leaf_of[int(b)]) in visited for a, b in zip(q, r))
    assert len(visited) < 0.7 * len(queries) * len(set(leaf_of.values()))
