"""Sketches against exact counts, samples that ignore partitioning, components against union-find."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.graph import bipartite_components
from starforge.operators.sketches import heavy_hitters, repeatable_sample


def test_heavy_hitters_bounds(spark):
    rng = random.Random(1)
    # A skewed invented stream: one key holds a third of the rows.
    keys = [0] * 30000 + [rng.randint(1, 40) for _ in range(20000)] + [rng.randint(100, 100000) for _ in range(40000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    n = len(keys)
    exact = Counter(keys)
    got = {r["k"]: r["est"] for r in heavy_hitters(df, "k", 0.01, counters=200).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.009 * n or exact[k] >= est
        assert exact[k] - n / 201 <= est <= exact[k]


def test_sample_depends_on_values_only(spark, scratch_dir):
    df = spark.range(20000).select((F.col("id") % 7000).alias("v"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("f"))
    samples = []
    for files in (1, 5):
        df.repartition(files).write.parquet(f"{scratch_dir}/{files}")
        samples.append(sorted(map(tuple, repeatable_sample(spark.read.parquet(f"{scratch_dir}/{files}"), 0.01, 42, block=2).collect()), key=str))
    assert samples[0] == samples[1] and 140 <= len(samples[0]) <= 260


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = {(rng.choice(nodes), f"v{rng.randint(0, 60)}") for _ in range(110)}
    # a long chain to need many rounds
    edges |= {(f"n{i:03d}", f"chain{i}") for i in range(100, 119)} | {(f"n{i + 1:03d}", f"chain{i}") for i in range(100, 119)}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = bipartite_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(sorted(edges), "node string, via string"),
        "node", "via",
    )
    assert {r["node"]: r["component"] for r in got.collect()} == expected


def test_long_chain_converges(spark):
    # An invented chain of 300 codes, each sharing one ID with the next, numbered against the label order.
    nodes = [f"c{i:04d}" for i in range(300)]
    edges = [(nodes[i], f"id{i}") for i in range(299)] + [(nodes[i + 1], f"id{i}") for i in range(299)]
    got = bipartite_components(
        spark.createDataFrame([(n,) for n in reversed(nodes)], "node string"),
        spark.createDataFrame(edges, "node string, via string"),
        "node", "via",
    )
    assert {r["component"] for r in got.collect()} == {"c0000"}
