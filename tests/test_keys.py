"""Gapless ordered numbering and running totals, whatever the partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.keys import max_positive_key, number_in_order, running_total


def test_code_point_order_and_gapless(spark):
    names = ["Zeta", "alfa", "10", "9", "Ábaco", "abaco", " lead"]
    df = spark.createDataFrame([(n,) for n in names], "k string")
    for parts in (1, 3, 7):
        got = {r["k"]: r["rank"] for r in number_in_order(df, "k", start=100, partitions=parts).collect()}
        expected = {k: 100 + i + 1 for i, k in enumerate(sorted(names))}
        assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=0, max_size=6), st.integers(0, 3)), min_size=0, max_size=60, unique_by=lambda t: t[0]))
def test_running_sum_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r["k"]: r["running"] for r in running_total(df, "k", "v", partitions=random.choice([1, 2, 5])).collect()}
    total, expected = 0, {}
    for k, v in sorted(rows):
        total += v
        expected[k] = total
    assert got == expected


def test_running_max_exclusive(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 1)], "t int, v int")
    got = {r["t"]: r["running"] for r in running_total(df, "t", "v", how="max", inclusive=False, partitions=3).collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 9}


def test_max_positive_key(spark):
    df = spark.createDataFrame([(-1,), (-2,), (-3,)], "id long")
    assert max_positive_key(df, "id").first()[0] == 0
    assert max_positive_key(df.union(spark.createDataFrame([(7,)], "id long")), "id").first()[0] == 7
    assert max_positive_key(df.where(F.lit(False)), "id").first()[0] == 0
