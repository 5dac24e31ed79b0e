"""What two versions of a table do not share, with repeated rows counted."""

from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.differences import apply_difference, row_difference

OLD = [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None), (3, "same"), (3, "same")]
NEW = [(1, "a"), (2, None), (2, None), (None, "b"), (3, "same"), (3, "same")]
SCHEMA = "k int, v string"


def test_counts_of_rows_that_differ(spark):
    found = row_difference(spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA), ["k", "v"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "a", 3, 1), (2, None, 1, 2), (None, None, 1, 0), (None, "b", 0, 1)], key=str)


def test_applied_to_the_old_table_gives_the_new_one(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA).withColumn("stamp", F.lit(1)), spark.createDataFrame(NEW, SCHEMA)
    got = apply_difference(old, row_difference(old, new, ["k", "v"]))
    assert Counter(map(tuple, got.collect())) == Counter(NEW)


def test_equal_and_empty_tables_have_no_difference(spark):
    old, none = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert row_difference(old, old, ["k", "v"]).count() == 0
    assert row_difference(none, none, ["k", "v"]).count() == 0
    assert apply_difference(old, row_difference(old, none, ["k", "v"])).count() == 0
