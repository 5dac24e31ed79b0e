"""The table store: replacements readers never see half done, appends once per batch, catalog tables."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.sources.tables import TableStore, register_table


def test_replace_from_own_contents_and_siblings(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("dim", spark.range(5).withColumnRenamed("id", "k"))
    store.replace("other", spark.range(3))
    store.replace("dim", store.read("dim").withColumn("k", F.col("k") * 10))
    assert sorted(r["k"] for r in store.read("dim").collect()) == [0, 10, 20, 30, 40]
    assert store.read("other").count() == 3
    # A second store object over the same root sees the same committed state.
    assert sorted(r["k"] for r in TableStore(spark, scratch_dir).read("dim").collect()) == [0, 10, 20, 30, 40]


def test_failed_replacement_keeps_old_contents(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("dim", spark.range(4))
    bad = spark.range(4).withColumn("x", F.raise_error(F.lit("made-up failure for the test")))
    try:
        store.replace("dim", bad)
    except Exception:
        pass
    assert store.read("dim").count() == 4


def test_append_once_per_batch(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append("fact", spark.range(3), "b1")
    store.append("fact", spark.range(3), "b1")
    store.append("fact", spark.range(2), "b2")
    assert TableStore(spark, scratch_dir).read("fact").count() == 5


def test_register_table_sees_latest_and_drop_keeps_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(3).write.parquet(path)
    assert register_table(spark, "made_up_table", path).count() == 3
    spark.sql("DROP TABLE made_up_table")
    assert spark.read.parquet(path).count() == 3


def test_declared_table_follows_replacements(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("dim", spark.range(3))
    store.register("dim", "made_up_followed")
    store.replace("dim", spark.range(8))
    assert spark.table("made_up_followed").count() == 8
    spark.sql("DROP TABLE made_up_followed")


def test_compact_then_declare_and_append_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append("fact", spark.range(3), "b1")
    store.append("fact", spark.range(4), "b2")
    assert len(store.paths("fact")) == 2
    store.compact("fact")
    assert len(store.paths("fact")) == 1 and store.read("fact").count() == 7
    assert store.register("fact", "made_up_compacted").count() == 7
    store.append("fact", spark.range(4), "b2")
    assert store.read("fact").count() == 7
    spark.sql("DROP TABLE made_up_compacted")


def test_declaring_over_a_managed_table_keeps_its_files(spark, scratch_dir):
    spark.range(4).write.mode("overwrite").saveAsTable("owned_table")
    path = os.path.join(scratch_dir, "other")
    spark.range(2).write.parquet(path)
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "owned_table", path)
    assert spark.table("owned_table").count() == 4


def test_each_replaced_part_is_one_file(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.range(0, 900, numPartitions=6).select("id", (F.col("id") % 3).cast("int").alias("part"))
    assert sorted(store.replace_parts(rows, "part", "t/part=")) == [0, 1, 2]
    assert store.replace_parts(rows.where("part = 1 and id < 10"), "part", "t/part=") == [1]
    assert store.replace_parts(rows.limit(0), "part", "t/part=") == []
    assert [store.read(f"t/part={p}").count() for p in range(3)] == [300, 3, 300]
    for p in range(3):
        (path,) = store.paths(f"t/part={p}")
        assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
