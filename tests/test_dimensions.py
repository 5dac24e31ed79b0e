"""Dimension merges: stable keys, type-1 updates, placeholders, and reloads that change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.operators.dimensions import CUSTOMER, PRODUCT, merge_dimension, rebuild_dimension

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CUST = "customer_id long, security_code string, id_number string, given_name string, first_surname string, second_surname string, city string, state string, age long, loaded_at timestamp"
BATCH = "security_code string, id_number string, given_name string, first_surname string, second_surname string, city string, state string, age long"


def member(key, code, city="X", ts=T0):
    return (key, code, "1", "A", "B", "C", city, "S", 30, ts)


def batch_row(code, city="X"):
    return (code, "1", "A", "B", "C", city, "S", 30)


def as_dict(df, key="security_code"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_update_absent_new_and_placeholders(spark):
    stored = spark.createDataFrame([member(-1, "-1"), member(-2, "-2"), member(-3, "-3"), member(5, "b"), member(9, "d")], CUST)
    # 'b' changes city, 'd' is absent, 'a' and 'c' are new; '-1' must change nothing.
    batch = spark.createDataFrame([batch_row("b", "Y"), batch_row("c"), batch_row("a"), batch_row("-1", "Z")], BATCH)
    got = as_dict(merge_dimension(stored, batch, CUSTOMER, T1, partitions=2))
    assert got["b"]["customer_id"] == 5 and got["b"]["city"] == "Y" and got["b"]["loaded_at"] == T0.replace(tzinfo=None)
    assert got["d"]["customer_id"] == 9
    assert got["a"]["customer_id"] == 10 and got["c"]["customer_id"] == 11
    assert got["a"]["loaded_at"] == T1.replace(tzinfo=None)
    assert got["-1"]["city"] == "X"
    assert sorted(r["customer_id"] for r in got.values() if r["customer_id"] < 0) == [-3, -2, -1]


def test_only_placeholders_stored_starts_at_one(spark):
    stored = spark.createDataFrame([(-1, "Sin Información", T0), (-2, "No Aplica", T0), (-3, "Sin Información Fuente", T0)],
                                   "product_id long, product_name string, loaded_at timestamp")
    batch = spark.createDataFrame([("b",), ("A",), ("No Aplica",)], "product_name string")
    got = as_dict(merge_dimension(stored, batch, PRODUCT, T1), "product_name")
    assert got["A"]["product_id"] == 1 and got["b"]["product_id"] == 2
    assert len(got) == 5


def test_rebuild_adds_placeholders(spark):
    batch = spark.createDataFrame([batch_row("z"), batch_row("y")], BATCH)
    got = as_dict(rebuild_dimension(batch, CUSTOMER, T1))
    assert got["y"]["customer_id"] == 1 and got["z"]["customer_id"] == 2
    assert got["-3"]["given_name"] == "Sin Información Fuente" and got["-3"]["age"] == -3 and got["-3"]["id_number"] == "-3"


def test_duplicate_stored_code_keeps_lowest_key(spark):
    stored = spark.createDataFrame([member(4, "x"), member(2, "x")], CUST)
    batch = spark.createDataFrame([batch_row("x", "Q")], BATCH)
    got = merge_dimension(stored, batch, CUSTOMER, T1).where(F.col("customer_id") > 0).collect()
    assert [(r["customer_id"], r["city"]) for r in got] == [(2, "Q")]


def test_reloading_a_batch_changes_nothing(spark):
    batch = spark.createDataFrame([batch_row("m"), batch_row("k", "Y")], BATCH)
    first = rebuild_dimension(batch, CUSTOMER, T0)
    again = merge_dimension(first, batch, CUSTOMER, T1)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
