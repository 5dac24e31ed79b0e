"""Column rules on small invented values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import columns as c


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_quantity_and_price(spark):
    texts = [" 2", "1.005", "+7", "1,5", "1e2", "99999999999", "-1.005", "", None, "$5", "0007.50", "99999999.995", "abc"]
    q = one_col(spark, texts, c.parse_quantity)
    assert q == [Decimal("2.00"), Decimal("1.01"), Decimal("7.00"), None, None, None, Decimal("-1.01"), None, None, None,
                 Decimal("7.50"), None, None]
    p = one_col(spark, ["1.0000005", "12345678901", "9999999999.9999999"], c.parse_unit_price)
    assert p == [Decimal("1.000001"), None, None]


def test_line_total_rounds_once(spark):
    df = spark.createDataFrame(
        [("1.000001", "1.5"), ("100", "1.005"), ("abc", "1"), ("1", None), ("99999", "999999"), ("2", "99999999.999")],
        "p string, q string",
    )
    got = [r[0] for r in df.select(c.line_total("p", "q")).collect()]
    assert got == [Decimal("1.500002"), Decimal("100.500000"), None, None, None, None]


def test_normalize_id(spark):
    got = one_col(spark, ["007", "000", "0" * 5 + "1" * 25, "12A", " 0123 ", "", None, "1 2", "-5"], c.normalize_id)
    assert got == ["7", "0", "1" * 25, None, "123", None, None, None, None]


def test_parse_integer(spark):
    got = one_col(spark, [" 45 ", "-1", "", "abc", "4.5", "+08", "99999999999999999999", None], c.parse_integer)
    assert got == [45, -1, None, None, None, 8, None, None]


def test_full_name(spark):
    df = spark.createDataFrame([("A", "B", "C"), ("A", None, "C"), ("A", "B", "")], "a string, b string, c string")
    assert [r[0] for r in df.select(c.full_name("a", "b", "c")).collect()] == ["A B C", None, "A B "]


def test_consulted_at(spark):
    got = one_col(spark, ["2026-01-02T03:04:05", "2026-02-30T00:00:00", "2026-01-02T03:04:60", "02/01/2026", "", None], c.parse_consulted_at)
    assert got[0] == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * 5


def test_business_day(spark):
    got = one_col(spark, ["sales_20260105_0001.csv", "sales_20260230_1.csv", "nodate.csv", "x_2026010.csv"], c.business_day)
    assert got == [dt.date(2026, 1, 5), None, None, None]


def test_fold_name(spark):
    # decomposed and composed accents, case, tabs and double spaces
    got = one_col(spark, ["Café  Negro", "CAFÉ\tnegro ", " café negro"], c.fold_name)
    assert got == ["café negro"] * 3
