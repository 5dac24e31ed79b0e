"""Subtotals and buying spells on small tables with the expected rows written out."""

import datetime as dt
import os
from decimal import Decimal
from starforge.plans import  reports
from starforge.plans.loads import customer_dimension_load, product_dimension_load
from starforge.plans.common import table
from tests.compare import diff

STAMP = dt.datetime(2026, 1, 1)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def customers(spark, folder, rows):
    full = [(k, f"code{k}", i, "A", "B", "C", city, state, 30, STAMP) for k, i, state, city in rows]
    write(spark, folder, "stored_customers", full, "customer_id long, security_code string, id_number string, given_name string, first_surname string, second_surname string, city string, state string, age long, loaded_at timestamp")


def sales(spark, folder, rows):
    full = [(f"sales_{day}_1.csv", n, i, "x", "p", price, "1", STAMP) for day, n, i, price in rows]
    write(spark, folder, "sales_rows", full, "source_file string, line_no int, id_number string, buyer_name string, product_name string, unit_price string, quantity string, received_at timestamp")


def test_subtotals_tell_missing_places_from_totals(spark, scratch_dir):
    customers(spark, scratch_dir, [(1, "1", "S", "C"), (2, "2", "S", None), (3, "3", None, None)])
    write(spark, scratch_dir, "stored_products", [(1, "p", STAMP)], "product_id long, product_name string, loaded_at timestamp")
    one = Decimal(1)
    rows = [(1, 1, one, one, Decimal(5), STAMP), (1, 1, one, one, Decimal(5), STAMP), (1, 2, None, one, None, STAMP), (1, 3, one, one, Decimal(2), STAMP)]
    write(spark, scratch_dir, "stored_sales", rows, "product_id long, customer_id long, quantity decimal(10,2), unit_price decimal(16,6), line_total decimal(16,6), loaded_at timestamp")
    got = [tuple(r) for r in reports.sales_subtotals_report(spark, scratch_dir).collect()]
    two, three, ten, twelve = map(Decimal, (2, 3, 10, 12))
    assert not diff(got, [
        (3, "S", "C", "p", 2, 1, two, ten), (3, "S", None, "p", 1, 1, None, None), (3, None, None, "p", 1, 1, one, two),
        (2, "S", "C", None, 2, 1, two, ten), (2, "S", None, None, 1, 1, None, None), (2, None, None, None, 1, 1, one, two),
        (1, "S", None, None, 3, 2, two, ten), (1, None, None, None, 1, 1, one, two),
        (0, None, None, None, 4, 3, three, twelve),
    ])


def test_no_sales_have_no_grand_total(spark, scratch_dir):
    customers(spark, scratch_dir, [(1, "1", "S", "C")])
    write(spark, scratch_dir, "stored_products", [], "product_id long, product_name string, loaded_at timestamp")
    write(spark, scratch_dir, "stored_sales", [], "product_id long, customer_id long, quantity decimal(10,2), unit_price decimal(16,6), line_total decimal(16,6), loaded_at timestamp")
    assert reports.sales_subtotals_report(spark, scratch_dir).collect() == []
