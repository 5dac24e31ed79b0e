"""The command line writes a report and loads a star schema."""

import os

from starforge.__main__ import main
from starforge.sources.tables import TableStore


def test_report_and_refresh(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["report", "top_product", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    store = os.path.join(scratch_dir, "star")
    assert main(["refresh", "--tables", small_dir, "--store", store]) == 0
    sales = spark.read.parquet(os.path.join(small_dir, "sales_rows.parquet")).count()
    assert TableStore(spark, store).read("fact_sales").count() == sales
    assert main(["compact", "fact_sales", "--store", store, "--files", "1"]) == 0
    assert TableStore(spark, store).read("fact_sales").count() == sales


def test_explain_prints_the_plan(spark, small_dir, capsys):
    assert main(["explain", "top_product", "--tables", small_dir]) == 0
    assert "Physical Plan" in capsys.readouterr().out
