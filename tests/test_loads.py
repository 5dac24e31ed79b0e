"""Star-schema loads: restarts equal one uninterrupted run, reloads add nothing, every sale is kept."""

import os
import tempfile

from pyspark.sql import functions as F

from starforge.plans import loads
from starforge.sources.tables import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restart_equals_uninterrupted_run(spark, small_dir):
    straight = TableStore(spark, tempfile.mkdtemp(prefix="straight-"))
    fact = loads.load_incremental(spark, small_dir, straight)
    staged = TableStore(spark, tempfile.mkdtemp(prefix="staged-"))
    loads.load_incremental(spark, small_dir, staged, stop_after="dim_customer")
    loads.load_incremental(spark, small_dir, TableStore(spark, staged.root), stop_after="dim_product")
    again = loads.load_incremental(spark, small_dir, TableStore(spark, staged.root))
    rerun = loads.load_incremental(spark, small_dir, TableStore(spark, staged.root))
    assert rows(fact) == rows(again) == rows(rerun)
    for t in ("dim_customer", "dim_product"):
        assert rows(straight.read(t)) == rows(TableStore(spark, staged.root).read(t))


def test_refresh_keeps_every_sale_and_resolves_every_key(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    fact = loads.star_schema_refresh(spark, small_dir, store_root=root)
    store = TableStore(spark, root)
    sales = spark.read.parquet(os.path.join(small_dir, "sales_rows.parquet"))
    assert fact.count() == sales.count()
    assert fact.join(store.read("dim_customer"), "customer_id", "left_anti").count() == 0
    assert fact.join(store.read("dim_product"), "product_id", "left_anti").count() == 0
    stamps = {r[0] for t in ("dim_customer", "dim_product", "fact_sales") for r in store.read(t).select("loaded_at").distinct().collect()}
    assert len(stamps) == 1
    dim = store.read("dim_customer").where(F.col("customer_id") > 0)
    n = dim.count()
    assert sorted(r[0] for r in dim.select("customer_id").collect()) == list(range(1, n + 1))


def test_failure_during_dimension_writes_then_rerun(spark, small_dir, monkeypatch):
    straight = TableStore(spark, tempfile.mkdtemp(prefix="straight-"))
    expected = rows(loads.load_incremental(spark, small_dir, straight))
    store = TableStore(spark, tempfile.mkdtemp(prefix="broken-"))
    real = loads.sold_products

    def failing(sales):
        # A made-up failure partway through the product dimension's build.
        return real(sales).withColumn("product_name", F.raise_error(F.lit("made-up failure for the test")))

    monkeypatch.setattr(loads, "sold_products", failing)
    try:
        loads.load_incremental(spark, small_dir, store)
    except Exception:
        pass
    monkeypatch.setattr(loads, "sold_products", real)
    reopened = TableStore(spark, store.root)
    assert not any(c["batch"] for c in reopened.commits())
    assert rows(loads.load_incremental(spark, small_dir, reopened)) == expected
    for t in ("dim_customer", "dim_product"):
        assert rows(straight.read(t)) == rows(TableStore(spark, store.root).read(t))
