"""Dimension and fact loads of the sales star schema.

Two load modes exist. ``refresh`` rebuilds all three tables from one batch and
ignores stored data; ``incremental`` merges the batch into the stored
dimensions (known members keep key and first stamp) and appends the batch's
sales to the stored fact. Both write the customer dimension, then the product
dimension, then the fact, all stamped with one load time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.customers import batch_customers
from starforge.operators.dimensions import (
    CUSTOMER,
    PRODUCT,
    dedupe_stored,
    merge_dimension,
    rebuild_dimension,
    ts_literal,
    with_placeholders,
)
from starforge.operators.facts import FACT_COLUMNS, build_sales_fact, resolve_key
from starforge.operators.keys import max_positive_key, number_in_order, running_total
from starforge.plans.common import arrival_ts, batch_load_ts, table
from starforge.session import new_run_dir
from starforge.sources.tables import TableStore, batch_identity, schema_ddl, table_path, write_parquet


# -- building blocks ---------------------------------------------------------
def sold_products(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL product names of a batch of sales, as product-dimension source rows."""
    return sales.select("product_name").where(F.col("product_name").isNotNull()).distinct()


def flag_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each product name sold in the batch, with ``is_new`` = 1 when the product dimension lacks it."""
    names = sold_products(table(spark, folder, "sales_rows"))
    stored = table(spark, folder, "stored_products").select(F.col("product_name").alias("known")).distinct()
    joined = names.join(stored, names["product_name"] == stored["known"], "left")
    return joined.select("product_name", F.when(F.col("known").isNull(), 1).otherwise(0).cast("int").alias("is_new"))


def match_existing_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported security code with its stored key and first-load stamp (NULL when new)."""
    codes = table(spark, folder, "report_records").select("security_code").where("security_code IS NOT NULL").distinct()
    stored = dedupe_stored(table(spark, folder, "stored_customers"), CUSTOMER).select("security_code", "customer_id", "loaded_at")
    return codes.join(stored, "security_code", "left")


def max_key(spark: SparkSession, folder: str) -> DataFrame:
    """The largest stored key of each dimension (0 when none is positive)."""
    c = max_positive_key(table(spark, folder, "stored_customers"), "customer_id").select(F.lit("stored_customers").alias("table_name"), "max_key")
    p = max_positive_key(table(spark, folder, "stored_products"), "product_id").select(F.lit("stored_products").alias("table_name"), "max_key")
    return c.unionByName(p)


def running_new_count(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Each sold product name with ``is_new`` and the running count of new names up to it, in code-point order."""
    flagged = flag_new_members(spark, folder)
    return running_total(flagged, "product_name", "is_new", out="running_new", partitions=partitions).select(
        "product_name", "is_new", F.col("running_new").cast("bigint").alias("running_new")
    )


def surrogate_keys(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Each reported security code with its key: the stored one, or the next free one in code order."""
    matched = match_existing_members(spark, folder)
    known = matched.where(F.col("customer_id").isNotNull()).select("security_code", "customer_id", F.lit(0).alias("is_new"))
    base = F.broadcast(max_positive_key(table(spark, folder, "stored_customers"), "customer_id"))
    fresh = matched.where(F.col("customer_id").isNull()).select("security_code").crossJoin(base)
    numbered = number_in_order(fresh, "security_code", out="customer_id", start=F.col("max_key"), partitions=partitions)
    new = numbered.select("security_code", "customer_id", F.lit(1).alias("is_new"))
    return known.unionByName(new).withColumn("is_new", F.col("is_new").cast("int"))


def sentinel_members(spark: SparkSession, folder: str, load_ts: Column | None = None) -> DataFrame:
    """The stored customer dimension with each missing placeholder member added once."""
    stored = table(spark, folder, "stored_customers")
    ts = load_ts if load_ts is not None else batch_load_ts(stored, column="loaded_at")
    return with_placeholders(stored, CUSTOMER, ts)


def load_timestamp(spark: SparkSession, folder: str, load_ts: Column | None = None) -> DataFrame:
    """Each reported security code with its first-load stamp: the stored one, else this run's."""
    records = table(spark, folder, "report_records")
    ts = load_ts if load_ts is not None else batch_load_ts(records)
    matched = match_existing_members(spark, folder)
    return matched.select("security_code", F.coalesce(F.col("loaded_at"), ts_literal(ts)).alias("loaded_at"))


def dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct buyer ID of the sales (NULL included) with its customer key and sale count."""
    ids = table(spark, folder, "sales_rows").groupBy("id_number").agg(F.count(F.lit(1)).alias("sales"))
    resolved = resolve_key(ids, "id_number", table(spark, folder, "stored_customers"), "id_number", "customer_id")
    return resolved.select("id_number", "customer_id", "sales")


# -- dimension and fact loads --------------------------------------------------
def _store(spark: SparkSession, root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, root or new_run_dir(spark, purpose))


def customer_dimension_load(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Upsert the reports' customers into the stored customer dimension and write it as ``dim_customer``."""
    records = table(spark, folder, "report_records")
    ts = load_ts if load_ts is not None else batch_load_ts(records)
    merged = merge_dimension(table(spark, folder, "stored_customers"), batch_customers(records), CUSTOMER, ts)
    store = _store(spark, store_root, "customer-load")
    store.replace("dim_customer", merged.select(*CUSTOMER.columns))
    return store.read("dim_customer")


def product_dimension_load(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Merge the batch's sold product names into the stored product dimension and write it as ``dim_product``."""
    sales = table(spark, folder, "sales_rows")
    ts = load_ts if load_ts is not None else batch_load_ts(sales)
    merged = merge_dimension(table(spark, folder, "stored_products"), sold_products(sales), PRODUCT, ts)
    store = _store(spark, store_root, "product-load")
    store.replace("dim_product", merged.select(*PRODUCT.columns))
    return store.read("dim_product")


def sales_fact_load(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Turn the batch's sales rows into fact rows against the stored dimensions and append them to ``fact_sales``."""
    sales = table(spark, folder, "sales_rows")
    batch, latest = batch_identity(sales)
    ts = load_ts if load_ts is not None else arrival_ts(latest)
    fact = build_sales_fact(
        sales, table(spark, folder, "stored_customers"), table(spark, folder, "stored_products"), ts, keep=["source_file", "line_no"]
    )
    store = _store(spark, store_root, "fact-load")
    store.append("fact_sales", fact.select(*FACT_COLUMNS), batch)
    return store.read("fact_sales")


def write_star(
    store: TableStore,
    customers: Callable[[], DataFrame],
    products: Callable[[], DataFrame],
    sales: DataFrame,
    load_ts: Column,
    keep: list[str] | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Build and write both dimensions side by side, then the fact resolved against them; return the written fact.

    ``customers`` and ``products`` build the dimensions when called. The
    customer dimension is committed before the product dimension, and both
    before the fact.
    """
    store.replace_together(
        [
            ("dim_customer", lambda: customers().select(*CUSTOMER.columns)),
            ("dim_product", lambda: products().select(*PRODUCT.columns)),
        ],
        batch=batch,
    )
    fact = build_sales_fact(sales, store.read("dim_customer"), store.read("dim_product"), load_ts, keep=keep)
    store.replace("fact_sales", fact, batch=batch)
    return store.read("fact_sales")


def star_schema_refresh(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Rebuild dimensions and fact from one batch, ignoring stored tables; return the fact."""
    records = table(spark, folder, "report_records")
    sales = table(spark, folder, "sales_rows")
    ts = load_ts if load_ts is not None else batch_load_ts(records, sales)
    store = _store(spark, store_root, "star-refresh")
    return write_star(
        store,
        lambda: rebuild_dimension(batch_customers(records), CUSTOMER, ts),
        lambda: rebuild_dimension(sold_products(sales), PRODUCT, ts),
        sales,
        ts,
    )


def load_incremental(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    load_ts: Column | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Merge one batch into the store's star schema; safe to rerun after a stop at any point.

    The batch is identified by its set of source files. Each step is
    committed with that id: a rerun reuses a dimension already written for
    the batch (so keys and stamps handed out before a stop are kept) and
    never appends the batch's sales twice. The stored tables seed the store
    on its first use. ``stop_after`` ends the run after the named table is
    written, for loads run in stages.
    """
    records = table(spark, folder, "report_records")
    sales = table(spark, folder, "sales_rows")
    batch, latest = batch_identity(records, sales)
    ts = load_ts if load_ts is not None else arrival_ts(latest)

    store.adopt_missing(
        {
            "dim_customer": table_path(folder, "stored_customers"),
            "dim_product": table_path(folder, "stored_products"),
            "fact_sales": table_path(folder, "stored_sales"),
        }
    )

    if store.batch_done("fact_sales", batch):
        return store.read("fact_sales")

    builds = []
    if not store.batch_done("dim_customer", batch):
        customers = store.read("dim_customer")
        builds.append(("dim_customer", lambda: merge_dimension(customers, batch_customers(records), CUSTOMER, ts).select(*CUSTOMER.columns)))
    if stop_after != "dim_customer" and not store.batch_done("dim_product", batch):
        products = store.read("dim_product")
        builds.append(("dim_product", lambda: merge_dimension(products, sold_products(sales), PRODUCT, ts).select(*PRODUCT.columns)))
    store.replace_together(builds, batch=batch)
    if stop_after in ("dim_customer", "dim_product"):
        return store.read("fact_sales")
    fact = build_sales_fact(sales, store.read("dim_customer"), store.read("dim_product"), ts)
    store.append("fact_sales", fact.select(*FACT_COLUMNS), batch)
    return store.read("fact_sales")


def star_schema_incremental(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Merge a batch into the stored dimensions and append its sales to the stored fact; return the whole fact."""
    return load_incremental(spark, folder, _store(spark, store_root, "star-incremental"), load_ts)


def star_schema_restart(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """An incremental load run in stages and rerun: stopped after each dimension, resumed, then run again.

    The final fact equals one uninterrupted incremental load, with no sale
    appended twice and no member keyed twice.
    """
    store = _store(spark, store_root, "star-restart")
    load_incremental(spark, folder, store, load_ts, stop_after="dim_customer")
    load_incremental(spark, folder, store, load_ts, stop_after="dim_product")
    load_incremental(spark, folder, store, load_ts)
    return load_incremental(spark, folder, store, load_ts)


def table_full_refresh(
    spark: SparkSession, folder: str, load_ts: Column | None = None, store_root: str | None = None
) -> DataFrame:
    """Replace ``dim_product`` with its merge with the batch's sold names, leaving sibling tables untouched."""
    store = _store(spark, store_root, "table-refresh")
    store.replace("dim_product", table(spark, folder, "stored_products"))
    store.replace("dim_customer", table(spark, folder, "stored_customers"))
    sales = table(spark, folder, "sales_rows")
    ts = load_ts if load_ts is not None else batch_load_ts(sales)
    merged = merge_dimension(store.read("dim_product"), sold_products(sales), PRODUCT, ts)
    store.replace("dim_product", merged.select(*PRODUCT.columns))
    return store.read("dim_product")


def star_tables_register(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the three stored tables, declare them in the catalog, and count them back through it."""
    store = _store(spark, store_root, "register")
    out = []
    for stored, name in [("stored_customers", "dim_customer"), ("stored_products", "dim_product"), ("stored_sales", "fact_sales")]:
        store.replace(name, table(spark, folder, stored))
        declared = store.register(name)
        out.append((name, declared.count(), schema_ddl(declared)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, columns string")


def parquet_sink(spark: SparkSession, folder: str, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Write the stored fact in overwrite mode, append it again, and read the folder back."""
    path = out_dir or new_run_dir(spark, "parquet-sink")
    sales = table(spark, folder, "stored_sales")
    write_parquet(sales, path, "overwrite", files)
    write_parquet(sales, path, "append", files)
    return spark.read.parquet(path)


def catalog_table_scan(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Declare the stored fact as catalog table ``fact_sales`` over its written folder and read it by name."""
    store = _store(spark, store_root, "catalog-scan")
    store.replace("fact_sales", table(spark, folder, "stored_sales"))
    return store.register("fact_sales")
