"""Sales reports over the stored star schema.

Aggregations run partial-then-final (map-side combine), so a hot customer or
product never sends its rows to one task; dimension joins happen after
aggregation wherever the result allows, so they join one row per group
instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import full_name as full_name_of
from starforge.plans.common import table

SUM_QUANTITY = "decimal(20,2)"
SUM_MONEY = "decimal(26,6)"


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stored_sales")


def grouped_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: the largest single line total and the number of sales."""
    return _sales(spark, folder).groupBy("product_id").agg(
        F.max("line_total").alias("max_line_total"), F.count(F.lit(1)).alias("sales")
    )


def join_aggregate_to_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product largest line totals labelled with product names."""
    products = table(spark, folder, "stored_products").select("product_id", "product_name")
    return products.join(grouped_max(spark, folder), "product_id", "inner").select("product_id", "product_name", "max_line_total")


def grouped_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, customer) key: sales count and exact sums of the three measures."""
    return _sales(spark, folder).groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast(SUM_QUANTITY).alias("quantity"),
        F.sum("unit_price").cast(SUM_MONEY).alias("unit_price"),
        F.sum("line_total").cast(SUM_MONEY).alias("line_total"),
    )


def top_k_groups(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest total line value, ties to the lower key."""
    totals = _sales(spark, folder).groupBy("product_id").agg(F.sum("line_total").cast(SUM_MONEY).alias("total"))
    ranked = totals.where(F.col("total").isNotNull()).orderBy(F.desc("total"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("total"), F.asc("product_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "total")


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product with the largest single line total (ties to the lower key), with its name."""
    products = table(spark, folder, "stored_products").select("product_id", "product_name")
    best = (
        _sales(spark, folder)
        .where(F.col("line_total").isNotNull())
        .groupBy("product_id")
        .agg(F.max("line_total").alias("max_line_total"))
        .join(products, "product_id", "left_semi")
        .orderBy(F.desc("max_line_total"), F.asc("product_id"))
        .limit(1)
    )
    return best.join(products, "product_id").select("product_id", "product_name", "max_line_total")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its customer and product attributes; sales without both members are left out."""
    customers = table(spark, folder, "stored_customers").select("customer_id", "id_number", "city", "state", "age")
    products = table(spark, folder, "stored_products").select("product_id", "product_name")
    joined = _sales(spark, folder).join(customers, "customer_id").join(products, "product_id")
    return joined.select(
        "product_id", "customer_id", "product_name", "id_number", "city", "state", "age", "quantity", "unit_price", "line_total"
    )


def customer_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals per product name and customer attributes, with the customer's full name.

    The fact is first summed per (product key, customer key); only those
    groups meet the dimensions, then they are summed again by attributes.
    """
    per_keys = _sales(spark, folder).groupBy("product_id", "customer_id").agg(
        F.sum("quantity").alias("q"), F.sum("unit_price").alias("p"), F.sum("line_total").alias("t")
    )
    customers = table(spark, folder, "stored_customers").select(
        "customer_id", "id_number", "city", "state", "age", "given_name", "first_surname", "second_surname"
    )
    products = table(spark, folder, "stored_products").select("product_id", "product_name")
    keys = ["product_name", "id_number", "city", "state", "age", "given_name", "first_surname", "second_surname"]
    grouped = per_keys.join(customers, "customer_id").join(products, "product_id").groupBy(*keys).agg(
        F.sum("q").cast(SUM_QUANTITY).alias("quantity"),
        F.sum("p").cast(SUM_MONEY).alias("unit_price"),
        F.sum("t").cast(SUM_MONEY).alias("line_total"),
    )
    return grouped.select(
        "product_name", "id_number", "city", "state", "age",
        full_name_of("given_name", "first_surname", "second_surname").alias("full_name"),
        "quantity", "unit_price", "line_total",
    )


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored customer's full name as the sales report shows it."""
    c = table(spark, folder, "stored_customers")
    return c.select("customer_id", full_name_of("given_name", "first_surname", "second_surname").alias("full_name"))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: sales, distinct buyers, quantity and line-total sums, with the product name."""
    per_product = _sales(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("quantity").cast(SUM_QUANTITY).alias("quantity"),
        F.sum("line_total").cast(SUM_MONEY).alias("line_total"),
    )
    names = table(spark, folder, "stored_products").groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return per_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "sales", "buyers", "quantity", "line_total"
    )


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: sales, distinct products, total and largest line, with ID number and full name."""
    per_customer = _sales(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("product_id").alias("products"),
        F.sum("line_total").cast(SUM_MONEY).alias("line_total"),
        F.max("line_total").alias("max_line_total"),
    )
    c = table(spark, folder, "stored_customers").select(
        "customer_id", "id_number", full_name_of("given_name", "first_surname", "second_surname").alias("full_name")
    )
    return per_customer.join(c, "customer_id", "left").select(
        "customer_id", "id_number", "full_name", "sales", "products", "line_total", "max_line_total"
    )


def sales_by_state_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer (state, city): sales, distinct buyers and sums."""
    per_customer = _sales(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("line_total").alias("t")
    )
    c = table(spark, folder, "stored_customers").select("customer_id", "state", "city")
    return per_customer.join(c, "customer_id").groupBy("state", "city").agg(
        F.sum("n").cast("bigint").alias("sales"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("q").cast(SUM_QUANTITY).alias("quantity"),
        F.sum("t").cast(SUM_MONEY).alias("line_total"),
    )


def sales_subtotals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by state, city and product with all their subtotals and the grand total in one table.

    ``level`` says how many of the three columns a row is grouped by, so that a
    member without a state or city is told apart from a subtotal. The fact is
    summed per customer and product before it meets the dimensions, and all
    levels come from that one smaller table.
    """
    per_pair = _sales(spark, folder).groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("line_total").alias("t")
    )
    customers = table(spark, folder, "stored_customers").select("customer_id", "state", "city")
    products = table(spark, folder, "stored_products").select("product_id", "product_name")
    groups = ["state", "city", "product_name"]
    totals = per_pair.join(customers, "customer_id").join(products, "product_id").rollup(*groups).agg(
        F.grouping_id().alias("__rolled_up"),
        F.sum("n").cast("bigint").alias("sales"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("q").cast(SUM_QUANTITY).alias("quantity"),
        F.sum("t").cast(SUM_MONEY).alias("line_total"),
    )
    # Each column that is rolled up sets one bit.
    level = F.lit(len(groups)) - F.bit_count("__rolled_up")
    return totals.select(level.cast("int").alias("level"), *groups, "sales", "buyers", "quantity", "line_total")


def top_products_per_state(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest line total in each customer state."""
    per_pair = _sales(spark, folder).groupBy("customer_id", "product_id").agg(F.sum("line_total").alias("t"))
    c = table(spark, folder, "stored_customers").select("customer_id", "state")
    totals = (
        per_pair.join(c, "customer_id")
        .groupBy("state", "product_id")
        .agg(F.sum("t").cast(SUM_MONEY).alias("total"))
        .where(F.col("total").isNotNull())
    )
    w = Window.partitionBy("state").orderBy(F.desc("total"), F.asc("product_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = table(spark, folder, "stored_products").groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return ranked.join(names, "product_id", "left").select("state", "rank", "product_id", "product_name", "total")


def customer_age_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, distinct buyers and line-total sums per ten-year customer age band."""
    per_customer = _sales(spark, folder).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("line_total").alias("t"))
    c = table(spark, folder, "stored_customers").select("customer_id", "age")
    band = F.when(F.col("age") >= 0, F.floor(F.col("age") / 10) * 10).cast("bigint")
    return per_customer.join(c, "customer_id").groupBy(band.alias("age_band")).agg(
        F.sum("n").cast("bigint").alias("sales"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("t").cast(SUM_MONEY).alias("line_total"),
    )


CUSTOMER_PRODUCT_SALES_SPARK_SQL = """
SELECT p.product_name, c.id_number, c.city, c.state, c.age,
       concat(c.given_name, ' ', c.first_surname, ' ', c.second_surname) AS full_name,
       CAST(sum(f.quantity) AS DECIMAL(20,2)) AS quantity,
       CAST(sum(f.unit_price) AS DECIMAL(26,6)) AS unit_price,
       CAST(sum(f.line_total) AS DECIMAL(26,6)) AS line_total
FROM fact_sales f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name, c.id_number, c.city, c.state, c.age, c.given_name, c.first_surname, c.second_surname
"""


def register_views(spark: SparkSession, folder: str) -> None:
    """Name the stored tables as temporary views, under the star schema's table names, for SQL users."""
    for stored, view in [("stored_customers", "dim_customer"), ("stored_products", "dim_product"), ("stored_sales", "fact_sales")]:
        table(spark, folder, stored).createOrReplaceTempView(view)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The customer and product sales report written in Spark SQL over temporary views.

    Catalyst plans it like the DataFrame version: pruned scans, partial
    aggregation, joins chosen by size.
    """
    register_views(spark, folder)
    return spark.sql(CUSTOMER_PRODUCT_SALES_SPARK_SQL)
