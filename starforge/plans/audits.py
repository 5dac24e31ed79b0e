"""Data-quality checks and arrival monitoring over the raw inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (
    business_day,
    fold_name,
    line_total as line_total_of,
    parse_consulted_at,
    parse_quantity,
    parse_unit_price,
    PRICE_TYPE,
)
from starforge.operators.customers import flatten_reports, latest_reports
from starforge.operators.dimensions import PLACEHOLDERS, MISSING
from starforge.operators.facts import build_sales_fact
from starforge.operators.keys import running_total
from starforge.plans.common import batch_load_ts, table


# -- stored tables ------------------------------------------------------------
def _dimension_audit(dim: DataFrame, name: str, key: str, natural_key: str) -> DataFrame:
    keys = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    key_stats = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("members"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col(key).isin([k for k, _ in PLACEHOLDERS]), 1)).alias("placeholders"),
        F.coalesce(F.max(F.when(F.col(key) > 0, F.col(key))), F.lit(0)).cast("bigint").alias("max_key"),
        F.count(F.when(F.col(key) > 0, 1)).alias("positive_keys"),
    )
    nk = dim.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(F.count(F.lit(1)).alias("n"))
    nk_stats = nk.agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_natural_keys"))
    return key_stats.crossJoin(nk_stats).select(
        F.lit(name).alias("table_name"),
        "members",
        "repeated_keys",
        "repeated_natural_keys",
        (F.lit(len(PLACEHOLDERS)) - F.col("placeholders")).cast("bigint").alias("missing_placeholders"),
        "max_key",
        (F.col("max_key") - F.col("positive_keys")).cast("bigint").alias("gaps"),
    )


def dimension_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys, repeated natural keys, missing placeholders and key gaps of both dimensions."""
    c = _dimension_audit(table(spark, folder, "stored_customers"), "stored_customers", "customer_id", "security_code")
    p = _dimension_audit(table(spark, folder, "stored_products"), "stored_products", "product_id", "product_name")
    return c.unionByName(p)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with no member in their dimension, with how many sales carry them."""
    sales = table(spark, folder, "stored_sales")
    out = None
    for dim_name, dim_table, key in [("customer", "stored_customers", "customer_id"), ("product", "stored_products", "product_id")]:
        counts = sales.groupBy(key).agg(F.count(F.lit(1)).alias("sales"))
        members = table(spark, folder, dim_table).select(key).distinct()
        orphans = counts.join(members, key, "left_anti").select(
            F.lit(dim_name).alias("dimension"), F.col(key).alias("key"), "sales"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def sentinel_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on each placeholder member, per dimension, and their share of all sales."""
    sales = table(spark, folder, "stored_sales")
    keys = [k for k, _ in PLACEHOLDERS]
    aggs = [F.count(F.lit(1)).alias("total")]
    for dim, col in [("customer", "customer_id"), ("product", "product_id")]:
        for k in keys:
            aggs.append(F.count(F.when(F.col(col) == k, 1)).alias(f"{dim}_{-k}"))
    counts = sales.agg(*aggs)
    rows = [
        F.struct(F.lit(dim).alias("dimension"), F.lit(k).cast("bigint").alias("key"), F.col(f"{dim}_{-k}").alias("sales"))
        for dim in ("customer", "product")
        for k in keys
    ]
    exploded = counts.select("total", F.inline(F.array(*rows)))
    share = F.when(F.col("total") > 0, F.col("sales") / F.col("total")).otherwise(F.lit(0.0))
    return exploded.select("dimension", "key", "sales", share.cast("double").alias("share"))


# -- raw inputs ---------------------------------------------------------------
def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows that landed more than once, identical in every column.

    Sales rows that share file and line number are copies of one another (a
    file delivered twice), so grouping by those two keys finds the same rows
    as grouping by every column, and shuffles two short columns instead of
    whole rows.
    """
    sales = table(spark, folder, "sales_rows")
    counts = sales.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("product_name", ignorenulls=True).alias("product_name")
    )
    return counts.where(F.col("copies") > 1).select("source_file", "line_no", "product_name", "copies")


def report_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct credit-report record with how many identical copies landed."""
    records = table(spark, folder, "report_records")
    counts = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.select("source_file", "received_at", "security_code", "consulted_at", "copies")


def customer_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """National ID numbers claimed by two or more security codes, with those codes sorted."""
    flat = flatten_reports(table(spark, folder, "report_records")).where(
        F.col("security_code").isNotNull() & F.col("id_number").isNotNull()
    )
    pairs = flat.select("id_number", "security_code").distinct()
    grouped = pairs.groupBy("id_number").agg(F.count(F.lit(1)).alias("codes"), F.array_sort(F.collect_list("security_code")).alias("security_codes"))
    return grouped.where(F.col("codes") > 1)


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sold product names that differ only in case, spacing or Unicode form."""
    names = table(spark, folder, "sales_rows").select("product_name").where(F.col("product_name").isNotNull()).distinct()
    folded = names.select(fold_name("product_name").alias("folded_name"), "product_name")
    grouped = folded.groupBy("folded_name").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("product_name")).alias("names")
    )
    return grouped.where(F.col("variants") > 1)


def unknown_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer IDs that match no stored customer, with their sales, products and files."""
    sales = table(spark, folder, "sales_rows").where(F.col("id_number").isNotNull())
    per_id = sales.groupBy("id_number").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("product_name").alias("products"),
        F.count_distinct("source_file").alias("files"),
    )
    known = table(spark, folder, "stored_customers").select("id_number").where(F.col("id_number").isNotNull()).distinct()
    return per_id.join(known, "id_number", "left_anti")


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that a fact load kept every sale and that placeholder counts and totals agree with the raw rows."""
    sales = table(spark, folder, "sales_rows")
    fact = build_sales_fact(
        sales, table(spark, folder, "stored_customers"), table(spark, folder, "stored_products"), batch_load_ts(sales)
    )
    wide = "decimal(38,6)"
    src = sales.agg(
        F.count(F.lit(1)).cast(wide).alias("rows"),
        F.count(F.when(F.col("id_number").isNull(), 1)).cast(wide).alias("missing_customer"),
        F.count(F.when(F.col("product_name").isNull(), 1)).cast(wide).alias("missing_product"),
        F.sum(parse_quantity("quantity")).cast(wide).alias("quantity"),
        F.sum(line_total_of("unit_price", "quantity")).cast(wide).alias("line_total"),
    )
    dst = fact.agg(
        F.count(F.lit(1)).cast(wide).alias("rows"),
        F.count(F.when(F.col("customer_id") == MISSING, 1)).cast(wide).alias("missing_customer"),
        F.count(F.when(F.col("product_id") == MISSING, 1)).cast(wide).alias("missing_product"),
        F.sum("quantity").cast(wide).alias("quantity"),
        F.sum("line_total").cast(wide).alias("line_total"),
    )
    checks = ["rows", "missing_customer", "missing_product", "quantity", "line_total"]
    both = src.select(*[F.col(c).alias(f"s_{c}") for c in checks]).crossJoin(dst.select(*[F.col(c).alias(f"f_{c}") for c in checks]))
    rows = [
        F.struct(F.lit(c).alias("check"), F.col(f"s_{c}").alias("source_value"), F.col(f"f_{c}").alias("fact_value"))
        for c in checks
    ]
    out = both.select(F.inline(F.array(*rows)))
    return out.withColumn("passed", F.col("source_value").eqNullSafe(F.col("fact_value")))


def sales_file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales file: business day, first arrival, lag in whole days, rows and distinct rows."""
    sales = table(spark, folder, "sales_rows")
    # Rows sharing file and line number are copies, so distinct rows are distinct line numbers.
    distinct_rows = sales.groupBy("source_file").agg(F.count_distinct("line_no").alias("distinct_rows"))
    per_file = sales.groupBy("source_file").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"))
    out = per_file.join(distinct_rows, "source_file").withColumn("business_day", business_day("source_file"))
    # Midnight UTC of the business day, in epoch days, so the session time zone plays no part.
    day_start = F.unix_date(F.col("business_day")).cast("bigint") * F.lit(86_400_000_000)
    lag = F.floor((F.unix_micros("received_at") - day_start) / F.lit(86_400_000_000)).cast("int")
    return out.select("source_file", "business_day", "received_at", lag.alias("lag_days"), "rows", "distinct_rows")


def late_report_detection(spark: SparkSession, folder: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Per report file: reports, late reports (received over a day after consultation), unreadable times, largest delay."""
    records = table(spark, folder, "report_records")
    consulted = parse_consulted_at(F.col("consulted_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros(consulted)) / F.lit(3_600_000_000.0)
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(delay > max_delay_hours, 1)).alias("late"),
        F.count(F.when(consulted.isNull(), 1)).alias("unreadable"),
        F.max(delay).cast("double").alias("max_delay_hours"),
    )


def hourly_report_volume(spark: SparkSession, folder: str, lateness_days: int = 45, partitions: int | None = None) -> DataFrame:
    """Reports and distinct customers per consultation hour, with very late reports dropped.

    Reports arrive in ``received_at`` order. A report is too late when its
    consultation time is more than ``lateness_days`` before the latest
    consultation time seen among reports that arrived strictly earlier, which
    is the event-time watermark a stream over the arrivals would hold. The
    watermark is computed as a distributed running maximum over arrival times.
    """
    records = table(spark, folder, "report_records").select(
        "received_at", "security_code", parse_consulted_at(F.col("consulted_at")).alias("consulted")
    ).where(F.col("consulted").isNotNull())
    per_arrival = records.groupBy("received_at").agg(F.max("consulted").alias("latest"))
    watermark = running_total(per_arrival, "received_at", "latest", out="seen", how="max", inclusive=False, partitions=partitions)
    limit = F.col("seen") - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    kept = records.join(watermark.select("received_at", "seen"), "received_at").where(
        F.col("seen").isNull() | (F.col("consulted") >= limit)
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("consulted") / 3600) * 3600)
    return kept.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("security_code").alias("customers")
    )


def lower_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the ceil(n/2)-th smallest value (repeats counted).

    Values are first counted per distinct (group, value), map-side, so the
    window that walks each group only sees its distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group)
    ordered = w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("total", F.sum("n").over(w)).withColumn("upto", F.sum("n").over(ordered))
    half = F.ceil(F.col("total") / 2)
    return ranked.where((F.col("upto") >= half) & (F.col("upto") - F.col("n") < half)).select(
        group, F.col(value).alias("median")
    )


def price_outlier_flags(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Sales whose typed unit price is over ``factor`` times, or under a ``factor``-th of, the product's median."""
    sales = table(spark, folder, "sales_rows").select(
        "source_file", "line_no", "product_name", parse_unit_price("unit_price").alias("unit_price")
    ).where(F.col("product_name").isNotNull() & F.col("unit_price").isNotNull())
    medians = lower_median(sales, "product_name", "unit_price").withColumnRenamed("median", "median_price")
    # Each distinct price is judged once; only sales at an outlying price meet their product again.
    prices = sales.select("product_name", "unit_price").distinct().join(medians, "product_name")
    outlying = prices.where(
        (F.col("unit_price") > F.col("median_price") * factor) | (F.col("unit_price") * factor < F.col("median_price"))
    )
    return sales.join(outlying, ["product_name", "unit_price"]).select(
        "source_file", "line_no", "product_name", "unit_price", F.col("median_price").cast(PRICE_TYPE).alias("median_price")
    ).dropDuplicates(["source_file", "line_no"])


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attribute that a new report changes for a known customer, before a type-1 overwrite."""
    flat = flatten_reports(table(spark, folder, "report_records"), keep=["consulted_at", "received_at"])
    batch = latest_reports(flat)
    stored = table(spark, folder, "stored_customers")
    lowest = stored.groupBy("security_code").agg(F.min(F.struct("customer_id", "id_number", "given_name", "first_surname", "second_surname", "city", "state", "age")).alias("s"))
    attrs = ["id_number", "given_name", "first_surname", "second_surname", "city", "state", "age"]
    joined = batch.join(lowest, "security_code")
    rows = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"s.{a}").cast("string").alias("old_value"),
            F.col(a).cast("string").alias("new_value"),
        )
        for a in attrs
    ]
    out = joined.select("security_code", F.col("s.customer_id").alias("customer_id"), F.inline(F.array(*rows)))
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def sales_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales file, how many rows a fact load keeps with a placeholder key or an untyped measure.

    A row is never dropped by the load; this report lists, per file, rows
    without buyer ID or product, and rows whose quantity, unit price or line
    total could not be typed, so bad deliveries can be sent back.
    """
    sales = table(spark, folder, "sales_rows")
    bad_qty = F.col("quantity").isNotNull() & parse_quantity("quantity").isNull()
    bad_price = F.col("unit_price").isNotNull() & parse_unit_price("unit_price").isNull()
    no_total = line_total_of("unit_price", "quantity").isNull()
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id_number").isNull(), 1)).alias("missing_buyer"),
        F.count(F.when(F.col("product_name").isNull(), 1)).alias("missing_product"),
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("missing_quantity"),
        F.count(F.when(bad_qty, 1)).alias("unreadable_quantity"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("missing_price"),
        F.count(F.when(bad_price, 1)).alias("unreadable_price"),
        F.count(F.when(no_total, 1)).alias("no_line_total"),
    )


def fact_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per load stamp of the stored fact: rows, placeholder keys, untyped measures and totals.

    Every load stamps its rows with one time, so this shows each load's size
    and quality side by side.
    """
    sales = table(spark, folder, "stored_sales")
    return sales.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("customer_id") < 0, 1)).alias("placeholder_customers"),
        F.count(F.when(F.col("product_id") < 0, 1)).alias("placeholder_products"),
        F.count(F.when(F.col("line_total").isNull(), 1)).alias("missing_line_totals"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.sum("line_total").cast("decimal(26,6)").alias("line_total"),
    )


def members_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Real (non-placeholder) dimension members that no stored sale refers to, per dimension."""
    sales = table(spark, folder, "stored_sales")
    out = None
    for dim_name, dim_table, key, natural in [
        ("customer", "stored_customers", "customer_id", "security_code"),
        ("product", "stored_products", "product_id", "product_name"),
    ]:
        used = sales.select(key).distinct()
        members = table(spark, folder, dim_table).where(F.col(key) > 0)
        idle = members.join(used, key, "left_anti").select(
            F.lit(dim_name).alias("dimension"), F.col(key).alias("key"), F.col(natural).alias("natural_key"), "loaded_at"
        )
        out = idle if out is None else out.unionByName(idle)
    return out


def sales_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line the fact load keeps only partly: its raw texts, the reasons, and how many copies landed.

    Reasons, in this order: missing_buyer, missing_product, missing_quantity,
    unreadable_quantity, missing_price, unreadable_price, no_line_total. Copies
    of one line (same file and line number) are reported once.
    """
    sales = table(spark, folder, "sales_rows")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id_number").isNull(), F.lit("missing_buyer")),
            F.when(F.col("product_name").isNull(), F.lit("missing_product")),
            F.when(F.col("quantity").isNull(), F.lit("missing_quantity")),
            F.when(F.col("quantity").isNotNull() & parse_quantity("quantity").isNull(), F.lit("unreadable_quantity")),
            F.when(F.col("unit_price").isNull(), F.lit("missing_price")),
            F.when(F.col("unit_price").isNotNull() & parse_unit_price("unit_price").isNull(), F.lit("unreadable_price")),
            F.when(line_total_of("unit_price", "quantity").isNull(), F.lit("no_line_total")),
        )
    )
    flagged = sales.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return flagged.groupBy("source_file", "line_no").agg(
        F.first("id_number").alias("id_number"),
        F.first("product_name").alias("product_name"),
        F.first("unit_price").alias("unit_price"),
        F.first("quantity").alias("quantity"),
        F.first("reasons").alias("reasons"),
        F.count(F.lit(1)).alias("copies"),
    )
