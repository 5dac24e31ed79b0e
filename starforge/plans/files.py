"""The load as run on delivered files: credit-report XML and sales CSV in, star schema out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dimensions import CUSTOMER, PRODUCT, rebuild_dimension
from starforge.plans.loads import sold_products, write_star
from starforge.session import new_run_dir
from starforge.sources.csv import read_sales_files
from starforge.sources.tables import TableStore
from starforge.sources.xml import ingest_customers

MEMBER_FIELDS = ["id_number", "given_name", "first_surname", "second_surname", "city", "state", "age"]


def file_members(customers: DataFrame) -> DataFrame:
    """One customer per security code: the row of its earliest (file, record) position."""
    first = F.min(F.struct("source_file", "record_no", *MEMBER_FIELDS)).alias("m")
    return (
        customers.where(F.col("security_code").isNotNull())
        .groupBy("security_code")
        .agg(first)
        .select("security_code", *[F.col(f"m.{c}").alias(c) for c in MEMBER_FIELDS])
    )


def files_load_ts(spark: SparkSession, paths: list[str]) -> Column:
    """Default load time for file input: the latest modification time among the files."""
    # Only the column asked for is read, so no file is opened.
    latest = spark.read.format("binaryFile").load(paths).agg(F.max(F.unix_micros("modificationTime")).alias("m")).first()["m"]
    return F.timestamp_micros(F.lit(int(latest or 0)))


def load_star_from_files(
    spark: SparkSession,
    xml_paths: str | list[str],
    csv_paths: str | list[str],
    store_root: str | None = None,
    load_ts: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all XML and CSV files together, build both dimensions and the fact, and write them.

    Dimensions are numbered from 1 in code-point order of the natural keys and
    hold the three placeholders; malformed records and lines are written to
    ``quarantine_reports`` and ``quarantine_sales`` and give no member and no
    fact row. Returns the written fact, with the file and line of each sale.
    """
    xml_paths = [xml_paths] if isinstance(xml_paths, str) else list(xml_paths)
    csv_paths = [csv_paths] if isinstance(csv_paths, str) else list(csv_paths)
    customers, bad_records = ingest_customers(spark, xml_paths, strict)
    sales, bad_lines = read_sales_files(spark, csv_paths)
    ts = load_ts if load_ts is not None else files_load_ts(spark, xml_paths + csv_paths)
    store = TableStore(spark, store_root or new_run_dir(spark, "star-files"))
    store.replace("quarantine_reports", bad_records)
    store.replace("quarantine_sales", bad_lines)
    return write_star(
        store,
        lambda: rebuild_dimension(file_members(customers), CUSTOMER, ts),
        lambda: rebuild_dimension(sold_products(sales), PRODUCT, ts),
        sales,
        ts,
        keep=["source_file", "line_no"],
    )
