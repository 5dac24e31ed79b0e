"""Customers from credit reports: flatten nested records and pick each customer's report.

A customer may have very many reports (the generic walk-in buyer has
thousands), so the latest report is chosen with one ``min`` over an ordering
struct: Spark combines it map-side and no customer's reports are ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import normalize_id, parse_consulted_at, parse_integer

CUSTOMER_FIELDS = ["security_code", "given_name", "first_surname", "second_surname", "city", "state", "id_number", "age"]


def flatten_person(person: Column) -> list[Column]:
    """Flat customer fields from a nested ``person`` struct (see :func:`flatten_reports`)."""
    ids = person["identification"]
    first_id = F.get(ids, 0)
    has_id = F.coalesce(F.size(ids), F.lit(-1)) > 0

    def name_part(field: str) -> Column:
        return F.when(person.isNotNull(), F.coalesce(person[field], F.lit("")))

    def id_part(field: str) -> Column:
        return F.when(person.isNotNull() & has_id, F.coalesce(first_id[field], F.lit("")))

    age = person["age"]
    return [
        name_part("given_names").alias("given_name"),
        name_part("first_surname").alias("first_surname"),
        name_part("second_surname").alias("second_surname"),
        id_part("city").alias("city"),
        id_part("state").alias("state"),
        normalize_id(id_part("number")).alias("id_number"),
        F.when(age.isNotNull(), parse_integer(age["value"])).alias("age"),
    ]


def flatten_reports(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat customer row per report record, repeats kept, in the project's field order.

    Names are '' when absent from a present person; city, state and ID come
    from the first identification element; ID numbers lose leading zeros and
    must be digits; ages must be whole numbers. A record without a person has
    NULL in every field but the security code.
    """
    keep = keep or []
    return records.select(*keep, "security_code", *flatten_person(F.col("person")))


def latest_reports(flat: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per non-NULL security code: the attributes of its most recently consulted report.

    ``flat`` needs the customer fields, ``consulted_at`` (text) and
    ``received_at``. Unreadable consultation times rank below readable ones;
    ties go to the later arrival, then to the smallest attributes (NULLs
    first, code-point order). Adds ``consulted_at`` (timestamp of the chosen
    report, NULL if unreadable) and ``reports`` (rows with that code); with
    ``with_order``, also ``report_order``, a struct that sorts better reports
    first, so choices from separate batches can be compared.
    """
    # Parsed once, in its own projection, and referred to by name below.
    timed = flat.withColumn("__consulted", parse_consulted_at(F.col("consulted_at")))
    consulted = F.col("__consulted")
    attrs = [c for c in CUSTOMER_FIELDS if c != "security_code"]
    order = F.struct(
        consulted.isNull().cast("int").alias("unreadable"),
        F.coalesce(-F.unix_micros(consulted), F.lit(0)).alias("c"),
        (-F.unix_micros(F.col("received_at"))).alias("r"),
        *[F.col(a) for a in ["given_name", "first_surname", "second_surname", "city", "state", "id_number", "age"]],
        consulted.alias("consulted_ts"),
    )
    best = (
        timed.where(F.col("security_code").isNotNull())
        .groupBy("security_code")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("reports"))
    )
    return best.select(
        "security_code",
        F.col("best.consulted_ts").alias("consulted_at"),
        *[F.col(f"best.{a}").alias(a) for a in attrs if a not in ("id_number", "age")],
        F.col("best.id_number").alias("id_number"),
        F.col("best.age").alias("age"),
        "reports",
        *([F.col("best").alias("report_order")] if with_order else []),
    )


def batch_customers(records: DataFrame) -> DataFrame:
    """Customer members of a batch of reports: one per security code, from its latest report."""
    flat = flatten_reports(records, keep=["consulted_at", "received_at"])
    latest = latest_reports(flat)
    return latest.select("security_code", "id_number", "given_name", "first_surname", "second_surname", "city", "state", "age")
