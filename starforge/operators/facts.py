"""Fact rows: surrogate-key lookups and typed measures.

Every sale survives: a NULL natural key resolves to the placeholder ``-3``
(missing at source) and a key no member holds resolves to ``-1`` (unknown).
Lookups are exact, with no trimming, zero stripping or case folding.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import line_total, parse_quantity, parse_unit_price
from starforge.operators.dimensions import MISSING, UNKNOWN, ts_literal
from starforge.session import materialize

FACT_COLUMNS = ["product_id", "customer_id", "quantity", "unit_price", "line_total", "loaded_at"]
FACT_DDL = (
    "product_id bigint, customer_id bigint, quantity decimal(10,2), unit_price decimal(16,6), line_total decimal(16,6), loaded_at timestamp"
)

# Sales whose key is NULL never match; spreading them over this many join keys
# keeps them from piling up in the one shuffle partition NULL hashes to.
_NULL_SPREAD = 64


def key_lookup(dim: DataFrame, lookup_value: str, key: str) -> DataFrame:
    """``lookup_value -> key``: for a value several members share, the lowest key."""
    return dim.where(F.col(lookup_value).isNotNull()).groupBy(lookup_value).agg(F.min(key).alias(key))


def frequent_values(rows: DataFrame, column: str, share: int = 1000) -> DataFrame:
    """Values of ``column`` that more than one in ``share`` rows hold, so fewer than ``share`` values."""
    most = rows.count() // share
    values = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return materialize(values.where(F.col("__n") > most).select(column))


def resolve_keys(
    facts: DataFrame, natural: str, lookup: DataFrame, keys: list[str], spread_by: list[str] | None = None, frequent: DataFrame | None = None
) -> DataFrame:
    """Add ``keys``: those that ``lookup`` (one row per value, in column ``natural``) holds for ``facts[natural]``.

    NULL gives -3 and no match gives -1. The lookup is a left join on the
    value; hot values are left to adaptive skew-join splitting, NULLs are
    spread over several join keys that match nothing. So are the values in
    ``frequent`` (see :func:`frequent_values`), whose keys are broadcast: their
    rows then never meet in one task, however well they compress.
    """
    salt = F.abs(F.xxhash64(*[F.col(c) for c in (spread_by or facts.columns)])) % _NULL_SPREAD
    facts = facts.withColumn("__salt", salt.cast("string"))
    shuffled = F.col(natural)
    found = {k: [F.col(f"__found_{k}")] for k in keys}
    if frequent is not None:
        often = frequent.join(lookup, natural, "left").select(F.col(natural).alias("__often"), *[F.col(k).alias(f"__often_{k}") for k in keys])
        facts = facts.join(F.broadcast(often), F.col(natural) == F.col("__often"), "left")
        shuffled = F.when(F.col("__often").isNull(), shuffled)
        found = {k: [F.col(f"__often_{k}"), *found[k]] for k in keys}
    join_key = F.coalesce(F.concat(F.lit("v"), shuffled), F.concat(F.lit("n"), F.col("__salt")))
    members = lookup.select(F.concat(F.lit("v"), F.col(natural)).alias("__jk"), *[F.col(k).alias(f"__found_{k}") for k in keys])
    joined = facts.withColumn("__jk", join_key).join(members, "__jk", "left")
    for k in keys:
        resolved = F.when(F.col(natural).isNull(), F.lit(MISSING)).otherwise(F.coalesce(*found[k], F.lit(UNKNOWN)))
        joined = joined.withColumn(k, resolved.cast("bigint"))
    return joined.drop("__salt", "__jk", "__often", *[f"__{p}_{k}" for p in ("often", "found") for k in keys])


def resolve_key(
    facts: DataFrame, natural: str, dim: DataFrame, lookup_value: str, key: str, spread_by: list[str] | None = None
) -> DataFrame:
    """Add ``key``: the member key whose ``lookup_value`` equals ``facts[natural]`` exactly, as in :func:`resolve_keys`."""
    lookup = key_lookup(dim, lookup_value, key).withColumnRenamed(lookup_value, natural)
    return resolve_keys(facts, natural, lookup, [key], spread_by)


def typed_measures(price_text: str = "unit_price", quantity_text: str = "quantity") -> list[Column]:
    return [
        parse_quantity(quantity_text).alias("quantity"),
        parse_unit_price(price_text).alias("unit_price"),
        line_total(price_text, quantity_text).alias("line_total"),
    ]


def build_sales_fact(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    load_ts: datetime | Column,
    keep: list[str] | None = None,
) -> DataFrame:
    """One fact row per sales row: both keys resolved, measures typed, every row stamped ``load_ts``.

    ``keep`` lists sales columns to carry in front of the fact columns (for
    example the file and line a row came from). A bad or missing measure
    never drops its row.
    """
    keep = keep or []
    base = sales.select(*dict.fromkeys([*keep, "id_number", "product_name", "unit_price", "quantity"]))
    spread = base.columns
    with_customer = resolve_key(base, "id_number", customers, "id_number", "customer_id", spread)
    with_product = resolve_key(with_customer, "product_name", products, "product_name", "product_id", spread)
    measures = typed_measures()
    return with_product.select(
        *keep,
        "product_id",
        "customer_id",
        *measures,
        ts_literal(load_ts).alias("loaded_at"),
    )
