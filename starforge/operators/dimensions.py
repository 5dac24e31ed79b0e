"""Dimension loads: stable surrogate keys, type-1 attribute updates and placeholder members.

A dimension is merged from the stored members and one batch of source
members with one full outer join on the natural key. Known members keep their
key and first-load stamp; members new to the store are numbered after the
largest stored key in code-point order of the natural key, by the distributed
numbering in :mod:`starforge.operators.keys`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import max_positive_key, number_in_order
from starforge.session import materialize

# Placeholder members every dimension holds: key and label.
PLACEHOLDERS = [(-1, "Sin Información"), (-2, "No Aplica"), (-3, "Sin Información Fuente")]
UNKNOWN, NOT_APPLICABLE, MISSING = -1, -2, -3


@dataclass(frozen=True)
class DimensionSpec:
    key: str
    natural_key: str
    attributes: tuple[str, ...]
    # Column types of the attributes, used for placeholder rows.
    types: tuple[str, ...]
    # For a placeholder, the natural key holds the key as text or the label.
    natural_key_is_key: bool

    @property
    def columns(self) -> list[str]:
        return [self.key, self.natural_key, *self.attributes, "loaded_at"]

    def placeholder_natural_keys(self) -> list[str]:
        return [str(k) if self.natural_key_is_key else label for k, label in PLACEHOLDERS]


CUSTOMER = DimensionSpec(
    key="customer_id",
    natural_key="security_code",
    attributes=("id_number", "given_name", "first_surname", "second_surname", "city", "state", "age"),
    types=("string", "string", "string", "string", "string", "string", "bigint"),
    natural_key_is_key=True,
)
PRODUCT = DimensionSpec(
    key="product_id", natural_key="product_name", attributes=(), types=(), natural_key_is_key=False
)


def ts_literal(load_ts: datetime | Column) -> Column:
    return load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")


def placeholder_members(spark: SparkSession, spec: DimensionSpec, load_ts: datetime | Column) -> DataFrame:
    """The three placeholder members of a dimension, stamped ``load_ts``.

    Customer placeholders hold the key as text in both natural keys, the key
    as age and the label in every other text; product placeholders are named
    by their label.
    """
    rows = []
    for key, label in PLACEHOLDERS:
        values = [F.lit(key).cast("bigint").alias(spec.key)]
        nk = str(key) if spec.natural_key_is_key else label
        values.append(F.lit(nk).alias(spec.natural_key))
        for name, typ in zip(spec.attributes, spec.types):
            if name == "id_number" or typ == "bigint":
                v = F.lit(str(key)) if typ == "string" else F.lit(key)
            else:
                v = F.lit(label)
            values.append(v.cast(typ).alias(name))
        values.append(ts_literal(load_ts).alias("loaded_at"))
        rows.append(F.struct(*values))
    return spark.range(1).select(F.inline(F.array(*rows)))


def with_placeholders(dim: DataFrame, spec: DimensionSpec, load_ts: datetime | Column, stored: DataFrame | None = None) -> DataFrame:
    """``dim`` plus each placeholder whose key it lacks; stored placeholders are kept as they are.

    ``stored`` is the part of ``dim`` that may hold placeholders, so that the rest need not be searched.
    """
    present = (stored if stored is not None else dim).where(F.col(spec.key).isin([k for k, _ in PLACEHOLDERS])).select(spec.key).distinct()
    missing = placeholder_members(dim.sparkSession, spec, load_ts).join(present, spec.key, "left_anti")
    return dim.select(*spec.columns).unionByName(missing)


def dedupe_stored(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One stored member per natural key: the one with the lowest key."""
    rest = [c for c in spec.columns if c != spec.natural_key]
    best = F.min(F.struct(*rest)).alias("m")
    return stored.where(F.col(spec.natural_key).isNotNull()).groupBy(spec.natural_key).agg(best).select(
        spec.natural_key, *[F.col(f"m.{c}").alias(c) for c in rest]
    )


def source_members(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Batch members that may enter the dimension: natural key set and not a placeholder's."""
    nk = F.col(spec.natural_key)
    return batch.where(nk.isNotNull() & ~nk.isin(spec.placeholder_natural_keys()))


def merge_dimension(
    stored: DataFrame | None,
    batch: DataFrame,
    spec: DimensionSpec,
    load_ts: datetime | Column,
    partitions: int | None = None,
    key_base: DataFrame | None = None,
    placeholders: bool = True,
) -> DataFrame:
    """The whole dimension after loading ``batch`` (one row per natural key) into ``stored``.

    * a member in both keeps its key and ``loaded_at`` and takes every batch attribute (NULLs too);
    * a stored-only member is unchanged;
    * a batch-only member gets ``max + rank`` (rank in code-point order of the
      natural key among new members, max = largest stored key above 0, else 0)
      and ``loaded_at = load_ts``;
    * placeholders appear once; batch rows naming a placeholder add or change nothing.

    ``key_base`` (one row, ``max_key``) overrides the largest stored key, for
    merges into a part of a bigger dimension; ``placeholders=False`` then
    leaves placeholder members to the part that holds them.
    """
    spark = batch.sparkSession
    nk, key = spec.natural_key, spec.key
    src = source_members(batch, spec).select(nk, *spec.attributes).withColumn("__in_batch", F.lit(True))
    if stored is None:
        # Nothing stored: every member is new and numbering starts at 1.
        numbered = number_in_order(src.drop("__in_batch"), nk, out=key, start=0, partitions=partitions)
        fresh_dim = numbered.withColumn("loaded_at", ts_literal(load_ts)).select(*spec.columns)
        return with_placeholders(fresh_dim, spec, load_ts)
    kept = dedupe_stored(stored, spec)

    in_batch = F.col("b.__in_batch").isNotNull()
    # Written once: known and new members are both taken from it, and new ones are read again to be numbered.
    joined = materialize(
        kept.alias("s").join(src.alias("b"), nk, "full_outer").select(
            F.col(f"s.{key}").alias(key),
            F.col(nk),
            *[F.when(in_batch, F.col(f"b.{a}")).otherwise(F.col(f"s.{a}")).alias(a) for a in spec.attributes],
            F.col("s.loaded_at").alias("loaded_at"),
        )
    )
    fresh = joined.where(F.col(key).isNull()).drop(key, "loaded_at")
    base = F.broadcast(key_base if key_base is not None else max_positive_key(stored, key))
    numbered = number_in_order(
        fresh.crossJoin(base), nk, out=key, start=F.col("max_key"), partitions=partitions
    ).withColumn("loaded_at", ts_literal(load_ts))
    merged = joined.where(F.col(key).isNotNull()).unionByName(numbered.select(*spec.columns))
    return with_placeholders(merged, spec, load_ts, stored=joined) if placeholders else merged


def rebuild_dimension(batch: DataFrame, spec: DimensionSpec, load_ts: datetime | Column, partitions: int | None = None) -> DataFrame:
    """A dimension built from ``batch`` alone: keys 1, 2, ... in natural-key order, plus placeholders."""
    return merge_dimension(None, batch, spec, load_ts, partitions)
