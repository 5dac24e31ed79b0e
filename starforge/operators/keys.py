"""Ordered numbering and running totals without a single-partition window.

A global ``ROW_NUMBER() OVER (ORDER BY k)`` moves every row to one task. Here
the rows are range-partitioned on the order key and checkpointed (range bounds
are sampled, so the partitioning must be fixed before it is used twice). The
bucket totals form a tiny table of one row per bucket; their exclusive prefix
is broadcast back and added to a
running total computed inside each
partition. Every step is distributed and the only broadcast is bounded by the
bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize

_BUCKET = "__bucket"
_VALUE = "__value"


def _bucket_offsets(staged: DataFrame, how: str) -> DataFrame:
    """``__bucket, __offset``: the total of all earlier buckets (NULL for the first).

    The window runs over one row per bucket, in a single pass, never over the data.
    """
    agg = F.sum if how == "sum" else F.max
    totals = staged.groupBy(_BUCKET).agg(agg(_VALUE).alias("t"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_BUCKET, agg("t").over(earlier).alias("__offset"))


def running_total(
    df: DataFrame,
    order_by: str,
    value: Column | str | None = None,
    out: str = "running",
    how: str = "sum",
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the running ``sum`` (or ``max``) of ``value`` in ascending ``order_by`` order.

    ``order_by`` must be unique across ``df`` (for ties, aggregate first).
    With ``inclusive=False`` the current row is left out of its own total.
    Strings order by code point, as Spark compares them.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    v = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    agg = F.sum if how == "sum" else F.max
    order = F.col(order_by).asc_nulls_first()
    # Without an explicit count, adaptive execution merges adjacent ranges to
    # right-size the buckets, which keeps them in key order.
    ranged = df.withColumn(_VALUE, v)
    ranged = ranged.repartitionByRange(partitions, order) if partitions else ranged.repartitionByRange(order)
    staged = materialize(ranged.withColumn(_BUCKET, F.spark_partition_id()))
    offsets = _bucket_offsets(staged, how)
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(_BUCKET).orderBy(F.col(order_by).asc_nulls_first())
    local = agg(_VALUE).over(within.rowsBetween(Window.unboundedPreceding, frame_end))
    joined = staged.join(F.broadcast(offsets), _BUCKET, "left")
    if how == "sum":
        combined = F.coalesce(F.col("__offset"), F.lit(0)) + F.coalesce(local, F.lit(0))
        if value is None:
            combined = combined.cast("bigint")
    else:
        combined = F.greatest(F.col("__offset"), local)
    return joined.withColumn(out, combined).drop(_BUCKET, _VALUE, "__offset")


def number_in_order(
    df: DataFrame, order_by: str, out: str = "rank", start: Column | int = 0, partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... in ascending ``order_by`` order, gapless.

    ``order_by`` must be unique; ``start`` may be a column (for example the
    largest stored key attached to every row).
    """
    base = F.lit(start) if isinstance(start, int) else start
    numbered = running_total(df, order_by, None, out="__n", partitions=partitions)
    return numbered.withColumn(out, (base + F.col("__n")).cast("bigint")).drop("__n")


def max_positive_key(dim: DataFrame, key: str) -> DataFrame:
    """One row, ``max_key``: the largest key above 0, or 0 (placeholders are negative).

    Written as a plain ``max`` so that, with Parquet aggregate pushdown on,
    Spark answers it from file footers without reading the key column.
    """
    return dim.agg(F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(0)).cast("bigint").alias("max_key"))
