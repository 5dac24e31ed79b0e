"""Bounded-memory summaries: heavy hitters and repeatable samples.

Distinct counts and quantiles use Spark's own sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``). Heavy hitters use
Misra-Gries summaries: each task keeps at most ``counters`` keys, the task
summaries are added up with a shuffle, and one last reduction trims them. Any
count is underestimated by at most ``rows / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import materialize


def heavy_hitters(df: DataFrame, column: str, share: float, counters: int = 2000, slack: float = 1.0) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with estimated counts, in one pass.

    Returns ``column, est`` for every key whose estimate reaches
    ``(share - slack / (counters + 1)) * rows``: every key at or above
    ``share`` is returned, and a key below it only when within the sketch's
    error of the threshold. Estimates are never above the true count and at
    most ``rows / (counters + 1)`` below it.
    """
    key_type = df.schema[column].dataType
    schema = T.StructType(
        [T.StructField("key", key_type), T.StructField("cnt", T.LongType()), T.StructField("is_total", T.BooleanType())]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def trim(counts: pd.Series) -> pd.Series:
            # Misra-Gries reduction: subtract the (counters+1)-th largest count, keep what stays positive.
            if len(counts) <= counters:
                return counts
            cut = counts.nlargest(counters + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[column].value_counts(dropna=False)
            summary = trim(summary.add(vc, fill_value=0).astype("int64"))
        out = pd.DataFrame({"key": summary.index, "cnt": summary.values.astype("int64"), "is_total": False})
        total = pd.DataFrame({"key": [None], "cnt": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    partial = df.select(column).mapInPandas(summarize, schema)
    # The merged summary is small and read three times below; the data is read once.
    merged = materialize(partial.groupBy("key", "is_total").agg(F.sum("cnt").alias("cnt")))
    totals = merged.where("is_total").agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("rows"))
    keys = merged.where(~F.col("is_total"))
    # The final reduction subtracts the (counters+1)-th largest merged count.
    cut_row = keys.orderBy(F.desc("cnt")).limit(counters + 1).agg(
        F.when(F.count(F.lit(1)) > counters, F.min("cnt")).otherwise(F.lit(0)).alias("cut")
    )
    threshold = (F.lit(share) - F.lit(slack) / F.lit(counters + 1)) * F.col("rows")
    est = F.col("cnt") - F.col("cut")
    return (
        keys.crossJoin(F.broadcast(cut_row))
        .crossJoin(F.broadcast(totals))
        .where((est > 0) & (est >= threshold))
        .select(F.col("key").alias(column), est.cast("bigint").alias("est"))
    )


def repeatable_sample(df: DataFrame, fraction: float, seed: int, block: int = 100_000) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its values and ``seed`` alone.

    Equal rows are numbered, and each copy is decided on its own. How the table
    is split into files or partitions does not matter.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    # Copies are numbered in blocks, so that a row repeated very often needs no long array.
    blocks = counted.withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1, F.lit(block))))
    numbers = F.sequence(F.col("__from"), F.least(F.col("__copies"), F.col("__from") + block) - 1)

    def kept(copy: F.Column) -> F.Column:
        hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], copy)
        return hashed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") < F.lit(fraction * 2.0**63)

    return blocks.select(*df.columns, F.explode(F.filter(numbers, kept)).alias("__copy")).drop("__copy")
