"""Differences between two versions of a table whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEFORE, AFTER = "copies_before", "copies_after"


def changed_counts(counted: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``columns`` whose summed ``copies_before`` and ``copies_after`` differ, NULL equal to NULL."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in (BEFORE, AFTER)]
    return counted.groupBy(*columns).agg(*sums).where(F.col(BEFORE) != F.col(AFTER))


def row_difference(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct row of ``columns`` that occurs a different number of times in the two tables, with both counts.

    One aggregation, combined before its shuffle; neither table is joined with the other.
    """
    old = before.select(*columns, F.lit(1).alias(BEFORE), F.lit(0).alias(AFTER))
    new = after.select(*columns, F.lit(0).alias(BEFORE), F.lit(1).alias(AFTER))
    return changed_counts(old.unionByName(new), columns)


def apply_difference(table: DataFrame, difference: DataFrame) -> DataFrame:
    """``table`` with the difference made: its copies before taken out, its copies after put in.

    Turns the older of the compared tables into the newer one without its
    source. Only the rows that differ are repeated, never the whole table.
    """
    columns = [c for c in difference.columns if c not in (BEFORE, AFTER)]

    def copies(count: str) -> DataFrame:
        return difference.where(F.col(count) > 0).select(*columns, F.explode(F.sequence(F.lit(1), F.col(count).cast("int")))).select(*columns)

    return table.select(*columns).exceptAll(copies(BEFORE)).unionByName(copies(AFTER))
