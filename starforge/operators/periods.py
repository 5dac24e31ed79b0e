"""Overlaps between periods, found by equal keys.

Comparing every pair of periods that share a key costs the square of their
number, also where none of them overlap. Here a period is cut into aligned
blocks of 1, 2, 4, ... days, about two of each length at most, and a start day
lies in exactly one block of each length. Two periods overlap when the later
one starts inside the earlier one, so a start meets only periods that reach its
day. A long period costs a few blocks more, not one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days from 0001-01-01 to 1970-01-01, so that every day of a four-digit year counts from 0 ...
_FIRST_DAY = 719_163
# ... and lies below 2 to this power.
_DAY_BITS = 22


def _day(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / 86400) + _FIRST_DAY


def _covering_blocks(first: Column, last: Column) -> Column:
    """The fewest aligned blocks that hold exactly the days from ``first`` to ``last``, as ``(bits, block)``."""

    def at(bits: Column) -> Column:
        size = F.pow(F.lit(2.0), bits).cast("bigint")
        # Blocks of this size that lie wholly inside run from left up to, not including, right.
        left, right = F.ceil(first / size), F.floor((last + 1) / size)
        edges = F.array(
            F.when((left < right) & (left % 2 == 1), left),
            F.when((left < right) & (right % 2 == 1), right - 1),
        )
        return F.transform(F.array_compact(edges), lambda block: F.struct(bits.alias("bits"), block.cast("bigint").alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_DAY_BITS)), at))


def _blocks_around(day: Column) -> Column:
    """The one block of each size that holds ``day``."""
    levels = F.sequence(F.lit(0), F.lit(_DAY_BITS))
    return F.transform(levels, lambda bits: F.struct(bits.alias("bits"), F.floor(day / F.pow(F.lit(2.0), bits)).cast("bigint").alias("block")))


def overlapping_periods(df: DataFrame, key: str, start: str, end: str, who: str) -> DataFrame:
    """Pairs of rows with the same ``key`` and different ``who`` whose periods have some time in common, each pair once.

    A period runs from ``start`` up to, not including, ``end``; a NULL ``end``
    is open. Rows without a ``key``, ``who`` or ``start`` and periods that end
    before they start overlap nothing. Returns the key, ``earlier`` and
    ``later`` (the two ``who``, the one that starts first in front),
    ``overlap_from`` and ``overlap_to`` (NULL when both are open).
    """
    periods = df.select(key, F.col(who).alias("who"), F.col(start).alias("start"), F.col(end).alias("end")).distinct()
    periods = periods.where("who IS NOT NULL AND start IS NOT NULL AND (end IS NULL OR start < end)")
    last = F.coalesce(_day(F.col("end")), F.lit(2**_DAY_BITS - 1))
    reach = periods.select(key, F.struct("start", "end", "who").alias("a"), F.inline(_covering_blocks(_day(F.col("start")), last)))
    starts = periods.select(key, F.struct("start", "end", "who").alias("b"), F.inline(_blocks_around(_day(F.col("start")))))
    a, b = F.col("a"), F.col("b")
    in_order = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["who"] < b["who"]))
    met = reach.join(starts, [key, "bits", "block"]).where(in_order & (a["who"] != b["who"]) & (a["end"].isNull() | (b["start"] < a["end"])))
    return met.select(
        key, a["who"].alias("earlier"), b["who"].alias("later"), b["start"].alias("overlap_from"), F.least(a["end"], b["end"]).alias("overlap_to")
    )
