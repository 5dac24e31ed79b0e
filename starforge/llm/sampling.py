"""Repeatable samples of labelled rows, bounded by a parameter, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def fold(key: Column, folds: int) -> Column:
    """The row's fold: the CRC-32 of its key's text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all where it has fewer), chosen by a hash of ``key``.

    Every label keeps its own share, so rare labels are not lost to a common
    one. Rows with a null label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), int(_PARTS * min(1.0, most / n))).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_PARTS)) < share)
