"""Positions of lines or records within their files, without shuffling the file contents.

Spark reads each file split in one task, in file order, so within a split the
``monotonically_increasing_id`` of consecutive rows grows by one. A row's
position in its file is therefore the number of rows in earlier splits of the
file plus its distance from the split's first row. Only one small row per
split (first id and row count) is aggregated and broadcast back; its size is
bounded by the number of file splits, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_positions(df: DataFrame, out: str = "position") -> DataFrame:
    """Add ``out`` (0-based position in the file) to rows of a text scan.

    ``df`` must come straight from a file scan with ``source_path``
    (``_metadata.file_path``), ``block`` (``_metadata.file_block_start``) and
    ``seq`` (``monotonically_increasing_id()``) selected in the scan's
    projection. ``block`` and ``seq`` are dropped from the result.
    """
    splits = df.groupBy("source_path", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("source_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_path", "block", "first_seq", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    positioned = df.join(F.broadcast(offsets), ["source_path", "block"])
    position = F.col("offset") + F.col("seq") - F.col("first_seq")
    return positioned.withColumn(out, position).drop("offset", "first_seq", "seq", "block")
