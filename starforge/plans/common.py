"""Shared plumbing for jobs: table access and the run's load time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A project table stored as ``<folder>/<name>.parquet``."""
    return read_table(spark, folder, name)


def batch_load_ts(*frames: DataFrame, column: str = "received_at") -> Column:
    """Default load time of a run: the latest arrival among its inputs, as a timestamp literal.

    Deriving it from the data (instead of the clock) makes a rerun of the same
    batch stamp exactly what the first run stamped. With no rows, the current
    time is used. The value travels as epoch microseconds, so no time zone
    is involved.
    """
    maxima = [df.select(F.max(F.unix_micros(F.col(column))).alias("m")) for df in frames]
    combined = maxima[0]
    for m in maxima[1:]:
        combined = combined.unionByName(m)
    return arrival_ts(combined.agg(F.max("m").alias("m")).first()["m"])


def arrival_ts(latest_micros: int | None) -> Column:
    """A load time literal from an arrival time in epoch microseconds; the current time when there is none."""
    if latest_micros is None:
        latest_micros = int(datetime.now(timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(latest_micros))
