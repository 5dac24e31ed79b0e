"""Session-level helpers: where reliable checkpoints and written tables live."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a folder already set on the
    context). Only a local-mode session without one gets a fresh private
    folder; a cluster session without one is an error, because a folder on one
    machine would not survive the loss of that machine.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints where its server is configured to.
        if configured is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured is None:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="starforge-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back, cutting its lineage.

    Used where a result must not be recomputed (range bounds are sampled, so
    two evaluations of a range repartition may disagree) and where a lost
    executor must not force a rerun of the whole upstream plan. One write
    job, columnar and compressed, instead of the count-then-write of an eager
    ``checkpoint()``.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"starforge-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables when the caller names none."""
    root = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
    if root.startswith("file:"):
        root = root[len("file:") :]
        while root.startswith("//"):
            root = root[1:]
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the warehouse for one run of a job."""
    return os.path.join(warehouse_dir(spark), "starforge", f"{purpose}-{uuid.uuid4().hex[:12]}")
