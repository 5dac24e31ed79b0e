"""Parquet tables: plain sinks, catalog declarations and a versioned table store.

Plain Parquet has no transactions, so :class:`TableStore` never writes into a
folder readers use. Every write goes to a fresh folder; only after Spark has
committed it is one row appended to the store's commit log, and readers follow
the log. A replacement is therefore all-or-nothing for readers, a table can be
rebuilt from its own current contents, and a batch appended twice is
recognised by its batch id and skipped. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one ``<name>.parquet`` entry)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None) -> None:
    """Write ``df`` as Parquet; ``files`` forces that many files, otherwise tasks write in parallel."""
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)


def schema_ddl(df: DataFrame) -> str:
    """``name type`` pairs in column order, joined by ', ', with SQL type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def qualified_name(spark: SparkSession, name: str) -> str:
    """``catalog.database.name``, so a temporary view of the same name never stands in for the table."""
    if "." in name:
        return name
    return f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"


def withdraw_declaration(spark: SparkSession, name: str, path: str) -> str:
    """Drop an external table's declaration, which keeps its files, and return its full name."""
    name = qualified_name(spark, name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; drop or rename it before declaring one over {path}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return name


def write_bucketed(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in buckets of ``keys``, sorted by them, and declare it as ``name``.

    Spark reads how the table is laid out from the catalog, so tables with equal keys and
    buckets join without a shuffle. Each bucket is one file.
    """
    name = withdraw_declaration(df.sparkSession, name, path)
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare ``name`` as an external Parquet table over ``path``, replacing any earlier declaration.

    Dropping an external table keeps its files. A managed table of that name
    owns its files and would lose them, so it is an error. The column list is
    taken from the written data, so the declaration always matches what is
    stored.
    """
    columns = schema_ddl(spark.read.parquet(path))
    name = withdraw_declaration(spark, name, path)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING PARQUET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


class TableStore:
    """Versioned Parquet tables under ``root``, with a commit log at ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")
        self._log: list[dict] | None = None
        # Catalog tables declared over a store table, kept pointing at its current folder.
        self._declared: dict[str, str] = {}

    # -- commit log -------------------------------------------------------
    def commits(self) -> list[dict]:
        """The commit log, read once per store object (one writer is assumed) and kept current by its own commits."""
        if self._log is None:
            try:
                rows = self.spark.read.schema(
                    "table string, kind string, path string, batch string, seq bigint"
                ).json(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return self._log

    def _commit(self, table: str, kind: str, path: str, batch: str | None) -> None:
        self._commit_many([(table, kind, path, batch)])

    def _commit_many(self, changes: list[tuple[str, str, str, str | None]]) -> None:
        """Append entries to the log in one file, so they become visible together and in order."""
        if not changes:
            return
        log = self.commits()
        start = max(time.time_ns() // 1000, (log[-1]["seq"] + 1) if log else 0)
        rows = [(table, kind, path, batch, start + i) for i, (table, kind, path, batch) in enumerate(changes)]
        # One text literal: rows handed over from Python would start a Python worker for every commit.
        entries = [dict(zip(("table", "kind", "path", "batch", "seq"), r)) for r in rows]
        schema = "array<struct<table: string, kind: string, path: string, batch: string, seq: bigint>>"
        frame = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(entries)), schema)))
        frame.write.mode("append").json(self.log_path)
        log.extend({"table": t, "kind": k, "path": p, "batch": b, "seq": q} for t, k, p, b, q in rows)
        for table, kind, path, _ in changes:
            name = self._declared.get(table)
            if name is not None and kind == "replace":
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)

    def _fresh(self, table: str) -> str:
        return os.path.join(self.root, table, f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}")

    # -- reading ------------------------------------------------------------
    def paths(self, table: str) -> list[str]:
        """Folders that make up the table now: the last replacement plus later appends."""
        current: list[str] = []
        for c in self.commits():
            if c["table"] != table:
                continue
            if c["kind"] == "replace":
                current = [c["path"]]
            else:
                current.append(c["path"])
        return current

    def exists(self, table: str) -> bool:
        return bool(self.paths(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's current contents. With ``schema``, a table nobody has written yet is empty, not an error."""
        paths = self.paths(table)
        if not paths and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not paths:
            raise LookupError(f"table {table} has no committed data under {self.root}")
        return self.spark.read.parquet(*paths)

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the tables with committed data whose name starts with ``prefix``."""
        names = dict.fromkeys(c["table"] for c in self.commits() if c["table"].startswith(prefix))
        return [t for t in names if self.paths(t)]

    def batch_seen(self, batch: str, prefix: str) -> bool:
        """Whether any write of ``batch`` was committed to a table whose name starts with ``prefix``."""
        return any(c["batch"] == batch and c["table"].startswith(prefix) for c in self.commits())

    def replace_parts(self, df: DataFrame, part_col: str, prefix: str, batch: str | None = None) -> list[str]:
        """Write ``df`` split by ``part_col`` in one job, then switch table ``<prefix><part>`` of every part written.

        Parts absent from ``df`` keep their current contents. All switches are one commit.
        The rows of a part are brought together first, so that it becomes one file (or a few,
        if it is large) and not one from every task; ``df`` is computed once.
        """
        root = self._fresh(prefix.rstrip("/=") or "parts")
        df.hint("rebalance", part_col).write.partitionBy(part_col).mode("errorifexists").parquet(root)
        parts = [r[0] for r in self.spark.read.schema(df.schema).parquet(root).select(part_col).distinct().collect()]
        self._commit_many([(f"{prefix}{p}", "replace", os.path.join(root, f"{part_col}={p}"), batch) for p in parts])
        return parts

    def batch_done(self, table: str, batch: str) -> str | None:
        """Path written for ``batch`` in ``table``, if that write was committed."""
        found = None
        for c in self.commits():
            if c["table"] == table and c["batch"] == batch:
                found = c["path"]
        return found

    # -- writing ------------------------------------------------------------
    def adopt(self, table: str, path: str) -> None:
        """Make existing Parquet data at ``path`` the table's contents, without copying it."""
        self._commit(table, "replace", path, None)

    def adopt_missing(self, tables: dict[str, str]) -> None:
        """Adopt each ``table -> path`` the store does not hold yet, in one commit."""
        self._commit_many([(t, "replace", p, None) for t, p in tables.items() if not self.exists(t)])

    def replace(self, table: str, df: DataFrame, batch: str | None = None, files: int | None = None) -> str:
        """Write ``df`` to a new folder, then switch the table to it.

        ``df`` may read the table it replaces: the old folders stay untouched
        and readable until the commit.
        """
        path = self._fresh(table)
        write_parquet(df, path, "errorifexists", files)
        self._commit(table, "replace", path, batch)
        return path

    def replace_together(self, builds: list[tuple[str, Callable[[], DataFrame]]], batch: str | None = None) -> list[str]:
        """Build and write several tables at once, then switch them in the given order.

        Each build runs in its own thread, so their Spark jobs share the
        cluster; nothing becomes visible until every write has finished, and
        the commits follow the order of ``builds``.
        """
        if not builds:
            return []
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            futures = [pool.submit(self._write_fresh, table, build) for table, build in builds]
            paths = [f.result() for f in futures]
        self._commit_many([(table, "replace", path, batch) for (table, _), path in zip(builds, paths)])
        return paths

    def _write_fresh(self, table: str, build: Callable[[], DataFrame]) -> str:
        path = self._fresh(table)
        write_parquet(build(), path, "errorifexists")
        return path

    def append(self, table: str, df: DataFrame, batch: str, files: int | None = None) -> str:
        """Add ``df`` to the table once per ``batch``: a batch already committed is not written again."""
        done = self.batch_done(table, batch)
        if done:
            return done
        path = self._fresh(table)
        write_parquet(df, path, "errorifexists", files)
        self._commit(table, "append", path, batch)
        return path

    def compact(self, table: str, files: int | None = None) -> str:
        """Rewrite a table made of many appended folders into one fresh folder and switch to it.

        Readers see the old folders until the switch; batch ids of the
        appends stay recorded in the log, so a batch already loaded is still
        recognised after compaction.
        """
        return self.replace(table, self.read(table), files=files)

    def register(self, table: str, name: str | None = None) -> DataFrame:
        """Declare the catalog table ``name`` over the table's current single folder.

        Later replacements through this store move the declaration to the new
        folder when they commit, so the catalog table always shows the latest
        complete contents.
        """
        paths = self.paths(table)
        if len(paths) != 1:
            raise ValueError(f"{table} spans {len(paths)} folders; compact it before declaring it")
        declared = register_table(self.spark, name or table, paths[0])
        self._declared[table] = qualified_name(self.spark, name or table)
        return declared


def batch_identity(*frames: DataFrame, column: str = "source_file", arrival: str = "received_at") -> tuple[str, int | None]:
    """Identity of a batch and its latest arrival, in one job.

    The identity hashes the set of the batch's source files (so the same
    files give the same id however they are split); the latest arrival is in
    epoch microseconds, or None for an empty batch.
    """
    parts = [
        df.select(F.col(column).alias("f"), F.unix_micros(F.col(arrival)).alias("t")) for df in frames
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_file = rows.where(F.col("f").isNotNull()).groupBy("f").agg(F.max("t").alias("t"))
    row = per_file.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("f").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("f").cast("decimal(38,0)")).alias("h2"),
        F.max("t").alias("t"),
    ).first()
    return f"{row['n']}-{row['h1']}-{row['h2']}", row["t"]


def batch_id(*frames: DataFrame, column: str = "source_file") -> str:
    """Identity of a batch: a hash of the set of its source files, computed on the executors."""
    names = [df.select(F.col(column).alias(column), F.lit(None).cast("timestamp").alias("received_at")) for df in frames]
    return batch_identity(*names, column=column)[0]
