"""Secret scans over versioned text with an incremental ledger of scanned content.

Every version of every path is addressed by the SHA-256 of its text. Only
content that the ledger has not seen under the present rules is scanned, once
however many paths and versions share it, and findings are joined back to all
of them. All work is built-in Spark expressions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir

#: kind, pattern, group whose length counts, least length. A match that is too short is dropped, not retried.
BASE_RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Well-known token formats besides the base rules.
MORE_RULES = (
    ("key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
RULES = BASE_RULES + MORE_RULES
#: Names the rules in the ledger; raise it whenever a rule changes.
RULES_VERSION = "1"
#: Matches whose positions are added up in one go; a text's blocks of them are then joined.
_BLOCK = 256


def _quick(text: Column) -> Column:
    """Whether any rule can match at all; one cheap pass that most texts end with."""
    return text.rlike(r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}|PRIVATE KEY|gh[pousr]_|xox[abprs]-|eyJ")


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as (start, order, end, kind), in code points.

    ``split`` leaves the text between the matches that ``regexp_extract_all``
    finds, so running lengths of both give every position.
    """
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), F.transform(found, F.char_length).alias("match"), F.transform(counted, F.char_length).alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["counted"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    # Each step copies the spans before it, so one pass over very many matches would take their number squared.
    def block(state: Column, b: Column) -> Column:
        moved = F.transform(b["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + state["at"]).alias("end"), s["kind"].alias("kind")))
        return F.struct((state["at"] + b["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def joined(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(every), F.lit(_BLOCK))
        return F.aggregate(F.transform(firsts, lambda i: F.aggregate(F.slice(every, i, F.lit(_BLOCK)), start, step)), start, block)["spans"]

    # A one-element array names the sizes, so that they are computed once.
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(sizes), joined), F.lit(0))).otherwise(start["spans"])


def find_secrets(text: Column) -> Column:
    """All secrets in ``text`` as an array of (start, rank, end, kind), by start and then rule; null for none."""
    parts = [_spans(text, i, *rule) for i, rule in enumerate(RULES)]
    return F.when(_quick(text), F.array_sort(F.concat(*parts)))


def scan_versions(versions: DataFrame, text: str, ledger: str | None = None, version: str = RULES_VERSION) -> DataFrame:
    """``versions`` with ``spans`` in place of ``text``: the secrets in each row's text.

    ``ledger`` is a folder that holds earlier findings by content and rules; it
    is made when missing. Each run adds all it scanned, clean content too, so the next run over a
    grown history reads only new content. Without one the run keeps a ledger of
    its own in the checkpoint folder. A null text counts as empty; repeated
    rows stay repeated; an existing ``spans`` column is replaced.
    """
    spark = versions.sparkSession
    ledger = ledger or os.path.join(checkpoint_dir(spark), f"secrets-{uuid.uuid4().hex}")
    schema = "blob binary, rules string, spans array<struct<start:int,rank:int,end:int,kind:string>>"
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.unhex(F.sha2(content.cast("binary"), 256))
    # An empty append makes a missing ledger readable and leaves others as they are.
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)

    def entries() -> DataFrame:
        return spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)

    blobs = versions.select(blob.alias("blob"), content.alias("content"))
    unseen = blobs.join(entries().select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    unseen.select("blob", F.lit(version).alias("rules"), F.coalesce(find_secrets(F.col("content")), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")).alias("spans")).write.mode("append").parquet(ledger)
    # Two runs at once may both scan a blob; one entry of it is enough.
    findings = entries().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    rows = versions.withColumn("spans", blob).drop(text) if text != "spans" else versions.withColumn("spans", blob)
    found = findings.select(F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    return rows.join(found, F.col("spans") == F.col("__blob"), "left").withColumn("spans", F.coalesce("__spans", F.array().cast(found.schema["__spans"].dataType))).drop("__blob", "__spans")
