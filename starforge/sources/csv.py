"""Sales CSV files on Spark, bound by header name, with a quarantine for bad lines.

Files are read with Spark's splittable text reader (``\\n`` only, so a stray CR
inside a line never splits it). Each line keeps its physical line number,
rebuilt from the file split it came from without shuffling the lines. Fields are split with one regular
expression that honours double quotes, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.positions import with_file_positions

# Header names of the sales files, in the order of the output columns. Every reader
# below takes another list of the same form for files with other headers.
Header = list[tuple[str, str]]
SALES_HEADER: Header = [
    ("ID_NUMBER", "id_number"),
    ("BUYER_NAME", "buyer_name"),
    ("PRODUCT", "product_name"),
    ("UNIT_PRICE", "unit_price"),
    ("QUANTITY", "quantity"),
]

# One field per match, each led by a comma (one is put in front of the line, so
# no match is ever empty). Commas inside double quotes belong to the field, also
# where the quotes start within it; a quote that is never closed reaches the line's
# end. Possessive repeats keep the match from recursing on long fields.
_FIELD = r',((?:[^",]|"(?:[^"]|"")*+(?:"|$))*+)'
_QUOTED = r'^"(?:[^"]|"")*+"$'


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``source_file, line_no, line, source_path``: every physical line, numbered from 1 within its file."""
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("source_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        )
    )
    positioned = with_file_positions(raw)
    return positioned.select("source_file", (F.col("position") + 1).cast("int").alias("line_no"), "line", "source_path")


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Array of field texts: quotes around a whole field removed and ``""`` in it read as ``"``, empty fields NULL."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote_field)


def unquote_field(f: Column) -> Column:
    quoted = f.rlike(_QUOTED)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    v = F.when(quoted, inner).otherwise(f)
    return F.when(v != "", v)


def _file_key(lines: DataFrame) -> str:
    """Files are told apart by full path when the lines came from a file scan, else by name."""
    return "source_path" if "source_path" in lines.columns else "source_file"


def _headers(lines: DataFrame, header: Header) -> DataFrame:
    """One row per file: the cleaned header text and the position of each sales column (1-based, NULL if absent)."""
    key = _file_key(lines)
    head = lines.where(F.col("line_no") == 1).select(F.col(key).alias("__file"), F.col("clean").alias("header"))
    names = F.transform(split_fields(F.col("header")), F.upper)
    width = F.size(names).alias("width")
    cols = [F.array_position(names, F.lit(h.upper())).alias(f"pos_{c}") for h, c in header]
    positioned = head.select("__file", "header", width, *cols)
    return positioned.select(
        "__file",
        "header",
        "width",
        *[F.when(F.col(f"pos_{c}") > 0, F.col(f"pos_{c}").cast("int")).alias(f"pos_{c}") for _, c in header],
    )


def _bound(lines: DataFrame, header: Header) -> DataFrame:
    cleaned = lines.withColumn("clean", clean_line(F.col("line")))
    headers = _headers(cleaned, header)
    body = cleaned.where((F.col("line_no") > 1) & ~F.col("clean").rlike(r"^\s*$"))
    body = body.withColumn("__file", F.col(_file_key(lines)))
    return body.join(headers, "__file", "left").withColumn("fields", split_fields(F.col("clean")))


def _bind(fields: Column, header: Header) -> list[Column]:
    return [F.try_element_at(fields, F.col(f"pos_{c}")).alias(c) for _, c in header]


def scan_sales_lines(lines: DataFrame, header: Header = SALES_HEADER) -> DataFrame:
    """Header-bound text rows from ``source_file, line_no, line``, without validation.

    Every non-blank line after the header gives a row (a repeated header too);
    missing trailing fields are NULL and extra fields are ignored.
    """
    b = _bound(lines, header)
    return b.select("source_file", "line_no", *_bind(F.col("fields"), header))


def missing_header_columns(lines: DataFrame, header: Header = SALES_HEADER) -> DataFrame:
    """Files whose header lacks a sales column: ``source_file, missing`` (one row per file)."""
    headers = _headers(lines.where(F.col("line_no") == 1).withColumn("clean", clean_line(F.col("line"))), header)
    missing = F.concat_ws(",", *[F.when(F.col(f"pos_{c}").isNull(), F.lit(h)) for h, c in header])
    return headers.select(F.col("__file").alias("source_file"), missing.alias("missing")).where(F.col("missing") != "")


def ingest_sales_lines(lines: DataFrame, check_header: bool = True, header: Header = SALES_HEADER) -> tuple[DataFrame, DataFrame]:
    """Validated sales rows and the quarantined lines, from ``source_file, line_no, line``.

    A line is accepted when it has as many fields as its file's header line and is not a repeat of
    it; fields under names that ``header`` lacks are ignored. Others go to the quarantine with ``source_file, line_no, line,
    reason``. With ``check_header`` a file whose header lacks a sales column
    fails the load before any row is produced (a small job over header lines only).
    """
    if check_header:
        bad = missing_header_columns(lines, header).limit(1).collect()
        if bad:
            raise ValueError(f"sales file {bad[0]['source_file']} lacks header column(s) {bad[0]['missing']}")
    b = _bound(lines, header)
    n = F.size(F.col("fields"))
    reason = (
        F.when(F.col("clean") == F.col("header"), F.lit("repeated header"))
        .when(n < F.col("width"), F.concat(F.lit("too few fields: "), n.cast("string")))
        .when(n > F.col("width"), F.concat(F.lit("too many fields: "), n.cast("string")))
    )
    b = b.withColumn("reason", reason)
    accepted = b.where(F.col("reason").isNull()).select("source_file", "line_no", *_bind(F.col("fields"), header))
    quarantine = b.where(F.col("reason").isNotNull()).select("source_file", "line_no", F.col("line"), "reason")
    return accepted, quarantine


def read_sales_files(spark: SparkSession, paths: str | list[str], header: Header = SALES_HEADER) -> tuple[DataFrame, DataFrame]:
    """Read sales CSV files together: ``(rows, quarantine)`` as in :func:`ingest_sales_lines`."""
    return ingest_sales_lines(read_lines(spark, paths), header=header)
