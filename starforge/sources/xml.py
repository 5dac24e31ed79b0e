"""Credit-report XML files on Spark.

Files are cut at the record's end tag by Spark's splittable text reader, then at
start tags, which records without an end tag need; the record's position in its
file is rebuilt from the file split it came from, so big files are read in
parallel and their contents are never shuffled.

What is read from a record is a map from columns to elements and attributes
(see :mod:`starforge.sources.elements`). A malformed record only sets itself
aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import normalize_id, parse_integer
from starforge.sources.elements import Fields, read_elements

#: The record element's own attributes.
RECORD_FIELDS: Fields = {
    "security_code": ("Informe", "codSeguridad"),
    "consulted_at": ("Informe", "fechaConsulta"),
    "typed_id": ("Informe", "identificacionDigitada"),
    "typed_surname": ("Informe", "apellidoDigitado"),
    "response_code": ("Informe", "respuesta"),
    "id_type": ("Informe", "tipoIdDigitado"),
}
#: A flat customer row, in the project's field order.
CUSTOMER_FIELDS: Fields = {
    "security_code": ("Informe", "codSeguridad"),
    "given_name": ("NaturalNacional", "nombres"),
    "first_surname": ("NaturalNacional", "primerApellido"),
    "second_surname": ("NaturalNacional", "segundoApellido"),
    "city": ("Identificacion", "ciudad"),
    "state": ("Identificacion", "departamento"),
    "id_number": ("Identificacion", "numero"),
    "age": ("Edad", None),
}


def well_formed(df: DataFrame, fields: Fields, out: str = "r", absent: str | None = "") -> DataFrame:
    """Only the rows whose ``xml`` is well formed, with ``out`` the fields read from it.

    Rows are kept by exploding a zero- or one-element array rather than by a
    filter on the parsed value: a filter would be pushed below earlier
    projections and parse every record a second time.
    """
    parsed = df.withColumn("__read", read_elements(F.col("xml"), fields, absent))
    return parsed.select("*", F.explode(F.filter(F.array("__read"), lambda r: r.isNotNull())).alias(out)).drop("__read")


def flatten_records(spark: SparkSession, paths: str | list[str], row_tag: str, fields: Fields) -> tuple[DataFrame, DataFrame]:
    """Rows with the texts in ``fields`` of every ``row_tag`` record, and the malformed records set aside.

    An absent element gives NULL; an absent attribute or text of a present
    element gives ``''``. The quarantine holds ``source_file, record_no, xml``.
    """
    texts = read_record_texts(spark, paths, row_tag)
    rows = well_formed(texts, fields).select("source_file", "record_no", *[F.col(f"r.{name}") for name in fields])
    return rows, malformed(texts).select("source_file", "record_no", "xml")


def malformed(df: DataFrame) -> DataFrame:
    """Only the rows whose ``xml`` is not well formed."""
    parsed = df.withColumn("__read", read_elements(F.col("xml"), {"any": ("Informe", None)}))
    return parsed.select("*", F.explode(F.filter(F.array(F.col("__read").isNull()), lambda bad: bad)).alias("__bad")).drop("__read", "__bad")


def read_record_texts(spark: SparkSession, paths: str | list[str], row_tag: str = "Informe") -> DataFrame:
    """Split XML files into one text per ``row_tag`` record: ``source_file, record_no, xml``.

    ``record_no`` counts every record of the file from 1, malformed ones
    included, so a broken record never shifts or hides its neighbours.
    """
    start, end = f"<{row_tag}", f"</{row_tag}>"
    pieces = (
        spark.read.option("lineSep", end)
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("source_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("piece"),
            # Records without an end tag of their own share a piece with the next one. Longer names are other elements.
            F.expr(rf"slice(split(value, r'<{row_tag}(?=[\s/>])'), 2, length(value))").alias("bodies"),
        )
    )
    numbered = pieces.select("source_path", "source_file", "block", "piece", F.size("bodies").alias("n"), F.posexplode("bodies").alias("i", "body"))
    numbered = numbered.withColumn("seq", F.monotonically_increasing_id()).join(F.broadcast(_record_offsets(pieces)), ["source_path", "block"])
    closed = (F.col("i") == F.col("n") - 1) & (F.col("piece") != F.col("last_piece"))
    # What follows a file's last end tag also carries the root's closing tag.
    rest = F.when(F.col("piece") == F.col("last_piece"), F.regexp_replace("body", rf"\s*</(?!{row_tag}>)[^<>]*>\s*$", "")).otherwise(F.col("body"))
    xml = F.when(closed, F.concat(F.lit(start), "body", F.lit(end))).otherwise(F.concat(F.lit(start), F.regexp_replace(rest, r"\s+$", "")))
    return numbered.select("source_file", (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("int").alias("record_no"), xml.alias("xml"))


def _record_offsets(pieces: DataFrame) -> DataFrame:
    """For each file split: records in earlier splits of its file, its first record's ``seq``, and its file's last piece.

    One small row per split. A task numbers the records of its splits one after the other.
    """
    splits = pieces.groupBy("source_path", "block").agg(
        F.min("piece").alias("first_piece"), F.max("piece").alias("end_piece"), F.sum(F.size("bodies")).alias("records")
    )
    task = F.shiftright("first_piece", 33)
    in_task = Window.partitionBy(task).orderBy("first_piece").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("source_path").orderBy("block")
    return splits.select(
        "source_path",
        "block",
        F.coalesce(F.sum("records").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        (F.shiftleft(task, 33) + F.coalesce(F.sum("records").over(in_task), F.lit(0))).alias("first_seq"),
        F.last("end_piece").over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_piece"),
    )


def scan_records(spark: SparkSession, paths: str | list[str], fields: Fields = RECORD_FIELDS) -> DataFrame:
    """One row per well-formed record with the texts in ``fields`` (absent ones NULL)."""
    parsed = well_formed(read_record_texts(spark, paths), fields, absent=None)
    return parsed.select("source_file", "record_no", *[F.col(f"r.{name}") for name in fields])


def _strict(value: Column, raw: Column, field: str) -> Column:
    """``value``, or a job failure naming ``field`` when ``raw`` is set but could not be read."""
    bad = raw.isNotNull() & (raw != "") & value.isNull()
    message = F.concat(
        F.lit(f"unreadable {field} in "), F.col("source_file"), F.lit(" record "), F.col("record_no").cast("string"),
        F.lit(": "), raw,
    )
    return F.when(bad, F.raise_error(message)).otherwise(value)


def ingest_customers(spark: SparkSession, paths: str | list[str], strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read XML files into flat customer rows, and the malformed records set aside.

    ID numbers lose leading zeros and must be all digits; ages must be whole
    numbers within 64 bits; anything else becomes NULL. Returns ``(customers,
    quarantine)``; the quarantine holds ``source_file, record_no, xml`` of every
    record that is not well formed. With ``strict`` the job fails instead: on
    the first malformed record, or on the first ID number or age that cannot be
    read, naming the field.
    """
    texts = read_record_texts(spark, paths)
    if strict:
        message = F.concat(F.lit("malformed record "), F.col("record_no").cast("string"), F.lit(" in "), F.col("source_file"))
        read = read_elements(F.col("xml"), CUSTOMER_FIELDS)
        parsed = texts.withColumn("r", read).withColumn("r", F.when(F.col("r").isNull(), F.raise_error(message)).otherwise(F.col("r")))
    else:
        parsed = well_formed(texts, CUSTOMER_FIELDS)
    typed = {"id_number": normalize_id(F.col("r.id_number")), "age": parse_integer(F.col("r.age"))}
    if strict:
        typed = {name: _strict(value, F.col(f"r.{name}"), "numero" if name == "id_number" else "Edad") for name, value in typed.items()}
    customers = parsed.select("source_file", "record_no", *[typed.get(name, F.col(f"r.{name}")).alias(name) for name in CUSTOMER_FIELDS])
    return customers, malformed(texts).select("source_file", "record_no", "xml")
