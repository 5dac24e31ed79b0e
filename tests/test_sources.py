"""XML and CSV readers on small invented files, broken records and lines included."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.sources.csv import ingest_sales_lines, read_lines, scan_sales_lines, split_fields
from starforge.sources.elements import read_elements
from starforge.sources.xml import ingest_customers, read_record_texts, scan_records

# Invented credit reports: a repeated child, an absent attribute, a truncated record, entities.
RECORDS = [
    '<Informe codSeguridad="007" fechaConsulta="2026-01-01T00:00:00"><NaturalNacional nombres="ANA &amp; BEA" primerApellido="RUIZ">'
    '<Identificacion ciudad="X" departamento="D" numero="00123"/><Identificacion ciudad="Y" numero="9"/>'
    '<Edad max="40" min="30"> 35 </Edad></NaturalNacional></Informe>',
    '<Informe codSeguridad="8"><NaturalNacional nombres="TRUNC',
    '<Informe respuesta="13"><NaturalNacional segundoApellido=""><Identificacion numero="12A"/><Edad>abc</Edad></NaturalNacional></Informe>',
    '<Informe codSeguridad="9"/>',
]


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_xml_files_keep_positions_and_isolate_bad_records(spark, scratch_dir):
    body = '<?xml version="1.0" encoding="UTF-8"?>\n<Cliente>\n' + "\n".join(RECORDS) + "\n</Cliente>\n"
    write(os.path.join(scratch_dir, "a.xml"), body)
    write(os.path.join(scratch_dir, "b.xml"), '<Cliente>\n' + RECORDS[3] + "\n</Cliente>")
    texts = read_record_texts(spark, scratch_dir)
    assert sorted((r["source_file"], r["record_no"]) for r in texts.collect()) == [("a.xml", i) for i in range(1, 5)] + [("b.xml", 1)]
    scanned = {(r["source_file"], r["record_no"]): r for r in scan_records(spark, scratch_dir).collect()}
    assert set(scanned) == {("a.xml", 1), ("a.xml", 3), ("a.xml", 4), ("b.xml", 1)}
    assert scanned[("a.xml", 1)]["security_code"] == "007" and scanned[("a.xml", 3)]["security_code"] is None
    customers, quarantine = ingest_customers(spark, scratch_dir)
    rows = {(r["source_file"], r["record_no"]): r for r in customers.collect()}
    first = rows[("a.xml", 1)]
    assert (first["given_name"], first["second_surname"], first["city"], first["id_number"], first["age"]) == ("ANA & BEA", "", "X", "123", 35)
    third = rows[("a.xml", 3)]
    assert (third["security_code"], third["second_surname"], third["id_number"], third["age"]) == ("", "", None, None)
    empty = rows[("a.xml", 4)]
    assert empty["given_name"] is None and empty["city"] is None
    assert [(r["source_file"], r["record_no"]) for r in quarantine.collect()] == [("a.xml", 2)]


def test_records_are_told_from_elements_with_longer_names(spark, scratch_dir):
    records = [
        '<Informe codSeguridad="1"><InformeX a="1"/><InformeDetalle>x</InformeDetalle></Informe>',
        '<Informe\n codSeguridad="2"/>',
        '<Informe codSeguridad="3"/>',
        '<Informe codSeguridad="4"><Edad>1</Edad>',
        '<Informe codSeguridad="5"><InformeX/></Informe >',
        "<Informe></Informe>",
        '<Informe codSeguridad="7">',
    ]
    write(os.path.join(scratch_dir, "a.xml"), "<InformesTodos>\n" + "\n".join(records * 40) + "\n</InformesTodos>\n")
    write(os.path.join(scratch_dir, "b.xml"), "".join(records))
    write(os.path.join(scratch_dir, "none.xml"), "<InformesTodos/>")
    for size in ("700", "1000000"):  # also when a file is read in many splits
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = {(r["source_file"], r["record_no"]): r["xml"] for r in read_record_texts(spark, scratch_dir).collect()}
            codes = {(r["source_file"], r["record_no"]): r["security_code"] for r in scan_records(spark, scratch_dir).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert found == {("a.xml", i + 1): t for i, t in enumerate(records * 40)} | {("b.xml", i + 1): t for i, t in enumerate(records)}
        # The fourth and the last record never end.
        assert codes == {k: {5: None}.get((k[1] - 1) % 7, str((k[1] - 1) % 7 + 1)) for k in found if (k[1] - 1) % 7 not in (3, 6)}


def test_strict_ingest_names_the_field(spark, scratch_dir):
    write(os.path.join(scratch_dir, "c.xml"), "<Cliente>\n" + RECORDS[2] + "\n</Cliente>")
    customers, _ = ingest_customers(spark, scratch_dir, strict=True)
    with pytest.raises(Exception, match="numero"):
        customers.collect()


def test_elements_are_read_at_any_depth_and_junk_is_malformed(spark):
    texts = {
        '<a><b><c x="1">4<!-- note -->5</c></b><c x="2">6</c></a>': ["1", "45", None],
        "<a><c/></a>": ["", "", None],
        "<a><d y=' &lt;&#233; '/></a>": [None, None, " <é "],
        "<a/>junk": None,
        "<a/><b/>": None,
        "<a></b></a>": None,
        "<a": None,
        "": None,
    }
    fields = {"x": ("c", "x"), "text": ("c", None), "y": ("d", "y")}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "xml string").select("xml", read_elements(F.col("xml"), fields).alias("r"))
    found = {r.xml: r.r and list(r.r) for r in df.collect()}
    assert found == {**texts, None: None}


def test_fields_with_quotes_anywhere(spark):
    lines = {
        'ab "c,d" e,2': ['ab "c,d" e', "2"],
        '1,"never, closed': ["1", '"never, closed'],
        '"a ""b"", c",,"" ': ['a "b", c', None, '"" '],
        '"a" b "c",1': ['"a" b "c"', "1"],
        f'"{"x," * 100_000}",1': ["x," * 100_000, "1"],
    }
    df = spark.createDataFrame([(t,) for t in lines], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r.line: r.fields for r in df.collect()} == lines


def test_other_headers_are_bound_by_a_given_map(spark):
    # Invented file with other column names.
    rows = [("f.csv", 1, "Cedula,Total"), ("f.csv", 2, "7,1.5"), ("f.csv", 3, "8")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    accepted, bad = ingest_sales_lines(df, header=[("TOTAL", "total"), ("CEDULA", "id_number")])
    assert [tuple(r) for r in accepted.collect()] == [("f.csv", 2, "1.5", "7")]
    assert [r.reason for r in bad.collect()] == ["too few fields: 1"]


# Invented sales lines: BOM, CR endings, quoted commas and quotes, a leading empty field,
# short and long lines, a repeated header and a blank line.
CSV = "﻿quantity,Product,ID_NUMBER,buyer_name,UNIT_PRICE\r\n" + "\n".join([
    '2,Silla,123,"Ruiz, Ana",10\r',
    ',"Mesa ""grande""",,Bea,20',
    "1,Lampara,5",
    "",
    "quantity,Product,ID_NUMBER,buyer_name,UNIT_PRICE\r",
    "1,a,b,c,d,e",
]) + "\n"


def lines(spark, scratch_dir):
    write(os.path.join(scratch_dir, "s.csv"), CSV)
    return read_lines(spark, scratch_dir)


def test_csv_scan_binds_by_header(spark, scratch_dir):
    got = {r["line_no"]: tuple(r)[2:] for r in scan_sales_lines(lines(spark, scratch_dir)).collect()}
    assert got[2] == ("123", "Ruiz, Ana", "Silla", "10", "2")
    assert got[3] == (None, "Bea", 'Mesa "grande"', "20", None)
    assert got[4] == ("5", None, "Lampara", None, "1")
    assert 5 not in got and got[7] == ("b", "c", "a", "d", "1")
    assert got[6] == ("ID_NUMBER", "buyer_name", "Product", "UNIT_PRICE", "quantity")


def test_csv_ingest_quarantines(spark, scratch_dir):
    accepted, quarantine = ingest_sales_lines(lines(spark, scratch_dir))
    assert sorted(r["line_no"] for r in accepted.collect()) == [2, 3]
    reasons = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {4: "too few fields: 3", 6: "repeated header", 7: "too many fields: 6"}


def test_csv_header_missing_column_fails(spark, scratch_dir):
    write(os.path.join(scratch_dir, "bad.csv"), "ID_NUMBER,PRODUCT,UNIT_PRICE,QUANTITY\n1,a,2,3\n")
    with pytest.raises(ValueError, match="BUYER_NAME"):
        ingest_sales_lines(read_lines(spark, scratch_dir))


def test_positions_survive_many_file_splits(spark, scratch_dir):
    # Invented files large enough to be cut into many splits by a tiny split size.
    for f in range(3):
        write(os.path.join(scratch_dir, f"f{f}.csv"), "ID_NUMBER,BUYER_NAME,PRODUCT,UNIT_PRICE,QUANTITY\n" +
              "".join(f"{f}{i},name {i},prod {i % 7},{i},1\n" for i in range(3000)))
    xml_dir = os.path.join(scratch_dir, "xml")
    os.makedirs(xml_dir)
    write(os.path.join(xml_dir, "r.xml"), "<Cliente>\n" + "\n".join(f'<Informe codSeguridad="{i}"/>' for i in range(2000)) + "\n</Cliente>\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines_df = read_lines(spark, [os.path.join(scratch_dir, f"f{f}.csv") for f in range(3)])
        assert lines_df.rdd.getNumPartitions() > 10
        got = {(r["source_file"], r["line_no"]): r["line"] for r in lines_df.collect()}
        assert len(got) == 3 * 3001
        assert all(got[(f"f{f}.csv", i + 2)].startswith(f"{f}{i},") for f in range(3) for i in range(3000))
        records = {r["record_no"]: r["security_code"] for r in scan_records(spark, xml_dir).collect()}
        assert records == {i + 1: str(i) for i in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_same_file_name_in_two_folders_numbered_apart(spark, scratch_dir):
    for sub in ("x", "y"):
        os.makedirs(os.path.join(scratch_dir, sub))
        write(os.path.join(scratch_dir, sub, "same.csv"), "ID_NUMBER,BUYER_NAME,PRODUCT,UNIT_PRICE,QUANTITY\n1,a,b,2,3\n")
    got = sorted(r["line_no"] for r in read_lines(spark, [os.path.join(scratch_dir, s) for s in ("x", "y")]).collect())
    assert got == [1, 1, 2, 2]


def test_same_file_name_keeps_its_own_header(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "x"))
    os.makedirs(os.path.join(scratch_dir, "y"))
    write(os.path.join(scratch_dir, "x", "same.csv"), "ID_NUMBER,BUYER_NAME,PRODUCT,UNIT_PRICE,QUANTITY\n1,a,b,2,3\n")
    write(os.path.join(scratch_dir, "y", "same.csv"), "QUANTITY,UNIT_PRICE,PRODUCT,BUYER_NAME,ID_NUMBER\n3,2,b,a,1\n")
    rows = scan_sales_lines(read_lines(spark, [os.path.join(scratch_dir, s) for s in ("x", "y")])).collect()
    assert [tuple(r)[2:] for r in rows] == [("1", "a", "b", "2", "3")] * 2


def test_strict_ingest_fails_on_a_malformed_record(spark, scratch_dir):
    # The second record is deliberately truncated for the test.
    write(os.path.join(scratch_dir, "d.xml"), "<Cliente>\n" + RECORDS[0] + "\n" + RECORDS[1] + "\n</Cliente>")
    customers, _ = ingest_customers(spark, scratch_dir, strict=True)
    with pytest.raises(Exception):
        customers.collect()
    lenient, quarantine = ingest_customers(spark, scratch_dir)
    assert lenient.count() == 1 and quarantine.count() == 1


def test_csv_with_other_names_and_more_columns(spark, scratch_dir):
    """A file may hold columns that nobody asked for; its own header tells how many fields a line has."""
    from starforge.sources.csv import read_sales_files

    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8") as out:
        out.write("Cantidad,Nota,CLIENTE\n2,x,7\n3,8\n")
    read, bad = read_sales_files(spark, f"{scratch_dir}/a.csv", [("CLIENTE", "id_number"), ("CANTIDAD", "quantity")])
    assert [tuple(r) for r in read.collect()] == [("a.csv", 2, "7", "2")]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "too few fields: 2")]
