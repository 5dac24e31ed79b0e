"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

PROJECT_TABLES = [
    "sales_rows", "sales_csv_lines", "report_records", "report_xml",
    "stored_customers", "stored_products", "stored_sales",
]


def canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        return (2, f"{v:.9g}")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(canon(x) for x in v))
    return (5, str(v))


def canon_rows(rows) -> list:
    return sorted(tuple(canon(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list, list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def diff(spark_rows: list, ref_rows: list, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(ref_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows\nonly in spark: {only_a}\nonly in reference: {only_b}"
