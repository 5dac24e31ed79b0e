"""Approximate jobs within their stated error bounds, against exact counts of the same tables."""

import math
import os

import duckdb
import pytest

from starforge.plans import identity

SCALES = ["sf0.01", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def exact(d, sql):
    con = duckdb.connect()
    for t in ("stored_sales", "sales_rows", "report_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con.execute(sql).fetchall()


def within(est, true):
    return abs(est - true) <= 2 if true <= 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", SCALES)
def test_identity_clusters_match_union_find(spark, scale):
    d = folder(scale)
    rows = exact(d, """SELECT security_code, person.identification[1].number FROM report_records WHERE security_code IS NOT NULL""")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(raw):
        if raw is None:
            return None
        t = raw.strip(" \t\n\r\f\v")
        return (t.lstrip("0") or "0") if t.isascii() and t.isdigit() else None

    owner = {}
    for code, raw in rows:
        find(code)
        i = norm(raw)
        if i is None:
            continue
        if i in owner:
            a, b = find(owner[i]), find(code)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[i] = code
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r["security_code"]: (r["cluster"], r["size"]) for r in identity.customer_identity_clusters(spark, d).collect()}
    assert got == expected
