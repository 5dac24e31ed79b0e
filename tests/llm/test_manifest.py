"""The Merkle manifest against a tree built in one list, on documents made up for the tests."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starforge.llm.manifest import check_rows, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, place int, grp int"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, place):
    out = []
    for level in tree[:-1]:
        first = place // 8 * 8
        out += level[first:place] + level[place + 1 : first + 8]
        place //= 8
    return out


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf(r) for r in groups[g]]) for g in names]
    top = levels([t[-1][0] for t in trees])
    return {
        r[0]: (trees[g][0][i], trees[g][-1][0], top[-1][0], h(*siblings(trees[g], i), *siblings(top, g)))
        for g, name in enumerate(names) for i, r in enumerate(groups[name])
    }


def documents(n):
    ids = [i * i * 7919 - 5_000_000 for i in range(n)]
    langs = ["en", "en", "en", "en", "ñ", None, "z", ""]
    rows = [(k, None if i % 9 == 0 else "s", langs[i % 8] if i % 40 else f"rare{i}", i, [None, "", "Ünï"][i % 3], "x", 1, 2) for i, k in enumerate(ids)]
    return rows


@pytest.mark.parametrize("block", [8**4, 8])
def test_equals_a_tree_in_one_list(spark, scratch_dir, block):
    """Also with blocks so small that groups need several rounds."""
    rows = documents(700)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    path = os.path.join(scratch_dir, "manifest")
    write_manifest(docs, path, block=block)
    found = {r["doc_id"]: r for r in check_rows(spark, path, docs, block=block).collect()}
    want = expected(rows)
    assert {k: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for k, r in found.items()} == want
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found.values())
    assert {k: r["lang"] for k, r in found.items()} == {r[0]: r[2] for r in rows}


def test_changed_missing_and_unlisted_rows(spark, scratch_dir):
    docs = spark.createDataFrame(documents(50), SCHEMA)
    path = os.path.join(scratch_dir, "manifest")
    write_manifest(docs, path)
    ids = [r[0] for r in documents(50)]
    shown = docs.where(F.col("doc_id") != ids[3]).withColumn("n_chars", F.when(F.col("doc_id") == ids[4], -1).otherwise(F.col("n_chars")))
    shown = shown.unionByName(docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")))
    found = {r["doc_id"]: r for r in check_rows(spark, path, shown).collect()}
    assert set(found) == set(ids)
    assert [k for k in ids if not found[k]["verified"]] == ids[3:5]
    assert found[ids[3]]["folded_root"] is None and found[ids[4]]["folded_root"] is not None


def test_repeated_ids_share_a_leaf_whatever_their_order(spark, scratch_dir):
    rows = [(1, "s", "en", 1, "a", "", 0, 0), (1, "s", "en", 1, "b", "", 0, 0), (1, "s", "en", 1, "b", "", 0, 0), (None, "s", "en", 1, "c", "", 0, 0), (2, "s", "en", 1, "d", "", 0, 0)]
    paths = [os.path.join(scratch_dir, str(i)) for i in range(2)]
    write_manifest(spark.createDataFrame(rows, SCHEMA), paths[0])
    write_manifest(spark.createDataFrame(rows[::-1], SCHEMA), paths[1])
    a, b = (sorted(map(tuple, check_rows(spark, p, spark.createDataFrame(rows, SCHEMA)).collect()), key=str) for p in paths)
    assert a == b and len(a) == 2 and all(r[-1] for r in a)
    fewer = {r["doc_id"]: r["verified"] for r in check_rows(spark, paths[0], spark.createDataFrame(rows[1:], SCHEMA)).collect()}
    assert fewer == {1: False, 2: True}


def test_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(scratch_dir, "manifest")
    write_manifest(docs, path)
    assert check_rows(spark, path, docs).collect() == []
