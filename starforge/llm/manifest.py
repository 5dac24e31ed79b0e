"""A Merkle manifest of a dataset: one root digest stands for all rows, and each row can be checked on its own.

Rows are leaves in order of their id within a group, such as a language. Runs
of eight nodes are hashed into one until a group has a single node, and the
groups' nodes likewise give the root. Leaves find their places without a sort:
ids are marked in bitmaps, kept as the 64-bit words that hold any, and a
directory holds the number of marks before each word. A leaf's place is that
number plus the marks before it in its own word. Places key slots of arrays
that tasks reduce, four levels at a time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import number_in_order, running_total
from starforge.session import materialize

#: Nodes hashed into one, and leaves below the node that a single task makes: four levels.
RUN, BLOCK = 8, 8**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Siblings of a node on each level up to the root, those to its left and those to its right.
ABOVE = "array<struct<left: string, right: string>>"


def row_digest(fields: Sequence[str]) -> Column:
    """Digest of a row's fields, each written as its length in bytes, a colon and its text, or ``-`` if NULL."""

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, fields)).cast("binary"), 256)


def leaves(docs: DataFrame, key: str, group: str, fields: Sequence[str]) -> DataFrame:
    """One leaf per group and id: ``grp, id, leaf``.

    A single row's leaf is its digest. If several rows share an id, the leaf is
    the digest of their number and the sums of their digests' four quarters, so that no order
    among them matters and none is gathered.
    """
    # NULL comes first in byte order, before all texts.
    rows = docs.select(F.coalesce(F.concat(F.lit("v"), F.col(group).cast("string")), F.lit("")).alias("grp"), F.col(key).cast("long").alias("id"), row_digest(fields).alias("leaf"))
    quarters = [F.sum(F.conv(F.substring("leaf", at, 16), 16, 10).cast("decimal(20,0)")).cast("string") for at in (1, 17, 33, 49)]
    n = F.count(F.lit(1))
    leaf = F.when(n == 1, F.min("leaf")).otherwise(F.sha2(F.concat_ws(",", n.cast("string"), *quarters).cast("binary"), 256))
    return rows.where(F.col("id").isNotNull()).groupBy("grp", "id").agg(leaf.alias("leaf"))


def _placed(entries: DataFrame) -> DataFrame:
    """``entries`` with ``place`` (from 0 within the group) and ``n``, the leaves of the group."""
    word = F.shiftright("id", 6).alias("word")
    mark, lower = F.expr("shiftleft(1L, cast(id & 63 AS int))"), F.expr("~shiftleft(-1L, cast(id & 63 AS int))")
    words = entries.groupBy(F.struct("grp", word).alias("at")).agg(F.bit_or(mark).alias("marks"))
    directory = materialize(running_total(words, "at", F.bit_count("marks"), out="before", inclusive=False).select("at", "marks", F.col("before").cast("long").alias("before")))
    groups = directory.groupBy("at.grp").agg(F.min("before").alias("first"), F.sum(F.bit_count("marks")).alias("n"))
    ranked = entries.withColumn("at", F.struct("grp", word)).join(directory, "at").join(groups, "grp")
    place = F.col("before") - F.col("first") + F.bit_count(F.col("marks").bitwiseAND(lower))
    return ranked.select("grp", "id", "leaf", place.alias("place"), "n")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: pa.Table, name: str, block: int) -> list[list[str]]:
    """The levels over a block's nodes: up to a single node if it is the whole group, else as many as a full block has."""
    slots = [""] * nodes.num_rows
    for place, node in zip(nodes["place"].to_pylist(), nodes[name].to_pylist()):
        slots[place % block] = node
    levels, whole = [slots], nodes["n"][0].as_py() <= block
    while len(levels[-1]) > 1 if whole else RUN ** (len(levels) - 1) < block:
        below = levels[-1]
        levels.append([digest("".join(below[at : at + RUN])) for at in range(0, len(below), RUN)])
    return levels


def _siblings(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        first = slot // RUN * RUN
        found.append(("".join(level[first:slot]), "".join(level[slot + 1 : first + RUN])))
        slot //= RUN
    return found


def _reducing(block: int):
    def reduce(nodes: pa.Table) -> pa.Table:
        """A block of nodes as one node."""
        place, n = nodes["place"][0].as_py() // block, -(-nodes["n"][0].as_py() // block)
        return pa.table({"grp": nodes["grp"][:1], "place": [place], "node": _levels(nodes, "node", block)[-1], "n": [n]})

    return reduce


def _handing_down(block: int):
    def hand_down(nodes: pa.Table, over: pa.Table) -> pa.Table:
        """Siblings up to the root for each node of a block, given those of the block's own node."""
        levels = _levels(nodes, "node", block)
        above = [(s["left"], s["right"]) for s in over["above"][0].as_py()]
        paths = [[dict(left=left, right=right) for left, right in _siblings(levels, p % block) + above] for p in nodes["place"].to_pylist()]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"grp": nodes["grp"], "place": nodes["place"], "above": pa.array(paths, kind)})

    return hand_down


def _blocks(nodes: DataFrame, block: int = 1) -> GroupedData:
    """``nodes`` grouped by the node over them that stands for ``block`` places."""
    return nodes.groupBy("grp", F.floor(F.col("place") / block).alias("block"))


def _rounds(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes`` (``grp, place, node, n``) and what they are reduced to, block by block, down to one node per group."""
    most = nodes.agg(F.max("n")).first()[0] or 0
    rounds = [nodes]
    while True:
        rounds.append(materialize(_blocks(rounds[-1], block).applyInArrow(_reducing(block), "grp string, place long, node string, n long")))
        most = -(-most // block)
        if most <= 1:
            return rounds


def _paths(rounds: list[DataFrame], above: DataFrame, block: int) -> DataFrame:
    """Siblings up to the root (``grp, place, above``) for the nodes of the first of ``rounds``, given those of the last."""
    for nodes in reversed(rounds[:-1]):
        above = _blocks(nodes, block).cogroup(_blocks(above)).applyInArrow(_handing_down(block), f"grp string, place long, above {ABOVE}")
    return above


def write_manifest(docs: DataFrame, path: str, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS, block: int = BLOCK) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    ``leaves`` holds one row per id of a group; ``blocks`` holds, for every ``block`` leaves (a power of
    eight), the siblings that lead from their node to the root. Rows without an id cannot be listed and have no
    leaf; see :func:`leaves` for repeated ids. Without rows both are empty.
    """
    spark = docs.sparkSession
    entries = materialize(leaves(docs, key, group, fields))
    _placed(entries).write.parquet(os.path.join(path, "leaves"))
    listed = spark.read.parquet(os.path.join(path, "leaves"))
    rounds = _rounds(listed.select("grp", "place", F.col("leaf").alias("node"), "n"), block)

    # The groups' nodes are the leaves of one more tree, in order of their groups.
    tops = number_in_order(rounds[-1].select("grp", "node"), "grp", out="rank").withColumn("place", F.col("rank") - 1)
    tops = materialize(tops.crossJoin(F.broadcast(tops.agg(F.count(F.lit(1)).alias("n")))))
    joined = _rounds(tops.select(F.lit("").alias("grp"), "place", "node", "n"), block)
    root = joined[-1].select("grp", "place", F.expr(f"cast(array() AS {ABOVE})").alias("above"))
    groups = tops.join(_paths(joined, root, block).select("place", "above"), "place").select("grp", F.lit(0).cast("long").alias("place"), "above")
    blocks = _paths(rounds[1:], groups, block) if len(rounds) > 2 else groups
    subroots = tops.select("grp", F.col("node").alias("subroot"))
    whole = F.broadcast(joined[-1].select(F.col("node").alias("root")))
    blocks.join(subroots, "grp").crossJoin(whole).write.parquet(os.path.join(path, "blocks"))


def _checking(block: int):
    def check(rows: pa.Table, over: pa.Table) -> pa.Table:
        """Proofs of a block's leaves, and the root that each presented leaf leads to."""
        levels = _levels(rows, "leaf", block)
        above = [(s["left"], s["right"]) for s in over["above"][0].as_py()]
        rest = "".join(left + right for left, right in above)
        ends: dict[str, str] = {}
        proofs, folded = [], []
        for place, node in zip(rows["place"].to_pylist(), rows["presented"].to_pylist()):
            siblings = _siblings(levels, place % block)
            proofs.append(digest("".join(left + right for left, right in siblings) + rest))
            if node is not None:
                for left, right in siblings:
                    node = digest(left + node + right)
                if node not in ends:  # rows that are as listed all meet in the block's node
                    end = node
                    for left, right in above:
                        end = digest(left + end + right)
                    ends[node] = end
                node = ends[node]
            folded.append(node)
        n = rows.num_rows
        return pa.table({
            "grp": rows["grp"], "id": rows["id"], "leaf": rows["leaf"], "subroot": [over["subroot"][0].as_py()] * n, "root": [over["root"][0].as_py()] * n,
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
        })

    return check


def check_rows(
    spark: SparkSession, path: str, presented: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS, block: int = BLOCK
) -> DataFrame:
    """Check ``presented`` rows against the manifest at ``path``: one row per leaf listed there.

    ``folded_root`` is what the presented row and the listed siblings give; it is NULL if no
    presented row has the leaf's id and group. ``verified`` says whether it is the root. ``proof_sha256``
    is the digest of all siblings on the way. Rows that are not listed are left out. The last four
    arguments are those the manifest was written with.
    """
    listed, blocks = (spark.read.parquet(os.path.join(path, name)) for name in ("leaves", "blocks"))
    shown = leaves(presented, key, group, fields).withColumnRenamed("leaf", "presented")
    rows = listed.join(shown, ["grp", "id"], "left")
    columns = "grp string, id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = _blocks(rows, block).cogroup(_blocks(blocks)).applyInArrow(_checking(block), columns)
    return checked.select(
        F.when(F.col("grp") != "", F.expr("substring(grp, 2)")).alias(group), F.col("id").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
