"""Classes of near-duplicate documents by DartMinHash signatures and banded joining.

Documents are near duplicates when their sets of five-word shingles have a
Jaccard similarity of 0.8 or more, and a class is everything linked by such
pairs. The steps are:

1. Equal texts become one node, so a text copied a million times is one row.
2. Each node gets a signature, cut into bands. Nodes that share a band meet.
3. In a band's group, members are paired with a leader and not with each
   other, so pairs grow with the number of members. The leader is the member
   with the most company over all bands: the text that the others were made
   from, where there is one.
4. Pairs are checked on the whole texts. The likeliest partner of each node goes
   first; of the other pairs only those between different classes need a check.
5. Members that met and are still in different classes are all compared with each
   other, a block against a block: first by signature, and what may be similar by
   whole sets of shingles. So no link depends on the choice of a leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.dart_minhash import dart_signatures
from starforge.llm.texts import mix, shingles, slices, span_hashes, text_bytes, words
from starforge.session import materialize

WORDS, SIMILARITY = 5, 0.8
#: Texts with similarity 0.8 share none of 25 bands of 5 with probability 5e-5.
BANDS, ROWS = 25, 5
#: Words of 64 bits in the map of nodes that have a candidate partner: a few MB at any number of documents.
MAP_WORDS = 1 << 18
#: A pair of similarity 0.8 has a lower estimate from the signature with probability 1e-5.
LEAST_ESTIMATE = 0.62
#: Members are compared in blocks of so much weight: a unit for each shingle and ``TEXT_WEIGHT`` for each text.
BLOCK_WEIGHT, TEXT_WEIGHT = 400_000, 400


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, ends, owner = words(data, offsets)
    return shingles(span_hashes(data, starts, ends), owner, WORDS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and a byte per coordinate for each text; texts without words get none."""
    for part in slices(batches, "text"):
        owner, found = _shingles(part.column("text"))
        made = dart_signatures(owner, found, np.ones(len(found)), part.num_rows, BANDS * ROWS)
        keys = np.zeros((part.num_rows, BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys + made[:, row::ROWS], row)
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64), ROWS).view(np.int64)
        some = made.any(axis=1)
        bands = pa.array([k if s else [] for k, s in zip(keys, some)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([part.column("node"), bands, pa.array([m.tobytes() for m in (made & np.uint64(255)).astype(np.uint8)])], ["node", "bands", "signature"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sa", "sb"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((a == b).mean(axis=1))], ["a", "b", "estimate"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts have the similarity asked for, by their whole sets of shingles."""
    for part in slices(batches, "ta", rows=256):
        (oa, a), (ob, b) = _shingles(part.column("ta")), _shingles(part.column("tb"))
        owner, value = np.r_[oa, ob], np.r_[a, b]
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        shared = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (value[1:] == value[:-1])], minlength=part.num_rows)
        union = np.bincount(owner, minlength=part.num_rows) - shared
        yield part.select(["a", "b"]).filter(pa.array(shared >= SIMILARITY * np.maximum(union, 1)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles as bytes."""
    for part in slices(batches, "text"):
        owner, found = _shingles(part.column("text"))
        cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
        yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["node", "shingles"])


def _apart(table: pa.Table) -> np.ndarray:
    """Which two rows are in different classes."""
    codes = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[:, None] != codes


def _promising(table: pa.Table) -> pa.Table:
    """The members whose signature is like that of a member of another class."""
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1).T
    same = np.zeros((table.num_rows, table.num_rows), np.uint8)
    for coordinate in signatures:
        same += coordinate[:, None] == coordinate
    found = (same >= LEAST_ESTIMATE * len(signatures)) & _apart(table)
    return table.select(["leader", "node"]).filter(pa.array(found.any(axis=1)))


def _joined(table: pa.Table) -> pa.Table:
    """Links that join all similar members of different classes: no more links than members."""
    rows, sets = table.num_rows, table.column("shingles").to_pylist()
    sizes = np.array([len(s) // 8 for s in sets])
    _, column, times = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(rows), sizes)[times[column] > 1]
    column = (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((rows, rows), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((rows, int(column[b - 1]) - first + 1), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    similar = (shared >= SIMILARITY * (sizes[:, None] + sizes - shared.astype(np.float64))) & _apart(table)
    links, new = [], similar.any(axis=1)
    for start in np.flatnonzero(new):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            for other in np.flatnonzero(similar[at] & new):
                new[other] = False
                reached.append(other)
                links.append((at, other))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    node = table.column("node").combine_chunks()
    return pa.table({"a": node.take(pa.array(a)), "b": node.take(pa.array(b))})


def _node(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all ends of ``edges`` (``a, b``): the smallest node that links lead to.

    Each round a node takes the smallest label around it and then that label's
    own label, so that long chains shrink by half; rounds end when no label
    changes.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        offered = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        stepped = labels.join(offered, "node").select("node", F.col("label").alias("before"), F.least("label", "offer").alias("label"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = materialize(stepped.join(hop, "label", "left").select("node", "before", F.least("label", "hop").alias("label")))
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("before")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def merge_classes(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (``node, component``) with the classes joined that ``links`` lead between.

    Only links from class to class are followed, however many led to the classes.
    """
    at = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"c{end}"))
    between = links.select("a", "b").join(at("a"), "a", "left").join(at("b"), "b", "left").select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b"))
    joined = components(between.where("a != b").distinct())
    known = found.union(joined.select("node", "node")).distinct()
    over = joined.select(F.col("node").alias("component"), F.col("component").alias("over"))
    return materialize(known.join(over, "component", "left").select("node", F.coalesce("over", "component").alias("component")))


def _meetings(signed: DataFrame) -> DataFrame:
    """``node, n, leader``: a row for each band that a node shares with others, ``n`` nodes in all; the leader has the most company."""
    met = signed.select("node", F.explode("bands").alias("band"))
    company = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(met.join(company, "band"))
    busy = shared.groupBy("node").agg(F.sum("n").alias("company"))
    leaders = shared.join(busy, "node").groupBy("band").agg(F.max(F.struct("company", "node"))["node"].alias("leader"))
    return shared.join(leaders, "band").select("node", "n", "leader")


def _candidates(signed: DataFrame, meetings: DataFrame) -> DataFrame:
    """``a, b, estimate``: each pair of a band's member and its leader once."""
    pairs = meetings.where("node != leader")
    pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    side = lambda end: signed.select(F.col("node").alias(end), F.col("signature").alias(f"s{end}"))
    estimated = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInArrow(_estimate, "a binary, b binary, estimate double")
    return estimated.where(F.col("estimate") >= LEAST_ESTIMATE)


def _jobs(members: DataFrame) -> DataFrame:
    """``leader, node, component, job``: any two ``members`` (these columns and ``weight``) of one leader and different classes share a job.

    A job has two blocks of a leader's members. A class too large for one block
    has blocks of its own, which are not compared with each other; all other
    classes are mixed.
    """
    classes = members.groupBy("leader", "component").agg(F.sum("weight").alias("weight"))
    classes = classes.withColumn("part", F.when(F.col("weight") > BLOCK_WEIGHT, F.col("component")).otherwise(F.lit(b"")))
    parts = classes.groupBy("leader", "part").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"), F.count(F.lit(1)).alias("classes"))
    numbered = F.transform(F.sequence(F.lit(1).cast("long"), F.col("blocks")), lambda i: F.struct(F.col("part"), i.alias("block")))
    blocks = parts.groupBy("leader").agg(F.flatten(F.collect_list(numbered)).alias("all"), F.sum("classes").alias("classes")).where("classes > 1")
    two = blocks.select("leader", "all", F.explode("all").alias("x")).select("leader", "x", F.size("all").alias("size"), F.explode("all").alias("y"))
    two = two.where("size = 1 or (x < y and (x.part != y.part or x.part = X''))").withColumn("job", F.xxhash64("leader", "x", "y"))
    wanted = two.select("leader", "job", F.explode(F.array_distinct(F.array("x", "y"))).alias("at")).select("leader", "job", "at.*")
    placed = members.join(classes.join(parts.drop("classes"), ["leader", "part"]).drop("weight"), ["leader", "component"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")) + 1)
    return placed.join(wanted, ["leader", "part", "block"]).select("leader", "node", "component", "job")


def _likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose node is in ``wanted``, and a few others, found without a shuffle of ``rows``.

    Every wanted node sets one bit of a map of fixed size, which is all that tasks are sent.
    """
    code = F.xxhash64("node")
    word, bit = F.pmod(code, F.lit(MAP_WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")
    bits = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.bit_get("bits", bit) == 1).select(*rows.columns)


def _remaining(nodes: DataFrame, signed: DataFrame, meetings: DataFrame, found: DataFrame) -> DataFrame:
    """``a, b``: links between the classes in ``found``, from all members that met and not only leaders."""

    def classed(members: DataFrame, weight: Column) -> DataFrame:
        component = F.coalesce("component", "node").alias("component")
        return materialize(members.join(found, "node", "left").select("leader", "node", component, weight.cast("long").alias("weight")))

    # Two nodes have been compared. All who share a band share its leader.
    members = meetings.where("n > 2").select("leader", "node").distinct()
    jobs = _jobs(classed(members, F.lit(TEXT_WEIGHT))).join(signed.select("node", "signature"), "node")
    promising = materialize(jobs.groupBy("job").applyInArrow(_promising, "leader binary, node binary").distinct())
    wanted = promising.select("node").distinct()
    sets = materialize(_likely_in(nodes, wanted).join(wanted, "node").dropDuplicates(["node"]).mapInArrow(_sets, "node binary, shingles binary"))
    weighed = promising.join(sets.select("node", (F.length("shingles") / 8 + TEXT_WEIGHT).alias("size")), "node")
    return materialize(_jobs(classed(weighed, F.col("size"))).join(sets, "node").groupBy("job").applyInArrow(_joined, "a binary, b binary"))


def _links(nodes: DataFrame) -> DataFrame:
    """``node, component`` of every node with a near duplicate; ``nodes`` has a row per text or more, as ``node, text``."""
    signed = materialize(nodes.mapInArrow(_sign, "node binary, bands array<bigint>, signature binary").dropDuplicates(["node"]))
    meetings = materialize(_meetings(signed))
    pairs = materialize(_candidates(signed, meetings))
    ends = materialize(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    # Not a semi join: the optimizer would move it ahead of the map and shuffle every text.
    texts = materialize(_likely_in(nodes, ends).join(ends, "node").dropDuplicates(["node"]))

    def checked(some: DataFrame) -> DataFrame:
        side = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"t{end}"))
        return some.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "ta", "tb").mapInArrow(_similar, "a binary, b binary")

    mirrored = pairs.union(pairs.select("b", "a", "estimate"))
    best = mirrored.groupBy("a").agg(F.max(F.struct("estimate", "b"))["b"].alias("b"))
    first = materialize(checked(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    found = components(first)
    at = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"c{end}"))
    apart = pairs.join(at("a"), "a", "left").join(at("b"), "b", "left").where(~F.col("ca").eqNullSafe(F.col("cb")) | F.col("ca").isNull())
    more = materialize(checked(apart))
    if not more.isEmpty():
        found = merge_classes(found, more)
    rest = _remaining(nodes, signed, meetings, found)
    return found if rest.isEmpty() else merge_classes(found, rest)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id`` for each row: the smallest key among its near duplicates and equals.

    A null text counts as an empty one, and all empty texts are equal. A text
    under five words is one shingle. Rows with a null key take part; their
    class's key is the smallest that is not null.
    """
    rows = docs.select(F.col(key).alias("key"), _node(F.col(text)).alias("node"))
    found = _links(docs.select(_node(F.col(text)).alias("node"), F.col(text).alias("text")))
    nodes = rows.groupBy("node").agg(F.min("key").alias("least")).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = nodes.join(nodes.groupBy("component").agg(F.min("least").alias("class_id")), "component").select("node", "class_id")
    return rows.join(classes, "node").select(F.col("key").alias(key), "class_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest key (a null key only if there is no other)."""
    found = _links(docs.select(_node(F.col(text)).alias("node"), F.col(text).alias("text")))
    node = _node(F.col(text))
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))
    nodes = docs.groupBy(node.alias("node")).agg(F.min(order).alias("order")).join(found, "node", "left")
    kept = nodes.groupBy(F.coalesce("component", "node").alias("class")).agg(F.min(F.struct("order", "node"))["node"].alias("node"))
    rows = docs.select(node.alias("node"), order.alias("order"), F.struct("*").alias("row")).join(kept, "node", "left_semi")
    return rows.groupBy("node").agg(F.min_by("row", "order").alias("row")).select("row.*")
