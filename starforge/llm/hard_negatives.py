"""Hard negatives for training embeddings: vectors of another label nearly as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.split_tree import SplitTree
from starforge.llm.vector_search import nearest_vectors
from starforge.llm.vectors import (
    BLOCK, CELLS, LARGEST_SHARD, MATCHES, NONE, best_columns, dealt, every, inner_products, match_lists, merge_lists, usable, whole_vectors,
)

#: Vectors that split points are chosen from.
SAMPLE = 4096
#: Leaf of vectors whose length is not that of the sampled ones.
OTHER_LENGTH = "other length"


def _named(path: tuple[int, ...]) -> str:
    return ".".join(map(str, path))


def _same_length(batch: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return pc.equal(pc.list_value_length(batch["vector"]), width).to_numpy(zero_copy_only=False)


def _placing(tree: SplitTree, width: int, scale: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.nonzero(_same_length(batch, width))[0]
            leaf = np.full(batch.num_rows, OTHER_LENGTH, object)
            for path, rows in tree.place(whole_vectors(pa.chunked_array([batch["vector"].take(pa.array(fits))]), scale)) if len(fits) else ():
                leaf[fits[rows]] = _named(path)
            yield batch.append_column("leaf", pa.array(leaf, pa.string()))

    return place


def _measuring(tree: SplitTree, width: int, scale: float):
    """Least and greatest distances per child and split point, and vectors per leaf, of each batch."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []

            def seen(path, away):
                out.extend((_named(path), p, low, high, len(away)) for p, (low, high) in enumerate(zip(away.min(0), away.max(0))))

            fits = batch.filter(pa.array(_same_length(batch, width)))
            if batch.num_rows > fits.num_rows:
                out.append((OTHER_LENGTH, 0, 0.0, 0.0, batch.num_rows - fits.num_rows))
            if fits.num_rows:
                for path, rows in tree.place(whole_vectors(pa.chunked_array([fits["vector"]]), scale), seen):
                    if not path:  # too few vectors for a tree: one leaf
                        out.append(("", 0, 0.0, 0.0, len(rows)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int32(), pa.float64(), pa.float64(), pa.int64()])],
                names=["child", "point", "low", "high", "n"],
            )

    return measure


def fit_tree(rows: DataFrame, scale: float) -> tuple[SplitTree, int, dict[str, int]]:
    """A tree for ``rows`` (``id, vector``), the vector length it is for, and the number of vectors per child.

    Split points come from ``SAMPLE`` vectors, ranges from all. What reaches
    the driver is the sample and one row per child and split point.
    """
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).select("vector").collect()]
    lengths = [len(v) for v in sample]
    width = max(set(lengths), key=lengths.count, default=0)
    tree = SplitTree.fit(np.floor(np.array([v for v in sample if len(v) == width], np.float64) * scale)) if sample else SplitTree()
    measured = rows.select("vector").mapInArrow(_measuring(tree, width, scale), "child string, point int, low double, high double, n long")
    ranges = measured.groupBy("child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
    held: dict[str, int] = {}
    for r in sorted(ranges.collect(), key=lambda r: (r["child"], r["point"])):
        held[r["child"]] = r["n"]
        if r["child"] not in ("", OTHER_LENGTH):
            path = tuple(map(int, r["child"].split(".")))
            tree.low[path] = np.append(tree.low.get(path, []), r["low"])
            tree.high[path] = np.append(tree.high.get(path, []), r["high"])
    return tree, width, held


def _window(score: np.ndarray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The whole scores from ``percent[0]`` to ``percent[1]`` hundredths of ``score``."""
    return -((-percent[0] * score) // 100), (percent[1] * score) // 100


def _visiting(tree: SplitTree, width: int, scale: float, percent: tuple[int, int]):
    """Adds to each anchor a list of the leaves that may hold one of its negatives."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves: list[list[str]] = [[] for _ in range(batch.num_rows)]
            same = _same_length(batch, width)
            for i in np.nonzero(~same)[0]:
                leaves[i].append(OTHER_LENGTH)
            fits = np.nonzero(same)[0]
            if len(fits):
                matches = batch["matches"].take(pa.array(fits))
                low, high = _window(-matches.flatten().field("below").to_numpy(), percent)
                starts = np.cumsum([0, *pc.list_value_length(matches).to_numpy()])[:-1]
                vectors = whole_vectors(pa.chunked_array([batch["vector"].take(pa.array(fits))]), scale)
                for path, rows in tree.reachable(vectors, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)):
                    for i in fits[rows]:
                        leaves[i].append(_named(path))
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.string())))

    return visit


def _mine_leaf(k: int, scale: float, percent: tuple[int, int]):
    """A task's work on one part of a leaf: the ``k`` best negatives in it for every anchor and positive."""

    def mine(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        label = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        is_anchor = tile["is_anchor"].to_numpy()
        asked, held = tile.filter(tile["is_anchor"]), tile.filter(pc.invert(tile["is_anchor"]))
        found = {"query": [], "positive": [], "score": [], "matches": []}
        if asked.num_rows and held.num_rows:
            ids, vectors = held["id"].to_numpy(), whole_vectors(held["vector"], scale)
            owners, queries = asked["id"].to_numpy(), whole_vectors(asked["vector"], scale)
            matches = asked["matches"].combine_chunks()
            n = pc.list_value_length(matches).to_numpy()
            starts = np.cumsum([0, *n])[:-1]
            positives, scores_of = matches.flatten().field("id").to_numpy(), -matches.flatten().field("below").to_numpy()
            step = max(1, CELLS // len(ids))
            for at in range(0, len(owners), step):
                scores = inner_products(queries[at : at + step], vectors)
                scores[label[is_anchor][at : at + step, None] == label[~is_anchor]] = NONE
                for place in range(n[at : at + step].max()):
                    some = np.nonzero(n[at : at + step] > place)[0]
                    which = starts[at + some] + place
                    low, high = _window(scores_of[which], percent)
                    near = np.where((scores[some] >= low[:, None]) & (scores[some] <= high[:, None]), scores[some], NONE)
                    rows, columns = best_columns(near, k)
                    found["query"].append(owners[at + some])
                    found["positive"].append(positives[which])
                    found["score"].append(scores_of[which])
                    found["matches"].append(match_lists(rows, near[rows, columns], ids[columns], len(some)))
        flat = {name: pa.array(np.concatenate([np.zeros(0, np.int64), *found[name]])) for name in ("query", "positive", "score")}
        lists = pa.chunked_array(found["matches"] or [match_lists(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), 0)])
        part = pa.array(np.full(len(flat["query"]), tile["part"][0].as_py(), np.int32))
        return pa.table({**flat, "part": part, "matches": lists})

    return mine


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    k: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 1.0,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` closest rows of another label in a window of scores.

    Returns ``query, positive, score`` (of the positive) and ``matches`` (see
    :func:`~starforge.llm.vector_search.nearest_vectors`, which also says what
    scores are, how ties are broken and which rows take no part). An anchor's positives are
    its closest other rows of the same label. A negative's score lies between
    the two ``percent`` of the positive's.

    All rows are indexed in a :class:`~starforge.llm.split_tree.SplitTree`. An
    anchor visits only the leaves that its windows reach, and meets every row in them.
    A positive that occurs several times counts once, and pairs without a negative
    have no row.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]

    def taking_part(df: DataFrame) -> DataFrame:
        return df.select(*columns).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"), scale))

    held, asked = taking_part(rows), taking_part(anchors)
    near = nearest_vectors(held, asked, positives, scale, key="id", vector="vector", within="label").withColumn("matches", F.array_distinct("matches"))
    asked = asked.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("a")).select("id", "a.label", "a.vector")
    asked = asked.join(near.withColumnRenamed("query", "id"), "id")

    tree, width, counts = fit_tree(held, scale)
    leaves = {leaf: n for leaf, n in counts.items() if leaf == OTHER_LENGTH or tuple(map(int, leaf.split(".") if leaf else ())) not in tree.points}
    # Large leaves are searched in several parts. Parts are numbered through all leaves.
    parts, total = {}, 0
    for leaf, n in sorted(leaves.items()):
        parts[leaf] = (total, -(-n // LARGEST_SHARD))
        total += parts[leaf][1]
    places = F.create_map(*[F.lit(x) for leaf, (first, n) in parts.items() for x in (leaf, first)]) if parts else F.lit(None).cast("map<string,int>")
    sizes = F.create_map(*[F.lit(x) for leaf, (first, n) in parts.items() for x in (leaf, n)]) if parts else F.lit(None).cast("map<string,int>")

    kind = held.schema["label"].dataType.simpleString()
    element = held.schema["vector"].dataType.simpleString()
    placed = held.mapInArrow(_placing(tree, width, scale), f"id long, label {kind}, vector {element}, leaf string")
    visits = asked.mapInArrow(_visiting(tree, width, scale, percent), f"id long, label {kind}, vector {element}, matches {MATCHES}, leaves array<string>")
    blocks = -(-asked.count() // BLOCK) or 1
    held_parts = placed.select(
        "id", "label", "vector", F.lit(None).cast(MATCHES).alias("matches"), F.lit(False).alias("is_anchor"),
        (places[F.col("leaf")] + F.pmod(F.xxhash64("id"), sizes[F.col("leaf")])).cast("int").alias("part"), every(blocks).alias("block"),
    )
    visit = visits.select("id", "label", "vector", "matches", F.explode("leaves").alias("leaf"))
    asked_parts = visit.select(
        "id", "label", "vector", "matches", F.lit(True).alias("is_anchor"),
        F.explode(F.sequence(places[F.col("leaf")], places[F.col("leaf")] + sizes[F.col("leaf")] - 1)).alias("part"), dealt(F.col("id"), blocks).alias("block"),
    )
    tiles = held_parts.unionByName(asked_parts).groupBy(F.size("vector").alias("length"), "part", "block")
    lists = tiles.applyInArrow(_mine_leaf(k, scale, percent), f"query long, positive long, score long, part int, matches {MATCHES}")
    return merge_lists(lists.where(F.size("matches") > 0), ["query", "positive", "score"], k, total)
