"""Exact search for the nearest vectors by inner product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.vectors import (
    BLOCK, CELLS, MATCHES, NONE, best_columns, dealt, every, inner_products, match_lists, merge_lists, shards_for, usable, whole_vectors,
)


def _search_tile(k: int, scale: float):
    """A task's work on one tile: the ``k`` best rows of its shard for each of its queries."""

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        asked, held = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
        part = tile["shard"].slice(0, 1)
        ids, owners = held["id"].to_numpy(), asked["id"].to_numpy()
        if not len(ids) or not len(owners):
            return pa.table({"query": pa.array([], pa.int64()), "part": pa.array([], pa.int32()), "matches": match_lists(np.zeros(0, int), np.zeros(0, int), ids[:0], 0)})
        vectors, queries = whole_vectors(held["vector"], scale), whole_vectors(asked["vector"], scale)
        found = []
        step = max(1, CELLS // len(ids))
        for at in range(0, len(owners), step):
            some = owners[at : at + step]
            scores = inner_products(queries[at : at + step], vectors)
            # Rows are in order of id, so a query's own rows lie side by side.
            first, last = np.searchsorted(ids, some), np.searchsorted(ids, some, side="right")
            for i in np.nonzero(first < last)[0]:
                scores[i, first[i] : last[i]] = NONE
            rows, columns = best_columns(scores, k)
            found.append(match_lists(rows, scores[rows, columns], ids[columns], len(some)))
        return pa.table({"query": pa.array(owners), "part": pa.array(np.full(len(owners), part[0].as_py(), np.int32)), "matches": pa.chunked_array(found)})

    return search


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, k: int, scale: float = 1.0, key: str = "vec_id", vector: str = "embedding", within: str | None = None
) -> DataFrame:
    """For each query, its ``k`` rows with the highest inner product: ``query, matches``.

    Components count as ``floor(scale * x)``, so scores are whole numbers and
    exact. ``matches`` lists ``below`` (the score, negated) and ``id``, best
    first, ties to the smaller id; rows with the query's own id are left out. With
    ``within``, only rows that equal the query in that column are searched.

    Rows and queries take no part if their id, vector or ``within`` is NULL, or if
    a component is NULL, not finite or too large (see ``vectors.LARGEST``).
    Only vectors of equal length are compared. A repeated row is a match each
    time. A query id that occurs several times is answered once, for its
    smallest vector. A query without matches has no row.
    """
    group = F.col(within) if within else F.lit(0)

    def taking_part(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), group.alias("within"))
        return df.where(F.col("id").isNotNull() & F.col("within").isNotNull() & usable(F.col("vector"), scale))

    held, asked = taking_part(rows), taking_part(queries)
    asked = asked.groupBy("id").agg(F.min(F.struct("vector", "within")).alias("q")).select("id", "q.vector", "q.within")
    shards, blocks = shards_for(held.count()), -(-asked.count() // BLOCK) or 1
    tiles = held.select("*", dealt(F.col("id"), shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("is_query")).unionByName(
        asked.select("*", every(shards).alias("shard"), dealt(F.col("id"), blocks).alias("block"), F.lit(True).alias("is_query"))
    )
    tiles = tiles.groupBy(F.size("vector").alias("length"), "within", "shard", "block")
    lists = tiles.applyInArrow(_search_tile(k, scale), f"query long, part int, matches {MATCHES}")
    return merge_lists(lists.where(F.size("matches") > 0), ["query"], k, shards)


def ranked(found: DataFrame, *keys: str) -> DataFrame:
    """Matches as rows: ``keys``, ``rank`` from 1, ``id`` and ``score``."""
    return found.select(*keys, F.posexplode("matches").alias("place", "m")).select(
        *keys, (F.col("place") + 1).alias("rank"), F.col("m.id").alias("id"), (-F.col("m.below")).alias("score")
    )
