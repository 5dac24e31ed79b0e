"""Exact inner products of whole-number vectors in tiles, and lists of the best matches.

Rows and queries are dealt out so that each pair meets in exactly one tile,
which one task holds: a shard of the rows and a block of the queries. A tile
multiplies them as matrices and keeps a short list per query; lists are then
merged in groups, a few hundred at a time, until one is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries in a tile, lists merged at once, and scores held at once in a task.
BLOCK, FAN, CELLS = 16_384, 256, 1 << 21
#: Rows in a shard at most.
LARGEST_SHARD = 1 << 17
#: Components may be this large once scaled, so that products of up to 2,048 of them fit 64 bits.
LARGEST = 1 << 26

#: A list of matches, best first: scores are negated so that plain ascending order ranks them, ties by id.
MATCHES = "array<struct<below: bigint, id: bigint>>"
NONE = np.iinfo(np.int64).min


def usable(vector: Column, scale: float) -> Column:
    """Whether a vector and all its components are there, finite and, once scaled, not over ``LARGEST``."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def whole_vectors(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """A column of vectors of one length as a matrix of ``floor(scale * x)``."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.astype(np.float64) * scale).reshape(len(column), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, exact, as 64-bit integers.

    Floating point adds whole numbers exactly below 2^53, and is much faster;
    larger vectors are multiplied as integers.
    """
    size = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1]
    if size < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, as row and column numbers, best first, ties to the lower column.

    Cells that hold ``NONE`` are never chosen, so a row may have fewer.
    """
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        rows, columns = np.nonzero((scores >= least[:, None]) & (scores != NONE))
    else:
        rows, columns = np.nonzero(scores != NONE)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def match_lists(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> pa.ListArray:
    """Matches in order of ``rows`` as one list for each of ``n`` rows."""
    ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], names=["below", "id"])
    return pa.ListArray.from_arrays(pa.array(ends), items)


def shards_for(rows: int) -> int:
    """Shards for so many rows: with more rows both their number and their size grow, up to the largest size."""
    return max(1, math.ceil(math.sqrt(rows) / 16), math.ceil(rows / LARGEST_SHARD))


def dealt(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def merge_lists(lists: DataFrame, keys: list[str], k: int, parts: int) -> DataFrame:
    """One list of the ``k`` best ``matches`` per ``keys``, out of a list per ``part``, numbered below ``parts``.

    No step holds more than ``FAN`` lists of ``k`` matches in one group.
    """
    while True:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("matches"))), 1, k).alias("matches")
        parts = math.ceil(parts / FAN)
        if parts <= 1:
            return lists.groupBy(*keys).agg(merged)
        lists = lists.groupBy(*keys, F.floor(F.col("part") / FAN).cast("int").alias("part")).agg(merged)
