"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's meaning vector is the sum
of the index vectors of the words seen around it, over the whole corpus, so no
co-occurrence matrix is built or factored. Words share a table of fixed size by
hash, which keeps the model small enough to send to every task however large
the vocabulary is. A text is the mean of its words' vectors, and a two-layer
network turns that into a probability, calibrated by a temperature fitted on
rows kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.sampling import per_class
from starforge.llm.texts import mix, slices, span_hashes, text_bytes

BUCKETS, SIZE, SLABS = 1 << 13, 48, 32
_KIND = np.full(256, 3, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash and text number of each run of letters, digits or marks."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), len(column)
    kind = _KIND[data]
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.r_[starts[1:], len(data)]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    return span_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1, len(column)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _contexts(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Sum of the index vectors of the two words on either side, by word bucket."""
    table = np.zeros(BUCKETS * SIZE)
    bucket = _bucket(hashes) * SIZE
    for salt in (1, 2):  # an index vector has two places that are not zero
        spread = mix(hashes, salt)
        place, sign = (spread % np.uint64(SIZE)).astype(np.int64), np.where(spread >> np.uint64(63), 1.0, -1.0)
        for step in (1, 2):
            same = owner[step:] == owner[:-step]
            table += np.bincount((bucket[:-step] + place[step:])[same], sign[step:][same], len(table))
            table += np.bincount((bucket[step:] + place[:-step])[same], sign[:-step][same], len(table))
    return table


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors by word bucket, summed over all texts.

    Each task adds up its own texts and sends one table in slabs; slabs are
    added in two steps so that no task meets those of every other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for part in slices(batches, "text"):
            hashes, owner, _ = _tokens(part.column("text"))
            total += _contexts(hashes, owner)
        if total.any():
            task = TaskContext.get().partitionId()
            rows = total.astype(np.float32).reshape(SLABS, -1)
            yield pa.RecordBatch.from_pydict({"slab": pa.array(range(SLABS), pa.int32()), "part": pa.array([task] * SLABS, pa.int32()), "sums": [r.tobytes() for r in rows]})

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS * SIZE // SLABS, np.float32)
        for blob in table.column("sums"):
            total += np.frombuffer(blob.as_buffer(), np.float32)
        return pa.table({"slab": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([0], pa.int32()), "sums": [total.tobytes()]})

    kind = "slab int, part int, sums binary"
    partial = docs.select(F.col(text).alias("text")).mapInArrow(count, kind)
    merged = partial.withColumn("part", F.pmod("part", F.lit(64))).groupBy("slab", "part").applyInArrow(add, kind).groupBy("slab").applyInArrow(add, kind)
    table = np.zeros((SLABS, BUCKETS * SIZE // SLABS), np.float32)
    for row in merged.collect():
        table[row.slab] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(BUCKETS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def _pool(vectors: np.ndarray, column: pa.Array) -> np.ndarray:
    """Mean word vector of each text and the log of its length; zeros for a text without words."""
    hashes, owner, rows = _tokens(column)
    out = np.zeros((rows, SIZE + 1), np.float32)
    if len(hashes):
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        counts = np.diff(np.r_[begins, len(owner)])
        out[owner[begins], :SIZE] = np.add.reduceat(vectors[_bucket(hashes)], begins, axis=0) / counts[:, None]
        out[owner[begins], SIZE] = np.log1p(counts) / 10
    return out


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 600, rate: float = 0.02) -> tuple[list[np.ndarray], float]:
    """Adam on the cross entropy, then the temperature that suits the rows kept back."""
    rng = np.random.default_rng(5)
    kept = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    a, b = x[~kept], y[~kept]
    scale = 1 / np.maximum(a.std(axis=0), 1e-3)
    mean = a.mean(axis=0)
    a = (a - mean) * scale
    layers = [rng.normal(0, a.shape[1] ** -0.5, (a.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h, out = _forward(layers, a)
        error = (_sigmoid(out) - b) / len(b)
        back = np.outer(error, layers[2]) * (1 - h * h)
        grads = [a.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    layers = [layers[0] * scale[:, None], layers[1] - (mean * scale) @ layers[0], *layers[2:]]
    temperature = 1.0
    if kept.any():
        out = _forward(layers, x[kept])[1]
        loss = {t: -np.mean(np.log(np.where(y[kept] > 0, _sigmoid(out / t), _sigmoid(-out / t)))) for t in np.geomspace(0.5, 8, 25)}
        temperature = float(min(loss, key=loss.get))
    return layers, temperature


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 10_000) -> QualityModel:
    """Word vectors from all ``docs``; the network from about ``most`` labelled rows of each class.

    ``labels`` holds ``key`` and a 0/1 ``label``; rows with a null in either
    are left out, and a key labelled twice counts once, by its larger label.
    Without labels of both classes every text gets the share of ones (or 0.5).
    """
    vectors = word_vectors(docs, text)
    clean = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    chosen = F.broadcast(per_class(clean, "key", "label", most))  # at most about two times `most` small rows

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"key": part.column("hash"), "label": part.column("label"), "x": [r.tobytes() for r in _pool(vectors, part.column("text"))]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    rows = rows.select(F.xxhash64("key").alias("hash"), "label", "text").mapInArrow(pool, "key long, label int, x binary").collect()
    rows.sort(key=lambda r: (r.key, r.x))
    y = np.array([r.label for r in rows], float)
    if len(set(y)) < 2:
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return QualityModel(vectors, [np.zeros((SIZE + 1, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])], 1.0)
    layers, temperature = _train(np.array([np.frombuffer(r.x, np.float32) for r in rows], float), y)
    return QualityModel(vectors, layers, temperature)


def _score(model: QualityModel, column: pa.Array) -> np.ndarray:
    return _sigmoid(_forward(model.layers, _pool(model.vectors, column).astype(float))[1] / model.temperature)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score``: for each row the probability that its text is good.

    A null text scores as an empty one. Other columns are ignored, whatever
    their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_score(shared.value, part.column("text")))], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array(_score(shared.value, part.column(text)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
