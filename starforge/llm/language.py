"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of hashed byte n-grams (one to four bytes of
letters and single spaces), weighted by TF-IDF. Each language is described by
several centroids from spherical k-means, since one language has many styles.
The closest centroid by cosine names the language; a text too far from every
centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.sampling import per_class
from starforge.llm.texts import mix, slices, text_bytes

DIM = 2048
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def _counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams, one row per text; whatever is no letter counts as a space, and runs of spaces as one."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    rows = len(column)
    if not len(data):
        return np.zeros((rows, DIM), np.float32)
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[offsets[:-1][offsets[:-1] < len(data)]] |= True
    owner = np.repeat(np.arange(rows), np.diff(offsets))[kept]
    value = np.where(letter, data, 32)[kept].astype(np.uint64)
    out, key = np.zeros(rows * DIM), np.zeros(len(value), np.uint64)
    for size in range(1, 5):
        n = len(value) - size + 1
        if n <= 0:
            break
        key = key[:n] * np.uint64(256) + value[size - 1 :]
        same = owner[:n] == owner[size - 1 :]
        place = (mix(key, size) & np.uint64(DIM - 1)).astype(np.int64)
        out += np.bincount((owner[:n] * DIM + place)[same], minlength=len(out))
    return out.reshape(rows, DIM).astype(np.float32)


def _vectors(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(_counts(column)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _idf(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every n-gram place, over all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(DIM + 1, np.int64)
        for part in slices(batches, "text", rows=256):
            seen[:DIM] += (_counts(part.column("text")) > 0).sum(axis=0)
            seen[DIM] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIM + 1, dtype=np.int32)), pa.array(seen)], ["place", "n"])

    totals = docs.select(F.col(text).alias("text")).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(DIM + 1)
    for row in totals:
        seen[row.place] = row.n
    return np.log((1 + seen[DIM]) / (1 + seen[:DIM])).astype(np.float32) + np.float32(0.1)


def _cluster(x: np.ndarray, k: int, rounds: int = 15, share: float = 0.05) -> np.ndarray:
    """Spherical k-means, started from evenly spaced rows.

    A cluster with under ``share`` of the rows is left out: those are mostly
    texts that carry another language's label.
    """
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((x @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= share * len(x)]


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = 1000, centroids: int = 4) -> LanguageModel:
    """IDF from all ``docs``; centroids from about ``most`` texts of each language.

    Rows without a language count for the IDF only. Without any language the
    model answers ``und`` for every text.
    """
    idf = _idf(docs, text)
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=256):
            x = _vectors(part.column("text"), idf).astype(np.float16)
            yield pa.RecordBatch.from_pydict({"key": part.column("key"), "lang": part.column("lang"), "x": [r.tobytes() for r in x]})

    sample = per_class(labelled, "key", "lang", most).select(F.xxhash64("key").alias("key"), "lang", "text")
    by_language: dict[str, list] = {}
    for row in sorted(sample.mapInArrow(vectors, "key long, lang string, x binary").collect(), key=lambda r: (r.key, r.x)):
        by_language.setdefault(row.lang, []).append(np.frombuffer(row.x, np.float16).astype(np.float32))
    found, names = [np.zeros((0, DIM), np.float32)], []
    for name in sorted(by_language):
        x = np.array(by_language[name])
        x = x[np.linalg.norm(x, axis=1) > 0.5]
        if len(x):
            found.append(_cluster(x, centroids))
            names += [name] * len(found[-1])
    return LanguageModel(idf, np.vstack(found), names)


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", least: float = 0.1) -> DataFrame:
    """``key, nearest, score, rejected`` for each row.

    ``nearest`` is the language of the closest centroid and ``score`` their
    cosine; ``rejected`` marks texts whose score is under ``least``. A text
    that is null or has no letter gets ``und``, 0 and true.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part in slices(batches, "text", rows=256):
            column = part.column("text")
            likeness = _vectors(column, shared.value.idf) @ shared.value.centroids.T
            likeness = np.hstack([likeness, np.zeros((len(column), 1), np.float32)])
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            known = likeness[:, :-1] if len(names) > 1 else likeness
            best = np.where(lettered, known.argmax(axis=1), len(names) - 1)
            score = np.where(lettered, np.clip(likeness[np.arange(len(best)), best], 0, 1), 0).astype(float)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(~lettered | (score < least))], ["key", "nearest", "score", "rejected"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(identify, f"key {kind}, nearest string, score double, rejected boolean").withColumnRenamed("key", key)
