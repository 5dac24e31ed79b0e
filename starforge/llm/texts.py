"""Words of many texts at once, worked on as one array of UTF-8 bytes.

Texts reach Python tasks as Arrow string columns, whose bytes lie in one
buffer. Splitting and hashing words there is a few array passes per byte, with
no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range; another salt gives an independent spread."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + _BASE) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def unit(x: np.ndarray) -> np.ndarray:
    """Map hashes to (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; a null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = _BLOCK, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``limit`` bytes of text (or one row) and ``rows`` rows."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = min(max(int(np.searchsorted(sizes, done + limit, "right")), start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span (sorted by start), from running sums instead of a pass per span."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, first + _BLOCK)))
        last = int(ends[at:stop].max())
        size = 1 << max(10, int(last - first).bit_length())
        up, down = _powers(size)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[first:last]] * up[: last - first], out=sums[1:])
        a, b = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = (sums[b] - sums[a]) * down[a]
        at = stop
    return mix(out)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, well spread in its leading bits."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    # Runs double in length; those that ``size`` is the sum of are joined.
    run, width, factor, total, done = _BYTE_VALUES[data], 1, _BASE, None, 0
    while True:
        if size & width:
            n = len(data) - done - width + 1
            total = run if total is None else total[:n] * np.uint64(factor) + run[done : done + n]
            done += width
        if done == size:
            return total
        run = run[:-width] * np.uint64(factor) + run[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all white-space separated words, and the text each belongs to."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_WHITE[data], out=inside[1:-1])
    begins, finishes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text's end also ends a word that the next text would continue.
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = finishes[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, as (text, hash) sorted by text; a shorter text is one run."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    counts = np.diff(np.r_[begins, n])
    padded = np.r_[hashes, np.zeros(size - 1, np.uint64)]
    ends = np.repeat(begins + counts, counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.where(at + k < ends, padded[k : k + n], np.uint64(0))
        total = (total + part) * np.uint64(_BASE)
    whole = (at + size <= ends) | np.isin(at, begins[counts < size])
    doc, value = owner[whole], mix(total[whole], size)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    fresh = np.r_[True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])] if len(doc) else np.zeros(0, bool)
    return doc[fresh], value[fresh]
