"""Benchmark items inside documents, also when they were edited.

An item counts as found where a stretch of text is within a tenth of the item's
length in edit distance. Windows of the item's size are laid over the text
wherever it shares a short run of bytes with the item, aligned on that run. The
runs are taken from every part of the item, so that edits leave some of them
whole, and need no spaces between words. Long items are cut into segments with
windows of their own: one of them has no more than its share of the edits.
Windows and segments are embedded by CGK random walks, under which few edits
change few symbols, and compared in random samples of symbols. Enough samples are
drawn for the recall asked for. What agrees in any sample is checked by exact
edit distance of the whole item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import run_hashes, slices, text_bytes

EDITS, RECALL = 0.1, 0.99
WALKS, SAMPLE = 4, 4
#: Longest stretch of an item with windows of its own, in bytes.
SEGMENT = 512
#: Length of the runs that place windows, and bytes between their starts in items of one segment. Shorter segments than
#: ``BRIEF`` use every run of ``BRIEF_RUN`` bytes: one always outlasts the edits allowed there.
RUN, STEP, BRIEF, BRIEF_RUN = 10, 4, 40, 5
#: Share of embedded symbols that agree, in the median, at the largest distance allowed.
AGREEMENT = 0.45
#: Symbols compared for each byte of a window. Walks end soon after, and then agree for any two texts.
WALKED = 2
#: Benchmarks are searched for in blocks of so many characters, which bounds what tasks are sent.
BLOCK_CHARS = 4_000_000
#: Bytes of text, and windows, that are worked on at once.
_BYTES, _WINDOWS = 1 << 20, 4096


def edit_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any stretch of ``text``, and where the first such stretch ends.

    One column of the distance table is a pair of big integers (Myers 1999).
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        same = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(same | up) & full, up & same
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, (distance, at))
        rise, fall = rise << 1 & full, fall << 1 & full
        eq |= down
        up, down = fall | ~(eq | rise) & full, rise & eq
    return best


class ItemIndex:
    """Runs and embedded samples of some items, small enough to send to every task."""

    def __init__(self, items: list[tuple[object, str]], seed: int = 3) -> None:
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        data, offsets = text_bytes(pa.array(self.texts, pa.large_string()))
        self.lengths = np.diff(offsets)
        count = np.maximum(1, -(-self.lengths // SEGMENT))
        self.item = np.repeat(np.arange(len(items)), count)
        number, parts = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count), count[self.item]
        self.before = self.lengths[self.item] * number // parts
        self.sizes = self.lengths[self.item] * (number + 1) // parts - self.before
        starts = offsets[self.item] + self.before
        self.parts = [data[a:b].tobytes().decode("utf-8", "ignore") for a, b in zip(starts, starts + self.sizes)]
        self.runs = self._rarest_runs(data, starts)
        rng = np.random.default_rng(seed)
        self.coins = rng.integers(0, 2, (WALKS, WALKED * int(self.sizes.max(initial=0)), 256), np.uint8)
        times = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLE) / WALKS)
        self.places = rng.random((WALKS, times * SAMPLE, 1))
        every = np.array_split(np.arange(len(starts)), len(starts) // _WINDOWS + 1)
        self.samples = [np.vstack([self._sample(w, data, starts[s], starts[s] + self.sizes[s], s) for s in every]) for w in range(WALKS)]

    def _rarest_runs(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length of run: the length, hashes in order, their segments and offsets, and a table of leading bits.

        Of the runs that start within ``STEP`` bytes (more in long items), the one expected in the
        fewest texts is taken, judged by pairs of bytes, and in the fewest items.
        """
        pairs = np.ones((256, 256))
        np.add.at(pairs, (data[:-1], data[1:]), 1)
        likely = np.r_[0, np.cumsum(np.log(pairs / pairs.sum(axis=1, keepdims=True))[data[:-1], data[1:]])]
        widths = np.where(self.sizes < BRIEF, np.minimum(self.sizes, BRIEF_RUN), RUN)
        out = []
        for width in np.unique(widths[widths > 0]).tolist():
            hashes = run_hashes(data, width)
            at = np.arange(len(hashes))
            segment = np.searchsorted(starts, at, "right") - 1
            kept = (widths[segment] == width) & (at + width <= (starts + self.sizes)[segment])
            hashes, at, segment = hashes[kept], at[kept], segment[kept]
            _, same, repeats = np.unique(hashes, return_inverse=True, return_counts=True)
            offset = at - starts[segment]
            # One segment found is enough, so those of long items need fewer runs, and the rarest serve best.
            stretch = offset // (STEP * np.minimum(np.bincount(self.item)[self.item[segment]], 32) if width == RUN else 1)
            order = np.lexsort((likely[at + width - 1] - likely[at] + np.log(repeats[same]), stretch, segment))
            first = np.r_[True, (np.diff(stretch[order]) != 0) | (np.diff(segment[order]) != 0)]
            chosen = order[first]
            chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
            quick = np.zeros(1 << min(24, len(chosen).bit_length() + 6), bool)
            quick[self._leading(hashes[chosen], quick)] = True
            out.append((width, hashes[chosen], segment[chosen], offset[chosen], quick))
        return out

    @staticmethod
    def _leading(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)

    def _sample(self, walk: int, data: np.ndarray, start: np.ndarray, end: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Symbols at the segment's sampled places of the random walk from ``start``; zero past ``end``."""
        steps = WALKED * int(self.sizes[segment].max(initial=0))
        seen = np.zeros((steps + 1, len(start)), np.uint8)
        at = start.copy()
        for step in range(steps):
            symbol = data[np.minimum(at, len(data) - 1)]
            symbol[at >= end] = 0
            seen[step] = symbol
            at += self.coins[walk, step, symbol]
        return seen[(self.places[walk] * WALKED * self.sizes[segment]).astype(np.int64), np.arange(len(start))].T

    def _placed(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of (text, segment, start) of windows that share a run with their segment, some at a time."""
        for width, markers, segments, offset, quick in self.runs:
            for block in range(0, len(data), _BYTES):
                hashes = run_hashes(data[block : block + _BYTES + width - 1], width)
                hit = np.flatnonzero(quick[self._leading(hashes, quick)])
                low, high = np.searchsorted(markers, hashes[hit]), np.searchsorted(markers, hashes[hit], "right")
                text = np.searchsorted(offsets, hit + block, "right") - 1
                whole = (high > low) & (hit + block + width <= offsets[text + 1])
                hit, low, count, text = hit[whole] + block, low[whole], (high - low)[whole], text[whole]
                # A run may stand in very many items, so the number of windows is bounded, not that of hits.
                cuts = np.flatnonzero(np.diff(np.cumsum(count) // (64 * _WINDOWS))) + 1
                for h, l, c, t in zip(*(np.split(x, cuts) for x in (hit, low, count, text))):
                    if len(h):
                        marker = np.repeat(l - np.cumsum(c) + c, c) + np.arange(c.sum())
                        t = np.repeat(t, c)
                        yield np.unique(np.c_[t, segments[marker], np.maximum(np.repeat(h, c) - offset[marker], offsets[t])], axis=0)

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, item, start of the item) of all windows that agree with their segment in some sample."""
        kept = [np.zeros((0, 3), np.int64)]
        for found in self._placed(data, offsets):
            for part in np.array_split(found, len(found) // _WINDOWS + 1):
                text, segment, start = part.T
                good = np.zeros(len(part), bool)
                for walk in range(WALKS):
                    todo = np.flatnonzero(~good)
                    if len(todo):
                        s = segment[todo]
                        end = np.minimum(start[todo] + self.sizes[s], offsets[text[todo] + 1])
                        same = self._sample(walk, data, start[todo], end, s) == self.samples[walk][s]
                        good[todo] = same.reshape(len(todo), -1, SAMPLE).all(axis=2).any(axis=1)
                long = good & (self.lengths[self.item[segment]] > SEGMENT)
                good[long] = [self._near(data, offsets[t], offsets[t + 1], s, at) for t, s, at in part[long].tolist()]
                kept.append(np.c_[text, self.item[segment], start - self.before[segment]][good])
        return np.unique(np.vstack(kept), axis=0)

    def _near(self, data: np.ndarray, first: int, last: int, segment: int, start: int) -> bool:
        """Whether a long item's segment has no more than its share of the edits, which spares comparing the whole item."""
        pattern = self.parts[segment]
        allowed = int(EDITS * (len(pattern) + 2))
        region = data[max(first, start - 8 * allowed) : min(last, start + int(self.sizes[segment]) + 8 * allowed)]
        return edit_end(pattern, region.tobytes().decode("utf-8", "ignore"))[0] <= allowed

    def _regions(self, windows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start, end) of the bytes to search, with room for edits; windows that overlap there are one region."""
        last = None
        for text, item, start in windows.tolist():
            # The start may be off by the edits allowed, and the end by as many again, of up to four bytes each.
            room = 8 * int(EDITS * len(self.texts[item]))
            low, high = start - room, start + int(self.lengths[item]) + room
            if last and last[:2] == (text, item) and low <= last[3] - int(self.lengths[item]):
                last = (text, item, last[2], high)
                continue
            if last:
                yield last
            last = (text, item, low, high)
        if last:
            yield last

    def matches(self, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """The best (text, item, start, end, edits) of each text and item found in it, in code points."""
        data, offsets = text_bytes(column)
        if not len(data) or not self.runs:
            return []
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, a, b in self._regions(self.windows(data, offsets)):
            if best.get((text, item), (1,))[0] == 0:
                continue
            pattern, first = self.texts[item], int(offsets[text])
            allowed = int(EDITS * len(pattern))
            a, b = max(first, a), min(int(offsets[text + 1]), b)
            # A cut may not fall inside a character.
            while a > first and data[a] & 0xC0 == 0x80:
                a -= 1
            region = data[a:b].tobytes().decode("utf-8", "ignore")
            edits, end, length = 0, region.find(pattern) + len(pattern), len(pattern)
            if end < length:
                edits, end = edit_end(pattern, region)
                length = edit_end(pattern[::-1], region[:end][::-1])[1] if edits <= allowed else 0
            if edits <= allowed:
                before = int(np.count_nonzero(data[first:a] & 0xC0 != 0x80))
                best[text, item] = min(best.get((text, item), (edits + 1,)), (edits, before + end - length, before + end))
        return [(text, item, start, end, edits) for (text, item), (edits, start, end) in best.items()]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[ItemIndex]:
    """Indexes over all items with text, a block of bounded size at a time."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("length(trim(text)) > 0")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // BLOCK_CHARS + 1
    for block in range(count):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block) if count > 1 else rows
        found = sorted(part.distinct().collect(), key=lambda r: (r.text, str(r.item)))
        if found:
            yield ItemIndex([(r.item, r.text) for r in found])


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item, start, end, edits``: each benchmark item found in each row's text, at its best place.

    Positions are code points. Null and blank texts and items match nothing;
    repeated rows give repeated results; columns not named are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, start int, end int, edits int"
    found = spark.createDataFrame([], schema)
    for index in _blocks(benchmark, item, item_text):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                if hits := shared.value.matches(part.column("text")):
                    text, item, *spans = zip(*hits)
                    items = pa.array([shared.value.ids[i] for i in item])
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), items, *(pa.array(s, pa.int32()) for s in spans)], ["key", "item", "start", "end", "edits"])

        found = found.union(rows.mapInArrow(search, schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    for index in _blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text):
                clean = np.ones(part.num_rows, bool)
                clean[[hit[0] for hit in shared.value.matches(part.column(text))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
