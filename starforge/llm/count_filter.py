"""A Bloom filter that holds approximate counts (log-frequency Bloom filter).

A count is kept as its power of two. An item of level *n* is put in *n* times,
once for each level up to its own, so a lookup probes level after level until
one is missing. Items can seem more frequent than they are, never less, and
each level too many is as unlikely as a false hit.

The filter is made of segments of their own size, so that each is built by a
task of its own from the items that belong to it.
"""

from __future__ import annotations

import numpy as np

from starforge.llm.texts import mix

BITS, PROBES = 10, 3


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 up to 3, 3 up to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.int64)


def count_at(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    return np.where(level > 0, 0.75 * 2.0**level - 0.5, 0.0)


def bounds(level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest count of a level; 0 for level 0."""
    return np.where(level > 0, 2.0 ** (level - 1), 0.0), 2.0**level - 1


def _places(items: np.ndarray, level: np.ndarray, probe: int, bits: np.ndarray) -> np.ndarray:
    return (mix(items + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 100 + probe) % bits.astype(np.uint64)).astype(np.int64)


def build_segment(items: np.ndarray, counts: np.ndarray) -> bytes:
    """The segment for distinct ``items`` (64-bit hashes) with their counts."""
    top = levels(counts)
    every = np.repeat(items, top)
    level = np.arange(len(every)) - np.repeat(np.cumsum(top) - top, top) + 1
    size = max(64, -(-BITS * len(every) // 8) * 8)
    bits = np.zeros(size, bool)
    for probe in range(PROBES):
        bits[_places(every, level, probe, np.array(size))] = True
    return np.packbits(bits).tobytes()


class CountFilter:
    """Segments by the ``leading`` bits of their items."""

    def __init__(self, segments: dict[int, bytes], leading: int) -> None:
        self.leading = leading
        self.held = np.isin(np.arange(1 << leading), list(segments))
        parts = [np.frombuffer(segments.get(i, bytes(8)), np.uint8) for i in range(1 << leading)]
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.concatenate(parts)

    def levels(self, items: np.ndarray) -> np.ndarray:
        """The level of each item, 0 for one that was never put in."""
        found = np.zeros(len(items), np.int64)
        segment = (items >> np.uint64(64 - self.leading)).astype(np.int64)
        # Items of segments kept elsewhere are not looked for here.
        live = np.flatnonzero(self.held[segment])
        level = 1
        while len(live):
            for probe in range(PROBES):
                own = segment[live]
                at = self.starts[own] * 8 + _places(items[live], np.array(level), probe, self.sizes[own] * 8)
                live = live[(self.data[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
            found[live] = level
            level += 1
        return found

    def counts(self, items: np.ndarray) -> np.ndarray:
        return count_at(self.levels(items))
