"""DartMinHash signatures of weighted sets.

Each element owns a strip as wide as its weight, onto which a fixed random
stream of darts falls over time. A dart that lands inside the strip also picks
one of the signature's coordinates, and every coordinate keeps its earliest
dart. Two sets agree in a coordinate with probability equal to their weighted
Jaccard similarity. Only the first few thousand darts of a set matter, so a
signature costs about as much as its coordinates and elements together, not
their product.
"""

from __future__ import annotations

import numpy as np

from starforge.llm.texts import mix, unit


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of ``sets`` sets as a (sets, size) array of dart hashes; zeros for an empty set.

    ``elements`` are 64-bit hashes, distinct within a set and sorted by
    ``owner``; ``weights`` are positive.
    """
    out = np.zeros((sets, size), np.uint64)
    total = np.bincount(owner, weights, sets)
    # So many darts are expected to reach every coordinate of most sets; the few left over get twice as long.
    horizon = size * (np.log(size) + 2) / np.maximum(total, 1e-12)
    todo = total > 0
    while todo.any():
        chosen = todo[owner]
        made, full = _earliest(owner[chosen], elements[chosen], weights[chosen], horizon, sets, size)
        done = todo & full
        out[done] = made[done]
        todo &= ~full
        horizon = horizon * 2
    return out


def _earliest(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray, sets: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    times, places, names = [], [], []
    # Strips are cut at powers of two, so that a heavier copy of an element meets the same darts and more.
    low, high = 0.0, 2.0 ** np.floor(np.log2(weights.min()))
    strip = int(np.log2(high))
    while True:
        live = np.flatnonzero(weights > low)
        if not len(live):
            break
        o, w, limit = owner[live], weights[live], horizon[owner[live]]
        seed = mix(elements[live], 1000 + strip) if low else mix(elements[live], 0)
        if not low and strip != 0:
            seed = mix(seed, strip)
        clock = np.zeros(len(live))
        turn = 0
        while len(o):
            dart = mix(seed, 3 * turn + 1)
            clock = clock - np.log(unit(dart)) / (high - low)
            on = clock < limit
            o, w, limit, seed, clock, dart = o[on], w[on], limit[on], seed[on], clock[on], dart[on]
            spot = mix(dart, 2)
            hit = low + unit(spot) * (high - low) < w if low or (w < high).any() else slice(None)
            times.append(clock[hit])
            places.append(o[hit] * size + (mix(dart[hit], 3) % np.uint64(size)).astype(np.int64))
            names.append(dart[hit])
            turn += 1
        low, high, strip = high, high * 2, strip + 1
    time, place, name = np.concatenate(times), np.concatenate(places), np.concatenate(names)
    late_first = np.argsort(-time)
    made = np.zeros(sets * size, np.uint64)
    made[place[late_first]] = name[late_first]  # the last one written, the earliest, stays
    made = made.reshape(sets, size)
    return made, (made != 0).all(axis=1)
