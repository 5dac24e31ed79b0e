"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A fingerprint holds every hash of a five-word shingle that falls below a fixed
share of the hash range, and a text's ``LEAST`` lowest ones in any case. So each
fingerprint is complete up to a bound that can be told from itself: two are
compared below the lower bound of both, the fingerprint of a union follows from
those of its parts, and a short document can be found inside a long one. All
work is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS, FRACTION, LEAST = 5, 0.25, 8


def _limit(fraction: float) -> int:
    return int((fraction - 0.5) * 2**64)


def fingerprint(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted distinct hashes of ``text`` below ``fraction`` of the range or among its ``LEAST`` lowest, as ``array<bigint>``.

    A text under five words is one shingle. Null or blank text has an empty
    fingerprint.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))

    # One-element arrays name a value, so that it is computed once.
    every = F.transform(F.array(found), lambda w: F.when(F.size(w) > 0, hashes(w)))
    kept = F.transform(every, lambda h: F.struct(h.alias("all"), F.array_distinct(F.filter(h, lambda x: x < _limit(fraction))).alias("low")))
    chosen = F.transform(kept, lambda k: F.when(F.size(k["low"]) >= LEAST, F.array_sort(k["low"])).otherwise(F.slice(F.array_sort(F.array_distinct(k["all"])), 1, LEAST)))
    return F.coalesce(F.get(chosen, F.lit(0)), F.array().cast("array<bigint>"))


def _bound(hashes: Column, fraction: float) -> Column:
    """The highest value up to which a fingerprint holds every hash of its text."""
    return F.when(F.size(hashes) < LEAST, F.lit(2**63 - 1)).otherwise(F.greatest(F.element_at(hashes, -1), F.lit(_limit(fraction) - 1)))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Share of the smaller document's known hashes that the other holds too.

    Null where nothing is known: a text of few words may have no hash in the
    range that the fingerprint of a long one covers. 1 for two empty
    fingerprints, 0 for one.
    """
    bound = F.least(_bound(a, fraction), _bound(b, fraction))
    known = F.transform(F.array(bound), lambda top: F.struct(F.filter(a, lambda x: x <= top).alias("a"), F.filter(b, lambda x: x <= top).alias("b")))
    share = F.get(F.transform(known, lambda k: F.size(F.array_intersect(k["a"], k["b"])) / F.nullif(F.least(F.size(k["a"]), F.size(k["b"])), F.lit(0))), F.lit(0))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), share).otherwise((F.size(a) == F.size(b)).cast("double"))


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of two documents taken together."""
    return F.filter(F.array_sort(F.array_union(a, b)), lambda x, i: (x < _limit(fraction)) | (i < LEAST))


def written(hashes: Column) -> Column:
    """A fingerprint as text: 16 hex digits a hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
