"""Overlapping periods, compared with a check of every pair."""

import datetime as dt
import random

from starforge.operators.periods import overlapping_periods

SCHEMA = "id string, code string, since timestamp, until timestamp, other int"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def every_pair(rows):
    found = set()
    for key, a, s, e, _ in rows:
        for other, b, s2, e2, _ in rows:
            if key is None or key != other or None in (a, b, s, s2) or a == b or (s2, b) < (s, a):
                continue
            if (e and e <= s) or (e2 and e2 <= s2) or (e and e <= s2):
                continue
            found.add((key, a, b, s2, min([x for x in (e, e2) if x], default=None)))
    return found


def overlaps(spark, rows):
    found = overlapping_periods(spark.createDataFrame(rows, SCHEMA), "id", "since", "until", "code").collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    pairs = [(r["id"], r["earlier"], r["later"], utc(r["overlap_from"]), utc(r["overlap_to"])) for r in found]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_equals_a_check_of_every_pair(spark):
    rng = random.Random(5)
    rows = []
    for n in range(300):
        start = T0 + dt.timedelta(hours=rng.randrange(0, 4000, 6))
        end = start + dt.timedelta(hours=rng.choice([6, 12, 30, 200, 3000]))
        rows.append((rng.choice("xyz"), f"c{n}", start, rng.choice([end, end, end, None]), n))
    assert overlaps(spark, rows) == every_pair(rows)


def test_edges_and_gaps_in_the_data(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [
        ("touching", "a", day(0), day(5), 0), ("touching", "b", day(5), day(9), 0),
        ("inside", "a", day(0), day(900), 0), ("inside", "b", day(400), day(401), 0),
        ("same start", "b", day(1), None, 0), ("same start", "a", day(1), None, 0),
        ("one code", "a", day(0), day(9), 0), ("one code", "a", day(3), day(12), 0),
        ("no length", "a", day(2), day(2), 0), ("no length", "b", day(0), day(9), 0),
        ("no start", "a", None, day(2), 0), ("no start", "b", day(0), day(9), 0),
        ("no code", None, day(0), day(2), 0), ("no code", "b", day(0), day(9), 0),
        (None, "a", day(0), day(2), 0), (None, "b", day(0), day(9), 0),
        ("old", "a", dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc), None, 0), ("old", "b", dt.datetime(9999, 12, 30, tzinfo=dt.timezone.utc), None, 0),
    ]
    assert overlaps(spark, rows + rows) == every_pair(rows)
    assert {r[0] for r in overlaps(spark, rows)} == {"inside", "same start", "old"}


def test_nothing_to_compare(spark):
    assert overlaps(spark, []) == set()


def test_a_long_period_takes_few_rows(spark):
    """Ten years cost a handful of blocks, so that no key's periods are copied for each day."""
    from pyspark.sql import functions as F
    from starforge.operators.periods import _covering_blocks

    blocks = spark.range(1).select(F.inline(_covering_blocks(F.lit(739_001), F.lit(742_653)))).collect()
    assert len(blocks) < 25
    covered = sorted(d for r in blocks for d in range(r["block"] << r["bits"], (r["block"] + 1) << r["bits"]))
    assert covered == list(range(739_001, 742_654))
