"""The product-dimension merge against a plain-Python model, on random stored dimensions and batches."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.operators.dimensions import PLACEHOLDERS, PRODUCT, merge_dimension

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2026, 1, 1)
LABELS = [label for _, label in PLACEHOLDERS]
names = st.sampled_from(["a", "A", "a ", "b", "Zeta", "alfa", "10", "9", "", " ", "é", "é"] + LABELS)


def model(stored, batch):
    """Expected (key, stamp) pairs and the key of every real member by name."""
    by_name = {}
    for key, name in sorted(stored):
        by_name.setdefault(name, key)
    positive = [k for k, _ in stored if k > 0]
    top = max(positive) if positive else 0
    members = {name: (key, T0) for name, key in by_name.items()}
    new = sorted({n for n in batch if n is not None and n not in by_name and n not in LABELS})
    for i, name in enumerate(new, 1):
        members[name] = (top + i, T1)
    present = {key for key, _ in members.values()}
    pairs = set(members.values()) | {(key, T1) for key, _ in PLACEHOLDERS if key not in present}
    return pairs, {name: key for name, (key, _) in members.items() if key > 0}


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 40), names), max_size=12, unique_by=lambda t: t[0]),
    st.lists(st.one_of(st.none(), names), max_size=15),
    st.integers(1, 6),
)
def test_merge_matches_model(spark, stored, batch, parts):
    stored_df = spark.createDataFrame([(k, n, T0) for k, n in stored], "product_id long, product_name string, loaded_at timestamp")
    batch_df = spark.createDataFrame([(n,) for n in batch], "product_name string").distinct()
    got = merge_dimension(stored_df, batch_df, PRODUCT, T1, partitions=parts).collect()
    keys = [r["product_id"] for r in got]
    assert len(keys) == len(set(keys))
    pairs, named = model(stored, batch)
    assert {(r["product_id"], r["loaded_at"]) for r in got} == pairs
    assert {r["product_name"]: r["product_id"] for r in got if r["product_id"] > 0} == named
